"""Short licence notices in texts, with a bounded number of typing errors.

A notice with up to k errors, cut into k + 1 pieces, keeps at least one piece unharmed. Exact search finds the pieces of
all notices in one pass; only around them is the notice matched with errors.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

# Words that stand one after the other, and the licence that they name.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Notices that may hold errors, and the licence that they name.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "licensed under cc by nc": "cc-by-nc",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
}
ERRORS = 2
# Words so short that an error makes another licence or version of them; they must stand as they are.
EXACT = frozenset("mit 2 cc by nc gnu".split())

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class Notice:
    """A notice found: where it stands in the text's words joined by single spaces, and its errors."""

    label: str
    start: int
    end: int
    errors: int


@functools.cache
def _seeds() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    seeds: dict[str, list[tuple[str, int, int]]] = {}
    for notice in NOTICES:
        cuts = [len(notice) * i // (ERRORS + 1) for i in range(ERRORS + 2)]
        for start, end in zip(cuts, cuts[1:]):
            seeds.setdefault(notice[start:end], []).append((notice, end - start, end))
    automaton = ahocorasick.Automaton()
    for seed, places in seeds.items():
        automaton.add_word(seed, places)
    automaton.make_automaton()
    # Whole words, with the fewest errors possible.
    patterns = {n: regex.compile(rf"(?b)(?<![^ ])(?:{n}){{e<={ERRORS}}}(?![^ ])") for n in NOTICES}
    return automaton, patterns


def words_of(text: str) -> list[str]:
    """Stretches of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return _WORD.findall(text.lower() if text.isascii() else text.translate(_LOWER))


def find_notices(joined: str) -> list[Notice]:
    """Notices with at most ERRORS errors in words joined by single spaces, without those inside a longer notice."""
    automaton, patterns = _seeds()
    found: dict[tuple[str, int], Notice] = {}
    done: dict[str, int] = {}
    for last, places in automaton.iter(joined):
        for notice, length, end in places:
            after = done.get(notice, 0)
            if last + 1 - length < after:
                continue
            start = max(after, last + 1 - end - ERRORS - 1)
            stop = last + 1 - end + len(notice) + 2 * ERRORS + 1
            match = patterns[notice].search(joined, max(0, start), stop)
            # The window's end is no end of a word.
            if not match or (match.end() == stop < len(joined) and joined[stop] != " "):
                continue
            if EXACT.intersection(notice.split()) <= set(match[0].split()):
                done[notice] = match.end()
                found[notice, match.start()] = Notice(NOTICES[notice], match.start(), match.end(),
                                                      sum(match.fuzzy_counts))
    out: list[Notice] = []
    for notice in sorted(found.values(), key=lambda n: (n.start, -n.end, n.errors)):
        if not out or notice.end > out[-1].end:
            out.append(notice)
    return out


def find_phrases(joined: str) -> list[tuple[str, int]]:
    """``(label, word position)`` of every place where a phrase's words stand one after the other."""
    padded, out = f" {joined} ", []
    for phrase, label in PHRASES.items():
        counted = word = 0
        at = padded.find(f" {phrase} ")
        while at >= 0:
            word += padded.count(" ", counted, at)
            counted = at
            out.append((label, word))
            at = padded.find(f" {phrase} ", at + 1)
    return out


SCAN = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label: string, start: int, end: int, errors: int>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("notices", pa.list_(pa.struct([("label", pa.string()), *((n, pa.int32()) for n in ("start", "end", "errors"))])))])
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = words_of(text.as_py() or "")
            joined = " ".join(words)
            base, notices = find_phrases(joined), find_notices(joined)
            places = [p for _, p in base]
            labels = {label for label, _ in base}
            score = 1.0 if base else max((1 - n.errors / (n.end - n.start) for n in notices), default=0.0)
            rows.append({
                "doc_id": doc_id, "n_words": len(words), "n_base": len(base), "first_word": min(places, default=None),
                "last_word": max(places, default=None), "base_labels": ",".join(sorted(labels)),
                "labels": ",".join(sorted(labels | {n.label for n in notices})), "score": score,
                "notices": [vars(n) for n in notices]})
        yield from pa.Table.from_pylist(rows, schema).to_batches()


def license_notices(docs: DataFrame) -> DataFrame:
    """Licences named in each document: exact phrases, notices with errors, and how sure the best one is.

    ``score`` is 1 for an exact phrase, else the share of the best notice that is free of errors, 0 without any. A null
    or empty text has no words, places or labels. Time grows with a text's length, however many notices it holds. Repeated rows get equal results; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, SCAN)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents, with the places of those found with errors."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
