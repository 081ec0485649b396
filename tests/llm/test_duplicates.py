"""Near-duplicate groups and repeated passages against brute force on small made-up corpora."""

import random
import re
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))

import pytest
from corpora import documents, words

from barwise.llm import near_duplicates as duplicates
from barwise.llm import repeated_passages
from barwise.llm.components import components
from barwise.llm.near_duplicates import near_duplicates
from barwise.llm.repeated_passages import PASSAGE_BYTES, without_repeats
from barwise.llm.storage import stored
from barwise.llm.suffix_array import maximal_repeats


def corpus(rng):
    """Originals, copies with a few words changed, exact copies, short, blank and null texts, repeated rows."""
    rows = []
    for i in range(12):
        text = words(rng, rng.choice([3, 8, 60, 200]))
        for _ in range(6):
            changed = [w if rng.random() > rng.choice([0, 0.01, 0.04]) else "changed" + w for w in text]
            rows.append((len(rows), " ".join(changed), "a"))
    return rows + [(900, None, None), (901, "", "a"), (902, " \n ", "b"), (903, rows[0][1], "b"), rows[5], (None, "é" * 300, "b")]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("block_rows", [duplicates.BLOCK_ROWS, 2])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", block_rows)
    rows = corpus(random.Random(3))
    sets = [shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in group}
    want = sorted((str(rows[i][0]), len(sets[i]), least[group[i]]) for i in range(len(rows)))
    got = near_duplicates(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_each_set_is_built_from_one_text_where_rows_lack_a_doc_id(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(duplicates, "stored", lambda frame, name: tables.setdefault(name, stored(frame, name)))
    read = spark.sparkContext.accumulator(0)
    full_sets = duplicates._full_sets

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield from full_sets([batch])

    monkeypatch.setattr(duplicates, "_full_sets", counted)
    rng = random.Random(9)
    texts = [" ".join(words(rng, 60)) for _ in range(20)]
    got = near_duplicates(documents(spark, [(None, t + end, "a") for t in texts for end in ("", " more")])).collect()
    assert len(got) == 40 and tables["shingle_sets"].count() == 40 and read.value == 40


def test_large_bands_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", 10)
    rows = [(7, i, 0 if i < 60 else i, 90, b"", [7], 100, 40, i >= 60) for i in range(100)]
    members = spark.createDataFrame(rows, "band long, set_id long, root long, n_shingles long, fine binary, "
                                          "bands array<long>, n_members long, n_outside long, outside boolean")
    blocks = {}
    for r in duplicates._in_blocks(members).collect():
        blocks.setdefault(r.block, []).append(r)
    assert len(blocks) == 40 and max(map(len, blocks.values())) < 50
    met = sorted((a.set_id, b.set_id) for rows in blocks.values() for a in rows if a.asks for b in rows if b.answers)
    assert met == [(a, b) for a in range(60, 100) for b in range(100)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(11, 41), 10), **dict.fromkeys(range(101, 130), 100)}


@pytest.mark.parametrize("crowded_rows", [repeated_passages.CROWDED_ROWS, 5])
def test_repeated_bytes_equal_those_of_every_passage(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(repeated_passages, "CROWDED_ROWS", crowded_rows)
    rng = random.Random(5)
    shared = " ".join(words(rng, 70))
    rows = corpus(rng) + [(1000 + i, " ".join(words(rng, 30)) + shared[i * 9 :] + " ".join(words(rng, 5)), "a") for i in range(9)]
    rows.append((2000, shared[:150] + "é" + shared[:260] * 2, "a"))
    line = " ".join(words(rng, 25))[:100]  # in many texts, with little else in common
    rows += [(3000 + i, " ".join(words(rng, 40)) + shared[:i * 8] + line + shared[:i * 8], "a") for i in range(20)]
    seen: dict[bytes, int] = {}
    texts = [(t or "").encode() for _, t, _ in rows]
    for t in texts:
        for i in range(len(t) - PASSAGE_BYTES + 1):
            seen[t[i : i + PASSAGE_BYTES]] = seen.get(t[i : i + PASSAGE_BYTES], 0) + 1
    want = []
    for (doc_id, _, _), t in zip(rows, texts):
        gone = set()
        for i in range(len(t) - PASSAGE_BYTES + 1):
            if seen[t[i : i + PASSAGE_BYTES]] > 1:
                gone.update(range(i, i + PASSAGE_BYTES))
        want.append((str(doc_id), bytes(b for i, b in enumerate(t) if i not in gone)))
    got = without_repeats(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == sorted(want)


def test_maximal_repeats_of_small_strings():
    rng = random.Random(1)
    for _ in range(300):
        pieces = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 4))]
        at = {}  # of every substring: positions, with the characters around
        start = 0
        for p in pieces:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    around = (p[i - 1] if i else -start - i - 1, p[j] if j < len(p) else -start - i - 1)
                    at.setdefault(p[i:j], []).append((start + i, *around))
            start += len(p)
        want = {(len(s), tuple(sorted(p for p, _, _ in o))) for s, o in at.items()
                if len(o) > 1 and len({a for _, a, _ in o}) > 1 and len({b for _, _, b in o}) > 1}
        assert {(n, tuple(sorted(p.tolist()))) for n, p in maximal_repeats(pieces, 2)} == want


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    assert without_repeats(documents(spark, [])).count() == 0
