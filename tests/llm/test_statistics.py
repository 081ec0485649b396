"""Quality rules, tokenizer alignment and ranked search against plain versions of the same rules."""

import hashlib
import math
import os
import random
import re
import sys
from collections import Counter
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))

import numpy as np
import pytest
import sentencepiece
from corpora import documents, words
from tokenizers import Tokenizer

from barwise.llm import language_profiles, ranked_search, token_alignment
from barwise.llm.byte_pairs import TOKENIZER_FILE, byte_characters

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def odd_texts(rng):
    """Made-up texts: null, empty, blank, repeated, of odd characters, and long."""
    alphabet = "aaabcdeTth  \n\t'sé中😀12!-.́▁<0x41> \x85É$|#"
    texts = [None, "", " \n ", "a", "<|endoftext|> <s> x", "one two " * 40, "Same line\n\nSame line\n same line\nSame line",
             " ".join(words(rng, 5000))]
    return texts + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 90))) for _ in range(60)]


def plain_counts(text):
    found = SPACED.findall(text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    times, lines = Counter(windows), [line for line in text.split("\n") if SPACED.search(line)]
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    return (len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_counts_of_each_text(spark):
    rng = random.Random(1)
    phrase = words(rng, 9)
    texts = odd_texts(rng) + [" ".join(phrase + words(rng, n) + phrase + phrase[:n]) for n in range(9)]
    got = {r.doc_id: r for r in language_profiles.judged(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], plain_counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.base_failed and r.kept)


def test_texts_unlike_their_language_are_rejected(spark):
    rng = random.Random(2)
    usual = ["the", "of", "and", "to", "in", "is", "that", "it"]

    def prose(n):
        return " ".join(rng.choice(usual) if rng.random() < 0.5 else word for word in words(rng, n)).capitalize() + "."

    clean = [" ".join(prose(12) for _ in range(rng.randint(8, 20))) for _ in range(150)]
    lists = [" | ".join(words(rng, 150)) for _ in range(8)]
    shouts = [text.upper() for text in clean[:8]]
    short = ["A | B | C | " + prose(25)]
    texts = clean + lists + shouts + short
    got = {r.doc_id: r for r in language_profiles.judged(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert all(got[i].kept for i in range(len(clean))) and got[len(texts) - 1].kept
    assert not any(got[len(clean) + i].kept for i in range(16))


def test_distance_is_that_of_jensen_and_shannon(spark):
    p, q = np.array([0.5, 0.5, 0.0]), np.array([0.1, 0.6, 0.3])
    m = (p + q) / 2
    want = sum(0.5 * x * math.log2(x / y) for side in (p, q) for x, y in zip(side, m) if x > 0)
    rows = spark.createDataFrame(list(zip(p.tolist(), q.tolist())), "p double, q double")
    parts = rows.select(language_profiles._divergence(rows.p, rows.q).alias("part")).collect()
    assert sum(r.part for r in parts) == pytest.approx(want)


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    characters = byte_characters()
    bytes_a = {i: bytes(characters[c] for c in t) for t, i in first.get_vocab().items() if set(t) <= set(characters)}

    def bytes_b(i):
        byte = re.fullmatch("<0x(..)>", second.id_to_piece(i))
        return bytes([int(byte[1], 16)]) if byte else second.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, bytes_of):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(bytes_of(i))))
        return out

    rows, holders = [], Counter()
    for text in texts:
        a = spans(first.encode(" " + text, add_special_tokens=False).ids, bytes_a.get) if text else []
        b = spans(second.encode(text), bytes_b) if text else []
        if not text or b"".join(bytes_b(i) for i, _, _ in b) != (" " + text).encode():
            rows.append((0, 0, 0, [], ""))
            continue
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        common = sorted({e for _, _, e in a} & {e for _, _, e in b})
        written = ";".join("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b))
                           for start, end in zip([0, *common], common))
        rows.append((len(a), len(b), len(common), links, hashlib.sha256(written.encode()).hexdigest()))
        holders.update(set(links))
    most = {}
    for (i, _), n in holders.items():
        most[i] = max(n, most.get(i, 0))
    return [(a, b, groups, len(links), sum(holders[x] == most[x[0]] for x in links), sum(holders[x] for x in links), digest)
            for a, b, groups, links, digest in rows]


@pytest.mark.parametrize("block", [4096, 16])
def test_alignment_equals_that_of_every_pair_of_tokens(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block)
    rng = random.Random(3)
    texts = [t if t is None or len(t) < 900 else t[:900] for t in odd_texts(rng)] + ["the end of the end, the end"] * 3
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)]).repartition(3)
    got = {r.doc_id: r for r in token_alignment.aligned(docs).collect()}
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for _, r in sorted(got.items())
            ] == plain_alignment(texts)


def test_bitmaps_hold_what_was_put_in():
    rng = np.random.default_rng(4)
    rows = [np.sort(rng.choice(4096, n, replace=False)) for n in (1, 3, 255, 256, 257, 4096, 2)]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    packed = token_alignment.bitmaps(row, np.concatenate(rows), len(rows))
    assert max(len(b.as_py()) for b in packed) == 512
    for part in (packed, packed.slice(2, 3)):
        back = token_alignment.places(part)
        shift = 0 if part is packed else 2
        for i in range(len(part)):
            assert np.array_equal(np.sort(back[1][back[0] == i]), rows[i + shift])


@pytest.mark.parametrize("shard", [ranked_search.SHARD_POSTINGS, 40])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(ranked_search, "STEP_INTERVALS", 4)
    rng = random.Random(5)
    known = words(rng, 60)
    texts = odd_texts(rng) + [" ".join(rng.choices(known, k=rng.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(3, texts[90], "a"), (None, texts[91], "a")]
    items = [(0, " ".join(known[:6])), (1, " ".join(known[:3] * 4)), (2, None), (3, "nowhere-to-be-found"), (4, texts[80]), (4, texts[80])]
    terms = [Counter(TERM.findall((t or "").translate(A_TO_Z))) for _, t, _ in rows]
    n, total = sum(map(bool, terms)), sum(sum(t.values()) for t in terms)
    holders = Counter(term for t in terms for term in t)
    want = []
    for item, text in set(items):
        scores = []
        for (doc_id, _, _), times in zip(rows, terms):
            length = 75 + 25 * sum(times.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * times[t] // (1000 * times[t] + 12 * length))
                        for t in TERM.findall((text or "").translate(A_TO_Z)) if times[t])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        want += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1)]
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.best_documents(documents(spark, rows).repartition(2), queries).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_documents(spark):
    nothing, items = documents(spark, []), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert language_profiles.judged(nothing).count() == token_alignment.aligned(nothing).count() == 0
    assert ranked_search.best_documents(nothing, items).count() == 0
    assert ranked_search.best_documents(documents(spark, [(1, "a", "a")]), items.limit(0)).count() == 0
