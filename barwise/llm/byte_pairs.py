"""Byte-level BPE: texts to token ids and back, with the merges of a given tokenizer file.

A segment tree over the pairs of neighbouring symbols holds each pair's merge rank. Its root is the leftmost pair of
the lowest rank, which is merged next; a merge changes three leaves, so a word of n bytes takes about n log n steps. The trees of many words are kept side by side in an array.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
# Encoded words that a worker remembers, about 200 bytes each.
REMEMBERED_WORDS = 1 << 20
REMEMBERED_LENGTH = 64

_NEVER = 1 << 62
_POSITION_BITS = 40
# Symbols that are merged at a time.
_STEP_SYMBOLS = 1 << 17
# What Unicode counts as white space.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def _ranges(kind: str) -> str:
    """The characters of a general category, as the inside of a character class."""
    out: list[list[int]] = []
    for c in range(sys.maxunicode + 1):
        if unicodedata.category(chr(c))[0] == kind:
            if out and out[-1][1] == c - 1:
                out[-1][1] = c
            else:
                out.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in out)


@functools.cache
def word_pattern() -> re.Pattern[str]:
    """Splits a text into words before merging: contractions, letters, numbers, other signs, white space."""
    letters, numbers = _ranges("L"), _ranges("N")
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{_WHITE}{letters}{numbers}]+"
                      f"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """The merges of a vocabulary: by pair of symbols their rank, and by rank the merged symbol."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]) -> None:
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], _NEVER)
        self.merged = np.array(merged, np.int64)

    def leaf(self, a: np.ndarray, b: np.ndarray, position: np.ndarray) -> np.ndarray:
        """A tree leaf for each pair: rank, then position, so that the least is the leftmost of lowest rank."""
        key = (a << 32) | b
        found = np.searchsorted(self.keys, key)
        hit = (self.keys[found] == key) & (a >= 0) & (b >= 0)
        rank = self.order[np.where(hit, found, 0)]
        return np.where(hit, (rank << _POSITION_BITS) | position, _NEVER)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols`` (words padded with -1 on the right) until no pair is left to merge.

        The rows advance together, one merge a step; symbols that a merge took up become -1.
        """
        rows, n = symbols.shape
        leaves = 1 << max(0, n - 2).bit_length()
        # One more symbol and one more leaf, always empty, stand for what lies outside the word.
        symbols = np.concatenate([symbols, np.full((rows, 1), -1)], 1)
        tree = np.full((rows, 2 * leaves + 1), _NEVER)
        tree[:, leaves : leaves + n - 1] = self.leaf(symbols[:, : n - 1], symbols[:, 1:n], np.arange(n - 1))
        for level in range(leaves.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        after = np.tile(np.minimum(np.arange(1, n + 2), n), (rows, 1))
        before = np.tile(np.append(np.arange(-1, n - 1), n), (rows, 1))
        before[:, 0] = n
        going = np.arange(rows)
        while len(going := going[tree[going, 1] < _NEVER]):
            root = tree[going, 1]
            at = root & ((1 << _POSITION_BITS) - 1)
            gone, left = after[going, at], before[going, at]
            then = after[going, gone]
            symbols[going, at] = merged = self.merged[root >> _POSITION_BITS]
            symbols[going, gone] = -1
            after[going, at] = then
            before[going, then] = np.where(then < n, at, n)
            changed = np.stack([gone, at, left])
            nodes = np.where(changed < n - 1, leaves + changed, 2 * leaves)
            tree[going, nodes] = np.stack([np.full(len(going), _NEVER), self.leaf(merged, symbols[going, then], at),
                                           self.leaf(symbols[going, left], merged, left)])
            tree[going, 2 * leaves] = _NEVER
            for _ in range(leaves.bit_length() - 1):
                nodes = np.where(nodes < 2 * leaves, nodes >> 1, nodes)
                inner = np.minimum(nodes, leaves - 1)
                least = np.minimum(tree[going, 2 * inner], tree[going, 2 * inner + 1])
                tree[going, nodes] = np.where(nodes < 2 * leaves, least, _NEVER)
        return symbols[:, :n]


class BytePairEncoder:
    """Encodes and decodes with a tokenizer file's vocabulary, merges and added tokens."""

    def __init__(self, tokenizer: str) -> None:
        """``tokenizer`` is the text of a tokenizer JSON file with a byte-level BPE model."""
        data = json.loads(tokenizer)
        vocabulary = data["model"]["vocab"]
        characters = byte_characters()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in data["model"]["merges"]]
        self.merges = Merges([(vocabulary[a], vocabulary[b]) for a, b in pairs], [vocabulary[a + b] for a, b in pairs])
        self.of_byte = np.zeros(256, np.int64)
        for character, byte in characters.items():
            self.of_byte[byte] = vocabulary[character]
        self.added = {t["content"]: t["id"].to_bytes(4, "little") for t in data["added_tokens"]}
        self.bytes_of = {i: bytes(characters[c] for c in token) for token, i in vocabulary.items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in data["added_tokens"]}
        longest = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(longest)})") if longest else None
        self.words: dict[str, bytes] = dict(self.added)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, those of about one length together."""
        by_size: dict[int, list[str]] = {}
        for word in words:
            by_size.setdefault((len(word.encode()) - 1).bit_length(), []).append(word)
        for size, group in by_size.items():
            step = max(1, _STEP_SYMBOLS >> size)
            for i in range(0, len(group), step):
                part = [w.encode() for w in group[i : i + step]]
                lengths = np.array([len(w) for w in part])
                symbols = np.full((len(part), max(2, int(lengths.max()))), -1)
                inside = np.arange(symbols.shape[1]) < lengths[:, None]
                symbols[inside] = self.of_byte[np.frombuffer(b"".join(part), np.uint8)]
                symbols = self.merges.apply(symbols)
                ids = symbols[symbols >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((symbols >= 0).sum(1))).tolist()
                self.words.update(zip(group[i : i + step], map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        split = self.added_pattern.split if self.added_pattern else lambda text: [text]
        find = word_pattern().findall
        parts = [split(text) for text in texts]
        words = [[word for i, part in enumerate(text) for word in ([part] if i % 2 else find(part))] if len(text) > 1
                 else find(text[0]) for text in parts]
        distinct = set().union(*words)
        new = [word for word in distinct if word not in self.words]
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words = dict(self.added)
            new = [word for word in distinct if word not in self.words]
        self._learn(new)
        ids = [b"".join(map(self.words.__getitem__, text)) for text in words]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.words[word]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@functools.lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> BytePairEncoder:
    """A worker's encoder, with the words it remembers from earlier tasks."""
    return BytePairEncoder(tokenizer)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, else the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (token ids as little-endian 32-bit integers) and ``decoded`` (the text they stand for).

    ``tokenizer`` is the path of a tokenizer file. Added tokens that stand in a text count as such; no token is added.
    A null or empty text has no ids and decodes to an empty text. Columns named ids or decoded are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    docs = docs.drop("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    [*batch.schema.names, "ids", "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(encode, ", ".join([*fields, "ids binary", "decoded string"]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encoded(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
