"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other, and how usually.

Documents are encoded by both tokenizers in blocks. Every pair of ids whose bytes overlap somewhere in a block gets
compressed bitmaps of the block's documents, one for each binary digit of the number of its links there: their union
holds the documents with the pair, their weighted sizes give its links. Summed over all blocks they tell in how many
documents a pair is linked, and a pair's bitmaps then bring that number back to each of its documents.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.byte_pairs import TOKENIZER_FILE, byte_characters
from barwise.llm.bytetext import text_chunks
from barwise.llm.storage import stored

PIECE_FILE = "piece_bpe_32k.model"
# Splits a text into words before its bytes are merged.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Documents of a block, and links between documents and pairs after which a block ends.
BLOCK_DOCUMENTS = 4096
BLOCK_LINKS = 1 << 21
CHUNK_BYTES = 1 << 20
# A bitmap with fewer documents than this lists their places, two bytes each; others have a bit for every place.
LISTED = BLOCK_DOCUMENTS // 16


class Tokens:
    """Bytes and printed ids of a tokenizer's tokens."""

    def __init__(self, bytes_of: list[bytes]) -> None:
        self.bytes_of = bytes_of
        self.lengths = np.array([len(b) for b in bytes_of])
        digits = [str(i).encode() for i in range(len(bytes_of))]
        self.n_digits = np.array([len(d) for d in digits])
        self.digits = np.array([list(d.ljust(8, b" ")) for d in digits], np.uint8)


class Tokenizers:
    """A byte-level BPE tokenizer and a piece tokenizer, side by side."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        """``byte_level`` is the text of a tokenizer JSON file, ``pieces`` the content of a model file."""
        data = json.loads(byte_level)
        characters = byte_characters()
        special = {t["content"] for t in data["added_tokens"]}
        ids = {bytes(characters[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
        self.bytes_ = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ids, special_tokens={})
        names = dict(zip(ids.values(), ids))
        self.a = Tokens([names.get(i, b"") for i in range(max(names) + 1)])
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b = Tokens([self._piece(i) for i in range(self.pieces.get_piece_size())])

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both; none for texts that are empty or that the pieces don't spell out byte for byte."""
        nothing = np.empty(0, np.int64)
        firsts, seconds = [], []
        for text, ids in zip(texts, self.pieces.encode(texts, num_threads=1)):
            spaced = " " + text
            if text and b"".join(map(self.b.bytes_of.__getitem__, ids)) == spaced.encode():
                firsts.append(self.bytes_.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64))
                seconds.append(np.array(ids))
            else:
                firsts.append(nothing)
                seconds.append(nothing)
        return firsts, seconds


@functools.lru_cache(maxsize=1)
def tokenizers_of(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def _printed(tokens: Tokenizers, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
             last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups written out as ``a1,a2|b1;a3|b2``, and where each group's text ends; ``last`` marks final groups."""
    n_groups = len(last)
    size_a, size_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    n = len(a) + len(b)
    # Each group's tokens of the first tokenizer stand before those of the second.
    place_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(size_a)[group_b]
    signs, width = np.empty((n, 9), np.uint8), np.empty(n, np.int64)
    for place, ids, kind in ((place_a, a, tokens.a), (place_b, b, tokens.b)):
        signs[place, :8], width[place] = kind.digits[ids], kind.n_digits[ids]
    after = np.full(n, ord(","), np.uint8)
    ends = np.cumsum(size_a + size_b)
    after[ends - size_b - 1] = ord("|")
    after[ends - 1] = ord(";")
    signs[np.arange(n), width] = after
    width += 1
    width[ends[last] - 1] -= 1
    return signs[np.arange(9) < width[:, None]], np.cumsum(width)[ends - 1]


def _aligned(tokens: Tokenizers, texts: list[str]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray]:
    """Counts and digests of each text, and every link as ``(first id, second id, text)`` packed into one number."""
    firsts, seconds = tokens.encode(texts)
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in (firsts, seconds))
    a, b = np.concatenate(firsts), np.concatenate(seconds)
    end_a, end_b = np.cumsum(tokens.a.lengths[a]), np.cumsum(tokens.b.lengths[b])
    size = int(end_a[-1]) if len(a) else 0
    is_end = np.zeros((2, size + 1), bool)
    is_end[0, end_a] = True
    is_end[1, end_b] = True
    # Between two neighbouring ends of either side lies one link.
    ends = np.flatnonzero(is_end[0] | is_end[1])
    at_a, at_b = (np.cumsum(side)[ends - 1] for side in is_end)
    both = is_end[0] & is_end[1]
    groups = np.cumsum(both)
    group_a, group_b = groups[end_a - 1], groups[end_b - 1]
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    text = text_of_a[at_a]
    group_text = text_of_a[is_end[0].cumsum()[np.flatnonzero(both)] - 1]
    n_groups, n_links = np.bincount(group_text, minlength=len(texts)), np.bincount(text, minlength=len(texts))
    digests = [""] * len(texts)
    if len(a):
        last = np.append(group_text[1:] != group_text[:-1], True)
        printed, group_end = _printed(tokens, a, b, group_a, group_b, last)
        stops, printed = group_end[last].tolist(), printed.tobytes()
        for i, start, stop in zip(group_text[last].tolist(), [0, *stops], stops):
            digests[i] = hashlib.sha256(printed[start:stop]).hexdigest()
    counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests}
    return counts, (((a[at_a] << 16) | b[at_b]) << 12) | text


def bitmaps(row: np.ndarray, place: np.ndarray, n_rows: int) -> pa.Array:
    """A compressed bitmap of the ``place`` values of each row; both come in order."""
    sizes = np.bincount(row, minlength=n_rows)
    dense = sizes >= LISTED
    wide = dense[row]
    bits = np.zeros((int(dense.sum()), BLOCK_DOCUMENTS), bool)
    bits[(np.cumsum(dense) - 1)[row[wide]], place[wide]] = True
    lengths = np.where(dense, BLOCK_DOCUMENTS // 8, 2 * sizes)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = np.empty(offsets[-1], np.uint8)
    is_dense = np.repeat(dense, lengths)
    data[is_dense] = np.packbits(bits, axis=1).ravel()
    data[~is_dense] = place[~wide].astype("<u2").view(np.uint8)
    return pa.Array.from_buffers(pa.binary(), n_rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, place)`` of every bit that is set in a column of compressed bitmaps."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    lengths = np.diff(offsets)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    dense = lengths == BLOCK_DOCUMENTS // 8
    is_dense = np.repeat(dense, lengths)
    wide, at = np.nonzero(np.unpackbits(data[is_dense].reshape(-1, BLOCK_DOCUMENTS // 8), axis=1))
    row = np.concatenate([np.flatnonzero(dense)[wide], np.repeat(np.flatnonzero(~dense), lengths[~dense] // 2)])
    return row, np.concatenate([at, data[~is_dense].view("<u2").astype(np.int64)])


def _pair_rows(links: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each binary digit of ``times``: the pairs with that digit, their bitmaps and the documents not yet counted."""
    for digit in range(int(times.max(initial=0)).bit_length()):
        some = (times >> digit) & 1 == 1
        pair, place = links[some] >> 12, links[some] & 0xFFF
        lowest = (times[some] & -times[some]) == 1 << digit
        start = np.flatnonzero(np.diff(pair, prepend=-1))
        row = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(pair))))
        yield (pair[start], np.full(len(start), digit), np.add.reduceat(lowest.astype(np.int64), start),
               bitmaps(row, place, len(start)))


_BLOCK = pa.schema({"block": pa.int64(), "place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
                    "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(), "a": pa.int32(),
                    "b": pa.int32(), "digit": pa.int32(), "documents": pa.int64(), "bitmap": pa.binary()})
_BLOCK_TABLE = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "a int, b int, digit int, documents long, bitmap binary")


def _rows(columns: dict) -> pa.RecordBatch:
    """Rows of a block; columns that aren't given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns and not isinstance(
        columns[f.name], pa.Array) else columns.get(f.name, pa.nulls(n, f.type)) for f in _BLOCK], schema=_BLOCK)


def _in_blocks(load: Callable[[], tuple[str, bytes]]) -> Callable:
    """Encodes documents block by block: a row for each document, then one for each bitmap of each pair."""

    def finished(block: int, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        links, times = (np.concatenate(part) for part in zip(*held))
        order = np.argsort(links)
        for pair, digit, documents, bitmap in _pair_rows(links[order], times[order]):
            yield _rows({"block": np.full(len(pair), block), "a": pair >> 16, "b": pair & 0xFFFF, "digit": digit,
                         "documents": documents, "bitmap": bitmap})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizers_of(*load())
        block, n, held = TaskContext.get().partitionId() << 32, 0, []
        for whole in batches:
            for first in range(0, whole.num_rows, 1024):
                batch = whole.slice(first, 1024)
                for row, _, starts in text_chunks(batch.column("text"), CHUNK_BYTES):
                    size = len(starts) - 1
                    if n + size > BLOCK_DOCUMENTS or sum(len(links) for links, _ in held) > BLOCK_LINKS:
                        yield from finished(block, held)
                        block, n, held = block + 1, 0, []
                    part = batch.slice(row, size)
                    counts, links = _aligned(tokens, [text or "" for text in part.column("text").to_pylist()])
                    held.append(np.unique(links + n, return_counts=True))
                    yield _rows({"block": np.full(size, block), "place": np.arange(n, n + size),
                                 "doc_id": part.column("doc_id"), **counts})
                    n += size
        if held:
            yield from finished(block, held)

    return run


def _with_scores(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """A block's documents with what their linked pairs bring: links of the usual kind, and the sum of all counts."""
    documents = block.filter(pc.is_valid(block.column("place")))
    block = block.filter(pc.is_valid(block.column("bitmap")))
    n_best, count_sum = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
    if pairs.num_rows:
        numbers = {name: pairs.column(name).to_numpy().astype(np.int64) for name in ("pair", "documents", "is_most")}
        order = np.argsort(numbers["pair"])
        own = (block.column("a").to_numpy().astype(np.int64) << 16) | block.column("b").to_numpy()
        of_pair = order[np.searchsorted(numbers["pair"][order], own)]
        row, place = places(block.column("bitmap").combine_chunks())
        links = 1 << block.column("digit").to_numpy().astype(np.int64)
        np.add.at(n_best, place, (links * numbers["is_most"][of_pair])[row])
        np.add.at(count_sum, place, (links * numbers["documents"][of_pair])[row])
    place = documents.column("place").to_numpy()
    return documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).append_column(
        "n_best", pa.array(n_best[place])).append_column("count_sum", pa.array(count_sum[place]))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``a, b, documents, is_most`` of every linked pair of ids, from all blocks.

    ``documents`` tells how many documents hold it linked, ``is_most`` whether no other pair of ``a`` has more.
    """
    counts = stored(blocks.where("bitmap IS NOT NULL").groupBy("a", "b").agg(F.sum("documents").alias("documents")), "pairs")
    # One row for each id of the first vocabulary.
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("int").alias("is_most"))


def aligned(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How each document's tokens of two tokenizers lie on each other, and how usual its links are in all of ``docs``.

    ``byte_level`` and ``pieces`` are the paths of a byte-level BPE file and of a piece model, by default those in the
    folder that TOKENIZER_DIR names; both vocabularies have fewer than 65,536 ids. The first encodes a space and the text,
    the second the text. Returns ``doc_id, n_a, n_b``, the number of groups that end with a token on both sides, of links
    (overlapping tokens) and of links whose pair is in as many documents as any other of its first id (``n_best``), the
    sum of these numbers of documents over the links (``count_sum``), and a digest of the groups. A text that is null,
    empty or not spelled out byte for byte by the pieces has no tokens: zeros, and an empty digest. Repeated rows count
    as documents of their own; other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as a, open(
            pieces or os.path.join(folder, PIECE_FILE), "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    blocks = stored(docs.select("doc_id", "text").mapInArrow(_in_blocks(lambda: files.value), _BLOCK_TABLE), "token_blocks")
    # Only the pairs' names travel to their counts; the bitmaps go straight to their block.
    pairs = blocks.where("bitmap IS NOT NULL").select(F.col("block").alias("within"), "a", "b").join(
        pair_counts(blocks), ["a", "b"]).select("within", (F.col("a").cast("long") * 65536 + F.col("b")).alias("pair"), "documents", "is_most")
    return blocks.drop("documents").groupBy("block").cogroup(pairs.groupBy("within")).applyInArrow(
        _with_scores, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, "
                      "count_sum long")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens of a byte-level and a piece tokenizer lie on each other."""
    return aligned(spark.read.parquet(f"{folder}/documents.parquet"))
