"""Ranked lexical search: the documents that match a set of queries best, by an exact integer term score.

Each shard of documents has an inverted index of the queries' terms. A posting list holds what its term adds to every
document's score, with a sparse table that gives the largest value of any stretch of it. The sum of these values over a
query's terms bounds the score of every document in an interval. The search takes the intervals with the highest
bounds first, scores the document that adds most in each, and splits the interval there. It ends when no bound reaches
the last of the best matches, which are carried on from shard to shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.bytetext import RunningHash, text_chunks
from barwise.llm.storage import stored

TOP = 20
# Scores: how strongly a document's length counts, in percent, and the parts of a whole that a term's share is taken in.
LENGTH_PERCENT = 25
SATURATION = 12
PARTS = 1_000_000_000
# Postings indexed at a time, about 100 bytes each with their table.
SHARD_POSTINGS = 1 << 19
# Intervals split at a time.
STEP_INTERVALS = 256
# Bytes of query text whose terms are sent to the tasks at a time.
BLOCK_BYTES = 1 << 24

_IN_TERM = np.zeros(256, bool)
_IN_TERM[128:] = True
_IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOBODY = np.iinfo(np.int64).max


def term_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in ``data``, and how many terms stand before each text's start.

    A term is a longest run of ASCII letters, digits and characters beyond ASCII; A to Z count as a to z.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_TERM[data]
    border = np.zeros(len(data) + 1, bool)
    border[starts] = True
    first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return RunningHash(_LOWER[data]).of(first, end).view(np.int64), np.searchsorted(first, starts)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each query text, by hash, with how often they stand there."""
    for batch in batches:
        for row, data, starts in text_chunks(batch.column("text")):
            hashes, before = term_hashes(data, starts)
            query = np.repeat(np.arange(len(starts) - 1), np.diff(before))
            found, times = np.unique(np.stack([query, hashes]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("query").take(pa.array(row + found[0])), pa.array(found[1]), pa.array(times)],
                ["query", "term", "times"])


def _postings_of(vocabulary: np.ndarray):
    """Of each document: its number of terms, and the places in ``vocabulary`` and frequencies of those listed there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in text_chunks(batch.column("text")):
                hashes, before = term_hashes(data, starts)
                place = np.searchsorted(vocabulary, hashes)
                place[place == len(vocabulary)] = 0
                known = np.flatnonzero(vocabulary[place] == hashes)
                document = np.repeat(np.arange(len(starts) - 1), np.diff(before))[known]
                keys, times = np.unique(document * len(vocabulary) + place[known], return_counts=True)
                document, place = np.divmod(keys, len(vocabulary))
                offsets = pa.array(np.searchsorted(document, np.arange(len(starts))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(starts) - 1), pa.array(np.diff(before).astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(place.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))],
                    ["doc_id", "n_terms", "terms", "times"])

    return run


class Postings:
    """The posting lists of a shard, side by side, with one sparse table over all of them."""

    def __init__(self, doc_ids: np.ndarray, document: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int) -> None:
        """``document`` (places in the ascending ``doc_ids``), ``term`` and ``value`` have a row for each posting."""
        order = np.lexsort((document, term))
        self.doc_ids, self.document, self.value = doc_ids, document[order], value[order]
        self.keys = term[order] * len(doc_ids) + self.document
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        # Level i holds where the largest of the 2**i values from each place on stands.
        self.largest = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.diff(self.starts).max(initial=0))
        for level in range(1, longest.bit_length()):
            below, half = self.largest[-1], 1 << (level - 1)
            then = np.concatenate([below[half:], below[len(below) - half :]])
            self.largest.append(np.where(self.value[below] >= self.value[then], below, then))
        self.largest = np.stack(self.largest)

    def peaks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the largest value of each stretch ``[left, right)`` stands, and the value; 0 for an empty stretch."""
        size = right - left
        some = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        a = self.largest[level, np.where(some, left, 0)]
        b = self.largest[level, np.where(some, right - (1 << level), 0)]
        best = np.where(self.value[a] >= self.value[b], a, b)
        return best, np.where(some, self.value[best], 0)

    def search(self, terms: np.ndarray, times: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Better the best ``scores`` and ``ids`` so far (highest first, ties by id) of a query by this shard's documents."""
        present = self.starts[terms] < self.starts[terms + 1]
        terms, times = terms[present], times[present]
        top = len(scores)
        if not len(terms):
            return scores, ids
        low = np.zeros(1, np.int64)
        left, right = self.starts[terms][None], self.starts[terms + 1][None]
        bounds = np.full(1, _NOBODY)
        while len(low):
            # The intervals with the highest bounds, each with the posting that adds most.
            step = np.argpartition(-bounds, STEP_INTERVALS)[:STEP_INTERVALS] if len(low) > STEP_INTERVALS else np.arange(len(low))
            begin, a, b = low[step], left[step], right[step]
            peak, value = self.peaks(a, b)
            middle = self.document[peak[np.arange(len(step)), np.argmax(value * times, 1)]]
            at = np.searchsorted(self.keys, terms * len(self.doc_ids) + middle[:, None])
            hit = (at < b) & (self.document[np.minimum(at, len(self.document) - 1)] == middle[:, None])
            score = (np.where(hit, self.value[np.minimum(at, len(self.value) - 1)], 0) * times).sum(1)
            scores, ids = np.concatenate([scores, score]), np.concatenate([ids, self.doc_ids[middle]])
            best = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[best], ids[best]

            rest = np.ones(len(low), bool)
            rest[step] = False
            new_left, new_right = np.concatenate([a, at + hit]), np.concatenate([at, b])
            new_bounds = (self.peaks(new_left, new_right)[1] * times).sum(1)
            low = np.concatenate([low[rest], begin, middle + 1])
            left, right = np.concatenate([left[rest], new_left]), np.concatenate([right[rest], new_right])
            bounds = np.concatenate([bounds[rest], new_bounds])
            # An interval with an equal bound matters only if it holds a smaller id.
            least_id = self.doc_ids[np.minimum(low, len(self.doc_ids) - 1)]
            within = (bounds > 0) & ((bounds > scores[-1]) | ((bounds == scores[-1]) & (least_id < ids[-1])))
            low, left, right, bounds = low[within], left[within], right[within], bounds[within]
        return scores, ids


def _searched(weights: np.ndarray, n_documents: int, n_all_terms: int, queries: list[tuple[np.ndarray, np.ndarray]], top: int):
    """The best documents of a task's postings for each of ``queries`` (its terms and their frequencies)."""

    def index(held: list[pa.RecordBatch]) -> Postings:
        table = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()
        terms, times = (table.column(name).combine_chunks() for name in ("terms", "times"))
        document = np.repeat(np.arange(table.num_rows), np.diff(terms.offsets.to_numpy()))
        length = (100 - LENGTH_PERCENT) + LENGTH_PERCENT * table.column("n_terms").to_numpy() * n_documents // n_all_terms
        term, times = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy()
        value = weights[term] * (PARTS * times // (1000 * times + SATURATION * length[document]))
        return Postings(table.column("doc_id").to_numpy(), document, term, value, len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.zeros((len(queries), top), np.int64)
        ids = np.full((len(queries), top), _NOBODY)

        def search(held: list[pa.RecordBatch]) -> None:
            postings = index(held)
            for i, (terms, times) in enumerate(queries):
                scores[i], ids[i] = postings.search(terms, times, scores[i], ids[i])

        held, size = [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                held.append(whole.slice(at, 1024))
                size += len(held[-1].column("terms").flatten())
                if size >= SHARD_POSTINGS:
                    search(held)
                    held, size = [], 0
        if size:
            search(held)
        query, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[query, place]), pa.array(scores[query, place])],
                                         ["place", "doc_id", "score"])

    return run


def _best_of_block(docs: DataFrame, terms: pd.DataFrame, top: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents of every task for the queries of ``terms``."""
    spark = docs.sparkSession
    vocabulary, term = np.unique(terms["term"].to_numpy(np.int64), return_inverse=True)
    known = spark.sparkContext.broadcast(vocabulary)
    postings = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _postings_of(known.value)(batches),
        "doc_id long, n_terms long, terms array<int>, times array<long>"), "postings")
    n_documents, n_all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for place, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[place] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    names, query = np.unique(terms["query"].to_numpy(np.int64), return_inverse=True)
    order = np.argsort(query, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(query[order])) + 1)
    asked = spark.sparkContext.broadcast((weights, [(term[p], terms["times"].to_numpy(np.int64)[p]) for p in parts]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _searched(asked.value[0], n_documents, n_all_terms, asked.value[1], top)(batches)

    found = postings.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "place long, doc_id long, score long")
    named = spark.createDataFrame(pd.DataFrame({"place": np.arange(len(names)), "query": names}), "place long, query long")
    return found.join(named, "place").select("query", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of highest score above 0 for each row of ``queries``.

    ``docs`` has ``doc_id`` (a long) and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are ignored.
    Equal scores go by the smaller doc_id. A null text has no terms. Documents without a doc_id count in the statistics
    but are not found. Repeated documents are found as often as they stand there; repeated queries are answered once.
    Terms are told apart by 64-bit hashes. Queries go to the tasks in blocks of about BLOCK_BYTES of text.
    """
    asked = stored(queries.select("item_id", "text", F.xxhash64("item_id", "text").alias("query")).dropDuplicates(["query"]),
                   "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod("query", F.lit(blocks)) == block).select("query", "text")
        terms = part.mapInArrow(_terms, "query long, term long, times long").toPandas()
        if len(terms):
            hits = _best_of_block(docs, terms, top)
            found = hits if found is None else found.unionAll(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(asked, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(docs, items)
