"""Exact or approximate nearest rows of a query set, searched shard by shard.

Rows are dealt into shards. Each query first searches the shard that it lies in; the score of its k-th match there then
starts off its search of all other shards, where only better rows count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.storage import stored

SHARD_ROWS = 16_384
NOBODY = np.iinfo(np.int64).max
# The score of no match, by the type of scores.
LOWEST = {"double": float("-inf"), "long": int(np.iinfo(np.int64).min)}


class Best:
    """The best matches so far of each query in a block: highest score first, then the smallest id."""

    def __init__(self, query_ids: np.ndarray, top: int, scores: np.ndarray, ids: np.ndarray,
                 lowest: float) -> None:
        """``scores`` and ``ids`` are each query's k-th match from elsewhere; only better ones are of interest."""
        self.query_ids = query_ids
        self.lowest = lowest
        self.scores = np.repeat(scores[:, None], top, 1)
        self.ids = np.repeat(ids[:, None], top, 1)
        self.own = np.zeros((len(query_ids), top), bool)

    def within_reach(self, rows: np.ndarray, bounds: np.ndarray, least_id: int) -> np.ndarray:
        """Which of ``rows`` a node may still improve, given an upper bound of its scores and its smallest id."""
        last, last_id = self.scores[rows, -1], self.ids[rows, -1]
        return rows[(bounds > last) | ((bounds == last) & (least_id < last_id))]

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take ``scores`` of all ``ids`` for ``rows``; a query is never its own match."""
        scores = np.where(self.query_ids[rows, None] == ids, self.lowest, scores)
        top = self.scores.shape[1]
        scores = np.concatenate([self.scores[rows], scores], 1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], 1)
        own = np.concatenate([self.own[rows], np.ones((len(rows), ids.shape[1] - top), bool)], 1)
        order = np.lexsort((-ids, scores))[:, ::-1][:, :top]
        for name, values in (("scores", scores), ("ids", ids), ("own", own)):
            getattr(self, name)[rows] = np.take_along_axis(values, order, 1)


# Updates the best matches of a block of query vectors from one shard.
Search = Callable[[np.ndarray, Best], None]
# Makes the search of a shard from its ids and vectors.
Index = Callable[[np.ndarray, np.ndarray], Search]


def _hits(queries: DataFrame, rows: DataFrame, index: Index, top: int, score_type: str) -> DataFrame:
    """Matches of each query in the shard it is sent to.

    A shard's rows reach a task before its queries do, so its index is built once and the queries, however many, stream
    past it in blocks.
    """
    lowest = LOWEST[score_type]

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, search = None, [], None
        for batch in batches:
            for (*key, asks), part in batch.groupby(["length", "shard", "asks"]):
                if key != shard:
                    shard, parts, search = key, [], None
                if not asks:
                    parts.append((part.vec_id.to_numpy(), np.stack(part.vector)))
                    continue
                if not parts and search is None:
                    continue
                if search is None:
                    search = index(*map(np.concatenate, zip(*parts)))
                    parts = []
                best = Best(part.vec_id.to_numpy(), top, part.last_score.to_numpy(), part.last_id.to_numpy(), lowest)
                search(np.stack(part.vector), best)
                at, place = np.nonzero(best.own & (best.scores > lowest))
                yield pd.DataFrame({"query": part["query"].to_numpy()[at], "query_id": best.query_ids[at],
                                    "vec_id": best.ids[at, place], "score": best.scores[at, place]})

    names = ["length", "shard", "asks", "vec_id", "vector", "query", "last_score", "last_id"]
    nothing = {"asks": F.lit(False), "query": F.lit(0).cast("long"), "last_score": F.lit(lowest).cast(score_type),
               "last_id": F.lit(int(NOBODY))}
    both = rows.withColumns(nothing).select(names).unionAll(queries.withColumn("asks", F.lit(True)).select(names))
    return both.repartition("length", "shard").sortWithinPartitions("length", "shard", "asks").mapInPandas(
        match, f"query long, query_id long, vec_id long, score {score_type}")


def _ranked(hits: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_matches(vectors: DataFrame, is_query: Column, index: Index, top: int, score_type: str = "double") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``top`` best rows of each query row, ties to the smaller vec_id.

    ``vectors`` has ``vec_id, vector``. Only vectors of one length meet. Rows that share a query's vec_id are no
    matches of it; a query row that is repeated exactly is answered once. Scores are ``double`` or ``long``.
    """
    vectors = vectors.withColumns({"length": F.size("vector"), "query": F.xxhash64("vec_id", "vector")})
    asked = stored(vectors.where(is_query).dropDuplicates(["query"]), "queries")
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    vectors = vectors.drop("query").withColumn("shard", home)
    nothing = {"last_score": F.lit(LOWEST[score_type]).cast(score_type), "last_id": F.lit(int(NOBODY))}
    hits = stored(_hits(asked.withColumns({"shard": home, **nothing}), vectors, index, top, score_type), "home_matches")
    if shards > 1:
        last = _ranked(hits, top).where(F.col("rank") == top).select(
            "query", F.col("score").alias("last_score"), F.col("vec_id").alias("last_id"))
        away = asked.withColumn("home", home).join(last, "query", "left").withColumns({
            "last_score": F.coalesce("last_score", nothing["last_score"]),
            "last_id": F.coalesce("last_id", nothing["last_id"]),
            "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))}).where("shard != home")
        hits = hits.unionAll(_hits(away, vectors, index, top, score_type))
    return _ranked(hits, top).select("query_id", "rank", "vec_id", "score")


def usable(embedding: str) -> Column:
    """Whether a vector has components, all of them present and finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(embedding).isNotNull() & (F.size(embedding) > 0) & finite, F.lit(False))
