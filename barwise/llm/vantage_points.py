"""Nearest neighbours by cosine with a vantage-point tree per shard."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.shard_search import Best, Search, top_matches, usable

LEAF_ROWS = 128
TOP = 5
QUERY_EVERY = 50
# How much sooner branches are cut than the triangle inequality allows; 1 is an exact search.
RELAXATION = 1.15


@dataclass
class Vantage:
    """Rows ``near`` to and ``far`` from a point, split at distance ``middle``; a leaf only has ``rows``."""

    rows: np.ndarray
    point: np.ndarray | None = None
    near: Vantage | None = None
    far: Vantage | None = None
    near_most: float = 0.0
    far_least: float = 0.0


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * (a @ b)))


def vantage_tree(units: np.ndarray, rows: np.ndarray) -> Vantage:
    """Halve the rows by their distance to the one that is farthest from the first, until they fit in a leaf."""
    if len(rows) <= LEAF_ROWS:
        return Vantage(rows)
    point = units[rows[_distances(units[rows], units[rows[0]]).argmax()]]
    apart = _distances(units[rows], point)
    order = np.argsort(apart, kind="stable")
    near, far = order[: len(rows) // 2], order[len(rows) // 2 :]
    return Vantage(rows, point, vantage_tree(units, rows[near]), vantage_tree(units, rows[far]),
                   float(apart[near].max()), float(apart[far].min()))


def cosine_index(relaxation: float, ids: np.ndarray, vectors: np.ndarray) -> Search:
    """Search the tree with a whole block of queries, nearer side first.

    No row of a side is nearer to a query than the gap between the query's distance to the point and the side's range of
    distances. A side is skipped once ``relaxation`` times that gap exceeds the distance of the k-th match.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    tree = vantage_tree(vectors / lengths[:, None], np.arange(len(ids)))

    def search(queries: np.ndarray, best: Best) -> None:
        asked_lengths = np.linalg.norm(queries, axis=1)
        asked = queries / asked_lengths[:, None]

        def visit(node: Vantage, rows: np.ndarray, gap: np.ndarray) -> None:
            kth = np.sqrt(np.maximum(0.0, 2 - 2 * np.maximum(best.scores[rows, -1], -1.0)))
            rows = rows[relaxation * gap <= kth + 1e-7]
            if len(rows) == 0:
                return
            if node.point is None:
                scores = queries[rows] @ vectors[node.rows].T / (asked_lengths[rows, None] * lengths[node.rows])
                best.add(rows, scores, ids[node.rows])
                return
            apart = _distances(asked[rows], node.point)
            sides = [(node.near, np.maximum(0.0, apart - node.near_most)),
                     (node.far, np.maximum(0.0, node.far_least - apart))]
            for side, gap in sorted(sides, key=lambda s: s[1].mean()):
                visit(side, rows, gap)

        visit(tree, np.arange(len(queries)), np.zeros(len(queries)))

    return search


def nearest_by_cosine(embeddings: DataFrame, top: int = TOP, query_every: int = QUERY_EVERY,
                      relaxation: float = RELAXATION) -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows of largest cosine found for each query row among all other rows.

    Queries are the rows whose vec_id is divisible by ``query_every``. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without vec_id; vectors of different lengths have no cosine. Ties go
    to the smaller vec_id. Other columns are ignored.
    """
    vectors = embeddings.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    index = functools.partial(cosine_index, relaxation)
    return top_matches(vectors, F.col("vec_id") % query_every == 0, index, top)


def cosine_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each query vector's five nearest rows by cosine."""
    return nearest_by_cosine(spark.read.parquet(f"{folder}/embeddings.parquet"))
