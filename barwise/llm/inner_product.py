"""Exact search for the largest inner products with a ball tree per shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.shard_search import Best, Search, top_matches, usable

LEAF_ROWS = 128
TOP = 5
QUERY_EVERY = 50
SCALE = 256


@dataclass
class Ball:
    """Rows within ``radius`` of ``center``; either a leaf with ``rows`` or an inner node with two children."""

    center: np.ndarray
    radius: float
    least_id: int
    rows: np.ndarray
    children: tuple[Ball, Ball] | None


def ball_tree(ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Halve the rows along the line between two far points until they fit in a leaf; equal vectors split by id."""
    rows = np.argsort(ids, kind="stable") if rows is None else rows
    own = vectors[rows]
    center = own.mean(0)
    apart = np.linalg.norm(own - center, axis=1)
    children = None
    if len(rows) > LEAF_ROWS:
        far = own[apart.argmax()]
        other = own[np.linalg.norm(own - far, axis=1).argmax()]
        order = np.argsort(own @ (other - far), kind="stable")
        half = len(rows) // 2
        children = tuple(ball_tree(ids, vectors, rows[np.sort(part)]) for part in (order[:half], order[half:]))
    return Ball(center, float(apart.max()), int(ids[rows].min()), rows, children)


def product_index(ids: np.ndarray, vectors: np.ndarray) -> Search:
    """Branch and bound: no product of a query with a ball exceeds that with its center plus radius times length.

    A block of queries goes down the tree together, the child with the higher bounds first; queries drop out of a branch
    once it can't improve their matches. Products are exact integers: in doubles where all sums stay below 2**53.
    """
    tree, largest = ball_tree(ids, vectors), np.abs(vectors).max()

    def search(queries: np.ndarray, best: Best) -> None:
        reach, everyone = np.linalg.norm(queries, axis=1), np.arange(len(queries))
        number = float if queries.shape[1] * np.abs(queries).max() * largest < 2**53 else np.int64
        asked = queries.astype(number, copy=False)

        def bounds(ball: Ball, rows: np.ndarray) -> np.ndarray:
            highest = queries[rows] @ ball.center + reach[rows] * ball.radius
            return np.ceil(highest + 1e-9 * (1 + np.abs(highest) + reach[rows] * ball.radius))

        def visit(ball: Ball, rows: np.ndarray, highest: np.ndarray) -> None:
            rows = best.within_reach(rows, highest, ball.least_id)
            if len(rows) == 0:
                return
            if ball.children is None:
                products = asked[rows] @ vectors[ball.rows].astype(number, copy=False).T
                best.add(rows, products.astype(np.int64), ids[ball.rows])
                return
            ahead = [(bounds(child, rows), i) for i, child in enumerate(ball.children)]
            for highest, i in sorted(ahead, key=lambda b: -b[0].mean()):
                visit(ball.children[i], rows, highest)

        visit(tree, everyone, bounds(tree, everyone))

    return search


def nearest_by_product(embeddings: DataFrame, top: int = TOP, query_every: int = QUERY_EVERY) -> DataFrame:
    """``query_id, rank, vec_id, score``: the highest integer inner products of each query row with all other rows.

    Components x count as floor(256 * x). Queries are the rows whose vec_id is divisible by ``query_every``. Vectors that
    are null or hold null or non-finite components take no part, nor do rows without vec_id; vectors of different
    lengths have no product. Products must fit in 64 bits. Ties go to the smaller vec_id. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    vectors = embeddings.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))
    return top_matches(vectors, F.col("vec_id") % query_every == 0, product_index, top, "long")


def product_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each query vector's five rows of highest inner product."""
    return nearest_by_product(spark.read.parquet(f"{folder}/embeddings.parquet"))
