"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.storage import stored


def _starred(links: DataFrame, large: bool) -> DataFrame:
    """One star step: every node hands its neighbours (only larger ones, or only smaller ones) to the smallest."""
    around = links.select(F.col("node").alias("at"), F.col("root").alias("to"))
    if large:
        around = around.unionAll(links.select(F.col("root").alias("at"), F.col("node").alias("to")))
    least = around.groupBy("at").agg(F.min("to").alias("least"))
    least = least.select("at", F.least("at", "least").alias("least"))
    moved = around.join(least, "at")
    if large:
        moved = moved.where(F.col("to") > F.col("at")).select(F.col("to").alias("node"), F.col("least").alias("root"))
    else:
        moved = moved.select(F.col("to").alias("node"), F.col("least").alias("root")).unionAll(
            least.select(F.col("at").alias("node"), F.col("least").alias("root")))
    return moved.where(F.col("node") > F.col("root")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots: root is the smallest node it can reach.

    ``links`` has two long columns, in either order. Alternating star steps keep the number of links from growing
    and end after about log(nodes) rounds; each round is a stored table, and no neighbourhood is gathered in a task.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    links = stored(links.where(F.col("node") > F.col("root")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
        links = stored(_starred(_starred(links, large=True), large=False), "links")
