"""Mixing the sources of a corpus to target weights, in words.

Every source gets a target. A target above the source's size takes the whole source once or twice first; the rest is
sampled without replacement by exponential keys that better documents draw smaller, taken in the order of the keys
until the words are reached. Everything is built-in DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Words in the mix for each word of the corpus, and at most for each word of a source.
SHARE = 1.5
MOST_EPOCHS = 2
# How much likelier a document of known good or bad quality is drawn than one without a label.
GOOD, BAD = 2.0, 0.5
BUCKET_DOCUMENTS = 5000


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, place, documents, source_size, target`` of each source of ``sized`` (``source, size``).

    Sources in order of code points, null last, take the weights in turn. No target exceeds MOST_EPOCHS times its
    source; what is cut off goes to the others by weight. With the sources in order of the level at which they fill
    up, the common level is the largest that any number of full sources leaves. Only one row a source meets here.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("place", place)
    sources = sources.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1),
        "most": MOST_EPOCHS * F.col("source_size").cast("double")})
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "place")
    all_rows = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (SHARE * F.sum("source_size").over(all_rows) - full) / open_weight
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
    target = F.least("most", F.col("level") * F.col("weight"))
    return sources.select("source", "place", "documents", "source_size", target.alias("target"))


def document_key() -> Column:
    """A document's identity in a draw: repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def mixed(docs: DataFrame, quality: DataFrame | None = None) -> DataFrame:
    """How often the mix takes each document: ``doc_id, document_key, source, size, source_size, target, copies``.

    ``quality`` has ``doc_id, quality`` (1 good, 0 bad); a doc_id rated more than once counts as good if any row says
    so. The draw depends on doc_id and text only, so reruns agree. A null or blank text has size 0 and adds nothing.
    A null source is a source of its own. Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
                        .alias("size"), document_key().alias("document_key"))
    likelihood = F.lit(1.0)
    if quality is not None:
        rated = quality.groupBy("doc_id").agg(F.max("quality").alias("quality"))
        sized = sized.join(rated, "doc_id", "left")
        likelihood = F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, BAD).otherwise(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64("document_key"), 11) + 0.5) / float(1 << 53)
    sized = stored(sized.select("doc_id", "source", "size", "document_key", (-F.log(uniform) / likelihood).alias("key")),
                   "sized_documents")
    sources = source_targets(sized)
    # Keys are cut into buckets of about BUCKET_DOCUMENTS, so that no source is sorted in one task.
    drawn = sized.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    bucket = F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("documents") / BUCKET_DOCUMENTS))
    drawn = drawn.withColumn("bucket", bucket)
    totals = drawn.groupBy("place", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("place", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("place", "bucket").orderBy("key", "document_key").rowsBetween(
        Window.unboundedPreceding, 0)
    drawn = drawn.withColumn("until", F.sum("size").over(inside)).join(totals, ["place", "bucket"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    # The last document is taken if more than half of it fits.
    fits = F.col("earlier") + F.col("until") - F.col("size") / 2 < rest
    copies = F.when(F.col("size") > 0, epochs + fits.cast("int")).otherwise(0)
    return drawn.select("doc_id", "document_key", "source", "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document, drawn by the quality labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return mixed(docs, labels).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).cast("long").alias("taken"))
