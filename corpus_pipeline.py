"""A training corpus from raw documents: filtered, deduplicated, mixed and encoded.

Each stage works on all that the one before kept. ``run`` writes every stage as a table and reads it back, so a lost
executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.byte_pairs import encoded
from barwise.llm.near_duplicates import near_duplicates
from barwise.llm.repeated_passages import without_repeats
from barwise.llm.source_mix import document_key, mixed
from barwise.llm.storage import stored
from barwise.llm.toxicity import train, without_toxic


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for the names of columns that no stage reads, so that none clashes with a stage's own."""
    read = ("doc_id", "text", "lang", "source")
    return docs.toDF(*(name if name in read else f"column_{i}" for i, name in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject; it is trained on the folder's labels."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return without_toxic(_numbered(docs), model).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest doc_id; of repeated rows one stays.

    Rows without doc_id stay, near-duplicates of each other too, unless their group has a row with one.
    """
    rows = _numbered(docs)
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    names = rows.columns
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("source", "lang")
    return rows.withColumn("copy", F.row_number().over(same)).where("copy = 1").select(names).toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; a character cut in two becomes a replacement mark."""
    rows = _numbered(docs)
    left = without_repeats(rows).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    left = left.select(rows.columns).toDF(*docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: none, one or two rows each."""
    drawn = mixed(docs, spark.read.parquet(f"{folder}/labels.parquet")).where("copies > 0")
    drawn = drawn.groupBy("document_key").agg(F.max("copies").cast("int").alias("copies"))
    rows = _numbered(docs)
    taken = rows.withColumn("document_key", document_key()).join(drawn, "document_key")
    taken = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(rows.columns).toDF(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return encoded(docs).select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the encoded corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
