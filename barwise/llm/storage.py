"""Intermediate tables of a job, written once and read back by every later step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwise.session import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet in a new folder of the session's shared folder and return the stored table.

    It cuts the lineage: later steps neither repeat the work nor depend on the executors that did it.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
