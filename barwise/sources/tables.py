"""Stored tables: reading and writing Parquet folders, JDBC tables and SQL results.

A *table folder* holds one Parquet dataset per table, named ``<name>.parquet``.
Writers replace or append; an empty replace still leaves a readable table with
the frame's columns, so downstream readers never fail on a missing schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class TableFolder:
    """The market tables of one folder, read lazily as Parquet.

    Reading is cheap (a file listing); Catalyst prunes columns and pushes filters
    into each scan, so callers select only what they use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(self.path(name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path``."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_table(
    spark: SparkSession,
    source: str | None,
    query: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stored table or the result of a SQL query as a frame.

    * ``jdbc:...`` URLs read through Spark's JDBC source: ``query`` runs remotely,
      otherwise ``options`` must name ``dbtable`` (and, for parallel reads,
      ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``).
    * Any other ``source`` is a Parquet path.
    * With ``source=None``, ``query`` runs as Spark SQL over registered views.
    """
    opts = dict(options or {})
    if source is None:
        if query is None:
            raise ValueError("either a source or a query is required")
        return spark.sql(query)
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source)
        if query is not None:
            reader = reader.option("query", query)
        return reader.options(**opts).load()
    df = spark.read.options(**opts).parquet(source)
    if query is not None:
        df.createOrReplaceTempView("source_table")
        return spark.sql(query)
    return df


def write_table(
    df: DataFrame,
    target: str,
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Replace (``overwrite``) or ``append`` a table at ``target``.

    ``jdbc:...`` targets need ``dbtable`` in ``options``.  Replacing with an empty
    frame keeps the columns: Parquet writes a schema-only file, JDBC truncates.
    Never replace a table the frame is still reading: write a new path instead.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    opts = dict(options or {})
    if target.startswith("jdbc:"):
        writer = df.write.format("jdbc").option("url", target).mode(mode)
        if mode == "overwrite":
            writer = writer.option("truncate", "true")
        writer.options(**opts).save()
        return
    writer = df.write.mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def replace_and_read(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` with ``df`` and return the stored table.

    Reading the written files back cuts the lineage, so later steps do not
    recompute ``df`` and an executor loss restarts from the stored files.
    """
    write_table(df, target, "overwrite")
    return df.sparkSession.read.parquet(target)
