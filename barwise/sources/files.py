"""File sources: per-ticker daily CSV files, last-trade CSV files and wide bar panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import as_double, as_long

# The header a per-ticker daily CSV file must carry: nine columns, newest line first.
DAILY_CSV_COLUMNS = [
    "timestamp", "open", "high", "low", "close",
    "adjusted_close", "volume", "dividend_amount", "split_coefficient",
]


def _daily_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every ``*.csv`` file in ``folder``, with its file name and field list."""
    lines = spark.read.option("pathGlobFilter", "*.csv").text(folder)
    # Spark writes one file per name as a folder ``file_name=NAME``, which it reads back as a column.
    name = F.col("file_name").cast("string") if "file_name" in lines.columns else F.col("_metadata.file_name")
    return lines.select(name.alias("file_name"), F.split(F.col("value"), ",", -1).alias("fields"))


def read_daily_csv(spark: SparkSession, folder: str, latest_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per-ticker daily CSV files to long bar rows, and the list of rejected files.

    A file is accepted when its header line has exactly the nine columns of
    :data:`DAILY_CSV_COLUMNS`; the ticker is the file name without ``.csv``.
    Folders named ``file_name=SYM.csv``, as Spark writes them, count as the file they name.
    With ``latest_only``, only each file's newest line is kept.  Files are read as
    text in parallel; the header check is a one-row-per-file aggregate.
    """
    lines = _daily_lines(spark, folder)
    is_header = F.trim(F.col("fields")[0]) == "timestamp"
    headers = (
        lines.where(is_header)
        .groupBy("file_name")
        .agg(F.max(F.size("fields")).alias("header_columns"))
    )
    files = lines.select("file_name").distinct()
    checked = files.join(headers, "file_name", "left")
    good = checked.where(F.col("header_columns") == len(DAILY_CSV_COLUMNS)).select("file_name")
    rejected = checked.where(
        F.col("header_columns").isNull() | (F.col("header_columns") != len(DAILY_CSV_COLUMNS))
    ).select("file_name", "header_columns")

    f = F.col("fields")
    bars = (
        lines.where(~is_header)
        .join(good, "file_name", "left_semi")
        .select(
            F.regexp_replace("file_name", r"\.csv$", "").alias("ticker"),
            F.trim(f[0]).try_cast("date").alias("trade_date"),
            as_double(f[1]).alias("open"),
            as_double(f[2]).alias("high"),
            as_double(f[3]).alias("low"),
            as_double(f[4]).alias("close"),
            as_long(F.nullif(F.trim(f[6]), F.lit(""))).alias("volume"),
        )
        .where(F.col("trade_date").isNotNull())
    )
    if latest_only:
        payload = F.struct("trade_date", "open", "high", "low", "close", "volume")
        bars = bars.groupBy("ticker").agg(F.max_by(payload, "trade_date").alias("b")).select("ticker", "b.*")
    return bars, rejected


def read_constituents(spark: SparkSession, path: str, symbol_column: str = "Symbol") -> DataFrame:
    """A constituents CSV (with a header naming ``symbol_column``) as a ``symbol`` column.

    Feed the result to :func:`barwise.sources.loads.load_universe`, which cleans,
    deduplicates and caps it.
    """
    raw = spark.read.csv(path, header=True)
    return raw.select(F.col(f"`{symbol_column}`").alias("symbol"))


LAST_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)


def read_last_trades(spark: SparkSession, path: str) -> DataFrame:
    """Five-column last-trade CSV, read by position: ticker, price, size, time (epoch ms), seq."""
    raw = spark.read.csv(path, header=True, schema=LAST_TRADE_SCHEMA, enforceSchema=True)
    return raw.select("ticker", "price", "size", F.timestamp_millis("time").alias("time"), "seq")


def unpivot_bars(wide: DataFrame, time_col: str = "ts") -> DataFrame:
    """A wide panel (``ts`` and one OHLCV struct column per ticker) to long rows.

    Each non-null cell becomes one (ticker, ts, open, high, low, close, volume) row.
    """
    tickers = [c for c in wide.columns if c != time_col]
    if not tickers:
        raise ValueError("the panel has no ticker columns")
    # Tickers may hold dots (share classes such as BRK.B): quote each name as a column.
    cells = [F.col("`" + c.replace("`", "``") + "`") for c in tickers]
    long = wide.unpivot([F.col(time_col)], cells, "ticker", "bar")
    return long.where(F.col("bar").isNotNull()).select(
        "ticker",
        F.col(time_col).alias("ts"),
        F.col("bar.open").cast("double").alias("open"),
        F.col("bar.high").cast("double").alias("high"),
        F.col("bar.low").cast("double").alias("low"),
        F.col("bar.close").cast("double").alias("close"),
        F.col("bar.volume").cast("long").alias("volume"),
    )
