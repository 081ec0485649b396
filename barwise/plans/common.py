"""Shared pieces of the named jobs: the table folder, defaults and cleaned inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import to_date
from barwise.operators.bars import clean_daily_bars, fund_universe, listed_universe
from barwise.session import snapshot_folder
from barwise.sources.tables import TableFolder

# The session the jobs evaluate: decisions are made as of this date, never the wall clock.
AS_OF = dt.date(2024, 12, 31)
# The run time stamped on log rows: the end of the regular session on AS_OF, in UTC.
RUN_TS = dt.datetime(2024, 12, 31, 21, 0, 0, tzinfo=dt.timezone.utc)


def tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def clean_bars(t: TableFolder, upto=None, after=None, tickers: DataFrame | None = None) -> DataFrame:
    """Clean daily bars, optionally only dates ``<= upto`` and ``> after`` and only ``tickers``.

    The date range and the ticker set are applied to the stored rows before
    cleaning (a day's winner depends on nothing else), so dates reach the Parquet
    scan as pushed filters and only the wanted tickers are sorted.
    """
    rows = t.daily_bars
    if tickers is not None:
        rows = rows.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    if upto is not None:
        rows = rows.where(F.col("trade_date") <= F.lit(to_date(upto)))
    if after is not None:
        rows = rows.where(F.col("trade_date") > F.lit(to_date(after)))
    return clean_daily_bars(rows)


def universe(t: TableFolder) -> DataFrame:
    return listed_universe(t.listings)


def funds(t: TableFolder) -> DataFrame:
    return fund_universe(t.listings)


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's written tables."""
    return snapshot_folder(spark, job)
