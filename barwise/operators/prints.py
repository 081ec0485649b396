"""Trade prints against the minute bars before them, and the prices they were traded at.

The busiest ticker holds a large part of all prints, so no step gathers a ticker: prints meet bars in short pieces of
time, and price distributions are kept as small summaries that merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import to_date, utc_date

# Prints and bars of a ticker meet in pieces of this many minutes.
PIECE_MINUTES = 15
_MINUTE = 60_000_000
# Size of a price summary: the share of prints below a quantile is off by less than 0.005.
SUMMARY_SIZE = 1024
SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def print_deviations(prints: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """``print_id, ticker, ts, price, bar_ts, bar_close, deviation``: each print against the newest bar ended by then.

    ``minute_bars`` holds one bar per ``(ticker, ts)``. A bar has ended a minute after its ``ts``; it may lie in an earlier
    session. Bars and prints are sorted together within each piece of a ticker's time, and every piece starts with the
    last bar of the pieces before it, which a window over one row per piece carries on.
    """
    piece = F.floor(F.col("at") / (PIECE_MINUTES * _MINUTE)).alias("piece")
    asked = prints.withColumn("at", F.unix_micros("ts")).select(
        "ticker", piece, "at", F.lit(1).alias("is_print"), F.struct("print_id", "ts", "price").alias("print"))
    bars = minute_bars.withColumn("at", F.unix_micros("ts") + _MINUTE).select(
        "ticker", piece, "at", F.lit(0).alias("is_print"), F.struct("ts", "close").alias("bar"))

    last = bars.groupBy("ticker", "piece").agg(
        F.max_by("bar.ts", "at").alias("ts"), F.max_by("bar.close", "at").alias("close"))
    earlier = Window.partitionBy("ticker").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = last.join(asked.select("ticker", "piece").distinct(), ["ticker", "piece"], "full_outer")
    bar = F.when(F.col("ts").isNotNull(), F.struct("ts", "close"))
    carried = pieces.select("ticker", "piece", F.lit(0).cast("long").alias("at"), F.lit(0).alias("is_print"),
                            F.last(bar, ignorenulls=True).over(earlier).alias("bar"))

    events = bars.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("ticker", "piece").orderBy("at", "is_print").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    met = events.withColumn("bar", F.last("bar", ignorenulls=True).over(so_far)).where("is_print = 1")
    return met.select("print.print_id", "ticker", "print.ts", "print.price", F.col("bar.ts").alias("bar_ts"),
                      F.col("bar.close").alias("bar_close"),
                      (F.try_divide("print.price", "bar.close") - 1).alias("deviation"))


def price_summaries(prints: DataFrame) -> DataFrame:
    """``ticker, trade_date, trades, prices``: a mergeable quantile sketch of each ticker's prices on each UTC date."""
    return prints.where(~F.isnan("price")).groupBy("ticker", utc_date("ts").alias("trade_date")).agg(
        F.count("price").alias("trades"), F.kll_sketch_agg_double("price", F.lit(SUMMARY_SIZE)).alias("prices"))


def price_distribution(summaries: DataFrame, from_date: dt.date | str, to_date_: dt.date | str) -> DataFrame:
    """``ticker, trades, p05 ... p95``: below which prices 5 to 95% of a ticker's prints lie, from stored summaries alone.

    Both dates are included. Each value is a price that occurred, and the values never fall from one share to the next.
    """
    days = summaries.where(F.col("trade_date").between(F.lit(to_date(from_date)), F.lit(to_date(to_date_))))
    merged = days.groupBy("ticker").agg(F.sum("trades").alias("trades"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select("ticker", "trades", *(
        F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in SHARES.items()))
