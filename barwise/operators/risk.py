"""What present holdings could lose in one day, by how their prices moved together over the trailing year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import as_long, to_date, year_before

# An open this far below or above the previous close comes from a split, not from trading.
SPLIT_BELOW, SPLIT_ABOVE = 0.55, 1.8
# The share of worst sessions that the risk is read from, in percent.
WORST_PERCENT = 5


def yearly_moves(bars: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``ticker, last_close, moves``: the newest close and the trailing year's (trade_date, move) pairs.

    A move is the close's change from the previous bar's close, or from the same bar's open after a split. ``bars`` are
    clean bars up to ``as_of``. An array holds one year of sessions, so it stays small however long the history is.
    """
    end = to_date(as_of)
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    split = (F.col("open") <= SPLIT_BELOW * F.col("before")) | (F.col("open") >= SPLIT_ABOVE * F.col("before"))
    base = F.when(split, F.col("open")).otherwise(F.col("before"))
    move = F.when(F.col("before").isNotNull() & (base > 0), F.col("close") / base - 1)
    in_year = move.isNotNull() & (F.col("trade_date") > F.lit(year_before(end))) & (F.col("trade_date") <= F.lit(end))
    pairs = F.collect_list(F.when(in_year, F.struct("trade_date", move.alias("move"))))
    return bars.withColumn("before", before).groupBy("ticker").agg(
        F.max_by("close", "trade_date").alias("last_close"), pairs.alias("moves"))


def valued_holdings(positions: DataFrame, moves: DataFrame) -> DataFrame:
    """``account, value, moves`` of every position in each account's latest snapshot; ``value`` is null without a price."""
    latest = positions.groupBy("account").agg(F.max("snapshot_at").alias("snapshot_at"))
    held = positions.join(latest, ["account", "snapshot_at"], "left_semi").select(
        "account", F.col("symbol").alias("ticker"), as_long("qty").alias("qty"))
    return held.join(moves, "ticker", "left").select(
        "account", (F.col("qty") * F.col("last_close")).alias("value"), "moves")


def portfolio_risk(holdings: DataFrame, sessions: DataFrame) -> DataFrame:
    """``account, holdings, unpriced, net_value, value_at_risk, expected_loss, worst_day``, one row per account.

    Each of the ``sessions`` (one ``trade_date`` column, a year at most) is replayed on the present holdings. The value
    at risk is the loss on the best of the worst 5% of sessions, the expected loss their mean loss. A holding without a
    price that day doesn't move.
    """
    priced = F.col("value").isNotNull()
    totals = holdings.groupBy("account").agg(
        F.count_if(priced).alias("holdings"), F.count_if(~priced).alias("unpriced"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("net_value"))
    # Every account gets every session, also those on which none of its holdings moved.
    days = sessions.agg(F.collect_set("trade_date")).scalar()
    still = totals.select("account", F.explode(days).alias("trade_date"), F.lit(0.0).alias("gain"))
    moved = holdings.where(priced).select("account", "value", F.inline("moves")).select(
        "account", "trade_date", (F.col("value") * F.col("move")).alias("gain"))
    results = still.unionAll(moved).groupBy("account", "trade_date").agg(F.sum("gain").alias("gain"))
    ordered = results.groupBy("account").agg(F.array_sort(F.collect_list(F.struct("gain", "trade_date"))).alias("days"))
    count = F.ceil(F.size("days") * WORST_PERCENT / 100).cast("int")
    worst = ordered.select("account", F.slice("days", 1, count).alias("worst"))
    mean = F.aggregate("worst", F.lit(0.0), lambda total, day: total + day.gain) / F.size("worst")
    return totals.join(worst, "account", "left").select(
        "account", "holdings", "unpriced", "net_value", (0.0 - F.element_at("worst", -1).gain).alias("value_at_risk"),
        (0.0 - mean).alias("expected_loss"), F.element_at("worst", 1).trade_date.alias("worst_day"))
