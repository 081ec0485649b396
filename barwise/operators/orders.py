"""Orders as rows: sizing, funding against buying power, closing and rebalancing.

Nothing here contacts a broker; each operator returns the orders it would send.
Per-account running totals are windows partitioned by account and ordered by
priority; a window frame from the partition start is computed incrementally,
so a large account streams through one sorted pass rather than being held whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FUNDED_COLUMNS = [
    "account", "ticker", "side", "strategy", "price", "current_price", "qty", "priority", "cumulative_cost",
]


def order_quantity(price: Column, max_shares: int = 500, max_value: float = 5000.0) -> Column:
    """``max_shares``, unless that costs more than ``max_value``; then the whole part of ``max_value / price``."""
    return F.when(F.lit(float(max_shares)) * price <= F.lit(float(max_value)), F.lit(max_shares).cast("long")).otherwise(
        F.try_divide(F.lit(float(max_value)), price).cast("long")
    )


def size_orders(triggered: DataFrame, max_shares: int = 500, max_value: float = 5000.0) -> DataFrame:
    """``max_shares``, unless that costs more than ``max_value``; then the whole part of
    ``max_value / current_price``.  Orders of zero shares are dropped."""
    return (
        triggered.withColumn("qty", order_quantity(F.col("current_price"), max_shares, max_value))
        .where(F.col("qty") > 0)
        .select("account", "ticker", "side", "strategy", "price", "current_price", "qty")
    )


def order_priority(strategy: Column, side: Column) -> Column:
    """Funding priority: averages buy, averages sell, candles, bands buy, bands sell,
    breakouts buy, breakouts sell, then anything else."""
    is_avg = strategy.endswith("EMA") | strategy.endswith("SMA")
    return (
        F.when(is_avg & (side == "buy"), 1)
        .when(is_avg & (side == "sell"), 2)
        .when(strategy == "H/D", 3)
        .when((strategy == "BB") & (side == "buy"), 4)
        .when((strategy == "BB") & (side == "sell"), 5)
        .when((strategy == "Week") & (side == "buy"), 6)
        .when((strategy == "Week") & (side == "sell"), 7)
        .otherwise(8)
        .cast("int")
    )


def fund_orders(sized: DataFrame, accounts: DataFrame, as_written: bool = False) -> DataFrame:
    """Keep each account's orders, in priority order, until the running cost exceeds buying power.

    The first order that does not fit and every later one are dropped.  Orders of
    accounts without an account row are dropped.

    ``as_written=True`` applies the original script's literal test instead: within
    each (account, strategy, side) call, orders run by ticker while
    ``current_price + qty <= buying_power`` (power is never reduced), and the first
    failure ends that call only.
    """
    if as_written:
        return _fund_as_written(sized, accounts)
    w = Window.partitionBy("account").orderBy("priority", "ticker", "strategy", "side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    costed = sized.join(accounts.select("account", "buying_power"), "account", "inner").withColumns(
        {
            "priority": order_priority(F.col("strategy"), F.col("side")),
            "_cost": F.col("qty") * F.col("current_price"),
        }
    )
    running = costed.withColumn("cumulative_cost", F.sum("_cost").over(w))
    over = (F.col("cumulative_cost") > F.col("buying_power")).cast("int")
    return (
        running.withColumn("_failed", F.max(over).over(w))
        .where(F.col("_failed") == 0)
        .select(*FUNDED_COLUMNS)
    )


def _fund_as_written(sized: DataFrame, accounts: DataFrame) -> DataFrame:
    call = Window.partitionBy("account", "strategy", "side").orderBy("ticker").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    costed = sized.join(accounts.select("account", "buying_power"), "account", "inner").withColumns(
        {
            "priority": order_priority(F.col("strategy"), F.col("side")),
            "_cost": F.col("qty") * F.col("current_price"),
        }
    )
    fails = ((F.col("current_price") + F.col("qty")) > F.col("buying_power")).cast("int")
    return (
        costed.withColumn("_failed", F.max(fails).over(call))
        .withColumn("cumulative_cost", F.sum("_cost").over(call))
        .where(F.col("_failed") == 0)
        .select(*FUNDED_COLUMNS)
    )


def closing_orders(exits: DataFrame) -> DataFrame:
    """One order on the opposite side for the whole position, carrying the exit reason."""
    return exits.select(
        "trade_id",
        "account",
        "ticker",
        F.when(F.col("side") == "buy", "sell").otherwise("buy").alias("side"),
        F.abs("qty").cast("long").alias("qty"),
        "reason",
    )


def rebalance_orders(deltas: DataFrame) -> DataFrame:
    """Negative deltas sell, positive ones buy, zero is dropped; ``order_no`` puts sells first.

    The per-account window holds one row per fund, a short list.
    """
    orders = deltas.where(F.col("delta") != 0).select(
        "account",
        "ticker",
        F.when(F.col("delta") < 0, "sell").otherwise("buy").alias("side"),
        F.abs("delta").cast("long").alias("qty"),
        F.lit("index").alias("strategy"),
    )
    w = Window.partitionBy("account").orderBy(F.when(F.col("side") == "sell", 0).otherwise(1), "ticker")
    return orders.withColumn("order_no", F.row_number().over(w))
