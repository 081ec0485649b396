"""Open trades: broker positions, stop and target levels, exits, marks, reports and the log.

Broker state arrives as tables (``positions`` as text, ``accounts``); every
operator works across any number of accounts at once and joins on exact keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import as_double, as_long
from barwise.functions.recursions import ema_last
from barwise.operators.bars import recent_bars

POSITION_NUMBERS = [
    "avg_entry_price", "current_price", "lastday_price", "cost_basis",
    "market_value", "unrealized_pl", "unrealized_plpc",
]
REPORT_COLUMNS = ["account", "ticker", "qty", "entry_price", "stop_price", "target_price", "strategy", "unrealized_pl"]


def latest_positions(positions: DataFrame) -> DataFrame:
    """Each account's positions at its latest ``snapshot_at``, numbers parsed from text.

    ``symbol`` becomes ``ticker``; unparseable or NULL text gives NULL.  The
    latest snapshot per account is a small aggregate joined back on
    (account, snapshot_at), so no account's holdings are gathered in one task.
    """
    latest = positions.groupBy("account").agg(F.max("snapshot_at").alias("snapshot_at"))
    current = positions.join(latest, ["account", "snapshot_at"], "left_semi")
    parsed = current.select(
        "account",
        F.col("symbol").alias("ticker"),
        "snapshot_at",
        "side",
        as_long("qty").alias("qty"),
        *[as_double(c).alias(c) for c in POSITION_NUMBERS],
    )
    # A snapshot holds one position per symbol; should a feed repeat one, keep a single,
    # deterministic row so every trade matches at most one position.
    values = [c for c in parsed.columns if c not in ("account", "ticker")]
    return (
        parsed.groupBy("account", "ticker")
        .agg(F.max(F.struct(*values)).alias("_p"))
        .select("account", "ticker", *[F.col(f"_p.{c}").alias(c) for c in values])
    )


def positions_to_trades(latest: DataFrame) -> DataFrame:
    """Rebuild open-trade rows from holdings: ``long`` is ``buy``, anything else ``sell``;
    strategy ``unknown``; stop and target unset."""
    null = F.lit(None).cast("double")
    return latest.select(
        "account",
        "ticker",
        F.when(F.col("side") == "long", "buy").otherwise("sell").alias("side"),
        "qty",
        F.col("avg_entry_price").alias("entry_price"),
        F.lit("unknown").alias("strategy"),
        null.alias("stop_price"),
        null.alias("target_price"),
        "unrealized_pl",
    )


def _unset(c: str):
    return F.col(c).isNull() | (F.col(c) == 0)


def stop_levels(trades: DataFrame, bars: DataFrame, n: int = 20) -> DataFrame:
    """Fill each unset stop (NULL or 0) with the final ``n``-bar EMA of the ticker's newest ``n + 10`` bars.

    The EMA is seeded at row ``n - 1`` of that cut, so it has ten steps; fewer
    than ``n`` bars give NULL.  A set stop is kept: stops never trail.  Only the
    tickers with an unset stop are cut and folded, each in the JVM.
    """
    needed = trades.where(_unset("stop_price")).select("ticker").distinct()
    cut = recent_bars(bars.join(needed, "ticker", "left_semi"), n + 10)
    emas = cut.groupBy("ticker").agg(
        ema_last(F.sort_array(F.collect_list(F.struct("trade_date", "close")))["close"], n).alias("_ema")
    )
    return trades.join(emas, "ticker", "left").withColumn(
        "stop_price", F.when(_unset("stop_price"), F.col("_ema")).otherwise(F.col("stop_price"))
    ).drop("_ema")


def target_price(entry: Column, stop: Column, reward: float = 2.0) -> Column:
    """The profit target, ``reward`` times as far from the entry as the stop; NULL without a stop."""
    return entry + (entry - stop) * F.lit(float(reward))


def profit(side: Column, entry: Column, exit_price: Column) -> Column:
    """Profit per share of a ``buy`` or, mirrored, of a ``sell``."""
    return F.when(side == "buy", exit_price - entry).otherwise(entry - exit_price)


def exit_reason() -> Column:
    """Why a candle (high, low, close) ends a trade (side, stop_price, target_price); the stop wins, NULL if it doesn't."""
    buy, sell = F.col("side") == "buy", F.col("side") == "sell"
    stop, target = F.col("stop_price"), F.col("target_price")
    stop_hit = (buy & (F.col("close") < stop)) | (sell & (F.col("close") > stop))
    target_hit = (buy & (F.col("high") > target)) | (sell & (F.col("low") < target))
    return F.when(stop_hit, "Stoploss").when(target_hit, "Target")


def target_levels(trades: DataFrame, reward: float = 2.0) -> DataFrame:
    """Fill each unset target (NULL or 0) with ``entry + (entry - stop) * reward``; NULL without a stop."""
    fill = target_price(F.col("entry_price"), F.col("stop_price"), reward)
    return trades.withColumn(
        "target_price", F.when(_unset("target_price"), fill).otherwise(F.col("target_price"))
    )


def exit_signals(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Trades whose stop or target is hit by their ticker's candle; the stop wins if both are.

    ``candles`` holds one candle per ticker (window_start, high, low, close).
    Long: close below the stop, or high above the target.  Short: close above the
    stop, or low below the target.  Missing levels or candles never exit.
    """
    c = candles.select("ticker", "window_start", "high", "low", "close")
    return (
        trades.join(c, "ticker", "inner")
        .withColumn("reason", exit_reason())
        .where(F.col("reason").isNotNull())
        .select("trade_id", "account", "ticker", "side", "qty", "reason", "window_start", "close")
    )


def with_broker_values(trades: DataFrame, latest: DataFrame) -> DataFrame:
    """Trades with the broker's entry price, unrealized P&L, cost basis and current price.

    They come from the matching position (same account and ticker).  Without one, the
    trade keeps its own entry price and unrealized P&L.  All other columns are kept.
    """
    pos = latest.select(
        "account",
        "ticker",
        F.lit(True).alias("_held"),
        F.col("cost_basis"),
        F.col("avg_entry_price").alias("_pos_entry"),
        F.col("current_price"),
        F.col("unrealized_pl").alias("_pos_pl"),
    )
    held = F.coalesce(F.col("_held"), F.lit(False))
    return (
        trades.join(pos, ["account", "ticker"], "left")
        .withColumns(
            {
                "entry_price": F.when(held, F.col("_pos_entry")).otherwise(F.col("entry_price")),
                "unrealized_pl": F.when(held, F.col("_pos_pl")).otherwise(F.col("unrealized_pl")),
            }
        )
        .drop("_held", "_pos_entry", "_pos_pl")
    )


def with_candles(valued: DataFrame, candles: DataFrame) -> DataFrame:
    """Trades that carry the broker's values, with their ticker's latest candle attached."""
    c = candles.select(
        "ticker",
        "window_start",
        F.col("high").alias("candle_high"),
        F.col("low").alias("candle_low"),
        F.col("close").alias("candle_close"),
    )
    return valued.join(c, "ticker", "left").select(
        "trade_id",
        "account",
        "ticker",
        "entry_price",
        "cost_basis",
        "current_price",
        "unrealized_pl",
        "window_start",
        "candle_high",
        "candle_low",
        "candle_close",
    )


def mark_trades(trades: DataFrame, latest: DataFrame, candles: DataFrame) -> DataFrame:
    """Each trade with the broker's position values and its ticker's latest candle."""
    return with_candles(with_broker_values(trades, latest), candles)


def active_trades_snapshot(open_trades: DataFrame, exits: DataFrame, funded: DataFrame) -> DataFrame:
    """The open-trade report: open trades, less exits, plus new entries, in the report columns.

    ``open_trades`` carries filled stops and targets; new entries come from funded
    orders, entered at their current price with a signed quantity.
    """
    kept = open_trades.join(exits.select("trade_id"), "trade_id", "left_anti").select(*REPORT_COLUMNS)
    null = F.lit(None).cast("double")
    new = funded.select(
        "account",
        "ticker",
        F.when(F.col("side") == "sell", -F.col("qty")).otherwise(F.col("qty")).cast("long").alias("qty"),
        F.col("current_price").alias("entry_price"),
        null.alias("stop_price"),
        null.alias("target_price"),
        "strategy",
        null.alias("unrealized_pl"),
    )
    return kept.unionByName(new)


def _stamp(ts: dt.datetime):
    return F.date_trunc("second", F.lit(ts).cast("timestamp"))


def initiated_rows(funded: DataFrame, ts: dt.datetime) -> DataFrame:
    """``Initiated trade`` log rows, one per funded entry order."""
    return funded.select(
        "account", "ticker", "side", "strategy", F.lit("Initiated trade").alias("action"),
        _stamp(ts).alias("ts"), F.abs("qty").cast("long").alias("size"), F.lit(None).cast("double").alias("result"),
    )


def rebalanced_rows(orders: DataFrame, ts: dt.datetime) -> DataFrame:
    """``Rebalanced`` log rows, one per rebalance order, strategy ``index``."""
    return orders.select(
        "account", "ticker", "side", F.lit("index").alias("strategy"), F.lit("Rebalanced").alias("action"),
        _stamp(ts).alias("ts"), F.abs("qty").cast("long").alias("size"), F.lit(None).cast("double").alias("result"),
    )


def exit_rows(exits: DataFrame, opened: DataFrame, marked: DataFrame, ts: dt.datetime) -> DataFrame:
    """``Stoploss``/``Target`` log rows: the trade's opening side and strategy, and its last
    unrealized P&L as ``result``."""
    return (
        exits.select("trade_id", "account", "ticker", "side", "qty", "reason")
        .join(opened.select("trade_id", "strategy"), "trade_id", "left")
        .join(marked.select("trade_id", F.col("unrealized_pl").alias("result")), "trade_id", "left")
        .select(
            "account", "ticker", "side", "strategy", F.col("reason").alias("action"),
            _stamp(ts).alias("ts"), F.abs("qty").cast("long").alias("size"), "result",
        )
    )


def trade_history(
    funded: DataFrame,
    rebalanced: DataFrame,
    exits: DataFrame,
    marked: DataFrame,
    opened: DataFrame,
    ts: dt.datetime,
) -> DataFrame:
    """All log rows of a run: initiated, rebalanced and closed trades, stamped ``ts`` cut to seconds."""
    return (
        initiated_rows(funded, ts)
        .unionByName(rebalanced_rows(rebalanced, ts))
        .unionByName(exit_rows(exits, opened, marked, ts))
    )
