"""Replaying past sessions: which watchlist entries would have been traded, minute by minute, and how they ended.

A level is first broken by a bar whose close is higher (or lower) than every earlier close of the session, so only such
record bars meet the lists. Only the funding of orders has to follow one account's day in order; all else is joins on
(ticker, session) and aggregates.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import utc_date
from barwise.functions.recursions import ema_last
from barwise.operators.orders import order_priority
from barwise.operators.trades import exit_reason, profit

ORDER_KEY = ["session", "account", "ticker", "strategy", "side"]
REPLAY_COLUMNS = [
    "session", "account", "ticker", "side", "strategy", "entry_ts", "qty", "entry_price", "stop_price", "target_price",
    "exit_window", "reason", "exit_price", "result",
]
ENTRIES_FROM, SESSION_END = dt.time(14, 45), dt.time(21)


def _micros_of_day(ts: str) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))


def _at(time: dt.time) -> int:
    return (time.hour * 60 + time.minute) * 60_000_000


def record_bars(minute_bars: DataFrame) -> DataFrame:
    """``session, ticker, side, ts, close``: bars whose close tops (``buy``) or undercuts (``sell``) all earlier ones.

    Only bars from ENTRIES_FROM until SESSION_END (UTC) count; a ticker has a few hundred a session.
    """
    day = minute_bars.withColumn("session", utc_date("ts")).where(
        (_micros_of_day("ts") >= _at(ENTRIES_FROM)) & (_micros_of_day("ts") < _at(SESSION_END)))
    earlier = Window.partitionBy("session", "ticker").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    top, low = F.max("close").over(earlier), F.min("close").over(earlier)
    sides = F.array(F.when(top.isNull() | (F.col("close") > top), F.lit("buy")),
                    F.when(low.isNull() | (F.col("close") < low), F.lit("sell")))
    return (day.select("session", "ticker", "ts", "close", sides.alias("sides"))
            .select("session", "ticker", "ts", "close", F.explode("sides").alias("side")).where("side IS NOT NULL"))


def first_breaks(lists: DataFrame, records: DataFrame) -> DataFrame:
    """The rows of ``lists`` (``session, account, ticker, strategy, side, price``) broken first of their ticker's.

    Adds ``entry_ts`` and ``entry_price``: the earliest bar that breaks any of the account's levels for the ticker, and
    its close. Rows that only a later bar would break have left the lists by then.
    """
    beyond = F.when(F.col("side") == "buy", F.col("close") > F.col("price")).otherwise(F.col("close") < F.col("price"))
    broken = lists.join(records, ["session", "ticker", "side"]).where(beyond).groupBy(*ORDER_KEY).agg(
        F.min("ts").alias("entry_ts"), F.min_by("close", "ts").alias("entry_price"))
    first = F.min("entry_ts").over(Window.partitionBy("session", "account", "ticker"))
    return broken.withColumn("_first", first).where("entry_ts = _first").drop("_first")


def _kept_of_day(orders: pd.DataFrame) -> pd.DataFrame:
    """One account's orders of a session that its buying power covers, minute by minute."""
    orders = orders.sort_values(["entry_us", "priority", "ticker", "strategy", "side"], kind="stable")
    left, stopped, kept = float(orders["buying_power"].iloc[0]), None, []
    for minute, cost in zip(orders["entry_us"].tolist(), (orders["qty"] * orders["entry_price"]).tolist()):
        fits = minute != stopped and cost <= left
        if fits:
            left -= cost
        else:
            stopped = minute
        kept.append(fits)
    return orders.loc[kept, ORDER_KEY]


def funded_by_minute(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """The orders that each account can pay for, starting every session with its buying power.

    Orders of one minute go by priority, then ticker, strategy and side. The first that costs more than what is left is
    dropped with the rest of that minute; the next minute goes on with what is left. An account's orders of one session,
    a few columns of at most one row for each listed level, are walked in one task.
    """
    asked = orders.join(accounts.select("account", "buying_power"), "account").select(
        *ORDER_KEY, "qty", "entry_price", "buying_power", F.unix_micros("entry_ts").alias("entry_us"),
        order_priority(F.col("strategy"), F.col("side")).alias("priority"))
    kept = asked.groupBy("session", "account").applyInPandas(
        _kept_of_day, "session date, account string, ticker string, strategy string, side string")
    return orders.join(kept, ORDER_KEY, "left_semi")


def stops_before(bars: DataFrame, sessions: DataFrame, n: int = 20) -> DataFrame:
    """``session, ticker, stop_price``: the ``n``-bar EMA over a ticker's newest ``n + 10`` bars before each session.

    ``sessions`` holds the wanted ``(session, ticker)`` pairs. Each bar is the newest for the days up to the ticker's next
    one, so the pairs find their bar by an equi-join. Null with fewer than ``n`` bars.
    """
    since, until = (F.lit(day).cast("date") for day in sessions.agg(F.min("session"), F.max("session")).first())
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    newest = bars.join(sessions.select("ticker").distinct(), "ticker", "left_semi").select(
        "ticker", "trade_date", F.lead("trade_date").over(by_date).alias("_next"),
        F.collect_list("close").over(by_date.rowsBetween(-(n + 9), 0)).alias("_closes"))
    first, last = F.greatest(F.date_add("trade_date", 1), since), F.least("_next", until)
    days = newest.where(first <= last).select(
        "ticker", "_closes", F.explode(F.sequence(first, last)).alias("session"))
    return sessions.join(days, ["session", "ticker"]).select(
        "session", "ticker", ema_last(F.col("_closes"), n).alias("stop_price"))


def first_exits(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """``trades`` with the first candle of their session that starts after the entry and hits the stop or target.

    Adds ``exit_window``, ``reason``, ``exit_price`` and ``result`` (profit in dollars), all null without such a candle.
    """
    day = candles.where(_micros_of_day("window_start") < _at(SESSION_END)).select(
        utc_date("window_start").alias("session"), "ticker", "window_start", "high", "low", "close")
    met = trades.join(day, ["session", "ticker"]).where("window_start > entry_ts").withColumn("reason", exit_reason())
    exits = met.where("reason IS NOT NULL").groupBy(*ORDER_KEY).agg(
        F.min("window_start").alias("exit_window"), F.min_by("reason", "window_start").alias("reason"),
        F.min_by("close", "window_start").alias("exit_price"))
    return trades.join(exits, ORDER_KEY, "left").withColumn(
        "result", profit(F.col("side"), F.col("entry_price"), F.col("exit_price")) * F.col("qty"))
