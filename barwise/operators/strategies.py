"""Back-testing the four watchlist strategies over whole histories, as traded: listed one session, entered the next.

Trades overlap, so each entry needs its own first later bar beyond its levels. Built-in windows find the levels that the
candle, band and yearly-range strategies list; one grouped kernel per ticker then adds the average, enters the trades and
looks up their ends. A ticker's daily history is bounded by the calendar, and is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import EPS, gt_eps, lt_eps
from barwise.operators.indicators import bollinger, ema_array, sma
from barwise.operators.patterns import with_patterns

TRADES = (
    "ticker string, strategy string, side string, signal_date date, entry_date date, entry_price double, stop_price double, "
    "target_price double, exit_date date, exit_price double, outcome string, gain double"
)
MIN_HIGH = 10.0
# Days are numbered so that the same day of the year before is always this many less.
_DAYS_OF_YEAR = 12 * 31


def first_beyond(values: np.ndarray, start: np.ndarray, level: np.ndarray) -> np.ndarray:
    """For each search, the first place from ``start`` on whose value exceeds ``level``; ``len(values)`` if none does.

    Level i of the table holds the maxima of 2**i neighbours. Each search skips the longest stretches that stay within
    its level, so all take about log(n) steps together.
    """
    n = len(values)
    table = [np.where(np.isnan(values), -np.inf, values)]
    while 1 << len(table) <= n:
        half = 1 << (len(table) - 1)
        table.append(np.maximum(table[-1][:-half], table[-1][half:]))
    at = start.copy()
    for i in reversed(range(len(table))):
        fits = at + (1 << i) <= n
        skip = np.zeros(len(at), bool)
        skip[fits] = table[i][at[fits]] <= level[fits]
        at[skip] += 1 << i
    return at


def _year_range(bars: DataFrame) -> DataFrame:
    """Add ``week_side``: the close beyond all highs or lows of the trailing year's earlier bars, of a ticker older than that."""
    day = F.year("trade_date") * _DAYS_OF_YEAR + F.month("trade_date") * 31 + F.dayofmonth("trade_date")
    bars = bars.withColumn("_day", day)
    by_day = Window.partitionBy("ticker").orderBy("_day")
    year, before = by_day.rangeBetween(1 - _DAYS_OF_YEAR, -1), by_day.rangeBetween(Window.unboundedPreceding, -_DAYS_OF_YEAR)
    side = F.when(F.col("close") > F.max("high").over(year), "buy").when(F.col("close") < F.min("low").over(year), "sell")
    return bars.withColumn("week_side", F.when(F.count("close").over(before) > 0, side)).drop("_day")


def _band_side() -> Column:
    trend = F.lag("sma50", 2).over(Window.partitionBy("ticker").orderBy("trade_date"))
    sell = gt_eps(F.col("high"), F.col("bb_upper")) & lt_eps(F.col("sma50"), trend)
    buy = lt_eps(F.col("low"), F.col("bb_lower")) & gt_eps(F.col("sma50"), trend)
    return F.when(sell, "sell").when(buy, "buy")


def listed_levels(bars: DataFrame) -> DataFrame:
    """``bars`` with what the strategies but the average list after each: ``candle``, ``band_side`` and ``week_side``."""
    listed = bollinger(sma(with_patterns(bars), 50), 20, 2.0, 2.0)
    candle = (F.col("doji") == 100) | (F.col("dragonfly") == 100) | (F.col("hammer") == 100)
    return _year_range(listed.select(*bars.columns, candle.alias("candle"), _band_side().alias("band_side")))


def crossing_side(close: np.ndarray, line: np.ndarray, high: np.ndarray) -> np.ndarray:
    """1 where the close crosses above the line, -1 where it crosses below, 0 elsewhere and under MIN_HIGH."""
    with np.errstate(invalid="ignore"):
        sign = np.where(close - line > EPS, 1, np.where(close - line < -EPS, -1, 0))
    before = np.append(0, sign[:-1])
    return np.where((sign * before == -1) & (high - MIN_HIGH > EPS), sign, 0)


def traded(bars: pd.DataFrame, strategy: str, side: np.ndarray, price: np.ndarray, stop: np.ndarray, reward: float) -> pd.DataFrame:
    """The trades that one strategy's levels lead to on the bars of one ticker, in date order.

    ``side`` (1 buy, -1 sell, 0 nothing), ``price`` and ``stop`` have an entry for each bar. A level lives for the next
    bar only. Shorts are mirrored into longs, so one search serves both.
    """
    open_, high, low, close = (bars[c].to_numpy(float) for c in ("open", "high", "low", "close"))
    parts = []
    for sign, name in ((1, "buy"), (-1, "sell")):
        best, worst = (high, close) if sign == 1 else (-low, -close)
        at = np.flatnonzero((side[:-1] == sign) & ~np.isnan(stop[:-1]))
        at = at[best[at + 1] > sign * price[at]]
        entry = np.maximum(sign * open_[at + 1], sign * price[at])
        target = entry + (entry - sign * stop[at]) * reward
        won, lost = first_beyond(best, at + 1, target), first_beyond(-worst, at + 1, -sign * stop[at])
        end = np.minimum(won, lost)
        closed = end < len(close)
        last = np.minimum(end, len(close) - 1)
        dates = bars["trade_date"].to_numpy()
        parts.append(pd.DataFrame({
            "ticker": bars["ticker"].iloc[0], "strategy": strategy, "side": name, "signal_date": dates[at],
            "entry_date": dates[at + 1], "entry_price": sign * entry, "stop_price": stop[at], "target_price": sign * target,
            "exit_date": np.where(closed, dates[last], None), "exit_price": np.where(closed, close[last], np.nan),
            "outcome": np.where(closed, np.where(won <= lost, "Target", "Stoploss"), "Open"),
            "gain": np.where(closed, (sign * close[last] - entry) / (sign * entry), np.nan)}))
    return pd.concat(parts)


def _kernel(reward: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("trade_date", kind="stable").reset_index(drop=True)
        high, low, close = (bars[c].to_numpy(float) for c in ("high", "low", "close"))
        average = ema_array(close, 20)
        signs = {name: bars[name].map({"buy": 1, "sell": -1}).fillna(0).to_numpy(int) for name in ("band_side", "week_side")}
        sides = {"20EMA": crossing_side(close, average, high), "H/D": bars["candle"].to_numpy(int), "BB": signs["band_side"],
                 "Week": signs["week_side"]}
        return pd.concat([traded(bars, strategy, side, close if strategy == "Week" else np.where(side > 0, high, low), average, reward)
                          for strategy, side in sides.items()])

    return run


def strategy_trades(bars: DataFrame, reward: float = 2.0) -> DataFrame:
    """Every trade that the average, candle, band and yearly-range strategies would have made, one row each.

    A level is listed after a bar with a 20-bar EMA, which is also the trade's stop, and can be entered on the ticker's
    next bar. The trade ends on the first bar, from the entry bar on, that passes the target (which wins a tie) or closes
    beyond the stop; its ``exit_price`` is that bar's close. ``Open`` trades last to the end of the data.
    """
    listed = listed_levels(bars.select("ticker", "trade_date", "open", "high", "low", "close"))
    out = listed.groupBy("ticker").applyInPandas(_kernel(reward), TRADES)
    return out.withColumns({name: F.nanvl(name, F.lit(None).cast("double")) for name in ("exit_price", "gain")})


def strategy_summary(trades: DataFrame) -> DataFrame:
    """Entries, targets, stops and mean gain per strategy and side."""
    return trades.groupBy("strategy", "side").agg(
        F.count("*").alias("entries"), F.count_if(F.col("outcome") == "Target").alias("targets"),
        F.count_if(F.col("outcome") == "Stoploss").alias("stops"), F.avg("gain").alias("mean_gain"))
