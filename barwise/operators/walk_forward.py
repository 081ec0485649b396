"""Choosing the crossover strategy's settings by what they earned before, and measuring them on the year that follows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import EPS
from barwise.operators.indicators import ema_array
from barwise.operators.strategies import crossing_side, traded

PERIODS = (5, 10, 20, 50, 100, 200)
REWARDS = (1, 2, 3)


def _kernel(periods: Sequence[int], rewards: Sequence[int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("trade_date", kind="stable").reset_index(drop=True)
        high, low, close = (bars[c].to_numpy(float) for c in ("high", "low", "close"))
        parts = []
        for n in periods:
            average = ema_array(close, n)
            side = crossing_side(close, average, high)
            for reward in rewards:
                trades = traded(bars, f"{n}EMA", side, np.where(side > 0, high, low), average, reward)
                closed = trades[trades.outcome != "Open"]
                parts.append(closed[["signal_date", "exit_date", "gain"]].assign(n=n, reward=reward))
        return pd.concat(parts)

    return run


def closed_trades(bars: DataFrame, periods: Sequence[int] = PERIODS, rewards: Sequence[int] = REWARDS) -> DataFrame:
    """``n, reward, signal_date, exit_date, gain`` of each trade that reached its target or stop, for every setting.

    ``n`` is the period of the average that the close crosses, which is also the stop; ``reward`` is the distance of the
    target in distances to the stop. All settings are tried on a ticker's bars while they are in one task.
    """
    return bars.select("ticker", "trade_date", "open", "high", "low", "close").groupBy("ticker").applyInPandas(
        _kernel(periods, rewards), "n int, reward int, signal_date date, exit_date date, gain double")


def walk_forward(trades: DataFrame, years: Sequence[int], periods: Sequence[int] = PERIODS,
                 rewards: Sequence[int] = REWARDS) -> DataFrame:
    """Every setting's result before and in each of ``years``; ``chosen`` marks the one that had earned most before.

    ``test_year, n, reward, train_trades, train_gain, test_trades, test_gain, chosen``. Trades train a year if they ended
    before it and test it if their signal came in it, whenever they end. Of settings within 1e-9 of the best, the one
    with the smallest period, then reward, is chosen; none is if no trade ended before.
    """
    yearly = trades.groupBy("n", "reward", F.year("signal_date").alias("signal_year"), F.year("exit_date").alias("exit_year")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("gain").alias("gain"))
    grid = trades.sparkSession.createDataFrame(
        [(y, n, r) for y in years for n in periods for r in rewards], "test_year int, n int, reward int")
    train, test = F.col("exit_year") < F.col("test_year"), F.col("signal_year") == F.col("test_year")

    def total(when, value: str, zero):
        return F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(zero))

    results = grid.join(yearly, ["n", "reward"], "left").groupBy("test_year", "n", "reward").agg(
        total(train, "trades", 0).cast("long").alias("train_trades"), total(train, "gain", 0.0).alias("train_gain"),
        total(test, "trades", 0).cast("long").alias("test_trades"), total(test, "gain", 0.0).alias("test_gain"))
    year = Window.partitionBy("test_year")
    best = F.max(F.when(F.col("train_trades") > 0, F.col("train_gain"))).over(year)
    results = results.withColumn("_best", F.coalesce(
        (F.col("train_trades") > 0) & (F.col("train_gain") >= best - EPS), F.lit(False)))
    first = F.row_number().over(year.orderBy(F.desc("_best"), "n", "reward")) == 1
    return results.withColumn("chosen", F.col("_best") & first).drop("_best")
