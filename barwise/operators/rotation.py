"""Back-testing the fund rotation: every session's strength points in one pass, and how a portfolio weighted by them grew.

The points of a session rest on indicators seeded afresh at the start of its trailing year. An exponential average over
any stretch follows from one running average over the whole history, less what lies before the stretch, so a fund's
sessions are all scored at once instead of one history cut at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import EPS, to_date, year_before
from barwise.operators.screens import STRENGTH_PERIODS

SCORES = "ticker string, trade_date date, next_date date, points long, change double"


class SeededAverages:
    """Exponential averages of ``values`` with weight ``k`` for the newest, over any stretch that ends at a given place."""

    def __init__(self, values: np.ndarray, k: float) -> None:
        self.k, self.keep = k, 1 - k
        self.sums = np.concatenate([[0.0], np.cumsum(values)])
        self.running, so_far = np.empty(len(values)), 0.0
        for i, value in enumerate(values.tolist()):
            so_far = self.keep * so_far + k * value
            self.running[i] = so_far

    def at(self, end: np.ndarray, seed_from: np.ndarray, seed_to: np.ndarray) -> np.ndarray:
        """The average at ``end`` if it starts as the mean of ``[seed_from, seed_to)``; NaN where that isn't over by then."""
        ready = seed_to - 1 <= end
        a, b = np.where(ready, seed_from, 0), np.where(ready, seed_to, 1)
        seed = (self.sums[b] - self.sums[a]) / (b - a)
        value = self.running[end] + self.keep ** np.maximum(end - b + 1, 0) * (seed - self.running[b - 1])
        return np.where(ready, value, np.nan)


def strength_points(close: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Points of each stretch ``[start, end]`` of a fund's closes, by the rules of the strength screen.

    An average within 1e-9 of the close doesn't count as below it.
    """
    last, sums = close[end], np.concatenate([[0.0], np.cumsum(close)])
    points = np.zeros(len(end), np.int64)
    with np.errstate(invalid="ignore", divide="ignore"):
        for n in STRENGTH_PERIODS:
            simple = np.where(end - start + 1 >= n, (sums[end + 1] - sums[np.maximum(end + 1 - n, 0)]) / n, np.nan)
            exponential = SeededAverages(close, 2 / (n + 1)).at(end, start, start + n)
            points += (simple - last < -EPS).astype(int) + (exponential - last < -EPS)
        change = np.diff(close, prepend=close[:1])
        gain, loss = (SeededAverages(side, 1 / 14).at(end, start + 1, start + 15)
                      for side in (np.maximum(change, 0), np.maximum(-change, 0)))
        # What running sums leave of a flat stretch counts as nothing.
        moved = gain + loss > 1e-12
        strength = np.where(np.isnan(gain), np.nan, np.where(moved, 100 * gain / np.where(moved, gain + loss, 1), 0))
        points += np.where(strength < 30, 2, np.where(strength > 70, -2, 0))
        # The line is known from the 34th close on; both averages start with the slower one's first value.
        fast, slow = (SeededAverages(close, 2 / (n + 1)).at(end, start + 26 - n, start + 26) for n in (12, 26))
        points += np.where((end - start >= 33) & (fast - slow > 0), 1, -1)
    return points


def _kernel(sessions: list[dt.date]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    days = np.array(sessions, "datetime64[D]")
    years = np.array([year_before(day) for day in sessions], "datetime64[D]")

    def run(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("trade_date", kind="stable")
        dates, close = bars["trade_date"].to_numpy("datetime64[D]"), bars["close"].to_numpy(float)
        start, end = np.searchsorted(dates, years, "right"), np.searchsorted(dates, days, "right") - 1
        scored = np.flatnonzero(start <= end)
        newest = close[np.append(end[1:], end[-1])]  # up to the next session
        with np.errstate(invalid="ignore", divide="ignore"):
            change = np.where(close[end] != 0, newest / close[end] - 1, 0.0)[scored]
        following = np.append(days[1:], np.datetime64("NaT"))
        return pd.DataFrame({"ticker": bars["ticker"].iloc[0], "trade_date": days[scored], "next_date": following[scored],
                             "points": strength_points(close, start[scored], end[scored]), "change": change})

    return run


def rotation_scores(bars: DataFrame, start: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """``ticker, trade_date, next_date, points, change``: each fund's points after every session from ``start`` to ``as_of``.

    ``bars`` holds the funds' clean bars. Sessions are the dates on which any fund has one; ``change`` is the fund's
    move to the next session. Funds without a bar in the trailing year have no row. The list of sessions, bounded by the
    calendar, goes to the tasks; each fund's history is one group.
    """
    bars = bars.where(F.col("trade_date") <= F.lit(to_date(as_of))).select("ticker", "trade_date", "close")
    dates = bars.where(F.col("trade_date") >= F.lit(to_date(start))).select("trade_date").distinct()
    sessions = sorted(r.trade_date for r in dates.collect())
    if not sessions:
        return bars.sparkSession.createDataFrame([], SCORES)
    return bars.groupBy("ticker").applyInPandas(_kernel(sessions), SCORES)


def rotation_weights(scores: DataFrame) -> DataFrame:
    """``scores`` with ``points_total`` of the session and each fund's ``weight``; all 0 where the total is 0."""
    total = F.sum("points").over(Window.partitionBy("trade_date"))
    return scores.withColumn("points_total", total).withColumn(
        "weight", F.coalesce(F.try_divide("points", "points_total"), F.lit(0.0)))


def rotation_growth(weights: DataFrame) -> DataFrame:
    """``trade_date, points_total, daily_return, growth`` of a portfolio that holds each session's weights to the next.

    The growth is a running product over one row for each session.
    """
    sessions = weights.groupBy("trade_date").agg(F.max("points_total").alias("points_total"))
    earned = weights.groupBy(F.col("next_date").alias("trade_date")).agg(F.sum(F.col("weight") * F.col("change")).alias("daily_return"))
    daily = sessions.join(earned, "trade_date", "left").withColumn("daily_return", F.coalesce("daily_return", F.lit(0.0)))
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("growth", F.product(1 + F.col("daily_return")).over(so_far))
