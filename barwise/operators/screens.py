"""Screens: which tickers qualify for a watchlist today, and at what level.

Every screen looks at each ticker's *newest* bars only.  History is cut per
ticker first (a top-n per ticker, planned as a ``WindowGroupLimit`` that keeps
only n rows per task before the sort), and indicators are computed on the cut,
because an EMA depends on where its history starts.  Per-ticker cuts are
bounded (at most a few hundred bars), so the array folds below are small and
stay in the JVM.

Screens emit ``(ticker, side, price, strategy)``: ``price`` is the level a later
price must break.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import EPS, gt_eps, lt_eps, to_date
from barwise.functions.recursions import ema_fold, mean_last
from barwise.operators.bars import corrected_minute_bars, recent_bars, trailing_year_bars
from barwise.operators.indicators import bollinger, sma, with_recursive
from barwise.operators.patterns import with_patterns

SCREEN_COLUMNS = ["ticker", "side", "price", "strategy"]


def _universe_cut(bars: DataFrame, universe: DataFrame, n: int, as_of) -> DataFrame:
    members = bars.join(universe.select("ticker").distinct(), "ticker", "left_semi")
    return recent_bars(members, n, as_of)


def _history_arrays(cut: DataFrame) -> DataFrame:
    """One row per ticker with its cut as a date-sorted array of bars."""
    bar = F.struct("trade_date", "open", "high", "low", "close")
    return cut.groupBy("ticker").agg(F.sort_array(F.collect_list(bar)).alias("bars"))


def ma_crossover_screen(
    bars: DataFrame,
    universe: DataFrame,
    kind: str = "EMA",
    n: int = 20,
    min_high: float = 10.0,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Newest close crossing its ``n``-bar average: ``buy`` at the high, ``sell`` at the low.

    Each ticker's newest ``n + 100`` bars are cut first and the average is taken
    on the cut (an EMA is seeded at the cut's row ``n - 1``).  Both sides need
    ``high > min_high``.  The label is ``n`` then ``kind``, e.g. ``20EMA``.
    """
    kind = kind.upper()
    if kind not in ("EMA", "SMA"):
        raise ValueError("kind must be EMA or SMA")
    arrays = _history_arrays(_universe_cut(bars, universe, n + 100, as_of))
    closes = F.col("bars.close")
    if kind == "EMA":
        fold = ema_fold(closes, n)
        avg_t, avg_p = fold["last"], fold["prev"]
    else:
        avg_t = mean_last(closes, n)
        avg_p = mean_last(F.slice(closes, 1, F.greatest(F.size(closes) - 1, F.lit(0))), n)
    t, p = F.element_at("bars", -1), F.element_at("bars", -2)
    close_t, close_p, high_t, low_t = t["close"], p["close"], t["high"], t["low"]
    high_ok = gt_eps(high_t, F.lit(float(min_high)))
    buy = gt_eps(close_t, avg_t) & lt_eps(close_p, avg_p) & high_ok
    sell = lt_eps(close_t, avg_t) & gt_eps(close_p, avg_p) & high_ok
    side = F.when(buy, "buy").when(sell, "sell")
    return (
        arrays.where(F.size("bars") >= 2)
        .select(
            "ticker",
            side.alias("side"),
            F.when(buy, high_t).when(sell, low_t).alias("price"),
            F.lit(f"{n}{kind}").alias("strategy"),
        )
        .where(F.col("side").isNotNull())
    )


def candle_screen(bars: DataFrame, universe: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Newest bar is a dragonfly doji, hammer or doji: ``buy`` at its high, label ``H/D``.

    Patterns are evaluated on each ticker's newest 12 bars, rows counted within that cut.
    """
    cut = _universe_cut(bars, universe, 12, as_of)
    flagged = with_patterns(cut)
    hit = (F.col("doji") == 100) | (F.col("dragonfly") == 100) | (F.col("hammer") == 100)
    return (
        flagged.where((F.col("rank") == 1) & hit)
        .select("ticker", F.lit("buy").alias("side"), F.col("high").alias("price"), F.lit("H/D").alias("strategy"))
    )


def bollinger_screen(bars: DataFrame, universe: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Newest bar pierces a 20-bar, 2-deviation band against the 50-bar trend, label ``BB``.

    ``sell`` at the low when high > upper band and SMA50 fell over two bars;
    ``buy`` at the high when low < lower band and SMA50 rose.  Computed on each
    ticker's newest 100 bars; a ticker needs 52 of them.
    """
    cut = _universe_cut(bars, universe, 100, as_of)
    w = Window.partitionBy("ticker").orderBy("trade_date")
    ind = bollinger(sma(cut, 50), 20, 2.0, 2.0)
    ind = (
        ind.withColumn("_sma50_2", F.lag("sma50", 2).over(w))
        .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    )
    sell = gt_eps(F.col("high"), F.col("bb_upper")) & lt_eps(F.col("sma50"), F.col("_sma50_2"))
    buy = lt_eps(F.col("low"), F.col("bb_lower")) & gt_eps(F.col("sma50"), F.col("_sma50_2"))
    return (
        ind.where((F.col("rank") == 1) & (F.col("_rows") >= 52) & (sell | buy))
        .select(
            "ticker",
            F.when(sell, "sell").otherwise("buy").alias("side"),
            F.when(sell, F.col("low")).otherwise(F.col("high")).alias("price"),
            F.lit("BB").alias("strategy"),
        )
    )


def breakout_screen(quotes: DataFrame, last_trades: DataFrame) -> DataFrame:
    """Last trade beyond the quoted 52-week bounds: ``buy`` above the high, ``sell`` below the low.

    Each bound is tested alone; a NULL or non-positive bound is not tested.  The
    level is the last trade price, label ``Week``.  One row per (ticker, side).
    """
    joined = quotes.select("ticker", "week52_high", "week52_low").join(
        last_trades.select("ticker", "price"), "ticker", "inner"
    )
    hi, lo, px = F.col("week52_high"), F.col("week52_low"), F.col("price")
    sides = F.array(
        F.when((hi > 0) & (px > hi), F.lit("buy")),
        F.when((lo > 0) & (px < lo), F.lit("sell")),
    )
    return (
        joined.select("ticker", "price", F.explode(sides).alias("side"))
        .where(F.col("side").isNotNull())
        .select("ticker", "side", "price", F.lit("Week").alias("strategy"))
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with both 52-week bounds, plus ``high_diff`` and ``low_diff`` to the close."""
    return quotes.dropna(subset=["week52_high", "week52_low"]).select(
        "ticker",
        "close",
        "week52_high",
        "week52_low",
        (F.col("week52_high") - F.col("close")).alias("high_diff"),
        (F.col("close") - F.col("week52_low")).alias("low_diff"),
    )


def near_52w_high(clean: DataFrame, pct: float = 0.02) -> DataFrame:
    """Closes within ``pct`` of the 52-week high, or above it."""
    return clean.where(F.col("high_diff") < F.col("close") * F.lit(float(pct)))


def near_52w_low(clean: DataFrame, pct: float = 0.02) -> DataFrame:
    """Closes within ``pct`` of the 52-week low, or below it."""
    return clean.where(F.col("low_diff") < F.col("close") * F.lit(float(pct)))


def _below(avg: Column, close: Column) -> Column:
    return F.coalesce(avg < close, F.lit(False)).cast("int")


def volatility_regime(bars: DataFrame, last_close: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """How many of SMA 10/20/50/100/200 and EMA 20/50 lie strictly below a quoted last close.

    ``last_close`` holds ticker and last_close.  Averages are final values over
    each ticker's full history up to ``as_of``; a missing average counts 0.
    """
    if as_of is not None:
        bars = bars.where(F.col("trade_date") <= F.lit(to_date(as_of)))
    quoted = last_close.where(F.col("last_close").isNotNull())
    hist = bars.join(quoted.select("ticker"), "ticker", "left_semi")
    arrays = hist.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "close"))).alias("bars")
    )
    closes = F.col("bars.close")
    averages = [mean_last(closes, n) for n in (10, 20, 50, 100, 200)]
    averages += [ema_fold(closes, n)["last"] for n in (20, 50)]
    lc = F.col("last_close")
    count = sum((_below(a, lc) for a in averages[1:]), _below(averages[0], lc))
    return arrays.join(quoted, "ticker").select("ticker", "last_close", count.cast("int").alias("bear_count"))


STRENGTH_PERIODS = (5, 10, 20, 50, 100, 200)


def strength_score(bars: DataFrame, funds: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Score funds by trend and momentum over the trailing year, best first.

    On each fund's trailing-year cut: one point per SMA or EMA of 5..200 bars
    below the last close; RSI 14 below 30 adds 2, above 70 subtracts 2; MACD line
    above 0 adds 1, otherwise (also when missing) subtracts 1.  ``rank`` 1 is the
    most points, ties by ticker.
    """
    cut = trailing_year_bars(bars, funds, as_of).select("ticker", "trade_date", "close")
    # Window averages first, on the partitioning of the cut; the kernel then adds the
    # recursive ones in the same pass.
    for n in STRENGTH_PERIODS:
        cut = sma(cut, n)
    # Mark each fund's newest bar before the kernel, so its output can be filtered
    # to that bar without another pass by ticker.
    cut = cut.withColumn("_newest", F.col("trade_date") == F.max("trade_date").over(Window.partitionBy("ticker")))
    ind = with_recursive(cut, emas=STRENGTH_PERIODS, macd=True, rsi=(14,))
    cols = [f"sma{n}" for n in STRENGTH_PERIODS] + [f"ema{n}" for n in STRENGTH_PERIODS] + ["rsi14", "macd"]
    last = ind.where(F.col("_newest")).select("ticker", F.col("close").alias("last_close"), *cols)
    lc = F.col("last_close")
    avg_points = sum((_below(F.col(c), lc) for c in cols[1:12]), _below(F.col(cols[0]), lc))
    rsi_points = F.when(F.col("rsi14") < 30, 2).when(F.col("rsi14") > 70, -2).otherwise(0)
    macd_points = F.when(F.col("macd") > 0, 1).otherwise(-1)
    scored = last.select("ticker", (avg_points + rsi_points + macd_points).cast("int").alias("points"), "last_close")
    # One row per fund: the fund universe is a short list, so one ordered window is cheap.
    best_first = Window.orderBy(F.col("points").desc(), F.col("ticker"))
    return scored.withColumn("rank", F.row_number().over(best_first))


def premarket_gaps(quotes: DataFrame, minute_bars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``ticker, previous_close, price, volume, gap``: how far each ticker moved from its previous close by ``as_of``.

    Only bars of that UTC date that had started and arrived before ``as_of`` count, so later corrections change nothing.
    Tickers without such a bar or a positive previous close have no row.
    """
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    early = minute_bars.where((F.col("ts") >= F.lit(midnight)) & (F.col("ts") < F.lit(as_of)) & (F.col("received_at") < F.lit(as_of)))
    moved = corrected_minute_bars(early, ["close", "volume"]).groupBy("ticker").agg(
        F.max_by("close", "ts").alias("price"), F.sum("volume").alias("volume"))
    closes = quotes.where(F.col("close") > 0).select("ticker", F.col("close").alias("previous_close"))
    return closes.join(moved, "ticker").select(
        "ticker", "previous_close", "price", "volume", (F.col("price") / F.col("previous_close") - 1).alias("gap"))


__all__ = [
    "EPS",
    "SCREEN_COLUMNS",
    "bollinger_screen",
    "breakout_screen",
    "candle_screen",
    "clean_quotes",
    "ma_crossover_screen",
    "near_52w_high",
    "near_52w_low",
    "premarket_gaps",
    "strength_score",
    "volatility_regime",
]
