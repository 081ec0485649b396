"""Crossovers of a value over a line, and the back-test feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import sign_eps, stated
from barwise.operators.indicators import bollinger, sma, with_recursive
from barwise.operators.patterns import with_patterns

FEATURE_COLUMNS = [
    "ticker", "trade_date", "open", "high", "low", "close",
    "ema9", "ema20", "sma50", "sma100", "sma200",
    "macd", "macd_signal", "macd_hist", "rsi14", "atr14",
    "bb_upper", "bb_middle", "bb_lower", "dragonfly", "hammer", "doji",
]


def crossovers(df: DataFrame, value: str = "close", line: str = "ema20") -> DataFrame:
    """Add ``cross_above`` and ``cross_below``.

    ``cross_above``: value above the line now and below it one row back;
    ``cross_below`` mirrors it.  Differences within 1e-9 count as equality, which is
    never a cross.  Row 0 and rows next to a NULL line never cross; flags are never NULL.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    s = sign_eps(F.col(value) - F.col(line))
    return (
        df.withColumn("_s", s)
        .withColumn("_s_prev", F.lag("_s").over(w))
        .withColumn("cross_above", F.coalesce((F.col("_s") > 0) & (F.col("_s_prev") < 0), F.lit(False)))
        .withColumn("cross_below", F.coalesce((F.col("_s") < 0) & (F.col("_s_prev") > 0), F.lit(False)))
        .drop("_s", "_s_prev")
    )


def feature_table(bars: DataFrame) -> DataFrame:
    """Per-bar indicator table on full history, with EMA20 crossovers over complete rows.

    Holds EMA 9/20, SMA 50/100/200, MACD, RSI 14, ATR 14, Bollinger (20, 2, 2) and the
    three candle flags.  Rows with any NULL are dropped (so a ticker starts at its
    200th bar); the crossovers are computed over the kept rows only.

    The plan shuffles the bars once, by ticker: the window indicators run on that
    partitioning and sort, and the grouped kernel then adds the recursive
    indicators and the crossovers between complete rows in the same pass.
    """
    base = bars.select("ticker", "trade_date", "open", "high", "low", "close")
    feat = sma(sma(sma(base, 50), 100), 200)
    feat = bollinger(feat, 20, 2.0, 2.0)
    feat = with_patterns(feat)
    required = tuple(c for c in FEATURE_COLUMNS if c not in ("ticker", "trade_date"))
    full = with_recursive(
        feat, emas=(9, 20), macd=True, rsi=(14,), atr=(14,), cross=("close", "ema20", required)
    )
    averaged = {"sma50", "sma100", "sma200", "bb_upper", "bb_middle", "bb_lower"}
    cols = [stated(c).alias(c) if c in averaged else F.col(c) for c in FEATURE_COLUMNS]
    return full.select(*cols, "cross_above", "cross_below").dropna()
