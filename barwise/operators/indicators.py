"""Technical indicators over per-ticker daily bars.

Periods count rows, not days; row 0 is a ticker's oldest bar in the frame given.
Indicators therefore depend on where the caller cuts history: cut first, then compute.

Non-recursive indicators (SMA, true range, Bollinger bands) are built-in window
functions.  The four recursive ones (EMA, MACD, RSI, ATR) need their own previous
output, which a window cannot read, so they run in one grouped pandas kernel per
ticker: a ticker's daily history is bounded by the calendar, the kernel sorts its
group once and computes every requested recurrence in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _frame(n: int) -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(1 - n, 0)


def _full(n: int, value: Column, frame: Window) -> Column:
    """``value`` only where the frame holds ``n`` rows."""
    return F.when(F.count(F.lit(1)).over(frame) == n, value)


def sma(bars: DataFrame, n: int, col: str = "close", name: str | None = None) -> DataFrame:
    """Mean of the last ``n`` values of ``col``; NULL for the first ``n - 1`` rows."""
    w = _frame(n)
    return bars.withColumn(name or f"sma{n}", _full(n, F.avg(col).over(w), w))


def true_range(bars: DataFrame, name: str = "true_range") -> DataFrame:
    """Largest of high - low and the distances of high and low from the previous close.

    Row 0 has no previous close and gives NULL (``greatest`` would skip the NULLs).
    """
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    tr = F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - prev),
        F.abs(F.col("low") - prev),
    )
    return bars.withColumn(name, F.when(prev.isNotNull(), tr))


def bollinger(bars: DataFrame, n: int = 20, up: float = 2.0, down: float = 2.0) -> DataFrame:
    """Mean of ``n`` closes plus and minus multiples of their population standard deviation."""
    w = _frame(n)
    mid = _full(n, F.avg("close").over(w), w)
    sd = F.stddev_pop("close").over(w)
    return (
        bars.withColumn("bb_middle", mid)
        .withColumn("_bb_sd", sd)
        .withColumn("bb_upper", F.col("bb_middle") + F.lit(float(up)) * F.col("_bb_sd"))
        .withColumn("bb_lower", F.col("bb_middle") - F.lit(float(down)) * F.col("_bb_sd"))
        .drop("_bb_sd")
    )


# ---------------------------------------------------------------------------
# Recursive kernel
# ---------------------------------------------------------------------------


def ema_array(x: np.ndarray, n: int, start: int = 0) -> np.ndarray:
    """EMA of ``x`` seeded at ``start + n - 1`` with the left-to-right mean of ``x[start:start+n]``.

    Later values follow ``e = (x - e) * k + e`` with ``k = 2 / (n + 1)``; earlier ones are NaN.
    """
    seed_at = start + n - 1
    if len(x) <= seed_at:
        return np.full(len(x), np.nan)
    # Plain floats in a list loop several times faster than numpy scalars.
    xs = x.tolist()
    s = 0.0
    for v in xs[start : start + n]:
        s += v
    e = s / n
    out = [np.nan] * seed_at + [e]
    k = 2.0 / (n + 1)
    for v in xs[seed_at + 1 :]:
        e = (v - e) * k + e
        out.append(e)
    return np.array(out, dtype="float64")


def wilder_array(x: np.ndarray, n: int, first: int = 1) -> np.ndarray:
    """Wilder smoothing: the mean of ``x[first:first+n]`` at row ``first + n - 1``, then
    ``(prev * (n - 1) + x) / n``; NaN before that."""
    seed_at = first + n - 1
    if len(x) <= seed_at:
        return np.full(len(x), np.nan)
    xs = x.tolist()
    s = 0.0
    for v in xs[first : first + n]:
        s += v
    a = s / n
    out = [np.nan] * seed_at + [a]
    for v in xs[seed_at + 1 :]:
        a = (a * (n - 1) + v) / n
        out.append(a)
    return np.array(out, dtype="float64")


def macd_arrays(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """MACD line, signal and histogram; both EMAs are seeded on the slow EMA's first row."""
    first = slow - 1
    slow_e = ema_array(close, slow, 0)
    fast_e = ema_array(close, fast, first - (fast - 1))
    line = fast_e - slow_e
    sig = ema_array(line, signal, first) if len(close) > first else np.full(len(close), np.nan)
    hist = line - sig
    ready = first + signal - 1
    line = line.copy()
    line[: min(ready, len(line))] = np.nan
    return line, sig, hist


def rsi_array(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder's RSI: 100 * gain / (gain + loss), 0 when both averages are 0; NaN for rows 0..n-1."""
    if len(close) <= n:
        return np.full(len(close), np.nan)
    change = np.diff(close, prepend=np.nan)
    gain = np.where(change > 0, change, 0.0)
    loss = np.where(change < 0, -change, 0.0)
    g = wilder_array(gain, n, 1)
    lo = wilder_array(loss, n, 1)
    total = g + lo
    with np.errstate(invalid="ignore", divide="ignore"):
        r = np.where(total == 0, 0.0, 100.0 * g / total)
    r[np.isnan(g)] = np.nan
    return r


def atr_array(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder's average true range; NaN for rows 0..n-1."""
    if len(close) <= n:
        return np.full(len(close), np.nan)
    prev = np.concatenate([[np.nan], close[:-1]])
    tr = np.maximum.reduce([high - low, np.abs(high - prev), np.abs(low - prev)])
    return wilder_array(tr, n, 1)


def crossover_arrays(value: np.ndarray, line: np.ndarray, kept: np.ndarray, eps: float = 1e-9):
    """``cross_above`` and ``cross_below`` between consecutive *kept* rows.

    The sign of ``value - line`` counts magnitudes below ``eps`` as 0; a cross
    needs opposite non-zero signs on a kept row and the kept row before it.
    Rows that are not kept never cross.
    """
    n = len(value)
    above, below = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    idx = np.flatnonzero(kept)
    if len(idx) < 2:
        return above, below
    d = value[idx] - line[idx]
    sign = np.where(np.abs(d) < eps, 0.0, np.sign(d))
    prev = np.concatenate([[0.0], sign[:-1]])
    above[idx] = (sign > 0) & (prev < 0)
    below[idx] = (sign < 0) & (prev > 0)
    return above, below


def _kernel(emas: tuple[int, ...], macd: bool, rsi: tuple[int, ...], atr: tuple[int, ...], cross=None):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype="float64")
        for n in emas:
            pdf[f"ema{n}"] = ema_array(close, n)
        if macd:
            line, sig, hist = macd_arrays(close)
            pdf["macd"], pdf["macd_signal"], pdf["macd_hist"] = line, sig, hist
        for n in rsi:
            pdf[f"rsi{n}"] = rsi_array(close, n)
        if atr:
            high = pdf["high"].to_numpy(dtype="float64")
            low = pdf["low"].to_numpy(dtype="float64")
            for n in atr:
                pdf[f"atr{n}"] = atr_array(high, low, close, n)
        if cross is not None:
            value, line, required = cross
            kept = pdf[list(required)].notna().all(axis=1).to_numpy()
            pdf["cross_above"], pdf["cross_below"] = crossover_arrays(
                pdf[value].to_numpy(dtype="float64"), pdf[line].to_numpy(dtype="float64"), kept
            )
        return pdf

    return run


def with_recursive(
    bars: DataFrame,
    emas: Iterable[int] = (),
    macd: bool = False,
    rsi: Iterable[int] = (),
    atr: Iterable[int] = (),
    cross: tuple[str, str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Add ``ema{n}``, ``macd``/``macd_signal``/``macd_hist``, ``rsi{n}`` and ``atr{n}`` columns.

    ``bars`` must hold one row per (ticker, trade_date); select only the columns you
    need first, because every column crosses to Python and back.  Warm-up rows are NULL.
    With ``cross=(value, line, required)``, also add ``cross_above``/``cross_below`` of
    ``value`` over ``line`` between consecutive rows where every ``required`` column
    is set, so a table filtered to complete rows needs no second pass by ticker.
    """
    emas, rsi, atr = tuple(emas), tuple(rsi), tuple(atr)
    added = [f"ema{n}" for n in emas]
    if macd:
        added += ["macd", "macd_signal", "macd_hist"]
    added += [f"rsi{n}" for n in rsi] + [f"atr{n}" for n in atr]
    flags = ["cross_above", "cross_below"] if cross is not None else []
    schema = T.StructType(
        bars.schema.fields
        + [T.StructField(c, T.DoubleType()) for c in added]
        + [T.StructField(c, T.BooleanType(), False) for c in flags]
    )
    out = bars.groupBy("ticker").applyInPandas(_kernel(emas, macd, rsi, atr, cross), schema)
    # Arrow already turns NaN into NULL; the guard keeps that true for any engine setting.
    return out.select(*bars.columns, *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in added], *flags)


def ema(bars: DataFrame, n: int = 20) -> DataFrame:
    """Close EMA seeded by the mean of the first ``n`` closes (column ``ema{n}``)."""
    return with_recursive(bars, emas=(n,))


def macd(bars: DataFrame) -> DataFrame:
    """MACD (12, 26, 9) of the close: ``macd``, ``macd_signal``, ``macd_hist``; NULL before row 33."""
    return with_recursive(bars, macd=True)


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """Wilder's RSI of the close (column ``rsi{n}``)."""
    return with_recursive(bars, rsi=(n,))


def atr(bars: DataFrame, n: int = 14) -> DataFrame:
    """Wilder's average true range (column ``atr{n}``)."""
    return with_recursive(bars, atr=(n,))
