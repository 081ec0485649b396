"""The strategy back-test against a walk that follows each trade bar by bar."""

import numpy as np
import pandas as pd
import pytest

from barwise.operators.strategies import first_beyond
from barwise.plans import backtest, history
from barwise.plans.common import clean_bars, tables


def _lists(bars, i, flags):
    """What each strategy lists after bar i: (strategy, side, price)."""
    t, p = bars[i], bars[i - 1]
    if np.isnan(t.ema20):
        return
    if t.high - 10 > 1e-9 and not np.isnan(p.ema20):
        if t.close - t.ema20 > 1e-9 and p.close - p.ema20 < -1e-9:
            yield "20EMA", "buy", t.high
        if t.close - t.ema20 < -1e-9 and p.close - p.ema20 > 1e-9:
            yield "20EMA", "sell", t.low
    if flags[i]:
        yield "H/D", "buy", t.high
    if i >= 51:
        closes = [b.close for b in bars[: i + 1]]
        trend = np.mean(closes[-50:]) - np.mean(closes[-52:-2])
        middle, spread = np.mean(closes[-20:]), np.std(closes[-20:])
        if t.high - (middle + 2 * spread) > 1e-9 and trend < -1e-9:
            yield "BB", "sell", t.low
        elif t.low - (middle - 2 * spread) < -1e-9 and trend > 1e-9:
            yield "BB", "buy", t.high
    start = pd.Timestamp(t.trade_date) - pd.DateOffset(years=1)
    year = [b for b in bars[:i] if pd.Timestamp(b.trade_date) > start]
    if len(year) < i and year:
        if t.close > max(b.high for b in year):
            yield "Week", "buy", t.close
        if t.close < min(b.low for b in year):
            yield "Week", "sell", t.close


def walk(bars, flags):
    for i in range(1, len(bars) - 1):
        for strategy, side, price in _lists(bars, i, flags):
            sign, entry_bar, stop = (1 if side == "buy" else -1), bars[i + 1], bars[i].ema20
            if not (entry_bar.high > price if side == "buy" else entry_bar.low < price):
                continue
            entry = max(entry_bar.open, price) if side == "buy" else min(entry_bar.open, price)
            target, end = entry + 2 * (entry - stop), (None, None, "Open", None)
            for b in bars[i + 1 :]:
                won = b.high > target if side == "buy" else b.low < target
                if won or sign * (b.close - stop) < 0:
                    end = (b.trade_date, b.close, "Target" if won else "Stoploss", sign * (b.close - entry) / entry)
                    break
            yield (bars[i].ticker, strategy, side, bars[i].trade_date, entry_bar.trade_date, entry, stop, target, *end)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trades_equal_a_walk_bar_by_bar(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    bars = history.ema_series(spark, folder).toPandas()
    ema = next(c for c in bars.columns if c.startswith("ema"))
    flags = history.doji_flags(spark, folder).join(history.hammer_flags(spark, folder), ["ticker", "trade_date"]).join(
        history.dragonfly_doji_flags(spark, folder), ["ticker", "trade_date"])
    full = clean_bars(tables(spark, folder)).toPandas().merge(
        bars[["ticker", "trade_date", ema]].rename(columns={ema: "ema20"}), on=["ticker", "trade_date"])
    full = full.merge(flags.toPandas(), on=["ticker", "trade_date"]).sort_values(["ticker", "trade_date"])
    want, tickers = [], set(full.ticker.unique()[::4])  # the walk is slow
    for _, group in full[full.ticker.isin(tickers)].groupby("ticker"):
        flagged = (group[["doji", "hammer", "dragonfly"]] == 100).any(axis=1).tolist()
        want += walk(list(group.itertuples()), flagged)
    trades = backtest.strategy_backtest(spark, folder).collect()
    got = sorted((tuple(r) for r in trades if r.ticker in tickers), key=lambda r: r[:4])
    want.sort(key=lambda r: r[:4])
    assert len(got) == len(want) > 100 and {r[1] for r in want} == {"20EMA", "H/D", "BB", "Week"}
    for a, b in zip(got, want):
        assert a[:5] == b[:5] and a[8] == b[8] and a[10] == b[10], (a, b)
        assert all(x == y if y is None else x == pytest.approx(y) for x, y in zip(a[5:], b[5:]) if not isinstance(y, str)), (a, b)


def test_first_value_beyond_a_level():
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 33, 64):
        values = rng.integers(0, 9, n).astype(float)
        start, level = rng.integers(0, n, 50), rng.integers(-1, 10, 50).astype(float)
        want = [next((i for i in range(s, n) if values[i] > x), n) for s, x in zip(start, level)]
        assert first_beyond(values, start, level).tolist() == want
