"""The fund rotation back-test against the strength screen run for single sessions."""

import datetime as dt

import numpy as np
import pytest

from barwise.operators.indicators import ema_array, wilder_array
from barwise.operators.rotation import SeededAverages
from barwise.plans import rebalancing, screening
from barwise.plans.common import clean_bars, funds, tables


def test_sampled_sessions_equal_the_strength_screen(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = rebalancing.index_backtest(spark, folder).orderBy("trade_date").collect()
    assert got[0].trade_date == dt.date(2020, 1, 2) and got[0].daily_return == 0 and len(got) > 1200
    assert got[-1].growth == pytest.approx(np.prod([1 + r.daily_return for r in got]))
    t = tables(spark, folder)
    bars = clean_bars(t, tickers=funds(t)).toPandas().sort_values("trade_date")
    for i in (0, 40, 301, 498, 777, 1000, len(got) - 2):
        day, following = got[i].trade_date, got[i + 1].trade_date
        scored = screening.strength_score(spark, folder, day).collect()
        total = sum(r.points for r in scored)
        newest = bars[bars.trade_date <= following].groupby("ticker").close.last()
        earned = sum(r.points / total * (newest[r.ticker] / r.last_close - 1) for r in scored) if total else 0
        assert got[i].points_total == total and got[i + 1].daily_return == pytest.approx(earned, abs=1e-12)


def test_later_bars_change_no_earlier_session(spark, data_root):
    folder = f"{data_root}/odd"
    long, short = (rebalancing.index_backtest(spark, folder, "2023-06-01", as_of).collect() for as_of in ("2024-12-31", "2024-02-29"))
    assert 0 < len(short) < len(long) and sorted(long)[: len(short)] == sorted(short)


def test_averages_of_any_stretch():
    values = np.random.default_rng(3).normal(50, 5, 300)
    for start, end in ((0, 299), (37, 250), (280, 299), (100, 112)):
        for n in (5, 12):
            span = [np.array([x]) for x in (end, start, start + n)]
            assert SeededAverages(values, 2 / (n + 1)).at(*span)[0] == pytest.approx(ema_array(values[start : end + 1], n)[-1])
            assert SeededAverages(values, 1 / n).at(*span)[0] == pytest.approx(wilder_array(values[start : end + 1], n, 0)[-1])
    assert np.isnan(SeededAverages(values, 0.5).at(np.array([3]), np.array([0]), np.array([5]))[0])
