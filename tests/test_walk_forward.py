"""Yearly choice of crossover settings against the strategy back-test and a plain count."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators.walk_forward import closed_trades, walk_forward
from barwise.plans.backtest import strategy_backtest, walk_forward_backtest
from barwise.plans.common import clean_bars, tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_results_equal_those_counted_from_single_trades(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {(r.test_year, r.n, r.reward): r for r in walk_forward_backtest(spark, folder).collect()}
    assert len(got) == 5 * 6 * 3
    for reward in (1, 2, 3):
        trades = strategy_backtest(spark, folder, reward).where("strategy = '20EMA' AND outcome != 'Open'").collect()
        for year in range(2020, 2025):
            row = got[year, 20, reward]
            train = [t.gain for t in trades if t.exit_date.year < year]
            test = [t.gain for t in trades if t.signal_date.year == year]
            assert (row.train_trades, row.test_trades) == (len(train), len(test))
            assert (row.train_gain, row.test_gain) == pytest.approx((sum(train), sum(test)))
    for year in range(2020, 2025):
        rows = [r for r in got.values() if r.test_year == year and r.train_trades]
        best = max((r.train_gain for r in rows), default=0)
        want = min(((r.n, r.reward) for r in rows if r.train_gain >= best - 1e-9), default=None)
        assert [(r.n, r.reward) for r in got.values() if r.test_year == year and r.chosen] == ([want] if want else [])


def test_later_bars_change_no_choice(spark, sf001):
    bars = clean_bars(tables(spark, sf001))
    columns = ["test_year", "n", "reward", "train_trades", "train_gain", "chosen"]
    known = bars.where("trade_date < '2023-01-01'")
    whole, cut = ({tuple(r)[:3]: tuple(r)[3:] for r in walk_forward(closed_trades(b), [2023]).select(columns).collect()}
                  for b in (bars, known))
    assert whole.keys() == cut.keys() and sum(r[2] for r in cut.values()) == 1
    for key, row in cut.items():
        assert row == (pytest.approx(whole[key][0]), pytest.approx(whole[key][1]), whole[key][2])


def test_ties_go_to_the_smallest_setting_and_nothing_is_chosen_without_trades(spark):
    day = dt.date(2021, 5, 3)
    trades = spark.createDataFrame([(20, 3, day, day, 0.5), (20, 1, day, day, 0.5 - 1e-12), (50, 1, day, day, 0.1)],
                                   "n int, reward int, signal_date date, exit_date date, gain double")
    chosen = walk_forward(trades, [2021, 2022]).where(F.col("chosen")).collect()
    assert [(r.test_year, r.n, r.reward, r.train_trades) for r in chosen] == [(2022, 20, 1, 1)]
