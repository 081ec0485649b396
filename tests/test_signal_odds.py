"""Success odds of signals: better than a constant guess, and blind to what comes later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators.odds import success_odds
from barwise.plans import backtest
from barwise.plans.common import tables


def test_odds_beat_the_share_of_past_successes(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = backtest.signal_success_odds(spark, folder).toPandas()
    features = backtest.write_feature_table(spark, folder)
    past = backtest._both_sides(features).where("exit_date < '2024-01-01'").toPandas()
    share = (past.outcome == "Target").mean()
    assert got.odds.between(0, 1).all() and (got.signal_date >= dt.date(2024, 1, 1)).all()
    known = got[got.succeeded.notna()]
    ended = known.succeeded.astype(float)
    assert len(known) >= 200 and ((known.odds - ended) ** 2).mean() < ((share - ended) ** 2).mean() - 0.003


def test_later_bars_change_no_odds(spark, data_root, tmp_path):
    whole, part = f"{data_root}/sf0.01", str(tmp_path)
    tables(spark, whole).daily_bars.where(F.col("trade_date") < "2024-07-01").write.parquet(f"{part}/daily_bars.parquet")
    before, after = ({(r.ticker, r.side, r.signal_date): r.odds for r in backtest.signal_success_odds(spark, folder).collect()}
                     for folder in (part, whole))
    assert 10 < len(before) < len(after)
    assert all(after[key] == pytest.approx(odds, rel=1e-6) for key, odds in before.items())


def test_odds_without_past_signals(spark):
    columns = ("ticker string, side string, signal_date date, exit_date date, outcome string, trigger double, stop double, "
               "close double, atr14 double, rsi14 double, ema20 double, sma50 double")
    day = dt.date(2024, 2, 1)
    signals = spark.createDataFrame([("A", "long", day, None, "Open", 10.0, 9.0, 10.0, 0.0, 50.0, 9.0, 9.0)], columns)
    assert [tuple(r) for r in success_odds(signals, "2024-01-01").collect()] == [("A", "long", day, None, 0.5)]
