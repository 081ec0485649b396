"""Signal labelling against a bar-by-bar sequential model of the same rules."""

import datetime as dt
import math

import pandas as pd
import pytest

from barwise.operators import outcomes as OC
from barwise.operators.bars import clean_daily_bars
from barwise.operators.crossovers import feature_table

D0 = dt.date(2024, 1, 1)
COLS = ["signal_date", "trigger", "stop", "entry_date", "entry_price", "target", "exit_date", "outcome"]


def sequential(pdf: pd.DataFrame, long: bool, reward: float = 2.0) -> list[tuple]:
    """Walk one ticker's bars in order, one setup at a time."""
    out, cur = [], None

    def close_setup(setup, ended_by_signal):
        if setup["entry_date"] is None:
            setup["outcome"] = "NoEntry"
        elif setup["outcome"] is None:
            setup["outcome"] = "Superseded" if ended_by_signal else "Open"
        out.append(tuple(setup[c] for c in COLS))

    for r in pdf.sort_values("trade_date").itertuples(index=False):
        if (r.cross_above if long else r.cross_below):
            if cur is not None:
                close_setup(cur, True)
            cur = dict(signal_date=r.trade_date, trigger=r.high if long else r.low, stop=r.ema20,
                       entry_date=None, entry_price=None, target=None, exit_date=None, outcome=None)
            continue
        if cur is None or cur["outcome"] is not None:
            continue
        if cur["entry_date"] is None:
            hit = r.high > cur["trigger"] if long else r.low < cur["trigger"]
            if not hit:
                continue
            price = max(r.open, cur["trigger"]) if long else min(r.open, cur["trigger"])
            cur.update(entry_date=r.trade_date, entry_price=price, target=price + (price - cur["stop"]) * reward)
        tgt = r.high > cur["target"] if long else r.low < cur["target"]
        stp = r.close < cur["stop"] if long else r.close > cur["stop"]
        if tgt or stp:
            cur.update(exit_date=r.trade_date, outcome="Target" if tgt else "Stoploss")
    if cur is not None:
        close_setup(cur, False)
    return out


def _norm(rows):
    def n(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        if isinstance(v, pd.Timestamp):
            return v.date()
        return v
    return sorted(tuple(n(v) for v in r) for r in rows)


@pytest.mark.parametrize("long", [True, False])
def test_windows_match_sequential_walk(spark, sf001, long):
    feats = feature_table(clean_daily_bars(spark.read.parquet(f"{sf001}/daily_bars.parquet"))).cache()
    got = (OC.long_outcomes(feats) if long else OC.short_outcomes(feats)).toPandas()
    pdf = feats.toPandas()
    for ticker, group in pdf.groupby("ticker"):
        expected = _norm(sequential(group, long))
        mine = _norm(got[got.ticker == ticker][COLS].itertuples(index=False))
        assert mine == expected, ticker
    assert len(got) > 100


def _features(spark, rows):
    data = [("AAA", D0 + dt.timedelta(days=i), *map(float, r[:5]), r[5], r[6]) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "ticker string, trade_date date, open double, high double, low double, close double, ema20 double,"
        " cross_above boolean, cross_below boolean",
    )


def test_long_example(spark):
    f = _features(spark, [(49, 50, 47, 49, 48, True, False), (51, 52, 50, 51, 48, False, False),
                          (52, 58, 51, 47, 48, False, False)])
    r = OC.long_outcomes(f).collect()[0]
    assert (r.entry_price, r.target, r.outcome, r.exit_date) == (51.0, 57.0, "Target", D0 + dt.timedelta(days=2))


def test_short_without_entry(spark):
    f = _features(spark, [(51, 53, 50, 51, 52, False, True), (51, 52, 50.5, 51, 52, False, False)])
    r = OC.short_outcomes(f).collect()[0]
    assert (r.outcome, r.entry_date, r.target) == ("NoEntry", None, None)


def test_new_signal_supersedes_an_entered_setup(spark):
    f = _features(spark, [(49, 50, 47, 49, 48, True, False), (51, 52, 50, 51, 48, False, False),
                          (51, 53, 50, 51, 49, True, False), (51, 52, 50, 51, 49, False, False)])
    got = [(r.signal_date, r.outcome) for r in OC.long_outcomes(f).orderBy("signal_date").collect()]
    assert got == [(D0, "Superseded"), (D0 + dt.timedelta(days=2), "NoEntry")]


def test_feature_table_crosses_over_complete_rows_only(spark, sf001):
    from barwise.operators.crossovers import crossovers

    feats = feature_table(clean_daily_bars(spark.read.parquet(f"{sf001}/daily_bars.parquet"))).cache()
    again = crossovers(feats.drop("cross_above", "cross_below"), "close", "ema20")
    assert feats.count() > 0
    assert feats.exceptAll(again.select(*feats.columns)).count() == 0
    first = feats.groupBy("ticker").agg({"trade_date": "min"}).withColumnRenamed("min(trade_date)", "trade_date")
    assert feats.join(first, ["ticker", "trade_date"]).where("cross_above OR cross_below").count() == 0


def test_short_as_written_wins_on_the_entry_bar(spark):
    f = _features(spark, [(51, 53, 50, 51, 52, False, True), (51, 52, 50.5, 51, 52, False, False)])
    r = OC.short_outcomes(f, as_written=True).collect()[0]
    assert (r.outcome, r.entry_date, r.exit_date) == ("Target", D0 + dt.timedelta(days=1), D0 + dt.timedelta(days=1))
