"""Properties of the indicator jobs on generated price series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barwise.operators import indicators as I
from barwise.operators.crossovers import feature_table

D0 = dt.date(2020, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

prices = st.lists(st.floats(min_value=1.0, max_value=500.0, allow_nan=False, allow_infinity=False), min_size=1, max_size=60)


def _frame(spark, series: dict[str, list[float]], partitions: int = 1):
    rows = []
    for ticker, closes in series.items():
        for i, c in enumerate(closes):
            rows.append((ticker, D0 + dt.timedelta(days=i), c, c * 1.01, c * 0.98, c))
    df = spark.createDataFrame(rows, "ticker string, trade_date date, open double, high double, low double, close double")
    return df.repartition(partitions)


def _values(df, cols):
    return {(r.ticker, r.trade_date): tuple(r[c] for c in cols) for r in df.collect()}


@SETTINGS
@given(a=prices, b=prices)
def test_partitioning_and_other_tickers_do_not_change_results(spark, a, b):
    cols = ["ema5", "rsi3", "atr3", "macd"]
    alone = _values(I.with_recursive(_frame(spark, {"AAA": a}), emas=(5,), rsi=(3,), atr=(3,), macd=True), cols)
    both = _values(
        I.with_recursive(_frame(spark, {"AAA": a, "BBB": b}, partitions=3), emas=(5,), rsi=(3,), atr=(3,), macd=True),
        cols,
    )
    assert {k: v for k, v in both.items() if k[0] == "AAA"} == alone


@SETTINGS
@given(a=prices, extra=prices)
def test_later_bars_never_change_earlier_values(spark, a, extra):
    cols = ["ema5", "rsi3", "atr3", "sma4"]
    short = _values(I.sma(I.with_recursive(_frame(spark, {"AAA": a}), emas=(5,), rsi=(3,), atr=(3,)), 4), cols)
    longer = _values(I.sma(I.with_recursive(_frame(spark, {"AAA": a + extra}), emas=(5,), rsi=(3,), atr=(3,)), 4), cols)
    assert {k: longer[k] for k in short} == short


@SETTINGS
@given(a=prices)
def test_rsi_stays_within_bounds(spark, a):
    for (rsi,) in _values(I.rsi(_frame(spark, {"AAA": a}), 3), ["rsi3"]).values():
        assert rsi is None or 0.0 <= rsi <= 100.0


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=st.lists(st.floats(min_value=5.0, max_value=50.0, allow_nan=False), min_size=200, max_size=260))
def test_feature_table_starts_at_row_199(spark, a):
    out = feature_table(_frame(spark, {"AAA": a}))
    assert out.count() == len(a) - 199
