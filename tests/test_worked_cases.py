"""Hand-worked cases for seeds, warm-ups, thresholds and ties, on small frames built here."""

import datetime as dt

from pyspark.sql import functions as F

from barwise.operators import indicators as I
from barwise.operators import orders as O
from barwise.operators import screens as S
from barwise.operators import trades as TR
from barwise.operators.crossovers import crossovers

D0 = dt.date(2024, 1, 1)


def bars(spark, rows, ticker="AAA"):
    """(open, high, low, close) rows on consecutive days."""
    data = [(ticker, D0 + dt.timedelta(days=i), float(o), float(h), float(lo), float(c)) for i, (o, h, lo, c) in enumerate(rows)]
    return spark.createDataFrame(data, "ticker string, trade_date date, open double, high double, low double, close double")


def closes(spark, values, ticker="AAA"):
    return bars(spark, [(v, v, v, v) for v in values], ticker)


def series(df, col):
    return [None if r[col] is None else round(r[col], 6) for r in df.orderBy("trade_date").collect()]


def test_ema_seed_and_recursion(spark):
    assert series(I.ema(closes(spark, [3, 6, 9, 18, 6]), 3), "ema3") == [None, None, 6.0, 12.0, 9.0]


def test_rsi_wilder(spark):
    assert series(I.rsi(closes(spark, [3, 6, 9, 18, 6]), 2), "rsi2") == [None, None, 100.0, 100.0, 33.333333]


def test_true_range_and_atr(spark):
    b = bars(spark, [(10, 11, 9, 10), (11, 12, 11, 11), (14, 15, 13, 14), (13, 14, 12, 13)])
    assert series(I.true_range(b), "true_range") == [None, 2.0, 4.0, 2.0]
    assert series(I.atr(b, 2), "atr2") == [None, None, 3.0, 2.5]


def test_bollinger_population_deviation(spark):
    out = I.bollinger(closes(spark, [2, 4, 4, 4, 5, 5, 7, 9]), 8).orderBy("trade_date").collect()[-1]
    assert (round(out.bb_lower, 9), round(out.bb_middle, 9), round(out.bb_upper, 9)) == (1.0, 5.0, 9.0)


def test_macd_warm_up_on_flat_closes(spark):
    out = series(I.macd(closes(spark, [10.0] * 40)), "macd_hist")
    assert out[:33] == [None] * 33 and out[33:] == [0.0] * 7


def test_ticker_histories_do_not_mix(spark):
    both = closes(spark, [3, 6, 9, 18, 6], "AAA").unionByName(closes(spark, [1, 1, 1, 1, 1], "BBB"))
    out = {(r.ticker, r.trade_date): r.ema3 for r in I.ema(both, 3).collect()}
    assert round(out[("AAA", D0 + dt.timedelta(days=4))], 6) == 9.0
    assert out[("BBB", D0 + dt.timedelta(days=4))] == 1.0


def test_equal_close_and_line_is_no_cross(spark):
    df = closes(spark, [1, 3, 2, 2 + 1e-12, 1]).withColumn("line", F.lit(2.0))
    got = [(r.cross_above, r.cross_below) for r in crossovers(df, "close", "line").orderBy("trade_date").collect()]
    assert got == [(False, False), (True, False), (False, False), (False, False), (False, False)]


def _priced(spark, rows):
    schema = "account string, ticker string, side string, strategy string, price double, current_price double, price_difference double"
    return spark.createDataFrame(
        [(a, t, s, st, p, c, None if c is None else p - c) for a, t, s, st, p, c in rows], schema
    )


def test_size_orders_caps_shares_and_value(spark):
    priced = _priced(spark, [("A1", t, "buy", "BB", 1.0, p) for t, p in [("P8", 8.0), ("P10", 10.0), ("P30", 30.0), ("P6000", 6000.0)]])
    got = {r.ticker: r.qty for r in O.size_orders(priced).collect()}
    assert got == {"P8": 500, "P10": 500, "P30": 166}


def test_fund_orders_stop_at_first_order_that_does_not_fit(spark):
    sized = spark.createDataFrame(
        [("A1", "T1", "buy", "20EMA", 1.0, 50.0, 100), ("A1", "T2", "sell", "20EMA", 1.0, 45.0, 100),
         ("A1", "T3", "buy", "H/D", 1.0, 1.0, 100)],
        "account string, ticker string, side string, strategy string, price double, current_price double, qty long",
    )
    accounts = spark.createDataFrame([("A1", 9000.0)], "account string, buying_power double")
    got = [(r.ticker, r.priority) for r in O.fund_orders(sized, accounts).collect()]
    assert got == [("T1", 1)]


def test_target_levels_for_both_sides(spark):
    trades = spark.createDataFrame(
        [(1, "buy", 100.0, 95.0, None), (2, "sell", 100.0, 104.0, 0.0), (3, "buy", 100.0, None, None)],
        "trade_id long, side string, entry_price double, stop_price double, target_price double",
    )
    got = {r.trade_id: r.target_price for r in TR.target_levels(trades).collect()}
    assert got == {1: 110.0, 2: 92.0, 3: None}


def test_stop_wins_over_target_on_one_candle(spark):
    trades = spark.createDataFrame(
        [(1, "A1", "X", "buy", 10, 95.0, 110.0)],
        "trade_id long, account string, ticker string, side string, qty long, stop_price double, target_price double",
    )
    candle = spark.createDataFrame(
        [("X", dt.datetime(2024, 12, 31, 20, 45), 111.0, 90.0, 94.0)],
        "ticker string, window_start timestamp, high double, low double, close double",
    )
    assert [r.reason for r in TR.exit_signals(trades, candle).collect()] == ["Stoploss"]


def test_near_high_threshold(spark):
    q = spark.createDataFrame(
        [("A", 100.0, 102.0, 50.0), ("B", 100.0, 101.5, 50.0), ("C", 100.0, 99.0, 50.0), ("D", None, 99.0, 50.0)],
        "ticker string, close double, week52_high double, week52_low double",
    )
    assert sorted(r.ticker for r in S.near_52w_high(S.clean_quotes(q)).collect()) == ["B", "C"]


def test_short_fund_history_scores_minus_one(spark):
    b = closes(spark, [10, 11, 12], "QAA1").withColumn("trade_date", F.date_add("trade_date", 360))
    funds = spark.createDataFrame([("QAA1",)], "ticker string")
    got = S.strength_score(b, funds, dt.date(2024, 12, 31)).collect()
    assert [(r.ticker, r.points, r.rank) for r in got] == [("QAA1", -1, 1)]


def test_breakout_tests_each_bound_alone(spark):
    quotes = spark.createDataFrame(
        [("X", 10.0, 0.0), ("Y", None, 5.0), ("Z", 8.0, 6.0)], "ticker string, week52_high double, week52_low double"
    )
    last = spark.createDataFrame([("X", 11.0), ("Y", 4.0), ("Z", 9.0)], "ticker string, price double")
    got = sorted((r.ticker, r.side) for r in S.breakout_screen(quotes, last).collect())
    assert got == [("X", "buy"), ("Y", "sell"), ("Z", "buy")]


def test_funding_as_written_compares_price_plus_quantity_per_call(spark):
    sized = spark.createDataFrame(
        [("A1", "T1", "buy", "20EMA", 1.0, 50.0, 100), ("A1", "T2", "buy", "20EMA", 1.0, 9000.0, 1),
         ("A1", "T3", "buy", "20EMA", 1.0, 1.0, 100), ("A1", "T4", "buy", "H/D", 1.0, 1.0, 100)],
        "account string, ticker string, side string, strategy string, price double, current_price double, qty long",
    )
    accounts = spark.createDataFrame([("A1", 1000.0)], "account string, buying_power double")
    got = sorted(r.ticker for r in O.fund_orders(sized, accounts, as_written=True).collect())
    assert got == ["T1", "T4"]


def test_sma_kind_labels_and_uses_a_plain_average(spark):
    # 21 flat closes then a jump: the newest close crosses above its 20-bar mean.
    rows = [(10, 11, 9, 10)] * 20 + [(9, 10, 8, 9)] + [(12, 13, 11, 12)]
    members = spark.createDataFrame([("AAA",)], "ticker string")
    got = S.ma_crossover_screen(bars(spark, rows), members, kind="SMA", n=20).collect()
    assert [(r.ticker, r.side, r.price, r.strategy) for r in got] == [("AAA", "buy", 13.0, "20SMA")]


def test_unset_target_starts_from_the_brokers_entry_price(spark):
    trades = spark.createDataFrame(
        [(1, "A1", "AAA", "buy", 100.0, 90.0, None, None), (2, "A1", "BBB", "buy", 50.0, 45.0, 0.0, 7.0)],
        "trade_id long, account string, ticker string, side string, entry_price double, stop_price double, "
        "target_price double, unrealized_pl double",
    )
    held = spark.createDataFrame(
        [("A1", "AAA", 1020.0, 102.0, 104.0, 20.0)],
        "account string, ticker string, cost_basis double, avg_entry_price double, current_price double, unrealized_pl double",
    )
    rows = {r.trade_id: r for r in TR.target_levels(TR.with_broker_values(trades, held)).collect()}
    assert (rows[1].entry_price, rows[1].unrealized_pl, rows[1].target_price) == (102.0, 20.0, 126.0)
    assert (rows[2].entry_price, rows[2].unrealized_pl, rows[2].target_price) == (50.0, 7.0, 60.0)
