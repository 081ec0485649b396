"""Payload parsing with odd bodies, and loads that can run twice."""

import datetime as dt

from barwise.plans import rebalancing
from barwise.sources import payloads as J

T0 = dt.datetime(2024, 12, 31, 23, 0)

# Made-up vendor responses for the test: numbers as text, a null entry, a
# truncated body and two fetches of one ticker.
BODIES = [
    (1, T0, "3m", '{"AAA": {"chart": [{"date": "2024-12-30", "uOpen": "10.5", "uHigh": 11, "uLow": 10, "uClose": 10.75, "uVolume": "100"}]}, "BBB": null}'),
    (2, T0 + dt.timedelta(minutes=5), "3m", '{"AAA": {"chart": [{"date": "2024-12-30", "uOpen": 10.5, "uHigh": 11, "uLow": 10, "uClose": 10.8, "uVolume": 100}, {"date": "2024-12-31", "uOpen": null, "uHigh": 12, "uLow": 11, "uClose": 11.5}]}}'),
    (3, T0, "1y", '{"CCC": {"chart": [{"date": "2024-12-31", "uOpen": 1, "uHigh": 2, "uLow": 1, "uClose": 2, "uVol'),
    (4, T0, "previous", '{"AAA": {"previous": {"date": "2024-12-31", "uOpen": 11, "uHigh": 12, "uLow": 10.5, "uClose": "11.25", "uVolume": 50, "symbol": "AAA", "change": 0.4}}, "DDD": {"previous": null}}'),
]
SCHEMA = "batch_id long, fetched_at timestamp, span string, body string"


def test_history_bars_latest_fetch_wins_and_bad_bodies_are_skipped(spark):
    p = spark.createDataFrame(BODIES, SCHEMA)
    got = {(r.ticker, r.trade_date): r for r in J.parse_history_json(p).collect()}
    assert set(got) == {("AAA", dt.date(2024, 12, 30)), ("AAA", dt.date(2024, 12, 31))}
    assert got[("AAA", dt.date(2024, 12, 30))].close == 10.8 and got[("AAA", dt.date(2024, 12, 30))].batch_id == 2
    assert got[("AAA", dt.date(2024, 12, 31))].open is None and got[("AAA", dt.date(2024, 12, 31))].volume is None
    assert [r.batch_id for r in J.skipped_bodies(p).collect()] == [3]


def test_previous_bars_parse_text_numbers(spark):
    rows = J.parse_previous_json(spark.createDataFrame(BODIES, SCHEMA)).collect()
    assert [(r.ticker, r.close, r.volume) for r in rows] == [("AAA", 11.25, 50)]


def test_value_log_appends_once(spark, sf001, tmp_path):
    store = str(tmp_path / "value_log")
    a = rebalancing.portfolio_value_log(spark, sf001, store=store).count()
    b = rebalancing.portfolio_value_log(spark, sf001, store=store).count()
    assert a == b > 0


def test_unpivot_keeps_dotted_tickers(spark):
    from barwise.sources.files import unpivot_bars

    wide = spark.createDataFrame(
        [(T0, (1.0, 2.0, 0.5, 1.5, 10), None), (T0 + dt.timedelta(minutes=1), (1.5, 2.5, 1.0, 2.0, 20), (5.0, 6.0, 4.0, 5.5, 7))],
        "ts timestamp, `BRK.B` struct<open:double,high:double,low:double,close:double,volume:bigint>,"
        " XYZ struct<open:double,high:double,low:double,close:double,volume:bigint>",
    )
    got = sorted((r.ticker, r.ts, r.close) for r in unpivot_bars(wide).collect())
    assert got == [("BRK.B", T0, 1.5), ("BRK.B", T0 + dt.timedelta(minutes=1), 2.0), ("XYZ", T0 + dt.timedelta(minutes=1), 5.5)]


def test_last_trade_csv_is_read_by_position(spark, tmp_path):
    from barwise.sources.files import read_last_trades

    path = tmp_path / "last.csv"
    # Made-up last-trade file for the test; the header names are ignored, positions count.
    path.write_text("sym,px,sz,t,sequence\nAAA,10.5,100,1735678800000,7\nBBB,2.25,5,1735678860000,9\n")
    got = sorted((r.ticker, r.price, r.size, r.time, r.seq) for r in read_last_trades(spark, str(path)).collect())
    assert got == [
        ("AAA", 10.5, 100, dt.datetime(2024, 12, 31, 21, 0), 7),
        ("BBB", 2.25, 5, dt.datetime(2024, 12, 31, 21, 1), 9),
    ]


def test_table_round_trips_and_empty_replace(spark, tmp_path):
    from barwise.sources.tables import read_table, write_table

    target = str(tmp_path / "t")
    df = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "ticker string, close double")
    write_table(df, target)
    write_table(df.limit(1), target, "append")
    assert read_table(spark, target).count() == 3
    assert read_table(spark, target, "SELECT ticker FROM source_table WHERE close > 1").count() == 1
    write_table(df.limit(0), target)
    empty = read_table(spark, target)
    assert empty.count() == 0 and empty.columns == ["ticker", "close"]
    df.createOrReplaceTempView("quotes_now")
    assert read_table(spark, None, "SELECT count(*) AS n FROM quotes_now").first().n == 2


def test_one_odd_entry_costs_no_other_ticker_its_bars(spark):
    # Made-up bodies for the test: entries and bars of the wrong kind, and text that isn't one JSON object.
    bar = '{"date": "2024-12-31", "uOpen": 1, "uHigh": 2, "uLow": 1, "uClose": 2, "uVolume": "7.0"}'
    good = f'{{"chart": [{bar}]}}'
    bodies = [
        (1, T0, "3m", f'{{"AAA": {good}, "BBB": "Unknown symbol", "CCC": {good}, "DDD": [], "EEE": {{"chart": 5}}}}'),
        (2, T0, "3m", f'{{"FFF": {{"chart": ["odd", {bar}, null]}}}}'),
        (3, T0, "3m", f'{{"GGG": {good}}} and more'),
        (4, T0, "3m", f'{{"HHH": {good}}}, {{"III": {good}}}'),
        (5, T0, "3m", f'{{"JJJ": {good}}}{{"KKK": {good}}}'),
    ]
    p = spark.createDataFrame(bodies, SCHEMA)
    rows = J.parse_history_json(p).collect()
    assert sorted((r.ticker, r.close, r.volume) for r in rows) == [("AAA", 2, 7), ("CCC", 2, 7), ("FFF", 2, 7)]
    assert sorted(r.batch_id for r in J.skipped_bodies(p).collect()) == [3, 4, 5]


def test_symbols_and_quantities_in_odd_forms(spark):
    from barwise.functions.columns import as_long, clean_symbol

    df = spark.createDataFrame([("\t ab c \n", "10.0"), ("X", "1.5")], "s string, q string")
    assert [tuple(r) for r in df.select(clean_symbol("s"), as_long("q")).collect()] == [("AB C", 10), ("X", None)]
