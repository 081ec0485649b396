"""Jobs write their side tables, replace what they replace, and agree with their parts."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barwise.plans import backtest, rebalancing, screening, trading


def _read(spark, path):
    return spark.read.parquet(path)


def test_premarket_writes_every_table(spark, sf001, tmp_path):
    out = str(tmp_path / "premarket")
    lists = screening.premarket_scan(spark, sf001, out=out)
    for name in ("latest_quotes", "near_high", "near_low", "bear_count"):
        assert os.path.isdir(f"{out}/{name}")
    assert lists.where("list = 'high'").count() == _read(spark, f"{out}/near_high").count()
    assert lists.where("list = 'low'").count() == _read(spark, f"{out}/near_low").count()


def test_morning_job_writes_freshness_and_watchlist(spark, sf001, tmp_path):
    out = str(tmp_path / "morning")
    lists = screening.morning_watchlists(spark, sf001, out=out)
    assert _read(spark, f"{out}/freshness").columns == ["ticker", "stored_date", "feed_date", "stale"]
    assert lists.count() == _read(spark, f"{out}/watchlist").count()
    swing = spark.read.parquet(f"{sf001}/accounts.parquet").where("status = 'ACTIVE' AND family = 'swing'").count()
    rows = screening.ma_crossover_screen(spark, sf001).count() + screening.candle_screen(spark, sf001).count()
    rows += screening.bollinger_screen(spark, sf001).count()
    assert lists.where(F.col("strategy") != "Week").count() == swing * rows


def test_rebalance_writes_snapshot_log_and_values_once(spark, sf001, tmp_path):
    out = str(tmp_path / "rebalance")
    orders = rebalancing.index_rebalance(spark, sf001, out=out)
    log = _read(spark, f"{out}/trade_history")
    assert log.count() == orders.count() and log.where("action <> 'Rebalanced'").count() == 0
    values = _read(spark, f"{out}/value_log").count()
    rebalancing.append_value_log(
        spark, sf001, f"{out}/value_log", accounts=spark.read.parquet(f"{sf001}/accounts.parquet").where("family = 'index'")
    )
    assert _read(spark, f"{out}/value_log").count() == values
    assert os.path.isdir(f"{out}/holdings")


def test_intraday_cycle_orders_are_exits_then_funded_entries(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    out = str(tmp_path / "intraday")
    orders = trading.intraday_trade_cycle(spark, folder, out=out)
    closing = trading.closing_orders(spark, folder)
    funded = trading.fund_orders(spark, folder)
    assert orders.where("order_group = 0").count() == closing.count()
    assert orders.where("order_group = 1").count() == funded.count()
    for name in ("marked_trades", "watchlist", "active_trades", "trade_history"):
        assert os.path.isdir(f"{out}/{name}")
    assert _read(spark, f"{out}/trade_history").count() == funded.count() + closing.count()


def test_backtest_counts_equal_the_summary_of_its_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "backtest")
    counts = backtest.signal_backtest(spark, sf001, out=out)
    longs, shorts = _read(spark, f"{out}/long_outcomes"), _read(spark, f"{out}/short_outcomes")
    assert counts.where("side = 'long'").agg(F.sum("signals")).first()[0] == longs.count()
    assert counts.where("side = 'short'").agg(F.sum("signals")).first()[0] == shorts.count()
    assert counts.exceptAll(backtest.outcome_summary(spark, sf001)).count() == 0


def test_intraday_cycle_reports_the_brokers_values(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.1", str(tmp_path / "intraday")
    trading.intraday_trade_cycle(spark, folder, out=out)
    marked = trading.mark_trades(spark, folder).select("trade_id", "entry_price", "unrealized_pl")
    levels = _read(spark, f"{out}/levels")
    assert levels.select(marked.columns).exceptAll(marked).count() == 0
    # Some of the broker's values differ from the stored ones, so the comparison has something to find.
    assert marked.exceptAll(spark.read.parquet(f"{folder}/open_trades.parquet").select(marked.columns)).count() > 0
