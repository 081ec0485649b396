"""Spark jobs against independent DuckDB statements of the same results."""

import pytest

from barwise.plans import  trading
from tests.frames import assert_same, duck


TRADING_CASES = {
    "priced_watchlist": (trading.priced_watchlist, trading.PRICED_WATCHLIST_SQL),
    "triggered_entries": (trading.triggered_entries, trading.TRIGGERED_ENTRIES_SQL),
    "size_orders": (trading.size_orders, trading.SIZE_ORDERS_SQL),
    "fund_orders": (trading.fund_orders, trading.FUND_ORDERS_SQL),
    "active_trades_snapshot": (trading.active_trades_snapshot, trading.ACTIVE_TRADES_SNAPSHOT_SQL),
    "trade_history_rows": (trading.trade_history_rows, trading.TRADE_HISTORY_ROWS_SQL),
    "intraday_trade_cycle": (trading.intraday_trade_cycle, trading.INTRADAY_TRADE_CYCLE_SQL),
    "prune_triggered": (trading.prune_triggered, trading.PRUNE_TRIGGERED_SQL),
    "exclude_held": (trading.exclude_held, trading.EXCLUDE_HELD_SQL),
}


@pytest.mark.parametrize("name", sorted(TRADING_CASES))
def test_watchlist_jobs_match_duckdb_where_lists_exist(spark, data_root, name):
    folder = f"{data_root}/sf0.1"
    job, sql = TRADING_CASES[name]
    expected = duck(folder).sql(sql).df()
    assert len(expected) > 0 or name != "priced_watchlist"
    assert_same(job(spark, folder), expected)
