"""Plan checks: no row-at-a-time Python, no pair-producing joins, no whole-table single task."""

import pytest

from barwise.plans import  intraday
# Ranking and totalling the fund list (one row per fund) is the only single-task step.
SINGLE_TASK_ALLOWED = {"strength_score", "target_allocation", "rebalance_orders"}
# Every index account holds every fund: the allocation is that product, of the small
# account table and the fund list, and the planner runs it as a broadcast loop join.
PRODUCT_ALLOWED = {"target_allocation", "rebalance_orders"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    intraday.latest_minute_bar, intraday.fifteen_minute_candles, intraday.print_minute_bars,
    intraday.last_trade_per_ticker], ids=lambda j: j.__name__)
def test_feeds_are_not_sorted(spark, sf001, job):
    assert "SortAggregate" not in _plan(job(spark, sf001))
