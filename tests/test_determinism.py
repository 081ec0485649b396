"""Results do not depend on partition counts or runtime re-planning.

Recomputing a lost partition must give the same rows, so every tie is broken
by data, never by arrival order.
"""

from barwise.plans import backtest, history, intraday, screening, trading


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _with(spark, settings, fn):
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return fn()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_same_rows_under_other_partitioning(spark, sf001):
    jobs = [history.recent_bars, history.ema_series, intraday.print_minute_bars, screening.strength_score,
            trading.fund_orders, trading.mark_trades, backtest.long_outcomes]
    plain = [_rows(job(spark, sf001)) for job in jobs]
    other = _with(
        spark,
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false",
         "spark.sql.autoBroadcastJoinThreshold": "-1"},
        lambda: [_rows(job(spark, sf001)) for job in jobs],
    )
    for job, a, b in zip(jobs, plain, other):
        assert a == b, job.__name__
