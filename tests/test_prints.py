"""Price summaries against exact quantiles, and prints against bars at the edges of a minute."""

import datetime as dt

import numpy as np
import pytest

from barwise.operators.prints import SHARES, print_deviations
from barwise.plans import intraday


@pytest.mark.parametrize("days", [("2024-12-27", "2024-12-31"), ("2024-12-30", "2024-12-30")])
def test_quantiles_lie_within_the_stated_error(spark, data_root, days):
    folder = f"{data_root}/sf0.1"
    prints = spark.read.parquet(f"{folder}/prints.parquet").where(
        f"ts >= timestamp '{days[0]} 00:00:00' AND ts < timestamp '{days[1]} 00:00:00' + INTERVAL 1 DAY").toPandas()
    got = {r.ticker: r for r in intraday.price_distribution(spark, folder, *days).collect()}
    assert set(got) == set(prints.ticker)
    for ticker, prices in prints.groupby("ticker").price:
        prices, row = np.sort(prices.to_numpy()), got[ticker]
        values = [row[name] for name in SHARES]
        assert row.trades == len(prices) and values == sorted(values) and set(values) <= set(prices)
        for value, share in zip(values, SHARES.values()):
            assert np.searchsorted(prices, value, "left") / len(prices) <= share + 0.01
            assert np.searchsorted(prices, value, "right") / len(prices) >= share - 0.01


def test_a_bar_counts_once_its_minute_is_over(spark):
    at = lambda *t: dt.datetime(2024, 12, 30, *t, tzinfo=dt.timezone.utc)
    bars = spark.createDataFrame([("A", at(15, 0), 10.0), ("A", at(15, 1), 20.0), ("B", at(15, 0), 0.0)], "ticker string, ts timestamp, close double")
    prints = spark.createDataFrame([(1, "A", at(15, 1, 59), 11.0), (2, "A", at(15, 2), 22.0), (3, "A", at(15, 0, 59), 5.0),
                                    (4, "A", at(20, 0), 30.0), (5, "B", at(16, 0), 1.0), (6, "C", at(16, 0), 1.0)],
                                   "print_id long, ticker string, ts timestamp, price double")
    got = {r.print_id: (r.bar_close, r.deviation and round(r.deviation, 9)) for r in print_deviations(prints, bars).collect()}
    assert got == {1: (10.0, 0.1), 2: (20.0, 0.1), 3: (None, None), 4: (20.0, 0.5), 5: (0.0, None), 6: (None, None)}
