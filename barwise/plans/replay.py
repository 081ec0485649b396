"""Replay job: what past sessions' watchlists would have traded, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import replay as R
from barwise.operators.orders import order_quantity
from barwise.operators.trades import target_price
from barwise.operators.watchlists import daily_lists
from barwise.plans.common import clean_bars, output_folder, tables
from barwise.sources.tables import replace_and_read


def session_replay(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every order that the watchlists of past sessions would have led to, its levels and how it ended that day.

    The orders triggered, then those that buying power covers, are written as tables before their exits are looked up.
    """
    t = tables(spark, folder)
    out = out or output_folder(spark, "session_replay")
    lists = daily_lists(t.watch_levels).withColumnRenamed("listed_on", "session")
    listed = t.minute_bars.join(lists.select("ticker").distinct(), "ticker", "left_semi")
    minutes = replace_and_read(B.corrected_minute_bars(listed, B.OHLCV), f"{out}/minute_bars")
    orders = R.first_breaks(lists, R.record_bars(minutes)).withColumn("qty", order_quantity(F.col("entry_price")))
    orders = replace_and_read(orders.where("qty > 0"), f"{out}/triggered")
    orders = replace_and_read(R.funded_by_minute(orders, t.accounts), f"{out}/funded")
    wanted = orders.select("session", "ticker").distinct()
    stops = R.stops_before(clean_bars(t, tickers=wanted), wanted)
    trades = orders.join(stops, ["session", "ticker"], "left").withColumn(
        "target_price", target_price(F.col("entry_price"), F.col("stop_price")))
    return R.first_exits(trades, B.resample_bars(minutes)).select(*R.REPLAY_COLUMNS)
