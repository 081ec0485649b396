"""How far prices went for and against open trades since they were opened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import utc_date

EXCURSION_COLUMNS = [
    "trade_id", "account", "ticker", "side", "entry_price", "best_price", "best_date", "best_gain", "worst_price",
    "worst_date", "worst_gain",
]


def _extreme(value: Column) -> Column:
    """The largest value with the earliest date it was seen on."""
    return F.max(F.struct(value.alias("value"), (-F.unix_date("trade_date")).alias("day")))


def trade_excursions(trades: DataFrame, minute_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Best and worst price of each trade since ``opened_at``, with date and gain; null without bars or a known side.

    ``minute_bars`` are corrected, ``daily_bars`` clean. Of the opening date only minute bars from ``opened_at`` on count;
    later dates count by their minute bars, or by their daily bar where they have none. Minute bars meet trades only on the
    opening date; later dates are summed up to one row for each ticker and date first.
    """
    minutes = minute_bars.select("ticker", "ts", utc_date("ts").alias("trade_date"), "high", "low")
    by_day = minutes.groupBy("ticker", "trade_date").agg(F.max("high").alias("high"), F.min("low").alias("low"))
    others = daily_bars.select("ticker", "trade_date", "high", "low").join(by_day, ["ticker", "trade_date"], "left_anti")
    opened = trades.select("trade_id", "ticker", "opened_at", utc_date("opened_at").alias("opened_on"))
    first_day = opened.withColumnRenamed("opened_on", "trade_date").join(minutes, ["ticker", "trade_date"]).where(
        "ts >= opened_at").select("trade_id", "trade_date", "high", "low")
    later = opened.join(by_day.unionByName(others), "ticker").where("trade_date > opened_on").select(
        "trade_id", "trade_date", "high", "low")
    seen = first_day.unionByName(later).groupBy("trade_id").agg(
        _extreme(F.col("high")).alias("top"), _extreme(-F.col("low")).alias("bottom"))

    is_buy, known = F.col("side") == "buy", F.col("side").isin("buy", "sell")
    top, bottom = (F.struct((sign * F.col(f"{c}.value")).alias("price"), F.date_from_unix_date((-F.col(f"{c}.day")).cast("int"))
                            .alias("date")) for c, sign in (("top", 1), ("bottom", -1)))
    found = trades.join(seen, "trade_id", "left")
    found = found.withColumns({"_best": F.when(known, F.when(is_buy, top).otherwise(bottom)),
                               "_worst": F.when(known, F.when(is_buy, bottom).otherwise(top))})
    columns = {}
    for name in ("best", "worst"):
        gain = F.try_divide(F.col(f"_{name}.price") - F.col("entry_price"), F.col("entry_price"))
        columns |= {f"{name}_price": F.col(f"_{name}.price"), f"{name}_date": F.col(f"_{name}.date"),
                    f"{name}_gain": F.when(is_buy, gain).otherwise(-gain)}
    return found.withColumns(columns).select(*EXCURSION_COLUMNS)
