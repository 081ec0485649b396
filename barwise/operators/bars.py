"""Daily and intraday bars: cleaning, history cuts and resampling.

Daily work is partitioned by ticker.  A ticker's daily history is bounded by the
calendar (about 252 bars a year), so per-ticker windows stay small however many
tickers the table holds; the cleaning window below shuffles once by ticker and
every later per-ticker window reuses that partitioning and sort order.
Intraday work (minute bars, prints) is keyed by (ticker, time) so that a busy
ticker is spread over many tasks and aggregated map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import clean_symbol, finite, in_order, minute_start, stated, to_date, year_before

BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]


def by_ticker(order: str = "trade_date") -> Window:
    """The per-ticker window, in date order."""
    return Window.partitionBy("ticker").orderBy(order)


def complete_daily_rows(daily_bars: DataFrame) -> DataFrame:
    """Stored daily rows with open, high, low and close all present and not NaN, renamed
    from the ``u_`` (unadjusted) columns; repeated days are still there."""
    prices = {c: finite(f"u_{c}") for c in ("open", "high", "low", "close")}
    return daily_bars.select(
        "ticker",
        "trade_date",
        *[v.alias(k) for k, v in prices.items()],
        F.col("u_volume").cast("long").alias("volume"),
        "loaded_at",
    ).where(
        F.col("ticker").isNotNull()
        & F.col("trade_date").isNotNull()
        & F.col("open").isNotNull()
        & F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("close").isNotNull()
    )


def newest_dates(daily_bars: DataFrame) -> DataFrame:
    """Each ticker's newest clean trade date, as a map-side-combined aggregate (no sort)."""
    return complete_daily_rows(daily_bars).groupBy("ticker").agg(F.max("trade_date").alias("trade_date"))


def clean_daily_bars(daily_bars: DataFrame) -> DataFrame:
    """Stored daily bars as one trusted row per (ticker, trade_date).

    Rows with a missing or NaN open, high, low or close are dropped.  Among the
    remaining copies of a day, the earliest ``loaded_at`` wins, then the lowest
    close, then the copy with the larger (non-null) volume.  The ``u_``
    (unadjusted) columns become open, high, low, close, volume.
    """
    bars = complete_daily_rows(daily_bars)
    w = Window.partitionBy("ticker").orderBy(
        "trade_date", "loaded_at", "close", F.col("volume").desc_nulls_last(), "open", "high", "low"
    )
    first_of_day = F.lag("trade_date").over(w)
    return (
        bars.withColumn("_prev_date", first_of_day)
        .where(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("trade_date")))
        .select(*BAR_COLUMNS)
    )


def recent_bars(bars: DataFrame, n: int, as_of: dt.date | str | None = None) -> DataFrame:
    """The newest ``n`` bars of every ticker on or before ``as_of``; ``rank`` 1 is the newest.

    The rank filter becomes a per-partition ``WindowGroupLimit``, so only ``n`` rows
    per ticker survive the sort.
    """
    if as_of is not None:
        bars = bars.where(F.col("trade_date") <= F.lit(to_date(as_of)))
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    return bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def trailing_year_bars(bars: DataFrame, universe: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Bars of universe tickers dated after the same day one year before ``as_of``, up to ``as_of``.

    ``universe`` holds one ``ticker`` column; it is a listing-sized table, joined as a
    semi-join so each bar is kept at most once.
    """
    end = to_date(as_of)
    start = year_before(end)
    cut = bars.where((F.col("trade_date") > F.lit(start)) & (F.col("trade_date") <= F.lit(end)))
    return cut.join(universe.select("ticker").distinct(), "ticker", "left_semi")


def fund_universe(listings: DataFrame) -> DataFrame:
    """Listed funds (kind ``etf``) as cleaned tickers."""
    return (
        listings.where(F.col("kind") == "etf")
        .select(clean_symbol("symbol").alias("ticker"))
        .where(F.col("ticker") != "")
        .distinct()
    )


def listed_universe(listings: DataFrame) -> DataFrame:
    """Every listed symbol, trimmed and upper-cased, once."""
    return (
        listings.select(clean_symbol("symbol").alias("ticker"))
        .where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
        .distinct()
    )


def distinct_tickers(daily_bars: DataFrame) -> DataFrame:
    """Every ticker string that has a stored bar, exactly as stored."""
    return daily_bars.select("ticker").where(F.col("ticker").isNotNull()).distinct()


MINUTE_VALUES = ["open", "high", "low", "close", "volume", "trade_count", "vwap", "received_at"]
OHLCV = ["open", "high", "low", "close", "volume"]


def corrected_minute_bars(minute_bars: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One minute bar per (ticker, ts): the latest ``received_at`` wins, then the highest volume.

    One hash aggregate combines repeated and corrected bars before the shuffle.
    Pass only the ``values`` a job needs.
    """
    key = in_order((F.unix_micros("received_at"), 17), (F.col("volume"), 19))
    return minute_bars.groupBy("ticker", "ts").agg(*(F.max_by(v, key).alias(v) for v in values or MINUTE_VALUES))


def latest_corrected_bar(minute_bars: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each ticker's newest corrected minute bar, in one map-side-combined aggregate.

    The corrected bar at a ticker's greatest ts is the raw row with the greatest
    (ts, received_at, volume), so no separate correction pass is needed.
    """
    if as_of is not None:
        minute_bars = minute_bars.where(F.col("ts") <= F.lit(as_of))
    # Minute bars start on whole seconds.
    key = in_order((F.unix_seconds("ts"), 10), (F.unix_micros("received_at"), 17), (F.col("volume"), 11))
    return minute_bars.groupBy("ticker").agg(
        *(F.max_by(v, key).alias(v) for v in ("ts", "open", "high", "low", "close", "volume")))


def resample_bars(minute_bars: DataFrame, every: str = "15 minutes") -> DataFrame:
    """Tumbling OHLCV candles per ticker, aligned to the UTC hour.

    open is the earliest bar's open, close the latest bar's close; ``bars`` counts
    the minute bars in the window.
    """
    return (
        minute_bars.groupBy("ticker", F.window("ts", every).alias("w"))
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").cast("long").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
        .select(
            "ticker",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "bars",
        )
    )


def bucket_start(ts: str, seconds: int):
    """Start of the ``seconds``-long UTC bucket holding ``ts`` (aligned like ``window``)."""
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * 1_000_000)))


def latest_candles(minute_bars: DataFrame, minutes: int = 15) -> DataFrame:
    """Each ticker's newest candle, built from the minute bars of that window only.

    A ticker's newest window is the one holding its greatest ts; only rows from
    that window's start on are corrected and resampled, so the job reads the
    whole feed once but shuffles a single window per ticker.
    """
    starts = minute_bars.groupBy("ticker").agg(F.max("ts").alias("_last")).select(
        "ticker", bucket_start("_last", minutes * 60).alias("_from")
    )
    recent = minute_bars.join(starts, "ticker").where(F.col("ts") >= F.col("_from")).drop("_from")
    return resample_bars(corrected_minute_bars(recent, OHLCV), f"{minutes} minutes")


def print_minute_bars(prints: DataFrame) -> DataFrame:
    """One-minute OHLCV bars from trade prints; open and close follow (ts, seq) order.

    Grouping by (ticker, minute) spreads a hot ticker over its minutes, and every
    aggregate here combines partially before the shuffle.
    """
    order = in_order((F.unix_micros("ts"), 17), (F.col("seq"), 19))
    return (
        prints.withColumn("minute", minute_start("ts"))
        .groupBy("ticker", "minute")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("size").cast("long").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
            F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("vwap"),
        )
        # The volume-weighted sum is added in whatever order partial sums meet, so
        # the average is stated to a fixed precision.
        .withColumn("vwap", stated("vwap"))
    )


def last_trades(prints: DataFrame) -> DataFrame:
    """The print with the largest ``seq`` per ticker, whatever its conditions, venue or time."""
    return (
        prints.groupBy("ticker")
        .agg(
            F.max_by("price", "seq").alias("price"),
            F.max_by("size", "seq").alias("size"),
            F.max_by("ts", "seq").alias("time"),
            F.max("seq").alias("seq"),
        )
    )
