"""Vendor JSON payloads landed as table rows, parsed into bar and quote rows.

Each payload row holds one response body keyed by symbol.  A body is first split
into one text per symbol, and each entry and each bar of a chart is then parsed on
its own, so an odd entry costs no other ticker its rows.  Every leaf is read as
text, so a number sent as ``"12.5"`` and one sent as ``12.5`` parse alike; leaves
are then cast with ``try_cast``.  A body that is not one valid JSON object is
skipped whole (see :func:`skipped_bodies`).  Everything stays in the JVM: one
response is parsed by one task, and bars are deduplicated by a hash aggregate
on (ticker, date) that combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import as_double, as_long, in_order, to_date

_S = T.StringType()

# Vendor bar fields read from a response; the u-prefixed ones are unadjusted.
BAR_FIELDS = ["date", "uOpen", "uHigh", "uLow", "uClose", "uVolume"]
_BAR = T.StructType([T.StructField(f, _S) for f in BAR_FIELDS])

_FIELDS = T.MapType(_S, _S)

# Quote fields read from a morning quote response, and their column names.
QUOTE_FIELDS = {
    "companyName": "company_name",
    "close": "close",
    "week52High": "week52_high",
    "week52Low": "week52_low",
    "latestPrice": "latest_price",
    "latestVolume": "latest_volume",
}
_QUOTE = T.StructType([T.StructField(f, _S) for f in QUOTE_FIELDS])

HISTORY_SPANS = ("3m", "1y")


def _bar_columns(bar: Column) -> list[Column]:
    return [
        bar["date"].try_cast("date").alias("trade_date"),
        as_double(bar["uOpen"]).alias("open"),
        as_double(bar["uHigh"]).alias("high"),
        as_double(bar["uLow"]).alias("low"),
        as_double(bar["uClose"]).alias("close"),
        as_long(bar["uVolume"]).alias("volume"),
    ]


def _symbols() -> Column:
    """The body as a map from symbol to entry text; NULL unless it is exactly one valid JSON object.

    Inside brackets, text after the object or a second object makes the list invalid or longer.
    """
    objects = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(_FIELDS), {"mode": "PERMISSIVE"})
    return F.when(F.size(objects) == 1, objects[0])


def _record(text: Column, schema: T.DataType) -> Column:
    """Text parsed as a JSON object; NULL if it holds anything else."""
    return F.when(F.ltrim(text).startswith("{"), F.from_json(text, schema, {"mode": "PERMISSIVE"}))


def _entries(payloads: DataFrame, field: str) -> DataFrame:
    """``field`` of each symbol's entry, as text: batch_id, fetched_at, ticker, value."""
    return (
        payloads.select("batch_id", "fetched_at", F.explode(_symbols()).alias("ticker", "entry"))
        .select("batch_id", "fetched_at", "ticker", _record(F.col("entry"), _FIELDS)[field].alias("value"))
        .where(F.col("value").isNotNull())
    )


def skipped_bodies(payloads: DataFrame, spans: tuple[str, ...] | None = None) -> DataFrame:
    """Responses whose body is not one valid JSON object: batch_id, fetched_at and span (if present)."""
    if spans is not None:
        payloads = payloads.where(F.col("span").isin(*spans))
    keep = [c for c in ("batch_id", "fetched_at", "span") if c in payloads.columns]
    return payloads.where(F.col("body").isNotNull() & _symbols().isNull()).select(*keep)


def _latest_per(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the latest fetched_at wins, then the larger batch_id."""
    latest = in_order((F.unix_micros("fetched_at"), 17), (F.col("batch_id"), 19))
    return df.withColumn("_latest", latest).groupBy(*keys).agg(*(F.max_by(c, "_latest").alias(c) for c in value_cols))


def parse_history_json(payloads: DataFrame, spans: tuple[str, ...] = HISTORY_SPANS) -> DataFrame:
    """``{SYM: {chart: [bar, ...]}}`` responses to one row per (ticker, trade_date).

    The ticker is the map key as sent.  Null entries give no rows; missing or
    non-numeric fields give NULL.  When responses overlap, the bar of the latest
    fetch wins, then the larger batch_id.
    """
    texts = F.from_json("value", T.ArrayType(_S), {"mode": "PERMISSIVE"})
    entries = (
        _entries(payloads.where(F.col("span").isin(*spans)), "chart")
        .where(F.ltrim("value").startswith("["))
        .select("batch_id", "fetched_at", "ticker", F.explode(texts).alias("text"))
        .withColumn("bar", _record(F.col("text"), _BAR))
        .where(F.col("bar").isNotNull())
        .select("ticker", *_bar_columns(F.col("bar")), "fetched_at", "batch_id")
    )
    cols = ["open", "high", "low", "close", "volume", "fetched_at", "batch_id"]
    return _latest_per(entries, ["ticker", "trade_date"], cols)


def parse_previous_json(payloads: DataFrame) -> DataFrame:
    """``{SYM: {previous: bar}}`` responses to one row per ticker, the latest fetch winning."""
    entries = (
        _entries(payloads.where(F.col("span") == "previous"), "previous")
        .withColumn("bar", _record(F.col("value"), _BAR))
        .where(F.col("bar").isNotNull())
        .select("ticker", *_bar_columns(F.col("bar")), "fetched_at", "batch_id")
    )
    cols = ["trade_date", "open", "high", "low", "close", "volume", "fetched_at"]
    return _latest_per(entries, ["ticker"], cols)


def parse_quotes_json(payloads: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """``{SYM: {quote: record}}`` responses to the latest quote row per ticker.

    With ``as_of``, only responses fetched on that UTC date count.
    """
    if as_of is not None:
        # A range of the stored column, so that the scan skips other days' bodies.
        start = dt.datetime.combine(to_date(as_of), dt.time(), dt.timezone.utc)
        fetched = F.col("fetched_at")
        payloads = payloads.where((fetched >= F.lit(start)) & (fetched < F.lit(start + dt.timedelta(days=1))))
    q = F.col("quote")
    entries = (
        _entries(payloads, "quote")
        .withColumn("quote", _record(F.col("value"), _QUOTE))
        .where(q.isNotNull())
        .select(
            "ticker",
            q["companyName"].alias("company_name"),
            as_double(q["close"]).alias("close"),
            as_double(q["week52High"]).alias("week52_high"),
            as_double(q["week52Low"]).alias("week52_low"),
            as_double(q["latestPrice"]).alias("latest_price"),
            as_long(q["latestVolume"]).alias("latest_volume"),
            "fetched_at",
            "batch_id",
        )
    )
    cols = ["company_name", "close", "week52_high", "week52_low", "latest_price", "latest_volume", "fetched_at"]
    return _latest_per(entries, ["ticker"], cols)
