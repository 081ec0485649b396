"""Intraday jobs over minute bars and trade prints.

Intraday tables are keyed by (ticker, time).  Every aggregate here groups by
a key that includes the minute or window, or combines map-side before the
shuffle (``max_by``), so the busiest symbol is spread over many tasks instead
of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import bars as B
from barwise.operators import excursions as E
from barwise.operators import prints as P
from barwise.plans import sql_parts as SQL
from barwise.plans.common import AS_OF, clean_bars, output_folder, tables
from barwise.sources.tables import replace_and_read

# DuckDB statements of the same results over the same tables (registered as views
# under their names, session time zone UTC); tests compare the Spark jobs with them.
_CORRECTED_CTE = """
corrected AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY received_at DESC, volume DESC) AS pick
    FROM minute_bars
  ) WHERE pick = 1
)"""

LATEST_MINUTE_BAR_SQL = "WITH" + _CORRECTED_CTE + """
SELECT ticker, ts, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS newest FROM corrected
) WHERE newest = 1"""

FIFTEEN_MINUTE_CANDLES_SQL = "WITH" + _CORRECTED_CTE + """,
bucketed AS (SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS window_start FROM corrected)
SELECT ticker, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
  arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
  CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM bucketed GROUP BY ticker, window_start"""

LATEST_CANDLES_SQL = "WITH" + _CORRECTED_CTE + """,
bucketed AS (SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS window_start FROM corrected),
candles AS (
  SELECT ticker, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
    CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
  FROM bucketed GROUP BY ticker, window_start
)
SELECT * FROM candles QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC) = 1"""

PRINT_MINUTE_BARS_SQL = """
SELECT ticker, date_trunc('minute', ts) AS minute,
  first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades,
  round(sum(price * size) / sum(size), 9) AS vwap
FROM prints GROUP BY ticker, date_trunc('minute', ts)"""

PRINT_DEVIATIONS_SQL = "WITH" + _CORRECTED_CTE + """,
ended AS (SELECT ticker, ts AS bar_ts, close AS bar_close, ts + INTERVAL 1 MINUTE AS ended_at FROM corrected)
SELECT p.print_id, p.ticker, p.ts, p.price, b.bar_ts, b.bar_close,
  CASE WHEN b.bar_close <> 0 THEN p.price / b.bar_close - 1 END AS deviation
FROM prints p ASOF LEFT JOIN ended b ON p.ticker = b.ticker AND p.ts >= b.ended_at"""

TRADE_EXCURSIONS_SQL = "WITH" + SQL.CLEAN_BARS + "," + _CORRECTED_CTE + """,
minutes AS (SELECT ticker, ts, CAST(ts AS DATE) AS day, high, low FROM corrected),
seen AS (
  SELECT t.trade_id, m.day, m.high, m.low FROM open_trades t JOIN minutes m ON m.ticker = t.ticker AND m.ts >= t.opened_at
  UNION ALL
  SELECT t.trade_id, c.trade_date, c.high, c.low FROM open_trades t
  JOIN clean c ON c.ticker = t.ticker AND c.trade_date > CAST(t.opened_at AS DATE)
  WHERE NOT EXISTS (SELECT 1 FROM minutes m WHERE m.ticker = c.ticker AND m.day = c.trade_date)
),
extremes AS (
  SELECT trade_id, max(high) AS top, min(low) AS bottom, first(day ORDER BY high DESC, day) AS top_day,
    first(day ORDER BY low, day) AS bottom_day
  FROM seen GROUP BY trade_id
),
sided AS (
  SELECT t.trade_id, t.account, t.ticker, t.side, t.entry_price, CASE t.side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 END AS sign,
    CASE t.side WHEN 'buy' THEN top WHEN 'sell' THEN bottom END AS best_price,
    CASE t.side WHEN 'buy' THEN top_day WHEN 'sell' THEN bottom_day END AS best_date,
    CASE t.side WHEN 'buy' THEN bottom WHEN 'sell' THEN top END AS worst_price,
    CASE t.side WHEN 'buy' THEN bottom_day WHEN 'sell' THEN top_day END AS worst_date
  FROM open_trades t LEFT JOIN extremes USING (trade_id)
)
SELECT trade_id, account, ticker, side, entry_price, best_price, best_date,
  sign * (best_price - entry_price) / nullif(entry_price, 0) AS best_gain, worst_price, worst_date,
  sign * (worst_price - entry_price) / nullif(entry_price, 0) AS worst_gain
FROM sided"""

LAST_TRADE_PER_TICKER_SQL = """
SELECT ticker, arg_max(price, seq) AS price, arg_max(size, seq) AS size, arg_max(ts, seq) AS time, max(seq) AS seq
FROM prints GROUP BY ticker"""


def latest_minute_bar(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each ticker's most recent corrected minute bar, however old."""
    return B.latest_corrected_bar(tables(spark, folder).minute_bars, as_of)


def fifteen_minute_candles(spark: SparkSession, folder: str, every: str = "15 minutes") -> DataFrame:
    """Corrected minute bars resampled to OHLCV candles aligned to the UTC hour."""
    return B.resample_bars(B.corrected_minute_bars(tables(spark, folder).minute_bars, B.OHLCV), every)


def print_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute OHLCV bars built from every trade print."""
    return B.print_minute_bars(tables(spark, folder).prints)


def last_trade_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """The print with the largest feed sequence number of each ticker."""
    return B.last_trades(tables(spark, folder).prints)


def latest_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's newest 15-minute candle: the one exits and marks are tested against."""
    return B.latest_candles(tables(spark, folder).minute_bars)


def print_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade print against the last minute close before it."""
    t = tables(spark, folder)
    return P.print_deviations(t.prints, B.corrected_minute_bars(t.minute_bars, ["close"]))


def price_distribution(spark: SparkSession, folder: str, from_date="2024-12-27", to_date=AS_OF, out: str | None = None) -> DataFrame:
    """At which prices each ticker traded over a range of sessions; one summary per ticker and date is stored first."""
    out = out or output_folder(spark, "price_distribution")
    summaries = replace_and_read(P.price_summaries(tables(spark, folder).prints), f"{out}/price_summaries")
    return P.price_distribution(summaries, from_date, to_date)


def trade_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst price each open trade has seen since it was opened."""
    t = tables(spark, folder)
    held = t.open_trades.select("ticker").distinct()
    minutes = B.corrected_minute_bars(t.minute_bars.join(held, "ticker", "left_semi"), ["high", "low"])
    return E.trade_excursions(t.open_trades, minutes, clean_bars(t, tickers=held))
