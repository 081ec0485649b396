"""Daily-history jobs: bar cuts and per-bar indicator series over every ticker.

Each function takes a Spark session and the folder holding the market tables
and returns the result as a DataFrame.  Indicator series run on the whole clean
history of every ticker; rows are numbered from each ticker's oldest bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import stated, to_date, year_before
from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators import patterns as P
from barwise.operators.crossovers import crossovers, feature_table
from barwise.plans import sql_parts as SQL
from barwise.plans.common import AS_OF, clean_bars, funds, output_folder, tables
from barwise.sources.tables import replace_and_read

KEY = ["ticker", "trade_date"]

# DuckDB statements of the same results over the same tables (registered as views
# under their names); tests compare the Spark jobs with them.
CLEAN_BARS_CTE = """
clean AS (
  SELECT ticker, trade_date, u_open AS open, u_high AS high, u_low AS low, u_close AS close, u_volume AS volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at, u_close, u_volume DESC NULLS LAST, u_open, u_high, u_low) AS pick
    FROM daily_bars
    WHERE isfinite(u_open) AND isfinite(u_high) AND isfinite(u_low) AND isfinite(u_close)
  ) WHERE pick = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS rn FROM clean
)"""

RECENT_BARS_SQL = "WITH" + CLEAN_BARS_CTE + """
SELECT ticker, trade_date, open, high, low, close, volume, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rank
      FROM clean WHERE trade_date <= DATE '2024-12-31')
WHERE rank <= 20"""

TRAILING_YEAR_BARS_SQL = "WITH" + CLEAN_BARS_CTE + """,
funds AS (SELECT DISTINCT upper(trim(symbol)) AS ticker FROM listings WHERE kind = 'etf')
SELECT ticker, trade_date, open, high, low, close, volume FROM clean
WHERE ticker IN (SELECT ticker FROM funds)
  AND trade_date > DATE '2023-12-31' AND trade_date <= DATE '2024-12-31'"""

DISTINCT_TICKERS_SQL = "SELECT DISTINCT ticker FROM daily_bars WHERE ticker IS NOT NULL"

SMA_SERIES_SQL = "WITH" + CLEAN_BARS_CTE + """
SELECT ticker, trade_date, close,
  round(CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END, 9) AS sma
FROM clean
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

_EMA20_CTE = """,
ema_rec(ticker, rn, ema) AS (
  SELECT n.ticker, n.rn, s.seed
  FROM numbered n
  JOIN (SELECT ticker, sum(close) / 20.0 AS seed FROM numbered WHERE rn < 20 GROUP BY ticker HAVING count(*) = 20) s
    USING (ticker)
  WHERE n.rn = 19
  UNION ALL
  SELECT n.ticker, n.rn, (n.close - e.ema) * (2.0::DOUBLE / 21.0) + e.ema
  FROM ema_rec e JOIN numbered n ON n.ticker = e.ticker AND n.rn = e.rn + 1
)"""

EMA_SERIES_SQL = "WITH RECURSIVE" + CLEAN_BARS_CTE + _EMA20_CTE + """
SELECT n.ticker, n.trade_date, n.close, e.ema
FROM numbered n LEFT JOIN ema_rec e USING (ticker, rn)"""

CLOSE_EMA_CROSSOVERS_SQL = "WITH RECURSIVE" + CLEAN_BARS_CTE + _EMA20_CTE + """,
signed AS (
  SELECT n.ticker, n.trade_date, n.close, e.ema AS ema20,
    CASE WHEN abs(n.close - e.ema) < 1e-9 THEN 0 WHEN n.close > e.ema THEN 1 WHEN n.close < e.ema THEN -1 END AS s
  FROM numbered n LEFT JOIN ema_rec e USING (ticker, rn)
)
SELECT ticker, trade_date, close, ema20,
  coalesce(s > 0 AND lag(s) OVER w < 0, false) AS cross_above,
  coalesce(s < 0 AND lag(s) OVER w > 0, false) AS cross_below
FROM signed
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""

RSI_SERIES_SQL = "WITH RECURSIVE" + CLEAN_BARS_CTE + """,
moves AS (
  SELECT ticker, rn, trade_date,
    greatest(close - lag(close) OVER w, 0) AS gain, greatest(lag(close) OVER w - close, 0) AS loss
  FROM numbered WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
wilder(ticker, rn, g, l) AS (
  SELECT ticker, 14, sum(gain) / 14.0, sum(loss) / 14.0 FROM moves WHERE rn BETWEEN 1 AND 14
  GROUP BY ticker HAVING count(*) = 14
  UNION ALL
  SELECT m.ticker, m.rn, (w.g * 13 + m.gain) / 14.0, (w.l * 13 + m.loss) / 14.0
  FROM wilder w JOIN moves m ON m.ticker = w.ticker AND m.rn = w.rn + 1
)
SELECT m.ticker, m.trade_date, CASE WHEN w.g + w.l = 0 THEN 0.0 ELSE 100 * w.g / (w.g + w.l) END AS rsi
FROM moves m LEFT JOIN wilder w USING (ticker, rn)"""

MACD_SERIES_SQL = "WITH RECURSIVE" + CLEAN_BARS_CTE + """,
pair(ticker, rn, fast, slow) AS (
  SELECT ticker, 25,
    sum(close) FILTER (WHERE rn >= 14) / 12.0, sum(close) / 26.0
  FROM numbered WHERE rn <= 25 GROUP BY ticker HAVING count(*) = 26
  UNION ALL
  SELECT n.ticker, n.rn, (n.close - p.fast) * (2.0::DOUBLE / 13.0) + p.fast, (n.close - p.slow) * (2.0::DOUBLE / 27.0) + p.slow
  FROM pair p JOIN numbered n ON n.ticker = p.ticker AND n.rn = p.rn + 1
),
lines AS (SELECT ticker, rn, fast - slow AS line FROM pair),
sig(ticker, rn, s) AS (
  SELECT ticker, 33, sum(line) / 9.0 FROM lines WHERE rn <= 33 GROUP BY ticker HAVING count(*) = 9
  UNION ALL
  SELECT l.ticker, l.rn, (l.line - g.s) * (2.0::DOUBLE / 10.0) + g.s
  FROM sig g JOIN lines l ON l.ticker = g.ticker AND l.rn = g.rn + 1
)
SELECT n.ticker, n.trade_date,
  CASE WHEN g.s IS NOT NULL THEN l.line END AS macd, g.s AS macd_signal, l.line - g.s AS macd_hist
FROM numbered n LEFT JOIN lines l USING (ticker, rn) LEFT JOIN sig g USING (ticker, rn)"""

ATR_SERIES_SQL = "WITH RECURSIVE" + CLEAN_BARS_CTE + """,
ranges AS (
  SELECT ticker, rn, trade_date,
    CASE WHEN lag(close) OVER w IS NOT NULL
      THEN greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr
  FROM numbered WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
wilder(ticker, rn, a) AS (
  SELECT ticker, 14, sum(tr) / 14.0 FROM ranges WHERE rn BETWEEN 1 AND 14 GROUP BY ticker HAVING count(*) = 14
  UNION ALL
  SELECT r.ticker, r.rn, (w.a * 13 + r.tr) / 14.0 FROM wilder w JOIN ranges r ON r.ticker = w.ticker AND r.rn = w.rn + 1
)
SELECT r.ticker, r.trade_date, w.a AS atr FROM ranges r LEFT JOIN wilder w USING (ticker, rn)"""

TRUE_RANGE_SERIES_SQL = "WITH" + CLEAN_BARS_CTE + """
SELECT ticker, trade_date,
  CASE WHEN prev IS NOT NULL THEN greatest(high - low, abs(high - prev), abs(low - prev)) END AS true_range
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM clean)"""

BOLLINGER_BANDS_SQL = "WITH" + CLEAN_BARS_CTE + """
SELECT ticker, trade_date, round(mid - 2 * sd, 9) AS bb_lower, round(mid, 9) AS bb_middle,
  round(mid + 2 * sd, 9) AS bb_upper
FROM (
  SELECT ticker, trade_date,
    CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS mid,
    stddev_pop(close) OVER w AS sd
  FROM clean
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)"""

_CANDLE_PARTS = "WITH" + CLEAN_BARS_CTE + """,
parts AS (
  SELECT ticker, trade_date, rn, open, high, low, close,
    abs(close - open) AS body,
    high - greatest(open, close) AS upper_shadow,
    least(open, close) - low AS lower_shadow,
    avg(high - low) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS range10,
    avg(abs(close - open)) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS body10,
    avg(high - low) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) AS mid_range,
    lag(low) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_low
  FROM numbered
)"""

DOJI_FLAGS_SQL = _CANDLE_PARTS + """
SELECT ticker, trade_date,
  CAST(CASE WHEN rn >= 10 AND body - 0.1 * range10 <= 1e-9 THEN 100 ELSE 0 END AS INTEGER) AS doji
FROM parts"""

DRAGONFLY_DOJI_FLAGS_SQL = _CANDLE_PARTS + """
SELECT ticker, trade_date,
  CAST(CASE WHEN rn >= 10 AND body - 0.1 * range10 <= 1e-9 AND upper_shadow - 0.1 * range10 < -1e-9
            AND lower_shadow - 0.1 * range10 > 1e-9 THEN 100 ELSE 0 END AS INTEGER) AS dragonfly
FROM parts"""

HAMMER_FLAGS_SQL = _CANDLE_PARTS + """
SELECT ticker, trade_date,
  CAST(CASE WHEN rn >= 11 AND body - body10 < -1e-9 AND lower_shadow - body > 1e-9
            AND upper_shadow - 0.1 * range10 < -1e-9
            AND least(open, close) - (prev_low + 0.2 * mid_range) <= 1e-9 THEN 100 ELSE 0 END AS INTEGER) AS hammer
FROM parts"""

INDICATOR_FEATURE_TABLE_SQL = "WITH RECURSIVE" + CLEAN_BARS_CTE + "," + SQL.ema("e9", "numbered", 9) + "," + SQL.ema(
    "e20", "numbered", 20
) + "," + SQL.rsi("r14", "numbered") + """,
pair(ticker, rn, fast, slow) AS (
  SELECT ticker, 25, sum(close) FILTER (WHERE rn >= 14) / 12.0, sum(close) / 26.0
  FROM numbered WHERE rn <= 25 GROUP BY ticker HAVING count(*) = 26
  UNION ALL
  SELECT n.ticker, n.rn, (n.close - p.fast) * (2.0::DOUBLE / 13.0) + p.fast, (n.close - p.slow) * (2.0::DOUBLE / 27.0) + p.slow
  FROM pair p JOIN numbered n ON n.ticker = p.ticker AND n.rn = p.rn + 1
),
lines AS (SELECT ticker, rn, fast - slow AS line FROM pair),
sig(ticker, rn, s) AS (
  SELECT ticker, 33, sum(line) / 9.0 FROM lines WHERE rn <= 33 GROUP BY ticker HAVING count(*) = 9
  UNION ALL
  SELECT l.ticker, l.rn, (l.line - g.s) * (2.0::DOUBLE / 10.0) + g.s FROM sig g JOIN lines l ON l.ticker = g.ticker AND l.rn = g.rn + 1
),
ranges AS (
  SELECT ticker, rn,
    CASE WHEN lag(close) OVER w IS NOT NULL
      THEN greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr
  FROM numbered WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
atr(ticker, rn, a) AS (
  SELECT ticker, 14, sum(tr) / 14.0 FROM ranges WHERE rn BETWEEN 1 AND 14 GROUP BY ticker HAVING count(*) = 14
  UNION ALL
  SELECT r.ticker, r.rn, (w.a * 13 + r.tr) / 14.0 FROM atr w JOIN ranges r ON r.ticker = w.ticker AND r.rn = w.rn + 1
),
windows AS (
  SELECT ticker, trade_date, rn, open, high, low, close,
    CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
    CASE WHEN count(*) OVER w100 = 100 THEN avg(close) OVER w100 END AS sma100,
    CASE WHEN count(*) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma200,
    CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS mid,
    stddev_pop(close) OVER w20 AS sd,
    abs(close - open) AS body, high - greatest(open, close) AS upper_shadow, least(open, close) - low AS lower_shadow,
    avg(high - low) OVER p10 AS range10, avg(abs(close - open)) OVER p10 AS body10,
    avg(high - low) OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) AS mid_range,
    lag(low) OVER (PARTITION BY ticker ORDER BY rn) AS prev_low
  FROM numbered
  WINDOW w20 AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w100 AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         p10 AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
features AS (
  SELECT w.ticker, w.trade_date, w.open, w.high, w.low, w.close, e9.ema AS ema9, e20.ema AS ema20,
    round(w.sma50, 9) AS sma50, round(w.sma100, 9) AS sma100, round(w.sma200, 9) AS sma200,
    CASE WHEN g.s IS NOT NULL THEN l.line END AS macd, g.s AS macd_signal, l.line - g.s AS macd_hist,
    r14.ema AS rsi14, a.a AS atr14, round(w.mid + 2 * w.sd, 9) AS bb_upper, round(w.mid, 9) AS bb_middle,
    round(w.mid - 2 * w.sd, 9) AS bb_lower,
    CAST(CASE WHEN w.rn >= 10 AND w.body - 0.1 * w.range10 <= 1e-9 AND w.upper_shadow - 0.1 * w.range10 < -1e-9
              AND w.lower_shadow - 0.1 * w.range10 > 1e-9 THEN 100 ELSE 0 END AS INTEGER) AS dragonfly,
    CAST(CASE WHEN w.rn >= 11 AND w.body - w.body10 < -1e-9 AND w.lower_shadow - w.body > 1e-9
              AND w.upper_shadow - 0.1 * w.range10 < -1e-9
              AND least(w.open, w.close) - (w.prev_low + 0.2 * w.mid_range) <= 1e-9 THEN 100 ELSE 0 END AS INTEGER) AS hammer,
    CAST(CASE WHEN w.rn >= 10 AND w.body - 0.1 * w.range10 <= 1e-9 THEN 100 ELSE 0 END AS INTEGER) AS doji
  FROM windows w
  LEFT JOIN e9 USING (ticker, rn) LEFT JOIN e20 USING (ticker, rn) LEFT JOIN lines l USING (ticker, rn)
  LEFT JOIN sig g USING (ticker, rn) LEFT JOIN r14 USING (ticker, rn) LEFT JOIN atr a USING (ticker, rn)
),
complete AS (
  SELECT *, CASE WHEN abs(close - ema20) < 1e-9 THEN 0 WHEN close > ema20 THEN 1 ELSE -1 END AS s FROM features
  WHERE ema9 IS NOT NULL AND ema20 IS NOT NULL AND sma50 IS NOT NULL AND sma100 IS NOT NULL AND sma200 IS NOT NULL
    AND macd IS NOT NULL AND macd_signal IS NOT NULL AND macd_hist IS NOT NULL AND rsi14 IS NOT NULL
    AND atr14 IS NOT NULL AND bb_upper IS NOT NULL AND bb_middle IS NOT NULL AND bb_lower IS NOT NULL
)
SELECT * EXCLUDE (s),
  coalesce(s > 0 AND lag(s) OVER w < 0, false) AS cross_above,
  coalesce(s < 0 AND lag(s) OVER w > 0, false) AS cross_below
FROM complete WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""


def recent_bars(spark: SparkSession, folder: str, n: int = 20, as_of=AS_OF) -> DataFrame:
    """The newest ``n`` clean bars of every ticker up to ``as_of``; rank 1 is the newest."""
    return B.recent_bars(clean_bars(tables(spark, folder), upto=as_of), n, as_of)


def trailing_year_bars(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Clean bars of listed funds over the year up to ``as_of``."""
    t = tables(spark, folder)
    members = funds(t)
    bars = clean_bars(t, upto=as_of, after=year_before(to_date(as_of)), tickers=members)
    return B.trailing_year_bars(bars, members, as_of)


def distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker string with a stored daily bar, as stored."""
    return B.distinct_tickers(tables(spark, folder).daily_bars)


def _closes(spark: SparkSession, folder: str) -> DataFrame:
    return clean_bars(tables(spark, folder)).select("ticker", "trade_date", "close")


def sma_series(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Simple moving average of the close on every bar."""
    return I.sma(_closes(spark, folder), n, name="sma").withColumn("sma", stated("sma"))


def ema_series(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """EMA of the close seeded by the mean of the first ``n`` closes, on every bar."""
    return I.ema(_closes(spark, folder), n).withColumnRenamed(f"ema{n}", "ema")


def macd_series(spark: SparkSession, folder: str) -> DataFrame:
    """MACD (12, 26, 9) line, signal and histogram on every bar."""
    return I.macd(_closes(spark, folder)).select(*KEY, "macd", "macd_signal", "macd_hist")


def rsi_series(spark: SparkSession, folder: str, n: int = 14) -> DataFrame:
    """Wilder's RSI of the close on every bar."""
    return I.rsi(_closes(spark, folder), n).select(*KEY, F.col(f"rsi{n}").alias("rsi"))


def _ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return clean_bars(tables(spark, folder)).select("ticker", "trade_date", "open", "high", "low", "close")


def true_range_series(spark: SparkSession, folder: str) -> DataFrame:
    """True range of every daily bar."""
    return I.true_range(_ohlc(spark, folder)).select(*KEY, "true_range")


def atr_series(spark: SparkSession, folder: str, n: int = 14) -> DataFrame:
    """Wilder's average true range on every bar."""
    return I.atr(_ohlc(spark, folder), n).select(*KEY, F.col(f"atr{n}").alias("atr"))


def bollinger_bands(spark: SparkSession, folder: str, n: int = 20, up: float = 2.0, down: float = 2.0) -> DataFrame:
    """Bollinger bands (population deviation) of the close on every bar."""
    bands = I.bollinger(_closes(spark, folder), n, up, down)
    return bands.select(*KEY, *[stated(c).alias(c) for c in ("bb_lower", "bb_middle", "bb_upper")])


def doji_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Doji flag (0 or 100) on every bar."""
    return P.doji(_ohlc(spark, folder)).select(*KEY, "doji")


def dragonfly_doji_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Dragonfly doji flag (0 or 100) on every bar."""
    return P.dragonfly_doji(_ohlc(spark, folder)).select(*KEY, "dragonfly")


def hammer_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Hammer flag (0 or 100) on every bar."""
    return P.hammer(_ohlc(spark, folder)).select(*KEY, "hammer")


def close_ema_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Bars where the close crosses its 20-bar EMA upward or downward."""
    with_line = I.ema(_closes(spark, folder), 20)
    return crossovers(with_line, "close", "ema20").select(*KEY, "close", "ema20", "cross_above", "cross_below")


def write_feature_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the back-test feature table, write it, and return the stored table."""
    target = target or f"{output_folder(spark, 'features')}/feature_table"
    return replace_and_read(feature_table(clean_bars(tables(spark, folder))), target)


def indicator_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Complete per-bar indicator table, with EMA20 crossovers over the complete rows; written as a table."""
    return write_feature_table(spark, folder)
