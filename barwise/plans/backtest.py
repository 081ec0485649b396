"""Back-test job: stored bars to the feature table to labelled signals to per-ticker counts.

The feature table and the two outcome tables are written as tables under a
run folder; the labelling reads the written feature table, so the grouped
indicator kernel runs once and a lost executor resumes from stored files.
Tickers are independent: every step is partitioned by ticker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import outcomes as OC
from barwise.operators import strategies as ST
from barwise.operators.odds import success_odds
from barwise.operators.walk_forward import closed_trades, walk_forward
from barwise.plans.common import clean_bars, output_folder, tables
from barwise.plans.history import INDICATOR_FEATURE_TABLE_SQL, write_feature_table
from barwise.sources.tables import replace_and_read, write_table


def _walk_sql(long: bool) -> str:
    """A DuckDB statement walking each ticker's feature rows one bar at a time."""
    sig = "cross_above" if long else "cross_below"
    level = "high" if long else "low"
    enters = "f.high > w.trigger" if long else "f.low < w.trigger"
    fill = "greatest(f.open, w.trigger)" if long else "least(f.open, w.trigger)"
    hit_target = "f.{l} {op} {t}".format(l="high" if long else "low", op=">" if long else "<", t="{t}")
    hit_stop = "f.close {op} w.stop".format(op="<" if long else ">")
    entry_price = f"CASE WHEN w.entry_date IS NULL THEN {fill} ELSE w.entry_price END"
    target = f"CASE WHEN w.entry_date IS NULL THEN {fill} + ({fill} - w.stop) * 2 ELSE w.target END"
    return """
WITH RECURSIVE feats AS (""" + INDICATOR_FEATURE_TABLE_SQL + """),
bars AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS rn FROM feats),
walk(ticker, rn, signal_date, trigger, stop, entry_date, entry_price, target, exit_date, outcome) AS (
  SELECT ticker, rn,
    CASE WHEN {sig} THEN trade_date END, CASE WHEN {sig} THEN {level} END, CASE WHEN {sig} THEN ema20 END,
    CAST(NULL AS DATE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS VARCHAR)
  FROM bars WHERE rn = 0
  UNION ALL
  SELECT f.ticker, f.rn,
    CASE WHEN f.{sig} THEN f.trade_date ELSE w.signal_date END,
    CASE WHEN f.{sig} THEN f.{level} ELSE w.trigger END,
    CASE WHEN f.{sig} THEN f.ema20 ELSE w.stop END,
    CASE WHEN f.{sig} THEN NULL
         WHEN w.signal_date IS NULL OR w.outcome IS NOT NULL THEN w.entry_date
         WHEN w.entry_date IS NULL AND {enters} THEN f.trade_date ELSE w.entry_date END,
    CASE WHEN f.{sig} THEN NULL
         WHEN w.signal_date IS NULL OR w.outcome IS NOT NULL THEN w.entry_price
         WHEN w.entry_date IS NULL AND {enters} THEN {fill} ELSE w.entry_price END,
    CASE WHEN f.{sig} THEN NULL
         WHEN w.signal_date IS NULL OR w.outcome IS NOT NULL THEN w.target
         WHEN w.entry_date IS NULL AND {enters} THEN {fill} + ({fill} - w.stop) * 2 ELSE w.target END,
    CASE WHEN f.{sig} THEN NULL
         WHEN w.signal_date IS NULL OR w.outcome IS NOT NULL THEN w.exit_date
         WHEN (w.entry_date IS NOT NULL OR {enters}) AND ({hit_t} OR {hit_stop}) THEN f.trade_date
         ELSE w.exit_date END,
    CASE WHEN f.{sig} THEN NULL
         WHEN w.signal_date IS NULL OR w.outcome IS NOT NULL THEN w.outcome
         WHEN (w.entry_date IS NOT NULL OR {enters}) AND {hit_t} THEN 'Target'
         WHEN (w.entry_date IS NOT NULL OR {enters}) AND {hit_stop} THEN 'Stoploss'
         ELSE NULL END
  FROM walk w JOIN bars f ON f.ticker = w.ticker AND f.rn = w.rn + 1
),
last_signal AS (SELECT ticker, max(trade_date) AS last_date FROM bars WHERE {sig} GROUP BY ticker),
final AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, signal_date ORDER BY rn DESC) AS k FROM walk
    WHERE signal_date IS NOT NULL
  ) WHERE k = 1
)
SELECT f.ticker, f.signal_date, f.trigger, f.stop, f.entry_date, f.entry_price, f.target, f.exit_date,
  CASE WHEN f.entry_date IS NULL THEN 'NoEntry'
       WHEN f.outcome IS NOT NULL THEN f.outcome
       WHEN f.signal_date < l.last_date THEN 'Superseded'
       ELSE 'Open' END AS outcome
FROM final f JOIN last_signal l USING (ticker)""".format(
        sig=sig,
        level=level,
        enters=enters,
        fill=fill,
        hit_t=hit_target.format(t=target),
        hit_stop=hit_stop,
    )


# DuckDB statements of the same results, walking the bars one at a time (a
# different method from the window-based labelling); tests compare them.
LONG_OUTCOMES_SQL = _walk_sql(True)
SHORT_OUTCOMES_SQL = _walk_sql(False)

OUTCOME_SUMMARY_SQL = (
    "WITH longs AS (" + LONG_OUTCOMES_SQL + "), shorts AS (" + SHORT_OUTCOMES_SQL + """),
both_sides AS (SELECT *, 'long' AS side FROM longs UNION ALL SELECT *, 'short' AS side FROM shorts)
SELECT ticker, side, count(*) AS signals, count(entry_date) AS entries,
  count(*) FILTER (WHERE outcome = 'Stoploss') AS stops, count(*) FILTER (WHERE outcome = 'Target') AS targets,
  count(*) FILTER (WHERE outcome = 'Superseded') AS superseded, count(*) FILTER (WHERE outcome = 'Open') AS open
FROM both_sides GROUP BY ticker, side"""
)

SIGNAL_BACKTEST_SQL = OUTCOME_SUMMARY_SQL

OUTCOME_REPORT_SQL = (
    "WITH longs AS (" + LONG_OUTCOMES_SQL + "), shorts AS (" + SHORT_OUTCOMES_SQL + """),
signals AS (
  SELECT *, 'long' AS side, CAST(year(signal_date) AS INTEGER) AS year FROM longs
  UNION ALL SELECT *, 'short', CAST(year(signal_date) AS INTEGER) FROM shorts
),
counts AS (
  SELECT ticker, side, year, count(*) AS signals, count(entry_date) AS entries,
    count(*) FILTER (WHERE outcome = 'Target') AS targets, count(*) FILTER (WHERE outcome = 'Stoploss') AS stops
  FROM signals GROUP BY CUBE (ticker, side, year)
)
SELECT *, CASE WHEN targets + stops > 0 THEN targets / (targets + stops) END AS success_rate FROM counts"""
)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return write_feature_table(spark, folder)


def long_outcomes(spark: SparkSession, folder: str, reward: float = 2.0) -> DataFrame:
    """Every upward EMA20 crossover labelled with its entry, target and exit."""
    return OC.long_outcomes(_features(spark, folder), reward)


def short_outcomes(spark: SparkSession, folder: str, reward: float = 2.0) -> DataFrame:
    """Every downward EMA20 crossover labelled with its entry, target and exit."""
    return OC.short_outcomes(_features(spark, folder), reward)


def outcome_summary(spark: SparkSession, folder: str, reward: float = 2.0) -> DataFrame:
    """Signals, entries, stops, targets, superseded and open setups per ticker and side."""
    feats = _features(spark, folder)
    return OC.outcome_summary(OC.long_outcomes(feats, reward), OC.short_outcomes(feats, reward))


def signal_backtest(spark: SparkSession, folder: str, reward: float = 2.0, out: str | None = None) -> DataFrame:
    """The whole back-test, writing the feature table and both outcome tables; returns the counts."""
    out = out or output_folder(spark, "backtest")
    feats = write_feature_table(spark, folder, f"{out}/features")
    longs = replace_and_read(OC.long_outcomes(feats, reward), f"{out}/long_outcomes")
    shorts = replace_and_read(OC.short_outcomes(feats, reward), f"{out}/short_outcomes")
    return OC.outcome_summary(longs, shorts)


def strategy_backtest(spark: SparkSession, folder: str, reward: float = 2.0, out: str | None = None) -> DataFrame:
    """Every trade of the four watchlist strategies over the whole daily history; also writes their summary."""
    out = out or output_folder(spark, "strategy_backtest")
    trades = replace_and_read(ST.strategy_trades(clean_bars(tables(spark, folder)), reward), f"{out}/trades")
    write_table(ST.strategy_summary(trades), f"{out}/summary", "overwrite")
    return trades


def walk_forward_backtest(spark: SparkSession, folder: str, years: Sequence[int] = range(2020, 2025)) -> DataFrame:
    """For each year, the crossover settings that had earned most before it, and what every setting earned in it."""
    return walk_forward(closed_trades(clean_bars(tables(spark, folder))), years)


def _both_sides(features: DataFrame, reward: float = 2.0) -> DataFrame:
    longs, shorts = OC.long_outcomes(features, reward), OC.short_outcomes(features, reward)
    return longs.withColumn("side", F.lit("long")).unionByName(shorts.withColumn("side", F.lit("short")))


def signal_success_odds(spark: SparkSession, folder: str, cut="2024-01-01", out: str | None = None) -> DataFrame:
    """The chance of each crossover signal from ``cut`` on to reach its target before its stop, learned from earlier ones."""
    out = out or output_folder(spark, "signal_odds")
    features = write_feature_table(spark, folder, f"{out}/features")
    at_signal = features.where("cross_above OR cross_below").select(
        "ticker", F.col("trade_date").alias("signal_date"), "close", "atr14", "rsi14", "ema20", "sma50")
    signals = replace_and_read(_both_sides(features).join(at_signal, ["ticker", "signal_date"]), f"{out}/signals")
    return success_odds(signals, cut)


def outcome_report(spark: SparkSession, folder: str, reward: float = 2.0) -> DataFrame:
    """How often crossover signals reached their target, by ticker, side and year, with every subtotal."""
    return OC.outcome_report(_both_sides(_features(spark, folder), reward))
