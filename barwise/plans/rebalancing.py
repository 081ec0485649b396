"""Index-account rebalancing: fund scores to target shares, deltas and orders; snapshots and value log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import to_date, year_before
from barwise.operators import orders as O
from barwise.operators import portfolio as PF
from barwise.operators import risk as RK
from barwise.operators import trades as TR
from barwise.operators.bars import complete_daily_rows
from barwise.operators.rotation import rotation_growth, rotation_scores, rotation_weights
from barwise.operators.screens import strength_score
from barwise.plans.screening import STRENGTH_CTE
from barwise.plans.common import AS_OF, RUN_TS, clean_bars, funds, output_folder, tables
from barwise.plans.sql_parts import CLEAN_BARS
from barwise.session import lasting_folder, shared_folder
from barwise.sources.tables import TableFolder, replace_and_read, write_table

# DuckDB statements of the same results over the same tables (registered as views
# under their names); tests compare the Spark jobs with them.
HOLDINGS_SNAPSHOT_SQL = """
SELECT DISTINCT p.account, p.symbol AS ticker,
  TRY_CAST(p.current_price AS DOUBLE) AS current_price, TRY_CAST(p.lastday_price AS DOUBLE) AS lastday_price,
  TRY_CAST(p.qty AS BIGINT) AS qty, TRY_CAST(p.unrealized_plpc AS DOUBLE) AS unreal_pl
FROM positions p
JOIN (SELECT account, max(snapshot_at) AS snapshot_at FROM positions GROUP BY account) l
  ON p.account = l.account AND p.snapshot_at = l.snapshot_at
WHERE p.account IN (SELECT account FROM accounts WHERE family = 'index')"""

PORTFOLIO_VALUE_LOG_SQL = """
WITH parsed AS (SELECT account, TRY_CAST(strptime(logged_on, '%d/%m/%Y') AS DATE) AS log_date, portfolio_value FROM value_log)
SELECT * FROM parsed
UNION ALL
SELECT account, DATE '2024-12-31', portfolio_value FROM accounts
WHERE status = 'ACTIVE' AND account NOT IN (SELECT account FROM parsed WHERE log_date = DATE '2024-12-31')"""

_REBALANCE_CTE = STRENGTH_CTE + """,
totals AS (SELECT sum(points) AS total FROM strength),
allocation AS (
  SELECT a.account, s.ticker, s.points, s.points / t.total AS weight,
    CAST(trunc(a.portfolio_value * (s.points / t.total) / s.last_close) AS BIGINT) AS target_shares
  FROM accounts a, strength s, totals t
  WHERE a.family = 'index' AND a.status = 'ACTIVE' AND t.total <> 0
),
held AS (
  SELECT DISTINCT p.account, p.symbol AS ticker, TRY_CAST(p.qty AS BIGINT) AS qty
  FROM positions p
  JOIN (SELECT account, max(snapshot_at) AS snapshot_at FROM positions GROUP BY account) l
    ON p.account = l.account AND p.snapshot_at = l.snapshot_at
),
deltas AS (
  SELECT a.account, a.ticker, a.target_shares,
    CASE WHEN h.ticker IS NULL THEN 0 ELSE h.qty END AS held_qty,
    a.target_shares - CASE WHEN h.ticker IS NULL THEN 0 ELSE h.qty END AS delta
  FROM allocation a LEFT JOIN held h ON h.account = a.account AND h.ticker = a.ticker
),
orders AS (
  SELECT account, ticker, CASE WHEN delta < 0 THEN 'sell' ELSE 'buy' END AS side, abs(delta) AS qty,
    'index' AS strategy,
    CAST(row_number() OVER (PARTITION BY account ORDER BY CASE WHEN delta < 0 THEN 0 ELSE 1 END, ticker) AS INTEGER)
      AS order_no
  FROM deltas WHERE delta <> 0
)"""

TARGET_ALLOCATION_SQL = "WITH RECURSIVE" + _REBALANCE_CTE + """
SELECT * FROM allocation"""

REBALANCE_DELTAS_SQL = "WITH RECURSIVE" + _REBALANCE_CTE + """
SELECT * FROM deltas"""

REBALANCE_ORDERS_SQL = "WITH RECURSIVE" + _REBALANCE_CTE + """
SELECT * FROM orders"""

INDEX_REBALANCE_SQL = REBALANCE_ORDERS_SQL

PORTFOLIO_RISK_SQL = "WITH " + CLEAN_BARS + """,
bars AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS before FROM clean
  WHERE trade_date <= DATE '2024-12-31'
),
sessions AS (SELECT DISTINCT trade_date FROM bars WHERE trade_date > DATE '2023-12-31'),
held AS (
  SELECT p.account, p.symbol AS ticker, TRY_CAST(p.qty AS BIGINT) * c.close AS value
  FROM positions p
  JOIN (SELECT account, max(snapshot_at) AS snapshot_at FROM positions GROUP BY account) l
    ON p.account = l.account AND p.snapshot_at = l.snapshot_at
  LEFT JOIN (SELECT ticker, arg_max(close, trade_date) AS close FROM bars GROUP BY ticker) c ON c.ticker = p.symbol
),
results AS (
  SELECT h.account, s.trade_date, sum(coalesce(h.value * CASE
      WHEN b.open <= 0.55 * b.before OR b.open >= 1.8 * b.before THEN b.close / b.open - 1
      ELSE b.close / b.before - 1 END, 0)) AS result
  FROM held h CROSS JOIN sessions s LEFT JOIN bars b ON b.ticker = h.ticker AND b.trade_date = s.trade_date
  GROUP BY h.account, s.trade_date
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY result, trade_date) AS place,
    ceil(count(*) OVER (PARTITION BY account) * 5 / 100.0) AS k
  FROM results
),
worst AS (
  SELECT account, -max(result) AS value_at_risk, -avg(result) AS expected_loss,
    max(trade_date) FILTER (WHERE place = 1) AS worst_day
  FROM ranked WHERE place <= k GROUP BY account
)
SELECT h.account, count(h.value) AS holdings, count(*) - count(h.value) AS unpriced,
  coalesce(sum(h.value), 0) AS net_value, any_value(w.value_at_risk) AS value_at_risk,
  any_value(w.expected_loss) AS expected_loss, any_value(w.worst_day) AS worst_day
FROM held h LEFT JOIN worst w ON w.account = h.account GROUP BY h.account"""


def _allocation(t: TableFolder, as_of=AS_OF) -> DataFrame:
    members = funds(t)
    bars = clean_bars(t, upto=as_of, after=year_before(to_date(as_of)), tickers=members)
    return PF.target_allocation(strength_score(bars, members, as_of), t.accounts)


def _deltas(t: TableFolder, as_of=AS_OF) -> DataFrame:
    return PF.rebalance_deltas(_allocation(t, as_of), TR.latest_positions(t.positions))


def rebalance_orders_of(t: TableFolder, as_of=AS_OF) -> DataFrame:
    return O.rebalance_orders(_deltas(t, as_of))


def target_allocation(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Target shares per ACTIVE index account and fund, in proportion to fund points."""
    return _allocation(tables(spark, folder), as_of)


def rebalance_deltas(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Target shares less the shares each index account holds."""
    return _deltas(tables(spark, folder), as_of)


def rebalance_orders(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Orders that move index accounts to their targets, sells first."""
    return rebalance_orders_of(tables(spark, folder), as_of)


def holdings_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Index accounts' latest holdings with prices, quantity and return ratio; the snapshot is replaced."""
    t = tables(spark, folder)
    snap = PF.holdings_snapshot(TR.latest_positions(t.positions), t.accounts)
    target = target or f"{output_folder(spark, 'holdings')}/holdings"
    return replace_and_read(snap, target)


def append_value_log(spark: SparkSession, folder: str, store: str, as_of=AS_OF, accounts: DataFrame | None = None) -> DataFrame:
    """Append today's portfolio values to the value log at ``store`` and return the log.

    A new store is seeded from the ``value_log`` table.  Accounts already logged
    for ``as_of`` are skipped, so a rerun appends nothing.  The rows to append
    are checkpointed first, because the append grows the table they were read from.
    """
    t = tables(spark, folder)
    accounts = t.accounts if accounts is None else accounts
    shared_folder(spark)
    if not _exists(spark, store):
        write_table(PF.parse_value_log(t.value_log), store, "overwrite")
    new = PF.value_log_additions(spark.read.parquet(store), accounts, as_of).checkpoint(eager=True)
    write_table(new, store, "append")
    return spark.read.parquet(store)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def portfolio_value_log(spark: SparkSession, folder: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """The portfolio value log with one value appended per ACTIVE account not yet logged on ``as_of``."""
    store = store or f"{lasting_folder(spark, output_folder(spark, 'value_log'))}/value_log"
    return append_value_log(spark, folder, store, as_of)


def index_rebalance(spark: SparkSession, folder: str, as_of=AS_OF, ts=RUN_TS, out: str | None = None) -> DataFrame:
    """Daily rebalance job: score funds, size targets, compare with holdings and emit the orders.

    Side outputs under ``out``: the holdings snapshot (replaced), one
    ``Rebalanced`` trade-log row per order (appended) and one portfolio value
    per index account (appended once per day).  No orders when the point total is 0.
    """
    t = tables(spark, folder)
    given, out = out, out or output_folder(spark, "rebalance")
    logs = given or lasting_folder(spark, out)
    orders = replace_and_read(rebalance_orders_of(t, as_of), f"{out}/orders")
    write_table(PF.holdings_snapshot(TR.latest_positions(t.positions), t.accounts), f"{out}/holdings", "overwrite")
    write_table(TR.rebalanced_rows(orders, ts), f"{logs}/trade_history", "append")
    append_value_log(spark, folder, f"{logs}/value_log", as_of, t.accounts.where(F.col("family") == "index"))
    return orders


def index_backtest(spark: SparkSession, folder: str, start="2020-01-02", as_of=AS_OF, out: str | None = None) -> DataFrame:
    """How a portfolio weighted after each session by the funds' strength points would have grown; writes the weights."""
    t = tables(spark, folder)
    out = out or output_folder(spark, "index_backtest")
    scores = rotation_scores(clean_bars(t, upto=as_of, tickers=funds(t)), start, as_of)
    return rotation_growth(replace_and_read(rotation_weights(scores), f"{out}/weights"))


def portfolio_risk(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """What each account's present holdings could lose in one day, by the trailing year's price moves."""
    t = tables(spark, folder)
    out = out or output_folder(spark, "portfolio_risk")
    bars = clean_bars(t, upto=as_of, tickers=t.positions.select(F.col("symbol").alias("ticker")))
    holdings = replace_and_read(RK.valued_holdings(t.positions, RK.yearly_moves(bars, as_of)), f"{out}/holdings")
    end = to_date(as_of)
    in_year = (F.col("trade_date") > F.lit(year_before(end))) & (F.col("trade_date") <= F.lit(end))
    return RK.portfolio_risk(holdings, complete_daily_rows(t.daily_bars.where(in_year)).select("trade_date"))
