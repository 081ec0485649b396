"""Intraday trading jobs: price and trigger watchlists, size and fund entries, manage exits.

One poll of the trading day is :func:`intraday_trade_cycle`; the other
functions are its steps, each usable alone.  ``day`` selects the watchlists
published for that session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import orders as O
from barwise.operators import trades as TR
from barwise.operators import watchlists as W
from barwise.operators.portfolio import reconciliation
from barwise.operators.bars import latest_candles, latest_corrected_bar
from barwise.plans import sql_parts as SQL
from barwise.plans.rebalancing import REBALANCE_ORDERS_SQL, rebalance_orders_of
from barwise.plans.common import AS_OF, RUN_TS, clean_bars, output_folder, tables
from barwise.session import lasting_folder
from barwise.sources.tables import TableFolder, replace_and_read, write_table

TRADE_LEVEL_COLUMNS = ["trade_id", "account", "ticker", "side", "entry_price", "stop_price"]

# DuckDB statements of the same results over the same tables (registered as views
# under their names); tests compare the Spark jobs with them.
_LATEST_POSITIONS_CTE = """
latest_positions AS (
  SELECT DISTINCT p.account, p.symbol AS ticker, p.side,
    TRY_CAST(p.qty AS BIGINT) AS qty,
    TRY_CAST(p.avg_entry_price AS DOUBLE) AS avg_entry_price,
    TRY_CAST(p.unrealized_pl AS DOUBLE) AS unrealized_pl
  FROM positions p
  JOIN (SELECT account, max(snapshot_at) AS snapshot_at FROM positions GROUP BY account) l
    ON p.account = l.account AND p.snapshot_at = l.snapshot_at
)"""

POSITIONS_TO_TRADES_SQL = "WITH" + _LATEST_POSITIONS_CTE + """
SELECT account, ticker, CASE WHEN side = 'long' THEN 'buy' ELSE 'sell' END AS side, qty,
  avg_entry_price AS entry_price, 'unknown' AS strategy,
  CAST(NULL AS DOUBLE) AS stop_price, CAST(NULL AS DOUBLE) AS target_price, unrealized_pl
FROM latest_positions"""

_TODAYS_LIST_CTE = """
todays_list AS (
  SELECT account, ticker, side, strategy, arg_max(price, (listed_at, -price)) AS price
  FROM (SELECT account, upper(trim(ticker)) AS ticker, lower(trim(side)) AS side, strategy, price, listed_at
        FROM watch_levels WHERE listed_on = DATE '2024-12-31')
  GROUP BY account, ticker, side, strategy
)"""

_PRICED_CTE = _TODAYS_LIST_CTE + """,
latest_close AS (
  SELECT ticker, arg_max(close, ts) AS current_price FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY received_at DESC, volume DESC) AS pick
      FROM minute_bars
    ) WHERE pick = 1
  ) GROUP BY ticker
),
priced AS (
  SELECT w.account, w.ticker, w.side, w.strategy, w.price, l.current_price, w.price - l.current_price AS price_difference
  FROM todays_list w LEFT JOIN latest_close l USING (ticker)
)"""

PRICED_WATCHLIST_SQL = "WITH" + _PRICED_CTE + """
SELECT * FROM priced"""

TRIGGERED_ENTRIES_SQL = "WITH" + _PRICED_CTE + """
SELECT * FROM priced
WHERE (side = 'buy' AND price_difference < 0) OR (side = 'sell' AND price_difference > 0)"""

SIZE_ORDERS_SQL = "WITH" + _PRICED_CTE + """
SELECT * FROM (
  SELECT account, ticker, side, strategy, price, current_price,
    CASE WHEN 500 * current_price <= 5000 THEN 500 ELSE CAST(trunc(5000 / current_price) AS BIGINT) END AS qty
  FROM priced
  WHERE (side = 'buy' AND price_difference < 0) OR (side = 'sell' AND price_difference > 0)
) WHERE qty > 0"""

FUND_ORDERS_SQL = SIZE_ORDERS_SQL.replace("WITH", "WITH sized AS (WITH", 1) + """),
ranked AS (
  SELECT s.*, a.buying_power,
    CAST(CASE
      WHEN (strategy LIKE '%EMA' OR strategy LIKE '%SMA') AND side = 'buy' THEN 1
      WHEN (strategy LIKE '%EMA' OR strategy LIKE '%SMA') AND side = 'sell' THEN 2
      WHEN strategy = 'H/D' THEN 3
      WHEN strategy = 'BB' AND side = 'buy' THEN 4
      WHEN strategy = 'BB' AND side = 'sell' THEN 5
      WHEN strategy = 'Week' AND side = 'buy' THEN 6
      WHEN strategy = 'Week' AND side = 'sell' THEN 7
      ELSE 8 END AS INTEGER) AS priority
  FROM sized s JOIN accounts a USING (account)
),
running AS (
  SELECT *, sum(qty * current_price) OVER w AS cumulative_cost
  FROM ranked WINDOW w AS (PARTITION BY account ORDER BY priority, ticker, strategy, side ROWS UNBOUNDED PRECEDING)
)
SELECT account, ticker, side, strategy, price, current_price, qty, priority, cumulative_cost FROM (
  SELECT *, max(CASE WHEN cumulative_cost > buying_power THEN 1 ELSE 0 END)
    OVER (PARTITION BY account ORDER BY priority, ticker, strategy, side ROWS UNBOUNDED PRECEDING) AS failed
  FROM running
) WHERE failed = 0"""

_FILLED_LEVELS_CTE = """,
stop_fill AS """ + SQL.last_of("e20", "recent") + """,
stops AS (
  SELECT t.*, CASE WHEN t.stop_price IS NULL OR t.stop_price = 0 THEN f.v ELSE t.stop_price END AS stop_level
  FROM open_trades t LEFT JOIN stop_fill f USING (ticker)
),
levels AS (
  SELECT trade_id, account, ticker, side, qty, strategy, unrealized_pl, entry_price, stop_level AS stop_price,
    CASE WHEN target_price IS NULL OR target_price = 0 THEN entry_price + (entry_price - stop_level) * 2
         ELSE target_price END AS target_price
  FROM stops
)"""

_LEVELS_CTE = SQL.CLEAN_BARS + "," + SQL.newest_cut("recent", "clean", 30, upto=None) + "," + SQL.ema(
    "e20", "recent", 20
) + _FILLED_LEVELS_CTE

_LEVELS_AS_OF_CTE = SQL.CLEAN_BARS + "," + SQL.newest_cut("recent", "clean", 30, upto="2024-12-30") + "," + SQL.ema(
    "e20", "recent", 20
) + _FILLED_LEVELS_CTE

STOP_LEVELS_SQL = "WITH RECURSIVE" + _LEVELS_CTE + """
SELECT trade_id, account, ticker, side, entry_price, stop_price FROM levels"""

STOP_LEVELS_AS_OF_SQL = "WITH RECURSIVE" + _LEVELS_AS_OF_CTE + """
SELECT trade_id, account, ticker, side, entry_price, stop_price FROM levels"""

BROKER_RECONCILIATION_SQL = """
WITH held AS (
  SELECT account, symbol AS ticker, CASE WHEN count(*) = count(TRY_CAST(qty AS BIGINT)) THEN CAST(sum(TRY_CAST(qty AS BIGINT)) AS BIGINT) END
    AS position_qty
  FROM (SELECT *, max(snapshot_at) OVER (PARTITION BY account) AS latest FROM positions) WHERE snapshot_at = latest GROUP BY ALL
),
traded AS (SELECT account, ticker, count(*) AS trades, CAST(sum(qty) AS BIGINT) AS trade_qty FROM open_trades GROUP BY ALL)
SELECT account, ticker, coalesce(trades, 0) AS trades, trade_qty, position_qty,
  CASE WHEN h.account IS NULL THEN 'no position' WHEN t.account IS NULL THEN 'no trade' WHEN position_qty IS NULL THEN 'unreadable'
       WHEN trade_qty = position_qty THEN 'matched' ELSE 'different' END AS status
FROM traded t FULL JOIN held h USING (account, ticker)"""

TARGET_LEVELS_SQL = "WITH RECURSIVE" + _LEVELS_CTE + """
SELECT trade_id, account, ticker, side, entry_price, stop_price, target_price FROM levels"""

_CANDLE_CTE = """
corrected AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY received_at DESC, volume DESC) AS pick
    FROM minute_bars
  ) WHERE pick = 1
),
candles AS (
  SELECT ticker, window_start, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close
  FROM (SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS window_start FROM corrected)
  GROUP BY ticker, window_start
),
latest_candle AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC) AS k FROM candles)
  WHERE k = 1
)"""

_EXITS_CTE = _LEVELS_CTE + "," + _CANDLE_CTE + """,
exits AS (
  SELECT l.trade_id, l.account, l.ticker, l.side, l.qty,
    CASE
      WHEN (l.side = 'buy' AND c.close < l.stop_price) OR (l.side = 'sell' AND c.close > l.stop_price) THEN 'Stoploss'
      WHEN (l.side = 'buy' AND c.high > l.target_price) OR (l.side = 'sell' AND c.low < l.target_price) THEN 'Target'
    END AS reason,
    c.window_start, c.close
  FROM levels l JOIN latest_candle c USING (ticker)
)"""

EXIT_SIGNALS_SQL = "WITH RECURSIVE" + _EXITS_CTE + """
SELECT * FROM exits WHERE reason IS NOT NULL"""

CLOSING_ORDERS_SQL = "WITH RECURSIVE" + _EXITS_CTE + """
SELECT trade_id, account, ticker, CASE WHEN side = 'buy' THEN 'sell' ELSE 'buy' END AS side, abs(qty) AS qty, reason
FROM exits WHERE reason IS NOT NULL"""

MARK_TRADES_SQL = "WITH" + _LATEST_POSITIONS_CTE + "," + _CANDLE_CTE + """,
held AS (
  SELECT DISTINCT p.account, p.symbol AS ticker,
    TRY_CAST(p.cost_basis AS DOUBLE) AS cost_basis, TRY_CAST(p.avg_entry_price AS DOUBLE) AS pos_entry,
    TRY_CAST(p.current_price AS DOUBLE) AS current_price, TRY_CAST(p.unrealized_pl AS DOUBLE) AS pos_pl
  FROM positions p
  JOIN (SELECT account, max(snapshot_at) AS snapshot_at FROM positions GROUP BY account) l
    ON p.account = l.account AND p.snapshot_at = l.snapshot_at
)
SELECT t.trade_id, t.account, t.ticker,
  CASE WHEN h.ticker IS NOT NULL THEN h.pos_entry ELSE t.entry_price END AS entry_price,
  h.cost_basis, h.current_price,
  CASE WHEN h.ticker IS NOT NULL THEN h.pos_pl ELSE t.unrealized_pl END AS unrealized_pl,
  c.window_start, c.high AS candle_high, c.low AS candle_low, c.close AS candle_close
FROM open_trades t
LEFT JOIN held h ON h.account = t.account AND h.ticker = t.ticker
LEFT JOIN latest_candle c ON c.ticker = t.ticker"""

ACTIVE_TRADES_SNAPSHOT_SQL = """
WITH kept AS (""" + "WITH RECURSIVE" + _EXITS_CTE + """
  SELECT account, ticker, qty, entry_price, stop_price, target_price, strategy, unrealized_pl FROM levels
  WHERE trade_id NOT IN (SELECT trade_id FROM exits WHERE reason IS NOT NULL)
),
funded AS (""" + FUND_ORDERS_SQL + """)
SELECT * FROM kept
UNION ALL
SELECT account, ticker, CASE WHEN side = 'sell' THEN -qty ELSE qty END, current_price, CAST(NULL AS DOUBLE),
  CAST(NULL AS DOUBLE), strategy, CAST(NULL AS DOUBLE)
FROM funded"""

TRADE_HISTORY_ROWS_SQL = """
WITH funded AS (""" + FUND_ORDERS_SQL + """),
rebalanced AS (""" + REBALANCE_ORDERS_SQL + """),
exited AS (""" + "WITH RECURSIVE" + _EXITS_CTE + """ SELECT * FROM exits WHERE reason IS NOT NULL),
marked AS (""" + MARK_TRADES_SQL + """)
SELECT account, ticker, side, strategy, 'Initiated trade' AS action, TIMESTAMP '2024-12-31 21:00:00' AS ts,
  abs(qty) AS size, CAST(NULL AS DOUBLE) AS result FROM funded
UNION ALL
SELECT account, ticker, side, 'index', 'Rebalanced', TIMESTAMP '2024-12-31 21:00:00', abs(qty), CAST(NULL AS DOUBLE)
FROM rebalanced
UNION ALL
SELECT x.account, x.ticker, x.side, t.strategy, x.reason, TIMESTAMP '2024-12-31 21:00:00', abs(x.qty), m.unrealized_pl
FROM exited x JOIN open_trades t USING (trade_id) LEFT JOIN marked m USING (trade_id)"""

PRUNE_TRIGGERED_SQL = "WITH" + _PRICED_CTE + """,
triggered AS (
  SELECT DISTINCT account, ticker FROM priced
  WHERE (side = 'buy' AND price_difference < 0) OR (side = 'sell' AND price_difference > 0)
)
SELECT account, ticker, side, strategy, price FROM todays_list w
WHERE NOT EXISTS (SELECT 1 FROM triggered t WHERE t.account = w.account AND t.ticker = w.ticker)"""

# The poll tests its exits on trades that carry the broker's entry price.
_VALUED_TRADES_CTE = _LATEST_POSITIONS_CTE + """,
valued_trades AS (
  SELECT t.* REPLACE (
    CASE WHEN p.ticker IS NOT NULL THEN p.avg_entry_price ELSE t.entry_price END AS entry_price,
    CASE WHEN p.ticker IS NOT NULL THEN p.unrealized_pl ELSE t.unrealized_pl END AS unrealized_pl)
  FROM open_trades t LEFT JOIN latest_positions p ON p.account = t.account AND p.ticker = t.ticker
)"""

_VALUED_CLOSING_ORDERS_SQL = CLOSING_ORDERS_SQL.replace(
    "WITH RECURSIVE", "WITH RECURSIVE" + _VALUED_TRADES_CTE + ",", 1
).replace("FROM open_trades t LEFT JOIN stop_fill", "FROM valued_trades t LEFT JOIN stop_fill")

INTRADAY_TRADE_CYCLE_SQL = """
WITH closing AS (""" + _VALUED_CLOSING_ORDERS_SQL + """),
funded AS (""" + FUND_ORDERS_SQL + """)
SELECT account, ticker, side, qty, reason AS purpose, 0 AS order_group FROM closing
UNION ALL
SELECT account, ticker, side, qty, strategy AS purpose, 1 AS order_group FROM funded"""

EXCLUDE_HELD_SQL = "WITH" + _TODAYS_LIST_CTE + """
SELECT account, ticker, side, strategy, price FROM todays_list w
WHERE NOT EXISTS (SELECT 1 FROM open_trades t WHERE t.account = w.account AND t.ticker = w.ticker)"""


def _today(t: TableFolder, day=AS_OF) -> DataFrame:
    return W.todays_list(t.watch_levels, day)


def _minutes_of(t: TableFolder, wanted: DataFrame) -> DataFrame:
    """Minute bars of the tickers in ``wanted`` only, so the feed is cut before it is aggregated."""
    return t.minute_bars.join(wanted.select("ticker").distinct(), "ticker", "left_semi")


def _price(t: TableFolder, today: DataFrame) -> DataFrame:
    return W.price_watchlist(today, latest_corrected_bar(_minutes_of(t, today)))


def _priced(t: TableFolder, day=AS_OF) -> DataFrame:
    return _price(t, _today(t, day))


def _candles(t: TableFolder) -> DataFrame:
    """The latest candle of every ticker with an open trade."""
    return latest_candles(_minutes_of(t, t.open_trades))


def priced_watchlist(spark: SparkSession, folder: str, day=AS_OF) -> DataFrame:
    """Today's watchlist rows with the latest minute close and the gap to the level."""
    return _priced(tables(spark, folder), day)


def triggered_entries(spark: SparkSession, folder: str, day=AS_OF) -> DataFrame:
    """Watchlist rows whose latest price broke the level on the right side."""
    return W.triggered_entries(_priced(tables(spark, folder), day))


def exclude_held(spark: SparkSession, folder: str, day=AS_OF) -> DataFrame:
    """Today's watchlist less tickers the account already has an open trade in."""
    t = tables(spark, folder)
    return W.exclude_held(_today(t, day), t.open_trades)


def prune_triggered(spark: SparkSession, folder: str, day=AS_OF, target: str | None = None) -> DataFrame:
    """Today's watchlist less every triggered (account, ticker); written as a new snapshot."""
    t = tables(spark, folder)
    today = _today(t, day)
    pruned = W.prune_triggered(today, W.triggered_entries(_price(t, today)))
    target = target or f"{output_folder(spark, 'watchlist')}/watchlist"
    return replace_and_read(pruned, target)


def _sized(t: TableFolder, day=AS_OF) -> DataFrame:
    return O.size_orders(W.triggered_entries(_priced(t, day)))


def size_orders(spark: SparkSession, folder: str, day=AS_OF) -> DataFrame:
    """Triggered entries sized by share count and order value."""
    return _sized(tables(spark, folder), day)


def _funded(t: TableFolder, day=AS_OF) -> DataFrame:
    return O.fund_orders(_sized(t, day), t.accounts)


def fund_orders(spark: SparkSession, folder: str, day=AS_OF) -> DataFrame:
    """Sized entries kept in priority order while each account's buying power lasts."""
    return _funded(tables(spark, folder), day)


def _stops(t: TableFolder, trades: DataFrame | None = None) -> DataFrame:
    trades = t.open_trades if trades is None else trades
    # Only tickers with open trades are cleaned and cut.
    bars = clean_bars(t, tickers=trades).select("ticker", "trade_date", "close")
    return TR.stop_levels(trades, bars)


def stop_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Open trades with unset stops filled from the 20-bar EMA of recent bars."""
    return _stops(tables(spark, folder)).select(*TRADE_LEVEL_COLUMNS)


def stop_levels_as_of(spark: SparkSession, folder: str, as_of="2024-12-30") -> DataFrame:
    """Stop levels from the newest bars up to ``as_of`` alone, so that a past poll can be replayed."""
    t = tables(spark, folder)
    bars = clean_bars(t, upto=as_of, tickers=t.open_trades).select("ticker", "trade_date", "close")
    return TR.stop_levels(t.open_trades, bars).select(*TRADE_LEVEL_COLUMNS)


def _levels(t: TableFolder, trades: DataFrame | None = None) -> DataFrame:
    """Open trades with stops and targets filled, all open-trade columns kept."""
    return TR.target_levels(_stops(t, trades))


def target_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Open trades with unset targets filled at twice the entry-to-stop distance."""
    return _levels(tables(spark, folder)).select(*TRADE_LEVEL_COLUMNS, "target_price")


def _exits(t: TableFolder, levels: DataFrame | None = None, candles: DataFrame | None = None) -> DataFrame:
    levels = _levels(t) if levels is None else levels
    candles = _candles(t) if candles is None else candles
    return TR.exit_signals(levels, candles)


def exit_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Open trades whose stop or target the latest 15-minute candle hits."""
    return _exits(tables(spark, folder))


def closing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One opposite-side order per exiting trade, for the whole position."""
    return O.closing_orders(_exits(tables(spark, folder)))


def positions_to_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Open-trade rows rebuilt from the broker's latest holdings."""
    return TR.positions_to_trades(TR.latest_positions(tables(spark, folder).positions))


def _marked(t: TableFolder, candles: DataFrame | None = None) -> DataFrame:
    candles = _candles(t) if candles is None else candles
    return TR.mark_trades(t.open_trades, TR.latest_positions(t.positions), candles)


def mark_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Open trades with their latest candle and the broker's current position values."""
    return _marked(tables(spark, folder))


def active_trades_snapshot(spark: SparkSession, folder: str, day=AS_OF, target: str | None = None) -> DataFrame:
    """Open trades less exits plus funded entries, written as a new snapshot."""
    t = tables(spark, folder)
    levels = _levels(t)
    snap = TR.active_trades_snapshot(levels, _exits(t, levels), _funded(t, day))
    target = target or f"{output_folder(spark, 'active_trades')}/active_trades"
    return replace_and_read(snap, target)


def _history(t: TableFolder, day=AS_OF, ts=RUN_TS, as_of=AS_OF) -> DataFrame:
    candles = _candles(t)
    levels = _levels(t)
    return TR.trade_history(
        _funded(t, day),
        rebalance_orders_of(t, as_of),
        _exits(t, levels, candles),
        _marked(t, candles),
        t.open_trades,
        ts,
    )


def trade_history_rows(spark: SparkSession, folder: str, day=AS_OF, ts=RUN_TS, target: str | None = None) -> DataFrame:
    """Log rows for the trades initiated, rebalanced and closed in a run, appended to the history."""
    out = output_folder(spark, "trade_history")
    rows = replace_and_read(_history(tables(spark, folder), day, ts), f"{out}/new_rows")
    write_table(rows, target or f"{lasting_folder(spark, out)}/trade_history", "append")
    return rows


def intraday_trade_cycle(spark: SparkSession, folder: str, day=AS_OF, ts=RUN_TS, out: str | None = None) -> DataFrame:
    """One intraday poll across all accounts.

    Marks open trades, fills stops and targets from the marked entry prices, finds
    exits and their closing orders, triggers, sizes and funds entries, prunes triggered tickers from
    the watchlists, and writes the marked trades, the orders, the pruned
    watchlist, the active-trade report and the trade log as new snapshots.
    Returns the poll's orders: closing orders first, then funded entries.
    """
    t = tables(spark, folder)
    given, out = out, out or output_folder(spark, "intraday")
    candles = replace_and_read(_candles(t), f"{out}/candles")
    valued = replace_and_read(
        TR.with_broker_values(t.open_trades, TR.latest_positions(t.positions)), f"{out}/valued_trades"
    )
    marked = replace_and_read(TR.with_candles(valued, candles), f"{out}/marked_trades")
    levels = replace_and_read(_levels(t, valued), f"{out}/levels")
    exits = replace_and_read(TR.exit_signals(levels, candles), f"{out}/exits")
    today = _today(t, day)
    triggered = replace_and_read(W.triggered_entries(_price(t, today)), f"{out}/triggered")
    funded = replace_and_read(O.fund_orders(O.size_orders(triggered), t.accounts), f"{out}/funded")
    write_table(W.prune_triggered(today, triggered), f"{out}/watchlist", "overwrite")
    write_table(TR.active_trades_snapshot(levels, exits, funded), f"{out}/active_trades", "overwrite")
    history = TR.initiated_rows(funded, ts).unionByName(TR.exit_rows(exits, t.open_trades, marked, ts))
    write_table(history, f"{given or lasting_folder(spark, out)}/trade_history", "append")
    closing = O.closing_orders(exits).select(
        "account", "ticker", "side", "qty", F.col("reason").alias("purpose"), F.lit(0).alias("order_group")
    )
    entries = funded.select(
        "account", "ticker", "side", "qty", F.col("strategy").alias("purpose"), F.lit(1).alias("order_group")
    )
    return replace_and_read(closing.unionByName(entries), f"{out}/orders")


def broker_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Open trades compared with the broker's latest positions, pair by pair."""
    t = tables(spark, folder)
    return reconciliation(t.open_trades, t.positions)
