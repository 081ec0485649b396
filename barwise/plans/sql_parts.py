"""Pieces of the DuckDB statements that state what the jobs return.

The statements run over the market tables registered as views under their
names; they are independent of the Spark code and serve as its tests.
"""

from __future__ import annotations

# One row per (ticker, trade_date) of clean daily bars, numbered from 0 per ticker.
CLEAN_BARS = """
clean AS (
  SELECT ticker, trade_date, u_open AS open, u_high AS high, u_low AS low, u_close AS close, u_volume AS volume
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, trade_date ORDER BY loaded_at, u_close, u_volume DESC NULLS LAST, u_open, u_high, u_low
    ) AS pick
    FROM daily_bars
    WHERE isfinite(u_open) AND isfinite(u_high) AND isfinite(u_low) AND isfinite(u_close)
  ) WHERE pick = 1
)"""


def newest_cut(name: str, source: str, n: int, upto: str | None = "2024-12-31") -> str:
    """CTE ``name``: the newest ``n`` rows per ticker of ``source``, renumbered from 0 (oldest) as ``rn``."""
    where = f"WHERE trade_date <= DATE '{upto}'" if upto else ""
    return f"""
{name} AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS rn FROM (
    SELECT * EXCLUDE (newest) FROM (
      SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS newest FROM {source} {where}
    ) WHERE newest <= {n}
  )
)"""


def numbered(name: str, source: str, where: str = "") -> str:
    """CTE ``name``: ``source`` numbered from 0 per ticker by date as ``rn``."""
    return f"""
{name} AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS rn FROM {source} {where}
)"""


def ema(name: str, source: str, n: int, value: str = "close") -> str:
    """Recursive CTE ``name`` (ticker, rn, ema): EMA of ``value`` over numbered ``source``,
    seeded at rn ``n - 1`` with the mean of the first ``n`` values."""
    return f"""
{name}(ticker, rn, ema) AS (
  SELECT ticker, {n - 1}, sum({value}) / {float(n)} FROM {source} WHERE rn < {n}
  GROUP BY ticker HAVING count(*) = {n}
  UNION ALL
  SELECT s.ticker, s.rn, (s.{value} - e.ema) * (2.0::DOUBLE / {float(n + 1)}) + e.ema
  FROM {name} e JOIN {source} s ON s.ticker = e.ticker AND s.rn = e.rn + 1
)"""


def sma_last(source: str, n: int) -> str:
    """Per ticker, the mean of the newest ``n`` values of ``close`` in numbered ``source`` (NULL if fewer)."""
    return f"""(SELECT ticker, CASE WHEN count(*) = {n} THEN avg(close) END AS v FROM (
    SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY rn DESC) AS k FROM {source}
  ) WHERE k <= {n} GROUP BY ticker)"""


def last_of(name: str, source: str) -> str:
    """Per ticker, the value at the greatest rn of recursive CTE ``name`` over ``source``."""
    return f"""(SELECT e.ticker, e.ema AS v FROM {name} e
    JOIN (SELECT ticker, max(rn) AS rn FROM {source} GROUP BY ticker) m ON m.ticker = e.ticker AND m.rn = e.rn)"""


UNIVERSE = """
members AS (SELECT DISTINCT upper(trim(symbol)) AS ticker FROM listings WHERE upper(trim(symbol)) <> '')"""

FUNDS = """
funds AS (SELECT DISTINCT upper(trim(symbol)) AS ticker FROM listings WHERE kind = 'etf' AND upper(trim(symbol)) <> '')"""


def rsi(name: str, source: str, n: int = 14) -> str:
    """Recursive CTE ``name`` (ticker, rn, rsi): Wilder's RSI of ``close`` over numbered ``source``."""
    return f"""
{name}_moves AS (
  SELECT ticker, rn,
    greatest(close - lag(close) OVER w, 0) AS gain, greatest(lag(close) OVER w - close, 0) AS loss
  FROM {source} WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
{name}_avg(ticker, rn, g, l) AS (
  SELECT ticker, {n}, sum(gain) / {float(n)}, sum(loss) / {float(n)} FROM {name}_moves
  WHERE rn BETWEEN 1 AND {n} GROUP BY ticker HAVING count(*) = {n}
  UNION ALL
  SELECT m.ticker, m.rn, (a.g * {n - 1} + m.gain) / {float(n)}, (a.l * {n - 1} + m.loss) / {float(n)}
  FROM {name}_avg a JOIN {name}_moves m ON m.ticker = a.ticker AND m.rn = a.rn + 1
),
{name} AS (
  SELECT ticker, rn, CASE WHEN g + l = 0 THEN 0.0 ELSE 100 * g / (g + l) END AS ema FROM {name}_avg
)"""


def macd_line(name: str, source: str) -> str:
    """Recursive CTEs ending in ``name`` (ticker, rn, ema): the MACD (12, 26, 9) line of
    ``close``, NULL before row 33 like the series it belongs to."""
    return f"""
{name}_pair(ticker, rn, fast, slow) AS (
  SELECT ticker, 25, sum(close) FILTER (WHERE rn >= 14) / 12.0, sum(close) / 26.0
  FROM {source} WHERE rn <= 25 GROUP BY ticker HAVING count(*) = 26
  UNION ALL
  SELECT s.ticker, s.rn, (s.close - p.fast) * (2.0::DOUBLE / 13.0) + p.fast,
    (s.close - p.slow) * (2.0::DOUBLE / 27.0) + p.slow
  FROM {name}_pair p JOIN {source} s ON s.ticker = p.ticker AND s.rn = p.rn + 1
),
{name} AS (SELECT ticker, rn, fast - slow AS ema FROM {name}_pair WHERE rn >= 33)"""
