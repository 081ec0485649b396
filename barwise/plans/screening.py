"""Screening jobs: the morning watchlists and the pre-market scan, and each screen alone.

Screens read each universe ticker's newest bars as of ``as_of``; quote-based
screens read the morning quote responses of that date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import to_date, year_before
from barwise.operators import screens as S
from barwise.operators.bars import last_trades, newest_dates, recent_bars
from barwise.operators.portfolio import active_accounts
from barwise.operators.watchlists import exclude_held
from barwise.plans.common import AS_OF, clean_bars, funds, output_folder, tables, universe
from barwise.sources import loads as L
from barwise.plans import sql_parts as SQL
from barwise.plans.loading import DAILY_BAR_REFRESH_SQL, QUOTES_CTE, append_new_bars, seeded_store
from barwise.session import lasting_folder
from barwise.sources import payloads as J
from barwise.sources.published import publish
from barwise.sources.tables import TableFolder, replace_and_read, write_table

# The open of the evaluated session, in UTC.
OPEN = dt.datetime.combine(AS_OF, dt.time(14, 30), dt.timezone.utc)

# DuckDB statements of the same results over the same tables (registered as views
# under their names, session time zone UTC); tests compare the Spark jobs with them.
_CLEAN_QUOTES_CTE = """,
clean_quotes AS (
  SELECT ticker, close, week52_high, week52_low, week52_high - close AS high_diff, close - week52_low AS low_diff
  FROM quotes WHERE week52_high IS NOT NULL AND week52_low IS NOT NULL
)"""

CLEAN_QUOTES_SQL = "WITH" + QUOTES_CTE + _CLEAN_QUOTES_CTE + """
SELECT * FROM clean_quotes"""

NEAR_52W_HIGH_SQL = "WITH" + QUOTES_CTE + _CLEAN_QUOTES_CTE + """
SELECT * FROM clean_quotes WHERE high_diff < close * 0.02"""

NEAR_52W_LOW_SQL = "WITH" + QUOTES_CTE + _CLEAN_QUOTES_CTE + """
SELECT * FROM clean_quotes WHERE low_diff < close * 0.02"""

PREMARKET_SCAN_SQL = "WITH" + QUOTES_CTE + _CLEAN_QUOTES_CTE + """
SELECT 'high' AS list, * FROM clean_quotes WHERE high_diff < close * 0.02
UNION ALL
SELECT 'low' AS list, * FROM clean_quotes WHERE low_diff < close * 0.02"""

PREMARKET_GAPS_SQL = "WITH" + QUOTES_CTE + """,
early AS (
  SELECT * FROM minute_bars
  WHERE ts >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND ts < TIMESTAMPTZ '2024-12-31 14:30:00+00'
    AND received_at < TIMESTAMPTZ '2024-12-31 14:30:00+00'
  QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY received_at DESC, volume DESC) = 1
),
moved AS (SELECT ticker, arg_max(close, ts) AS price, CAST(sum(volume) AS BIGINT) AS volume FROM early GROUP BY ticker)
SELECT ticker, q.close AS previous_close, price, m.volume, price / q.close - 1 AS gap
FROM quotes q JOIN moved m USING (ticker) WHERE q.close > 0"""

BREAKOUT_SCREEN_SQL = "WITH" + QUOTES_CTE + """,
last_trade AS (SELECT ticker, arg_max(price, seq) AS price FROM prints GROUP BY ticker),
joined AS (SELECT q.ticker, q.week52_high, q.week52_low, t.price FROM quotes q JOIN last_trade t USING (ticker))
SELECT ticker, 'buy' AS side, price, 'Week' AS strategy FROM joined WHERE week52_high > 0 AND price > week52_high
UNION ALL
SELECT ticker, 'sell' AS side, price, 'Week' AS strategy FROM joined WHERE week52_low > 0 AND price < week52_low"""

_SCREEN_BASE = "WITH RECURSIVE" + SQL.CLEAN_BARS + "," + SQL.UNIVERSE + """,
member_bars AS (SELECT * FROM clean WHERE ticker IN (SELECT ticker FROM members))"""

MA_CROSSOVER_SCREEN_SQL = _SCREEN_BASE + "," + SQL.newest_cut("cut", "member_bars", 120) + "," + SQL.ema(
    "e20", "cut", 20
) + """,
ranked AS (
  SELECT c.ticker, c.close, c.high, c.low, e.ema,
    row_number() OVER (PARTITION BY c.ticker ORDER BY c.rn DESC) AS k
  FROM cut c LEFT JOIN e20 e USING (ticker, rn)
),
pairs AS (
  SELECT t.ticker, t.close AS c_t, t.high AS h_t, t.low AS l_t, t.ema AS a_t, p.close AS c_p, p.ema AS a_p
  FROM ranked t JOIN ranked p ON p.ticker = t.ticker AND t.k = 1 AND p.k = 2
)
SELECT ticker, 'buy' AS side, h_t AS price, '20EMA' AS strategy FROM pairs
WHERE c_t - a_t > 1e-9 AND c_p - a_p < -1e-9 AND h_t - 10 > 1e-9
UNION ALL
SELECT ticker, 'sell', l_t, '20EMA' FROM pairs
WHERE c_t - a_t < -1e-9 AND c_p - a_p > 1e-9 AND h_t - 10 > 1e-9"""

CANDLE_SCREEN_SQL = _SCREEN_BASE + "," + SQL.newest_cut("cut", "member_bars", 12) + """,
parts AS (
  SELECT ticker, rn, open, high, low, close,
    abs(close - open) AS body, high - greatest(open, close) AS upper_shadow, least(open, close) - low AS lower_shadow,
    avg(high - low) OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS range10,
    avg(abs(close - open)) OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS body10,
    avg(high - low) OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) AS mid_range,
    lag(low) OVER (PARTITION BY ticker ORDER BY rn) AS prev_low,
    max(rn) OVER (PARTITION BY ticker) AS last_rn
  FROM cut
)
SELECT ticker, 'buy' AS side, high AS price, 'H/D' AS strategy FROM parts
WHERE rn = last_rn AND (
  (rn >= 10 AND body - 0.1 * range10 <= 1e-9)
  OR (rn >= 11 AND body - body10 < -1e-9 AND lower_shadow - body > 1e-9 AND upper_shadow - 0.1 * range10 < -1e-9
      AND least(open, close) - (prev_low + 0.2 * mid_range) <= 1e-9)
)"""

BOLLINGER_SCREEN_SQL = _SCREEN_BASE + "," + SQL.newest_cut("cut", "member_bars", 100) + """,
ind AS (
  SELECT ticker, rn, high, low,
    CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
    CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS mid,
    stddev_pop(close) OVER w20 AS sd,
    count(*) OVER (PARTITION BY ticker) AS n_rows,
    max(rn) OVER (PARTITION BY ticker) AS last_rn
  FROM cut
  WINDOW w50 AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
flagged AS (
  SELECT *,
    high - (mid + 2 * sd) > 1e-9 AND sma50 - lag(sma50, 2) OVER (PARTITION BY ticker ORDER BY rn) < -1e-9 AS sell,
    low - (mid - 2 * sd) < -1e-9 AND sma50 - lag(sma50, 2) OVER (PARTITION BY ticker ORDER BY rn) > 1e-9 AS buy
  FROM ind
)
SELECT ticker, CASE WHEN sell THEN 'sell' ELSE 'buy' END AS side, CASE WHEN sell THEN low ELSE high END AS price,
  'BB' AS strategy
FROM flagged WHERE rn = last_rn AND n_rows >= 52 AND (sell OR buy)"""

VOLATILITY_REGIME_SQL = "WITH RECURSIVE" + QUOTES_CTE + "," + SQL.CLEAN_BARS + """,
quoted AS (SELECT ticker, close AS last_close FROM quotes WHERE close IS NOT NULL),""" + SQL.numbered(
    "hist", "clean", "WHERE trade_date <= DATE '2024-12-31' AND ticker IN (SELECT ticker FROM quoted)"
) + "," + SQL.ema("e20", "hist", 20) + "," + SQL.ema("e50", "hist", 50) + """
SELECT q.ticker, q.last_close, CAST(
  coalesce(s10.v < q.last_close, false)::INTEGER + coalesce(s20.v < q.last_close, false)::INTEGER
  + coalesce(s50.v < q.last_close, false)::INTEGER + coalesce(s100.v < q.last_close, false)::INTEGER
  + coalesce(s200.v < q.last_close, false)::INTEGER + coalesce(x20.v < q.last_close, false)::INTEGER
  + coalesce(x50.v < q.last_close, false)::INTEGER AS INTEGER) AS bear_count
FROM quoted q
JOIN (SELECT DISTINCT ticker FROM hist) h USING (ticker)
LEFT JOIN """ + SQL.sma_last("hist", 10) + """ s10 USING (ticker)
LEFT JOIN """ + SQL.sma_last("hist", 20) + """ s20 USING (ticker)
LEFT JOIN """ + SQL.sma_last("hist", 50) + """ s50 USING (ticker)
LEFT JOIN """ + SQL.sma_last("hist", 100) + """ s100 USING (ticker)
LEFT JOIN """ + SQL.sma_last("hist", 200) + """ s200 USING (ticker)
LEFT JOIN """ + SQL.last_of("e20", "hist") + """ x20 USING (ticker)
LEFT JOIN """ + SQL.last_of("e50", "hist") + """ x50 USING (ticker)"""

_PERIODS = (5, 10, 20, 50, 100, 200)

STRENGTH_CTE = SQL.CLEAN_BARS + "," + SQL.FUNDS + "," + SQL.numbered(
    "year",
    "clean",
    "WHERE ticker IN (SELECT ticker FROM funds) AND trade_date > DATE '2023-12-31' AND trade_date <= DATE '2024-12-31'",
) + "".join("," + SQL.ema(f"e{n}", "year", n) for n in _PERIODS) + "," + SQL.rsi("r14", "year") + "," + SQL.macd_line(
    "m", "year"
) + """,
last_close AS (SELECT ticker, arg_max(close, rn) AS last_close FROM year GROUP BY ticker),
scored AS (
  SELECT l.ticker, CAST(""" + " + ".join(
    [f"coalesce(s{n}.v < l.last_close, false)::INTEGER" for n in _PERIODS]
    + [f"coalesce(x{n}.v < l.last_close, false)::INTEGER" for n in _PERIODS]
) + """
    + CASE WHEN rr.v < 30 THEN 2 WHEN rr.v > 70 THEN -2 ELSE 0 END
    + CASE WHEN mm.v > 0 THEN 1 ELSE -1 END AS INTEGER) AS points, l.last_close
  FROM last_close l""" + "".join(
    f"\n  LEFT JOIN {SQL.sma_last('year', n)} s{n} USING (ticker)" for n in _PERIODS
) + "".join(f"\n  LEFT JOIN {SQL.last_of(f'e{n}', 'year')} x{n} USING (ticker)" for n in _PERIODS) + """
  LEFT JOIN """ + SQL.last_of("r14", "year") + """ rr USING (ticker)
  LEFT JOIN """ + SQL.last_of("m", "year") + """ mm USING (ticker)
),
strength AS (
  SELECT ticker, points, last_close, CAST(row_number() OVER (ORDER BY points DESC, ticker) AS INTEGER) AS rank
  FROM scored
)"""

STRENGTH_SCORE_SQL = "WITH RECURSIVE" + STRENGTH_CTE + """
SELECT * FROM strength"""

MORNING_WATCHLISTS_SQL = """
WITH screened AS (
  (""" + MA_CROSSOVER_SCREEN_SQL + """)
  UNION ALL (""" + CANDLE_SCREEN_SQL + """)
  UNION ALL (""" + BOLLINGER_SCREEN_SQL + """)
),
week AS (""" + BREAKOUT_SCREEN_SQL + """)
SELECT a.account, s.ticker, s.side, s.price, s.strategy
FROM accounts a, screened s WHERE a.status = 'ACTIVE' AND a.family = 'swing'
UNION
SELECT a.account, w.ticker, w.side, w.price, w.strategy
FROM accounts a, week w WHERE a.status = 'ACTIVE' AND a.family = 'breakout'
  AND NOT EXISTS (SELECT 1 FROM open_trades t WHERE t.account = a.account AND t.ticker = w.ticker)"""

# The same lists, with the refreshed bars in place of the clean ones.
REFRESHED_WATCHLISTS_SQL = MORNING_WATCHLISTS_SQL.replace(SQL.CLEAN_BARS, "\nclean AS (" + DAILY_BAR_REFRESH_SQL + ")")


def _quotes(t: TableFolder, as_of=AS_OF) -> DataFrame:
    return J.parse_quotes_json(t.quote_payloads, as_of)


def ma_crossover_screen(spark: SparkSession, folder: str, kind: str = "EMA", n: int = 20, as_of=AS_OF) -> DataFrame:
    """Universe tickers whose newest close crossed its ``n``-bar average."""
    t = tables(spark, folder)
    return S.ma_crossover_screen(clean_bars(t, upto=as_of, tickers=universe(t)), universe(t), kind, n, 10.0, as_of)


def candle_screen(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Universe tickers whose newest bar is a dragonfly doji, hammer or doji."""
    t = tables(spark, folder)
    return S.candle_screen(clean_bars(t, upto=as_of, tickers=universe(t)), universe(t), as_of)


def bollinger_screen(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Universe tickers whose newest bar pierces a Bollinger band against the 50-bar trend."""
    t = tables(spark, folder)
    return S.bollinger_screen(clean_bars(t, upto=as_of, tickers=universe(t)), universe(t), as_of)


def breakout_screen(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Tickers whose last trade broke the morning quote's 52-week high or low."""
    t = tables(spark, folder)
    return S.breakout_screen(_quotes(t, as_of), last_trades(t.prints))


def clean_quotes(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Latest quotes with both 52-week bounds, and their distances to the close."""
    return S.clean_quotes(_quotes(tables(spark, folder), as_of))


def near_52w_high(spark: SparkSession, folder: str, pct: float = 0.02, target: str | None = None) -> DataFrame:
    """Quotes within ``pct`` of the 52-week high or above it; written as the near-high table."""
    target = target or f"{output_folder(spark, 'near_high')}/near_high"
    return replace_and_read(S.near_52w_high(clean_quotes(spark, folder), pct), target)


def near_52w_low(spark: SparkSession, folder: str, pct: float = 0.02, target: str | None = None) -> DataFrame:
    """Quotes within ``pct`` of the 52-week low or below it; written as the near-low table."""
    target = target or f"{output_folder(spark, 'near_low')}/near_low"
    return replace_and_read(S.near_52w_low(clean_quotes(spark, folder), pct), target)


def _bear_counts(t: TableFolder, quotes: DataFrame, as_of=AS_OF) -> DataFrame:
    last_close = quotes.select("ticker", F.col("close").alias("last_close"))
    quoted = last_close.where(F.col("last_close").isNotNull())
    return S.volatility_regime(clean_bars(t, upto=as_of, tickers=quoted), last_close, as_of)


def volatility_regime(spark: SparkSession, folder: str, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """Per quoted ticker, how many of seven averages lie below the quoted close; written as a table."""
    t = tables(spark, folder)
    target = target or f"{output_folder(spark, 'bear_count')}/bear_count"
    return replace_and_read(_bear_counts(t, _quotes(t, as_of), as_of), target)


def strength_score(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Funds scored by trend and momentum over the trailing year, best first."""
    t = tables(spark, folder)
    members = funds(t)
    bars = clean_bars(t, upto=as_of, after=year_before(to_date(as_of)), tickers=members)
    return S.strength_score(bars, members, as_of)


def premarket_scan(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Pre-market job: store the latest quotes, the near-high and near-low lists and the bear counts.

    Returns both lists in one table with a ``list`` column (``high`` or ``low``).
    """
    t = tables(spark, folder)
    out = out or output_folder(spark, "premarket")
    quotes = replace_and_read(_quotes(t, as_of), f"{out}/latest_quotes")
    clean = S.clean_quotes(quotes)
    high = replace_and_read(S.near_52w_high(clean), f"{out}/near_high")
    low = replace_and_read(S.near_52w_low(clean), f"{out}/near_low")
    write_table(_bear_counts(t, quotes, as_of), f"{out}/bear_count", "overwrite")
    return high.select(F.lit("high").alias("list"), "*").unionByName(low.select(F.lit("low").alias("list"), "*"))


def morning_watchlists(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Morning job: run the four screens and publish each trading account's watchlist.

    ACTIVE ``swing`` accounts get the average, candle and band screens; ACTIVE
    ``breakout`` accounts get the breakout screen less tickers they already
    trade.  A freshness report of the stored bars is written first, and the
    watchlist is written as a new snapshot.
    """
    t = tables(spark, folder)
    out = out or output_folder(spark, "morning")
    write_table(
        L.stale_tickers(newest_dates(t.daily_bars), J.parse_previous_json(t.history_payloads)),
        f"{out}/freshness",
        "overwrite",
    )
    lists = _account_lists(t, clean_bars(t, upto=as_of, tickers=universe(t)), as_of, out)
    return replace_and_read(lists, f"{out}/watchlist")


def refreshed_watchlists(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Morning job that first loads the previous session where stored bars lag, then publishes the watchlists.

    The bars live in the named table ``bars``, which later runs go on with: only stale tickers get the vendor's bar, and
    a second run on the same inputs adds none. The watchlist is switched in one step, so readers of the published table
    ``watchlist`` see yesterday's lists until today's are complete.
    """
    t = tables(spark, folder)
    out = out or output_folder(spark, "refreshed_watchlists")
    named = lasting_folder(spark, out)
    previous = replace_and_read(J.parse_previous_json(t.history_payloads), f"{out}/previous_bars")
    stored = seeded_store(t, f"{named}/bars")
    freshness = replace_and_read(L.stale_tickers(stored, previous), f"{out}/freshness")
    lagging = freshness.where("stale AND feed_date IS NOT NULL").select("ticker")
    if not lagging.isEmpty():
        stored = append_new_bars(t, f"{named}/bars", previous.join(lagging, "ticker", "left_semi"))
    listed = stored.join(universe(t), "ticker", "left_semi")
    return publish(_account_lists(t, listed, as_of, out), f"{named}/watchlist")


def _account_lists(t: TableFolder, bars: DataFrame, as_of, out: str) -> DataFrame:
    """The rows of all four screens, for each account that trades them; the bar screens read ``bars`` of the universe."""
    # The deepest cut any screen reads is the newest 120 bars; cut the history
    # once, store it, and let each screen take its own newest-n from it.
    members = universe(t)
    bars = replace_and_read(recent_bars(bars, 120, as_of).drop("rank"), f"{out}/recent_bars")
    swing_rows = reduce(
        DataFrame.unionByName,
        [
            S.ma_crossover_screen(bars, members, "EMA", 20, 10.0, as_of),
            S.candle_screen(bars, members, as_of),
            S.bollinger_screen(bars, members, as_of),
        ],
    )
    week = S.breakout_screen(_quotes(t, as_of), last_trades(t.prints))
    # Each screen row is published to every ACTIVE account of the family that
    # trades it: an equi-join on family, with the few accounts broadcast.
    rows = swing_rows.withColumn("family", F.lit("swing")).unionByName(week.withColumn("family", F.lit("breakout")))
    accounts = active_accounts(t.accounts).select("account", "family")
    published = accounts.join(rows, "family")
    breakout = exclude_held(published.where(F.col("family") == "breakout"), t.open_trades)
    return (
        published.where(F.col("family") == "swing")
        .unionByName(breakout)
        .select("account", "ticker", "side", "price", "strategy")
        .distinct()
    )


def premarket_gaps(spark: SparkSession, folder: str, as_of: dt.datetime = OPEN, target: str | None = None) -> DataFrame:
    """How far each ticker's pre-market price has moved from the previous close by ``as_of``; written as a table."""
    t = tables(spark, folder)
    target = target or f"{output_folder(spark, 'premarket_gaps')}/premarket_gaps"
    return replace_and_read(S.premarket_gaps(_quotes(t, as_of.date()), t.minute_bars, as_of), target)
