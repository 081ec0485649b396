"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

MARKET_TABLES = [
    "listings", "daily_bars", "prints", "minute_bars", "history_payloads", "quote_payloads",
    "accounts", "positions", "open_trades", "watch_levels", "value_log",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in MARKET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.floating, float, np.integer, int)):
        return round(float(v), 6) + 0.0
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame, tolerance: float = 1e-6) -> None:
    """Same columns, same number of rows, and equal rows after sorting (floats within ``tolerance``)."""
    s = spark_df.toPandas()
    assert list(s.columns) == list(duck_df.columns), (list(s.columns), list(duck_df.columns))
    assert len(s) == len(duck_df), (len(s), len(duck_df))
    a, b = rows(s, list(s.columns)), rows(duck_df, list(s.columns))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tolerance * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)
