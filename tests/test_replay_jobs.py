"""The session replay against a walk through every minute in order."""

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from barwise.plans import replay
from tests.frames import rows


def _clean_bars(folder):
    """Closes of clean daily bars per ticker, as (date, close) in order."""
    raw = pd.read_parquet(f"{folder}/daily_bars.parquet").dropna(subset=["u_open", "u_high", "u_low", "u_close"])
    raw = raw.sort_values(["ticker", "trade_date", "loaded_at", "u_close"]).drop_duplicates(["ticker", "trade_date"])
    return {t: list(zip(g.trade_date, g.u_close)) for t, g in raw.groupby("ticker")}


def _ema(closes, n=20):
    if len(closes) < n:
        return None
    value = sum(closes[:n]) / n
    for close in closes[n:]:
        value += (close - value) * 2 / (n + 1)
    return value


def _priority(strategy, side):
    if strategy.endswith(("EMA", "SMA")):
        return 1 if side == "buy" else 2
    order = [("H/D", "buy"), ("BB", "buy"), ("BB", "sell"), ("Week", "buy"), ("Week", "sell")]
    return 3 if strategy == "H/D" else order.index((strategy, side)) + 3 if (strategy, side) in order else 8


def walk(folder):
    minutes = pd.read_parquet(f"{folder}/minute_bars.parquet").sort_values(["received_at", "volume"])
    minutes = minutes.drop_duplicates(["ticker", "ts"], keep="last").sort_values("ts")
    minutes["session"] = minutes.ts.dt.date
    power = dict(pd.read_parquet(f"{folder}/accounts.parquet")[["account", "buying_power"]].itertuples(index=False))
    lists = pd.read_parquet(f"{folder}/watch_levels.parquet")
    lists["ticker"], lists["side"] = lists.ticker.str.strip().str.upper(), lists.side.str.strip().str.lower()
    lists["session"] = pd.to_datetime(lists.listed_on).dt.date
    lists = lists.sort_values(["listed_at", "price"], ascending=[False, True])
    lists = lists.drop_duplicates(["session", "account", "ticker", "strategy", "side"])
    bars, out = _clean_bars(folder), []
    for session, day in minutes.groupby("session"):
        held = defaultdict(list)  # levels still listed, by ticker and account
        for r in lists[lists.session == session].itertuples():
            held[r.ticker, r.account].append(r)
        candles = defaultdict(list)
        for (ticker, start), g in day.groupby(["ticker", day.ts.dt.floor("15min")]):
            candles[ticker].append((start, g.high.max(), g.low.min(), g.close.iloc[-1]))
        left = dict(power)
        trading = day[(day.ts.dt.time >= dt.time(14, 45)) & (day.ts.dt.time < dt.time(21))]
        for ts, minute in trading.groupby("ts"):
            orders = defaultdict(list)
            for bar in minute.itertuples():
                for ticker, account in [k for k in held if k[0] == bar.ticker]:
                    broken = [r for r in held[ticker, account] if (r.side == "buy" and bar.close > r.price)
                              or (r.side == "sell" and bar.close < r.price)]
                    if broken:
                        del held[ticker, account]
                        orders[account] += [(_priority(r.strategy, r.side), ticker, r.strategy, r.side, bar.close) for r in broken]
            for account, asked in orders.items():
                for _, ticker, strategy, side, price in sorted(asked):
                    qty = 500 if 500 * price <= 5000 else int(5000 / price)
                    if qty == 0:
                        continue
                    if account not in left or qty * price > left[account]:
                        break
                    left[account] -= qty * price
                    stop = _ema([c for d, c in bars.get(ticker, []) if pd.Timestamp(d).date() < session][-30:])
                    target = None if stop is None else price + 2 * (price - stop)
                    end = (None,) * 4
                    for start, high, low, close in candles[ticker]:
                        if stop is None or start <= ts or start.time() >= dt.time(21):
                            continue
                        sign = 1 if side == "buy" else -1
                        stopped = sign * (close - stop) < 0
                        if stopped or (high > target if side == "buy" else low < target):
                            end = (start, "Stoploss" if stopped else "Target", close, sign * (close - price) * qty)
                            break
                    out.append((session, account, ticker, side, strategy, ts, qty, price, stop, target, *end))
    return pd.DataFrame(out, columns=replay.R.REPLAY_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_replay_equals_a_walk_through_the_minutes(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got, want = replay.session_replay(spark, folder).toPandas(), walk(folder)
    columns = list(want.columns)
    assert list(got.columns) == columns and (len(want) > 5 or scale != "sf0.1")
    for a, b in zip(rows(got, columns), rows(want, columns), strict=True):
        assert a == pytest.approx(b) if all(isinstance(x, float) for x in a) else [
            x if not isinstance(x, float) else pytest.approx(x, rel=1e-6) for x in b] == list(a)
