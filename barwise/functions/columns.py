"""Scalar column helpers: parsing, cleaning, time and float tolerance.

All helpers return Catalyst expressions, so they stay inside whole-stage codegen.
Time helpers work on epoch microseconds and never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two prices or indicator values closer than this count as equal in comparisons.
EPS = 1e-9

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL (Spark orders NaN above every number)."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), x)


def as_double(c: str | Column) -> Column:
    """Text or number to double; unparseable text, NaN and NULL give NULL."""
    return finite(_col(c).cast("string").try_cast("double"))


def as_long(c: str | Column) -> Column:
    """A whole number (``"100"``, ``"100.0"``, ``1e5``) to long; anything else gives NULL."""
    d = as_double(c)
    return F.coalesce(_col(c).cast("string").try_cast("long"), F.when(d == F.floor(d), d.cast("long")))


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_symbol(c: str | Column) -> Column:
    """Ticker as the screens use it: trimmed of white space and upper-cased."""
    return F.upper(trimmed(c))


def clean_side(c: str | Column) -> Column:
    """Order side as the watchlists use it: trimmed and lower-cased."""
    return F.lower(trimmed(c))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def minute_start(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC minute."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_MICROS_PER_MINUTE)))


def in_order(*keys: tuple[Column, int]) -> Column:
    """Whole numbers packed into one that sorts as they do, each given with its number of digits; NULL counts lowest.

    Unlike a struct, one number as the ordering of ``max_by`` or ``min_by`` keeps the aggregate a hash aggregate.
    """
    packed = F.lit(0).cast("decimal(38,0)")
    for value, digits in keys:
        number = F.coalesce(value.cast("decimal(20,0)") + 1, F.lit(0).cast("decimal(20,0)"))
        packed = (packed * F.lit(str(10**digits)).cast(f"decimal({digits + 1},0)")).cast("decimal(38,0)") + number
        packed = packed.cast("decimal(38,0)")
    return packed


def sign_eps(c: str | Column, eps: float = EPS) -> Column:
    """-1, 0 or 1, treating magnitudes below ``eps`` as zero; NULL stays NULL."""
    x = _col(c)
    return F.when(F.abs(x) < eps, 0).when(x > 0, 1).when(x < 0, -1)


def gt_eps(a: Column, b: Column, eps: float = EPS) -> Column:
    """``a > b`` where differences within ``eps`` count as equal."""
    return a - b > eps


def lt_eps(a: Column, b: Column, eps: float = EPS) -> Column:
    """``a < b`` where differences within ``eps`` count as equal."""
    return a - b < -eps


def parse_dmy(c: str | Column) -> Column:
    """``dd/mm/YYYY`` text to a date; anything else gives NULL."""
    return F.try_to_date(_col(c), "dd/MM/yyyy")


def year_before(as_of: dt.date) -> dt.date:
    """The same calendar day one year earlier; 29 February maps to 28 February."""
    if as_of.month == 2 and as_of.day == 29:
        return dt.date(as_of.year - 1, 2, 28)
    return as_of.replace(year=as_of.year - 1)


def to_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# Digits kept on averages whose sums meet in an engine-dependent order (sliding
# windows, partial aggregates): the order moves the last bits of a double; 1e-9 is
# far below any price tick, so such results are stated to this precision.
AVERAGE_DIGITS = 9


def stated(c: str | Column) -> Column:
    """A sliding-window average or deviation rounded to :data:`AVERAGE_DIGITS` digits."""
    return F.round(_col(c), AVERAGE_DIGITS)
