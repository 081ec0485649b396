"""Column expressions shared by the operators."""

from barwise.functions.columns import (
    EPS,
    as_double,
    as_long,
    clean_side,
    clean_symbol,
    finite,
    gt_eps,
    lt_eps,
    parse_dmy,
    minute_start,
    sign_eps,
    utc_date,
    year_before,
)

__all__ = [
    "EPS",
    "as_double",
    "as_long",
    "clean_side",
    "clean_symbol",
    "finite",
    "gt_eps",
    "lt_eps",
    "parse_dmy",
    "minute_start",
    "sign_eps",
    "utc_date",
    "year_before",
]
