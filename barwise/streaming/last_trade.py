"""Continuously maintained last trade per ticker from the prints feed.

A streaming aggregate keyed by ticker keeps the print with the largest feed
sequence number.  ``max_by`` combines within each micro-batch before the
shuffle, so the busiest symbol sends one partial row per task, and the state
is one row per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwise.operators.bars import last_trades


def stream_last_trade(print_stream: DataFrame) -> DataFrame:
    """Per ticker, the print with the largest ``seq`` so far; use complete or update output mode."""
    return last_trades(print_stream)
