"""Structured Streaming versions of the candle, entry, exit and last-trade jobs."""
from barwise.streaming.last_trade import stream_last_trade

__all__ = []
