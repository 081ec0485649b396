"""Whole texts of an Arrow batch as one byte array, and hashes of any stretch of it from running sums.

Work goes chunk by chunk of whole texts, so memory follows the chunk (or the longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A chunk takes about 100 times its size while it is hashed.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, starts) per chunk; ``starts`` has one more entry than rows. A null text has no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that split no group; the rows come ordered by ``key``."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            held.append(whole.slice(at, rows))
            if sum(b.num_rows for b in held) < rows:
                continue
            table = pa.Table.from_batches(held)
            keys = table.column(key).to_numpy()
            last = int(np.flatnonzero(keys == keys[-1])[0])
            if last:
                yield table.slice(0, last)
                held = table.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunningHash:
    """Hashes of stretches ``[start, end)`` of an integer sequence, each in constant time.

    The hash is a polynomial modulo 2**64 with an odd base, shifted back to the stretch's start with the base's
    inverse, so equal stretches hash alike wherever they lie.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray) -> None:
        n = len(values)
        self._grow(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mixed(np.arange(1, 257, dtype=np.uint64))[values] * self._powers[:n] if values.dtype == np.uint8
                  else values * self._powers[:n], out=self.sums[1:])

    @classmethod
    def _grow(cls, n: int) -> None:
        if len(cls._powers) < n:
            n = max(n, CHUNK_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self._inverses[start])
