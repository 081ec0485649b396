"""Maximal repeats of a set of byte strings, from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from barwise.llm.bytetext import RunningHash

_FIRST = 7  # bytes in the first sort key, at 9 bits each: a byte, or the end of the string


def _ranks(key: np.ndarray) -> np.ndarray:
    order = np.argsort(key)
    ordered = key[order]
    steps = np.zeros(len(key), np.int64)
    steps[1:] = ordered[1:] != ordered[:-1]
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(steps) + 1
    return ranks


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``data`` by the string that starts there and stops at ``ends[position]``; prefix doubling."""
    n = len(data)
    at = np.arange(n)
    key = np.zeros(n, np.int64)
    for i in range(_FIRST):
        inside = at + i < ends
        key = (key << 9) | np.where(inside, data[np.minimum(at + i, n - 1)].astype(np.int64) + 1, 0)
    ranks, length, longest = _ranks(key), _FIRST, int((ends - at).max(initial=0))
    while length < longest:
        then = np.where(at + length < ends, ranks[np.minimum(at + length, n - 1)], 0)
        ranks, length = _ranks((ranks << 32) | then), 2 * length
    return np.argsort(ranks, kind="stable")


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray, at_least: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``; 0 if under ``at_least``."""
    run = RunningHash(data)
    out = np.zeros(len(order), np.int64)
    a, b = order[:-1], order[1:]
    most = np.minimum(ends[a] - a, ends[b] - b)
    rows = np.flatnonzero(most >= at_least)
    rows = rows[run.of(a[rows], a[rows] + at_least) == run.of(b[rows], b[rows] + at_least)]
    a, b, low, high = a[rows], b[rows], np.full(len(rows), at_least), most[rows]
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = run.of(a, a + middle) == run.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    out[rows + 1] = low
    return out


def maximal_repeats(pieces: list[bytes], at_least: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(length, positions)`` of every maximal repeat of ``at_least`` bytes or more, in the joined ``pieces``.

    The common-prefix intervals of the suffix array are found in one scan with a stack. An interval holds all
    occurrences of one string that no common right extension has; it is reported unless the same byte stands before
    every occurrence, as then a longer repeat holds it. No repeat runs over the end of a piece.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    ends = np.repeat(np.cumsum(lengths), lengths)
    order = suffix_array(data, ends)
    shared = common_prefixes(data, ends, order, at_least)
    before = np.empty(len(data), np.int64)
    before[1:] = data[:-1]
    before[ends - np.repeat(lengths, lengths) == np.arange(len(data))] = -1  # a piece's start: extends nowhere
    left = before[order]
    touched = np.flatnonzero(shared)
    breaks = np.flatnonzero(np.diff(touched) > 1) + 1
    for run in np.split(touched, breaks) if len(touched) else []:
        first = int(run[0]) - 1
        lefts = left[first : int(run[-1]) + 1].tolist()
        stack: list[list[int]] = []  # [length, first row, the byte before all occurrences or -1]
        for row, length in enumerate([*shared[run].tolist(), 0], 1):
            start, byte = row - 1, lefts[row - 1]
            while stack and stack[-1][0] > length:
                depth, start, own = stack.pop()
                byte = own if own == byte else -1
                if byte == -1:
                    yield depth, order[first + start : first + row]
            if length and (not stack or stack[-1][0] < length):
                stack.append([length, start, byte])
            elif stack and stack[-1][2] != byte:
                stack[-1][2] = -1
