"""Suffix arrays in numpy."""

from __future__ import annotations

import numpy as np


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number in byte order; what
    lies past the end counts as zeros."""
    windows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)[:len(data)]
    return np.ascontiguousarray(windows).view(">u8").ravel().astype(np.uint64)


def changes(keys: np.ndarray) -> np.ndarray:
    """Where a new value starts in sorted ``keys``."""
    return np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` sorted by the ``depth`` bytes that start there, and
    each position's rank, equal where these bytes are equal.

    Larsson and Sadakane's refinement: positions that tie on the first bytes are
    sorted by the ranks of the positions that many bytes on, which doubles the
    number of bytes compared; positions without a tie are left alone.
    """
    words = packed(data)
    order = np.argsort(words)
    new = changes(words[order])
    rank = np.empty(len(data), np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    tied = ~new | ~np.append(new[1:], True)[:len(new)]
    reach = 8
    while reach < depth and tied.any():
        step = min(reach, depth - reach)
        at = np.flatnonzero(tied)
        who = order[at]
        after = np.where(who + step < len(data), rank[np.minimum(who + step, len(data) - 1)], 0)
        keys = rank[who] << 32 | after
        by_key = np.argsort(keys)
        who, new = who[by_key], changes(keys[by_key])
        order[at] = who
        rank[who] = at[np.flatnonzero(new)][np.cumsum(new) - 1] + 1
        tied[at] = ~new | ~np.append(new[1:], True)
        reach += step
    return order, rank


def occurrences(data: np.ndarray, order: np.ndarray, patterns: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of every pattern: the range of ``order`` whose suffixes
    start with it. ``order`` must be sorted at least as deep as patterns are long."""
    longest = -(-max(map(len, patterns)) // 8) * 8
    words = packed(np.append(data, np.zeros(longest, np.uint8)))

    def search(fill: bytes, past: bool) -> np.ndarray:
        bounds = np.frombuffer(b"".join(p.ljust(longest, fill) for p in patterns), ">u8").reshape(len(patterns), -1)
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            start = order[np.minimum(middle, len(order) - 1)]
            below, same = np.zeros(len(patterns), bool), np.ones(len(patterns), bool)
            for k in range(longest // 8):
                word = words[start + 8 * k]
                below |= same & (word < bounds[:, k])
                same &= word == bounds[:, k]
            below |= same & past
            low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
        return low

    return search(b"\0", False), search(b"\xff", True)
