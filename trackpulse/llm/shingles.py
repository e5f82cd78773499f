"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)
PORTION = 1 << 20       # characters handled at a time, or one text

_space = np.zeros(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit depending on all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def portions(texts: list[str], most: int = PORTION) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of limited length in all."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's set of shingles as sorted 64-bit hashes.

    Words are runs without white space, A-Z in lower case. A text of fewer than
    five words has its whole sequence as the only shingle, one without words has
    none.
    """
    for first, last in portions(texts):
        coded = [text.encode() for text in texts[first:last]]
        data = _lower[np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)]
        space = _space[data]
        starts = np.flatnonzero(~space & np.append(True, space[:-1]))
        ends = np.flatnonzero(space & np.append(False, ~space[:-1]))
        sizes = ends - starts
        letters = data[~space].astype(np.uint64)
        places = np.arange(1, len(letters) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        words = np.zeros(0, np.uint64)
        if len(starts):
            words = mixed(np.add.reduceat(mixed(letters + places.astype(np.uint64) * STEP), np.cumsum(sizes) - sizes))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(c) + 1 for c in coded)]))
        shingles = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            shingles += mixed(words[k:k + len(shingles)] + np.uint64(k + 1) * STEP)
        shingles = mixed(shingles)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= WORDS:
                yield np.unique(shingles[a:b - WORDS + 1])
            else:
                few = mixed(words[a:b] + np.arange(1, b - a + 1, dtype=np.uint64) * STEP)
                yield mixed(few.sum(keepdims=True, dtype=np.uint64)) if b > a else few
