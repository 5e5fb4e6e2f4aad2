"""Sets of hashed word shingles, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C1B  # odd; powers of it tell positions in a word apart
_INVERSE = pow(_BASE, -1, 1 << 64)
_rng = np.random.default_rng(20)
#: A random number for each byte value; A-Z share those of a-z.
_VALUES = _rng.integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_SEPARATORS = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = max(size, 2 * len(_powers[0]), 1 << 14)
        with np.errstate(over="ignore"):
            for at, factor in enumerate((_BASE, _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                _powers[at] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words of a text.

    Words are lower-cased (A-Z) and end at ASCII white space.  A text with
    fewer words is one shingle; without any, or null, it has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SEPARATORS[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(data) + 1)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
        hashed = mix((sums[ends] - sums[starts]) * inverse[starts])
        run = min(words, len(hashed))
        joined = np.zeros(len(hashed) - run + 1, np.uint64)
        for at in range(run):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashed[at : at + len(joined)]
        return np.unique(mix(joined + np.uint64(run)))
