"""Word and shingle hashes of many texts at once, on one byte array."""

from __future__ import annotations

import functools

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Powers of a base that are kept from call to call, 4 MB; others are made from them when a long text needs them.
KEPT_POWERS = 1 << 19 | 1


@functools.lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(KEPT_POWERS, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** n, modulo 2 ** 64."""
    kept = _powers(int(base))
    if n < KEPT_POWERS:
        return kept[:n + 1]
    steps = np.repeat(kept[-1:] * base, n // KEPT_POWERS + 1)
    steps[0] = 1
    return np.multiply.outer(np.cumprod(steps), kept).ravel()[:n + 1]


@functools.lru_cache(maxsize=2)
def byte_values(fold_case: bool = True) -> np.ndarray:
    """A random 64-bit value per byte; A-Z have those of a-z if ``fold_case``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: bytes outside ``between`` (a flag per byte value)."""
    inside = ~between[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets[1:], starts, side="right")


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of each span of bytes that depends on nothing but these bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(fold_case)[data] * powers(_STEP, len(data))[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_BACK, len(data))[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words; a shorter text is one run."""
    n = len(hashes)
    total, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for i, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64) * _ODD) | np.uint64(1)):
        same = text[i:] == text[:n - i]
        total[:n - i] += np.where(same, hashes[i:] * factor, np.uint64(0))
        whole[n - i:] = False
        whole[:n - i] &= same
    first = np.ones(n, bool)
    first[1:] = text[1:] != text[:-1]
    kept = whole | first
    return mix(total[kept]), text[kept]
