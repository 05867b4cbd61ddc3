"""Vectorised 64-bit hashes of all fixed-length strings in a byte array."""

from __future__ import annotations

from functools import cache

import numpy as np

GOLDEN = 0x9E3779B97F4A7C15
INVERSE = pow(GOLDEN, -1, 2**64)
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every other."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(GOLDEN)
    out ^= out >> np.uint64(29)
    return out


@cache
def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def string_hashes(text: np.ndarray, lengths: tuple[int, ...], chunk: int) -> list[np.ndarray]:
    """For each length, the hashes of the strings of that length at every start.

    The hash is a polynomial in an odd base over random byte values.  A running
    sum gives it for any length; multiplying by the inverse of the base makes it
    independent of the position.  ``text`` holds at most ``chunk`` bytes.
    """
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[text] * powers(GOLDEN, chunk)[:len(text)], out=sums[1:])
    out = []
    for length in lengths:
        hashes = sums[length:] - sums[:-length]
        hashes *= powers(INVERSE, chunk + 1)[:len(hashes)]
        out.append(hashes)
    return out


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reached = 1
    while 2 * reached <= width:
        values = np.minimum(values[:-reached], values[reached:])
        reached *= 2
    rest = width - reached
    return np.minimum(values[:-rest], values[rest:]) if rest else values
