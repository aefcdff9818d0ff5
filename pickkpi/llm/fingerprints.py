"""Rolling fingerprints of byte strings in numpy: equal strings have equal ones wherever they stand."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_250_101)
#: A random 64-bit value for every byte, an odd base, and its inverse modulo 2**64.
VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = int(_RANDOM.integers(1 << 62, 1 << 63)) | 1
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0x9E3779B97F4A7C15)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base modulo 2**64, grown as needed and kept."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        held = _powers[base] = np.multiply.accumulate(steps)
    return held[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a change of any bit over all bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Prefixes:
    """Fingerprints of any stretches of one byte string, after one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def every(self, size: int) -> np.ndarray:
        """The fingerprint of every stretch of ``size`` bytes."""
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * self.back[:n])

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])
