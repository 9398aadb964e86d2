"""Hashes of many byte strings at once, as differences of prefix sums."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 2 ** 64)
BYTE_VALUES = np.random.default_rng(8).integers(0, 2 ** 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits spread over each 64-bit number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class SpanHashes:
    """Hashes of spans of ``data``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * np.cumprod(np.full(len(data), _BASE, np.uint64)), out=self._sums[1:])
        self._undo = np.cumprod(np.full(len(data) + 1, _UNDO, np.uint64))

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self._sums[stops] - self._sums[starts]) * self._undo[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of ``length`` bytes, by its start."""
        sums = self._sums[length:] - self._sums[:-length]
        return mixed(sums * self._undo[:len(sums)])
