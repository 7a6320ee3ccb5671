"""Vectorized 64-bit hashing of word or character spans."""

import numpy as np

# An odd base, so that it has an inverse modulo 2**64, and the two multipliers of SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value. Distinct inputs give distinct outputs."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def combine_hashes(seed: int, *columns: np.ndarray) -> np.ndarray:
    """Combine the columns into one hash per row."""
    hashes = np.full(len(columns[0]), seed + 1, np.uint64)
    for column in columns:
        hashes = mix_bits(hashes) + column.astype(np.uint64)
    return hashes


class SpanHashes:
    """Prefix sums for computing the polynomial hash of any span of an array in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        self._inverses = np.cumprod(np.full(len(values) + 1, _BASE_INVERSE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each span. Equal spans have equal hashes regardless of position."""
        return (self._sums[stops] - self._sums[starts]) * self._inverses[starts]
