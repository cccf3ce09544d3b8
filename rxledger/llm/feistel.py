"""A keyed permutation of 0..size-1 that needs no lookup table (Black and Rogaway, 2002)."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np

from rxledger.llm.words import mix64

_ROUNDS = 8


class FeistelPermutation:
    """A Feistel network over the next power of four, with cycle walking to keep outputs in range.

    The domain is less than four times ``size``, so a value needs under four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half_mask = np.uint64((1 << self._half_bits) - 1)
        self._keys = np.frombuffer(
            blake2b(key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, lambda values: self._network(values, self._keys))

    def inverse(self, permuted: np.ndarray) -> np.ndarray:
        """Map each permuted index back to its original index."""
        return self._walk(
            permuted, lambda values: self._network(values, self._keys[::-1])
        )

    def _walk(
        self, indices: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & self._half_mask)
        return right << self._half_bits | left
