"""A keyed pseudorandom permutation of ``[0, size)``, computed independently for each index.

A Feistel network permutes integers of an even bit width. Reapplying it to out-of-range results
until they fall in range permutes any smaller domain ("cycle-walking": Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). Use it for shuffling data, not for encryption.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from filingdesk.llm.hashing import derive_keys, mix64

_NUM_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A permutation of the integers in ``[0, size)``, determined by ``key``."""

    size: int
    key: str

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(
            indices, lambda values: self._network(values, backwards=False)
        )

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(
            positions, lambda values: self._network(values, backwards=True)
        )

    def _walk(
        self, indices: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk into range. Takes few steps, as the network's domain is under ``4 * size``."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to below {self.size} have a place")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, backwards: bool) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64((1 << half_bits) - 1)
        round_keys = derive_keys(self.key, _NUM_ROUNDS)
        left, right = values >> half_bits, values & mask
        for key in round_keys[::-1] if backwards else round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return (right << half_bits) | left
