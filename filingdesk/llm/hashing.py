"""Integer hashing over NumPy arrays, for use inside tasks."""

from __future__ import annotations

from hashlib import shake_256

import numpy as np

# The multipliers of the SplitMix64 finalizer.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def derive_keys(seed: str | int, count: int) -> np.ndarray:
    """Unsigned 64-bit keys that depend on the seed alone, whatever the version of NumPy."""
    return np.frombuffer(shake_256(str(seed).encode()).digest(8 * count), "<u8")
