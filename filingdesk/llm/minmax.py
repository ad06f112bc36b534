"""Shingle sets and their min-max signatures, for use inside tasks.

Under a random permutation, two sets have the same least element with a probability equal to their
Jaccard similarity, and the same holds for the greatest. Keeping both gives two unbiased estimates
for one evaluation, whose mean even varies a little less than that of two independent ones (Ji et
al., "Min-Max Hash for Jaccard Similarity", 2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from filingdesk.llm.hashing import derive_keys, mix64

_SHINGLES_PER_CHUNK = 1024
# An odd multiplier, 2**64 divided by the golden ratio, that makes a hash depend on order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashSpec:
    """What counts as a near duplicate, and how surely it is found.

    Attributes:
        percent: The least Jaccard similarity of two shingle sets, in percent.
        shingle_words: The words in a shingle.
        band_size: The signature values that must all agree for two sets to share a bucket.
        miss_rate: The chance that a pair exactly at ``percent`` shares no bucket. It sets the
            number of bands, and falls steeply for pairs that are more alike.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 6
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must be from 1 to 100, and miss_rate between 0 and 1"
            )
        if min(self.shingle_words, self.band_size) < 1:
            raise ValueError("shingle_words and band_size must be positive")

    @property
    def n_bands(self) -> int:
        """An even number: half of the bands hold minima, and half hold maxima."""
        band_misses = 1 - (self.percent / 100) ** self.band_size
        return (
            2 * math.ceil(math.log(self.miss_rate, band_misses) / 2)
            if band_misses
            else 2
        )

    def links(self, shared, size, other_size):
        """Whether sets of these sizes are near duplicates. Takes numbers, arrays or columns."""
        return 100 * shared >= self.percent * (size + other_size - shared)


def hash_shingles(text: str, n_words: int) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of a text's runs of ``n_words`` words.

    Words lie between ASCII white space, and A to Z count as lower case. A text with fewer words is
    one shingle, and a text without words has none.
    """
    words = np.fromiter(
        map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    if not len(words):
        return words.view(np.int64)
    width = min(n_words, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        shingles = shingles * _HASH_MULTIPLIER + words[place : place + len(shingles)]
    shingles = np.sort(mix64(shingles).view(np.int64))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


class MinMaxHasher:
    """Signs shingle sets with half as many permutations as a signature has values."""

    def __init__(self, spec: MinHashSpec):
        keys = derive_keys(spec.seed, spec.n_bands * spec.band_size // 2)[:, None]
        self._masks = keys.astype(np.uint32)
        self._multipliers = (keys >> 32).astype(np.uint32) | 1
        self._salts = derive_keys(f"bands {spec.seed}", 2 * len(keys))
        self._n_bands = spec.n_bands

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of a non-empty set under each permutation, then the greatest."""
        values = shingles.astype(np.uint32)
        lows = []
        highs = []
        for first in range(0, len(values), _SHINGLES_PER_CHUNK):
            permuted = values[first : first + _SHINGLES_PER_CHUNK] ^ self._masks
            permuted *= self._multipliers
            lows.append(permuted.min(axis=1))
            highs.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(lows), np.maximum.reduce(highs)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key per band, and none for an empty set.

        The two values of a permutation lie in different bands, so those of a band are independent.
        """
        if not len(shingles):
            return shingles
        salted = mix64(self.signature(shingles).astype(np.uint64) + self._salts)
        return salted.reshape(self._n_bands, -1).sum(axis=1).view(np.int64)
