"""Pre-filter rows with a Bloom filter, so that a join avoids shuffling rows that cannot match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The false positive rate is about 1%. It rises once the filter is capped at MAX_WORDS.
KEYS_PER_WORD = 6
MAX_WORDS = 1 << 21

_BITS_PER_KEY = 4


def bloom_filter_join(
    rows: DataFrame,
    build_side: DataFrame,
    key: Sequence[str],
    n_keys: int,
    how: str = "left_semi",
) -> DataFrame:
    """Return rows matching ``build_side`` plus false positives, or the rest with ``left_anti``.

    The Bloom filter is a broadcast table of 64-bit words, bounded in size regardless of key count.
    ``rows`` is not shuffled. Matching is null-safe. ``n_keys`` may be an estimate.
    """
    n_words = min(1 << (n_keys // KEYS_PER_WORD).bit_length(), MAX_WORDS)
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    word_index = F.shiftrightunsigned("_hash", 32).bitwiseAND(n_words - 1)
    mask = _bloom_bit_mask("_hash")
    bloom_filter = (
        build_side.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    conditions = [
        word_index == F.col("_word"),
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0,
    ]
    return (
        rows.withColumn("_hash", key_hash)
        .join(F.broadcast(bloom_filter), conditions, how)
        .drop("_hash")
    )


def _bloom_bit_mask(hash_column: str) -> Column:
    offsets = [
        F.shiftright(hash_column, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
