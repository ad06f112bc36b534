"""Detect new invoices with a Bloom filter stored as a table.

The filter is split into blocks of 512 bits, one per row, and a key sets one bit in each word of a
single block (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
It is built with an aggregation and probed with a join, so it never has to fit on one machine.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import any_null
from filingdesk.spec import INVOICE_KEY

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 12

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


def build_bloom_filter(items: DataFrame) -> DataFrame:
    """Build a Bloom filter of the invoice keys that have no nulls, at about 1.5 bytes per key."""
    hashed_df = _with_hash(items.filter(~any_null(INVOICE_KEY)))
    n_keys = hashed_df.agg(F.approx_count_distinct("hash")).first()[0]
    n_blocks = max(1, math.ceil(n_keys * BITS_PER_KEY / (64 * len(_WORD_COLUMNS))))
    return (
        hashed_df.groupBy(_block_index(n_blocks).alias("block"))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()])
        .withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
    )


def screen_invoices(items: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe a stored ``build_bloom_filter`` result with each invoice key that has no nulls.

    If ``maybe_known`` is false, the invoice is definitely new.
    """
    first_block = bloom_filter.select("n_blocks").first()
    invoices = (
        items.filter(~any_null(INVOICE_KEY))
        .groupBy(*INVOICE_KEY)
        .agg(F.count("*").alias("n_items"))
    )
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()
    ]
    maybe_known = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
    return (
        _with_hash(invoices)
        .withColumn("block", _block_index(first_block.n_blocks if first_block else 1))
        .join(bloom_filter, "block", "left")
        .select(*INVOICE_KEY, "n_items", maybe_known.alias("maybe_known"))
    )


def _with_hash(df: DataFrame) -> DataFrame:
    """Add ``hash`` to select each key's block and ``rehash`` to select its bits in that block."""
    hashed_df = df.withColumn("hash", F.xxhash64(*INVOICE_KEY))
    return hashed_df.withColumn("rehash", F.xxhash64("hash"))


def _block_index(n_blocks: int) -> Column:
    return F.pmod("hash", F.lit(n_blocks))


def _bit_masks() -> dict[str, Column]:
    one = F.lit(1).cast("bigint")
    return {
        word: F.call_function(
            "shiftleft",
            one,
            F.shiftright("rehash", 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
