"""Null-safe joins to a lookup table with one row per key.

Use ``join_lookup`` when key skew is unknown. It measures the lookup table, and either broadcasts
it or falls back to ``join_salted``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from filingdesk.functions.common import sum_columns, as_column, count_sum, hash_columns
from filingdesk.session import shuffle_partitions
from filingdesk.spec import ITEM_ID

# Broadcast threshold for lookup tables, in uncompressed bytes.
MAX_BROADCAST_BYTES = 64 << 20

# Skewed keys are detected by sampling. This affects only partitioning, never the join result.
SAMPLE_RATE = 0.01
MIN_SAMPLED_ROWS = 10
MAX_SKEWED_KEYS = 1000
SALTS_PER_PARTITION = 4

_BYTES_PER_VALUE = 16
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ITEM_ID,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, and a salted shuffle join otherwise.

    Measuring ``lookup`` takes an extra scan, so it should be a stored or materialized table.
    """
    if size_in_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return join_on_key(rows, F.broadcast(lookup), key, how)
    return join_salted(rows, lookup, key, how, spread_by)


def join_hint(table: DataFrame) -> str:
    """Choose a hint by size for joining a stored table, or a subset of it, to unskewed rows."""
    return (
        "broadcast" if size_in_bytes(table) <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def join_on_key(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Join without salting. Use when ``rows`` has few rows per key or ``lookup`` is broadcast.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``also`` lists additional join
    conditions.
    """
    aliases = {name: f"_other_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(
        lookup.withColumnsRenamed(aliases), [*conditions, *also], how
    ).drop(*aliases.values())


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ITEM_ID,
    ways: Column | None = None,
) -> DataFrame:
    """Join like ``join_on_key``, salting skewed keys to distribute their rows across tasks.

    Rows of a skewed key are bucketed by a hash of ``spread_by``, and its row in ``lookup`` is
    replicated for each bucket. Pass ``ways`` to reuse a result of ``salt_bucket_count``.
    """
    ways = salt_bucket_count(rows, key) if ways is None else ways
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), ways))
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), ways - 1)))
    return join_on_key(
        salted, replicated, [*order_keys_strings_last(rows, key), "_salt"], how
    ).drop("_salt")


def salt_bucket_count(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return each key's salt bucket count: proportional to its frequency if skewed, otherwise 1.

    A key outside the ``MAX_SKEWED_KEYS`` most frequent has at most about 0.1% of the rows, and is
    left to adaptive query execution. The extra buckets total a few per shuffle partition.
    """
    key_hash = hash_columns(*key)
    counts = dict(
        rows.sample(SAMPLE_RATE, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .take(MAX_SKEWED_KEYS)
    )
    n_buckets = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    bucket_size = sum(counts.values()) / n_buckets
    buckets = {
        value: math.ceil(n / bucket_size)
        for value, n in counts.items()
        if n > bucket_size
    }
    if not buckets:
        return F.lit(1)
    skewed_hashes = F.lit(list(buckets)).cast("array<bigint>")
    buckets_by_hash = F.map_from_arrays(skewed_hashes, F.lit(list(buckets.values())))
    return F.when(key_hash.isin(list(buckets)), buckets_by_hash[key_hash]).otherwise(1)


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the table's uncompressed size. File size is a poor proxy with long strings."""
    lengths = [
        F.coalesce(F.octet_length(as_column(field.name).cast("string")), F.lit(0))
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    fixed_bytes = F.lit(_BYTES_PER_VALUE * len(table.columns)).cast("bigint")
    return table.agg(count_sum(sum_columns([fixed_bytes, *lengths]))).first()[0]


def order_keys_strings_last(rows: DataFrame, key: Sequence[str]) -> list[str]:
    """Put string keys last. Sorts are fastest when the first column decides most comparisons."""
    dtypes = dict(rows.dtypes)
    return sorted(key, key=lambda name: dtypes[name] == "string")
