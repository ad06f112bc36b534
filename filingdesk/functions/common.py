"""Shared column expressions for keys and aggregations."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.spec import TOTAL_TYPE


def as_column(value: Column | str) -> Column:
    """Return a Column unchanged, or resolve a column name literally, even if it contains dots."""
    if isinstance(value, Column):
        return value
    return F.col("`" + value.replace("`", "``") + "`")


def hash_columns(*values: Column | str) -> Column:
    """Compute a 64-bit hash of the columns that is sensitive to the position of nulls."""
    columns = [as_column(value) for value in values]
    return F.xxhash64(*columns, *[column.isNull() for column in columns])


def any_null(names: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, [F.col(name).isNull() for name in names])


def null_like(value: Column) -> Column:
    """Return a null with the same data type as ``value``."""
    return F.when(F.lit(False), value)


def sum_columns(values: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, values))


def map_literal_values(
    value: Column | str, mapping: Mapping[str, str | float]
) -> Column:
    """Look up a string in a small literal map. Unknown keys return null."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, as_column(value))


def money_sum(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return _sum_or_zero(amount, where).cast(TOTAL_TYPE)


def count_sum(count: Column | str, where: Column | None = None) -> Column:
    """Aggregate counts into a sum, or 0 if there are none."""
    return _sum_or_zero(count, where).cast("bigint")


def percentile_from_counts(
    value: str, cumulative_count: str, total: str, percent: int
) -> Column:
    """Aggregate a frequency table into an exact nearest-rank percentile.

    Each row holds one distinct value, its ``cumulative_count`` and the ``total`` count.
    """
    return F.min(
        F.when(F.col(cumulative_count) * 100 >= F.col(total) * percent, F.col(value))
    )


def _sum_or_zero(value: Column | str, where: Column | None) -> Column:
    filtered = as_column(value) if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(filtered), F.lit(0))
