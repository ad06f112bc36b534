"""Exact window functions over groups of any size, up to the whole table.

A plain Spark window processes each group in a single task. Here a large group is range-partitioned
into slices. Each slice computes the window over its own rows and combines the result with one
carry-over value that summarizes the rest of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filingdesk.functions.common import hash_columns
from filingdesk.operators.joins import join_hint, join_on_key
from filingdesk.operators.slices import SLICE, RangeSlices
from filingdesk.storage.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed for per-slice evaluation.

    Attributes:
        local: The window function over a group's rows within one slice.
        partial: The partial aggregate of those rows, shared with the other slices.
        carried: The window function over the group's partials that yields the carry-over value.
        combine: Merges the local value with the carry-over value, which may be null.
    """

    local: Callable[[WindowSpec], Column]
    partial: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum up to and including each row."""
    return _build_aggregate_measure(F.sum, _null_safe_add, value, whole=False)


def running_max(value: Column) -> WindowMeasure:
    """Compute the cumulative maximum up to and including each row."""
    return _build_aggregate_measure(F.max, F.greatest, value, whole=False)


def group_sum(value: Column) -> WindowMeasure:
    """Compute the sum over each row's entire group."""
    return _build_aggregate_measure(F.sum, _null_safe_add, value, whole=True)


def group_min(value: Column) -> WindowMeasure:
    """Compute the minimum over each row's entire group."""
    return _build_aggregate_measure(F.min, F.least, value, whole=True)


def row_number() -> WindowMeasure:
    """Number the rows in each group, starting at 1."""
    return running_sum(F.lit(1))


def next_value(value: Column) -> WindowMeasure:
    """Get the next row's value, like ``lead``. ``value`` must ascend with the sort order."""
    return WindowMeasure(
        local=lambda window: F.lead(value).over(window),
        partial=F.min(value),
        carried=lambda partial, window: F.lead(partial).over(window),
        combine=F.coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group's rows in ascending ``order``.

    An empty ``group`` means the whole table. ``order`` must be unique within a group. ``rows`` is
    scanned more than once, so materialize it first if it is expensive to compute.
    """
    keyed = rows.withColumn("_group", hash_columns(*group) if group else F.lit(0))
    slices = RangeSlices(keyed, ["_group"], order)
    partition_key = ["_group", *group, SLICE]

    # A boundary splits at most one group, so this table has at most two rows per slice.
    cross_slice_window = Window.partitionBy("_group", *group).orderBy(SLICE)
    carried = materialize(
        slices.number(keyed.filter(slices.splits(["_group"])))
        .groupBy(*partition_key)
        .agg(*[measure.partial.alias(name) for name, measure in measures.items()])
        .select(
            *partition_key,
            *[
                measure.carried(F.col(name), cross_slice_window).alias(
                    f"_carried_{name}"
                )
                for name, measure in measures.items()
            ],
        )
    )
    local_window = Window.partitionBy(*partition_key).orderBy(*order)
    windowed = slices.spread(keyed).withColumns(
        {name: measure.local(local_window) for name, measure in measures.items()}
    )
    return join_on_key(
        windowed, carried.hint(join_hint(carried)), partition_key, "left"
    ).select(
        *rows.columns,
        *[
            measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ],
    )


def _build_aggregate_measure(
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    value: Column,
    whole: bool,
) -> WindowMeasure:
    last_row, last_slice = (_END, _END) if whole else (Window.currentRow, -1)
    return WindowMeasure(
        local=lambda window: aggregate(value).over(
            window.rowsBetween(_START, last_row)
        ),
        partial=aggregate(value),
        carried=lambda partial, window: aggregate(partial).over(
            window.rowsBetween(_START, last_slice)
        ),
        combine=(lambda local, carried: F.coalesce(carried, local)) if whole else merge,
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
