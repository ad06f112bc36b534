"""Build the filing report: in each category, every invoice's summary row followed by its items.

The items are shuffled once, into range partitions (slices) of the report's sort order. Within a
slice, window functions classify the invoices, add their summary rows and number the rows. Two
values depend on other slices: the totals of an invoice that spans slices, and the slice's row
offset in each category. Both come from the report plan, an aggregate with a few rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import any_null
from filingdesk.functions.states import STATE_COUNTS, category_from_counts
from filingdesk.layout import MIXED, REPORT_COLUMNS
from filingdesk.operators.invoices import (
    FIRST_VALUE_COLUMNS,
    AGGREGATE_COLUMNS,
    invoice_summary,
    invoice_aggregates,
    with_state,
)
from filingdesk.operators.joins import join_hint, join_on_key, order_keys_strings_last
from filingdesk.operators.slices import SLICE, RangeSlices
from filingdesk.operators.windows import with_window_measures, row_number
from filingdesk.session import ROWS_PER_TASK
from filingdesk.spec import DEFAULT_SPEC, ITEM_VALUES, TOTAL_TYPE, ReportSpec
from filingdesk.storage.scratch import materialize

_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ReportPlan:
    """Precomputed partitioning and aggregates for a report, reusable by its audit.

    Attributes:
        slices: Range partitions of the report's sort order.
        parts: Materialized per-slice aggregates.
        invoices: Rows whose ``n_invoices`` sum to the invoice count of each ``category``. None if a
            report may fit within one slice, since ``parts`` omits such reports.
    """

    slices: RangeSlices
    parts: DataFrame
    invoices: DataFrame | None


def plan_report(
    items: DataFrame,
    spec: ReportSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
    n_items: int = 0,
) -> ReportPlan:
    """Compute slice boundaries and per-slice aggregates. Pass ``n_items`` to skip a count."""
    items = _with_report_values(items, spec, scope)
    # A task sorts its wide rows twice, and both copies should fit in memory.
    levels = (scope, spec.key, spec.order)
    slices = RangeSlices(items, *levels, rows_per_slice=ROWS_PER_TASK, n_rows=n_items)
    slice_stats = materialize(_aggregate_slices(items, slices, scope, spec.key))
    is_complete = len(slices) > 1 and not scope
    return ReportPlan(
        slices,
        slice_stats,
        slice_stats.select("category", "n_invoices") if is_complete else None,
    )


def filing_report(
    items: DataFrame,
    spec: ReportSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
    extra: Sequence[str] = (),
    plan: ReportPlan | None = None,
) -> DataFrame:
    """Build the report, with ``position`` numbering each category's rows from 1.

    Args:
        items: Cleaned items. They are scanned more than once.
        spec: Defines the invoice key and the sheet order.
        scope: Columns that partition ``items`` into separate reports, such as a year.
        extra: Additional columns to return. The sheet order columns identify a detail row's item.
            ``invoice_line`` is a row's index within its invoice, 0 for the summary, and
            ``invoice_lines`` is the invoice's row count.
        plan: A precomputed ``plan_report`` result for the same items and settings, if available.
    """
    plan = plan or plan_report(items, spec, scope)
    items = _with_report_values(items, spec, scope)
    hint = join_hint(plan.parts)

    invoice_slice_key = [*order_keys_strings_last(items, spec.key), *scope, SLICE]
    split_invoices = plan.parts.filter(F.col("_split").isNotNull()).select(
        "_split.*", *scope, SLICE, "_whole", "_items_before"
    )
    lines = _build_invoice_rows(
        plan.slices.spread(items), split_invoices.hint(hint), invoice_slice_key, spec
    )

    offset_key = [*scope, "category", SLICE]
    position = F.row_number().over(
        Window.partitionBy(*offset_key).orderBy(*spec.key, "invoice_line")
    )
    offsets = _slice_row_offsets(plan.parts, scope)
    return (
        join_on_key(
            lines.withColumn("position", position),
            offsets.hint(hint),
            offset_key,
            "left",
        )
        .withColumn(
            "position", F.col("position") + F.coalesce("_rows_before", F.lit(0))
        )
        .select(*scope, "category", "position", *REPORT_COLUMNS, *extra)
    )


def unmatched_nulls_report(
    items: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the report as if T5 were computed by an anti join that is not null-safe.

    A single-state invoice with a null in its key then appears in both its own category and T5. Use
    this for row-by-row comparison with reports that were built that way.
    """
    report = materialize(filing_report(items, spec, extra=["invoice_line"]))
    is_mixed = F.col("category") == MIXED
    unmatched = report.filter(is_mixed | any_null(spec.key)).withColumn(
        "category", F.lit(MIXED)
    )
    order = [*spec.key, "invoice_line"]
    renumbered = with_window_measures(
        unmatched.drop("position"), [], order, position=row_number()
    )
    return report.filter(~is_mixed).unionByName(renumbered).drop("invoice_line")


def summary_detail(items: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Union the summary and detail rows of any set of items, without splitting by category."""
    summaries = tag_rows(invoice_summary(items, spec), spec.layout.summary_row)
    details = tag_rows(items, spec.layout.detail_row)
    combined = summaries.unionByName(details, allowMissingColumns=True)
    return combined.select(*REPORT_COLUMNS, *spec.order)


def order_report(rows: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``position`` to ``summary_detail`` rows. Summaries have null item IDs and sort first."""
    return with_window_measures(
        materialize(rows), [], [*spec.key, *spec.order], position=row_number()
    )


def tag_rows(rows: DataFrame, row_type: str) -> DataFrame:
    """Mark rows as summaries or details."""
    return rows.withColumn("row_type", F.lit(row_type))


def is_summary() -> Column:
    """Return whether a report row is an invoice summary, regardless of its ``row_type``."""
    return F.isnotnull("n_items")


def is_detail() -> Column:
    """Return whether a report row represents a single item."""
    return F.isnull("n_items")


def _with_report_values(
    items: DataFrame, spec: ReportSpec, scope: Sequence[str]
) -> DataFrame:
    return with_state(items.select(*scope, *spec.order, *ITEM_VALUES))


def _aggregate_slices(
    items: DataFrame, slices: RangeSlices, scope: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Compute per-slice aggregates for the reports that span multiple slices.

    A slice has one row for each invoice that crosses its boundary (``_split`` is the key), and one
    row per category for its other invoices. Only its first and last invoice and report can cross a
    boundary, so it has at most twelve rows regardless of item count. Only the amounts of split
    invoices are needed, so the others are never parsed.
    """
    spans_slices = slices.splits([*scope, *key])
    split_key = F.when(spans_slices, F.struct(*key))
    slice_stats = (
        slices.number(items.filter(slices.splits(scope)))
        .withColumn("amount", F.when(spans_slices, F.col("amount")))
        .groupBy(SLICE, *scope, *key)
        .agg(
            *[aggregate.alias(name) for name, aggregate in invoice_aggregates().items()]
        )
        .groupBy(
            SLICE,
            *scope,
            split_key.alias("_split"),
            category_from_counts().alias("category"),
        )
        .agg(
            F.count("*").alias("n_invoices"),
            *[F.sum(name).alias(name) for name in AGGREGATE_COLUMNS],
        )
    )
    window = Window.partitionBy(*scope, "_split").orderBy(SLICE)
    item_offset = F.coalesce(
        F.sum("n_items").over(window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
    )
    is_split = F.col("_split").isNotNull()
    n_summaries = F.when(is_split & (item_offset > 0), 0).otherwise(F.col("n_invoices"))
    return slice_stats.select(
        SLICE,
        *scope,
        "_split",
        "category",
        n_summaries.alias("n_invoices"),
        item_offset.alias("_items_before"),
        (F.col("n_items") + n_summaries).alias("_rows"),
        *[
            F.sum(name).over(window.rowsBetween(*_FULL_FRAME)).alias(name)
            for name in AGGREGATE_COLUMNS
        ],
    ).withColumns(
        {
            "category": F.when(is_split, category_from_counts()).otherwise(
                F.col("category")
            ),
            "_whole": F.struct(*AGGREGATE_COLUMNS),
        }
    )


def _slice_row_offsets(slice_stats: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Count each category's rows in the preceding slices."""
    window = (
        Window.partitionBy(*scope, "category")
        .orderBy(SLICE)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        slice_stats.groupBy(*scope, "category", SLICE)
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *scope, "category", SLICE, F.sum("_rows").over(window).alias("_rows_before")
        )
    )


def _build_invoice_rows(
    items: DataFrame,
    split_invoices: DataFrame,
    partition_key: Sequence[str],
    spec: ReportSpec,
) -> DataFrame:
    """Add the invoice category to every item, and duplicate each first item as the summary row."""
    window = Window.partitionBy(*partition_key).orderBy(*spec.order)
    partials = [
        aggregate.over(window.rowsBetween(*_FULL_FRAME)).alias(name)
        for name, aggregate in invoice_aggregates().items()
    ]
    windowed = items.withColumns(
        {"_own": F.struct(*partials), "_item": F.row_number().over(window)}
    )
    count_columns = ["n_items", *STATE_COUNTS]
    item_no = F.col("_item") + F.coalesce("_items_before", F.lit(0))
    line_no = F.explode(F.sequence(F.when(item_no == 1, 0).otherwise(item_no), item_no))
    lines = (
        join_on_key(windowed, split_invoices, partition_key, "left")
        .withColumns(
            {
                name: F.coalesce(f"_whole.{name}", f"_own.{name}")
                for name in count_columns
            }
        )
        .withColumns(
            {"category": category_from_counts(), "invoice_lines": F.col("n_items") + 1}
        )
        .withColumn("invoice_line", line_no)
    )

    is_summary_row = F.col("invoice_line") == 0
    summary_columns = {*spec.key, *FIRST_VALUE_COLUMNS, "amount"}
    detail_columns = [
        name for name in (*spec.order, *ITEM_VALUES) if name not in summary_columns
    ]
    amount = F.when(
        is_summary_row, F.coalesce("_whole.amount", "_own.amount")
    ).otherwise(F.col("amount"))
    return lines.withColumns(
        {
            "row_type": F.when(is_summary_row, spec.layout.summary_row).otherwise(
                spec.layout.detail_row
            ),
            "amount": amount.cast(TOTAL_TYPE),
            **{name: F.when(is_summary_row, F.col(name)) for name in count_columns},
            **{name: F.when(~is_summary_row, F.col(name)) for name in detail_columns},
        }
    )
