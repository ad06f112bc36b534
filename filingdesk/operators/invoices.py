"""Aggregate cleaned items into invoices and classify them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.parsing import invoice_label
from filingdesk.functions.states import (
    STATE_COUNTS,
    STATES,
    category_from_mask,
    item_state,
    aggregate_state_mask,
)
from filingdesk.layout import MIXED
from filingdesk.operators.joins import join_lookup, order_keys_strings_last
from filingdesk.spec import DATE_ROLES, DEFAULT_SPEC, TOTAL_TYPE, ReportSpec
from filingdesk.storage.scratch import materialize

# Invoice columns taken from the first item, and those aggregated over all items.
FIRST_VALUE_COLUMNS = ("invoice_label", "entity", *DATE_ROLES)
AGGREGATE_COLUMNS = ("amount", "n_items", *STATE_COUNTS)


def with_state(items: DataFrame) -> DataFrame:
    """Add each item's ``state``, 1 to 4."""
    return items.withColumn("state", item_state())


def invoice_aggregates() -> dict[str, Column]:
    """Return the expressions for ``AGGREGATE_COLUMNS``. They require a ``state`` column."""
    state_counts = [F.count_if(F.col("state") == state) for state in STATES]
    return dict(zip(AGGREGATE_COLUMNS, [F.sum("amount"), F.count("*"), *state_counts]))


def invoice_summary(
    items: DataFrame,
    spec: ReportSpec = DEFAULT_SPEC,
    first: Sequence[str] = FIRST_VALUE_COLUMNS,
    **extra: Column,
) -> DataFrame:
    """Return one row per invoice with its category, first-item values and aggregates.

    The ``first`` columns come from the first item in sheet order, even where they are null.
    ``extra`` adds named aggregates. Partial aggregation runs before the single shuffle, so an
    invoice of any size shuffles one row per input partition. Also supports streaming DataFrames.
    """
    first_values = {
        name: F.col(f"_first.{name}") for name in first if name not in spec.key
    }
    struct_fields = list(first_values)
    if "invoice_label" in first_values and {"series", "invoice_no"} <= set(spec.key):
        # All items share the same label, so derive it from the key instead of shuffling it.
        first_values["invoice_label"] = invoice_label(
            F.col("series"), F.col("invoice_no")
        )
        struct_fields.remove("invoice_label")
    aggregates = {
        **invoice_aggregates(),
        **extra,
        "_states": aggregate_state_mask(F.col("state")),
    }
    if struct_fields:
        aggregates["_first"] = F.min(F.struct(*spec.order, *struct_fields))
    return (
        with_state(items)
        .groupBy(*order_keys_strings_last(items, spec.key))
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(
            *spec.key,
            category_from_mask("_states").alias("category"),
            *[value.alias(name) for name, value in first_values.items()],
            F.col("amount").cast(TOTAL_TYPE),
            "n_items",
            *STATE_COUNTS,
            *extra,
        )
    )


def invoice_keys(items: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the distinct invoice keys, including keys that contain nulls."""
    return items.select(*spec.key).distinct()


def classify_items(items: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Add each item's ``state`` and its invoice's ``category``.

    In a single-state invoice the category follows from the item's own state, so only the keys of
    mixed invoices are joined back.
    """
    invoices = invoice_summary(items, spec, first=())
    mixed = materialize(
        invoices.filter(F.col("category") == MIXED).select(*spec.key, "category")
    )
    state_category = F.concat(F.lit("T"), F.col("state").cast("string"))
    return join_lookup(
        with_state(items), mixed, spec.key, "left", spec.order
    ).withColumn("category", F.coalesce("category", state_category))
