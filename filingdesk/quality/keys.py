"""Data quality checks for inconsistent or ambiguous invoice keys, labels and summary rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import sum_columns, any_null, hash_columns, money_sum
from filingdesk.functions.parsing import invoice_label
from filingdesk.functions.states import category_from_mask, aggregate_state_mask
from filingdesk.layout import CATEGORIES, MIXED
from filingdesk.operators.invoices import invoice_summary, with_state
from filingdesk.operators.joins import join_lookup, join_on_key, order_keys_strings_last
from filingdesk.session import limit_task_size
from filingdesk.spec import DATE_ROLES, INVOICE_KEY, ITEM_ID
from filingdesk.storage.scratch import materialize


def invoice_header_conflicts(items: DataFrame) -> DataFrame:
    """Find invoices whose items conflict on a field that the summary takes from the first item.

    A first pass compares hashes to find each invoice's conflicting fields, and values are counted
    only for those fields. Finding the first item requires a sort, so the result is materialized
    eagerly with a bounded task size.
    """
    with limit_task_size(items.sparkSession, items.count()):
        return materialize(_header_conflicts(items))


def _header_conflicts(items: DataFrame) -> DataFrame:
    key_cols = order_keys_strings_last(items, INVOICE_KEY)
    fields = ["entity", *DATE_ROLES]
    conflicting_fields = [F.when(F.min(name) != F.max(name), name) for name in fields]
    conflicts = materialize(
        items.select(*key_cols, *[hash_columns(name).alias(name) for name in fields])
        .groupBy(*key_cols)
        .agg(F.array_compact(F.array(*conflicting_fields)).alias("fields"))
        .filter(F.size("fields") > 0)
    )
    string_values = [
        F.when(F.col("field") == name, F.col(name).cast("string")) for name in fields
    ]
    first_value_stats = F.min(
        F.struct("first", "n", F.isnull("value").alias("is_null"))
    )
    return (
        join_lookup(items, conflicts, key_cols)
        .withColumn("field", F.explode("fields"))
        .groupBy(*key_cols, "field", F.coalesce(*string_values).alias("value"))
        .agg(F.count("*").alias("n"), F.min(F.struct(*ITEM_ID)).alias("first"))
        .groupBy(*key_cols, "field")
        .agg(
            F.count("*").alias("n_values"),
            F.sum("n").alias("n_items"),
            first_value_stats.alias("shown"),
        )
        .select(
            *INVOICE_KEY,
            "field",
            "n_values",
            "n_items",
            (F.col("n_items") - F.col("shown.n")).alias("n_differing"),
            F.col("shown.is_null").alias("shown_null"),
        )
    )


def label_collisions(items: DataFrame) -> DataFrame:
    """Find labels shared by invoices with different patients or series/number splits."""
    # The label concatenates series and number, so the number's length (at most 20) identifies both.
    length_bit = F.call_function(
        "shiftleft", F.lit(1), F.length(F.col("invoice_no").cast("string"))
    )
    present_categories = [
        F.when(F.bool_or(F.col("category") == name), name) for name in CATEGORIES
    ]
    return (
        items.groupBy(*INVOICE_KEY)
        .agg(
            category_from_mask(aggregate_state_mask()).alias("category"),
            F.sum("amount").alias("amount"),
        )
        .groupBy(
            invoice_label(F.col("series"), F.col("invoice_no")).alias("invoice_label")
        )
        .agg(
            F.count("*").alias("n_invoices"),
            F.bit_count(F.bit_or(length_bit)).cast("bigint").alias("n_numbers"),
            F.count_distinct("patient_no").alias("n_patients"),
            F.concat_ws(",", *present_categories).alias("categories"),
            money_sum().alias("amount"),
        )
        .filter(F.col("invoice_label").isNotNull() & (F.col("n_invoices") > 1))
    )


def broken_key_candidates(items: DataFrame) -> DataFrame:
    """Find candidate matches for invoices with exactly one null key column.

    A candidate has a complete key and matches on the other two key columns and the objection date.
    Candidates are aggregated per join key first, to avoid join fan-out. The match columns are
    populated only when there is exactly one candidate.
    """
    invoices = materialize(
        invoice_summary(items, first=["objection_date"]).select(
            *INVOICE_KEY, "objection_date", "category"
        )
    )
    n_nulls = sum_columns(F.isnull(name).cast("int") for name in INVOICE_KEY)
    missing_column = F.coalesce(*[F.when(F.isnull(name), name) for name in INVOICE_KEY])
    join_keys = [*order_keys_strings_last(items, INVOICE_KEY), "objection_date"]
    incomplete_invoices = invoices.filter(n_nulls == 1)
    masked_invoices = invoices.filter(~any_null(join_keys)).select(
        F.struct(*INVOICE_KEY, "category").alias("match"),
        "objection_date",
        F.inline(F.array(*map(_masked_key, INVOICE_KEY))),
    )
    candidates = (
        join_lookup(
            masked_invoices,
            incomplete_invoices.select(*join_keys),
            join_keys,
            spread_by=["match"],
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_candidates"), F.min("match").alias("match"))
    )
    is_unique_match = F.col("n_candidates") == 1
    shared_category = F.when(
        F.col("category") == F.col("match.category"), F.col("category")
    )
    return join_on_key(incomplete_invoices, candidates, join_keys, "left").select(
        *INVOICE_KEY,
        missing_column.alias("missing_column"),
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        *[
            F.when(is_unique_match, F.col(f"match.{name}")).alias(f"match_{name}")
            for name in INVOICE_KEY
        ],
        F.when(is_unique_match, shared_category.otherwise(MIXED)).alias(
            "merged_category"
        ),
    )


def split_invoices(items: DataFrame) -> DataFrame:
    """Find invoices that span multiple files, with their per-file and overall categories."""
    per_file_totals = materialize(
        items.groupBy(*INVOICE_KEY, "source_file").agg(
            F.count("*").alias("n_items"),
            money_sum().alias("amount"),
            aggregate_state_mask().alias("states"),
        )
    )
    multi_file_invoices = materialize(
        per_file_totals.groupBy(*INVOICE_KEY)
        .agg(
            category_from_mask(F.bit_or("states")).alias("category"),
            F.count("*").alias("n_files"),
        )
        .filter(F.col("n_files") > 1)
    )
    return join_lookup(
        per_file_totals, multi_file_invoices, INVOICE_KEY, spread_by=["source_file"]
    ).select(
        *INVOICE_KEY,
        "source_file",
        "n_items",
        "amount",
        category_from_mask("states").alias("file_category"),
        "category",
        "n_files",
        (category_from_mask("states") != F.col("category")).alias("misleading"),
    )


def cross_source_reconciliation(
    items: DataFrame, main_origin: str, other_origins: Sequence[str]
) -> DataFrame:
    """Reconcile each origin's invoices against the main origin, grouped by category on both sides.

    ``items`` must be consolidated items. Rows with a null key column are excluded, and an invoice
    missing from one side has the category ``none`` there. A single aggregation by invoice covers
    all origins.
    """
    invoices = (
        with_state(items.filter(~any_null(INVOICE_KEY)))
        .groupBy(*INVOICE_KEY)
        .agg(
            _aggregate_origin(main_origin).alias("main"),
            F.array(*map(_aggregate_origin, other_origins)).alias("others"),
        )
    )
    sides = ("main", "other")
    state_masks = {side: F.col(f"{side}.states") for side in sides}
    return (
        invoices.select("main", F.explode("others").alias("other"))
        .filter(state_masks["main"].isNotNull() | state_masks["other"].isNotNull())
        .groupBy(
            F.col("other.origin").alias("origin"),
            *[
                F.coalesce(category_from_mask(state_masks[side]), F.lit("none")).alias(
                    f"{side}_category"
                )
                for side in sides
            ],
        )
        .agg(
            F.count("*").alias("n_invoices"),
            *[
                money_sum(F.col(f"{side}.amount")).alias(f"{side}_amount")
                for side in sides
            ],
        )
    )


def _masked_key(blank: str) -> Column:
    key_cols = [
        F.when(F.lit(name != blank), F.col(name)).alias(name) for name in INVOICE_KEY
    ]
    return F.struct(*key_cols)


def _aggregate_origin(origin: str) -> Column:
    matches_origin = F.col("origin") == origin
    return F.struct(
        F.lit(origin).alias("origin"),
        aggregate_state_mask(F.when(matches_origin, F.col("state"))).alias("states"),
        F.sum(F.when(matches_origin, F.col("amount"))).alias("amount"),
    )
