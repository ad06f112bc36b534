"""Compare the report before and after changes, without building each report in full."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.changes.log import CHANGE_ORDER, get_latest_changes, parse_changes
from filingdesk.functions.common import sum_columns, count_sum, money_sum
from filingdesk.functions.states import category_from_mask, aggregate_state_mask
from filingdesk.layout import CATEGORIES
from filingdesk.operators.cleaning import clean_items
from filingdesk.operators.invoices import with_state
from filingdesk.operators.sieves import bloom_filter_join
from filingdesk.session import limit_task_size
from filingdesk.spec import DEFAULT_SPEC, ITEM_ID, TOTAL_TYPE, ReportSpec
from filingdesk.storage.scratch import materialize

_COMPARED_COLUMNS = ("category", "n_items", "amount")


def report_diff(
    export_df: DataFrame, changes: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the invoices ``added``, ``removed``, ``reclassified`` or ``revalued`` by the changes.

    Each item version is flagged as old, new or both, so one aggregation computes both sides.
    """
    item_key = list(ITEM_ID)
    value_cols = [*spec.key, "state", "amount"]
    changed_keys = (
        changes.select(*item_key).distinct().withColumn("changed", F.lit(True))
    )
    before = with_state(clean_items(export_df, spec)).join(
        changed_keys, item_key, "left"
    )
    after = with_state(
        get_latest_changes(parse_changes(changes, spec)).filter("counts")
    )
    versions = before.select(
        *value_cols, F.lit(True).alias("old"), F.isnull("changed").alias("new")
    )
    versions = versions.union(after.select(*value_cols, F.lit(False), F.lit(True)))

    agg_exprs = {}
    for side in ("old", "new"):
        state, amount = (
            F.when(F.col(side), F.col(name)) for name in ("state", "amount")
        )
        agg_exprs[f"{side}_category"] = category_from_mask(aggregate_state_mask(state))
        agg_exprs[f"{side}_n_items"] = F.sum(F.when(F.col(side), 1))
        agg_exprs[f"{side}_amount"] = F.sum(amount).cast(TOTAL_TYPE)
    differs = {
        name: F.col(f"old_{name}") != F.col(f"new_{name}") for name in _COMPARED_COLUMNS
    }
    change_type = (
        F.when(F.isnull("old_category"), "added")
        .when(F.isnull("new_category"), "removed")
        .when(differs["category"], "reclassified")
        .when(differs["n_items"] | differs["amount"], "revalued")
    )
    return (
        versions.groupBy(*spec.key)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            *spec.key,
            change_type.alias("difference"),
            *[
                f"{side}_{name}"
                for name in _COMPARED_COLUMNS
                for side in ("old", "new")
            ],
        )
        .filter(F.col("difference").isNotNull())
    )


def month_end_categories(
    export_df: DataFrame,
    changes: DataFrame,
    month_ends: Sequence[date],
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute the five category totals as of each month end, by event time.

    ``n_invoices_known`` is the count known at the time, using only the changes also logged by then.
    Items are not duplicated per month: each version carries a validity range, and one aggregation
    per invoice covers all months. The aggregation state is wide, so the totals are materialized
    eagerly with a bounded task size.
    """
    cutoffs = sorted(set(month_ends))
    if not cutoffs:
        raise ValueError("give at least one month end")
    snapshots = []
    for month in range(len(cutoffs)):
        is_effective, is_known = (
            (F.col(f"{view}_from") <= month) & (F.col(f"{view}_until") > month)
            for view in ("made", "known")
        )
        snapshot = F.struct(
            F.lit(month).alias("month"),
            aggregate_state_mask(F.when(is_effective, F.col("state"))).alias("made"),
            aggregate_state_mask(F.when(is_known, F.col("state"))).alias("known"),
            F.count_if(is_effective).alias("n_items"),
            F.sum(F.when(is_effective, F.col("amount"))).alias("amount"),
        )
        snapshots.append(snapshot)
    n_changes = changes.count()
    totals_by_mask = (
        _versions_by_month(export_df, changes, n_changes, cutoffs, spec)
        .groupBy(*spec.key)
        .agg(F.array(*snapshots).alias("snapshots"))
        .select(F.inline("snapshots"))
        .groupBy("month", "made", "known")
        .agg(
            F.count("*").alias("n"),
            F.sum("n_items").alias("n_items"),
            money_sum().alias("amount"),
        )
    )
    month_spine = export_df.sparkSession.range(len(cutoffs), numPartitions=1).toDF(
        "month"
    )
    is_effective, is_known = (
        category_from_mask(view) == F.col("category") for view in ("made", "known")
    )
    totals = (
        totals_by_mask.unionByName(month_spine, allowMissingColumns=True)
        .withColumn("category", F.explode(F.lit(list(CATEGORIES))))
        .groupBy(F.lit(cutoffs)[F.col("month")].alias("month_end"), "category")
        .agg(
            count_sum("n", is_effective).alias("n_invoices"),
            count_sum("n_items", is_effective).alias("n_items"),
            money_sum("amount", is_effective).alias("amount"),
            count_sum("n", is_known).alias("n_invoices_known"),
        )
    )
    with limit_task_size(export_df.sparkSession, export_df.count() + n_changes):
        return materialize(totals)


def _versions_by_month(
    export_df: DataFrame,
    changes: DataFrame,
    n_changes: int,
    cutoffs: list[date],
    spec: ReportSpec,
) -> DataFrame:
    """Return reportable item versions with their ``made`` and ``known`` month index ranges."""
    item_key, views = list(ITEM_ID), ("made", "known")
    events = with_state(parse_changes(changes, spec)).withColumns(
        {
            "made_from": _count_month_ends_before(F.col("changed_at"), cutoffs),
            "known_from": _count_month_ends_before(
                F.greatest("changed_at", "logged_at"), cutoffs
            ),
        }
    )
    end_exprs = {f"{view}_until": F.min(f"{view}_from") for view in views}

    # Among an item's changes with the same start months, only the latest is ever visible.
    # Deduplicating them bounds the number of rows per item in this window.
    latest_first = Window.partitionBy(*item_key).orderBy(*map(F.desc, CHANGE_ORDER))
    newer_rows_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    updates = get_latest_changes(
        events, [*item_key, "made_from", "known_from"]
    ).withColumns(
        {name: expr.over(newer_rows_window) for name, expr in end_exprs.items()}
    )
    first_updates = events.groupBy(*item_key).agg(
        *[expr.alias(name) for name, expr in end_exprs.items()]
    )
    # Unchanged items bypass the join, so they stay co-located with the rest of their invoice.
    items = with_state(clean_items(export_df, spec))
    initial_versions = (
        bloom_filter_join(items, changes, item_key, n_changes)
        .join(first_updates, item_key, "left")
        .unionByName(
            bloom_filter_join(items, changes, item_key, n_changes, "left_anti"),
            allowMissingColumns=True,
        )
        .withColumns({f"{view}_from": F.lit(0) for view in views})
    )
    columns = [*spec.key, "state", "amount", "made_from", "known_from", *end_exprs]
    versions = initial_versions.select(*columns).union(
        updates.filter("counts").select(*columns)
    )
    return versions.fillna(len(cutoffs), list(end_exprs))


def _count_month_ends_before(timestamp: Column, cutoffs: list[date]) -> Column:
    return sum_columns(
        (timestamp.cast("date") > F.lit(cutoff)).cast("int") for cutoff in cutoffs
    )
