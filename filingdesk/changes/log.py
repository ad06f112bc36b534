"""Change log transformations shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.operators.cleaning import bind_roles, is_accepted, parse_items
from filingdesk.operators.joins import order_keys_strings_last
from filingdesk.spec import DEFAULT_SPEC, ITEM_ID, ReportSpec, require_columns

CHANGE_ORDER = ("changed_at", "change_id")


def to_raw_events(df: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Select the item ID, raw values, change ordering columns and ``deleted`` flag."""
    columns = [*ITEM_ID, *spec.columns.values(), *CHANGE_ORDER, "deleted"]
    require_columns(df, columns)
    return df.select(*columns)


def to_initial_events(export_df: DataFrame) -> DataFrame:
    """Convert exported rows to events whose null ordering columns sort before every change."""
    return export_df.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
    )


def parse_changes(changes: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Parse changes into typed columns. ``counts`` flags those that leave the item reportable."""
    log_spec = replace(spec, carry=(*CHANGE_ORDER, "logged_at", "deleted"))
    parsed = parse_items(bind_roles(changes, log_spec), log_spec)
    return parsed.withColumn("counts", ~F.col("deleted") & is_accepted("status", spec))


def get_latest_changes(changes: DataFrame, keys: Sequence[str] = ITEM_ID) -> DataFrame:
    """Return the latest change per key. Spark drops most older changes before the shuffle."""
    latest_first = Window.partitionBy(*order_keys_strings_last(changes, keys)).orderBy(
        *map(F.desc, CHANGE_ORDER)
    )
    ranked = changes.withColumn("_age", F.row_number().over(latest_first))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def get_newer_changes(
    changes: DataFrame, stored: DataFrame, **previous_cols: Column
) -> DataFrame:
    """Return each item's latest change, unless ``stored`` already has it or a later one.

    ``stored`` may hold several versions of an item. ``previous_cols`` defines extra output columns
    taken from the latest stored version, which are null for new items.
    """
    item_key = order_keys_strings_last(changes, ITEM_ID)
    value_cols = [
        name for name in changes.columns if name not in (*item_key, *CHANGE_ORDER)
    ]
    previous_exprs = [expr.alias(name) for name, expr in previous_cols.items()]
    incoming = changes.select(
        *item_key, F.struct(*CHANGE_ORDER, *value_cols).alias("arrived")
    )
    existing = stored.join(
        changes.select(*item_key).distinct(), item_key, "left_semi"
    ).select(*item_key, F.struct(*CHANGE_ORDER, *previous_exprs).alias("stored"))

    def get_sort_key(side: str) -> Column:
        return F.struct(*[f"{side}.{name}" for name in CHANGE_ORDER])

    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*item_key)
        .agg(F.max("arrived").alias("arrived"), F.max("stored").alias("stored"))
        .filter(F.isnull("stored") | (get_sort_key("arrived") > get_sort_key("stored")))
        .select(*item_key, "arrived.*", *[f"stored.{name}" for name in previous_cols])
        .select(*changes.columns, *previous_cols)
    )
