"""Item version history, built from the export snapshot and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.changes.log import (
    CHANGE_ORDER,
    to_initial_events,
    parse_changes,
    to_raw_events,
)
from filingdesk.functions.common import money_sum
from filingdesk.functions.states import has_filing_date
from filingdesk.operators.cleaning import bind_roles, parse_items
from filingdesk.operators.windows import next_value, with_window_measures, running_sum
from filingdesk.spec import DEFAULT_SPEC, ITEM_ID, ReportSpec
from filingdesk.storage.scratch import materialize


def item_history(
    snapshot: DataFrame, changes: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build an SCD Type 2 history with each item version's raw values and validity period.

    The snapshot row and every non-delete change start a version, which is valid until the item's
    next event. ``change_id`` and ``valid_from`` are null for the snapshot row.
    """
    deduplicated_changes = materialize(to_raw_events(changes, spec).distinct())
    events = with_window_measures(
        to_raw_events(to_initial_events(snapshot), spec).unionByName(
            deduplicated_changes
        ),
        ITEM_ID,
        CHANGE_ORDER,
        version_no=running_sum((~F.col("deleted")).cast("int")),
        valid_to=next_value(F.col("changed_at")),
    )
    return events.filter(~F.col("deleted")).select(
        *ITEM_ID,
        F.col("version_no").cast("int"),
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *spec.columns.values(),
    )


def status_transitions(
    snapshot: DataFrame, changes: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count transitions between raw statuses and sum their amounts.

    A transition is two consecutive versions whose statuses differ, even across a deletion.
    """
    return (
        _successive_versions(snapshot, changes, spec, ["status", "amount"])
        .filter(~F.col("status").eqNullSafe(F.col("later.status")))
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("later.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct(*ITEM_ID).alias("n_items"),
            money_sum(F.col("later.amount")).alias("amount"),
        )
    )


def filing_reversals(
    snapshot: DataFrame, changes: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find changes to already filed items that leave them out of sync with the payer's copy.

    Returns one row per change, of any status, that follows a version with a filing date.
    ``reversal`` is the first match among ``unfiled``, ``refiled`` (date changed), ``rebooked``
    (account changed or removed) and ``revalued``. Other updates and deletions are excluded.
    """
    tracked_cols = ["filing_date", "account_no", "amount"]
    has_changed = {name: F.col(name) != F.col(f"later.{name}") for name in tracked_cols}
    reversal = (
        F.when(F.isnull("later.filing_date"), "unfiled")
        .when(has_changed["filing_date"], "refiled")
        .when(has_changed["account_no"], "rebooked")
        .when(has_changed["amount"], "revalued")
    )
    return (
        _successive_versions(snapshot, changes, spec, tracked_cols)
        .filter(has_filing_date() & reversal.isNotNull())
        .select(
            "later.change_id",
            "later.changed_at",
            *ITEM_ID,
            reversal.alias("reversal"),
            *[F.col(name).alias(f"old_{name}") for name in tracked_cols],
            *[F.col(f"later.{name}").alias(f"new_{name}") for name in tracked_cols],
        )
    )


def _successive_versions(
    snapshot: DataFrame, changes: DataFrame, spec: ReportSpec, value_cols: list[str]
) -> DataFrame:
    """Return cleaned ``value_cols`` for each superseded version, with the next one in ``later``."""
    key_cols = list(ITEM_ID)
    columns = [*key_cols, *CHANGE_ORDER, *value_cols]
    updates = parse_changes(changes, spec).filter(~F.col("deleted")).select(*columns)
    originals = to_initial_events(parse_items(bind_roles(snapshot, spec), spec)).select(
        *columns
    )
    matched_originals = originals.join(
        updates.select(*key_cols).distinct(), key_cols, "left_semi"
    )
    versions = materialize(matched_originals.union(updates.distinct()))
    next_version = next_value(F.struct(*CHANGE_ORDER, *value_cols))
    return with_window_measures(
        versions, key_cols, CHANGE_ORDER, later=next_version
    ).filter(F.isnotnull("later"))
