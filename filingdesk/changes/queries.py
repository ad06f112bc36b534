"""Queries over the main export and its change log.

Queries that write tables store them in ``output``, or in a scratch folder if none is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from filingdesk.changes import history, restatement
from filingdesk.changes.merge import MergedItems
from filingdesk.changes.refresh import StoredSummaries
from filingdesk.sources.tables import CHANGES, read_table
from filingdesk.storage.editions import new_output_version
from filingdesk.storage.files import store
from filingdesk.storage.scratch import scratch_folder

# Month-end dates for the six months after the export.
MONTH_ENDS = tuple(
    date(2025, month + 1, 1) - timedelta(days=1) for month in range(1, 7)
)


def merge_item_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the raw items after applying all inserts, updates and deletes."""
    export_df, changes = _read_export_and_changes(spark, data_dir)
    merged = MergedItems(spark, output or scratch_folder(spark))
    merged.start_from(export_df)
    merged.merge(changes)
    return merged.read()


def refresh_invoice_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored invoice summaries from the change log in monthly batches."""
    export_df, changes = _read_export_and_changes(spark, data_dir)
    summaries = StoredSummaries(spark, output or scratch_folder(spark))
    summaries.start_from(export_df)
    summaries.apply_by_month(changes)
    return summaries.read()


def item_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the full version history of every item."""
    history_df = history.item_history(*_read_export_and_changes(spark, data_dir))
    with new_output_version(spark, output) as version:
        return store(history_df, version.path("history"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize items and amounts by status transition."""
    return history.status_transitions(*_read_export_and_changes(spark, data_dir))


def filing_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates to the date, account or amount of items that were already filed."""
    return history.filing_reversals(*_read_export_and_changes(spark, data_dir))


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices added, removed or changed since the export."""
    return restatement.report_diff(*_read_export_and_changes(spark, data_dir))


def month_end_categories(
    spark: SparkSession, data_dir: str, month_ends: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return restated month-end category totals with the invoice count known at the time."""
    return restatement.month_end_categories(
        *_read_export_and_changes(spark, data_dir), month_ends
    )


def _read_export_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir), read_table(spark, data_dir, CHANGES)
