"""Merge the change log into the raw item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.changes.log import to_initial_events, get_newer_changes, to_raw_events
from filingdesk.session import limit_task_size
from filingdesk.spec import DEFAULT_SPEC, ITEM_ID, ReportSpec
from filingdesk.storage.editions import Editions
from filingdesk.storage.upserts import UpsertTable


class MergedItems:
    """A stored table of raw items that accepts changes regardless of batching or order.

    Each item keeps the ordering columns of its latest change. Deleted items remain as tombstones,
    so a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC):
        self._editions = Editions(spark, root, spec.rules("merge"))
        self._table = UpsertTable(self._editions, "items", ITEM_ID)
        self._spec = spec

    def start_from(self, export_df: DataFrame) -> None:
        """Initialize the table from the export, unless it already exists."""
        if self._editions.current() is None:
            events = to_raw_events(to_initial_events(export_df), self._spec)
            with self._editions.writing() as version:
                self._table.replace(version, events)

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes. An interrupted merge has no effect and can be retried."""
        # Every change is newer than an exported row, so compare only with already merged changes.
        merged_changes = self._table.versions().filter(F.isnotnull("change_id"))
        newer_changes = get_newer_changes(
            to_raw_events(changes, self._spec), merged_changes
        )
        n_rows = changes.count()
        with limit_task_size(
            self._editions.spark, n_rows
        ), self._editions.writing() as version:
            self._table.upsert(version, newer_changes)

    def read(self) -> DataFrame:
        """Return non-deleted items of any status, each with its ``last_change_id``."""
        active_items = self._table.read().filter(~F.col("deleted"))
        return active_items.drop("changed_at", "deleted").withColumnRenamed(
            "change_id", "last_change_id"
        )
