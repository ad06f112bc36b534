"""Sessionize edits to each export file so its report can be rebuilt once editing stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.storage.editions import OutputVersion
from filingdesk.storage.files import store
from filingdesk.storage.upserts import REMOVED, UpsertTable
from filingdesk.streaming.feeds import deduplicate_changes, with_delivery_counts
from filingdesk.streaming.job import StreamJob

GAP_MINUTES = 30


class EditSessionStream(StreamJob):
    """Sessionize a ``change_feed`` by file. A gap longer than ``GAP_MINUTES`` ends a session.

    Spark's session windows emit a session only after a watermark has ruled out late changes. This
    job writes sessions immediately, and a late change can extend a session or merge two.
    """

    output_mode = "update"

    def transform(self, feed: DataFrame) -> DataFrame:
        return with_delivery_counts(
            feed["change_id", "source_file", "changed_at", "deleted"]
        )

    def create_tables(self, stream: DataFrame, version: OutputVersion) -> None:
        self._sessions().create(version, _aggregate_by_time_bucket(stream).schema)

    def write_batch(self, batch: DataFrame, version: OutputVersion) -> None:
        new_spans = store(
            _aggregate_by_time_bucket(deduplicate_changes(batch).filter("is_new")),
            version.path("bursts"),
        )
        existing_sessions = self._sessions().find(new_spans)
        spans = existing_sessions.withColumn("is_new", F.lit(False)).unionByName(
            new_spans.withColumn("is_new", F.lit(True))
        )
        self._sessions().upsert(version, _merge_spans(spans))

    def result(self) -> DataFrame:
        return self._sessions().read()

    def _sessions(self) -> UpsertTable:
        key = ["source_file", "first_change_at"]
        return UpsertTable(self.editions, "sessions", key, found_by=["source_file"])


def _aggregate_by_time_bucket(changes: DataFrame) -> DataFrame:
    """Aggregate changes per file over tumbling windows the length of the session gap.

    Changes in the same window always belong to the same session. Pre-aggregating them bounds the
    rows per file by the log's time range, regardless of how many changes the file has.
    """
    return (
        changes.groupBy("source_file", F.window("changed_at", f"{GAP_MINUTES} minutes"))
        .agg(
            F.min("changed_at").alias("first_change_at"),
            F.max("changed_at").alias("last_change_at"),
            F.count("*").alias("n_changes"),
            F.count_if("deleted").alias("n_deletions"),
        )
        .drop("window")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Return sessions with a new span, plus tombstones for the stored sessions merged into them."""
    ordered_window = Window.partitionBy("source_file").orderBy(
        "first_change_at", "is_new"
    )
    previous_end = F.max("last_change_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.make_dt_interval(mins=F.lit(GAP_MINUTES))
    is_session_start = F.coalesce(
        F.col("first_change_at") > previous_end + gap, F.lit(True)
    )
    session_window = Window.partitionBy("source_file", "session_no")
    return (
        spans.withColumn("opens", is_session_start)
        .withColumn("session_no", F.count_if("opens").over(ordered_window))
        .select(
            "source_file",
            "first_change_at",
            F.max("last_change_at").over(session_window).alias("last_change_at"),
            *[
                F.sum(name).over(session_window).alias(name)
                for name in ("n_changes", "n_deletions")
            ],
            (~F.col("opens")).alias(REMOVED),
            F.when(F.col("opens"), F.max("is_new").over(session_window))
            .otherwise(~F.col("is_new"))
            .alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )
