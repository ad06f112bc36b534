"""Deduplicate the change feed and track its daily volume and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingdesk.storage.editions import OutputVersion
from filingdesk.storage.upserts import UpsertTable
from filingdesk.streaming.feeds import (
    CHANGE_SCHEMA,
    deduplicate_changes,
    with_delivery_counts,
)
from filingdesk.streaming.job import StreamJob

LATE_AFTER_SECONDS = 24 * 3600

_COUNT_COLUMNS = ("n_changes", "n_redelivered", "n_deletions", "n_late")
_DAILY_METRICS_SCHEMA = (
    "change_date date, n_changes bigint, n_redelivered bigint, n_deletions bigint, n_late bigint,"
    " max_delay_seconds bigint"
)


class ChangeActivityStream(StreamJob):
    """Consumes a ``change_feed`` and stores deduplicated changes and one row of metrics per day."""

    output_mode = "update"

    def transform(self, feed: DataFrame) -> DataFrame:
        return with_delivery_counts(feed)

    def create_tables(self, stream_df: DataFrame, version: OutputVersion) -> None:
        self._days().create(version, StructType.fromDDL(_DAILY_METRICS_SCHEMA))

    def write_batch(self, batch_df: DataFrame, version: OutputVersion) -> None:
        changes_df = deduplicate_changes(batch_df).persist()
        try:
            version.append(
                "changes", changes_df.filter("is_new").drop("n_deliveries", "is_new")
            )
            self._days().replace(
                version,
                _aggregate_by_day(
                    self.result().unionByName(_compute_arrival_metrics(changes_df))
                ),
            )
        finally:
            changes_df.unpersist()

    def result(self) -> DataFrame:
        return self._days().read()

    def distinct_changes(self) -> DataFrame:
        """Return the deduplicated change feed."""
        return self.editions.appended("changes", CHANGE_SCHEMA)

    def _days(self) -> UpsertTable:
        return UpsertTable(self.editions, "days", ["change_date"])


def _compute_arrival_metrics(changes_df: DataFrame) -> DataFrame:
    """Compute each incoming change's contribution to the daily metrics."""
    is_new = F.col("is_new")
    delay = (F.col("logged_at") - F.col("changed_at")).cast("decimal(20,6)")
    return changes_df.select(
        F.col("changed_at").cast("date").alias("change_date"),
        is_new.cast("int").alias("n_changes"),
        (F.col("n_deliveries") - is_new.cast("int")).alias("n_redelivered"),
        (is_new & F.col("deleted")).cast("int").alias("n_deletions"),
        (is_new & (delay > LATE_AFTER_SECONDS)).cast("int").alias("n_late"),
        F.floor(delay).cast("bigint").alias("max_delay_seconds"),
    )


def _aggregate_by_day(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("change_date").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
