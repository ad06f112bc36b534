"""Alerts for items that were assigned a collection account but not filed by the deadline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingdesk.changes.log import CHANGE_ORDER, parse_changes
from filingdesk.functions.states import has_account, has_filing_date
from filingdesk.operators.joins import salt_bucket_count, join_salted
from filingdesk.spec import ITEM_ID
from filingdesk.storage.editions import OutputVersion
from filingdesk.storage.upserts import UpsertTable
from filingdesk.streaming.job import StreamJob

DAYS_TO_FILE = 30

_ALERTS_SCHEMA = (
    "source_file string, source_row bigint, started_at timestamp_ntz, closed_at timestamp_ntz,"
    " outcome string"
)


class OverdueFilingStream(StreamJob):
    """Consume a ``change_feed`` and maintain one alert per item that is or was awaiting filing.

    The wait period starts at the item's first accepted change with an account and no filing date.
    Its ``outcome`` is ``filed`` or ``deleted`` if such a change follows within ``DAYS_TO_FILE``.
    Otherwise it is ``waiting`` until the maximum event time passes the deadline, then ``overdue``.
    Late data can shift the start, so alerts for a batch's items are recomputed from their events.
    Only events that can start or end a wait are stored, partitioned by item. The maximum event time
    is saved with each batch and used to resolve ``waiting`` versus ``overdue`` at read time.
    """

    def transform(self, feed: DataFrame) -> DataFrame:
        is_start_event = F.col("counts") & has_account() & ~has_filing_date()
        close_reason = F.when(F.col("deleted"), "deleted").when(
            has_filing_date(), "filed"
        )
        return parse_changes(feed, self.spec).select(
            *ITEM_ID,
            *CHANGE_ORDER,
            is_start_event.alias("starts"),
            close_reason.alias("closes_as"),
        )

    def create_tables(self, stream: DataFrame, version: OutputVersion) -> None:
        self._events().create(version, stream.schema)
        self._alerts().create(version, StructType.fromDDL(_ALERTS_SCHEMA))
        version.note["clock"] = None

    def write_batch(self, batch: DataFrame, version: OutputVersion) -> None:
        latest_event_time = F.greatest(
            F.max("changed_at"), _max_event_time(self.editions.current())
        )
        version.note["clock"] = batch.agg(latest_event_time.cast("string")).first()[0]
        relevant_events = batch.filter("starts OR closes_as IS NOT NULL").distinct()
        affected_items = (
            self._events().upsert(version, relevant_events).select(*ITEM_ID).distinct()
        )
        # A redelivered event may be read twice here, but duplicates do not affect the minimums.
        events = self._events().versions(version, near=affected_items)
        self._alerts().upsert(version, _compute_wait_periods(events, affected_items))

    def result(self) -> DataFrame:
        alerts = self._alerts().read()
        is_overdue = _deadline() < _max_event_time(self.editions.current())
        open_status = F.when(is_overdue, "overdue").otherwise("waiting")
        return alerts.withColumn("outcome", F.coalesce("outcome", open_status))

    def _events(self) -> UpsertTable:
        return UpsertTable(self.editions, "events", ["change_id"], found_by=ITEM_ID)

    def _alerts(self) -> UpsertTable:
        return UpsertTable(self.editions, "alerts", ITEM_ID)


def _compute_wait_periods(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return the start time, close time and outcome for each of ``items`` with a start event."""
    item_key = list(ITEM_ID)
    salt_options = {
        "spread_by": ["change_id"],
        "ways": salt_bucket_count(events, item_key),
    }
    start_events = join_salted(
        events.filter("starts"), items, item_key, "left_semi", **salt_options
    )
    start_times = start_events.groupBy(*item_key).agg(
        F.min("changed_at").alias("started_at")
    )
    in_filing_period = F.col("changed_at").between(F.col("started_at"), _deadline())
    close_event = F.when(
        in_filing_period & F.isnotnull("closes_as"),
        F.struct(*CHANGE_ORDER, "closes_as"),
    )
    return (
        join_salted(events, start_times, item_key, **salt_options)
        .groupBy(*reversed(item_key), "started_at")
        .agg(F.min(close_event).alias("closing"))
        .select(
            *item_key,
            "started_at",
            F.col("closing.changed_at").alias("closed_at"),
            F.col("closing.closes_as").alias("outcome"),
        )
    )


def _deadline() -> Column:
    return F.col("started_at") + F.make_dt_interval(F.lit(DAYS_TO_FILE))


def _max_event_time(version: OutputVersion) -> Column:
    """Return the maximum ``changed_at`` seen as of the given output version."""
    return F.lit(version.note["clock"]).cast("timestamp_ntz")
