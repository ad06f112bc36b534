"""Streaming aggregations of incoming items. Spark manages state, and changed rows are upserted."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingdesk.functions.common import money_sum
from filingdesk.functions.states import has_filing_date
from filingdesk.operators.cleaning import clean_items
from filingdesk.operators.invoices import invoice_summary
from filingdesk.session import DEFAULT_CONFIG, overriding, limit_task_size
from filingdesk.spec import DEFAULT_SPEC, ReportSpec
from filingdesk.storage.editions import OutputVersion
from filingdesk.storage.upserts import UpsertTable
from filingdesk.streaming.job import StreamJob

WINDOW_WEEKS = 4

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


class RunningAggregate(StreamJob):
    """A streaming aggregation materialized as a table with one row per group."""

    output_mode = "update"

    @property
    @abstractmethod
    def key(self) -> Sequence[str]:
        """The grouping key columns."""

    def create_tables(self, stream: DataFrame, version: OutputVersion) -> None:
        self._table().create(version, stream.schema)

    def write_batch(self, batch: DataFrame, version: OutputVersion) -> None:
        self._table().upsert(version, batch)

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        return UpsertTable(self.editions, "groups", self.key)


class InvoiceSummaryStream(RunningAggregate):
    """Maintain each invoice's category and summary, matching a batch run over the rows seen so far.

    Spark fixes the number of state partitions on the first run, so set the expected
    ``rows_per_batch`` for large feeds. State holds one row per invoice and is stored on disk unless
    the session configures its own state store provider.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: ReportSpec = DEFAULT_SPEC,
        rows_per_batch: int = 0,
    ):
        super().__init__(spark, root, spec)
        self._rows_per_batch = rows_per_batch

    def start(self, feed: DataFrame, **trigger: Any) -> StreamingQuery:
        state_store_conf = {
            _STATE_STORE_PROVIDER_KEY: self.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, DEFAULT_CONFIG[_STATE_STORE_PROVIDER_KEY]
            )
        }
        with limit_task_size(self.spark, self._rows_per_batch), overriding(
            self.spark, state_store_conf
        ):
            return super().start(feed, **trigger)

    def catch_up(self, feed: DataFrame) -> DataFrame:
        # Input file splits use this session's config, not that of the query's cloned session.
        with limit_task_size(self.spark, self._rows_per_batch):
            return super().catch_up(feed)

    @property
    def key(self) -> Sequence[str]:
        return self.spec.key

    def transform(self, feed: DataFrame) -> DataFrame:
        return invoice_summary(clean_items(feed, self.spec), self.spec)


class EntityWindowStream(RunningAggregate):
    """Aggregate each payer's objections over four-week sliding windows that start every Monday."""

    key = ("window_start", "entity")

    def transform(self, feed: DataFrame) -> DataFrame:
        week_start = F.trunc("objection_date", "week")
        window_starts = F.array(
            *[F.date_sub(week_start, 7 * weeks) for weeks in range(WINDOW_WEEKS)]
        )
        return (
            clean_items(feed, self.spec)
            .filter(F.col("objection_date").isNotNull())
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("n_items"),
                F.count_if(~has_filing_date()).alias("n_unfiled"),
                money_sum().alias("amount"),
            )
        )
