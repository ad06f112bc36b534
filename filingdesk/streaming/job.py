"""Base class for streaming jobs that publish each batch exactly once as an output version."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filingdesk.spec import DEFAULT_SPEC, ReportSpec
from filingdesk.storage.editions import OutputVersion, Editions


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    After a restart, Spark replays the last batch with the same batch ID. Each output version
    records its batch ID, so a batch that was already published is not applied twice.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC):
        self.spark = spark
        self.spec = spec
        self.editions = Editions(spark, root, spec.rules(type(self).__name__))

    def start(self, feed: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. The default ``trigger`` processes available data and stops."""
        stream = self.transform(feed)
        if self.editions.current() is None:
            with self.editions.writing(batch_id=-1) as version:
                self.create_tables(stream, version)
        return (
            stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.editions.root}/_progress")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.publish_batch)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available files and return the result."""
        self.start(feed).awaitTermination()
        return self.result()

    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return feed

    @abstractmethod
    def create_tables(self, stream: DataFrame, version: OutputVersion) -> None:
        """Initialize the output tables before the first batch."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, version: OutputVersion) -> None:
        """Apply one batch of the transformed stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last published batch."""

    def publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Publish a batch as a new output version, unless it was published before a restart."""
        if batch_id <= self.editions.current().note["batch_id"]:
            # Spark commits a batch's state only after the batch has been fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with self.editions.writing(batch_id=batch_id) as version:
            self.write_batch(batch, version)
