"""Watch a folder and append the cleaned items from each new workbook."""

from __future__ import annotations

import math
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators.cleaning import clean_items
from filingdesk.sources.folders import load_files
from filingdesk.sources.workbooks import decode_workbooks, decoded_once
from filingdesk.spec import DEFAULT_SPEC, ReportSpec
from filingdesk.storage.editions import OutputVersion
from filingdesk.storage.files import empty_table, read_parquet
from filingdesk.storage.scratch import materialize
from filingdesk.streaming.job import StreamJob


class WorkbookIngestStream(StreamJob):
    """Ingest the ``workbook_feed`` of ``folder``, quarantining rejected files without failing.

    A backlog is published in chunks of about ``files_per_batch`` files to limit rework on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        files_per_batch: int | None = None,
        spec: ReportSpec = DEFAULT_SPEC,
    ):
        super().__init__(spark, root, spec)
        self._folder = folder
        self._files_per_batch = files_per_batch
        empty_result = decode_workbooks(
            empty_table(spark, "source_file string, content binary"), spec
        )
        self._item_schema = clean_items(empty_result.rows, spec).schema
        self._refused_schema = empty_result.refused.schema

    def create_tables(self, stream: DataFrame, version: OutputVersion) -> None:
        """Do nothing, since both tables are append-only and start empty."""

    def publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Publish unprocessed files. A replayed batch relists the folder and may find new files."""
        batch_versions = takewhile(
            lambda v: v.note["batch_id"] >= batch_id, self.editions.published()
        )
        processed_files = read_parquet(
            self.spark, [v.path("files") for v in batch_versions], batch.schema
        )
        # Materialize the batch first, because Spark commits its state only if it is fully consumed.
        new_files = materialize(batch).join(processed_files, "source_file", "left_anti")
        n_files = new_files.count()
        n_chunks = math.ceil(n_files / (self._files_per_batch or n_files or 1))
        for chunk in range(n_chunks):
            with self.editions.writing(batch_id=batch_id) as version:
                self.write_batch(
                    new_files.filter(F.pmod(F.hash("source_file"), n_chunks) == chunk),
                    version,
                )

    def write_batch(self, batch: DataFrame, version: OutputVersion) -> None:
        with decoded_once(load_files(batch, self._folder), self.spec) as decoded:
            version.append("items", clean_items(decoded.rows, self.spec))
            version.append("files", decoded.files)

    def result(self) -> DataFrame:
        return self.editions.appended("items", self._item_schema)

    def refused(self) -> DataFrame:
        """Return the quarantined files."""
        return self.editions.appended("files", self._refused_schema).filter(
            "verdict != 'ok'"
        )
