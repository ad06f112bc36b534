"""Incrementally ingest new workbooks from a folder into a landing table on scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.sources.folders import list_files, load_files
from filingdesk.sources.workbooks import decoded_once
from filingdesk.spec import DEFAULT_SPEC, ReportSpec
from filingdesk.storage.editions import OutputVersion, Editions
from filingdesk.storage.scratch import materialize

_FILES_SCHEMA = (
    "source_file string, verdict string, missing string, n_rows bigint, n_accepted bigint,"
    " run_no int"
)


class WorkbookLanding:
    """A landing table of workbook rows, with a log of processed files.

    Each run writes its rows and file names to one output version, so both are committed atomically.
    If a run is interrupted, neither is visible and the next run picks up the same files.
    """

    def __init__(self, spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC):
        self._spark = spark
        self._editions = Editions(spark, root, spec.rules("landing"))
        self._spec = spec

    def run(self, folder: str, run_no: int | None = None) -> bool:
        """Ingest unprocessed files and return whether there were any.

        ``run_no`` is the scheduler's run number. It defaults to the last run number plus one.
        """
        staged = self.stage(folder, run_no)
        if staged is not None:
            self.finish(staged)
        return staged is not None

    def stage(self, folder: str, run_no: int | None = None) -> OutputVersion | None:
        """Decode and stage any new files without opening those already processed."""
        listing = list_files(self._spark, folder)
        new_files = materialize(
            listing.join(self.finished_files(), "source_file", "left_anti")
        )
        if new_files.isEmpty():
            return None
        if run_no is None:
            current_version = self._editions.current()
            run_no = current_version.note["run_no"] + 1 if current_version else 1
        staged = self._editions.begin(run_no=run_no)
        with decoded_once(load_files(new_files, folder), self._spec) as decoded:
            staged.append("rows", decoded.rows)
            staged.append("files", decoded.files.withColumn("run_no", F.lit(run_no)))
        return staged

    def finish(self, staged: OutputVersion) -> None:
        """Commit the staged version, marking its files as processed and publishing their rows."""
        self._editions.publish(staged)

    def rows(self) -> DataFrame:
        """Return the landing table."""
        export_columns_ddl = "".join(
            f", `{name}` string" for name in self._spec.columns.values()
        )
        return self._editions.appended(
            "rows", f"source_file string, source_row bigint{export_columns_ddl}"
        )

    def finished_files(self) -> DataFrame:
        """Return all processed files, including rejected ones, with ``verdict`` and ``run_no``."""
        return self._editions.appended("files", _FILES_SCHEMA)

    def receipt(self) -> DataFrame:
        """Return the actual row count in the landing table for each processed file."""
        row_counts = (
            self.rows().groupBy("source_file").agg(F.count("*").alias("n_landed"))
        )
        files = self.finished_files().select("source_file", "run_no", "verdict")
        return files.join(row_counts, "source_file", "left").fillna(0, ["n_landed"])
