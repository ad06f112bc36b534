"""Read the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingdesk.operators.cleaning import clean_items
from filingdesk.sources.consolidation import CsvSource, TableSource, WorkbookSource
from filingdesk.spec import DEFAULT_SPEC, LEGACY_SPEC, ReportSpec
from filingdesk.tasks import repartition_if_small

TEXT_EXPORT = "objections"
NUMERIC_EXPORT = "objections_numeric"
LEGACY_EXPORT = "objections_legacy"
CSV_LINES = "objection_csv_lines"
WORKBOOKS = "objection_workbooks"
CHANGES = "objection_changes"
HOLIDAYS = "public_holidays"


def read_table(
    spark: SparkSession, data_dir: str, name: str = TEXT_EXPORT
) -> DataFrame:
    """Read a raw table, defaulting to the main export."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_items(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Read and clean the items in the main export."""
    return clean_items(read_table(spark, data_dir), spec)


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored workbook files, repartitioning if needed for parallel decoding."""
    return repartition_if_small(read_table(spark, data_dir, WORKBOOKS))


def all_sources(spark: SparkSession, data_dir: str) -> list[TableSource]:
    """Return the five export sources, each with its table name as ``origin``."""
    return [
        TableSource(TEXT_EXPORT, read_table(spark, data_dir, TEXT_EXPORT)),
        TableSource(NUMERIC_EXPORT, read_table(spark, data_dir, NUMERIC_EXPORT)),
        TableSource(
            LEGACY_EXPORT, read_table(spark, data_dir, LEGACY_EXPORT), LEGACY_SPEC
        ),
        CsvSource(CSV_LINES, read_table(spark, data_dir, CSV_LINES)),
        WorkbookSource(WORKBOOKS, read_workbook_files(spark, data_dir)),
    ]
