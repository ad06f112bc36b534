"""Verify a published report's audit against its output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.layout import DEFAULT_LAYOUT, Layout
from filingdesk.operators.joins import join_on_key
from filingdesk.operators.report import is_summary
from filingdesk.plans.yearly import YEAR_COLUMN, read_yearly_audits, read_yearly_reports
from filingdesk.sinks.csv_files import read_csv
from filingdesk.sinks.workbooks import check_workbooks
from filingdesk.storage.editions import OutputVersion, Editions
from filingdesk.storage.files import empty_table

OUTPUT_FORMATS = ("folders", "csv", "workbooks", "yearly")

_VERIFICATION_SCHEMA = (
    f"{YEAR_COLUMN} int, category string, label string, n_invoices bigint, total bigint,"
    " classified bigint, balanced boolean, n_published bigint"
)


def verify_published(
    spark: SparkSession,
    output: str,
    output_format: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Join the stored audit with the summary row counts from the output files (``n_published``).

    ``output_format`` selects which files to read. ``report_year`` is null except for yearly
    reports. Returns an empty DataFrame if nothing is published.
    """
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(
            f"a report is published as one of {', '.join(OUTPUT_FORMATS)}, not {output_format}"
        )
    empty_df = empty_table(spark, _VERIFICATION_SCHEMA)
    version = Editions(spark, output).current()
    if version is None:
        return empty_df
    if output_format == "yearly":
        join_keys = [YEAR_COLUMN, "category"]
        audit = read_yearly_audits(spark, output)
        counts = (
            read_yearly_reports(spark, output)
            .filter(is_summary())
            .groupBy(*join_keys)
            .count()
        )
    else:
        join_keys = ["category"]
        audit = spark.read.parquet(version.path("audit"))
        counts = _count_summaries(spark, version, output_format, layout)
    joined_df = join_on_key(
        audit, counts.toDF(*join_keys, "n_published"), join_keys, "left"
    )
    return empty_df.unionByName(
        joined_df.fillna(0, ["n_published"]), allowMissingColumns=True
    )


def _count_summaries(
    spark: SparkSession, version: OutputVersion, output_format: str, layout: Layout
) -> DataFrame:
    if output_format == "workbooks":
        manifest = spark.read.parquet(version.path("manifest"))
        return check_workbooks(manifest, version.folder, layout)[
            "category", "n_summary_rows"
        ]
    if output_format == "csv":
        csv_rows = read_csv(spark, version.path("csv"), layout)
        summaries = csv_rows.filter(F.col("row_type") == layout.summary_row)
    else:
        summaries = spark.read.parquet(version.path("report")).filter(is_summary())
    return summaries.groupBy("category").count()
