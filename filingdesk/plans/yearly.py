"""Filing reports partitioned by objection year, so each year can be rebuilt independently."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingdesk.operators.report import filing_report
from filingdesk.plans.reports import (
    write_audit_and_build_report,
    count_items,
    write_quarantine,
)
from filingdesk.sinks.folders import write_by_category
from filingdesk.spec import DEFAULT_SPEC, ReportSpec
from filingdesk.storage.editions import PART, WHOLE, OutputVersion, Editions
from filingdesk.storage.scratch import materialize

YEAR_COLUMN = "report_year"

_JOB_CONFIG = {"job": "yearly"}


def publish_yearly_reports(
    items: DataFrame,
    output: str,
    years: Collection[int | None] | None = None,
    spec: ReportSpec = DEFAULT_SPEC,
    refused: DataFrame | None = None,
) -> DataFrame:
    """Build, audit and publish reports for the given years (all by default) in one pass.

    A ``None`` entry in ``years`` selects items with no objection date. An invoice with objections
    in multiple years is classified separately for each year, using only that year's items. The new
    version replaces the category partitions and audit rows of the requested years only.

    Returns the stored rows for all years. If the input has no accepted items at all, nothing is
    published and the result is empty.
    """
    spark = items.sparkSession
    selected_years = None if years is None else list(years)
    selected_items = materialize(
        items.withColumn(YEAR_COLUMN, F.year("objection_date")).filter(
            _year_filter(selected_years)
        )
    )
    versioned_output = Editions(spark, output, _JOB_CONFIG)
    if selected_items.isEmpty() and not count_items(items):
        if refused is not None:
            write_quarantine(refused, versioned_output.begin().folder)
        return filing_report(selected_items, spec, [YEAR_COLUMN])
    with versioned_output.writing(years=selected_years) as version:
        write_quarantine(refused, version.folder)
        report = write_audit_and_build_report(
            selected_items, version.folder, spec, [YEAR_COLUMN]
        )
        write_by_category(report, version.path("report"), [YEAR_COLUMN])
        version.tables["report"] = WHOLE if years is None else PART
        version.note["schema"] = report.schema.jsonValue()
    return read_yearly_reports(spark, output)


def read_yearly_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read each year's report rows from the latest version that built that year."""

    def read_report(version: OutputVersion) -> DataFrame:
        schema = StructType.fromJson(version.note["schema"])
        return (
            spark.read.schema(schema)
            .parquet(version.path("report"))
            .select(*schema.names)
        )

    return _read_latest_per_year(spark, output, read_report)


def read_yearly_audits(spark: SparkSession, output: str) -> DataFrame:
    """Read each year's five audit rows from the latest version that built that year."""
    return _read_latest_per_year(
        spark, output, lambda version: spark.read.parquet(version.path("audit"))
    )


def _read_latest_per_year(
    spark: SparkSession, output: str, read_version: Callable[[OutputVersion], DataFrame]
) -> DataFrame:
    dfs, superseded_years = [], []
    for version in Editions(spark, output, _JOB_CONFIG).published():
        dfs.append(read_version(version).filter(~_year_filter(superseded_years)))
        if version.note["years"] is None:
            break
        superseded_years += version.note["years"]
    if not dfs:
        raise FileNotFoundError(f"no yearly report is published in {output}")
    return reduce(DataFrame.unionByName, dfs)


def _year_filter(years: list[int | None] | None) -> Column:
    if years is None:
        return F.lit(True)
    non_null_years = [year for year in years if year is not None]
    return F.when(F.col(YEAR_COLUMN).isNull(), None in years).otherwise(
        F.col(YEAR_COLUMN).isin(non_null_years)
    )
