"""Jobs that build report workbooks from exported workbooks.

``files`` is a DataFrame with ``source_file`` and ``content`` columns, as returned by ``read_files``.
Rejected workbooks are recorded in ``refused`` with a rejection reason and do not fail the job.
If no items are accepted, the version containing that table is not published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import map_literal_values
from filingdesk.operators.cleaning import clean_items
from filingdesk.operators.report import filing_report
from filingdesk.plans import reports
from filingdesk.sinks.folders import report_totals
from filingdesk.sinks.workbooks import (
    INVOICE_LINE_COLUMNS,
    ROWS_PER_SHEET,
    SHEET_CAPACITY,
    assign_workbooks,
    write_workbooks,
)
from filingdesk.sources.workbooks import decoded_once
from filingdesk.spec import DEFAULT_SPEC, ReportSpec
from filingdesk.storage.editions import OutputVersion, Editions
from filingdesk.storage.scratch import materialize


def publish_workbook_report(
    files: DataFrame,
    output: str,
    spec: ReportSpec = DEFAULT_SPEC,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Publish one audited report across all input workbooks and return its rows."""
    versioned_output = Editions(files.sparkSession, output)
    version = versioned_output.begin()
    items = _load_accepted_items(files, version, spec)
    if not (n_items := reports.count_items(items)):
        return filing_report(items, spec)
    report = reports.write_audited_report(
        items, version.folder, spec, extra=INVOICE_LINE_COLUMNS
    )
    reports.write_as_workbooks(report, version.folder, spec, rows_per_sheet, n_items)
    versioned_output.publish(version)
    return report.drop(*INVOICE_LINE_COLUMNS)


def publish_report_per_workbook(
    files: DataFrame, output: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish one report per input workbook at ``workbooks/<input path>/report.xlsx``.

    All reports are built from a single query plan, and ``audit`` has five rows per report.
    Returns one row per input workbook and sheet.
    """
    scope = ["input_file"]
    versioned_output = Editions(files.sparkSession, output)
    version = versioned_output.begin()
    items = _load_accepted_items(files, version, spec).withColumn(
        "input_file", F.col("source_file")
    )
    report = materialize(
        reports.write_audit_and_build_report(
            items, version.folder, spec, scope, INVOICE_LINE_COLUMNS
        )
    )
    if n_items := reports.count_items(items):
        assigned_rows = assign_workbooks(
            report, _escape_subfolder_path("input_file"), SHEET_CAPACITY
        )
        write_workbooks(
            assigned_rows, version.folder, spec.layout, n_items // ROWS_PER_SHEET
        )
        versioned_output.publish(version)
    return report_totals(report, scope).select(
        F.col("input_file").alias("source_file"),
        "category",
        map_literal_values("category", spec.layout.sheet_names).alias("sheet_name"),
        F.row_number()
        .over(Window.partitionBy(*scope).orderBy("category"))
        .alias("sheet_no"),
        "n_invoices",
        "n_items",
        "amount",
    )


def _load_accepted_items(
    files: DataFrame, version: OutputVersion, spec: ReportSpec
) -> DataFrame:
    with decoded_once(files, spec) as decoded:
        reports.write_quarantine(decoded.refused, version.folder)
        return materialize(clean_items(decoded.rows, spec))


def _escape_subfolder_path(path_column: str) -> Column:
    """Percent-encode paths to prevent directory traversal without introducing collisions."""
    percent_escaped = F.replace(F.col(path_column), F.lit("%"), F.lit("%25"))
    dots_escaped = F.regexp_replace(percent_escaped, r"(?<![^/])\.", "%2E")
    return F.regexp_replace(dots_escaped, r"(?<![^/])/", "%2F")
