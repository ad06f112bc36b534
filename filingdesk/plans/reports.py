"""Jobs that build and publish reports from cleaned items.

Each job materializes its input so it is parsed only once, and writes the category audit before
exporting. It publishes a new version of its output, which fully replaces the previous one.
A run with no accepted items publishes nothing and returns an empty DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators.audit import reconcile_categories, warn_if_unbalanced
from filingdesk.operators.export import export_texts
from filingdesk.operators.report import filing_report, plan_report
from filingdesk.sinks import csv_files, folders, workbooks
from filingdesk.sources import consolidation
from filingdesk.spec import DEFAULT_SPEC, ReportSpec
from filingdesk.storage.editions import POINTER_FILE, Editions
from filingdesk.storage.files import (
    PARQUET_COMPRESSION_OPTIONS,
    HadoopPath,
    empty_table,
    store,
)
from filingdesk.storage.scratch import materialize

log = logging.getLogger(__name__)

FORMATS = ("csv", "xlsx")


def publish_report(
    items: DataFrame,
    output: str,
    spec: ReportSpec = DEFAULT_SPEC,
    formats: Collection[str] = (),
    rows_per_sheet: int = workbooks.ROWS_PER_SHEET,
    refused: DataFrame | None = None,
) -> DataFrame:
    """Publish ``report``, partitioned by category, and its ``audit``. Return the stored report.

    ``formats`` adds ``csv`` or ``xlsx`` exports to the same version. Rejected input files or lines
    in ``refused`` are also recorded there, even if the version is never published.
    """
    if unknown_formats := sorted(set(formats) - set(FORMATS)):
        raise ValueError(f"unknown formats: {', '.join(unknown_formats)}")
    items, versioned_output = materialize(
        items, **PARQUET_COMPRESSION_OPTIONS
    ), Editions(items.sparkSession, output)
    if not (n_items := count_items(items)):
        if refused is not None:
            write_quarantine(refused, versioned_output.begin().folder)
        return filing_report(items, spec)
    extra = workbooks.INVOICE_LINE_COLUMNS if "xlsx" in formats else ()
    with versioned_output.writing() as version:
        write_quarantine(refused, version.folder)
        report = write_audited_report(items, version.folder, spec, extra, n_items)
        if "csv" in formats:
            csv_files.write_csv(report, version.path("csv"), spec.layout)
        if "xlsx" in formats:
            write_as_workbooks(report, version.folder, spec, rows_per_sheet, n_items)
    return report.drop(*extra)


def publish_consolidated_report(
    sources: Sequence[consolidation.TableSource],
    output: str,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Publish one report across multiple source systems, along with the consolidated items.

    Each source is read with its own configuration. ``spec`` defines the invoice key, the layout
    and the sort order of items within each origin.
    """
    consolidation.validate_sources(sources)
    spec = replace(spec, order=("origin", *spec.order))
    versioned_output = Editions(sources[0].table.sparkSession, output)
    version = versioned_output.begin()
    items = consolidation.consolidate_items(sources, version.folder)
    if not (n_items := count_items(items)):
        return filing_report(items, spec, extra=spec.order)
    report = write_audited_report(
        items, version.folder, spec, extra=spec.order, n_items=n_items
    )
    versioned_output.publish(version)
    return report


def publish_audit(
    items: DataFrame, output: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish and return only the ``audit`` table, which has five rows even for empty input."""
    with Editions(items.sparkSession, output).writing() as version:
        return write_audit(items, version.folder, spec)


def publish_category_folders(
    items: DataFrame, output: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish ``report`` partitioned by category and return a manifest of the partitions."""
    items = materialize(items, **PARQUET_COMPRESSION_OPTIONS)
    if not count_items(items):
        return folders.category_manifest(filing_report(items, spec))
    with Editions(items.sparkSession, output).writing() as version:
        report = write_audit_and_build_report(items, version.folder, spec)
        stored_report = folders.write_by_category(report, version.path("report"))
    return folders.category_manifest(stored_report, spec.layout)


def publish_csv(
    items: DataFrame, output: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish the report as CSV files under ``csv`` and return the formatted rows."""
    items = materialize(items, **PARQUET_COMPRESSION_OPTIONS)
    if not count_items(items):
        return export_texts(filing_report(items, spec))
    with Editions(items.sparkSession, output).writing() as version:
        report = write_audit_and_build_report(items, version.folder, spec)
        return csv_files.write_csv(report, version.path("csv"), spec.layout)


def publish_workbooks(
    items: DataFrame,
    output: str,
    spec: ReportSpec = DEFAULT_SPEC,
    rows_per_sheet: int = workbooks.ROWS_PER_SHEET,
    read_back: bool = False,
) -> DataFrame:
    """Publish the report as ``workbooks`` with a ``manifest`` of their sheets.

    Returns the manifest or, if ``read_back`` is set, a per-category summary of the written cells.
    """
    items = materialize(items, **PARQUET_COMPRESSION_OPTIONS)
    manifest = empty_table(items.sparkSession, workbooks.MANIFEST_SCHEMA)
    folder = output
    if n_items := count_items(items):
        with Editions(items.sparkSession, output).writing() as version:
            folder = version.folder
            report = write_audit_and_build_report(
                items, folder, spec, extra=workbooks.INVOICE_LINE_COLUMNS
            )
            manifest = write_as_workbooks(report, folder, spec, rows_per_sheet, n_items)
    return (
        workbooks.check_workbooks(manifest, folder, spec.layout)
        if read_back
        else manifest
    )


def read_current_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report from the version referenced by the output's pointer file."""
    pointer = HadoopPath(spark, f"{output}/{POINTER_FILE}")
    if not pointer.exists():
        raise FileNotFoundError(f"nothing is published in {output}")
    report = spark.read.parquet(f"{output}/{pointer.read_text().strip()}/report")
    return folders.restore_accounts(
        report.select("category", *report.drop("category").columns)
    )


def count_items(items: DataFrame) -> int:
    """Count the items to report, logging a warning if there are none."""
    if not (n_items := items.count()):
        log.warning("No item has an accepted status, so there is no report.")
    return n_items


def write_audit_and_build_report(
    items: DataFrame,
    folder: str,
    spec: ReportSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
    extra: Sequence[str] = (),
    n_items: int = 0,
) -> DataFrame:
    """Write ``audit`` to ``folder`` while concurrently building the report from materialized items.

    Both reuse the report plan's invoice classification. Pass ``n_items`` to avoid a recount.
    """
    report_plan = plan_report(items, spec, scope, n_items)
    write_audit_in_session = inheritable_thread_target(items.sparkSession)(write_audit)
    with ThreadPoolExecutor(1) as pool:
        audit_future = pool.submit(
            write_audit_in_session, items, folder, spec, scope, report_plan.invoices
        )
        report = filing_report(items, spec, scope, extra, report_plan)
        audit_future.result()
    return report


def write_audited_report(
    items: DataFrame,
    folder: str,
    spec: ReportSpec = DEFAULT_SPEC,
    extra: Sequence[str] = (),
    n_items: int = 0,
) -> DataFrame:
    """Write ``audit`` and then ``report`` to ``folder``, and return the stored report."""
    report = write_audit_and_build_report(
        items, folder, spec, extra=extra, n_items=n_items
    )
    return folders.restore_accounts(
        folders.write_by_category(report, f"{folder}/report")
    )


def write_audit(
    items: DataFrame,
    folder: str,
    spec: ReportSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Write ``audit`` with five rows per report in ``scope``. A mismatch only triggers a warning.

    If given, ``counts`` (``category``, ``n_invoices``) are reconciled without being recomputed.
    """
    audit = reconcile_categories(items, spec, counts, scope, counted=counts is not None)
    stored_audit = store(audit, f"{folder}/audit")
    rows_to_log = (
        stored_audit.filter(~F.col("balanced")).take(1)
        if scope
        else sorted(stored_audit.collect())
    )
    for row in rows_to_log:
        log.info("%s: %d of %d invoices", row.label, row.n_invoices, row.total)
    for row in rows_to_log[:1]:
        warn_if_unbalanced(row.total, row.classified)
    return stored_audit


def write_quarantine(refused: DataFrame | None, folder: str) -> None:
    """Write any rejected input to ``<folder>/refused`` and log the count per rejection reason."""
    if refused is not None:
        quarantine_path = f"{folder}/refused"
        for reason, count in sorted(
            store(refused, quarantine_path).groupBy("verdict").count().collect()
        ):
            log.warning("Left out as %s: %d. See %s.", reason, count, quarantine_path)


def write_as_workbooks(
    report: DataFrame, folder: str, spec: ReportSpec, rows_per_sheet: int, n_items: int
) -> DataFrame:
    """Write a report that includes ``INVOICE_LINE_COLUMNS`` as workbooks. Return the manifest."""
    assigned_rows = workbooks.assign_workbooks(report, rows_per_sheet=rows_per_sheet)
    return workbooks.write_workbooks(
        assigned_rows, folder, spec.layout, n_items // rows_per_sheet
    )
