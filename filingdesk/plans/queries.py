"""Queries that build the filing report and its components from the tables in a data directory.

Queries that write publish a new version under ``output``, which defaults to a scratch directory.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.layout import MIXED
from filingdesk.operators import audit, cleaning, groups, invoices, report
from filingdesk.operators.preview import preview
from filingdesk.plans import reports, verification, workbook_reports, yearly
from filingdesk.sinks.folders import report_totals
from filingdesk.sources import consolidation, csv_exports, tables, workbooks
from filingdesk.sources.tables import read_items, read_table, read_workbook_files
from filingdesk.spec import DATE_ROLES, LEGACY_SPEC, ReportSpec
from filingdesk.storage.editions import new_output_version
from filingdesk.storage.files import PARQUET_COMPRESSION_OPTIONS, store
from filingdesk.storage.scratch import materialize, scratch_folder

# Accepts three of the five statuses and groups by printed invoice, regardless of patient.
PRINTED_INVOICE_SPEC = ReportSpec(
    statuses=("C1", "C2", "C3"), key=("series", "invoice_no")
)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted items from the main export, with typed numbers, amounts and dates."""
    return read_items(spark, data_dir)


def clean_numeric_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted items from the export that stores numeric values and serial dates."""
    return cleaning.clean_items(read_table(spark, data_dir, tables.NUMERIC_EXPORT))


def clean_mapped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted items from the legacy export, using its column mapping."""
    return cleaning.clean_items(
        read_table(spark, data_dir, tables.LEGACY_EXPORT), LEGACY_SPEC
    )


def classify_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its state and invoice category."""
    return invoices.classify_items(read_items(spark, data_dir))


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with its category, aggregates and first item's values."""
    return invoices.invoice_summary(read_items(spark, data_dir))


def pure_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of invoices in which no item was filed before its response date."""
    filed_on_or_after_response = F.col("filing_date") >= F.col("response_date")
    return groups.pure_groups(read_items(spark, data_dir), filed_on_or_after_response)


def residual_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti join items against pure invoices (not null-safe) and flag those actually mixed."""
    items = read_items(spark, data_dir)
    pure_invoices = invoices.invoice_summary(items, first=()).filter(
        F.col("category") != MIXED
    )
    unmatched_items = groups.residual_items(items, pure_invoices, null_safe=False)
    return unmatched_items.withColumnRenamed("unclaimed", "mixed")


def preview_items(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = DATE_ROLES,
    n_rows: int = 5,
) -> DataFrame:
    """Preview the first ``n_rows`` items, showing the three date columns by default."""
    return preview(read_items(spark, data_dir), columns, n_rows)


def reconcile_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish invoice counts for the five categories, reconciled against the invoice total."""
    return reports.publish_audit(
        read_items(spark, data_dir), output or scratch_folder(spark)
    )


def reconcile_unmatched_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit showing the double counting caused by unmatched null join keys."""
    result = materialize(audit.reconcile_unmatched_nulls(read_items(spark, data_dir)))
    counts = result.first()
    audit.warn_if_unbalanced(counts.total, counts.classified)
    return result


def filing_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the audited report by category, with each invoice's summary followed by its items."""
    return reports.publish_report(
        read_items(spark, data_dir), output or scratch_folder(spark)
    )


def custom_rules_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    statuses: Sequence[str] = PRINTED_INVOICE_SPEC.statuses,
    key: Sequence[str] = PRINTED_INVOICE_SPEC.key,
) -> DataFrame:
    """Publish the report with a custom configuration of accepted statuses and invoice key."""
    spec = ReportSpec(statuses=tuple(statuses), key=tuple(key))
    items = read_items(spark, data_dir, spec)
    return reports.publish_report(items, output or scratch_folder(spark), spec)


def unmatched_nulls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report variant that also lists pure invoices with a null key column as mixed."""
    return report.unmatched_nulls_report(read_items(spark, data_dir))


def yearly_filing_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Collection[int] = (),
) -> DataFrame:
    """Publish one report per objection year and return totals by year and category."""
    output = output or scratch_folder(spark)
    yearly_reports = yearly.publish_yearly_reports(
        read_items(spark, data_dir), output, years or None
    )
    return report_totals(yearly_reports, [yearly.YEAR_COLUMN])


def write_by_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report partitioned by category and return counts for each partition."""
    items = read_items(spark, data_dir)
    return reports.publish_category_folders(items, output or scratch_folder(spark))


def export_report_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report as CSV files and return the formatted rows."""
    return reports.publish_csv(
        read_items(spark, data_dir), output or scratch_folder(spark)
    )


def write_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report as workbooks and return the sheet manifest."""
    return reports.publish_workbooks(
        read_items(spark, data_dir), output or scratch_folder(spark)
    )


def write_report_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report as workbooks, then read them back and summarize their contents."""
    items = read_items(spark, data_dir)
    return reports.publish_workbooks(
        items, output or scratch_folder(spark), read_back=True
    )


def audit_published_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report in all four formats and verify each audit against its output files."""
    items = materialize(read_items(spark, data_dir), **PARQUET_COMPRESSION_OPTIONS)
    output = output or scratch_folder(spark)
    jobs = {
        "folders": reports.publish_category_folders,
        "csv": reports.publish_csv,
        "workbooks": reports.publish_workbooks,
        "yearly": yearly.publish_yearly_reports,
    }
    results = []
    for output_format, publish in jobs.items():
        publish(items, f"{output}/{output_format}")
        result = verification.verify_published(
            spark, f"{output}/{output_format}", output_format
        )
        results.append(result.select(F.lit(output_format).alias("output"), "*"))
    return reduce(DataFrame.union, results)


def validate_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a validation result for each workbook, plus a separate table of rejected files."""
    validation_results = workbooks.decode_workbooks(
        read_workbook_files(spark, data_dir)
    ).files
    with new_output_version(spark, output) as version:
        stored_results = store(validation_results, version.path("files"))
        stored_results.filter(F.col("verdict") != "ok").write.parquet(
            version.path("refused")
        )
    return stored_results


def read_csv_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest or quarantine each CSV line and return its validation result and parsed fields."""
    lines = read_table(spark, data_dir, tables.CSV_LINES)
    with new_output_version(spark, output) as version:
        return csv_exports.land_csv_lines(lines, version.folder).drop("line")


def consolidate_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate the cleaned items from all five exports, tagging each with its origin."""
    sources = tables.all_sources(spark, data_dir)
    with new_output_version(spark, output) as version:
        return consolidation.consolidate_items(sources, version.folder)


def consolidated_filing_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one report that classifies each invoice using its items from all five exports."""
    sources = tables.all_sources(spark, data_dir)
    return reports.publish_consolidated_report(sources, output or scratch_folder(spark))


def report_per_workbook(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one report workbook per input workbook and return one row per sheet."""
    files = read_workbook_files(spark, data_dir)
    return workbook_reports.publish_report_per_workbook(
        files, output or scratch_folder(spark)
    )
