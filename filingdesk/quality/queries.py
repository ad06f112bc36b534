"""Data quality checks, exposed as queries over the tables in a data directory.

Queries that write publish a new version under ``output``, which defaults to a scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingdesk.quality import (
    drift,
    keys,
    losses,
    names,
    repairs,
    repeats,
    statuses,
    values,
)
from filingdesk.sources.consolidation import consolidated_items
from filingdesk.sources.tables import (
    all_sources,
    read_items,
    read_table,
    read_workbook_files,
)
from filingdesk.spec import REPORT_DATE
from filingdesk.storage.editions import new_output_version
from filingdesk.storage.files import store


def parse_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning coerces to null or zero, per file and column."""
    return losses.parse_loss_profile(read_table(spark, data_dir))


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts parsed as zero or far too small because of separators or a currency symbol."""
    return losses.misread_amounts(read_table(spark, data_dir))


def recoverable_filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items marked unfiled only due to date format, with the corrected invoice category."""
    return losses.recoverable_filing_dates(read_table(spark, data_dir))


def rejected_status_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows rejected by the status filter and aggregate them by status."""
    rejected = statuses.rejected_rows(read_table(spark, data_dir))
    with new_output_version(spark, output) as version:
        return statuses.rejected_status_profile(
            store(rejected, version.path("rejected"))
        )


def status_filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the status filter drops invoices or reclassifies mixed ones."""
    return statuses.status_filter_effect(read_table(spark, data_dir))


def repair_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the export with unambiguous case, format and whitespace errors fixed."""
    repaired = repairs.repair_items(read_table(spark, data_dir))
    with new_output_version(spark, output) as version:
        return store(repaired, version.path("items"))


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category totals before and after the fixes applied by ``repair_items``."""
    return repairs.repair_impact(read_table(spark, data_dir))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each export file's drift in statuses, states and amounts relative to all files."""
    return drift.export_drift(read_items(spark, data_dir))


def date_order_violations(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find items whose dates are out of order or after the report date."""
    return values.date_order_violations(read_items(spark, data_dir), report_date)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are high outliers for their payer."""
    return values.amount_outliers(read_items(spark, data_dir))


def duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that duplicate an earlier item."""
    return repeats.duplicate_items(read_items(spark, data_dir))


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks that duplicate an earlier workbook."""
    return repeats.resent_workbooks(read_workbook_files(spark, data_dir))


def invoice_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose items have payer or date conflicts that the summary row does not show."""
    return keys.invoice_header_conflicts(read_items(spark, data_dir))


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels shared by more than one invoice."""
    return keys.label_collisions(read_items(spark, data_dir))


def broken_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match invoices with one unparseable key column to likely candidates with a complete key."""
    return keys.broken_key_candidates(read_items(spark, data_dir))


def split_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that span multiple files, which a single-file report could misclassify."""
    return keys.split_invoices(read_items(spark, data_dir))


def cross_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoice overlap and mismatches between the main export and every other source."""
    sources = all_sources(spark, data_dir)
    main_origin, *other_origins = [source.origin for source in sources]
    return keys.cross_source_reconciliation(
        consolidated_items(sources), main_origin, other_origins
    )


def entity_name_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the mapping from each payer name variant to its canonical name."""
    mapping = names.entity_name_clusters(read_items(spark, data_dir))
    with new_output_version(spark, output) as version:
        return store(mapping, version.path("spellings"))
