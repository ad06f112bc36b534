"""Individual report pipeline steps, for tracing a reported value back to its source cell.

Each query applies a single step to the whole export. Column-level steps return the item ID
alongside the step's input and result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions import display, parsing, states
from filingdesk.layout import CATEGORIES, DETAIL_ROW, MIXED, REPORT_COLUMNS, SUMMARY_ROW
from filingdesk.operators import audit, cleaning, export, groups, invoices, report
from filingdesk.sources.tables import (
    NUMERIC_EXPORT,
    TEXT_EXPORT,
    read_items,
    read_table,
)
from filingdesk.spec import DATE_ROLES, INVOICE_KEY, ITEM_ID
from filingdesk.storage.scratch import materialize


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows, validating their columns and renaming them by role."""
    return cleaning.bind_roles(read_table(spark, data_dir))


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have an accepted status."""
    return cleaning.filter_status(scan_items(spark, data_dir))


def null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-date sentinels in the filing date strings with null."""
    result = parsing.sentinel_to_null(F.col("filing_date"))
    return _select_inputs_and_results(
        scan_items(spark, data_dir), "filing_date", filing_text=result
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse filing date strings as timestamps."""
    result = parsing.parse_timestamp(F.col("filing_date"))
    return _select_inputs_and_results(
        scan_items(spark, data_dir), "filing_date", filed_at=result
    )


def serial_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the numeric export's serial filing dates to calendar dates."""
    raw_items = cleaning.bind_roles(read_table(spark, data_dir, NUMERIC_EXPORT))
    return _select_inputs_and_results(
        raw_items, "filing_date", filed_on=parsing.serial_to_date(F.col("filing_date"))
    )


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize filing dates from the text and numeric exports according to their data type."""
    dfs = []
    for origin in (TEXT_EXPORT, NUMERIC_EXPORT):
        raw_items = cleaning.bind_roles(read_table(spark, data_dir, origin))
        filing_date = parsing.normalize_date(
            F.col("filing_date"), raw_items.schema["filing_date"].dataType
        )
        dfs.append(
            _select_inputs_and_results(
                raw_items, origin=F.lit(origin), filed_on=filing_date
            )
        )
    return dfs[0].unionByName(dfs[1])


def parse_document_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse invoice and patient numbers, stripping dots. Invalid values become null."""
    roles = ("invoice_no", "patient_no")
    results = {
        f"parsed_{role}": parsing.parse_document_no(F.col(role)) for role in roles
    }
    return _select_inputs_and_results(scan_items(spark, data_dir), *roles, **results)


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amount strings as monetary values. Invalid values become 0."""
    result = parsing.parse_amount(F.col("amount"))
    return _select_inputs_and_results(
        scan_items(spark, data_dir), "amount", parsed_amount=result
    )


def parse_account_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse collection account numbers. Missing values become 0."""
    result = parsing.parse_account_no(F.col("account_no"))
    return _select_inputs_and_results(
        scan_items(spark, data_dir), "account_no", parsed_account_no=result
    )


def truncate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's three date columns, truncated to the day."""
    return _select_inputs_and_results(read_items(spark, data_dir), *DATE_ROLES)


def invoice_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the printed invoice label, which concatenates the series and invoice number."""
    return _select_inputs_and_results(
        read_items(spark, data_dir), "series", "invoice_no", "invoice_label"
    )


def has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether any items remain after cleaning, along with their count."""
    n_items = F.count("*")
    return read_items(spark, data_dir).agg(
        (n_items > 0).alias("has_rows"), n_items.alias("n_items")
    )


def has_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items that have a collection account."""
    return _select_inputs_and_results(
        read_items(spark, data_dir), "account_no", has_account=states.has_account()
    )


def has_filing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items that have a filing date."""
    items = read_items(spark, data_dir)
    return _select_inputs_and_results(
        items, "filing_date", has_filing_date=states.has_filing_date()
    )


def item_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's state code (1 to 4)."""
    items = read_items(spark, data_dir)
    return _select_inputs_and_results(
        items, "account_no", "filing_date", state=states.item_state()
    )


def all_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the items of invoices in which every item has an account and a filing date."""
    items = read_items(spark, data_dir)
    flagged_items = groups.all_in_group(items, states.item_state() == 1, "all_filed")
    return _select_inputs_and_results(flagged_items, *INVOICE_KEY, "all_filed")


def keep_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of invoices in which every item has an account and a filing date."""
    return groups.keep_flagged(all_in_group(spark, data_dir), "all_filed")


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the invoice key of every item."""
    return read_items(spark, data_dir).select(*INVOICE_KEY)


def union_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the invoice keys of the items in the four pure categories."""
    classified_items = invoices.classify_items(read_items(spark, data_dir))
    items = materialize(classified_items.select(*INVOICE_KEY, "category"))
    pure_categories = [name for name in CATEGORIES if name != MIXED]
    return groups.union_keys(
        [items.filter(F.col("category") == name) for name in pure_categories]
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys of pure invoices."""
    return (
        _invoices(spark, data_dir)
        .filter(F.col("category") != MIXED)
        .select(*INVOICE_KEY)
    )


def count_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per invoice, including duplicates."""
    return _invoices(spark, data_dir).select(*INVOICE_KEY, "n_items")


def count_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each invoice's items by state."""
    return _invoices(spark, data_dir).select(*INVOICE_KEY, *states.STATE_COUNTS)


def first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, payer and dates of each invoice's first item."""
    return _invoices(spark, data_dir).select(
        *INVOICE_KEY, *invoices.FIRST_VALUE_COLUMNS
    )


def sum_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the objected amount per invoice."""
    return _invoices(spark, data_dir).select(*INVOICE_KEY, "amount")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices in each of the five categories, including empty categories."""
    return audit.category_counts(_invoices(spark, data_dir))


def count_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoice keys."""
    return invoices.invoice_keys(read_items(spark, data_dir)).agg(
        F.count("*").alias("total")
    )


def nonempty_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each non-empty category's sheet or partition."""
    n_rows = F.sum(F.col("n_items") + 1).alias("n_rows")
    return _invoices(spark, data_dir).groupBy("category").agg(n_rows)


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag items as detail rows."""
    return report.tag_rows(read_items(spark, data_dir), DETAIL_ROW)


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows, with typed nulls in the detail-only columns."""
    return project_report(spark, data_dir).filter(F.col("row_type") == SUMMARY_ROW)


def stack_summary_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine summary and detail rows, keeping the item ID on each detail row."""
    return report.summary_detail(read_items(spark, data_dir))


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seventeen report columns from the summary and detail rows."""
    return stack_summary_detail(spark, data_dir).select(*REPORT_COLUMNS)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sort position of each summary and detail row across all categories."""
    rows = stack_summary_detail(spark, data_dir).select(
        *INVOICE_KEY, "row_type", *ITEM_ID
    )
    return report.order_report(rows)


def summary_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report DataFrame without writing or auditing it."""
    return report.filing_report(read_items(spark, data_dir))


def blank_zero_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account numbers as exported, with 0 shown as blank."""
    result = display.blank_zero_account(F.col("account_no"))
    return _select_inputs_and_results(
        read_items(spark, data_dir), "account_no", shown=result
    )


def coerce_export_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce objection and response timestamps to dates for export."""
    roles = ("objection_date", "response_date")
    results = {
        f"shown_{role}": display.coerce_export_date(F.col(role)) for role in roles
    }
    return _select_inputs_and_results(scan_items(spark, data_dir), *roles, **results)


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the three date columns as short date strings."""
    results = {f"shown_{role}": display.format_date(F.col(role)) for role in DATE_ROLES}
    return _select_inputs_and_results(read_items(spark, data_dir), **results)


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format amounts as currency strings."""
    result = display.format_currency(F.col("amount"))
    return _select_inputs_and_results(
        read_items(spark, data_dir), "amount", shown=result
    )


def format_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format invoice, patient and account numbers as plain digit strings."""
    roles = ("invoice_no", "patient_no", "account_no")
    results = {
        f"shown_{role}": display.format_identifier(F.col(role)) for role in roles
    }
    return _select_inputs_and_results(
        export.export_values(read_items(spark, data_dir)), **results
    )


def rename_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename item columns to their display headers."""
    return export.rename_for_export(read_items(spark, data_dir))


def export_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report as it appears in a workbook, with typed values and display headers."""
    return export.rename_for_export(
        export.export_values(summary_detail(spark, data_dir))
    )


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.invoice_summary(read_items(spark, data_dir))


def _select_inputs_and_results(
    rows: DataFrame, *inputs: str, **results: Column
) -> DataFrame:
    return rows.select(
        *ITEM_ID, *inputs, *[expr.alias(name) for name, expr in results.items()]
    )
