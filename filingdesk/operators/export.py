"""Format report rows for export and display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions import display
from filingdesk.layout import DEFAULT_LAYOUT, REPORT_COLUMNS, Layout
from filingdesk.spec import DATE_ROLES


def export_values(report: DataFrame) -> DataFrame:
    """Return typed export values, with account 0 as null and any date columns coerced to dates."""
    date_columns = [name for name in DATE_ROLES if name in report.columns]
    return report.withColumns(
        {
            "account_no": display.blank_zero_account(F.col("account_no")),
            **{name: display.coerce_export_date(F.col(name)) for name in date_columns},
        }
    )


def export_texts(report: DataFrame) -> DataFrame:
    """Format the report columns as display strings, with nulls as empty strings."""
    formatted = export_values(report).withColumns(
        {
            "amount": display.format_currency(F.col("amount")),
            **{name: display.format_date(F.col(name)) for name in DATE_ROLES},
        }
    )
    return formatted.withColumns(
        {name: display.format_identifier(F.col(name)) for name in REPORT_COLUMNS}
    )


def rename_for_export(report: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rename columns to their display headers. Apply this last, as one header contains a dot."""
    return report.toDF(*[layout.headers.get(name, name) for name in report.columns])
