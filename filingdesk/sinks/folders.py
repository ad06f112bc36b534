"""Write the report as typed Parquet, partitioned by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import map_literal_values, money_sum
from filingdesk.layout import DEFAULT_LAYOUT, Layout
from filingdesk.operators.export import export_values
from filingdesk.operators.report import is_detail, is_summary
from filingdesk.storage.files import PARQUET_COMPRESSION_OPTIONS, store


def write_by_category(
    report: DataFrame, path: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Write the report with account number 0 as null, and return the stored DataFrame."""
    return store(
        export_values(report),
        path,
        *scope_cols,
        "category",
        **PARQUET_COMPRESSION_OPTIONS,
    )


def restore_accounts(stored_report: DataFrame) -> DataFrame:
    """Convert stored rows back to report rows by filling null accounts on detail rows with 0."""
    account_no = F.when(is_detail(), F.coalesce("account_no", F.lit(0)))
    return stored_report.withColumn(
        "account_no", account_no.otherwise(F.col("account_no"))
    )


def category_manifest(
    stored_report: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Summarize each category partition. Its summary and detail amounts must reconcile."""
    sheet_name = map_literal_values("category", layout.sheet_names).alias("sheet_name")
    return stored_report.groupBy("category", sheet_name).agg(
        F.count_if(is_summary()).alias("n_summary_rows"),
        F.count_if(is_detail()).alias("n_detail_rows"),
        F.count_if(is_detail() & F.col("account_no").isNull()).alias(
            "n_blank_accounts"
        ),
        money_sum(where=is_summary()).alias("summary_amount"),
        money_sum(where=is_detail()).alias("detail_amount"),
    )


def report_totals(report: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return the invoice count, item count and total amount for each non-empty category."""
    return report.groupBy(*scope_cols, "category").agg(
        F.count_if(is_summary()).alias("n_invoices"),
        F.count_if(is_detail()).alias("n_items"),
        money_sum(where=is_detail()).alias("amount"),
    )
