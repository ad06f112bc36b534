"""Convert a raw export to typed items with one filter, one projection and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions import parsing
from filingdesk.functions.common import as_column
from filingdesk.spec import (
    DATE_ROLES,
    DEFAULT_SPEC,
    ITEM_VALUES,
    ReportSpec,
    require_columns,
)


def clean_items(raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Filter to rows with an accepted status and parse their values. Also supports streaming."""
    return parse_items(filter_status(bind_roles(raw, spec), spec), spec)


def bind_roles(raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Check that the required columns exist and rename them by role, leaving values unchanged."""
    require_columns(raw, [*spec.columns.values(), *spec.order, *spec.carry])
    role_cols = [as_column(column).alias(role) for role, column in spec.columns.items()]
    return raw.select(*spec.order, *role_cols, *map(as_column, spec.carry))


def is_accepted(
    status: Column | str = "status", spec: ReportSpec = DEFAULT_SPEC
) -> Column:
    """Return whether a status is accepted (exact match, no trimming or case folding).

    The result is never null.
    """
    text = as_column(status).cast("string")
    return text.isNotNull() & text.isin(*spec.statuses)


def filter_status(items: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop rows whose status is not accepted. The predicate is pushed down to the file scan."""
    return items.filter(is_accepted("status", spec))


def parse_items(items: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Parse each role column into its target type, based on its source data type."""
    dtypes = {field.name: field.dataType for field in items.schema}
    parsers = {
        "invoice_no": parsing.parse_document_no,
        "patient_no": parsing.parse_document_no,
        "account_no": parsing.parse_account_no,
        "amount": parsing.parse_amount,
    }
    parsed_cols = {
        role: parse(F.col(role), dtypes[role]) for role, parse in parsers.items()
    }
    for role in DATE_ROLES:
        parsed_cols[role] = parsing.normalize_date(
            F.col(role), dtypes[role], spec.blank_date
        )
    for role in ("series", "entity", "status"):
        parsed_cols[role] = F.col(role).cast("string")
    return (
        items.withColumns(parsed_cols)
        .withColumn(
            "invoice_label", parsing.invoice_label(F.col("series"), F.col("invoice_no"))
        )
        .select(*spec.order, *ITEM_VALUES, *map(as_column, spec.carry))
    )
