"""Report configuration and the column names shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from filingdesk.layout import Layout

# Maps an item's ten roles (canonical column names) to columns in the billing system's export.
EXPORT_COLUMNS = {
    "objection_date": "gl_fecha",
    "series": "fc_serie",
    "invoice_no": "fc_docn",
    "patient_no": "gl_docn",
    "entity": "nom_terce",
    "amount": "vr_glosa",
    "status": "estatus1",
    "response_date": "fecha_gl",
    "account_no": "gr_docn",
    "filing_date": "fecha_rep",
}

# The export's sheet name, accepted statuses, and placeholder for an empty date.
EXPORT_SHEET = "Hoja1"
ACCEPTED_STATUSES = ("AI", "C1", "C2", "C3", "CO")
BLANK_DATE = "  -   -"

ITEM_ID = ("source_file", "source_row")
INVOICE_KEY = ("series", "invoice_no", "patient_no")
DATE_ROLES = ("objection_date", "response_date", "filing_date")
ITEM_VALUES = (
    *INVOICE_KEY,
    "invoice_label",
    "entity",
    *DATE_ROLES,
    "account_no",
    "status",
    "amount",
)

# Amounts use decimals so that sums do not depend on partitioning.
AMOUNT_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(38,6)"

# Default as-of date for calculating ages and waiting times.
REPORT_DATE = date(2024, 12, 31)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"missing required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Check the schema for required columns, so invalid input fails before any rows are read."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(missing)


@dataclass(frozen=True)
class ReportSpec:
    """Configuration for a report's input, status filter and invoice key.

    Attributes:
        columns: The input column for each of the ten roles.
        statuses: The accepted statuses, matched exactly.
        key: The cleaned columns that identify an invoice, compared with null-safe equality.
        order: Columns that identify an item and define the sheet order.
        carry: Additional input columns passed through the cleaning step.
        sheet: The sheet to read from each workbook.
        blank_date: Placeholder text for an empty date.
        layout: The report's display labels and column order.
    """

    columns: Mapping[str, str] = field(default_factory=EXPORT_COLUMNS.copy)
    statuses: tuple[str, ...] = ACCEPTED_STATUSES
    key: tuple[str, ...] = INVOICE_KEY
    order: tuple[str, ...] = ITEM_ID
    carry: tuple[str, ...] = ()
    sheet: str = EXPORT_SHEET
    blank_date: str = BLANK_DATE
    layout: Layout = field(default_factory=Layout)

    def __post_init__(self) -> None:
        if mismatched := sorted(set(self.columns) ^ set(EXPORT_COLUMNS)):
            raise ValueError(f"unbound or unknown roles: {', '.join(mismatched)}")
        if not self.key or len(set(self.key)) < len(self.key):
            raise ValueError(
                "the invoice key needs at least one column, and none twice"
            )
        if unknown := [name for name in self.key if name not in ITEM_VALUES]:
            raise ValueError(f"unknown key columns: {', '.join(unknown)}")
        if "amount" in self.key:
            raise ValueError(
                "amount is summed per invoice and cannot be part of its key"
            )
        if not self.order:
            raise ValueError("the sheet order needs at least one column")
        if not self.blank_date:
            raise ValueError("the blank date marker cannot be empty")

    def rules(self, job_name: str) -> dict[str, Any]:
        """Return the JSON-serializable settings that must match across runs of a stateful job."""
        return {
            "job": job_name,
            "columns": dict(self.columns),
            "statuses": sorted(self.statuses),
            "key": list(self.key),
            "order": list(self.order),
            "sheet": self.sheet,
            "blank_date": self.blank_date,
        }


DEFAULT_SPEC = ReportSpec()

# The legacy billing system's export has different column names and a free-text note column.
LEGACY_SPEC = ReportSpec(
    columns={
        "objection_date": "f_objecion",
        "series": "serie",
        "invoice_no": "nro_factura",
        "patient_no": "nro_paciente",
        "entity": "tercero",
        "amount": "valor",
        "status": "estado",
        "response_date": "f_respuesta",
        "account_no": "nro_cuenta",
        "filing_date": "f_radicado",
    },
    carry=("observacion",),
)
