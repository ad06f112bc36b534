"""Display labels and formats for the report."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

# The five categories. T1 to T4 are single-state categories, named after the state all items share.
CATEGORIES = ("T1", "T2", "T3", "T4", "T5")
FILED = "T1"
MIXED = "T5"

# Audit label for each category. CC is the collection account and FR the filing date.
CATEGORY_LABELS = {
    "T1": "T1 (Radicadas)",
    "T2": "T2 (Con CC y Sin FR)",
    "T3": "T3 (Sin CC y Sin FR)",
    "T4": "T4 (Sin CC y Con FR)",
    "T5": "T5 (Mixtas)",
}

# Sheet name for each category in the report workbook.
SHEET_NAMES = {
    "T1": "Radicadas",
    "T2": "Con CC y Sin FR",
    "T3": "Sin CC y Sin FR",
    "T4": "Sin CC y Con FR",
    "T5": "Inconsistencias",
}

# Row type labels for invoice summary rows and item detail rows.
SUMMARY_ROW = "Resumen Factura"
DETAIL_ROW = "Detalle Ítem"

# The report's columns in order, with their display headers.
HEADERS = {
    "series": "Serie",
    "invoice_no": "N° Factura",
    "invoice_label": "Factura",
    "patient_no": "No. Paciente (Gl_docn)",
    "entity": "Entidad",
    "objection_date": "Fecha Objeción",
    "response_date": "Fecha Contestación",
    "filing_date": "Fecha Radicado",
    "account_no": "Cuenta de Cobro",
    "status": "Estatus",
    "amount": "Valor Glosa",
    "row_type": "Tipo de Fila",
    "n_items": "Total Items Factura",
    "n_t1": "Con CC y Con FR",
    "n_t2": "Con CC y Sin FR",
    "n_t3": "Sin CC y Sin FR",
    "n_t4": "Sin CC y Con FR",
}
REPORT_COLUMNS = tuple(HEADERS)

# Number formats for spreadsheet cells.
DATE_FORMAT = "dd/mm/yy"
CURRENCY_FORMAT = "$ #,##0"
IDENTIFIER_FORMAT = "0"

# Matches valid worksheet names.
_SHEET_NAME = re.compile(r"(?!')[^\x00-\x1f\[\]:*?/\\]{1,31}(?<!')")


@dataclass(frozen=True)
class Layout:
    """Overrides for report labels and column order. Omitted values use the module defaults.

    Attributes:
        columns: Columns to export first. The rest follow in the default order.
        headers: Display headers by column.
        sheet_names: Sheet names by category.
        category_labels: Audit labels by category.
        summary_row: Row type label for invoice summary rows.
        detail_row: Row type label for item detail rows.
    """

    columns: tuple[str, ...] = ()
    headers: Mapping[str, str] = field(default_factory=dict)
    sheet_names: Mapping[str, str] = field(default_factory=dict)
    category_labels: Mapping[str, str] = field(default_factory=dict)
    summary_row: str = SUMMARY_ROW
    detail_row: str = DETAIL_ROW

    def __post_init__(self) -> None:
        if unknown := sorted({*self.columns, *self.headers} - {*REPORT_COLUMNS}):
            raise ValueError(f"the report has no column {', '.join(unknown)}")
        if unknown := sorted(
            {*self.sheet_names, *self.category_labels} - {*CATEGORIES}
        ):
            raise ValueError(f"there is no category {', '.join(unknown)}")
        columns = tuple(dict.fromkeys([*self.columns, *REPORT_COLUMNS]))
        resolved_fields = {
            "columns": columns,
            "headers": {
                name: self.headers.get(name, HEADERS[name]) for name in columns
            },
            "sheet_names": {**SHEET_NAMES, **self.sheet_names},
            "category_labels": {**CATEGORY_LABELS, **self.category_labels},
        }
        for name, value in resolved_fields.items():
            object.__setattr__(self, name, value)

        row_labels = (self.summary_row, self.detail_row, self.headers["row_type"])
        for labels in (
            row_labels,
            self.sheet_names.values(),
            [*self.headers.values(), "category"],
        ):
            if len({label.casefold() for label in labels} - {""}) < len(labels):
                raise ValueError(
                    f"these must differ and not be empty: {', '.join(labels)}"
                )
        if invalid := [
            name
            for name in self.sheet_names.values()
            if not _SHEET_NAME.fullmatch(name)
        ]:
            raise ValueError(f"a sheet cannot be named {invalid[0]}")


DEFAULT_LAYOUT = Layout()
