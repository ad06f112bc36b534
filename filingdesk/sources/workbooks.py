"""Decode exported workbooks into one raw table, with a validation result for each file.

Workbooks are not splittable, so decoding is parallelized per file. The format limits a sheet to
about a million rows. Values are read as strings, so files share one schema regardless of cell type.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from xml.etree.ElementTree import Element

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.sources.xlsx import Cell, DamagedWorkbookError, Workbook
from filingdesk.spec import DATE_ROLES, DEFAULT_SPEC, ReportSpec, require_columns
from filingdesk.storage.files import store
from filingdesk.tasks import Batches, map_batches

_FILE_RESULT_COLUMNS = ("verdict", "missing", "n_rows", "n_accepted")
_NUMERIC_COLUMNS = ("source_row", "n_rows", "n_accepted")
_BATCH_ROWS = 8192


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Decoded workbook rows and per-file validation results.

    Attributes:
        rows: ``source_file``, ``source_row`` and the ten export columns of every non-empty sheet
            row, regardless of status.
        files: One row per file. ``verdict`` is the first match among ``unreadable``,
            ``no_sheet``, ``missing_columns`` (listed in ``missing``), ``no_items`` and ``ok``.
            ``n_rows`` counts the file's rows and ``n_accepted`` those with an accepted status.
    """

    rows: DataFrame
    files: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.files.filter(F.col("verdict") != "ok")


def decode_workbooks(
    files: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DecodedWorkbooks:
    """Decode a table of ``source_file`` and ``content``. Invalid files do not fail the job."""
    return _split_rows_and_file_results(_decode(files, spec))


@contextmanager
def decoded_once(
    files: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> Iterator[DecodedWorkbooks]:
    """Decode like ``decode_workbooks``, caching rows and file results until the context exits."""
    decoded = _decode(files, spec).persist()
    try:
        yield _split_rows_and_file_results(decoded)
    finally:
        decoded.unpersist()


def land_workbooks(
    files: DataFrame, folder: str, spec: ReportSpec = DEFAULT_SPEC
) -> DecodedWorkbooks:
    """Write ``rows``, ``files`` and ``refused`` under ``folder`` and return the saved results."""
    with decoded_once(files, spec) as decoded:
        decoded.refused.write.parquet(f"{folder}/refused")
        return DecodedWorkbooks(
            store(decoded.rows, f"{folder}/rows"),
            store(decoded.files, f"{folder}/files"),
        )


def _decode(files: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return the sheet rows plus one result row per file, identified by a null ``source_row``."""
    require_columns(files, ["source_file", "content"])
    column_names = [
        "source_file",
        "source_row",
        *spec.columns.values(),
        *_FILE_RESULT_COLUMNS,
    ]
    ddl = ", ".join(
        f"`{name}` {'bigint' if name in _NUMERIC_COLUMNS else 'string'}"
        for name in column_names
    )
    schema = pa.schema(
        {
            name: pa.int64() if name in _NUMERIC_COLUMNS else pa.string()
            for name in column_names
        }
    )
    contents = files.select("source_file", "content")
    return map_batches(contents, _decode_batches, ddl, spec=spec, columns=schema)


def _split_rows_and_file_results(decoded: DataFrame) -> DecodedWorkbooks:
    is_data_row = F.col("source_row").isNotNull()
    return DecodedWorkbooks(
        rows=decoded.filter(is_data_row).drop(*_FILE_RESULT_COLUMNS),
        files=decoded.filter(~is_data_row).select("source_file", *_FILE_RESULT_COLUMNS),
    )


def _decode_batches(batches: Batches, spec: ReportSpec, columns: pa.Schema) -> Batches:
    pending_batches, n_pending_rows = [], 0
    for batch in batches:
        for source_file, content in zip(
            batch["source_file"].to_pylist(), batch["content"]
        ):
            try:
                file_batches, file_result = _read_file(
                    source_file, content.as_py() or b"", spec, columns
                )
            except DamagedWorkbookError:
                file_batches, file_result = [], {"verdict": "unreadable"}
            file_batches.append(
                pa.RecordBatch.from_pylist(
                    [{"source_file": source_file, **file_result}], columns
                )
            )
            for file_batch in file_batches:
                pending_batches.append(file_batch)
                n_pending_rows += len(file_batch)
                if n_pending_rows >= _BATCH_ROWS:
                    yield pa.concat_batches(pending_batches)
                    pending_batches, n_pending_rows = [], 0
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def _read_file(
    source_file: str, content: bytes, spec: ReportSpec, columns: pa.Schema
) -> tuple[list[pa.RecordBatch], dict]:
    """Return a file's record batches and validation result.

    The sheet is read in full before returning, so a corrupt file never produces partial output.
    """
    workbook = Workbook(content)
    if spec.sheet not in workbook.sheets:
        return [], {"verdict": "no_sheet"}
    sheet_rows = workbook.rows(spec.sheet)
    row_no, header = next(sheet_rows, (0, {}))
    letters_by_name = {
        workbook.value(cell): letters
        for letters, cell in reversed(header.items())
        if row_no == 1
    }
    if missing := [
        name for name in spec.columns.values() if name not in letters_by_name
    ]:
        for _ in sheet_rows:
            pass
        return [], {"verdict": "missing_columns", "missing": ",".join(missing)}

    column_mappings = [
        (name, letters_by_name[name], workbook.epoch if role in DATE_ROLES else None)
        for role, name in spec.columns.items()
    ]
    records = _iter_sheet_records(source_file, workbook, sheet_rows, column_mappings)
    batches, n_accepted = [], 0
    accepted_statuses = pa.array(spec.statuses, pa.string())
    while chunk := list(islice(records, _BATCH_ROWS)):
        batches.append(pa.RecordBatch.from_pylist(chunk, columns))
        n_accepted += pc.is_in(
            batches[-1][spec.columns["status"]], accepted_statuses
        ).true_count
    file_status = "ok" if n_accepted else "no_items"
    return batches, {
        "verdict": file_status,
        "n_rows": sum(map(len, batches)),
        "n_accepted": n_accepted,
    }


def _iter_sheet_records(
    source_file: str,
    workbook: Workbook,
    sheet_rows: Iterator[tuple[int, dict[str, Element]]],
    column_mappings: list[tuple[str, str, datetime | None]],
) -> Iterator[dict]:
    for row_no, cells in sheet_rows:
        values = {
            name: _cell_text(workbook.value(cells[letters]), epoch)
            for name, letters, epoch in column_mappings
            if letters in cells
        }
        if any(values.values()):
            yield {"source_file": source_file, "source_row": row_no, **values}


def _cell_text(cell: Cell, epoch: datetime | None) -> str | None:
    """Convert a cell to export text. If ``epoch`` is set, treat numbers as days since that date."""
    if isinstance(cell, str):
        return cell or None
    if isinstance(cell, datetime):
        return cell.replace(tzinfo=None).isoformat(" ", "seconds")
    if not math.isfinite(cell):
        return None
    if epoch is None:
        decimal_value = Decimal(repr(cell))
        return (
            str(int(decimal_value)) if cell.is_integer() else format(decimal_value, "f")
        )
    try:
        return (epoch + timedelta(seconds=math.floor(cell * 86_400 + 0.5))).isoformat(
            " "
        )
    except OverflowError:
        return None
