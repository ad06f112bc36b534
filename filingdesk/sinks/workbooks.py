"""Write the report as workbooks and read them back on the executors.

Spark partitions the rows by workbook and sorts them. Each task then encodes or reads one workbook
at a time, in batches of a few thousand rows, so memory usage does not grow with sheet size.
"""

from __future__ import annotations

import posixpath
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import map_literal_values
from filingdesk.layout import DEFAULT_LAYOUT, REPORT_COLUMNS, Layout
from filingdesk.operators.export import export_values
from filingdesk.session import shuffle_partitions
from filingdesk.sinks.xlsx import (
    encode_workbook,
    escape_cell_text,
    extract_numeric_cells,
    extract_text_cells,
)
from filingdesk.sources.xlsx import MAX_SHEET_ROWS, Workbook
from filingdesk.spec import TOTAL_TYPE
from filingdesk.storage.files import HadoopPath, store
from filingdesk.storage.task_files import SpooledBuffer, resolve_filesystem, write_whole
from filingdesk.tasks import Batches, map_batches

# Extra columns that ``filing_report`` must return for ``assign_workbooks``.
INVOICE_LINE_COLUMNS = ("invoice_line", "invoice_lines")

SHEET_CAPACITY = MAX_SHEET_ROWS - 1
ROWS_PER_SHEET = 10_000
SHEETS_PER_FOLDER = 250
SHEETS_PER_TASK = 50

MANIFEST_SCHEMA = (
    "workbook string, category string, sheet_name string, sheet_no int, n_rows bigint"
)

_ROWS_PER_BATCH = 4096
_CHECKED_TEXT_COLUMNS = ("row_type", "entity")
_CHECKED_NUMERIC_COLUMNS = ("account_no", "filing_date", "amount")


def assign_workbooks(
    report: DataFrame,
    subfolder: Column | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
    capacity: int = SHEET_CAPACITY,
) -> DataFrame:
    """Add a ``workbook`` column with the relative path of each row's output file.

    Each category is split into workbooks of ``rows_per_sheet`` rows, with all rows of an invoice
    assigned to the workbook of its summary row. An invoice that exceeds ``rows_per_sheet``, or
    would overflow the sheet's ``capacity``, gets a dedicated workbook and is split only if it
    exceeds ``capacity`` by itself. The first workbook is ``report.xlsx``; the rest have a suffix.
    After a category's first ``SHEETS_PER_FOLDER`` sheets, each further group of that size goes
    into a numbered folder.
    """
    if not 0 < rows_per_sheet <= capacity <= SHEET_CAPACITY:
        raise ValueError(f"a sheet holds 1 to {min(capacity, SHEET_CAPACITY)} rows")
    line_index, n_lines = map(F.col, INVOICE_LINE_COLUMNS)
    invoice_offset = F.col("position") - line_index - 1
    needs_own_workbook = (n_lines > rows_per_sheet) | (
        invoice_offset % rows_per_sheet + n_lines > capacity
    )
    shared_workbook_no = F.floor(invoice_offset / rows_per_sheet) + 1
    part_no = F.floor(line_index / capacity) + 1
    suffix = (
        F.when(
            needs_own_workbook,
            F.concat_ws(
                "-", F.lit(""), "category", invoice_offset + 1, F.lit("part"), part_no
            ),
        )
        .when(shared_workbook_no > 1, F.concat(F.lit("-"), shared_workbook_no))
        .otherwise("")
    )
    folder_no = F.floor(
        (invoice_offset + (part_no - 1) * capacity)
        / (rows_per_sheet * SHEETS_PER_FOLDER)
    )
    path_segments = [
        F.lit(None) if subfolder is None else subfolder,
        F.when(folder_no > 0, F.concat(F.lit("more-"), folder_no)),
        F.concat(F.lit("report"), suffix, F.lit(".xlsx")),
    ]
    return report.withColumn("workbook", F.concat_ws("/", *path_segments))


def write_workbooks(
    assigned_rows: DataFrame,
    folder: str,
    layout: Layout = DEFAULT_LAYOUT,
    n_sheets: int = 0,
) -> DataFrame:
    """Write ``workbooks/`` under ``folder`` and return the saved ``manifest`` of their sheets.

    Each workbook has one sheet per category it contains. Files are staged and renamed only when
    complete, and task retries are idempotent. ``n_sheets`` is an estimated sheet count, used to
    increase the number of partitions for large reports.
    """
    spark = assigned_rows.sparkSession
    HadoopPath(spark, f"{folder}/_staging").make_folder(temporary=True)
    rows = (
        export_values(assigned_rows)
        .repartition(
            max(shuffle_partitions(spark), n_sheets // SHEETS_PER_TASK), "workbook"
        )
        .sortWithinPartitions("workbook", "category", "position")
        .select("workbook", "category", *REPORT_COLUMNS)
    )
    address = HadoopPath(spark, folder).qualified()
    manifest = map_batches(
        rows, _write, MANIFEST_SCHEMA, address=address, layout=layout
    )
    return store(manifest, f"{folder}/manifest")


def check_workbooks(
    manifest: DataFrame, folder: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read back the written workbooks and compute validation counts and totals per category."""
    spark = manifest.sparkSession
    paths = manifest.filter(F.col("sheet_no") == 1).select("workbook")
    partitioned_paths = paths.repartition(shuffle_partitions(spark), "workbook")
    address = HadoopPath(spark, f"{folder}/workbooks").qualified()
    schema = ", ".join(
        [f"{name} string" for name in ("sheet_name", *_CHECKED_TEXT_COLUMNS)]
        + [f"{name} {TOTAL_TYPE}" for name in _CHECKED_NUMERIC_COLUMNS]
    )
    cells = map_batches(
        partitioned_paths,
        _read_written_workbooks,
        schema,
        address=address,
        layout=layout,
    )
    category = map_literal_values("sheet_name", _categories_by_sheet(layout)).alias(
        "category"
    )
    row_type_labels = (
        layout.headers["row_type"],
        layout.summary_row,
        layout.detail_row,
    )
    is_header, is_summary, is_detail = (
        F.col("row_type") == escape_cell_text(label) for label in row_type_labels
    )
    return cells.groupBy(category, "sheet_name").agg(
        F.count_if(is_header).alias("n_sheets"),
        F.count_if(is_summary).alias("n_summary_rows"),
        F.count_if(is_detail).alias("n_detail_rows"),
        F.count_if(is_detail & F.col("account_no").isNull()).alias("n_blank_accounts"),
        F.count_if(is_detail & F.col("filing_date").isNotNull()).alias(
            "n_filing_dates"
        ),
        F.count_if(is_detail & F.col("entity").startswith("=")).alias(
            "n_equals_entities"
        ),
        F.sum(F.when(is_detail, F.col("amount"))).cast("double").alias("detail_amount"),
    )


def _categories_by_sheet(layout: Layout) -> dict[str, str]:
    return {name: category for category, name in layout.sheet_names.items()}


def _write(batches: Batches, address: str, layout: Layout) -> Batches:
    filesystem, root = resolve_filesystem(address)
    for workbook, workbook_batches in groupby(
        _split_batches_by_sheet(batches), key=lambda batch: batch["workbook"][0].as_py()
    ):
        if ".." in workbook.split("/"):
            raise ValueError(f"the workbook name {workbook!r} leaves the output folder")
        sheets = groupby(
            workbook_batches,
            key=lambda batch: layout.sheet_names[batch["category"][0].as_py()],
        )
        staging_dir = posixpath.dirname(f"{root}/_staging/{workbook}")
        filesystem.create_dir(staging_dir)
        with SpooledBuffer() as buffer:
            row_counts = encode_workbook(buffer, sheets, layout)
            write_whole(filesystem, staging_dir, f"{root}/workbooks/{workbook}", buffer)
        yield pa.record_batch(
            {
                "workbook": [workbook] * len(row_counts),
                "category": [_categories_by_sheet(layout)[name] for name in row_counts],
                "sheet_name": list(row_counts),
                "sheet_no": pa.array(range(1, len(row_counts) + 1), pa.int32()),
                "n_rows": list(row_counts.values()),
            }
        )


def _split_batches_by_sheet(batches: Batches) -> Batches:
    """Split sorted batches at sheet boundaries, with at most ``_ROWS_PER_BATCH`` rows each."""
    for batch in batches:
        sheet_keys = pc.binary_join_element_wise(
            batch["workbook"], batch["category"], batch["category"]
        )
        start = 0
        for end in pc.run_end_encode(sheet_keys).run_ends.to_pylist():
            for offset in range(start, end, _ROWS_PER_BATCH):
                yield batch.slice(offset, min(_ROWS_PER_BATCH, end - offset))
            start = end


def _read_written_workbooks(batches: Batches, address: str, layout: Layout) -> Batches:
    filesystem, root = resolve_filesystem(address)
    for path in (path for batch in batches for path in batch["workbook"].to_pylist()):
        with filesystem.open_input_file(f"{root}/{path}") as file:
            workbook = Workbook(file)
            for sheet_name in workbook.sheets:
                for xml_rows in workbook.row_markup(sheet_name):
                    yield _extract_checked_cells(
                        sheet_name, pa.array(xml_rows, pa.string()), layout
                    )


def _extract_checked_cells(
    sheet_name: str, rows: pa.Array, layout: Layout
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "sheet_name": pa.repeat(sheet_name, len(rows)),
            **{
                name: extract_text_cells(rows, name, layout)
                for name in _CHECKED_TEXT_COLUMNS
            },
            **{
                name: extract_numeric_cells(rows, name, layout)
                for name in _CHECKED_NUMERIC_COLUMNS
            },
        }
    )
