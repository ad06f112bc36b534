"""Compare the workbook jobs with reference implementations on the sample tables."""

import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from html import unescape

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from filingdesk.catalog import QUERIES
from filingdesk.sources.tables import read_workbook_files
from filingdesk.sources.workbooks import decode_workbooks
from filingdesk.spec import ACCEPTED_STATUSES
from filingdesk.sqltext import expand_subqueries
from tests.support import (
    EXPORT_COLUMN_NAMES,
    assert_matches_sql,
    assert_same_rows,
    values,
)

DATE_COLUMNS = ("gl_fecha", "fecha_gl", "fecha_rep")


def extract_text(xml):
    return unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)", xml)))


def parse_cell_value(cell_type, cell_xml, shared_strings, epoch):
    raw_value = "".join(re.findall(r"<v>([^<]*)", cell_xml))
    if cell_type == "inlineStr":
        return extract_text(cell_xml)
    if cell_type == "e" or not raw_value:
        return None
    if cell_type in ("s", "str"):
        return (
            shared_strings[int(raw_value)] if cell_type == "s" else unescape(raw_value)
        )
    if epoch is None:
        return np.format_float_positional(float(raw_value) + 0.0, trim="-")
    try:
        return str(epoch + timedelta(seconds=round(Fraction(raw_value) * 86_400)))
    except OverflowError:
        return None


def reference_read_workbook(content):
    """Parse a workbook's XML with regexes and return its validation status and rows."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable", []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )
    sheet_match = re.search(
        r'<sheet name="Hoja1"[^>]* r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return "no_sheet", []
    target_match = re.search(
        f'Id="{sheet_match[1]}"[^>]* Target="(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )
    shared_strings = [
        extract_text(xml) for xml in parts["xl/sharedStrings.xml"].split("<si>")[1:]
    ]
    is_1904 = 'date1904="1"' in parts["xl/workbook.xml"]
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)

    headers, rows = {}, defaultdict(dict)
    for cell_xml in parts["xl/" + target_match[1].removeprefix("/xl/")].split("<c ")[
        1:
    ]:
        column, row, cell_type = re.match(
            r'r="(\D+)(\d+)"(?:[^>]* t="(\w+)")?', cell_xml
        ).groups()
        header = headers.get(column)
        value = parse_cell_value(
            cell_type,
            cell_xml,
            shared_strings,
            epoch if header in DATE_COLUMNS else None,
        )
        if row == "1" and value not in headers.values():
            headers[column] = value
        elif value and header in EXPORT_COLUMN_NAMES:
            rows[int(row)][header] = value
    if not set(EXPORT_COLUMN_NAMES) <= set(headers.values()):
        return "missing_columns", []
    records = [
        {"source_row": row, **dict.fromkeys(EXPORT_COLUMN_NAMES), **cells}
        for row, cells in rows.items()
    ]
    return (
        "ok"
        if any(row["estatus1"] in ACCEPTED_STATUSES for row in records)
        else "no_items"
    ), records


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def files(data_dir):
    records = pq.read_table(f"{data_dir}/objection_workbooks.parquet").to_pylist()
    return [
        file | dict(zip(["verdict", "rows"], reference_read_workbook(file["content"])))
        for file in records
    ]


@pytest.fixture(scope="module")
def decoded(spark, data_dir):
    return decode_workbooks(read_workbook_files(spark, data_dir))


def test_rows_and_validation_statuses_match_reference(spark, data_dir, files, decoded):
    rows = [
        {"source_file": file["source_file"], **row}
        for file in files
        for row in file["rows"]
    ]
    assert_same_rows(decoded.rows, rows)
    statuses = values(
        QUERIES["validate_workbooks"](spark, data_dir), "source_file", "verdict"
    )
    assert dict(statuses) == {file["source_file"]: file["verdict"] for file in files}


def test_detects_duplicate_workbooks(spark, data_dir, files):
    originals, expected = {}, []
    for file in sorted(
        files, key=lambda file: (file["modified_at"], file["source_file"])
    ):
        row_counts = Counter(
            tuple(row[name] for name in EXPORT_COLUMN_NAMES) for row in file["rows"]
        )
        original = originals.setdefault(frozenset(row_counts.items()), file)
        if row_counts and original is not file:
            names = file["source_file"], original["source_file"]
            expected.append(
                (*names, len(file["rows"]), file["content"] == original["content"])
            )
    assert values(QUERIES["resent_workbooks"](spark, data_dir)) == sorted(expected)


def test_report_per_workbook_matches_reference_sql(spark, data_dir, decoded, tmp_path):
    decoded.rows.write.parquet(str(tmp_path / "rows"))
    sql = expand_subqueries(f"""
        WITH raw AS (
            SELECT * REPLACE (NULL AS gl_fecha, NULL AS fecha_gl) FROM '{tmp_path}/rows/*.parquet'),
        items AS (SELECT * REPLACE ([source_file, series] AS series) FROM ${{accepted_rows}})
        SELECT series[1] AS source_file, category, sheet_name,
               (row_number() OVER (PARTITION BY series[1] ORDER BY category))::INTEGER AS sheet_no,
               count(*) AS n_invoices, sum(n_items)::BIGINT AS n_items, sum(amount) AS amount
        FROM ${{summary_rows}} JOIN ${{category_names}} USING (category)
        GROUP BY series[1], category, sheet_name""")
    assert_matches_sql(QUERIES["report_per_workbook"](spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_written_workbook_totals_match_source_items(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = expand_subqueries("""
        SELECT category, sheet_name, count(DISTINCT (series, invoice_no, patient_no)), count(*),
               count(*) FILTER (account_no = 0), count(filing_date),
               count(*) FILTER (entity LIKE '=%'), sum(amount)
        FROM ${classify_items} JOIN ${category_names} USING (category)
        GROUP BY ALL ORDER BY category""")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/objections.parquet").create_view(
            "objections"
        )
        expected = connection.sql(sql).fetchall()
    actual = values(QUERIES["write_report_workbooks"](spark, folder).drop("n_sheets"))
    assert actual == [(*counts, float(amount)) for *counts, amount in expected]
