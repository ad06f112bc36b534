"""A minimal XLSX writer and reader, independent of the library's implementation."""

import io
import re
import zipfile
from datetime import datetime
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa

from tests.support import EXPORT_COLUMN_NAMES, TIMESTAMP_TYPE, create_df

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
FILE_SCHEMA = pa.schema(
    {"source_file": pa.string(), "modified_at": TIMESTAMP_TYPE, "content": pa.binary()}
)

# Workbook filenames. A file source could mistake all but the first for hidden or temporary files.
EDGE_CASE_FILENAMES = (
    "ok.xlsx",
    "_enero.xlsx",
    "_sede/a.xlsx",
    "_staging 2024.xlsx",
    "_temporary_site/b.xlsx",
    ".sede/c.xlsx",
    "_SUCCESSOR.xlsx",
)


class RawCell(str):
    """A cell given as what follows its address, such as ``t="e"><v>#N/A</v>``."""


def build_sheet_xml(rows):
    """Build worksheet row XML from lists of cell values, skipping rows and cells that are None."""
    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            _build_cell_xml(f"{column}{row_number}", cell)
            for column, cell in zip(ascii_uppercase, row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
        if row is not None
    )


def build_workbook(
    sheets, shared=(), from_1904=False, compression=zipfile.ZIP_DEFLATED
):
    """Build XLSX bytes from a mapping of sheet names to ``build_sheet_xml`` output.

    ``shared`` holds the XML for each entry in the shared strings table.
    """
    parts = {f"worksheets/s{i}.xml": "worksheet" for i in range(len(sheets))}
    parts["strings.xml"] = "sharedStrings"
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.writestr(
            "_rels/.rels", _build_relationships_xml({"/xl/book.xml": "officeDocument"})
        )
        archive.writestr("xl/_rels/book.xml.rels", _build_relationships_xml(parts))
        archive.writestr(
            "xl/book.xml",
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>",
        )
        strings_xml = "".join(f"<si>{markup}</si>" for markup in shared)
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{MAIN_NS}">{strings_xml}</sst>'
        )
        for i, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/worksheets/s{i}.xml",
                f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
    return buffer.getvalue()


def build_export_workbook(items, **options):
    """Build an export workbook with a header and one row per raw item."""
    rows = [
        EXPORT_COLUMN_NAMES,
        *[[item[name] for name in EXPORT_COLUMN_NAMES] for item in items],
    ]
    return build_workbook({"Hoja1": build_sheet_xml(rows)}, **options)


def create_files_df(spark, contents):
    """Create a DataFrame of files with modification times one day apart, in the given order."""
    rows = [
        {"source_file": name, "modified_at": datetime(2024, 1, day), "content": content}
        for day, (name, content) in enumerate(contents.items(), 1)
    ]
    return create_df(spark, rows, FILE_SCHEMA)


def write_files(output_dir, contents):
    for name, content in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def read_sheets(path):
    """Return rows keyed by sheet name. A row has 17 cells, each (value, number format) or None."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    styles = parts["xl/styles.xml"]
    format_codes = {
        f.get("numFmtId"): f.get("formatCode") for f in styles.iterfind(".//{*}numFmt")
    }
    formats = [
        format_codes.get(style.get("numFmtId")) for style in styles.find("{*}cellXfs")
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    declared_parts = {entry.get("PartName") for entry in parts["[Content_Types].xml"]}
    sheets = {}
    for sheet in parts["xl/workbook.xml"].find("{*}sheets"):
        part = "xl/" + targets[sheet.get(f"{{{RELATIONSHIPS_NS}}}id")]
        assert f"/{part}" in declared_parts and parts[part].find(".//{*}f") is None
        rows = sheets[sheet.get("name")] = []
        for row_number, row in enumerate(parts[part].find("{*}sheetData"), 1):
            assert row.get("r") == str(row_number)
            cells = {
                cell.get("r"): (_parse_cell_value(cell), formats[int(cell.get("s"))])
                for cell in row
            }
            rows.append(
                [
                    cells.pop(f"{column}{row_number}", None)
                    for column in ascii_uppercase[:17]
                ]
            )
            assert not cells
    return sheets


def _parse_cell_value(cell):
    text = "".join(cell.itertext())
    if cell.get("t") != "inlineStr":
        return float(text)
    return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)


def _build_cell_xml(address, value):
    if value is None:
        return ""
    if isinstance(value, RawCell):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, datetime):
        value = (value - datetime(1899, 12, 30)).total_seconds() / 86_400
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _build_relationships_xml(parts):
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (target, rel_type) in enumerate(parts.items())
    )
    return f"<Relationships>{relationships}</Relationships>"
