"""Encode Arrow batches of report rows as one ``.xlsx`` file inside a task."""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterable
from string import ascii_uppercase
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filingdesk.layout import CURRENCY_FORMAT, DATE_FORMAT, IDENTIFIER_FORMAT, Layout
from filingdesk.storage.task_files import SpooledBuffer

MAX_CELL_CHARACTERS = 32_767

_UNIX_EPOCH_SERIAL = 25_569
_COLUMN_WIDTH = 15

# Matches characters that are invalid in XML, and text that would be read as an escape sequence.
_NEEDS_ESCAPE_PATTERN = re.compile(
    "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Maps each style ID in the stylesheet to its (number format, bold) pair.
_STYLES = {
    1: ("General", False),
    2: ("General", True),
    3: (DATE_FORMAT, False),
    4: (CURRENCY_FORMAT, False),
    5: (IDENTIFIER_FORMAT, False),
}
_PLAIN, _HEADER, _DATE, _CURRENCY, _IDENTIFIER = _STYLES
_NUMBER_STYLES = {
    "invoice_no": _IDENTIFIER,
    "patient_no": _IDENTIFIER,
    "account_no": _IDENTIFIER,
    "amount": _CURRENCY,
}


def encode_workbook(
    file: BinaryIO,
    sheets: Iterable[tuple[str, Iterable[pa.RecordBatch]]],
    layout: Layout,
) -> dict[str, int]:
    """Write named sheets of report rows to a file and return the row count per sheet."""
    row_counts = {}
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for sheet_no, (sheet_name, batches) in enumerate(sheets, 1):
            part_name = f"xl/worksheets/sheet{sheet_no}.xml"
            with SpooledBuffer() as buffer:
                row_counts[sheet_name] = _write_sheet(
                    archive, part_name, batches, layout, buffer
                )
        for part_name, xml in _package_parts(list(row_counts)).items():
            with archive.open(part_name, "w") as stream:
                stream.write((_XML_DECLARATION + xml).encode())
    return row_counts


def extract_text_cells(
    xml_rows: pa.Array, column_name: str, layout: Layout
) -> pa.Array:
    """Extract a report column's text cells, still escaped, from row XML written by this module."""
    return _extract_cell_values(
        xml_rows, _column_letters(layout)[column_name], "<is><t[^>]*>"
    )


def extract_numeric_cells(
    xml_rows: pa.Array, column_name: str, layout: Layout
) -> pa.Array:
    """Extract a report column's numeric and date cells from row XML written by this module."""
    return _extract_cell_values(
        xml_rows, _column_letters(layout)[column_name], "<v>"
    ).cast(pa.decimal128(38, 6))


def escape_cell_text(text: str) -> str:
    """Escape text for use in a cell's XML."""
    sanitized = _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    return escape(sanitized).replace("\r", "&#13;")


def _column_letters(layout: Layout) -> dict[str, str]:
    return dict(zip(layout.columns, ascii_uppercase))


def _extract_cell_values(
    xml_rows: pa.Array, column_letter: str, open_tag_pattern: str
) -> pa.Array:
    cell_pattern = f'<c r="{column_letter}[^>]*>{open_tag_pattern}(?P<value>[^<]*)'
    return pc.struct_field(pc.extract_regex(xml_rows, cell_pattern), "value")


def _write_sheet(
    archive: zipfile.ZipFile,
    part_name: str,
    batches: Iterable[pa.RecordBatch],
    layout: Layout,
    buffer: BinaryIO,
) -> int:
    # ZIP64 must be enabled before the entry is written, but not every spreadsheet application
    # supports it. Buffer the compressed rows until their total size shows whether it is needed.
    chunk_sizes, n_rows = [], 0
    for batch in batches:
        xml = _rows_xml(batch, layout, first_row=n_rows + 2)
        chunk_sizes.append((buffer.write(pa.compress(xml)), len(xml)))
        n_rows += len(batch)
    header_cells = "".join(
        f'<c r="{letter}1" s="{_HEADER}"{_text_xml(layout.headers[name])}'
        for name, letter in _column_letters(layout).items()
    )
    opening_xml = (
        f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><cols>'
        f'<col min="1" max="{len(layout.columns)}" width="{_COLUMN_WIDTH}" customWidth="1"/>'
        f'</cols><sheetData><row r="1">{header_cells}</row>'
    )
    needs_zip64 = sum(size for _, size in chunk_sizes) > 0.9 * zipfile.ZIP64_LIMIT
    with archive.open(part_name, "w", force_zip64=needs_zip64) as stream:
        stream.write(opening_xml.encode())
        buffer.seek(0)
        for compressed_size, size in chunk_sizes:
            stream.write(pa.decompress(buffer.read(compressed_size), size))
        stream.write(b"</sheetData></worksheet>")
    return n_rows


def _rows_xml(batch: pa.RecordBatch, layout: Layout, first_row: int) -> pa.Buffer:
    """Build the row XML for a batch, one column at a time. Cells with null values are omitted."""
    row_numbers = pa.array(np.arange(first_row, first_row + len(batch))).cast(
        pa.string()
    )
    cells = [
        pc.binary_join_element_wise(
            f'<c r="{letter}', row_numbers, *_cell_parts(name, batch[name]), ""
        )
        for name, letter in _column_letters(layout).items()
    ]
    xml_rows = pc.binary_join_element_wise(
        '<row r="', row_numbers, '">', *cells, "</row>", "", null_handling="skip"
    )
    return pc.binary_join(pa.ListArray.from_arrays([0, len(xml_rows)], xml_rows), "")[
        0
    ].as_buffer()


def _cell_parts(column_name: str, values: pa.Array) -> list[pa.Array | str]:
    """Return the XML fragments that follow the row number in a column's cells.

    Text is always written as an inline string, never as a formula.
    """
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        encoded = values.dictionary_encode()
        dictionary_xml = pa.array(
            map(_text_xml, encoded.dictionary.to_pylist()), pa.string()
        )
        return [f'" s="{_PLAIN}"', dictionary_xml.take(encoded.indices)]
    style_id = _NUMBER_STYLES.get(column_name, _PLAIN)
    if pa.types.is_date(values.type):
        style_id = _DATE
        values = pc.add(values.cast(pa.int32()), _UNIX_EPOCH_SERIAL)
    return [f'" s="{style_id}"><v>', values.cast(pa.string()), "</v></c>"]


def _text_xml(text: str) -> str:
    text = text[:MAX_CELL_CHARACTERS]
    space_attr = "" if text == text.strip() else ' xml:space="preserve"'
    return f' t="inlineStr"><is><t{space_attr}>{escape_cell_text(text)}</t></is></c>'


def _package_parts(sheet_names: list[str]) -> dict[str, str]:
    """Return the XML of every package part except the worksheets, keyed by path."""
    numbered_sheets = list(enumerate(sheet_names, 1))
    parts = [
        ("worksheet", f"worksheets/sheet{sheet_no}.xml")
        for sheet_no, _ in numbered_sheets
    ]
    parts.append(("styles", "styles.xml"))
    overrides = "".join(
        f'<Override PartName="/xl/{target}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part_type, target in [("sheet.main", "workbook.xml"), *parts]
    )
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_no}" r:id="rId{sheet_no}"/>'
        for sheet_no, name in numbered_sheets
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels"'
            ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(parts),
        "xl/styles.xml": _styles_xml(),
    }


def _relationships_xml(parts: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{target}"/>'
        for rel_id, (part_type, target) in enumerate(parts, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _styles_xml() -> str:
    # Number format IDs below 164 are reserved for built-in formats.
    formats = "".join(
        f'<numFmt numFmtId="{163 + style_id}" formatCode={quoteattr(format_code)}/>'
        for style_id, (format_code, _) in _STYLES.items()
    )
    styles = "".join(
        f'<xf numFmtId="{163 + style_id}" fontId="{int(bold)}" xfId="0" applyNumberFormat="1"'
        ' applyFont="1" applyAlignment="1"><alignment horizontal="center" vertical="center"/></xf>'
        for style_id, (_, bold) in _STYLES.items()
    )
    font = '<sz val="11"/><name val="Calibri"/>'
    return (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts count="{len(_STYLES)}">{formats}</numFmts>'
        f'<fonts count="2"><font>{font}</font><font><b/>{font}</font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders>'
        '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0"/></cellStyleXfs>'
        f'<cellXfs count="{len(_STYLES) + 1}"><xf numFmtId="0" fontId="0" xfId="0"/>{styles}'
        "</cellXfs></styleSheet>"
    )
