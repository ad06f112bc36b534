"""Walk the cell values of one ``.xlsx`` file inside a task. Styles and formulas are ignored."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_SHEET_ROWS = 1_048_576

# What the archive and XML readers raise on a damaged, encrypted or foreign file.
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cell = str | float | datetime

_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 1 << 16
_MARKUP_BYTES = 1 << 21


class DamagedWorkbookError(Exception):
    """A file is not a complete workbook. The value of a cell never causes this."""


class Workbook:
    """An open workbook. Opening it or reading a sheet may raise ``DamagedWorkbookError``."""

    def __init__(self, content: bytes | BinaryIO):
        file = content if hasattr(content, "read") else io.BytesIO(content)
        with _translate_read_errors():
            self._archive = zipfile.ZipFile(file)
            broken_part = self._archive.testzip()
        if broken_part is not None:
            raise DamagedWorkbookError(f"{broken_part} fails its checksum")
        main = dict(self._relations("").values()).get("officeDocument", "")
        book = self._parse(main)
        relations = self._relations(main)
        self._namespace, found, _ = book.tag.rpartition("workbook")
        if not found:
            raise DamagedWorkbookError("the document is not a workbook")

        self.sheets = {}
        for sheet in book.iterfind("{*}sheets/{*}sheet"):
            link = next(
                (value for name, value in sheet.items() if name.endswith("}id")), None
            )
            if link not in relations:
                raise DamagedWorkbookError("a sheet has no content")
            self.sheets.setdefault(sheet.get("name"), relations[link][1])
        settings = book.iterfind("{*}workbookPr")
        from_1904 = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        self.epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
        shared = dict(relations.values()).get("sharedStrings")
        self._shared = (
            [self._text(item) for item in self._children(shared, "*")] if shared else []
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[str, Element]]]:
        """Each row's number and its cells by column letters. ``value`` decodes those needed."""
        number = 0
        for row in self._children(self.sheets[sheet], "*/{*}sheetData"):
            stated = row.get("r", str(number + 1))
            previous = number
            number = int(stated) if stated.isdecimal() and len(stated) < 20 else 0
            if not previous < number <= MAX_SHEET_ROWS:
                raise DamagedWorkbookError(
                    "row numbers are out of order or out of range"
                )
            cells, column = {}, ""
            for cell in row:
                column = cell.get("r", "").rstrip("0123456789") or next_column(column)
                cells[column] = cell
            yield number, cells

    def row_markup(self, sheet: str) -> Iterator[list[bytes]]:
        """The unparsed rows, many at a time, of a sheet whose tags have no namespace prefix."""
        rest = b""
        with self._archive.open(self.sheets[sheet]) as stream:
            while chunk := stream.read(_MARKUP_BYTES):
                *rows, rest = (rest + chunk).split(b"</row>")
                yield rows

    def value(self, cell: Element) -> Cell:
        """A cell's value. It is empty for an error, and the stored text if that defies its type."""
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(self._namespace + "is")
            return "" if inline is None else self._text(inline)
        stored = cell.findtext(self._namespace + "v")
        if not stored or kind == "e":
            return ""
        if kind == "b":
            return "FALSE" if stored in ("0", "false") else "TRUE"
        try:
            if kind == "n":
                return float(stored)
            if kind == "s":
                return (
                    self._shared[int(stored)]
                    if 0 <= int(stored) < len(self._shared)
                    else ""
                )
            if kind == "d":
                return datetime.fromisoformat(stored)
        except ValueError:
            return stored
        return _unescape(stored)

    def _text(self, item: Element) -> str:
        """A string item with its formatted runs joined, without phonetic hints."""
        text = item.findtext(self._namespace + "t", "")
        for run in item.findall(self._namespace + "r"):
            text += run.findtext(self._namespace + "t", "")
        return _unescape(text)

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """The kind and path of each part that ``part`` links to, by link id."""
        folder, name = posixpath.split(part)
        return {
            link.get("Id", ""): (
                posixpath.basename(link.get("Type", "")),
                posixpath.normpath(
                    posixpath.join(folder, link.get("Target", ""))
                ).lstrip("/"),
            )
            for link in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _parse(self, part: str) -> Element:
        with _translate_read_errors():
            return ElementTree.fromstring(self._archive.read(part))

    def _children(self, part: str, parent_path: str) -> Iterator[Element]:
        """The children of one element, dropped once read so that a large sheet stays small."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with _translate_read_errors(), self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.iterfind(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
            parser.close()
        for parent in document.iterfind(parent_path):
            yield from parent


def next_column(letters: str) -> str:
    """The column after this one: A after none, AA after Z."""
    if not letters:
        return "A"
    if letters.endswith("Z"):
        return next_column(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1)


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    """Only what fails inside this block counts as damage, so that a bug does not lose a file."""
    try:
        yield
    except _READ_ERRORS as error:
        raise DamagedWorkbookError(str(error)) from error


def _unescape(text: str) -> str:
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda code: chr(int(code[1], 16)), text)
        if "_x" in text
        else text
    )
