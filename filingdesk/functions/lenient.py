"""Lenient parsers for text that cleaning rejects or misparses. Other formats return null."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.functions.parsing import serial_to_date, strip_whitespace
from filingdesk.spec import AMOUNT_TYPE

# A formatted amount: optional currency sign, dots as thousands separators and a decimal comma.
_GROUPED_AMOUNT = r"\A\s*+(?:\$ ?)?-?[1-9]\d{0,2}(?:\.\d{3}){0,5}(?:,\d\d?)?\s*+\z"

# Alternative date formats: year first with an optional time, day first, and spreadsheet serial.
_YEAR_FIRST = r"\A\s*+((?!0000)\d{4}-\d\d-\d\d)(?:[ T]|\s*+\z)"
_DAY_FIRST = r"\A\s*+(\d\d)/(\d\d)/(?!0000)(\d{4})\s*+\z"
_DAY_SERIAL = r"\A\s*+\d{5}\s*+\z"


def normalize_code(text: Column) -> Column:
    """Trim a status or series code and uppercase its ASCII letters."""
    return F.translate(strip_whitespace(text), ascii_lowercase, ascii_uppercase)


def parse_grouped_amount(text: Column) -> Column:
    """Parse an amount with dots as thousands separators and a decimal comma: ``$ 1.234,56``."""
    return F.when(
        text.rlike(_GROUPED_AMOUNT),
        F.translate(text, ",.$ ", ".").try_cast(AMOUNT_TYPE),
    )


def parse_lenient_date(text: Column) -> Column:
    """Parse a date such as ``2024-03-05`` (ignoring any time part), ``05/03/2024`` or ``45356``."""
    return (
        F.when(
            text.rlike(_YEAR_FIRST),
            F.regexp_extract(text, _YEAR_FIRST, 1).try_cast("date"),
        )
        .when(
            text.rlike(_DAY_FIRST),
            F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1").try_cast("date"),
        )
        .when(text.rlike(_DAY_SERIAL), serial_to_date(text.try_cast("int")))
    )
