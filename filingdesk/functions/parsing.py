"""Parse exported cells into typed values. Malformed values never raise.

Strings are validated against a regex before casting, because Spark's casts are more permissive than
the export format: they accept control characters around a number, or a date without a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from filingdesk.spec import AMOUNT_TYPE, BLANK_DATE

TEXT = StringType()
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

_DOTTED_INTEGER = r"\A[\s.]*+[+-]?+\.*+\d[\d.]*+[\s.]*+\z"
_DECIMAL = r"\A\s*+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?+0*\d{1,4})?\s*+\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d?-\d\d? (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"

# Epoch of spreadsheet serial dates. The bounds correspond to 0001-01-01 and 9999-12-31.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL = -693_593
_LAST_SERIAL = 2_958_465


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace. Non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def sentinel_to_null(text: Column, marker: str = BLANK_DATE) -> Column:
    """Replace strings that contain the blank-date sentinel with null."""
    return F.when(~text.contains(marker), text)


def parse_timestamp(text: Column) -> Column:
    """Parse ``year-month-day hour:minute:second`` as local time. Other formats return null."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def serial_to_date(serial: Column) -> Column:
    """Convert a spreadsheet serial to a date. NaN and dates outside years 1 to 9999 return null."""
    in_range = (serial >= _FIRST_SERIAL) & (serial < _LAST_SERIAL + 1)
    epoch = F.lit(_SERIAL_EPOCH).cast("date")
    return F.when(in_range, F.date_add(epoch, F.floor(serial).cast("int")))


def truncate_date(timestamp: Column) -> Column:
    """Truncate a timestamp to its date."""
    return timestamp.try_cast("date")


def normalize_date(
    value: Column, kind: DataType = TEXT, marker: str = BLANK_DATE
) -> Column:
    """Convert a timestamp string, serial, date or timestamp to a date, based on its data type."""
    if isinstance(kind, StringType):
        return F.when(
            value.rlike(_TIMESTAMP), truncate_date(sentinel_to_null(value, marker))
        )
    if isinstance(kind, NumericType):
        return serial_to_date(value)
    return truncate_date(value)


def parse_document_no(value: Column, kind: DataType = TEXT) -> Column:
    """Parse a 64-bit ID, or null. Strip dots from strings and truncate numbers toward zero."""
    if isinstance(kind, StringType):
        digits = F.replace(value, F.lit("."), F.lit(""))
        return F.when(value.rlike(_DOTTED_INTEGER), digits.try_cast("bigint"))
    if isinstance(kind, (DoubleType, FloatType)):
        return F.when(
            (value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint")
        )
    return value.try_cast("bigint")


def parse_account_no(value: Column, kind: DataType = TEXT) -> Column:
    """Parse a collection account like a document number. Missing or malformed values return 0."""
    return F.coalesce(parse_document_no(value, kind), F.lit(0))


def try_parse_amount(value: Column, kind: DataType = TEXT) -> Column:
    """Parse an amount to six decimal places, or null. Strings may use a decimal comma or point."""
    if isinstance(kind, StringType):
        normalized = F.replace(value, F.lit(","), F.lit("."))
        return F.when(value.rlike(_DECIMAL), normalized.try_cast(AMOUNT_TYPE))
    if isinstance(kind, DoubleType):
        magnitude = F.abs(value)
        return F.when(magnitude < 2.0**53, value.try_cast(AMOUNT_TYPE)).when(
            magnitude < 1e18, _round_to_shortest_digits(value).try_cast(AMOUNT_TYPE)
        )
    return value.try_cast(AMOUNT_TYPE)


def parse_amount(value: Column, kind: DataType = TEXT) -> Column:
    """Parse an amount to six decimal places, or 0 if null or malformed (e.g. ``1.234,56``)."""
    return F.coalesce(try_parse_amount(value, kind), F.lit(0).cast(AMOUNT_TYPE))


def invoice_label(series: Column, invoice_no: Column) -> Column:
    """Build an invoice's display label, or null if either part is null. Do not use it as a key."""
    return F.concat(series, invoice_no.cast("string"))


def _round_to_shortest_digits(value: Column) -> Column:
    """Convert a double between 2**53 and 1e18 to an integer, removing floating-point noise."""
    integer = value.try_cast("bigint")
    candidates = [F.round(integer, -zeros) for zeros in (3, 2, 1)]
    return F.coalesce(
        *[F.when(col.cast("double") == value, col) for col in candidates], integer
    )
