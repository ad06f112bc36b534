"""Format typed report values to match the exported report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_zero_account(account_no: Column) -> Column:
    """Replace account 0, the sentinel for a missing account, with null."""
    return F.when(account_no != 0, account_no)


def coerce_export_date(value: Column) -> Column:
    """Cast a date, timestamp or ISO string to a date. Invalid values return null."""
    return value.try_cast("date")


def format_date(day: Column) -> Column:
    """Format a date as ``dd/MM/yy``, e.g. ``05/03/24``."""
    return F.date_format(day, "dd/MM/yy")


def format_currency(amount: Column) -> Column:
    """Format as whole currency units, rounding half away from zero: ``$ 1,234,568``, ``-$ 3``."""
    rounded = F.round(amount)
    prefix = F.when(rounded < 0, "-$ ").otherwise("$ ")
    return F.concat(prefix, F.format_number(F.abs(rounded), 0))


def format_identifier(value: Column) -> Column:
    """Format an identifier as digits without separators. Null becomes an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))
