"""Feature expressions and the train/test split shared by the models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TimeSplit:
    """A split by objection date: train before ``test_start``, then test through ``test_end``.

    Undated invoices and later ones, which are too recent to have been filed, are labeled ``other``.
    """

    test_start: date = date(2024, 1, 1)
    test_end: date = date(2024, 6, 30)

    def column(self) -> Column:
        objection_date = F.col("objection_date")
        return (
            F.when(objection_date < F.lit(self.test_start), "train")
            .when(objection_date <= F.lit(self.test_end), "test")
            .otherwise("other")
        )


DEFAULT_SPLIT = TimeSplit()


def payer_id() -> Column:
    """Hash ``entity``, ignoring case, accents, whitespace and punctuation. Null if it is empty."""
    unaccented = F.translate(F.col("entity"), "áéíóúüñÁÉÍÓÚÜÑ", "aeiouunAEIOUUN")
    normalized = F.upper(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""))
    return F.when(F.col("entity") != "", F.xxhash64(normalized))


def signed_log_bin(value: Column, bins_per_doubling: float = 1) -> Column:
    """Map a value's magnitude to an integer bin on a log scale, preserving its sign."""
    number = value.cast("double")
    return (
        F.signum(number) * F.ceil(F.log2(1 + F.abs(number)) * bins_per_doubling)
    ).cast("int")
