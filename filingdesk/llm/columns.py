"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Normalize operator input: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, which is locale-independent and preserves character offsets."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at each use inside a higher-order function, even once per
    element. Binding it to a lambda variable keeps processing time linear on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, replacing any of the same name. It is evaluated only once."""
    field_names = df.select(struct_col).schema[0].dataType.names
    replaced_names = {name.lower() for name in field_names}
    other_cols = [
        as_column(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct_col)))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(
        as_column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as a schema string."""
    return df.schema[name].dataType.simpleString()
