"""Filter whole groups of rows, such as the items of an invoice.

``row_id`` names the columns that identify a row within its group, used to salt skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import any_null
from filingdesk.operators.joins import join_lookup
from filingdesk.spec import INVOICE_KEY, ITEM_ID
from filingdesk.storage.scratch import materialize


def all_in_group(
    rows: DataFrame,
    condition: Column,
    flag: str,
    key: Sequence[str] = INVOICE_KEY,
    row_id: Sequence[str] = ITEM_ID,
) -> DataFrame:
    """Add a ``flag`` column that is true if no row in the group fails ``condition``.

    Rows for which the condition is null are ignored, so a group of only such rows passes.
    """
    return _flag_absent(rows, rows.filter(~condition), flag, key, row_id)


def keep_flagged(rows: DataFrame, flag: str) -> DataFrame:
    """Keep the rows whose ``flag`` is true, and drop that column."""
    return rows.filter(F.col(flag)).drop(flag)


def pure_groups(
    rows: DataFrame,
    condition: Column,
    key: Sequence[str] = INVOICE_KEY,
    row_id: Sequence[str] = ITEM_ID,
) -> DataFrame:
    """Return all rows of the groups in which ``condition`` is true or null for every row."""
    return keep_flagged(all_in_group(rows, condition, "_pure", key, row_id), "_pure")


def union_keys(
    tables: Iterable[DataFrame], key: Sequence[str] = INVOICE_KEY
) -> DataFrame:
    """Union the key columns of several tables without deduplicating."""
    return reduce(DataFrame.unionByName, [table.select(*key) for table in tables])


def residual_items(
    rows: DataFrame,
    excluded_keys: DataFrame,
    key: Sequence[str] = INVOICE_KEY,
    null_safe: bool = True,
    row_id: Sequence[str] = ITEM_ID,
) -> DataFrame:
    """Return the rows whose key is not in ``excluded_keys``.

    Without ``null_safe``, a key containing a null never matches, as in a plain anti join, so its
    rows are kept even if it is excluded. The added ``unclaimed`` column is false for those rows.
    """
    flagged = _flag_absent(rows, excluded_keys, "unclaimed", key, row_id)
    return flagged.filter(
        F.col("unclaimed") if null_safe else F.col("unclaimed") | any_null(key)
    )


def _flag_absent(
    rows: DataFrame,
    lookup: DataFrame,
    flag: str,
    key: Sequence[str],
    row_id: Sequence[str],
) -> DataFrame:
    """Add a ``flag`` column that is true if the row's key is absent from ``lookup``."""
    lookup_keys = materialize(lookup.select(*key).distinct()).withColumn(
        flag, F.lit(False)
    )
    return join_lookup(rows, lookup_keys, key, "left", row_id).fillna(True, [flag])
