"""Deterministic preview of the first rows of a large table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.spec import ITEM_ID, require_columns

log = logging.getLogger(__name__)


def preview(
    table: DataFrame,
    columns: Sequence[str],
    n_rows: int = 5,
    order: Sequence[str] = ITEM_ID,
) -> DataFrame:
    """Return the first ``n_rows`` by ``order``, numbered from 1, with the selected columns.

    Logs the types of the selected columns, and raises ``MissingColumnsError`` if any is missing.
    Each task keeps only its top ``n_rows``, which avoids a full sort.
    """
    require_columns(table, [*order, *columns])
    dtypes = dict(table.dtypes)
    log.info("Preview of %s", ", ".join(f"{name}: {dtypes[name]}" for name in columns))
    selected = [*order, *[name for name in columns if name not in order]]
    top_rows = table.select(*selected).orderBy(*order).limit(n_rows)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), *selected
    )
