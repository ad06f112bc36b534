"""Check that every invoice is counted in exactly one category."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import (
    sum_columns,
    any_null,
    count_sum,
    map_literal_values,
    money_sum,
)
from filingdesk.functions.states import category_from_mask, aggregate_state_mask
from filingdesk.layout import CATEGORIES, MIXED
from filingdesk.operators.invoices import invoice_summary
from filingdesk.spec import DEFAULT_SPEC, ReportSpec

log = logging.getLogger(__name__)


def category_counts(invoices: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row with the invoice count for each of the five categories, including zeros."""
    counts = _count_categories(invoices.withColumn("n_invoices", F.lit(1)))
    return _unpivot_category_counts(counts, spec)


def reconcile_categories(
    items: DataFrame,
    spec: ReportSpec = DEFAULT_SPEC,
    invoices: DataFrame | None = None,
    scope: Sequence[str] = (),
    counted: bool = False,
) -> DataFrame:
    """Reconcile the five category counts and their sum against an independent invoice count.

    ``invoices`` has one row per invoice and category, such as the summary rows of a written
    report. If ``counted`` is true, it holds pre-aggregated counts in ``n_invoices`` instead. If it
    is omitted, categories are derived from ``items``. ``scope`` lists the columns that partition
    the items into separate reports, each of which gets five rows.
    """
    key = [*scope, *spec.key]
    if invoices is None:
        invoices = items.groupBy(*key).agg(
            category_from_mask(aggregate_state_mask()).alias("category")
        )
    if not counted:
        invoices = invoices.withColumn("n_invoices", F.lit(1))
    distinct_invoices = (
        items.select(*key)
        .distinct()
        .select(*scope, F.lit(None).cast("string"), F.lit(1))
    )
    counts = _count_categories(
        invoices.select(*scope, "category", "n_invoices").union(distinct_invoices),
        scope,
    )
    reconciled = counts.withColumn("classified", sum_columns(CATEGORIES)).withColumn(
        "balanced", F.col("total") == F.col("classified")
    )
    return _unpivot_category_counts(
        reconciled, spec, "total", "classified", "balanced", *scope
    )


def reconcile_unmatched_nulls(
    items: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Reconcile the counts as if T5 were computed with an anti join that is not null-safe.

    A non-mixed invoice with a null in its key is then counted in both its own category and T5.
    The single output row also includes the count and total amount of these double-counted invoices.
    """
    category = F.col("category")
    is_double_counted = (category != MIXED) & any_null(spec.key)
    conditions = {f"invoices_{name.lower()}": category == name for name in CATEGORIES}
    conditions["invoices_t5"] |= is_double_counted
    classified = sum_columns(map(F.count_if, conditions.values()))
    return invoice_summary(items, spec, first=()).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        F.count("*").alias("total"),
        classified.alias("classified"),
        (classified == F.count("*")).alias("balanced"),
        F.count_if(is_double_counted).alias("n_double_counted"),
        money_sum(where=is_double_counted).alias("double_counted_amount"),
    )


def warn_if_unbalanced(total: int, classified: int) -> None:
    """Log a warning if the counts differ. A mismatch never fails the job."""
    if total != classified:
        log.warning(
            "The categories add up to %d invoices, but there are %d.", classified, total
        )


def _count_categories(invoices: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum ``n_invoices`` into one column per category, with null categories in ``total``."""
    category = F.col("category")
    return invoices.groupBy(*scope).agg(
        *[count_sum("n_invoices", category == name).alias(name) for name in CATEGORIES],
        count_sum("n_invoices", category.isNull()).alias("total"),
    )


def _unpivot_category_counts(
    counts: DataFrame, spec: ReportSpec, *id_cols: str
) -> DataFrame:
    label = map_literal_values("category", spec.layout.category_labels)
    return counts.unpivot(
        list(id_cols), list(CATEGORIES), "category", "n_invoices"
    ).select("category", label.alias("label"), "n_invoices", *id_cols)
