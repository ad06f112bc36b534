"""Reproducible sampling for manual and financial audits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import hash_columns
from filingdesk.operators.invoices import invoice_summary
from filingdesk.operators.joins import join_lookup, join_on_key
from filingdesk.operators.windows import with_window_measures, running_sum
from filingdesk.spec import AMOUNT_TYPE, INVOICE_KEY, ITEM_ID, TOTAL_TYPE
from filingdesk.storage.scratch import materialize

SAMPLES_PER_STRATUM = 25
SAMPLING_START = 5_000_000
SAMPLING_INTERVAL = 10_000_000


def audit_sample(
    items: DataFrame, per_stratum: int = SAMPLES_PER_STRATUM, seed: int = 1
) -> DataFrame:
    """Sample invoices uniformly within each stratum of category and objection year.

    Selection uses a seeded hash of the key, so it is independent of partitioning and row order.
    ``weight`` is the number of invoices that each sampled invoice represents.
    """
    strata_cols = ["category", "objection_year"]
    invoices = materialize(
        invoice_summary(items, first=["objection_date"]).select(
            *INVOICE_KEY,
            "category",
            F.year("objection_date").alias("objection_year"),
            "amount",
        )
    )
    sort_hash = F.xxhash64(F.lit(seed), hash_columns(*INVOICE_KEY))
    rank = F.row_number().over(
        Window.partitionBy(*strata_cols).orderBy(sort_hash, *INVOICE_KEY)
    )
    sample = (
        invoices.withColumn("draw", rank)
        .filter(F.col("draw") <= per_stratum)
        .drop("draw")
    )
    # Safe to broadcast: there are at most five strata per calendar year.
    strata_sizes = F.broadcast(
        invoices.groupBy(*strata_cols).agg(F.count("*").alias("n_stratum"))
    )
    weight = F.col("n_stratum") / F.least("n_stratum", F.lit(per_stratum))
    return join_on_key(sample, strata_sizes, strata_cols).withColumn("weight", weight)


def get_sampled_items(items: DataFrame, sample: DataFrame) -> DataFrame:
    """Return all items of the invoices in a stored sample."""
    return join_lookup(items, sample.select(*INVOICE_KEY), INVOICE_KEY)


def monetary_unit_sample(
    items: DataFrame,
    start: int | Decimal = SAMPLING_START,
    interval: int | Decimal = SAMPLING_INTERVAL,
) -> DataFrame:
    """Select the items at which the running total of positive amounts reaches a selection point.

    Points occur at ``start`` and every ``interval`` after it, so an item's selection probability
    is proportional to its amount. ``n_points`` counts the points that fall within the item.
    """
    if start <= 0 or interval <= 0:
        raise ValueError("start and interval must be positive")
    offset, step = (F.lit(value).cast(AMOUNT_TYPE) for value in (start, interval))

    def count_points(total: Column) -> Column:
        return F.when(total < offset, 0).otherwise(
            F.call_function("div", total - offset, step) + 1
        )

    amount = F.col("amount")
    running_total = F.col("running_amount")
    totals = with_window_measures(
        items.select(*ITEM_ID, *INVOICE_KEY, "amount"),
        [],
        ITEM_ID,
        running_amount=running_sum(F.when(amount > 0, amount)),
    )
    since_last_point = F.when(running_total >= offset, (running_total - offset) % step)
    return (
        totals.filter(since_last_point < amount)
        .withColumn("running_amount", running_total.cast(TOTAL_TYPE))
        .withColumn(
            "n_points",
            count_points(running_total) - count_points(running_total - amount),
        )
    )
