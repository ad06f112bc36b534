"""Detect date order violations and amount outliers in cleaned items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import percentile_from_counts
from filingdesk.operators.joins import join_lookup
from filingdesk.operators.windows import with_window_measures, running_sum
from filingdesk.spec import DATE_ROLES, ITEM_ID, REPORT_DATE, TOTAL_TYPE
from filingdesk.storage.scratch import materialize

_QUARTILES = {"lower_quartile": 25, "upper_quartile": 75}

# Amounts span at most 80 powers of two, so a payer's histogram has at most 1,280 bins.
_BINS_PER_DOUBLING = 16


def date_order_violations(
    items: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return one row per item and violated date order rule, with the difference in days."""
    date_diffs = {
        "response_before_objection": F.datediff("objection_date", "response_date"),
        "filing_before_objection": F.datediff("objection_date", "filing_date"),
        "filing_before_response": F.datediff("response_date", "filing_date"),
        "future_date": F.datediff(F.greatest(*DATE_ROLES), F.lit(report_date)),
    }
    by_rule = items.withColumns(date_diffs).unpivot(
        list(ITEM_ID), list(date_diffs), "rule", "days_off"
    )
    return by_rule.filter(F.col("days_off") > 0)


def amount_outliers(
    items: DataFrame, min_items: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find items whose amount exceeds their payer's upper fence, ``Q3 + iqr_multiplier * IQR``.

    Only positive amounts are used, and payers with fewer than ``min_items`` of them are skipped.
    """
    amounts = items.filter(F.isnotnull("entity")).select(*ITEM_ID, "entity", "amount")
    q1, q3 = map(F.col, _QUARTILES)
    upper_fence = (q3 + iqr_multiplier * (q3 - q1)).cast(TOTAL_TYPE)
    fences = materialize(
        _quartiles(amounts, min_items).withColumn("fence", upper_fence)
    )
    return join_lookup(amounts, fences, ["entity"]).filter(
        F.col("amount") > F.col("fence")
    )


def _quartiles(amounts: DataFrame, min_items: int) -> DataFrame:
    """Compute exact quartiles of each payer's positive amounts without a full sort.

    A log-scale histogram identifies the bin containing each quartile and the number of amounts
    below that bin. Only the amounts in those bins are then ranked.
    """
    # log2 returns null for non-positive amounts.
    binned = amounts.withColumn("band", F.floor(F.log2("amount") * _BINS_PER_DOUBLING))
    payer_window = Window.partitionBy("entity")
    n_below = F.col("below")
    n_total = F.col("total")
    contains_q1, contains_q3 = (
        (n_below * 100 < n_total * percent)
        & ((n_below + F.col("n")) * 100 >= n_total * percent)
        for percent in _QUARTILES.values()
    )
    quartile_bins = materialize(
        binned.groupBy("entity", "band")
        .agg(F.count("band").alias("n"))
        .withColumn("below", F.sum("n").over(payer_window.orderBy("band")) - F.col("n"))
        .withColumn("total", F.sum("n").over(payer_window))
        .filter((n_total >= min_items) & (contains_q1 | contains_q3))
        .drop("n")
    )
    candidates = join_lookup(binned, quartile_bins, ["entity", "band"])
    frequencies = materialize(
        candidates.groupBy(*quartile_bins.columns, "amount").count()
    )
    return (
        with_window_measures(
            frequencies,
            ["entity", "band"],
            ["amount"],
            rank=running_sum(F.col("count")),
        )
        .withColumn("up_to", n_below + F.col("rank"))
        .groupBy("entity")
        .agg(
            *[
                percentile_from_counts("amount", "up_to", "total", percent).alias(name)
                for name, percent in _QUARTILES.items()
            ]
        )
    )
