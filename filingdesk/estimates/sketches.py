"""Approximate distinct counts, quantiles and heavy hitters using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import hash_columns
from filingdesk.operators.invoices import classify_items
from filingdesk.spec import AMOUNT_TYPE, INVOICE_KEY
from filingdesk.storage.scratch import materialize

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14
# A quantile's rank error is at most the item count divided by this value.
QUANTILE_ACCURACY = 2_000
# An invoice key is a heavy hitter if it accounts for more than this share of all items.
HEAVY_HITTER_SHARE = 0.002
# Below this, a six-decimal amount has at most 15 digits and round-trips through a double.
_EXACT_AS_DOUBLE = 1e9


def monthly_sketches(items: DataFrame) -> DataFrame:
    """Build the item count and two mergeable HLL sketches per objection month (null if undated)."""
    return items.groupBy(F.trunc("objection_date", "month").alias("month")).agg(
        F.count("*").alias("n_items"),
        F.hll_sketch_agg(hash_columns(*INVOICE_KEY), REGISTER_BITS).alias("invoices"),
        F.hll_sketch_agg("patient_no", REGISTER_BITS).alias("patients"),
    )


def period_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct invoices and patients by month, year and all."""
    month = F.col("month").cast("string")
    dated = F.array(
        F.substring_index(month, "-", 2), F.substring_index(month, "-", 1), F.lit("all")
    )
    periods = F.when(month.isNull(), F.lit(["undated", "all"])).otherwise(dated)
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_items").alias("n_items"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("invoices", "patients")
            ],
        )
    )


def amount_quantiles(
    items: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate amount percentiles per category. Each result is an observed amount."""
    amounts = classify_items(items).select("category", "amount")
    value = F.col("amount").cast("double")
    estimate = F.col("estimate")
    sketch = F.percentile_approx(
        value, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    estimates = materialize(
        amounts.groupBy("category")
        .agg(F.count("*").alias("n_items"), sketch.alias("estimates"))
        .select(
            "category",
            F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates")).alias(
                "percent", "estimate"
            ),
            "n_items",
        )
    )
    group_cols = ["category", "percent", "n_items"]
    if estimates.filter(F.abs(estimate) >= _EXACT_AS_DOUBLE).isEmpty():
        return estimates.select(
            *group_cols, estimate.cast(AMOUNT_TYPE).alias("approx_amount")
        )
    # The sketch stores doubles, so join back to recover the full precision of very large amounts.
    matches = amounts.withColumn("estimate", value).join(
        F.broadcast(estimates), ["category", "estimate"]
    )
    return matches.groupBy(*group_cols).agg(F.min("amount").alias("approx_amount"))


def heavy_invoices(
    items: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find invoice keys with more than ``min_share`` of all items, without shuffling other keys.

    A frequent-items sketch, with a count error of at most a quarter of that share, yields up to
    ``2 / min_share`` candidates, including every heavy hitter. A second scan counts only those.
    """
    key_hash = hash_columns(*INVOICE_KEY)
    n_candidates = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k", key_hash, F.lit(n_candidates), F.lit(7 * n_candidates)
    )
    top_k, n_items = items.agg(sketch, F.count("*")).first()
    candidates = [
        value for value, estimate in top_k if estimate > n_items * min_share / 2
    ]
    invoice = F.when(key_hash.isin(candidates), F.struct(*INVOICE_KEY)).alias("invoice")
    return (
        items.groupBy(invoice)
        .agg(F.count("*").alias("approx_items"))
        .withColumn("total_items", F.sum("approx_items").over(Window.partitionBy()))
        .filter(
            F.isnotnull("invoice")
            & (F.col("approx_items") > F.col("total_items") * min_share)
        )
        .select("invoice.*", "approx_items", "total_items")
    )
