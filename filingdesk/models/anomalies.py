"""Rank invoices by anomaly score relative to their payer.

Each invoice has four features, each a pair of binned values. Bin frequencies are estimated per
payer. A feature's score is its surprisal (negative log probability) minus the payer's baseline
surprisal. This follows Goldstein and Dengel, "Histogram-based Outlier Score" (2012).

Each payer's counts are smoothed toward the global distribution according to its number of distinct
bins (Witten and Bell, "The Zero-Frequency Problem", 1991). Small or highly variable payers are thus
scored mostly against the global distribution, and large, consistent payers against their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import sum_columns
from filingdesk.functions.states import aggregate_state_mask
from filingdesk.models.features import signed_log_bin, payer_id
from filingdesk.operators.invoices import invoice_summary
from filingdesk.operators.joins import join_lookup
from filingdesk.operators.windows import with_window_measures, row_number
from filingdesk.spec import DATE_ROLES, DEFAULT_SPEC, ReportSpec
from filingdesk.storage.scratch import materialize

ANOMALY_FEATURES = ("amount", "delays", "statuses", "period")

_NULL_BIN = -999


def bin_invoice_features(
    items: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each invoice with its ``payer`` and its ``ANOMALY_FEATURES`` bin IDs in ``cells``."""
    status_no = F.array_position(F.lit(list(spec.statuses)), F.col("status")).cast(
        "int"
    )
    invoices = invoice_summary(
        items,
        spec,
        first=["entity", *DATE_ROLES],
        states=aggregate_state_mask(F.col("state")),
        statuses=aggregate_state_mask(status_no),
    )
    response_days, filing_days = (
        F.datediff(end, "objection_date") for end in DATE_ROLES[1:]
    )
    amount_per_item = F.col("amount").cast("double") / F.col("n_items")
    feature_pairs = {
        "amount": (
            signed_log_bin(amount_per_item, 0.5),
            signed_log_bin(F.col("n_items"), 0.5),
        ),
        "delays": (signed_log_bin(response_days), signed_log_bin(filing_days)),
        "statuses": (F.col("statuses"), F.col("states")),
        "period": (F.year("objection_date"), F.isnull("filing_date").cast("int")),
    }
    bin_ids = F.array(
        *[_bin_id(feature, *feature_pairs[feature]) for feature in ANOMALY_FEATURES]
    )
    extra_cols = [
        name for name in ("entity", "category", "amount") if name not in spec.key
    ]
    return invoices.select(
        *spec.key, *extra_cols, payer_id().alias("payer"), bin_ids.alias("cells")
    )


def fit_surprisal_scores(binned_invoices: DataFrame) -> DataFrame:
    """Build a map from bin ID to surprisal score for each payer.

    Counts are leave-one-out. Bins are pairs of logarithms, bitmasks and years, so their cardinality
    does not grow with the data. This bounds the size of the windows, the broadcast and the maps.
    """
    counts = (
        binned_invoices.select("payer", F.posexplode("cells").alias("aspect", "cell"))
        .groupBy("payer", "aspect", "cell")
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    payer_window = Window.partitionBy("payer", "aspect")
    global_probs = (
        counts.groupBy("aspect", "cell")
        .agg(F.sum(n).alias("n"))
        .select(
            "cell",
            ((n - 0.5) / F.sum(n).over(Window.partitionBy("aspect"))).alias("overall"),
        )
    )
    n_invoices = F.sum(n).over(payer_window)
    n_bins = F.count("*").over(payer_window)
    smoothed_prob = (n - 1 + n_bins * F.col("overall")) / (n_invoices - 1 + n_bins)
    # Use the surprisal of the payer's most likely bin as baseline: small samples do not inflate it.
    baseline_prob = F.greatest(F.max("chance").over(payer_window), F.lit(0.1))
    return (
        counts.join(F.broadcast(global_probs), "cell")
        .withColumn("chance", smoothed_prob)
        .select(
            "payer",
            F.struct("cell", F.log(baseline_prob / F.col("chance"))).alias("entry"),
        )
        .groupBy("payer")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("surprises"))
    )


def rank_invoices(
    binned_invoices: DataFrame,
    surprisal_scores: DataFrame,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rank invoices by total surprisal (``score``), with the top-scoring feature as ``reason``."""
    feature_scores = {
        f"{feature}_surprise": F.col("surprises")[F.col("cells")[index]]
        for index, feature in enumerate(ANOMALY_FEATURES)
    }
    max_position = F.array_position(
        F.array(*feature_scores), F.greatest(*feature_scores)
    ).cast("int")
    reason = F.element_at(F.lit(list(ANOMALY_FEATURES)), max_position)
    scored = materialize(
        join_lookup(binned_invoices, surprisal_scores, ["payer"], spread_by=spec.key)
        .withColumns(feature_scores)
        .withColumns({"score": sum_columns(feature_scores), "reason": reason})
        .drop("payer", "cells", "surprises")
    )
    with_sort_key = scored.withColumn("descending", -F.col("score"))
    ranked = with_window_measures(
        with_sort_key, [], ["descending", *spec.key], position=row_number()
    )
    return ranked.select("position", *scored.columns)


def _bin_id(feature: str, first: Column, second: Column) -> Column:
    parts = [F.coalesce(part, F.lit(_NULL_BIN)) for part in (first, second)]
    return F.xxhash64(F.lit(feature), *parts)
