"""Link invoice records across exports despite inconsistent case, nulls or typos in their keys.

1. Records with the same complete key after trimming and uppercasing the series form one unit.
2. A unit's candidates are the higher-ranked units (by ``strength``) that match it on two key
   columns and, in the third, differ by a single typo or supply a missing value.
3. The Fellegi-Sunter model ("A Theory for Record Linkage", 1969) converts agreement on payer and
   dates into a match probability. It is fitted without labels by expectation maximization (EM).
   Different patients on one printed invoice agree on all of these fields, so a patient number that
   also occurs on other invoices is treated as unlikely to be a typo.
4. Each unit links to its most likely candidate, and a cluster takes its top-ranked unit's key.

Blocking avoids enumerating all candidate pairs. Units are blocked on a key variant combined with
each subset of the comparison columns, and compared only with the top-ranked unit of each block.
Any values a unit shares with a candidate are also shared with one of those top-ranked units, so the
best match is never missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import (
    sum_columns,
    any_null,
    hash_columns,
    map_literal_values,
)
from filingdesk.functions.parsing import strip_whitespace
from filingdesk.models.features import payer_id
from filingdesk.operators.components import connected_components
from filingdesk.operators.joins import join_lookup, join_salted, order_keys_strings_last
from filingdesk.spec import INVOICE_KEY, ITEM_ID
from filingdesk.storage.files import HadoopPath
from filingdesk.storage.scratch import materialize

COMPARISON_COLUMNS = ("payer", "objection_date", "response_date")
KEY_DIFFERENCE_TYPES = [
    f"{error_type} {column}"
    for error_type in ("missing", "mistyped")
    for column in INVOICE_KEY
]

# These agreement rates initialize EM and act as a prior with a pseudo-count of ten pairs.
_PRIOR_AGREEMENT = {"same": 0.9, "other": 0.1}
_PRIOR_PAIRS = 10
_FIT_ITERATIONS = 200


def link_invoice_records(
    items: DataFrame, folder: str, min_probability: float = 0.6
) -> DataFrame:
    """Return one row per origin and invoice key in consolidated ``items`` with its ``linked_`` key.

    ``difference`` and ``probability`` describe the link chosen by the model, and are null if there
    is none. ``n_records`` is the cluster size. The model is saved in ``folder``.
    """
    records = materialize(_build_invoice_records(items))
    units = materialize(_build_linkage_units(records))
    pairs = materialize(_with_other_invoice_count(_candidate_pairs(units), units))
    model = _fit_linkage_model(pairs)
    HadoopPath(items.sparkSession, f"{folder}/model.json").write_json(model)

    rank_window = Window.partitionBy("unit").orderBy(F.desc("probability"), "partner")
    links = materialize(
        pairs.withColumn(
            "probability", _match_probability(model) / F.expr("n_rivals + n_elsewhere")
        )
        .filter(F.col("probability") >= min_probability)
        .withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") == 1)
        .select("unit", "partner", "difference", "probability")
    )
    roots = connected_components(links.select("unit", "partner")).toDF("unit", "root")
    resolved = (
        units.join(_summarize_clusters(units, roots), "unit", "left")
        .join(links, "unit", "left")
        .withColumn("strongest", F.coalesce("strongest", "strength"))
        .withColumn("n_records", F.coalesce("n_linked", "n_records"))
        .drop(*COMPARISON_COLUMNS)
    )
    return join_salted(
        records, resolved, ["unit"], spread_by=["origin", "series"]
    ).select(
        "origin",
        *INVOICE_KEY,
        "n_items",
        *[F.col(f"strongest.{name}").alias(f"linked_{name}") for name in INVOICE_KEY],
        "difference",
        "probability",
        "n_records",
    )


def _summarize_clusters(units: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the cluster's top-ranked unit and size for each of the few units that are linked."""
    root_units = roots.select(F.col("root").alias("unit"), "root").distinct()
    members = materialize(
        units.join(roots.union(root_units), "unit").drop(*COMPARISON_COLUMNS)
    )
    clusters = members.groupBy("root").agg(
        F.max("strength").alias("strongest"), F.sum("n_records").alias("n_linked")
    )
    return join_salted(
        members.select("unit", "root"), clusters, ["root"], spread_by=["unit"]
    )


def _build_invoice_records(items: DataFrame) -> DataFrame:
    """Aggregate invoices per origin. Incomplete keys are too ambiguous to merge across origins."""
    series = F.nullif(F.upper(strip_whitespace(F.col("series"))), F.lit(""))
    normalized_key = ["tidy_series", *INVOICE_KEY[1:]]
    unit_key = F.struct(
        *normalized_key,
        F.when(any_null(normalized_key), F.col("origin")).alias("origin"),
    )
    first_item = F.min(F.struct(*ITEM_ID, "entity", "objection_date", "response_date"))
    return (
        items.groupBy(*order_keys_strings_last(items, INVOICE_KEY), "origin")
        .agg(F.count("*").alias("n_items"), first_item.alias("first"))
        .select(
            "origin", *INVOICE_KEY, "n_items", "first.*", series.alias("tidy_series")
        )
        .withColumns({"payer": payer_id(), "unit": F.unhex(F.md5(F.to_json(unit_key)))})
        .drop(*ITEM_ID, "entity")
    )


def _build_linkage_units(records: DataFrame) -> DataFrame:
    """Aggregate records into units, ranked by complete key, then most items, then fewest digits."""
    n_digits = sum_columns(
        F.length(F.col(name).cast("string")) for name in INVOICE_KEY[1:]
    )
    rank_key = F.struct(
        (~any_null(INVOICE_KEY)).alias("complete"),
        "n_items",
        (-n_digits).alias("brevity"),
        *INVOICE_KEY,
        "unit",
    )
    return (
        records.groupBy("unit", F.col("tidy_series").alias("series"), *INVOICE_KEY[1:])
        .agg(
            F.sum("n_items").alias("n_items"),
            F.count("*").alias("n_records"),
            F.max(F.struct("n_items", *COMPARISON_COLUMNS)).alias("largest"),
        )
        .select("unit", "n_records", rank_key.alias("strength"), "largest.*")
        .drop("n_items")
    )


def _candidate_pairs(units: DataFrame) -> DataFrame:
    """Pair each unit with the top-ranked unit in each of its blocks and flag field agreement.

    ``n_rivals`` counts the complete units that could equally well supply a missing key value.
    ``patient_no`` is the number that the link would treat as a typo. It is null if the two differ
    only by the trailing zero that ``.0`` adds, because that error does recur across invoices.
    """
    blocking_keys = F.array(*[_blocking_key(name) for name in INVOICE_KEY])
    key_blocks = _filter_linkable_blocks(
        units.select(
            "unit", "strength", *COMPARISON_COLUMNS, F.inline(blocking_keys)
        ).filter(F.isnotnull("group"))
    )
    variant_blocks = _filter_linkable_blocks(
        key_blocks.withColumn("variant", F.explode(_deletion_variants(F.col("text"))))
        .withColumns(
            {"group": hash_columns("group", "variant"), "is_gap": F.isnull("variant")}
        )
        .drop("text", "variant"),
        needs=~F.col("is_gap") | ~F.col("strength.complete"),
    )
    subset_keys = [
        hash_columns(
            "group",
            *[
                F.when(F.lit(included), F.col(name))
                for name, included in zip(COMPARISON_COLUMNS, mask)
            ],
        )
        for mask in product([False, True], repeat=len(COMPARISON_COLUMNS))
    ]
    blocks = variant_blocks.withColumn(
        "group", F.explode(F.array_distinct(F.array(*subset_keys)))
    )
    representatives = (
        blocks.filter("strength.complete")
        .groupBy("group")
        .agg(
            F.max(F.struct("strength", *COMPARISON_COLUMNS)).alias("leader"),
            F.count("*").alias("n"),
        )
    )
    is_missing = F.col("is_gap")
    error_type = F.when(is_missing, "missing").otherwise("mistyped")
    units_to_match = blocks.filter(is_missing != F.col("strength.complete"))
    patient_no = F.col("strength.patient_no")
    partner_patient_no = F.col("leader.strength.patient_no")
    has_extra_zero = [
        F.try_multiply(a, F.lit(10)).eqNullSafe(b)
        for a, b in [(patient_no, partner_patient_no), (partner_patient_no, patient_no)]
    ]
    suspect_patient_no = F.when(
        (patient_no != partner_patient_no) & ~has_extra_zero[0] & ~has_extra_zero[1],
        patient_no,
    )
    return (
        join_salted(units_to_match, representatives, ["group"], spread_by=["unit"])
        .filter(F.col("unit") != F.col("leader.strength.unit"))
        .groupBy(
            "unit",
            F.col("leader.strength.unit").alias("partner"),
            F.concat_ws(" ", error_type, "column").alias("difference"),
            suspect_patient_no.alias("patient_no"),
            *[
                (F.col(name) == F.col(f"leader.{name}")).alias(name)
                for name in COMPARISON_COLUMNS
            ],
        )
        .agg(F.min(F.when(is_missing, F.col("n")).otherwise(1)).alias("n_rivals"))
    )


def _with_other_invoice_count(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``n_elsewhere``, the count of other invoice numbers with the suspect patient number."""
    n_other_invoices = F.greatest(F.count_distinct("strength.invoice_no") - 1, F.lit(0))
    patient_counts = units.groupBy("strength.patient_no").agg(
        n_other_invoices.alias("n_elsewhere")
    )
    non_null_patients = patient_counts.filter(F.isnotnull("patient_no"))
    joined = join_salted(
        materialize(pairs),
        non_null_patients,
        ["patient_no"],
        "left",
        spread_by=["unit"],
    )
    return joined.fillna(0, ["n_elsewhere"])


def _blocking_key(column: str) -> Column:
    """Return one key column as a string, with a blocking key hashed from the other two."""
    other_cols = [f"strength.{name}" for name in INVOICE_KEY if name != column]
    return F.struct(
        F.lit(column).alias("column"),
        F.col(f"strength.{column}").cast("string").alias("text"),
        F.when(~any_null(other_cols), F.xxhash64(F.lit(column), *other_cols)).alias(
            "group"
        ),
    )


def _deletion_variants(text: Column) -> Column:
    """Return hashes of the text and its single-character deletions, plus null for a missing value.

    Two strings share a variant if one character was inserted, deleted, substituted or moved.
    """
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    variants = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(text, F.lit(""), pos, 1))
    )
    null_variant = F.array(F.lit(None).cast("bigint"))
    return F.coalesce(F.array_union(null_variant, variants), null_variant)


def _filter_linkable_blocks(df: DataFrame, needs: Column | None = None) -> DataFrame:
    """Drop blocks that cannot yield a link: singletons and those with no row matching ``needs``."""
    is_linkable = (
        F.count("*") > 1 if needs is None else (F.count("*") > 1) & F.bool_or(needs)
    )
    linkable_blocks = (
        df.groupBy("group").agg(is_linkable.alias("worthwhile")).filter("worthwhile")
    )
    linkable_keys = materialize(linkable_blocks.select("group"))
    return materialize(join_lookup(df, linkable_keys, ["group"], spread_by=["unit"]))


def _fit_linkage_model(pairs: DataFrame) -> dict:
    """Estimate agreement rates for matches and non-matches, and a match prior per difference type.

    EM needs only the frequency of each agreement pattern, so at most 162 rows are collected.
    """
    patterns = (
        pairs.groupBy("difference", *COMPARISON_COLUMNS)
        .count()
        .orderBy("difference", *COMPARISON_COLUMNS)
    )
    rows = patterns.collect()
    counts = np.array([row["count"] for row in rows], dtype=float)
    type_ids = np.array(
        [KEY_DIFFERENCE_TYPES.index(row.difference) for row in rows], dtype=int
    )
    agrees, disagrees = (
        np.array(
            [[row[name] is value for name in COMPARISON_COLUMNS] for row in rows],
            dtype=float,
        ).reshape(len(rows), len(COMPARISON_COLUMNS))
        for value in (True, False)
    )
    rates = {
        label: np.full(len(COMPARISON_COLUMNS), rate)
        for label, rate in _PRIOR_AGREEMENT.items()
    }
    match_priors = np.full(len(KEY_DIFFERENCE_TYPES), 0.5)
    for _ in range(_FIT_ITERATIONS):
        agree_weights, disagree_weights = _match_weights(rates["same"], rates["other"])
        odds = np.exp(
            _log_odds(match_priors)[type_ids]
            + agrees @ agree_weights
            + disagrees @ disagree_weights
        )
        expected_counts = {
            "same": counts * odds / (1 + odds),
            "other": counts / (1 + odds),
        }
        for label, n in expected_counts.items():
            n_agreements = n @ agrees + _PRIOR_PAIRS * _PRIOR_AGREEMENT[label]
            rates[label] = n_agreements / (n @ (agrees + disagrees) + _PRIOR_PAIRS)
        n_matches, n_pairs = (
            np.bincount(type_ids, n, len(KEY_DIFFERENCE_TYPES))
            for n in (expected_counts["same"], counts)
        )
        match_priors = (n_matches + 1) / (n_pairs + 2)
    return {
        "compared": COMPARISON_COLUMNS,
        "shares": dict(zip(KEY_DIFFERENCE_TYPES, match_priors)),
    } | {label: rate.tolist() for label, rate in rates.items()}


def _match_probability(model: dict) -> Column:
    prior_log_odds = {
        diff_type: float(_log_odds(prior))
        for diff_type, prior in model["shares"].items()
    }
    field_weights = [
        F.when(F.col(name), float(agree_weight))
        .when(~F.col(name), float(disagree_weight))
        .otherwise(0.0)
        for name, agree_weight, disagree_weight in zip(
            COMPARISON_COLUMNS, *_match_weights(model["same"], model["other"])
        )
    ]
    return 1 / (
        1
        + F.exp(
            -sum_columns(
                [map_literal_values("difference", prior_log_odds), *field_weights]
            )
        )
    )


def _match_weights(
    m_probs: Sequence[float], u_probs: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each field's agreement and disagreement weights, which add to the match log odds."""
    m_probs = np.asarray(m_probs)
    u_probs = np.asarray(u_probs)
    return np.log(m_probs / u_probs), np.log((1 - m_probs) / (1 - u_probs))


def _log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))
