"""Profile the rows rejected by the status filter and its effect on invoice categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import count_sum, money_sum
from filingdesk.functions.lenient import normalize_code
from filingdesk.functions.states import category_from_mask, aggregate_state_mask
from filingdesk.operators.cleaning import bind_roles, is_accepted, parse_items
from filingdesk.operators.invoices import with_state
from filingdesk.spec import DEFAULT_SPEC, ReportSpec, require_columns


def rejected_rows(raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the raw rows rejected by the status filter, unchanged."""
    require_columns(raw, spec.columns.values())
    return raw.filter(~is_accepted(spec.columns["status"], spec))


def rejected_status_profile(
    raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Summarize rows, files and amounts per rejected status, with any likely accepted code."""
    normalized = normalize_code(F.col("status"))
    return (
        parse_items(bind_roles(rejected_rows(raw, spec), spec), spec)
        .groupBy("status")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            money_sum().alias("amount"),
        )
        .withColumn("likely_status", F.when(is_accepted(normalized, spec), normalized))
    )


def status_filter_effect(raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Count invoices by their category with and without the status filter.

    Invoices with no accepted items have the category ``none``.
    """
    accepted = is_accepted("status", spec)
    state = F.col("state")
    return (
        with_state(parse_items(bind_roles(raw, spec), spec))
        .groupBy(*spec.key)
        .agg(
            aggregate_state_mask(F.when(accepted, state)).alias("accepted_states"),
            aggregate_state_mask(state).alias("all_states"),
            F.count_if(~accepted).alias("n_rejected"),
            F.sum(F.when(~accepted, F.col("amount"))).alias("amount"),
        )
        .groupBy(
            F.coalesce(category_from_mask("accepted_states"), F.lit("none")).alias(
                "category"
            ),
            category_from_mask("all_states").alias("unfiltered_category"),
        )
        .agg(
            F.count("*").alias("n_invoices"),
            count_sum("n_rejected").alias("n_rejected_items"),
            money_sum().alias("rejected_amount"),
        )
    )
