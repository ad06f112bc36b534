"""Detect raw string values that cleaning silently parses as null, zero or the wrong number."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions import lenient, parsing
from filingdesk.functions.common import as_column
from filingdesk.functions.states import (
    category_from_mask,
    has_filing_date,
    item_state,
    aggregate_state_mask,
)
from filingdesk.operators.cleaning import bind_roles, clean_items, filter_status
from filingdesk.operators.joins import join_lookup
from filingdesk.spec import DEFAULT_SPEC, TOTAL_TYPE, ReportSpec
from filingdesk.storage.scratch import materialize


def parse_loss_profile(raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Count null, blank, parsed and unparseable values in accepted rows, per file and column."""
    parsed_by_role = {
        "invoice_no": parsing.parse_document_no(F.col("invoice_no")),
        "patient_no": parsing.parse_document_no(F.col("patient_no")),
        "amount": parsing.try_parse_amount(F.col("amount")),
        "account_no": parsing.parse_document_no(F.col("account_no")),
        "filing_date": parsing.normalize_date(
            F.col("filing_date"), marker=spec.blank_date
        ),
    }
    outcomes, profiles = {}, []
    for role, parsed_value in parsed_by_role.items():
        raw_value = F.col(role)
        is_blank = raw_value.rlike(r"\A\s*+\z")
        if role == "filing_date":
            is_blank |= raw_value.contains(spec.blank_date)
        outcomes[role] = (
            F.when(raw_value.isNull(), "null")
            .when(parsed_value.isNotNull(), "read")
            .when(is_blank, "blank")
            .otherwise("lost")
        )
        profiles.append(_count_parse_outcomes(F.col(role), spec.columns[role]))
    return (
        filter_status(bind_roles(raw, spec), spec)
        .withColumns(outcomes)
        .groupBy("source_file")
        .agg(F.array(*profiles).alias("profiles"))
        .select("source_file", F.inline("profiles"))
    )


def misread_amounts(raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Find amounts misparsed because of thousands separators or a currency symbol.

    Each row includes the intended amount.
    """
    amount_col = spec.columns["amount"]
    raw_amount = as_column(amount_col)
    return (
        clean_items(raw, replace(spec, carry=(amount_col,)))
        .select(
            *spec.order,
            raw_amount,
            "amount",
            lenient.parse_grouped_amount(raw_amount).alias("intended_amount"),
        )
        .withColumn(
            "difference", (F.col("intended_amount") - F.col("amount")).cast(TOTAL_TYPE)
        )
        .filter(F.col("difference") != 0)
    )


def recoverable_filing_dates(
    raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find items classified as unfiled only because of their filing date format.

    ``new_category`` is the invoice's category if all of its recoverable items counted as filed.
    """
    date_col = spec.columns["filing_date"]
    items = clean_items(raw, replace(spec, carry=(date_col,))).withColumn(
        "recovered_date",
        F.when(~has_filing_date(), lenient.parse_lenient_date(as_column(date_col))),
    )
    is_recovered = F.col("recovered_date").isNotNull()
    new_state = item_state(filed=has_filing_date() | is_recovered)
    affected_invoices = materialize(
        items.groupBy(*spec.key)
        .agg(
            category_from_mask(aggregate_state_mask()).alias("category"),
            category_from_mask(aggregate_state_mask(new_state)).alias("new_category"),
            F.bool_or(is_recovered).alias("affected"),
        )
        .filter("affected")
    )
    return join_lookup(
        items.filter(is_recovered), affected_invoices, spec.key, spread_by=spec.order
    ).select(
        *spec.order,
        *spec.key,
        as_column(date_col),
        "recovered_date",
        "category",
        "new_category",
    )


def _count_parse_outcomes(outcome: Column, column_name: str) -> Column:
    parse_failed = outcome == "lost"
    return F.struct(
        F.lit(column_name).alias("column_name"),
        *[
            F.count_if(outcome == kind).alias(f"n_{kind}")
            for kind in ("null", "blank", "read")
        ],
        F.count_if(parse_failed).alias("n_lost"),
        (F.count_if(parse_failed) / F.count("*")).alias("lost_share"),
        F.min(F.when(parse_failed, F.col("source_row"))).alias("first_lost_row"),
    )
