"""Repair formatting errors found by the other checks and measure the impact on the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions import lenient, parsing
from filingdesk.functions.common import as_column, count_sum, money_sum
from filingdesk.operators.cleaning import clean_items, is_accepted
from filingdesk.operators.invoices import invoice_summary
from filingdesk.spec import DEFAULT_SPEC, ReportSpec, require_columns


def repair_items(raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Fix unambiguous formatting errors, returning a drop-in replacement for the raw export.

    Series and accepted statuses are trimmed and uppercased. Currency symbols and thousands
    separators are stripped from amounts. Filing dates in other formats are rewritten as midnight
    timestamps. Only string columns are modified. The ``repairs`` column holds a comma-separated
    list of the roles changed in each row.
    """
    require_columns(raw, spec.columns.values())
    repair_fns = {
        "series": _repair_series,
        "amount": _repair_amount,
        "status": _repair_status,
        "filing_date": _repair_filing_date,
    }
    dtypes = dict(raw.dtypes)
    string_cols = {
        role: spec.columns[role]
        for role in repair_fns
        if dtypes[spec.columns[role]] == "string"
    }
    corrections = F.struct(
        *[
            repair_fns[role](as_column(name), spec).alias(role)
            for role, name in string_cols.items()
        ]
    )
    repaired_cols = {
        name: F.coalesce(f"_found.{role}", as_column(name))
        for role, name in string_cols.items()
    }
    changed_roles = [
        F.when(F.isnotnull(f"_found.{role}"), role) for role in string_cols
    ]
    return (
        raw.withColumn("_found", corrections)
        .withColumns({**repaired_cols, "repairs": F.concat_ws(",", *changed_roles)})
        .drop("_found")
    )


def repair_impact(raw: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Compare ``exported`` and ``repaired`` invoice, item and amount totals per category."""
    versions = {"exported": raw, "repaired": repair_items(raw, spec)}
    exported, repaired = (
        invoice_summary(clean_items(df, spec), spec, first=()).withColumn(
            "version", F.lit(name)
        )
        for name, df in versions.items()
    )
    agg_exprs = []
    for name in versions:
        matches_version = F.col("version") == name
        agg_exprs += [
            F.count_if(matches_version).alias(f"{name}_invoices"),
            count_sum("n_items", matches_version).alias(f"{name}_items"),
            money_sum("amount", matches_version).alias(f"{name}_amount"),
        ]
    return exported.union(repaired).groupBy("category").agg(*agg_exprs)


def _repair_series(text: Column, spec: ReportSpec) -> Column:
    return F.when(_needs_normalization(text), lenient.normalize_code(text))


def _repair_status(text: Column, spec: ReportSpec) -> Column:
    normalized = lenient.normalize_code(text)
    return F.when(~is_accepted(text, spec) & is_accepted(normalized, spec), normalized)


def _repair_amount(text: Column, spec: ReportSpec) -> Column:
    has_formatting = text.contains(".") | text.contains("$")
    is_misparsed = lenient.parse_grouped_amount(text) != parsing.parse_amount(text)
    return F.when(has_formatting & is_misparsed, F.regexp_replace(text, r"[\s.$]", ""))


def _repair_filing_date(text: Column, spec: ReportSpec) -> Column:
    parse_failed = F.isnull(parsing.normalize_date(text, marker=spec.blank_date))
    return F.when(
        parse_failed,
        F.concat(lenient.parse_lenient_date(text).cast("string"), F.lit(" 00:00:00")),
    )


def _needs_normalization(text: Column) -> Column:
    return text.rlike(r"[a-z]|\A\s|\s\z")
