"""Invoice totals by payer and period. Each invoice takes its payer and date from its first item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import money_sum
from filingdesk.layout import CATEGORIES, FILED
from filingdesk.operators.invoices import invoice_summary


def entity_category_matrix(items: DataFrame) -> DataFrame:
    """Pivot each payer's invoice counts and amounts by category, with its filed invoice share."""
    conditions = {name.lower(): F.col("category") == name for name in CATEGORIES}
    return (
        invoice_summary(items, first=["entity"])
        .groupBy("entity")
        .agg(
            *[
                F.count_if(cond).alias(f"invoices_{name}")
                for name, cond in conditions.items()
            ],
            *[
                money_sum(where=cond).alias(f"amount_{name}")
                for name, cond in conditions.items()
            ],
            F.count("*").alias("n_invoices"),
            (F.count_if(F.col("category") == FILED) / F.count("*")).alias(
                "filed_share"
            ),
        )
    )


def category_period_rollup(items: DataFrame) -> DataFrame:
    """Roll up totals by ``month``, ``year`` and ``all`` time, per category and for ``ALL``."""
    year, month = "objection_year", "objection_month"
    subtotals = (
        invoice_summary(items, first=["entity", "objection_date"])
        .groupBy(
            F.year("objection_date").alias(year),
            F.month("objection_date").alias(month),
            "category",
            "entity",
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("n_items").alias("n_items"),
            money_sum().alias("amount"),
        )
    )
    period_sets = [[year, month], [year], []]
    category_sets = [[*period, "category"] for period in period_sets]
    level = F.when(F.grouping(month) == 0, "month").when(F.grouping(year) == 0, "year")
    measures = {
        "n_invoices": F.sum("n"),
        "n_items": F.sum("n_items"),
        "amount": money_sum(),
        "n_entities": F.count_distinct("entity"),
    }
    return (
        subtotals.groupingSets([*period_sets, *category_sets], year, month, "category")
        .agg(
            level.otherwise("all").alias("level"),
            *[m.alias(n) for n, m in measures.items()],
        )
        .select("level", year, month, "category", *measures)
        .fillna("ALL", ["category"])
    )
