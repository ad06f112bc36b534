"""Reports on unfiled items: aging, concentration of amounts, and the backlog over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import money_sum
from filingdesk.functions.states import has_account, has_filing_date
from filingdesk.operators.invoices import invoice_summary
from filingdesk.operators.joins import order_keys_strings_last
from filingdesk.operators.windows import (
    group_sum,
    with_window_measures,
    row_number,
    running_sum,
)
from filingdesk.spec import INVOICE_KEY, REPORT_DATE, TOTAL_TYPE
from filingdesk.storage.scratch import materialize

# Inclusive upper bound of each age band, in days.
AGE_LIMITS = (30, 60, 90, 180, 360)
BACKLOG_START = date(2022, 1, 1)
TOP_PER_ENTITY = 10


def unfiled_aging(items: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Aggregate unfiled items by payer and age band, measured in days since the objection."""
    age = F.datediff(F.lit(report_date), "objection_date")
    band = F.when(age.isNull(), "undated").when(age < 0, "future")
    min_age = 0
    for max_age in AGE_LIMITS:
        band = band.when(age <= max_age, f"{min_age}-{max_age}")
        min_age = max_age + 1
    return (
        items.filter(~has_filing_date())
        .groupBy("entity", band.otherwise(f"over {AGE_LIMITS[-1]}").alias("age_band"))
        .agg(
            F.count("*").alias("n_items"),
            F.count_distinct(F.struct(*INVOICE_KEY)).alias("n_invoices"),
            money_sum().alias("amount"),
            money_sum(where=~has_account()).alias("amount_without_account"),
        )
    )


def top_unfiled_invoices(items: DataFrame, top_n: int = TOP_PER_ENTITY) -> DataFrame:
    """Return each payer's top N invoices by unfiled amount.

    Spark applies the limit per task before the shuffle, so even a large payer sends few rows to
    the window.
    """
    is_unfiled = ~has_filing_date()
    invoices = invoice_summary(
        items,
        first=["entity"],
        n_unfiled=F.count_if(is_unfiled),
        unfiled_amount=money_sum(where=is_unfiled),
    )
    rank_window = Window.partitionBy("entity").orderBy(
        F.desc("unfiled_amount"), *INVOICE_KEY
    )
    return (
        invoices.filter(F.col("unfiled_amount") > 0)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "entity",
            "position",
            *INVOICE_KEY,
            "category",
            "n_unfiled",
            "unfiled_amount",
        )
    )


def unfiled_concentration(items: DataFrame) -> DataFrame:
    """Rank invoices with a positive unfiled amount, largest first, with running total and share."""
    amount = F.col("unfiled_amount")
    invoices = materialize(
        items.filter(~has_filing_date())
        .groupBy(*INVOICE_KEY)
        .agg(money_sum().alias("unfiled_amount"))
        .filter(amount > 0)
    )
    ranked = with_window_measures(
        invoices.withColumn("descending", -amount),
        [],
        ["descending", *INVOICE_KEY],
        position=row_number(),
        running=running_sum(amount),
        total=group_sum(amount),
    )
    return ranked.select(
        *INVOICE_KEY,
        "position",
        "unfiled_amount",
        F.col("running").cast(TOTAL_TYPE).alias("running_amount"),
        (F.col("running").cast("double") / F.col("total").cast("double")).alias(
            "running_share"
        ),
    )


def daily_unfiled_backlog(
    items: DataFrame, start: date = BACKLOG_START, end: date = REPORT_DATE
) -> DataFrame:
    """Return open (objected but unfiled) item counts, invoice counts and amounts by series and day.

    The backlog is a running sum of deltas: an item is added when it opens and subtracted when it
    is filed. This avoids exploding each item into one row per open day. Each window partition has
    at most one row per day in the period.
    """
    start_date, end_date = F.lit(start), F.lit(end)
    day_window = Window.partitionBy("series").orderBy("day")
    dtypes = {
        "n_open_items": "bigint",
        "n_open_invoices": "bigint",
        "open_amount": TOTAL_TYPE,
    }
    fill_start = F.when(F.row_number().over(day_window) == 1, start_date).otherwise(
        F.col("day")
    )
    fill_end = F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), end_date)
    intervals = _backlog_deltas(items, start, end).select(
        "series",
        "day",
        F.sequence(fill_start, fill_end).alias("days"),
        *[F.sum(name).over(day_window).alias(name) for name in dtypes],
    )
    has_started = F.col("backlog_date") >= F.col("day")
    return intervals.withColumn("backlog_date", F.explode("days")).select(
        "series",
        "backlog_date",
        *[
            F.when(has_started, F.col(c)).otherwise(0).cast(dtype).alias(c)
            for c, dtype in dtypes.items()
        ],
    )


def _backlog_deltas(items: DataFrame, start: date, end: date) -> DataFrame:
    """Compute daily backlog deltas per series. Every series with an objection date gets a row."""
    start_date, end_date = F.lit(start), F.lit(end)
    opened_on = F.greatest("objection_date", start_date)
    filed_on = F.col("filing_date")
    is_open_in_period = (opened_on <= end_date) & (
        filed_on.isNull() | (filed_on > opened_on)
    )

    def make_delta(day, sign):
        return F.struct(day.alias("day"), F.lit(sign).alias("sign"))

    deltas = (
        F.when(~is_open_in_period, F.array(make_delta(start_date, 0)))
        .when(
            filed_on <= end_date,
            F.array(make_delta(opened_on, 1), make_delta(filed_on, -1)),
        )
        .otherwise(F.array(make_delta(opened_on, 1)))
    )
    key_cols = order_keys_strings_last(items, INVOICE_KEY)
    open_count = F.sum("n_items").over(Window.partitionBy(*key_cols).orderBy("day"))
    invoice_delta = (open_count > 0).cast("int") - (open_count > F.col("n_items")).cast(
        "int"
    )
    return (
        items.filter(F.col("objection_date").isNotNull())
        .select(*key_cols, "amount", F.inline(deltas))
        .groupBy(*key_cols, "day")
        .agg(
            F.sum("sign").alias("n_items"),
            F.sum(F.col("sign") * F.col("amount")).alias("amount"),
        )
        .withColumn("n_invoices", invoice_delta)
        .groupBy("series", "day")
        .agg(
            F.sum("n_items").alias("n_open_items"),
            F.sum("n_invoices").alias("n_open_invoices"),
            F.sum("amount").alias("open_amount"),
        )
    )
