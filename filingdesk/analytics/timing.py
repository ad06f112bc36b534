"""Reports on response and filing turnaround times.

Durations are pre-aggregated by whole day, so the date range bounds every window partition's size.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import money_sum, percentile_from_counts
from filingdesk.functions.states import has_filing_date
from filingdesk.operators.joins import join_lookup
from filingdesk.spec import INVOICE_KEY, REPORT_DATE
from filingdesk.storage.scratch import materialize

COHORT_DAY_LIMITS = (30, 60, 90, 180)
WORKING_DAYS_TO_RESPOND = 15


def turnaround_percentiles(items: DataFrame) -> DataFrame:
    """Summarize days from objection to ``response`` and from response to ``filing``, per payer."""
    stage_durations = {
        "response": F.datediff("response_date", "objection_date"),
        "filing": F.datediff("filing_date", "response_date"),
    }
    stage_window = Window.partitionBy("entity", "stage")
    return (
        items.withColumns(stage_durations)
        .unpivot(["entity"], list(stage_durations), "stage", "days")
        .groupBy("entity", "stage", "days")
        .count()
        .filter(F.col("days") >= 0)
        .withColumn("up_to", F.sum("count").over(stage_window.orderBy("days")))
        .withColumn("total", F.sum("count").over(stage_window))
        .groupBy("entity", "stage")
        .agg(
            F.sum("count").alias("n_items"),
            (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean_days"),
            percentile_from_counts("days", "up_to", "total", 50).alias("p50_days"),
            percentile_from_counts("days", "up_to", "total", 90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def late_responses(
    items: DataFrame,
    working_days: int = WORKING_DAYS_TO_RESPOND,
    holidays: Collection[date] = (),
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Summarize response deadline compliance and the amount at risk for each payer.

    The deadline is ``working_days`` after the objection (Monday to Friday, excluding ``holidays``).
    An item answered by the report date is ``on_time`` or ``late``; otherwise it is ``open`` or
    ``overdue``. Items whose objection date is null or after the report date are excluded.
    """
    holiday_dates = F.lit(sorted({day for day in holidays if day.weekday() < 5})).cast(
        "array<date>"
    )
    with_holidays = items.withColumn("days_off", holiday_dates)
    return _aggregate_responses_by("entity", with_holidays, working_days, report_date)


def late_responses_by_site(
    items: DataFrame,
    holidays: DataFrame,
    working_days: int = WORKING_DAYS_TO_RESPOND,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute the ``late_responses`` metrics per site, extending deadlines by the site's holidays.

    An item's site is the part of ``source_file`` before the first ``/``. ``holidays`` has columns
    ``site`` and ``holiday_date``; duplicates, weekends and rows with a null are ignored.
    """
    calendars = materialize(
        holidays.filter(F.isnotnull("site") & (F.weekday("holiday_date") < 5))
        .groupBy("site")
        .agg(F.collect_set("holiday_date").alias("days_off"))
    )
    with_site = items.withColumn("site", F.substring_index("source_file", "/", 1))
    joined = join_lookup(with_site, calendars, ["site"], "left")
    with_holidays = joined.withColumn("days_off", F.coalesce("days_off", F.array()))
    return _aggregate_responses_by("site", with_holidays, working_days, report_date)


def _aggregate_responses_by(
    group_col: str, items: DataFrame, working_days: int, report_date: date
) -> DataFrame:
    as_of = F.lit(report_date)
    is_answered = F.coalesce(F.col("response_date") <= as_of, F.lit(False))
    # A deadline is missed only after its last working day, so count through the previous day.
    previous_day = F.date_sub(F.least("response_date", as_of), 1)
    elapsed_days = _working_day_index(previous_day) - _working_day_index(
        F.col("objection_date")
    )
    missed_deadline = F.col("missed")
    return (
        items.filter(F.col("objection_date") <= as_of)
        .withColumn("missed", elapsed_days >= working_days)
        .groupBy(group_col)
        .agg(
            F.count_if(is_answered & ~missed_deadline).alias("n_on_time"),
            F.count_if(is_answered & missed_deadline).alias("n_late"),
            F.count_if(~is_answered & ~missed_deadline).alias("n_open"),
            F.count_if(~is_answered & missed_deadline).alias("n_overdue"),
            money_sum(where=is_answered & missed_deadline).alias("late_amount"),
            money_sum(where=~is_answered & missed_deadline).alias("overdue_amount"),
        )
    )


def filing_cohorts(items: DataFrame) -> DataFrame:
    """Group invoices by first objection month and summarize the time to file all their items."""
    completion_date = F.when(F.bool_and(has_filing_date()), F.max("filing_date"))
    days = F.datediff("completed", "started")
    return (
        items.groupBy(*INVOICE_KEY)
        .agg(
            F.min("objection_date").alias("started"),
            completion_date.alias("completed"),
            F.sum("amount").alias("amount"),
        )
        .filter(F.col("started").isNotNull())
        .groupBy(F.trunc("started", "month").alias("cohort"))
        .agg(
            F.count("*").alias("n_invoices"),
            money_sum().alias("amount"),
            F.count("completed").alias("n_complete"),
            *[
                F.count_if(days <= limit).alias(f"within_{limit}")
                for limit in COHORT_DAY_LIMITS
            ],
        )
    )


def filing_survival(items: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Compute the Kaplan-Meier probability that an item is unfiled after ``n_days``, per status.

    Items not filed by the report date are right-censored: they count as at risk until that date.
    """
    as_of = F.lit(report_date)
    objected_on = F.col("objection_date")
    days_window = Window.partitionBy("status").orderBy("n_days")
    return (
        items.filter(objected_on <= as_of)
        .groupBy(
            "status",
            F.datediff(F.least("filing_date", as_of), objected_on).alias("n_days"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("filing_date") <= as_of).alias("n_filed"),
        )
        .withColumn("n_at_risk", F.sum("n").over(days_window.orderBy(F.desc("n_days"))))
        .filter((F.col("n_days") >= 0) & (F.col("n_filed") > 0))
        .select(
            "status",
            "n_days",
            "n_at_risk",
            "n_filed",
            F.product(1 - F.col("n_filed") / F.col("n_at_risk"))
            .over(days_window)
            .alias("still_unfiled"),
        )
    )


def _working_day_index(day: Column) -> Column:
    """Return an index that increments on each working day. Weeks count from Monday, 1970-01-05."""
    weeks = F.floor((F.unix_date(day) - 4) / 7)
    weekdays = weeks * 5 + F.least(F.weekday(day), F.lit(4))
    return weekdays - F.size(F.filter("days_off", lambda holiday: holiday <= day))
