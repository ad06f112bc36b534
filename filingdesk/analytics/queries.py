"""Queries that run the analytics reports on the main export in a data directory."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingdesk.analytics import accounts, backlog, mixed, timing, totals
from filingdesk.sources.tables import HOLIDAYS, read_items, read_table
from filingdesk.spec import REPORT_DATE


def mixed_invoice_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mixed invoices by their combination of item states."""
    return mixed.mixed_invoice_patterns(read_items(spark, data_dir))


def mixed_invoice_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that make an invoice mixed, each with a reference item."""
    return mixed.mixed_invoice_worklist(read_items(spark, data_dir))


def mixed_invoice_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers, series and years with an unusually high rate of mixed invoices."""
    return mixed.mixed_invoice_drivers(read_items(spark, data_dir))


def objection_rounds(
    spark: SparkSession, data_dir: str, max_gap_days: int = mixed.MAX_GAP_DAYS
) -> DataFrame:
    """Sessionize each invoice's objections into rounds and classify each round."""
    return mixed.objection_rounds(read_items(spark, data_dir), max_gap_days)


def collection_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and filing status for each collection account."""
    return accounts.collection_account_statement(read_items(spark, data_dir))


def account_filing_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by the total amount of the invoices that filing each would complete."""
    return accounts.account_filing_priorities(read_items(spark, data_dir))


def account_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invoices that are connected through shared accounts."""
    return accounts.account_invoice_groups(read_items(spark, data_dir))


def entity_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each payer's invoice counts and amounts across the five categories."""
    return totals.entity_category_matrix(read_items(spark, data_dir))


def category_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up invoices by category at the month, year and all-time levels."""
    return totals.category_period_rollup(read_items(spark, data_dir))


def unfiled_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate unfiled items by payer and age band."""
    return backlog.unfiled_aging(read_items(spark, data_dir), report_date)


def top_unfiled_invoices(
    spark: SparkSession, data_dir: str, per_entity: int = backlog.TOP_PER_ENTITY
) -> DataFrame:
    """Return each payer's top invoices by unfiled amount (ten by default)."""
    return backlog.top_unfiled_invoices(read_items(spark, data_dir), per_entity)


def unfiled_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices by unfiled amount, with their cumulative share of the total."""
    return backlog.unfiled_concentration(read_items(spark, data_dir))


def daily_unfiled_backlog(
    spark: SparkSession,
    data_dir: str,
    start: date = backlog.BACKLOG_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute the daily unfiled backlog for each series."""
    return backlog.daily_unfiled_backlog(
        read_items(spark, data_dir), start, report_date
    )


def turnaround_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response and filing turnaround percentiles for each payer."""
    return timing.turnaround_percentiles(read_items(spark, data_dir))


def late_responses(
    spark: SparkSession,
    data_dir: str,
    working_days: int = timing.WORKING_DAYS_TO_RESPOND,
    holidays: Collection[date] = (),
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Summarize response deadline compliance per payer (15 working days by default)."""
    return timing.late_responses(
        read_items(spark, data_dir), working_days, holidays, report_date
    )


def late_responses_by_site(
    spark: SparkSession,
    data_dir: str,
    working_days: int = timing.WORKING_DAYS_TO_RESPOND,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Summarize response deadline compliance per site, using each site's public holidays."""
    items = read_items(spark, data_dir)
    holidays = read_table(spark, data_dir, HOLIDAYS)
    return timing.late_responses_by_site(items, holidays, working_days, report_date)


def filing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time to complete filing for monthly invoice cohorts."""
    return timing.filing_cohorts(read_items(spark, data_dir))


def filing_survival(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate the probability that an item is still unfiled after a given number of days."""
    return timing.filing_survival(read_items(spark, data_dir), report_date)
