"""Query entry points that run the models on the tables in a data directory.

Queries that write publish a new version under ``output``, or in a scratch directory by default.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingdesk.models import anomalies, filing, forecast, linkage, segments
from filingdesk.models.features import DEFAULT_SPLIT, TimeSplit
from filingdesk.operators.invoices import invoice_summary
from filingdesk.sources.consolidation import consolidated_items
from filingdesk.sources.tables import all_sources, read_items
from filingdesk.storage.editions import new_output_version
from filingdesk.storage.files import store
from filingdesk.storage.scratch import materialize


def predict_filing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_start: date = DEFAULT_SPLIT.test_start,
    test_end: date = DEFAULT_SPLIT.test_end,
) -> DataFrame:
    """Predict the probability that each invoice will be fully billed and filed."""
    invoices = _invoices(spark, data_dir, "entity", "objection_date")
    with new_output_version(spark, output) as version:
        return filing.predict_filing(
            invoices, version.folder, TimeSplit(test_start, test_end)
        )


def predict_filing_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_start: date = DEFAULT_SPLIT.test_start,
    test_end: date = DEFAULT_SPLIT.test_end,
) -> DataFrame:
    """Predict the number of days from objection to filing for each invoice."""
    invoices = _invoices(spark, data_dir, "entity", "objection_date", "filing_date")
    with new_output_version(spark, output) as version:
        return filing.predict_filing_days(
            invoices, version.folder, TimeSplit(test_start, test_end)
        )


def forecast_monthly_objections(
    spark: SparkSession,
    data_dir: str,
    start: date = forecast.HISTORY_START,
    history_months: int = forecast.HISTORY_MONTHS,
) -> DataFrame:
    """Forecast each payer's objected invoice counts six months ahead, alongside the actuals."""
    invoices = _invoices(spark, data_dir, "entity", "objection_date")
    return forecast.forecast_monthly_objections(invoices, start, history_months)


def entity_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster payers into four segments by category distribution and write the centroids."""
    segmented = segments.entity_segments(_invoices(spark, data_dir, "entity"))
    with new_output_version(spark, output) as version:
        segments.segment_centroids(segmented).write.parquet(version.path("centres"))
    return segmented


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all invoices by anomaly score relative to their payer and write the fitted model."""
    binned_invoices = materialize(
        anomalies.bin_invoice_features(read_items(spark, data_dir))
    )
    with new_output_version(spark, output) as version:
        model = store(
            anomalies.fit_surprisal_scores(binned_invoices), version.path("model")
        )
    return anomalies.rank_invoices(binned_invoices, model)


def link_invoice_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link each invoice in the five exports to its most likely canonical key."""
    items = consolidated_items(all_sources(spark, data_dir))
    with new_output_version(spark, output) as version:
        return linkage.link_invoice_records(items, version.folder)


def _invoices(spark: SparkSession, data_dir: str, *first: str) -> DataFrame:
    return invoice_summary(read_items(spark, data_dir), first=first)
