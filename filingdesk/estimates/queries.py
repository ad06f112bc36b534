"""Sketch and sampling queries over the tables in a data folder.

Queries that write tables publish a version in ``output``, or in a scratch folder if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingdesk.estimates import samples, screening, sketches
from filingdesk.operators.cleaning import clean_items
from filingdesk.sources.tables import NUMERIC_EXPORT, read_items, read_table
from filingdesk.storage.editions import new_output_version
from filingdesk.storage.files import store


def approx_invoice_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct invoice and patient counts per period from stored monthly sketches."""
    monthly_sketches = sketches.monthly_sketches(read_items(spark, data_dir))
    with new_output_version(spark, output) as version:
        return sketches.period_counts(store(monthly_sketches, version.path("sketches")))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of item amounts for each category."""
    return sketches.amount_quantiles(read_items(spark, data_dir))


def approx_heavy_invoices(
    spark: SparkSession, data_dir: str, min_share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy hitters: oversized invoices and large groups of items with unparseable keys."""
    return sketches.heavy_invoices(read_items(spark, data_dir), min_share)


def approx_known_invoice_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the numeric export's invoices against a stored Bloom filter of the main export."""
    incoming = clean_items(read_table(spark, data_dir, NUMERIC_EXPORT))
    bloom_filter = screening.build_bloom_filter(read_items(spark, data_dir))
    with new_output_version(spark, output) as version:
        return screening.screen_invoices(
            incoming, store(bloom_filter, version.path("known_keys"))
        )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    per_stratum: int = samples.SAMPLES_PER_STRATUM,
    seed: int = 1,
) -> DataFrame:
    """Sample invoices per category and year (25 by default) and write them with all their items."""
    items = read_items(spark, data_dir)
    with new_output_version(spark, output) as version:
        sample = store(
            samples.audit_sample(items, per_stratum, seed), version.path("invoices")
        )
        samples.get_sampled_items(items, sample).write.parquet(version.path("items"))
    return sample


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    start: int = samples.SAMPLING_START,
    interval: int = samples.SAMPLING_INTERVAL,
) -> DataFrame:
    """Sample items at fixed intervals of the cumulative amount."""
    return samples.monetary_unit_sample(read_items(spark, data_dir), start, interval)
