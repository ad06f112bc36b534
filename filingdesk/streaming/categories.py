"""Maintain category totals incrementally as items are inserted, updated and deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.changes.bookings import ItemLedger, sum_invoice_metrics
from filingdesk.functions.common import count_sum, money_sum, null_like
from filingdesk.functions.states import category_from_counts
from filingdesk.layout import CATEGORIES
from filingdesk.operators.audit import warn_if_unbalanced
from filingdesk.operators.joins import order_keys_strings_last
from filingdesk.session import limit_task_size
from filingdesk.spec import DEFAULT_SPEC, TOTAL_TYPE, ReportSpec
from filingdesk.storage.editions import OutputVersion
from filingdesk.storage.files import read_parquet, store
from filingdesk.storage.upserts import REMOVED, UpsertTable
from filingdesk.streaming.job import StreamJob

_TOTALS_SCHEMA = f"category string, n_invoices bigint, n_items bigint, amount {TOTAL_TYPE}, total bigint"


class CategoryCountStream(StreamJob):
    """Initialize category totals from ``exported`` and update them from a ``change_feed``.

    An update retracts earlier values, which streaming aggregations do not support. The item ledger
    and invoice aggregates are therefore stored, and each batch reads only the affected partitions.
    The batch's deltas are applied to the five category totals. As a reconciliation check, ``total``
    is updated separately from the number of invoices inserted and deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        exported: DataFrame,
        spec: ReportSpec = DEFAULT_SPEC,
    ):
        super().__init__(spark, root, spec)
        self._exported = exported
        self._bookings = ItemLedger(self.editions, spec)
        self._invoices = UpsertTable(
            self.editions, "invoices", spec.key, found_by=spec.key
        )

    def create_tables(self, stream: DataFrame, version: OutputVersion) -> None:
        n_rows = self._exported.count()
        with limit_task_size(self.spark, n_rows):
            deltas = self._bookings.start_from(self._exported, n_rows, version)
            invoice_metrics = deltas.groupBy(*self.spec.key).agg(*sum_invoice_metrics())
            initial_invoices = invoice_metrics.withColumn(
                "was", null_like(_invoice_contribution())
            )
            invoices = self._invoices.replace(version, initial_invoices, n_rows)
        _write_totals(
            _compute_signed_contributions(invoices, _invoice_contribution(), 1),
            0,
            version,
        )

    def write_batch(self, batch: DataFrame, version: OutputVersion) -> None:
        n_rows = batch.count()
        # The batch uses the streaming query's cloned session, so configure both sessions.
        with limit_task_size(self.spark, n_rows), limit_task_size(
            batch.sparkSession, n_rows
        ):
            deltas = self._bookings.apply(batch, version)
            updated_invoices = (
                self._invoices.find(deltas)
                .withColumn("was", _invoice_contribution())
                .unionByName(deltas, allowMissingColumns=True)
                .groupBy(*order_keys_strings_last(deltas, self.spec.key))
                .agg(*sum_invoice_metrics(), F.max("was").alias("was"))
                .withColumn(REMOVED, F.col("n_items") == 0)
            )
            invoices = self._invoices.upsert(version, updated_invoices)
        category_deltas = _compute_signed_contributions(
            invoices, _invoice_contribution(), 1
        ).union(_compute_signed_contributions(invoices, F.col("was"), -1))
        contributions = self.result().unionByName(
            category_deltas, allowMissingColumns=True
        )
        _write_totals(contributions, self.editions.current().note["total"], version)

    def result(self) -> DataFrame:
        return read_parquet(
            self.spark, [self.editions.current().path("totals")], _TOTALS_SCHEMA
        )


def _write_totals(
    contributions: DataFrame, previous_total: int, version: OutputVersion
) -> None:
    totals = contributions.agg(
        F.array(*map(_category_total, CATEGORIES)).alias("categories"),
        (count_sum("n_keys") + previous_total).alias("total"),
    ).select(F.inline("categories"), "total")
    category_rows = store(totals, version.path("totals")).collect()
    version.note["total"] = category_rows[0].total
    warn_if_unbalanced(
        category_rows[0].total, sum(row.n_invoices for row in category_rows)
    )


def _invoice_contribution() -> Column:
    """Return an invoice's contribution to the totals, or null if it has no remaining items."""
    contribution = F.struct(
        category_from_counts().alias("category"), "n_items", "amount"
    )
    return F.when(F.col("n_items") > 0, contribution)


def _compute_signed_contributions(
    invoices: DataFrame, contribution: Column, sign: int
) -> DataFrame:
    return invoices.select(contribution.alias("standing")).select(
        "standing.category",
        F.lit(sign).alias("n_invoices"),
        F.when(F.isnotnull("standing"), sign).alias("n_keys"),
        *[
            (F.col(f"standing.{name}") * sign).alias(name)
            for name in ("n_items", "amount")
        ],
    )


def _category_total(category: str) -> Column:
    in_category = F.col("category") == category
    return F.struct(
        F.lit(category).alias("category"),
        count_sum("n_invoices", in_category).alias("n_invoices"),
        count_sum("n_items", in_category).alias("n_items"),
        money_sum("amount", in_category).alias("amount"),
    )
