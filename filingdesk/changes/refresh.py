"""Incrementally refresh invoice summaries, updating only the invoices affected by each batch."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.changes.bookings import ItemLedger, sum_invoice_metrics
from filingdesk.functions.states import category_from_counts
from filingdesk.operators.invoices import FIRST_VALUE_COLUMNS, AGGREGATE_COLUMNS
from filingdesk.operators.joins import join_lookup, join_on_key, order_keys_strings_last
from filingdesk.session import limit_task_size
from filingdesk.spec import DEFAULT_SPEC, ITEM_ID, ReportSpec
from filingdesk.storage.editions import OutputVersion, Editions
from filingdesk.storage.files import store
from filingdesk.storage.scratch import materialize, scratch_folder
from filingdesk.storage.upserts import REMOVED, UpsertTable, is_large_lookup

# Prefiltering a stored table costs a scan and a write, so it needs enough large batches to pay off.
MIN_BATCHES_TO_NARROW = 3


class StoredSummaries:
    """Stored invoice summaries and the state needed to refresh them incrementally.

    Each batch applies deltas to the aggregates and reads only the partitions of its own items and
    invoices. The membership table is read only when an invoice loses its first item. All tables
    and the batch name are published in one output version, so an interrupted run leaves the
    summaries as of the last completed batch.
    """

    def __init__(self, spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC):
        self._editions = Editions(spark, root, spec.rules("refresh"))
        self._key = spec.key
        self._shown = [name for name in FIRST_VALUE_COLUMNS if name not in spec.key]
        self._bookings = ItemLedger(self._editions, spec, self._shown)
        self._members = UpsertTable(
            self._editions, "members", ITEM_ID, found_by=spec.key
        )
        self._summaries = UpsertTable(
            self._editions, "summaries", spec.key, found_by=spec.key
        )

    def start_from(self, exported: DataFrame) -> None:
        """Initialize the tables from the export, unless they already exist."""
        if self._editions.current() is None:
            n_rows = exported.count()
            with (
                limit_task_size(self._editions.spark, n_rows),
                self._editions.writing() as version,
            ):
                deltas = self._bookings.start_from(exported, n_rows, version)
                members = deltas.select(*ITEM_ID, *self._key, *self._shown)
                self._members.replace(version, members, n_rows)
                first_item = F.min(self._item()).alias("first")
                invoices = deltas.groupBy(*order_keys_strings_last(deltas, self._key))
                self._summaries.replace(
                    version, invoices.agg(*sum_invoice_metrics(), first_item), n_rows
                )

    def apply(self, changes: DataFrame, batch: str, n_changes: int = 0) -> None:
        """Apply a named batch unless it is already complete. Pass ``n_changes`` to skip a count."""
        if batch not in self.finished_batches():
            with (
                limit_task_size(self._editions.spark, n_changes or changes.count()),
                self._editions.writing(batch=batch) as version,
            ):
                deltas = self._bookings.apply(changes, version)
                self._members.upsert(version, self._memberships(deltas))
                summaries = self._with_first_items(
                    materialize(self._moved(deltas)), version
                )
                is_empty = F.col("n_items") == 0
                self._summaries.upsert(version, summaries.withColumn(REMOVED, is_empty))

    def apply_by_month(self, changes: DataFrame) -> None:
        """Apply a change log in one batch per month of ``logged_at``, oldest first.

        A batch name combines the month with a checksum of its distinct change IDs. A month is
        reprocessed when its set of changes differs, but not for reordered or redelivered changes.
        A backlog of several months scans the stored tables once instead of once per month.
        """
        month_start = F.trunc(F.col("logged_at").cast("date"), "month")
        with_month = changes.withColumn("logged_month", month_start)
        checksum_expr = F.sum_distinct(F.xxhash64("change_id").cast("decimal(28,0)"))
        month_stats = (
            with_month.groupBy("logged_month")
            .agg(checksum_expr, F.count("*"))
            .collect()
        )
        change_counts = {month: count for month, _, count in month_stats}
        batch_months = {
            f"{month:%Y-%m} {int(checksum) % 2**64:016x}": month
            for month, checksum, _ in month_stats
        }
        if pending := sorted(
            batch_months.keys() - self.finished_batches(), key=batch_months.get
        ):
            # Partition the log by month once to avoid a full scan for each batch.
            pending_df = with_month.filter(
                F.col("logged_month").isin([batch_months[name] for name in pending])
            )
            log = store(
                pending_df,
                f"{scratch_folder(changes.sparkSession)}/log",
                "logged_month",
            )
            batch_sizes = [change_counts[batch_months[name]] for name in pending]
            is_backlog = sum(map(is_large_lookup, batch_sizes)) >= MIN_BATCHES_TO_NARROW
            with self._narrowed_to(log, batch_sizes) if is_backlog else nullcontext():
                for name, size in zip(pending, batch_sizes):
                    self.apply(
                        log.filter(F.col("logged_month") == batch_months[name]),
                        name,
                        size,
                    )

    def finished_batches(self) -> set[str]:
        metadata = [version.note for version in self._editions.published()]
        return {entry["batch"] for entry in metadata if "batch" in entry}

    def read(self) -> DataFrame:
        """Return the summary of every invoice with at least one accepted item."""
        first_value_cols = [f"first.{name}" for name in self._shown]
        category = category_from_counts().alias("category")
        return self._summaries.read().select(
            *self._key, category, *first_value_cols, *AGGREGATE_COLUMNS
        )

    @contextmanager
    def _narrowed_to(self, log: DataFrame, batch_sizes: list[int]) -> Iterator[None]:
        """Within this context, prefilter the stored tables to rows the changes in ``log`` may need.

        An invoice's items are needed only if it may lose its first item: either the stored first
        item, or one sorting before it that the log adds and later removes.
        """
        max_size = max(batch_sizes)
        with ExitStack() as stack:
            with limit_task_size(self._editions.spark, sum(batch_sizes)):
                affected = materialize(
                    stack.enter_context(self._bookings.narrowed_to(log, max_size))
                )
                summaries = stack.enter_context(
                    self._summaries.narrowed_to(affected, max_size)
                )
                join_key = order_keys_strings_last(affected, self._key)
                may_lose_first = F.col("may_leave") <= F.col("first.place")
                candidates = join_on_key(
                    summaries, affected, join_key, "left_semi", also=[may_lose_first]
                )
                candidates = materialize(candidates.select(*join_key))
                stack.enter_context(self._members.narrowed_to(candidates, max_size))
            yield

    def _item(self) -> Column:
        """Build a struct of an item's sheet position and the invoice's first-value columns."""
        return F.struct(F.struct(*ITEM_ID).alias("place"), *self._shown)

    def _memberships(self, deltas: DataFrame) -> DataFrame:
        """Map changed items to their current invoice, marking retraction-only items as removed."""
        is_removed = (F.col("n_items") < 0).alias(REMOVED)
        return deltas.filter(F.col("last")).select(
            *ITEM_ID, *self._key, *self._shown, is_removed
        )

    def _moved(self, deltas: DataFrame) -> DataFrame:
        """Apply deltas to the affected summaries. ``first`` is null if it needs an item lookup."""
        is_delta = F.isnull("first")
        sign = F.col("n_items")
        invoices = (
            self._summaries.find(deltas)
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy(*order_keys_strings_last(deltas, self._key))
            .agg(
                *sum_invoice_metrics(),
                F.max("first").alias("earlier"),
                F.min(F.when(is_delta & (sign > 0), self._item())).alias("arrived"),
                F.min(F.when(is_delta & (sign < 0), F.struct(*ITEM_ID))).alias("left"),
            )
        )
        prev_id = F.col("earlier.place")
        first_item = F.when(
            prev_id.isNull() | (F.col("arrived.place") <= prev_id), F.col("arrived")
        ).when(~prev_id.eqNullSafe(F.col("left")), F.col("earlier"))
        return invoices.select(
            *self._key, *AGGREGATE_COLUMNS, first_item.alias("first")
        )

    def _with_first_items(
        self, invoices: DataFrame, version: OutputVersion
    ) -> DataFrame:
        missing_first = invoices.filter("n_items > 0 AND first IS NULL").select(
            *self._key
        )
        if missing_first.isEmpty():
            return invoices
        join_key = order_keys_strings_last(invoices, self._key)
        item_versions = self._members.versions(version, near=missing_first)
        members = self._members.only_current(
            join_lookup(item_versions, missing_first, join_key), version
        )
        first_items = members.groupBy(*join_key).agg(F.min(self._item()).alias("found"))
        joined = join_on_key(invoices, first_items, join_key, "left")
        return joined.withColumn("first", F.coalesce("first", "found")).drop("found")
