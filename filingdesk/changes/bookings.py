"""Track each item's contribution to its invoice (its booking) for incremental aggregation.

An update retracts the item's previous booking from one invoice's totals and adds the new booking to
the same or another invoice. Invoices are never recomputed, so update cost is independent of size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.changes.log import (
    CHANGE_ORDER,
    to_initial_events,
    get_newer_changes,
    parse_changes,
)
from filingdesk.functions.common import count_sum, money_sum, null_like
from filingdesk.functions.states import STATE_COUNTS, STATES, item_state
from filingdesk.operators.cleaning import clean_items
from filingdesk.operators.joins import order_keys_strings_last
from filingdesk.spec import ITEM_ID, ReportSpec
from filingdesk.storage.editions import OutputVersion, Editions
from filingdesk.storage.upserts import UpsertTable


class ItemLedger:
    """Persistent state table holding each item's latest change and current booking.

    Writes return deltas with the item id, invoice key, ``shown`` columns, and contributions to
    ``amount``, ``n_items`` and the state counts, negated for retractions. ``last`` is true unless
    the delta is a retraction for an item that also has a new booking.
    """

    def __init__(self, output: Editions, spec: ReportSpec, shown: Sequence[str] = ()):
        self._items = UpsertTable(output, "items", ITEM_ID, found_by=ITEM_ID)
        self._spec = spec
        self._booking = F.struct(
            *spec.key, *shown, item_state().alias("state"), "amount"
        )

    def start_from(
        self, snapshot: DataFrame, n_rows: int, version: OutputVersion
    ) -> DataFrame:
        """Initialize the ledger with the accepted items of a snapshot that has ``n_rows`` rows."""
        items = to_initial_events(clean_items(snapshot, self._spec)).select(
            *ITEM_ID,
            *CHANGE_ORDER,
            self._booking.alias("booked"),
            null_like(self._booking).alias("withdrawn"),
        )
        return _build_deltas(self._items.replace(version, items, n_rows), "booked")

    def apply(self, changes: DataFrame, version: OutputVersion) -> DataFrame:
        """Upsert changes that are newer than the stored state and return their deltas."""
        booking = F.when(F.col("counts"), self._booking).alias("booked")
        parsed = parse_changes(changes, self._spec).select(
            *ITEM_ID, *CHANGE_ORDER, booking
        )
        updates = get_newer_changes(
            parsed, self._items.versions(near=changes), withdrawn=F.col("booked")
        )
        items = self._items.upsert(version, updates)
        return _build_deltas(items, "booked", "withdrawn")

    @contextmanager
    def narrowed_to(
        self, change_log: DataFrame, batch_size: int
    ) -> Iterator[DataFrame]:
        """Prefetch state for applying ``change_log`` in batches of up to ``batch_size``.

        Reads the table once and yields the keys of all invoices the batches can affect.
        ``may_leave`` is an invoice's earliest item that does not belong to it in every version, or
        null if no item can be removed.
        """
        key_cols = self._spec.key
        parsed = parse_changes(change_log, self._spec).select(
            *ITEM_ID, *key_cols, "counts"
        )
        item_window = Window.partitionBy(*order_keys_strings_last(change_log, ITEM_ID))
        removable_item = F.when(F.count("*").over(item_window) > 1, F.struct(*ITEM_ID))
        with self._items.narrowed_to(change_log, batch_size) as versions:
            stored = versions.select(
                *ITEM_ID, "booked.*", F.isnotnull("booked").alias("counts")
            )
            yield (
                parsed.union(stored.select(*parsed.columns))
                .distinct()
                .withColumn("may_leave", removable_item)
                .filter("counts")
                .groupBy(*order_keys_strings_last(parsed, key_cols))
                .agg(F.min("may_leave").alias("may_leave"))
            )


def sum_invoice_metrics() -> list[Column]:
    """Return aggregate expressions that sum an invoice's deltas and previous totals."""
    counts = [count_sum(name).alias(name) for name in ("n_items", *STATE_COUNTS)]
    return [money_sum().alias("amount"), *counts]


def _build_deltas(items: DataFrame, *booking_cols: str) -> DataFrame:
    """Unpivot ``booked``, ``withdrawn`` or both into signed deltas in one scan of the items."""
    sign = F.when(F.col("kind") == "booked", 1).otherwise(-1)
    state_deltas = [
        F.when(F.col("state") == state, sign).otherwise(0) for state in STATES
    ]
    return (
        items.withColumn("gone", F.isnull("booked"))
        .unpivot([*ITEM_ID, "gone"], list(booking_cols), "kind", "booking")
        .filter(F.isnotnull("booking"))
        .select(
            *ITEM_ID, "booking.*", "kind", ((sign > 0) | F.col("gone")).alias("last")
        )
        .withColumns(dict(zip(STATE_COUNTS, state_deltas)))
        .withColumns({"n_items": F.lit(sign), "amount": F.col("amount") * sign})
        .drop("state", "kind")
    )
