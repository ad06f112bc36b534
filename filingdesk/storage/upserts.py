"""A merge-on-read Parquet table with one row per key, upserted in batches without full rewrites."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingdesk.operators.joins import join_on_key, order_keys_strings_last
from filingdesk.operators.sieves import bloom_filter_join
from filingdesk.session import partition_count_for_rows
from filingdesk.storage.editions import PART, WHOLE, OutputVersion, Editions
from filingdesk.storage.files import (
    PARQUET_COMPRESSION_OPTIONS,
    HadoopPath,
    read_parquet,
)
from filingdesk.storage.scratch import materialize

REMOVED = "_removed"
MAX_DELTAS = 16

ROWS_PER_PARTITION = 100_000

_N_BUCKETS = 16_384
_ROWS_PER_PAGE = 1000
_MAX_BUCKETS_IN_FILTER = 100

_VERSION = "_step"
_BUCKET = "_bucket"
_PARTITION = "partition"

# Number of lookup rows in each non-empty hash bucket.
_Buckets = dict[int, int]


@dataclass(frozen=True)
class _BaseSubset:
    """The base snapshot rows needed by a set of lookups, and the estimated rows per lookup."""

    base: OutputVersion
    rows: DataFrame
    n_wanted: int


def is_large_lookup(n_wanted: int) -> bool:
    """Return whether a lookup of this size may scan whole partitions instead of selected pages."""
    return n_wanted > _MAX_BUCKETS_IN_FILTER


class UpsertTable:
    """A table stored as a base snapshot in one output version and deltas in later versions.

    A write becomes visible when its output version is published, along with that version's other
    tables. After ``MAX_DELTAS`` deltas, the next upsert also writes a snapshot to keep reads fast.

    If ``found_by`` lookup columns are given, all files are sorted by their hash bucket and the
    snapshot is partitioned by it. A batch then reads only the matching partitions, and a small
    batch only the matching Parquet pages. A large batch applies a Bloom filter during the scan to
    avoid shuffling the whole table.
    """

    def __init__(
        self,
        output: Editions,
        name: str,
        key: Sequence[str],
        found_by: Sequence[str] = (),
    ):
        self._editions = output
        self._name = name
        self._key = key
        self._found_by = found_by
        self._listed: dict[str, DataFrame] = {}
        self._excerpt: _BaseSubset | None = None

    def create(self, version: OutputVersion, schema: StructType) -> None:
        """Create an empty table."""
        self._note_full_copy(version, schema, n_partitions=0)

    def replace(
        self, version: OutputVersion, rows: DataFrame, at_most: int = 0
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        ``at_most`` is an upper bound on the row count, which avoids a count to size the partitions.
        """
        target_partitions = (
            math.ceil((at_most or rows.count()) / ROWS_PER_PARTITION)
            if self._found_by
            else 1
        )
        n_partitions = max(1, min(target_partitions, _N_BUCKETS))
        self._write(rows, version.path(self._name), n_partitions)
        self._note_full_copy(version, rows.schema, n_partitions)
        return self._full_copy(version)

    def upsert(self, version: OutputVersion, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as stored.

        A row whose optional ``REMOVED`` column is true is a tombstone that deletes its key.
        """
        delta_number = len(self._history(None))
        is_removed = F.col(REMOVED) if REMOVED in rows.columns else F.lit(False)
        delta = rows.withColumns({REMOVED: is_removed, _VERSION: F.lit(delta_number)})
        path = version.path(f"{self._name}_delta")
        self._write(delta, path)
        version.tables[self._name] = PART
        if delta_number > MAX_DELTAS:
            self.replace(version, self.read(version))
        return self._scan([path], delta.schema).drop(_VERSION)

    def read(self, pending: OutputVersion | None = None) -> DataFrame:
        """Read the published rows, including the changes in ``pending`` if given.

        Only the deltas and the snapshot rows they may replace are shuffled.
        """
        *delta_versions, base = self._history(pending)
        snapshot = self._full_copy(base)
        deltas = self._deltas(pending)
        if not delta_versions:
            return snapshot
        key = order_keys_strings_last(snapshot, self._key)
        n_rows = deltas.count()
        merged_df = (
            bloom_filter_join(snapshot, deltas, key, n_rows)
            .withColumns({REMOVED: F.lit(False), _VERSION: F.lit(0)})
            .unionByName(deltas)
            .repartition(partition_count_for_rows(self._editions.spark, n_rows), *key)
            .withColumn("_written", F.max(_VERSION).over(Window.partitionBy(*key)))
            .filter((F.col(_VERSION) == F.col("_written")) & ~F.col(REMOVED))
        )
        return bloom_filter_join(snapshot, deltas, key, n_rows, "left_anti").union(
            merged_df.select(*snapshot.columns)
        )

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return published rows matching ``lookup_df`` on ``found_by``, a subset of the key."""
        lookup_key = order_keys_strings_last(lookup_df, self._found_by)
        row_versions, deltas = self._near(lookup_df, None)
        matched_df = join_on_key(
            row_versions,
            lookup_df.select(*lookup_key).distinct(),
            lookup_key,
            "left_semi",
        )
        return self._unless_rewritten(matched_df, deltas)

    def versions(
        self, pending: OutputVersion | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return stored row versions, including superseded ones, without a shuffle.

        If ``near`` is given, most rows that do not match it on ``found_by`` are skipped. Filter
        the result, then pass it to ``only_current``.
        """
        if near is None:
            return self._versions(pending, None)
        row_versions, _ = self._near(near, pending)
        return row_versions

    def only_current(
        self, row_versions: DataFrame, pending: OutputVersion | None = None
    ) -> DataFrame:
        """Drop the row versions that a later delta replaced or deleted."""
        return self._unless_rewritten(row_versions, self._deltas(pending))

    @contextmanager
    def narrowed_to(
        self, lookup_df: DataFrame, rows_per_lookup: int
    ) -> Iterator[DataFrame]:
        """Scan the snapshot once for a block's lookups, and yield ``versions(near=lookup_df)``.

        In the block, ``find`` and ``versions(near=...)`` read a materialized subset of the
        snapshot, so ``lookup_df`` must cover every snapshot row they need. Other reads see all
        rows. ``rows_per_lookup`` is an estimate that avoids counting the rows of each lookup.
        """
        base = self._history(None)[-1]
        buckets = self._buckets(lookup_df)
        subset_df = materialize(
            self._sieved(self._full_copy(base, buckets), lookup_df, buckets)
        )
        deltas = self._sieved(self._deltas(None, buckets), lookup_df, buckets)
        self._excerpt = _BaseSubset(
            base, subset_df, min(rows_per_lookup, sum(buckets.values()))
        )
        try:
            yield _union_base_and_deltas(subset_df, deltas)
        finally:
            self._excerpt = None

    def _near(
        self, lookup_df: DataFrame, pending: OutputVersion | None
    ) -> list[DataFrame]:
        """Prefilter the row versions and deltas by ``lookup_df``. False positives may remain."""
        if (subset := self._excerpt) and subset.base == self._history(pending)[-1]:
            deltas = self._deltas(pending)
            stored_dfs = [_union_base_and_deltas(subset.rows, deltas), deltas]
            return [
                bloom_filter_join(df, lookup_df, self._found_by, subset.n_wanted)
                for df in stored_dfs
            ]
        buckets = self._buckets(lookup_df)
        stored_dfs = [self._versions(pending, buckets), self._deltas(pending, buckets)]
        return [self._sieved(df, lookup_df, buckets) for df in stored_dfs]

    def _unless_rewritten(
        self, row_versions: DataFrame, deltas: DataFrame
    ) -> DataFrame:
        key = order_keys_strings_last(row_versions, self._key)
        delta_keys = deltas.select(*key, F.col(_VERSION).alias("_written"))
        is_later = F.col("_written") > F.col(_VERSION)
        # An anti join would be pushed down to both sides of the union and scan the deltas for each.
        joined_df = join_on_key(row_versions, delta_keys, key, "left", also=[is_later])
        return joined_df.filter(F.isnull("_written")).drop(_VERSION, "_written")

    def _bucket(self) -> Column:
        """Return the hash bucket, casting values to strings so integer width does not affect it."""
        string_cols = [F.col(name).cast("string") for name in self._found_by]
        return F.pmod(F.xxhash64(*string_cols), _N_BUCKETS).cast("int")

    def _buckets(self, rows: DataFrame) -> _Buckets:
        return dict(sorted(rows.groupBy(self._bucket()).count().collect()))

    def _sieved(
        self, stored_df: DataFrame, lookup_df: DataFrame, buckets: _Buckets
    ) -> DataFrame:
        if len(buckets) <= _MAX_BUCKETS_IN_FILTER:
            return stored_df
        return bloom_filter_join(
            stored_df, lookup_df, self._found_by, sum(buckets.values())
        )

    def _write(self, rows: DataFrame, path: str, n_partitions: int = 1) -> None:
        if not self._found_by:
            rows.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(path)
            return
        rows = rows.withColumn(_BUCKET, self._bucket())
        partition_cols = []
        if n_partitions > 1:
            partition_cols = [_PARTITION]
            rows = rows.withColumn(_PARTITION, F.col(_BUCKET) % n_partitions)
            rows = rows.hint("rebalance", _PARTITION)
        writer = rows.sortWithinPartitions(*partition_cols, _BUCKET).write.partitionBy(
            *partition_cols
        )
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(path)

    def _scan(
        self, paths: Sequence[str], schema: StructType, buckets: _Buckets | None = None
    ) -> DataFrame:
        stored_schema = StructType([*schema]).add(_BUCKET, "integer")
        df = read_parquet(self._editions.spark, paths, stored_schema)
        if buckets is not None and len(buckets) <= _MAX_BUCKETS_IN_FILTER:
            # Parquet skips pages for ORed equality predicates, but hardly any for a long IN list.
            df = df.filter(
                reduce(or_, [F.col(_BUCKET) == n for n in buckets], F.lit(False))
            )
        return df.select(*schema.names)

    def _note_full_copy(
        self, version: OutputVersion, schema: StructType, n_partitions: int
    ) -> None:
        version.tables[self._name] = WHOLE
        version.note[self._name] = {
            "schema": schema.jsonValue(),
            "n_partitions": n_partitions,
        }

    def _versions(
        self, pending: OutputVersion | None, buckets: _Buckets | None
    ) -> DataFrame:
        snapshot = self._full_copy(self._history(pending)[-1], buckets)
        return _union_base_and_deltas(snapshot, self._deltas(pending, buckets))

    def _full_copy(
        self, base: OutputVersion, buckets: _Buckets | None = None
    ) -> DataFrame:
        metadata = base.note[self._name]
        path = base.path(self._name)
        schema = StructType.fromJson(metadata["schema"])
        n_partitions = metadata["n_partitions"]
        if not n_partitions:
            return self._scan([], schema)
        paths = [path]
        partition_ids = sorted({bucket % n_partitions for bucket in buckets or ()})
        scans_most_partitions = len(partition_ids) > n_partitions / 2
        if buckets is None or (
            scans_most_partitions and len(buckets) > _MAX_BUCKETS_IN_FILTER
        ):
            # Snapshots are immutable, so cache the file listing across batches.
            if path not in self._listed:
                self._listed = {path: self._scan(paths, schema)}
            return self._listed[path]
        if n_partitions > 1:
            folders = [
                f"{path}/{_PARTITION}={partition_id}" for partition_id in partition_ids
            ]
            paths = [
                folder
                for folder in folders
                if HadoopPath(self._editions.spark, folder).exists()
            ]
        return self._scan(paths, schema, buckets)

    def _deltas(
        self, pending: OutputVersion | None, buckets: _Buckets | None = None
    ) -> DataFrame:
        """Read the delta rows written since the latest snapshot."""
        *delta_versions, base = self._history(pending)
        schema = StructType.fromJson(base.note[self._name]["schema"])
        paths = [version.path(f"{self._name}_delta") for version in delta_versions]
        return self._scan(
            paths, schema.add(REMOVED, "boolean").add(_VERSION, "integer"), buckets
        )

    def _history(self, pending: OutputVersion | None) -> list[OutputVersion]:
        """Return the table's output versions, from the newest back to the latest snapshot."""
        history = []
        for version in chain([pending] if pending else [], self._editions.published()):
            if self._name in version.tables:
                history.append(version)
                if version.tables[self._name] == WHOLE:
                    return history
        raise FileNotFoundError(
            f"no table {self._name} is published in {self._editions.root}"
        )


def _union_base_and_deltas(copy: DataFrame, deltas: DataFrame) -> DataFrame:
    return copy.withColumn(_VERSION, F.lit(0)).unionByName(
        deltas.filter(~F.col(REMOVED)).drop(REMOVED)
    )
