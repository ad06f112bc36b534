"""Range-partition a table into numbered slices of roughly equal size.

Row numbers and running sums normally need one task per group, or a single task for the whole
table. With slices each task processes a contiguous range of the sort order, and only a few totals
per slice are exchanged. The boundaries are sample quantiles computed once, so a row's slice
depends only on its values and is deterministic across passes and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from filingdesk.functions.common import hash_columns
from filingdesk.storage.scratch import materialize

SLICE = "_slice"

MIN_ROWS_PER_SLICE = 1_000
TARGET_ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 100_000

# The sample used to choose boundaries is the only data collected to the driver.
SAMPLED_ROWS_PER_SLICE = 200
MAX_SAMPLED_ROWS = 1_000_000

# Large literals slow down query planning. Above this size, boundaries are read from a table.
MAX_CUT_CHARS_IN_PLAN = 256 << 10


class RangeSlices:
    """Range partitions of ``rows`` in ascending order of ``levels``, nulls first.

    Each level is a list of columns that subdivides the groups of the previous level, such as the
    invoice key and then the sheet order. Boundaries fall between groups where possible, and only
    large groups are split. Use a lower ``rows_per_slice`` for wide rows. Pass ``n_rows`` to skip
    a count.
    """

    def __init__(
        self,
        rows: DataFrame,
        *levels: Sequence[str],
        rows_per_slice: int = TARGET_ROWS_PER_SLICE,
        n_rows: int = 0,
    ):
        self._spark = rows.sparkSession
        self._prefixes = list(accumulate(tuple(level) for level in levels if level))
        self._split_groups: dict[tuple[str, ...], set[int]] = {
            p: set() for p in self._prefixes
        }
        # Each boundary is a sort key prefix of the row that starts a slice, as JSON. Omitted
        # columns are null, which sorts before every value.
        self._cuts: list[str] = []

        n_rows = n_rows or rows.count()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_slices = _slice_count(n_rows, rows_per_slice, cores)
        sample = self._sorted_sample(rows, n_rows, n_slices) if n_slices > 1 else []
        for index in sorted(
            {len(sample) * i // n_slices for i in range(1, n_slices)} - {0}
        ):
            self._cut_between(sample[index - 1], sample[index])

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def splits(self, group: Sequence[str]) -> Column:
        """Return a predicate for rows whose group spans slices, with a few false positives.

        ``group`` lists the columns of the leading levels. Each boundary splits at most one group.
        """
        if not group:
            return F.lit(bool(self._cuts))
        hashes = self._split_groups[tuple(group)]
        return hash_columns(*group).isin(sorted(hashes)) if hashes else F.lit(False)

    def number(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column by binary search over the boundaries, one bit per step."""
        sort_key = F.struct(*self._prefixes[-1])
        # Cast the sort key to the exact boundary type once, to avoid a cast in every comparison.
        boundary_type = rows.select(sort_key).schema[0].dataType.toNullable()
        rows = rows.withColumns(
            {"_place": sort_key.cast(boundary_type), SLICE: F.lit(0)}
        )
        for midpoints in self._search_steps(ArrayType(boundary_type)):
            boundary = F.get(midpoints, SLICE)
            next_bit = F.when(boundary <= F.col("_place"), 1).otherwise(0)
            rows = rows.withColumn(SLICE, F.col(SLICE) * 2 + next_bit)
        return rows.drop("_place")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice. Windows partitioned by ``SLICE`` need no further shuffle."""
        return self.number(rows).repartitionById(len(self), SLICE)

    def _search_steps(self, array_type: ArrayType) -> list[Column]:
        """Return the array of candidate boundaries for each step of the binary search."""
        if sum(map(len, self._cuts)) <= MAX_CUT_CHARS_IN_PLAN:
            return [
                F.from_json(F.lit(boundaries), array_type)
                for boundaries in self._midpoints
            ]
        parsed = self._stored_midpoints.withColumn(
            "cuts", F.from_json("cuts", array_type)
        )
        steps = range(len(self._midpoints))
        return [
            parsed.filter(F.col("step") == step).select("cuts").scalar()
            for step in steps
        ]

    @cached_property
    def _midpoints(self) -> list[str]:
        bits = reversed(range(len(self._cuts).bit_length()))
        return [
            f"[{','.join(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])}]" for bit in bits
        ]

    @cached_property
    def _stored_midpoints(self) -> DataFrame:
        steps = pa.table({"step": range(len(self._midpoints)), "cuts": self._midpoints})
        return materialize(self._spark.createDataFrame(steps))

    def _sorted_sample(self, rows: DataFrame, n_rows: int, n_slices: int) -> list[Row]:
        """Collect a sorted sample with the JSON and hash of each sort key prefix."""
        sample_size = min(n_slices * SAMPLED_ROWS_PER_SLICE, MAX_SAMPLED_ROWS)
        values = F.array(*[F.to_json(F.struct(*prefix)) for prefix in self._prefixes])
        hashes = F.array(*[hash_columns(*prefix) for prefix in self._prefixes])
        return (
            rows.sample(min(1.0, sample_size / n_rows), seed=0)
            .orderBy(*self._prefixes[-1])
            .select(values.alias("values"), hashes.alias("hashes"))
            .take(2 * sample_size)
        )

    def _cut_between(self, before: Row, after: Row) -> None:
        """Add a boundary at the coarsest level that separates two adjacent sample rows."""
        for depth, prefix in enumerate(self._prefixes):
            if before["values"][depth] != after["values"][depth]:
                break
            self._split_groups[prefix].add(after["hashes"][depth])
        self._cuts.append(after["values"][depth])


def _slice_count(n_rows: int, rows_per_slice: int, cores: int) -> int:
    """Round the slice count up to a multiple of ``cores``, within the size and count limits."""
    waves = math.ceil(n_rows / (rows_per_slice * cores))
    return max(1, min(waves * cores, n_rows // MIN_ROWS_PER_SLICE, MAX_SLICES))
