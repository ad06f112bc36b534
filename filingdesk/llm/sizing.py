"""Scale task counts with corpus size for shuffles that move all token ids."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from filingdesk.session import shuffle_partitions

# Approximate limit on the bytes sorted per task, which also bounds recomputation if a task fails.
BYTES_PER_TASK = 1 << 30


def compute_num_tasks(spark: SparkSession, n_groups: int, group_bytes: int) -> int:
    """Return the number of tasks to use for ``n_groups`` equally sized groups.

    Uses the session's shuffle partition count, increased if needed to keep tasks small. There is
    at least one task, and at most one per group.
    """
    required_tasks = math.ceil(n_groups * group_bytes / BYTES_PER_TASK)
    return max(1, min(n_groups, max(required_tasks, shuffle_partitions(spark))))
