"""Create and tune the Spark session. These settings do not affect job results."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the caller or the cluster configuration.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries keep state for every invoice and change processed, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per-task input limits for large jobs. Rows take about ten times their on-disk size in memory.
ROWS_PER_TASK = 250_000
BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}

# Maps (session, config key) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("filingdesk")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONFIG, **(settings or {})}).getOrCreate()

    sc = spark.sparkContext
    defaults = dict(DEFAULT_CONFIG)
    if is_local(spark):
        # Local mode has few cores and small inputs, which benefit from smaller file splits.
        cores = str(sc.defaultParallelism)
        defaults["spark.sql.shuffle.partitions"] = cores
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
        defaults["spark.sql.files.openCostInBytes"] = "1m"
    for key, value in defaults.items():
        if key not in (settings or {}) and not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``ROWS_PER_TASK``."""
    return max(shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))


def limit_task_size(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Temporarily limit task size so that jobs over ``n_rows`` can sort and aggregate in memory.

    Larger inputs then produce more tasks instead of larger ones. Stricter session limits are
    preserved, and no settings change if the rows fit in a single task.
    """
    if n_rows <= ROWS_PER_TASK:
        return nullcontext()
    byte_limits = {
        key: min(max_bytes, _parse_byte_size(spark.conf.get(key)))
        for key, max_bytes in BYTES_PER_TASK.items()
    }
    return overriding(
        spark,
        byte_limits
        | {"spark.sql.shuffle.partitions": partition_count_for_rows(spark, n_rows)},
    )


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings.

    Overrides are visible to other threads, and contexts from different threads may overlap.
    """
    with _overrides_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), [spark.conf.get(key, None)]).append(
                str(value)
            )
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in settings.items():
                original_value, *active_overrides = _overrides.pop((spark, key))
                active_overrides.remove(str(value))
                if active_overrides:
                    _overrides[spark, key] = [original_value, *active_overrides]
                    spark.conf.set(key, active_overrides[-1])
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
