"""Materialize intermediate tables on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from filingdesk.session import is_local
from filingdesk.storage.files import HadoopPath, store

_materialized: WeakSet[DataFrame] = WeakSet()


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filingdesk-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    path = f"{checkpoint_folder(spark).rstrip('/')}/filingdesk-{uuid4().hex}"
    HadoopPath(spark, path).make_folder(temporary=True)
    return path


def materialize(table: DataFrame, **options: str) -> DataFrame:
    """Compute a table once and truncate its lineage, for plans that read it several times.

    A table returned by this function is not rewritten. ``options`` go to the Parquet writer.
    """
    if table not in _materialized:
        table = store(table, f"{scratch_folder(table.sparkSession)}/rows", **options)
        _materialized.add(table)
    return table
