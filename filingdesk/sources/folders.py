"""List and load the files under a folder on the executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, but every file must
be either read or reported as rejected. They also read a file before a join can filter it out. This
module exposes the complete listing as a separate DataFrame, so a job can exclude already processed
files before loading the rest.
"""

from __future__ import annotations

import posixpath
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.session import shuffle_partitions
from filingdesk.storage.files import HadoopPath
from filingdesk.storage.scratch import materialize
from filingdesk.storage.task_files import resolve_filesystem
from filingdesk.tasks import Batches, map_batches

_LISTING_SCHEMA = "source_file string, size bigint"
_BATCH_BYTES = 16 << 20


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder, as ``source_file`` (relative path) and ``content``.

    The folder is listed eagerly, so files that arrive during the job appear in none of its tables.
    """
    return load_files(*list_path(spark, path))


def list_path(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the ``source_file`` listing for a file or folder, along with its base folder."""
    hadoop_path = HadoopPath(spark, path)
    if not hadoop_path.is_file():
        return (
            materialize(list_files(spark, path).select("source_file")),
            hadoop_path.qualified(),
        )
    folder, file_name = posixpath.split(hadoop_path.qualified())
    return spark.range(1).select(F.lit(file_name).alias("source_file")), folder


def list_files(
    spark: SparkSession, folder: str, triggers: DataFrame | None = None
) -> DataFrame:
    """Recursively list the ``source_file`` and ``size`` of every file under a folder.

    If a ``triggers`` stream is given, the folder is listed again for each of its rows.
    """
    hadoop_path = HadoopPath(spark, folder)
    if not hadoop_path.exists():
        raise FileNotFoundError(folder)
    address = hadoop_path.qualified()
    parallelism = spark.sparkContext.defaultParallelism
    triggers = spark.range(1, numPartitions=1) if triggers is None else triggers
    root_entries = triggers.select(F.lit(""), F.lit(None).cast("bigint"))
    partial_listing = map_batches(
        root_entries,
        _expand_folders,
        _LISTING_SCHEMA,
        address=address,
        enough=parallelism,
    )
    return map_batches(
        partial_listing.repartition(parallelism),
        _expand_folders,
        _LISTING_SCHEMA,
        address=address,
    )


def load_files(listing: DataFrame, folder: str) -> DataFrame:
    """Load the listed files as ``source_file`` and ``content``."""
    spark = listing.sparkSession
    paths = listing.select("source_file").repartition(
        shuffle_partitions(spark), "source_file"
    )
    address = HadoopPath(spark, folder).qualified()
    return map_batches(
        paths, _load_file_batches, "source_file string, content binary", address=address
    )


def _expand_folders(
    batches: Batches, address: str, enough: float = float("inf")
) -> Batches:
    """Expand folder entries (null size) into their contents, breadth-first.

    Once more than ``enough`` folders are pending, yield them unexpanded for parallel listing.
    """
    filesystem, root = resolve_filesystem(address)
    pending_folders = deque()
    for batch in batches:
        paths, sizes = batch.columns
        pending_folders.extend(paths.filter(sizes.is_null()).to_pylist())
        yield _build_listing_batch(paths.filter(sizes.is_valid()), sizes.drop_null())
    while 0 < len(pending_folders) <= enough:
        sizes = {}
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{pending_folders.popleft()}")
        ):
            path = entry.path.removeprefix(root).lstrip("/")
            if entry.type == fs.FileType.Directory:
                pending_folders.append(path)
            elif entry.is_file:
                sizes[path] = entry.size
        yield _build_listing_batch(sizes.keys(), sizes.values())
    yield _build_listing_batch(pending_folders, [None] * len(pending_folders))


def _build_listing_batch(
    paths: Iterable[str], sizes: Iterable[int | None]
) -> pa.RecordBatch:
    columns = [pa.array(paths, pa.string()), pa.array(sizes, pa.int64())]
    return pa.record_batch(columns, names=["source_file", "size"])


def _load_file_batches(batches: Batches, address: str) -> Batches:
    filesystem, root = resolve_filesystem(address)
    files, buffered_bytes = [], 0
    for batch in batches:
        for path in batch["source_file"].to_pylist():
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                files.append({"source_file": path, "content": stream.read()})
            buffered_bytes += len(files[-1]["content"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files)
                files, buffered_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)
