"""Folder listings, marker files and Parquet I/O on any file system that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# For input-sized tables: about a third smaller than the default codec, and nearly as fast.
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class HadoopPath:
    """A file or folder on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the unescaped, fully qualified path, which resolves the same on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def make_folder(self, temporary: bool = False) -> None:
        """Create a folder, failing if it exists. If ``temporary``, it is deleted on exit."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(self.qualified())
        if temporary:
            self._system.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, value: Any) -> None:
        """Atomically create a JSON file."""
        temp_path = self._write_beside(self._system, json.dumps(value))
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.qualified()}")

    def replace_text(self, text: str) -> None:
        """Atomically replace the contents of a small file, so readers never see a partial write."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        conf = self._system.getConf()
        if self._system.getUri().getScheme() == "file":
            # Replacing a local file is atomic only if it has no checksum sidecar file.
            raw_fs = hadoop.FileSystem.getLocal(conf).getRawFileSystem()
            if not raw_fs.rename(self._write_beside(raw_fs, text), self._path):
                raise OSError(f"could not replace {self.qualified()}")
        else:
            rename_option = getattr(hadoop, "Options$Rename")
            overwrite = self._spark.sparkContext._gateway.new_array(rename_option, 1)
            overwrite[0] = rename_option.OVERWRITE
            context = hadoop.FileContext.getFileContext(self._system.getUri(), conf)
            context.rename(
                self._write_beside(self._system, text), self._path, overwrite
            )

    def _write_beside(self, filesystem: Any, text: str) -> Any:
        temp_path = self._path.suffix(f".unfinished-{uuid4().hex}")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path


def store(table: DataFrame, path: str, *partition_by: str, **options: str) -> DataFrame:
    """Write a table to a new Parquet folder and read it back."""
    table.write.options(**options).partitionBy(*partition_by).parquet(path)
    stored_df = read_parquet(table.sparkSession, [path], table.schema)
    return stored_df.select(*table.columns) if partition_by else stored_df


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet folders with an explicit schema."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
