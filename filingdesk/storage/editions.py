"""Atomically publish all outputs of a run as the next version of an output folder.

A run writes to a new ``edition-NNNNNN`` folder and marks it as published in its final step. Readers
use the latest published version, so a rerun replaces all previous output, an interrupted run is
never treated as complete, and nothing is overwritten while being read. An incremental table spans
several versions. This module never deletes versions, but ``Editions.superseded`` lists those
that are safe to delete. Each output supports only one writer at a time.

The ``CURRENT`` pointer file in the output folder names the latest published version, for readers
that only know the output path.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingdesk.storage.files import HadoopPath, read_parquet, store
from filingdesk.storage.scratch import scratch_folder
from filingdesk.storage.task_files import resolve_filesystem

# How a version stores an incremental table: as a full snapshot, a delta, or appended rows.
WHOLE = "whole"
PART = "part"
APPENDED = "appended"

POINTER_FILE = "CURRENT"

_VERSION_FOLDER_PATTERN = re.compile(r"edition-(\d+)")
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class OutputVersion:
    """The output folder of one run and the metadata published with it."""

    folder: str
    note: dict[str, Any] = field(default_factory=dict)

    @property
    def tables(self) -> dict[str, str]:
        """The storage mode (``WHOLE``, ``PART`` or ``APPENDED``) of each incremental table."""
        return self.note.setdefault("tables", {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append this version's rows to a table read by ``Editions.appended``."""
        self.tables[name] = APPENDED
        return store(df, self.path(name))


class Editions:
    """Manages the versions in one output folder.

    An incremental job passes its settings as ``rules``. Jobs with different rules, or none, are
    then prevented from writing to the folder, since they would mix incompatible rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: dict[str, Any] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._rules = rules
        self._seen: dict[int, OutputVersion] = {}
        if rules:
            self._require_same_rules()

    def published(self) -> Iterator[OutputVersion]:
        """Yield published versions, newest first. They are immutable, so each is cached."""
        for number in range(self._last_number(), 0, -1):
            if number not in self._seen:
                marker = HadoopPath(
                    self.spark, f"{self._folder(number)}/{_PUBLISHED_MARKER}"
                )
                if not marker.exists():
                    continue
                self._seen[number] = OutputVersion(
                    self._folder(number), marker.read_json()
                )
            yield self._seen[number]

    def current(self) -> OutputVersion | None:
        """Return the latest published version, or ``None`` if no run has finished."""
        return next(self.published(), None)

    def appended(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the rows appended to a table across all published versions."""
        return read_parquet(self.spark, self._parts(name), schema)

    def compact(self) -> None:
        """Compact the parts of each appended table into one new version that supersedes them."""
        latest_modes: dict[str, str] = {}
        for version in self.published():
            latest_modes = version.tables | latest_modes
        if names := [name for name, mode in latest_modes.items() if mode == APPENDED]:
            metadata = self.current().note | {"tables": dict.fromkeys(names, WHOLE)}
            with Editions(self.spark, self.root, metadata["rules"]).writing(
                **metadata
            ) as version:
                for name in names:
                    self.spark.read.parquet(*self._parts(name)).write.parquet(
                        version.path(name)
                    )

    def superseded(self) -> list[str]:
        """List the folders of interrupted runs and replaced versions that no reader needs."""
        retained, snapshot_tables = [], set()
        for version in self.published():
            if not retained or version.tables.keys() - snapshot_tables:
                retained.append(version.folder)
            snapshot_tables.update(
                name for name, mode in version.tables.items() if mode == WHOLE
            )
        # A run may have stopped between writing its published marker and updating the pointer.
        if (pointer := HadoopPath(self.spark, f"{self.root}/{POINTER_FILE}")).exists():
            retained.append(f"{self.root}/{pointer.read_text().strip()}")
        folders = [self._folder(number) for number in sorted(self._numbers())]
        older_folders = folders[: folders.index(retained[0])] if retained else []
        return [folder for folder in older_folders if folder not in retained]

    def begin(self, **metadata: Any) -> OutputVersion:
        """Create the folder for a new version, which is invisible to readers until published."""
        self._require_same_rules()
        folder = self._folder(self._last_number() + 1)
        HadoopPath(self.spark, folder).make_folder()
        return OutputVersion(folder, {**metadata, "rules": self._rules})

    def publish(self, version: OutputVersion) -> None:
        """Atomically make the version visible to readers."""
        HadoopPath(self.spark, version.path(_PUBLISHED_MARKER)).write_json(version.note)
        name = version.folder.rpartition("/")[2]
        HadoopPath(self.spark, f"{self.root}/{POINTER_FILE}").replace_text(f"{name}\n")

    @contextmanager
    def writing(self, **metadata: Any) -> Iterator[OutputVersion]:
        """Begin a version and publish it unless the block raises."""
        version = self.begin(**metadata)
        yield version
        self.publish(version)

    def _parts(self, name: str) -> list[str]:
        paths = []
        for version in self.published():
            if name in version.tables:
                paths.append(version.path(name))
                if version.tables[name] == WHOLE:
                    break
        return paths

    def _require_same_rules(self) -> None:
        current = self.current()
        if current and current.note["rules"] != self._rules:
            raise ValueError(
                f"{self.root} was written under other rules: {current.note['rules']}"
            )

    def _last_number(self) -> int:
        """Return the highest version number started, searching forward from the pointer if any."""
        pointer = HadoopPath(self.spark, f"{self.root}/{POINTER_FILE}")
        if not pointer.exists():
            return max(self._numbers(), default=0)
        number = int(_VERSION_FOLDER_PATTERN.match(pointer.read_text())[1])
        while HadoopPath(self.spark, self._folder(number + 1)).exists():
            number += 1
        return number

    def _numbers(self) -> list[int]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, HadoopPath(self.spark, self.root).names()
        )
        return [int(match[1]) for match in matches if match]

    def _folder(self, number: int) -> str:
        return f"{self.root}/edition-{number:06d}"


def current_folder(output_dir: str) -> str:
    """Return the version folder named by the output's pointer file.

    No Spark session is required. A path without a scheme is treated as local.
    """
    output_dir = str(output_dir).rstrip("/")
    filesystem, root = resolve_filesystem(
        output_dir if ":/" in output_dir else f"file:{os.path.abspath(output_dir)}"
    )
    if not filesystem.get_file_info(f"{root}/{POINTER_FILE}").is_file:
        raise FileNotFoundError(f"nothing is published in {output_dir}")
    with filesystem.open_input_stream(f"{root}/{POINTER_FILE}") as pointer:
        return f"{output_dir}/{pointer.read().decode().strip()}"


def new_output_version(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[OutputVersion]:
    """Write the next version of ``output_dir``, or of a scratch folder if none is given."""
    return Editions(spark, output_dir or scratch_folder(spark)).writing()
