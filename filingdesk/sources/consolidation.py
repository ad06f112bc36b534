"""Consolidate exports from multiple source systems into one cleaned item table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from filingdesk.operators.cleaning import clean_items, is_accepted
from filingdesk.sources import csv_exports, workbooks
from filingdesk.spec import DEFAULT_SPEC, ITEM_ID, ReportSpec, require_columns
from filingdesk.storage.files import store
from filingdesk.storage.scratch import materialize


@dataclass(frozen=True)
class TableSource:
    """A source backed by a table of raw items. ``origin`` identifies it after consolidation."""

    origin: str
    table: DataFrame
    spec: ReportSpec = DEFAULT_SPEC

    def required_columns(self) -> list[str]:
        return [*self.spec.columns.values(), *self.spec.order, *self.spec.carry]

    def raw_items(self) -> DataFrame:
        """Return the raw items as a DataFrame that is cheap to filter and scan repeatedly."""
        return self.table

    def read(self, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
        """Return the raw items and any invalid files or lines written to ``quarantine_path``."""
        return self.table, self.table.filter(F.lit(False))


class CsvSource(TableSource):
    """A source backed by a table of CSV lines."""

    def required_columns(self) -> list[str]:
        return [*ITEM_ID, "line"]

    def raw_items(self) -> DataFrame:
        return csv_exports.select_valid_rows(self._parse())

    def read(self, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
        parsed = self._parse()
        return csv_exports.select_valid_rows(parsed), store(
            csv_exports.select_invalid_lines(parsed), quarantine_path
        )

    def _parse(self) -> DataFrame:
        """Parse and materialize the lines so predicate pushdown cannot re-parse them per filter."""
        return materialize(csv_exports.parse_csv_lines(self.table, self.spec))


class WorkbookSource(TableSource):
    """A source backed by a table of workbook files."""

    def required_columns(self) -> list[str]:
        return ["source_file", "content"]

    def raw_items(self) -> DataFrame:
        return materialize(workbooks.decode_workbooks(self.table, self.spec).rows)

    def read(self, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
        with workbooks.decoded_once(self.table, self.spec) as decoded:
            return materialize(decoded.rows), store(decoded.refused, quarantine_path)


def validate_sources(sources: Sequence[TableSource]) -> None:
    """Fail fast on an empty source list, duplicate origins or missing required columns."""
    if not sources or len({source.origin for source in sources}) < len(sources):
        raise ValueError("give at least one source, each with an origin of its own")
    for source in sources:
        require_columns(source.table, source.required_columns())


def consolidated_items(sources: Sequence[TableSource]) -> DataFrame:
    """Clean each source with its own spec and union the items, tagged with their ``origin``.

    Rows are not deduplicated. Columns missing from a source are filled with nulls.
    """
    validate_sources(sources)
    return _union_sources(
        {s.origin: clean_items(s.raw_items(), s.spec) for s in sources}
    )


def consolidate_items(sources: Sequence[TableSource], folder: str) -> DataFrame:
    """Write ``consolidated_items`` to the ``items`` table under ``folder`` and return it.

    Also writes invalid files and lines to ``quarantine/<origin>``, and per-origin metrics to
    ``counts``: rows read, rows rejected by status, rows kept, and files or lines quarantined.
    Row counts are collected in the same pass as cleaning.
    """
    validate_sources(sources)
    observed_sources, read_results = [], {}
    for source in sources:
        raw_items, quarantined = source.read(f"{folder}/quarantine/{source.origin}")
        observation = Observation()
        observed_items = raw_items.observe(observation, *_status_counts(source.spec))
        observed_sources.append(TableSource(source.origin, observed_items, source.spec))
        read_results[source.origin] = (raw_items, observation, quarantined)
    items = store(consolidated_items(observed_sources), f"{folder}/items")
    counts = {
        s.origin: _ingestion_counts(*read_results[s.origin], s.spec) for s in sources
    }
    _union_sources(counts).write.parquet(f"{folder}/counts")
    return items


def _union_sources(tables_by_origin: dict[str, DataFrame]) -> DataFrame:
    tables = [
        df.select(F.lit(origin).alias("origin"), "*")
        for origin, df in tables_by_origin.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _status_counts(spec: ReportSpec) -> list[Column]:
    has_accepted_status = is_accepted(spec.columns["status"], spec)
    return [
        F.count("*").alias("n_read"),
        F.count_if(has_accepted_status).alias("n_kept"),
    ]


def _ingestion_counts(
    raw_items: DataFrame,
    observation: Observation,
    quarantined: DataFrame,
    spec: ReportSpec,
) -> DataFrame:
    # With no accepted statuses, Spark prunes the source from the cleaning plan and collects no
    # observed metrics.
    metrics = (
        observation.get
        if spec.statuses
        else raw_items.agg(*_status_counts(spec)).first()
    )
    n_read, n_kept = (
        F.lit(metrics[name]).cast("bigint") for name in ("n_read", "n_kept")
    )
    return quarantined.agg(
        n_read.alias("n_read"),
        (n_read - n_kept).alias("n_rejected"),
        n_kept.alias("n_kept"),
        F.count("*").alias("n_refused"),
    )
