"""Read semicolon-delimited exports, resolving columns from each file's header.

Spark's CSV source applies one column order to all files and silently repairs malformed quoting.
These exports vary in schema and malformed lines must be quarantined, so lines are parsed with
column expressions instead. Fields never span lines, so files of any size can be parsed in parallel.
"""

from __future__ import annotations

import io
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column
from filingdesk.operators.joins import join_lookup
from filingdesk.operators.windows import with_window_measures, row_number
from filingdesk.sources.folders import list_path
from filingdesk.spec import DEFAULT_SPEC, ITEM_ID, ReportSpec, require_columns
from filingdesk.storage.scratch import materialize
from filingdesk.storage.task_files import resolve_filesystem
from filingdesk.tasks import Batches, map_batches

_BYTE_ORDER_MARK = "\ufeff"
_LINES_PER_BATCH = 8192

# A field is either enclosed in double quotes, with inner quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN});"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or folder as ``source_file``, ``source_row`` (1-based) and ``line``.

    Spark's text source splits large files across tasks but skips some file names. Any listed file
    for which it returns no lines is read directly, within a single task.
    """
    listing, folder = list_path(spark, path)
    prefix = folder.rstrip("/") + "/"
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    scanned = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.substr(file_path, F.lit(len(prefix) + 1)).alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("as_read"),
            F.col("value").alias("line"),
        )
    )
    numbered = with_window_measures(
        scanned, ["source_file"], ["block", "as_read"], source_row=row_number()
    )
    skipped_files = listing.subtract(scanned.select("source_file").distinct())
    schema = "source_file string, source_row bigint, line string"
    fallback_lines = map_batches(
        skipped_files.repartition("source_file"),
        _read_line_batches,
        schema,
        address=folder,
    )
    return numbered.select(*ITEM_ID, "line").union(materialize(fallback_lines))


def parse_csv_lines(lines: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Validate and parse CSV lines, treating the first line of each file as its header.

    ``lines`` must have ``source_file``, ``source_row`` and ``line``. ``verdict`` is the first match
    among ``bad_header``, ``blank``, ``malformed``, ``repeated_header`` and ``ok``. Valid lines get
    the ten export columns, with empty fields as null. Invalid lines keep their raw ``line``.
    """
    require_columns(lines, [*ITEM_ID, "line"])
    lines = lines.select(*ITEM_ID, "line")
    column_names = list(spec.columns.values())
    headers = materialize(_parse_headers(lines, column_names))
    data_lines = (
        join_lookup(lines, headers, ["source_file"], spread_by=["source_row"])
        .filter(F.col("source_row") > F.col("header_row"))
        .withColumn("fields", _split_raw_fields(F.col("line")))
    )
    fields = F.col("fields")
    header_names = F.col("titles")
    # Checking the first field short-circuits the full comparison for nearly all lines.
    is_header = (_unquote(fields[0]) == header_names[0]) & (
        F.transform(fields, _unquote) == header_names
    )
    parse_status = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(F.col("line") == "", "blank")
        .when(~F.array_size(fields).eqNullSafe(F.array_size(header_names)), "malformed")
        .when(is_header, "repeated_header")
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    projected = data_lines.withColumn("verdict", parse_status).select(
        *ITEM_ID,
        "verdict",
        *[
            F.when(is_valid, fields[F.col("places")[i]]).alias(name)
            for i, name in enumerate(column_names)
        ],
        F.when(~is_valid, F.col("line")).alias("line"),
    )
    return projected.withColumns(
        {
            name: F.when(~as_column(name).isin("", '""'), _unquote(as_column(name)))
            for name in column_names
        }
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as raw items."""
    return parsed.filter(F.col("verdict") == "ok").drop("verdict", "line")


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their ``verdict`` and raw text."""
    return parsed.filter(F.col("verdict") != "ok").select(*ITEM_ID, "verdict", "line")


def land_csv_lines(
    lines: DataFrame, folder: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the ``rows`` and ``refused`` tables under ``folder`` and return all parsed lines."""
    parsed = materialize(parse_csv_lines(lines, spec))
    select_valid_rows(parsed).write.parquet(f"{folder}/rows")
    select_invalid_lines(parsed).write.parquet(f"{folder}/refused")
    return parsed


def _read_line_batches(batches: Batches, address: str) -> Batches:
    filesystem, root = resolve_filesystem(address)
    for path in (
        path for batch in batches for path in batch["source_file"].to_pylist()
    ):
        stream = filesystem.open_input_stream(f"{root}/{path}")
        with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as reader:
            records = (
                {
                    "source_file": path,
                    "source_row": line_no,
                    "line": line.removesuffix("\n"),
                }
                for line_no, line in enumerate(reader, 1)
            )
            while chunk := list(islice(records, _LINES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk)


def _parse_headers(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Return each file's header row number, header names and 0-based required column indices."""
    first_lines = lines.groupBy("source_file").agg(
        F.min(F.struct("source_row", "line")).alias("first")
    )
    header_line = F.regexp_replace("first.line", rf"\A{_BYTE_ORDER_MARK}", "")
    column_indices = F.array(
        *[F.array_position("titles", name).cast("int") - 1 for name in column_names]
    )
    return (
        first_lines.select(
            "source_file",
            F.col("first.source_row").alias("header_row"),
            F.transform(_split_raw_fields(header_line), _unquote).alias("titles"),
        )
        .withColumn("places", column_indices)
        .withColumn("header_ok", F.coalesce(F.array_min("places") >= 0, F.lit(False)))
    )


def _split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(";"))
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        line.rlike(_VALID_LINE_PATTERN),
        F.regexp_extract_all(terminated_line, F.lit(_NEXT_FIELD_PATTERN)),
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
