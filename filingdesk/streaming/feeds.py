"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from filingdesk.sources.folders import list_files

ITEM_SCHEMA = (
    "source_file string, source_row bigint, gl_fecha timestamp_ntz, fc_serie string,"
    " fc_docn string, gl_docn string, nom_terce string, vr_glosa string, estatus1 string,"
    " fecha_gl timestamp_ntz, gr_docn string, fecha_rep string"
)
CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, logged_at timestamp_ntz, deleted boolean,"
    f" {ITEM_SCHEMA}"
)

# By default Spark skips files over a week older than the newest one. Raise that to 1,000 years.
_MAX_FILE_AGE = "365000d"


def item_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw items from Parquet files."""
    return _create_stream_reader(spark, ITEM_SCHEMA, files_per_batch).parquet(folder)


def change_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream change events from Parquet files."""
    return _create_stream_reader(spark, CHANGE_SCHEMA, files_per_batch).parquet(folder)


def workbook_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``source_file`` of each newly discovered file, regardless of name, size or age.

    Executors list the folder once per batch, and the state store tracks the names already seen.
    Files must be fully written before they are moved into the folder.
    """
    ticks = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return list_files(spark, folder, ticks).select("source_file").dropDuplicates()


def with_delivery_counts(changes: DataFrame) -> DataFrame:
    """Append a row for each change in a batch with its cumulative delivery count, ``_so_far``.

    ``dropDuplicates`` would send all duplicates of a change to one task, whereas an aggregation
    combines them before the shuffle. Requires the ``update`` output mode. Pass the resulting
    batches to ``deduplicate_changes``.
    """
    counts = changes.groupBy("change_id").agg(F.count("*").alias("_so_far"))
    return changes.unionByName(counts, allowMissingColumns=True)


def deduplicate_changes(batch: DataFrame) -> DataFrame:
    """Return one row per change, with its ``n_deliveries`` in this batch and an ``is_new`` flag."""
    is_delivery = F.isnull("_so_far")
    change = F.when(is_delivery, F.struct(*batch.drop("_so_far").columns))
    return (
        batch.groupBy("change_id")
        .agg(
            F.first(change, ignorenulls=True).alias("change"),
            F.count_if(is_delivery).alias("n_deliveries"),
            (F.count_if(is_delivery) == F.max("_so_far")).alias("is_new"),
        )
        .select("change.*", "n_deliveries", "is_new")
    )


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
