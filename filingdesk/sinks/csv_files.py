"""Write the report as UTF-8 CSV files with display headers, partitioned by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from filingdesk.layout import DEFAULT_LAYOUT, REPORT_COLUMNS, Layout
from filingdesk.operators.export import export_texts, rename_for_export

# Escape quotes by doubling them and disable trimming, so that any string round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    report: DataFrame, path: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write CSV files, each sorted by position, and verify that they read back unchanged.

    The report must be non-empty. Its checksum is computed during the write to avoid storing a copy.
    Returns a lazy DataFrame with ``category``, ``position`` and the formatted string columns.
    """
    formatted = export_texts(report).select("category", "position", *REPORT_COLUMNS)
    checksum = F.sum(
        F.xxhash64("category", *REPORT_COLUMNS).cast("decimal(28,0)")
    ).alias("sum")
    observation = Observation()
    sorted_df = formatted.observe(observation, checksum).sortWithinPartitions(
        "category", "position"
    )
    output_df = rename_for_export(sorted_df.select("category", *layout.columns), layout)
    output_df.write.partitionBy("category").csv(path, emptyValue="", **_CSV_OPTIONS)
    if (
        read_csv(report.sparkSession, path, layout).agg(checksum).first().asDict()
        != observation.get
    ):
        raise OSError(f"the files in {path} do not hold the report that was written")
    return formatted


def read_csv(
    spark: SparkSession, path: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read a CSV export as strings, mapping display headers back to report column names."""
    headers = [*layout.headers.values(), "category"]
    schema = StructType([StructField(header, StringType()) for header in headers])
    df = spark.read.csv(path, schema, multiLine=True, **_CSV_OPTIONS)
    return df.toDF(*layout.columns, "category").fillna("")
