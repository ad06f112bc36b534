"""Detect duplicate items and workbooks, which cause double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column, hash_columns
from filingdesk.operators.joins import join_lookup, join_salted
from filingdesk.operators.windows import (
    group_min,
    group_sum,
    with_window_measures,
    row_number,
)
from filingdesk.sources.workbooks import decode_workbooks
from filingdesk.spec import DEFAULT_SPEC, INVOICE_KEY, ITEM_ID, ITEM_VALUES, ReportSpec
from filingdesk.storage.scratch import materialize

_HEX_DIGITS_PER_PART = 15
_HASH_PARTS = 4


def duplicate_items(items: DataFrame) -> DataFrame:
    """Find items that match an earlier item on all cleaned values, with their first occurrence.

    Duplicates are rare, so candidates are found by shuffling one hash per item. Only those
    candidates are then sorted and compared on their actual values.
    """
    compare_cols = [name for name in ITEM_VALUES if name != "invoice_label"]
    hashed = items.select(
        *ITEM_ID, *compare_cols, hash_columns(*compare_cols).alias("hash")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    ranked_candidates = with_window_measures(
        materialize(join_lookup(hashed, duplicate_hashes, ["hash"]).drop("hash")),
        compare_cols,
        ITEM_ID,
        copy_no=row_number(),
        n_copies=group_sum(F.lit(1)),
        first=group_min(F.struct(*ITEM_ID)),
    )
    return ranked_candidates.filter(F.col("copy_no") > 1).select(
        *ITEM_ID,
        *INVOICE_KEY,
        "amount",
        "copy_no",
        "n_copies",
        F.col("first.source_file").alias("first_file"),
        F.col("first.source_row").alias("first_row"),
    )


def resent_workbooks(files: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Find workbooks with the same rows as an earlier one, even if reordered or re-saved.

    ``files`` must have ``source_file``, ``modified_at`` and ``content`` columns. Each workbook is
    fingerprinted by summing its rows' SHA-256 digests, which is independent of row order.
    """
    row_json = F.to_json(F.array(*map(as_column, spec.columns.values())))
    digest_parts = [
        F.conv(
            F.substring("digest", 1 + i * _HEX_DIGITS_PER_PART, _HEX_DIGITS_PER_PART),
            16,
            10,
        )
        for i in range(_HASH_PARTS)
    ]
    digest_sums = F.array(*[F.sum(part.cast("decimal(20,0)")) for part in digest_parts])
    file_metadata = F.struct(
        "modified_at", "source_file", F.sha2("content", 256).alias("bytes")
    )
    fingerprints = materialize(
        decode_workbooks(files, spec)
        .rows.select("source_file", F.sha2(row_json, 256).alias("digest"))
        .groupBy("source_file")
        .agg(digest_sums.alias("sums"), F.count("*").alias("n_rows"))
        .join(
            files.select("source_file", file_metadata.alias("arrival")), "source_file"
        )
    )
    fingerprint_cols = ["sums", "n_rows"]
    originals = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("arrival").alias("original")
    )
    return (
        join_salted(
            fingerprints, originals, fingerprint_cols, spread_by=["source_file"]
        )
        .filter(F.col("source_file") != F.col("original.source_file"))
        .select(
            "source_file",
            F.col("original.source_file").alias("original_file"),
            "n_rows",
            (F.col("arrival.bytes") == F.col("original.bytes")).alias("same_bytes"),
        )
    )
