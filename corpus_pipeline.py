"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve their input columns. Each result is materialized as Parquet
before the next stage reads it, so losing an executor recomputes at most part of one stage.

Every stage returns empty output for empty input, processes text without truncation, and tolerates
extra columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.llm import settings
from filingdesk.llm.mixing import plan_mixture, select_mixture
from filingdesk.llm.near_duplicates import drop_near_duplicates
from filingdesk.llm.packing import pack_documents
from filingdesk.llm.quality import filter_by_quality
from filingdesk.llm.queries import DOCUMENTS
from filingdesk.llm.secret_scan import redact_secrets
from filingdesk.llm.tokens import Vocabulary, count_tokens
from filingdesk.sources.tables import read_table
from filingdesk.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality threshold, including those with null or empty text.

    Thresholds are inclusive, a null language is evaluated like a known one, and duplicate rows get
    the same result.
    """
    return filter_by_quality(docs, language="lang")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents with at least 80% five-word shingle similarity and keep the lowest id.

    Duplicate rows collapse to one. Null and empty texts match no other document and are kept. A
    null id is kept only if its cluster has no other id.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and gets a null length.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70% of the tokens without replacement, weighted by domain, language and source.

    A null language or source forms its own stratum, and null or empty text counts as one token.
    Rows with the same source, language and id (including null) are selected or dropped together.
    """
    recipe = settings.SINGLE_EPOCH_RECIPE
    keys = ["doc_id", "lang", "source"]
    domain = settings.source_to_domain("source").alias("domain")
    tagged_docs = docs.select(F.struct("*").alias("document"), *keys, domain, "text")
    counts = materialize(
        count_tokens(tagged_docs, Vocabulary.load(), keep=[*keys, "domain"])
    )
    sampled_docs = select_mixture(
        tagged_docs.drop("text"), plan_mixture(counts, recipe), recipe
    )
    return sampled_docs.select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``pack_documents`` segments for 2,048-token sequences, adding ``ids_crc32``.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields
    only the end-of-text token.
    """
    return pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
