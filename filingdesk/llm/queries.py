"""Queries that run the corpus operators on a data directory's ``documents`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.llm import settings
from filingdesk.llm.licenses import scan_licenses
from filingdesk.llm.link_trust import classify_urls
from filingdesk.llm.minmax import MinHashSpec
from filingdesk.llm.mixing import mix_sources
from filingdesk.llm.near_duplicates import group_near_duplicates
from filingdesk.llm.packing import pack_documents
from filingdesk.llm.quality import BASE_THRESHOLDS, evaluate_quality
from filingdesk.llm.secret_scan import PATTERN_KINDS, scan_secrets
from filingdesk.llm.shards import (
    ShardLayout,
    concatenate_documents,
    read_training_shards,
    write_training_shards,
)
from filingdesk.llm.syncmers import fingerprint_documents
from filingdesk.llm.templates import extract_main_text
from filingdesk.llm.tokens import Vocabulary, count_tokens
from filingdesk.sources.tables import read_table
from filingdesk.storage.scratch import materialize, scratch_folder

DOCUMENTS = "documents"
PAGES = "pages"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, based on URL rules or link-based host trust."""
    return classify_urls(read_table(spark, data_dir, PAGES), settings.URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, PAGES))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed thresholds and ``kept`` flag."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, DOCUMENTS), language="lang"
    )
    base_failed = F.arrays_overlap(
        "failed", F.lit([rule.name for rule in BASE_THRESHOLDS])
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% similarity and its ``kept`` flag."""
    return group_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS), MinHashSpec(percent=85)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, used to find its passages in other texts."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return fingerprint_documents(docs).select("doc_id", "fingerprint")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the class of the most restrictive one."""
    licenses = scan_licenses(read_table(spark, data_dir, DOCUMENTS))
    return licenses.select("doc_id", "licenses", "license_class", "sentence_ids")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted source mixture, with one row per document per epoch that uses it."""
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "domain", settings.source_to_domain("source")
    )
    token_counts = count_tokens(
        docs, Vocabulary.load(), keep=["doc_id", "domain", "lang", "source"]
    )
    return mix_sources(materialize(token_counts), settings.RECIPE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, data_dir, DOCUMENTS), Vocabulary.load())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as shuffled shards and return the slot index with read-back checksums."""
    output_dir = output or f"{scratch_folder(spark)}/shards"
    vocabulary = Vocabulary.load()
    layout = ShardLayout(vocabulary.dtype)
    docs = read_table(spark, data_dir, DOCUMENTS)
    sequences = concatenate_documents(docs, vocabulary, layout.sequence_length)
    index = write_training_shards(sequences, output_dir, "epoch 0", layout)
    checksums = read_training_shards(spark, output_dir).select(
        "slot", F.crc32("ids").alias("ids_crc32")
    )
    # Force a sort-merge join: Spark estimates this side from the shard count and would broadcast it.
    return index.join(checksums.hint("merge"), "slot")
