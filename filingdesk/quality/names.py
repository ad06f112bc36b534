"""Canonicalize payer names by fuzzy matching their spelling variants.

Two distinct names have edit distance 1 if and only if they share a pattern "prefix, one optional
character, suffix". Names are grouped by pattern and linked to one representative per group, which
avoids pairwise comparison. A pattern matches at most 37 names: one per letter or digit, and one
without the optional character.
"""

from __future__ import annotations

import re
import unicodedata
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.operators.components import connected_components
from filingdesk.operators.joins import join_lookup
from filingdesk.storage.scratch import materialize
from filingdesk.tasks import Batches, map_batches

_NON_ALPHANUMERIC = re.compile("[^A-Za-z0-9]+")
_DIGEST_BYTES = 16
_PATTERNS_PER_BATCH = 100_000


def entity_name_clusters(items: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent spelling in its cluster.

    Names are normalized to unaccented, uppercase ASCII letters and digits, and compared in full.
    A cluster is a connected component of names linked by a single insertion, deletion or
    substitution.
    """
    name_counts = items.filter(F.col("entity").isNotNull()).groupBy("entity").count()
    schema = "entity string, n_items bigint, normalized string, node binary"
    names = materialize(
        map_batches(name_counts, _normalize_names, schema).filter(
            F.col("normalized") != ""
        )
    )

    nodes = names.select("node", "normalized").distinct()
    patterns = map_batches(nodes, _hash_name_patterns, "node binary, pattern binary")
    edges = patterns.select("node", F.min("node").over(Window.partitionBy("pattern")))
    names_with_root = join_lookup(
        names, connected_components(edges), ["node"], "left", ["entity"]
    )
    members = names_with_root.withColumn("cluster", F.coalesce("root", "node"))

    most_frequent_name = F.min(F.struct(-F.col("n_items"), "entity"))["entity"]
    clusters = members.groupBy("cluster").agg(
        most_frequent_name.alias("canonical_entity"), F.count("*").alias("n_spellings")
    )
    return join_lookup(
        members, materialize(clusters), ["cluster"], spread_by=["entity"]
    ).select("entity", "normalized", "n_items", "canonical_entity", "n_spellings")


def _normalize_names(batches: Batches) -> Batches:
    for batch in batches:
        decomposed = (
            unicodedata.normalize("NFD", name) for name in batch["entity"].to_pylist()
        )
        normalized = [_NON_ALPHANUMERIC.sub("", name).upper() for name in decomposed]
        yield pa.record_batch(
            {
                "entity": batch["entity"],
                "n_items": batch["count"],
                "normalized": pa.array(normalized, pa.string()),
                "node": pa.array(
                    [_digest(name.encode()) for name in normalized], pa.binary()
                ),
            }
        )


def _hash_name_patterns(batches: Batches) -> Batches:
    """Hash each name's patterns, in time and space linear in the name's length."""
    nodes, patterns = [], []
    for batch in batches:
        for node, name in zip(
            batch["node"].to_pylist(), batch["normalized"].to_pylist()
        ):
            prefixes = _prefix_digests(name)
            suffixes = _prefix_digests(name[::-1])[::-1]
            insertions, substitutions = zip(prefixes, suffixes), zip(
                prefixes, suffixes[1:]
            )
            patterns += [
                _digest(prefix + suffix)
                for prefix, suffix in (*insertions, *substitutions)
            ]
            nodes += [node] * (len(patterns) - len(nodes))
            if len(patterns) >= _PATTERNS_PER_BATCH:
                yield pa.record_batch({"node": nodes, "pattern": patterns})
                nodes, patterns = [], []
    if patterns:
        yield pa.record_batch({"node": nodes, "pattern": patterns})


def _prefix_digests(text: str) -> list[bytes]:
    hasher = blake2b(digest_size=_DIGEST_BYTES)
    digests = [hasher.digest()]
    for character in text:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=_DIGEST_BYTES).digest()
