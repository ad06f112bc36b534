"""Cluster near-duplicate documents by shingle set similarity and keep one per cluster.

LSH banding over min-max hash signatures generates candidates, and every edge is verified against
the full shingle sets. Buckets are never capped or exploded into all candidate pairs:

1. Collapse all documents with identical shingle sets into a single node.
2. Compare each bucket member with the bucket's hub, its most central member. This connects a
   cluster of near duplicates with only a few comparisons per member.
3. If a bucket still spans multiple components, rebucket its nodes by their rarest shingles (prefix
   filtering). Any matching pair must share one of these, so this separates texts that only quote
   the same passage.
4. Compare the remaining nodes exactly, in bounded-size tiles that emit only the edges that merge
   components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from filingdesk.functions.common import as_column, count_sum
from filingdesk.llm.columns import select_id_and_text, text_or_empty, get_column_type
from filingdesk.llm.minmax import MinHashSpec, MinMaxHasher, hash_shingles
from filingdesk.operators.components import connected_components
from filingdesk.operators.joins import join_hint, join_lookup
from filingdesk.storage.scratch import materialize
from filingdesk.tasks import Batches, map_batches, map_groups

# A tile holds two blocks of about this many shingles each. Small sets are given a minimum weight,
# which also bounds the number of sets per block.
SHINGLES_PER_BLOCK = 250_000
_MIN_DOC_WEIGHT = 250

_ROWS_PER_CHUNK = 256


def group_near_duplicates(
    docs: DataFrame,
    spec: MinHashSpec = MinHashSpec(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true when
    it equals the row's own id. Shingles are computed over the full text by ``hash_shingles`` and
    compared by 64-bit hash. The similarity threshold is inclusive.

    A text that is null or has no words has no shingles and matches nothing. Rows that share an id
    are each clustered by their own text, so duplicate rows get the same result. ``component_id``
    is null only if every id in the component is null. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    return _flag_duplicates(select_id_and_text(docs, doc_id, text), spec).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    spec: MinHashSpec = MinHashSpec(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with their original columns.

    Rows with the same id and text are deduplicated to one.
    """
    key = ["doc_id", "text_hash"]
    duplicate_keys = materialize(
        _flag_duplicates(select_id_and_text(docs, doc_id, text), spec)
        .groupBy(*key, "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        as_column(doc_id).alias("doc_id"),
        F.xxhash64(text_or_empty(text)).alias("text_hash"),
    )
    deduplicated = join_lookup(
        rows, duplicate_keys.select(*key), key, "left_anti", spread_by=key
    )
    retained_keys = duplicate_keys.filter("kept").select(*key)
    if not retained_keys.isEmpty():
        exact_duplicates = join_lookup(
            rows, retained_keys, key, "left_semi", spread_by=key
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(key))
    return deduplicated.select("row.*")


def _flag_duplicates(texts: DataFrame, spec: MinHashSpec) -> DataFrame:
    sketches = materialize(
        map_batches(
            texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"),
            _sketch_batches,
            f"doc_id {get_column_type(texts, 'doc_id')}, text_hash long, digest binary, size long, "
            "buckets array<long>",
            spec=spec,
        )
    )
    # Node ids are nondeterministic, so materialize them to keep them stable across retries.
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    component_ids = _min_component_ids(
        nodes, _find_connected_components(texts, nodes, spec)
    )
    rows = sketches.drop("buckets")
    component_id = F.coalesce("least", "doc_id")
    return join_lookup(
        rows, component_ids, ["digest"], "left", spread_by=["doc_id"]
    ).select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _min_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-row component to the component's minimum id, ``least``."""
    membership = roots.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    ).distinct()
    clustered = materialize(
        nodes.join(membership, "node", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .select("digest", "doc_id", F.coalesce("root", "node").alias("root"))
    )
    return materialize(
        _with_group_aggregates(
            clustered, "root", "digest", least=F.min("doc_id")
        ).select("digest", "least")
    )


def _find_connected_components(
    texts: DataFrame, nodes: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Return ``node`` and ``root`` for every node connected to a node with a smaller id."""
    candidates = _find_candidates(nodes)
    candidate_keys = candidates.select("doc_id", "digest", "node")
    candidate_texts = join_lookup(texts, candidate_keys, ["doc_id"], spread_by=["text"])
    shingled = map_batches(
        candidate_texts,
        _compute_shingle_sets,
        "node long, shingles array<long>",
        spec=spec,
    )
    shingle_sets = materialize(shingled.dropDuplicates(["node"]))

    members = candidates.select(
        "node", "size", "centrality", F.explode("buckets").alias("bucket")
    )
    hub_pairs = materialize(
        _with_group_aggregates(
            members, "bucket", "node", hub=F.max_by("node", "centrality")
        )
        .filter("node != hub")
        .drop("centrality")
    )
    roots = connected_components(
        _verify_pairs(hub_pairs.select("node", "hub").distinct(), shingle_sets, spec)
    )

    # Each hub has been compared with its whole bucket, so only non-hub members can add edges there.
    labeled = hub_pairs.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unresolved = _filter_unresolved_buckets(materialize(labeled.drop("hub")))
    if not unresolved.isEmpty():
        unresolved = _filter_unresolved_buckets(
            _rebucket_by_rare_shingles(unresolved, shingle_sets, spec)
        )
    if unresolved.isEmpty():
        return roots
    new_edges = materialize(_compare_in_tiles(unresolved, shingle_sets, spec))
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes with shared ``buckets``, with the sum of those bucket sizes as ``centrality``."""
    members = nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    return materialize(
        join_lookup(members, shared_buckets, ["bucket"], spread_by=["node"])
        .groupBy("node", "doc_id", "digest", "size")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Return the (``node``, ``hub``) pairs that meet the similarity threshold.

    A node has at most one hub per band.
    """
    hubs = pairs.select(F.col("hub").alias("node")).distinct()
    hub_sets = materialize(
        _join_shingles(hubs, shingle_sets).toDF("hub", "hub_shingles")
    )
    node_sets = _join_shingles(pairs, shingle_sets)
    joined = join_lookup(node_sets, hub_sets, ["hub"], spread_by=["node"])
    overlap = F.array_intersect("shingles", "hub_shingles")
    sizes = [
        F.size(shingles).cast("bigint")
        for shingles in (overlap, "shingles", "hub_shingles")
    ]
    return joined.filter(spec.links(*sizes)).select("node", "hub")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple roots, adding the bucket's minimum node and size."""
    unresolved_buckets = materialize(
        members.groupBy("bucket")
        .agg(
            (F.min("root") < F.max("root")).alias("is_mixed"),
            F.min("node").alias("least_node"),
            F.min("size").alias("least_size"),
        )
        .filter("is_mixed")
    )
    return join_lookup(members, unresolved_buckets, ["bucket"], spread_by=["node"])


def _rebucket_by_rare_shingles(
    members: DataFrame, shingle_sets: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Assign each member to one new bucket for each of its rarest shingles (prefix filtering).

    Only shingles that occur in multiple components can connect two of them. With shingles sorted
    rarest first, a pair's overlap is at most its first shared shingle plus all later ones. That
    upper bound must meet the threshold for the smallest candidate in the node's buckets. Most
    nodes have no such shingle and are pruned.
    """
    min_size = F.min("least_size").alias("least_size")
    nodes = materialize(members.groupBy("node", "root", "size").agg(min_size))
    exploded = (
        _join_shingles(nodes, shingle_sets)
        .withColumn("bucket", F.explode("shingles"))
        .drop("shingles")
    )
    shingle_counts = materialize(
        exploded.groupBy("bucket")
        .agg(F.when(F.min("root") < F.max("root"), F.count("*")).alias("n_holders"))
        .dropna()
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_holders"), "bucket")
    max_overlap = F.col("at_most")
    return materialize(
        join_lookup(exploded, shingle_counts, ["bucket"], spread_by=["node"])
        .withColumn("at_most", F.row_number().over(frequency_window).cast("bigint"))
        .filter(
            spec.links(
                max_overlap, F.col("size"), F.greatest(max_overlap, "least_size")
            )
        )
        .select("node", "size", "bucket", "root")
    )


def _compare_in_tiles(
    members: DataFrame, shingle_sets: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Find edges between roots by exact comparison within each ``area`` of overlapping buckets.

    An area's nodes are hash-partitioned into blocks, with its largest component in the last
    blocks. A tile is a pair of blocks. Blocks of the largest component are already connected, so
    they are never paired with each other.
    """
    areas = connected_components(members.select("node", "least_node").distinct())
    nodes = materialize(
        members.select(
            "node", "root", F.greatest("size", F.lit(_MIN_DOC_WEIGHT)).alias("weight")
        )
        .distinct()
        .join(areas.toDF("node", "area"), "node", "left")
        .withColumn("area", F.coalesce("area", "node"))
    )
    n_inner = F.ceil(F.max("weight") / SHINGLES_PER_BLOCK)
    n_outer = F.ceil((count_sum("weight") - F.max("weight")) / SHINGLES_PER_BLOCK)
    block_layouts = materialize(
        nodes.groupBy("area", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("area")
        .agg(
            F.max_by("root", "weight").alias("largest"),
            n_inner.alias("n_inner"),
            n_outer.alias("n_outer"),
        )
    )
    in_largest = F.expr("root = largest")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_paired_blocks = F.when(in_largest, n_outer).otherwise(n_outer + n_inner)
    tiles = (
        join_lookup(
            _join_shingles(nodes, shingle_sets),
            block_layouts,
            ["area"],
            spread_by=["node"],
        )
        .withColumn("block", block)
        .withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0).cast("bigint"), n_paired_blocks - 1)),
        )
        .select(
            "area",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            "block",
            "root",
            "shingles",
        )
        .groupBy("area", "low", "high")
    )
    return map_groups(tiles, _find_spanning_edges, "node long, root long", spec=spec)


def _join_shingles(nodes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join ``shingles`` onto ``nodes``, without shuffling the shingle sets if ``nodes`` is small."""
    return shingle_sets.join(nodes.hint(join_hint(nodes)), "node")


def _with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates with a join, since a window would send a key's rows to one task."""
    per_key = rows.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_lookup(rows, materialize(per_key), [key], spread_by=[spread_by])


def _iter_shingled_batches(
    batches: Batches, spec: MinHashSpec
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[bytes]]]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(offset, _ROWS_PER_CHUNK)
            shingle_sets = [
                hash_shingles(text, spec.shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            yield chunk, shingle_sets, [
                xxh3_128_digest(shingles) for shingles in shingle_sets
            ]


def _sketch_batches(batches: Batches, spec: MinHashSpec) -> Batches:
    hasher = MinMaxHasher(spec)
    for batch, shingle_sets, digests in _iter_shingled_batches(batches, spec):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": digests,
                "size": [len(shingles) for shingles in shingle_sets],
                "buckets": pa.array(
                    map(hasher.buckets, shingle_sets), pa.list_(pa.int64())
                ),
            }
        )


def _compute_shingle_sets(batches: Batches, spec: MinHashSpec) -> Batches:
    """Yield each node's full shingle set. The digest disambiguates texts that share an id."""
    for batch, shingle_sets, digests in _iter_shingled_batches(batches, spec):
        is_match = [
            actual == expected
            for actual, expected in zip(digests, batch["digest"].to_pylist())
        ]
        shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
        yield pa.record_batch({"node": batch["node"], "shingles": shingles}).filter(
            is_match
        )


def _find_spanning_edges(tile: pa.Table, spec: MinHashSpec) -> pa.Table:
    """Compare a tile's low and high blocks and return a spanning forest of the matching roots."""
    tile = tile.sort_by("block")
    shingle_sets = tile["shingles"].combine_chunks()
    blocks = tile["block"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    unique_shingles, codes = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    roots = tile["root"].to_numpy()
    labels = roots.copy()

    high_rows = np.flatnonzero(blocks == tile["high"][0].as_py())
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        if (labels[high_rows] == labels[row]).all():
            continue
        in_row = np.zeros(len(unique_shingles), bool)
        in_row[codes[offsets[row] : offsets[row] + sizes[row]]] = True
        high_start = offsets[high_rows[0]]
        overlaps = np.add.reduceat(
            in_row[codes[high_start:]], offsets[high_rows] - high_start, dtype=np.int64
        )
        matches = high_rows[spec.links(overlaps, sizes[row], sizes[high_rows])]
        labels[np.isin(labels, labels[matches])] = labels[row]
    edges = np.unique(np.stack([roots, labels])[:, roots != labels], axis=1)
    return pa.table({"node": edges[0], "root": edges[1]})
