"""Connected components of a graph of any diameter.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), whose iteration count grows with the logarithm of the graph's size.
Before each iteration every task contracts its local edges, like a map-side combiner, which leaves
little or nothing to do for graphs of small components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.operators.joins import join_salted
from filingdesk.storage.scratch import materialize
from filingdesk.tasks import Batches, map_batches

LINKS_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given two-column undirected ``edges``.

    A component's root is its minimum node. Roots, including isolated nodes, are omitted.
    ``links_per_merge`` bounds the number of edges that a task holds in memory at a time.
    """
    edges = edges.toDF("node", "root").filter(F.col("node") != F.col("root"))
    dtype = edges.schema["node"].dataType.simpleString()
    while True:
        rebalanced = edges.hint("rebalance", "root")
        merged = map_batches(
            rebalanced,
            _merge_link_batches,
            f"node {dtype}, root {dtype}",
            limit=links_per_merge,
        )
        edges = materialize(merged.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    out_degree = F.count_if(F.col("side") == 0)
    flagged = endpoints.groupBy("end").agg(
        ((out_degree > 0) & (F.count("*") > 1)).alias("unsettled")
    )
    return flagged.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every node to the minimum neighbour of each of its roots."""
    min_roots = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = join_salted(
        edges.toDF("node", "via"), min_roots, ["via"], "left", spread_by=["node"]
    )
    return joined.select("node", F.coalesce("least", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and all its roots to the minimum of those roots."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_salted(edges, min_roots, ["node"], spread_by=["root"])
    return joined.select(source.alias("node"), F.col("least").alias("root"))


def _merge_link_batches(batches: Batches, limit: int) -> Batches:
    buffer, n_buffered = [], 0
    for batch in batches:
        for offset in range(0, len(batch), limit):
            buffer.append(batch.slice(offset, limit))
            n_buffered += len(buffer[-1])
            if n_buffered >= limit:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return edges that point each non-root node directly to its component's minimum node."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        left, right = root[left], root[right]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )
