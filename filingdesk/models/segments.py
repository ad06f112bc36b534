"""Cluster payers by the distribution of their invoices across the five categories.

Uses Lloyd's k-means with one aggregation per iteration. Centroids are initialized from equal-sized
buckets of payers ordered by filing rate, so the result is deterministic and never worse than that
quantile split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from filingdesk.functions.common import sum_columns
from filingdesk.layout import CATEGORIES
from filingdesk.operators.windows import group_sum, with_window_measures, row_number
from filingdesk.storage.scratch import materialize

SHARE_COLUMNS = [f"share_{category.lower()}" for category in CATEGORIES]

# Once no centroid moves more than this, no payer is closer to another centroid than to its own by
# more than twice this tolerance.
CONVERGENCE_TOLERANCE = 0.005
_DISTANCE_EPSILON = 1e-10

Point = list[float]


def entity_segments(
    invoices: DataFrame, n_segments: int = 4, min_invoices: int = 20
) -> DataFrame:
    """Return each payer's category shares, ``segment`` and ``distance`` to its centroid."""
    payers = materialize(
        invoices.filter(F.isnotnull("entity"))
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_invoices"),
            *[
                (F.count_if(F.col("category") == category) / F.count("*")).alias(share)
                for category, share in zip(CATEGORIES, SHARE_COLUMNS)
            ],
        )
        .filter(F.col("n_invoices") >= min_invoices)
    )
    ntile_stats = (
        segment_centroids(_assign_ntiles(payers, n_segments))
        .orderBy("segment")
        .collect()
    )
    centroids = [_row_to_point(row) for row in ntile_stats] or [
        [0.0] * len(SHARE_COLUMNS)
    ]
    while True:
        assigned = _assign(payers, centroids)
        farthest = F.max(F.struct("distance", *SHARE_COLUMNS)).alias("farthest")
        segment_stats = sorted(segment_centroids(assigned, farthest).collect())
        if not segment_stats:
            return assigned
        means = [_row_to_point(row) for row in segment_stats]
        outlier = max(row.farthest for row in segment_stats)
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            if len(means) == n_segments or outlier.distance <= _DISTANCE_EPSILON:
                segment_mean = F.element_at(F.lit(means), F.col("segment"))
                return assigned.withColumn("distance", _distance(segment_mean))
            means.append(_row_to_point(outlier))
        centroids = means


def segment_centroids(segmented: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each segment's size and the unweighted mean of its payers' category shares."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("n_entities"),
        *[F.avg(share).alias(share) for share in SHARE_COLUMNS],
        *extra_aggs,
    )


def _assign_ntiles(payers: DataFrame, n_buckets: int) -> DataFrame:
    """Split payers into equal-sized buckets, spreading any remainder over the first buckets."""
    ranked = with_window_measures(
        payers, [], [SHARE_COLUMNS[0], "entity"], at=row_number(), n=group_sum(F.lit(1))
    )
    row_index = F.col("at") - 1
    bucket_size = F.floor(F.col("n") / n_buckets)
    remainder = F.col("n") % n_buckets
    bucket = F.floor(
        F.greatest(
            row_index / (bucket_size + 1),
            F.try_divide(row_index - remainder, bucket_size),
        )
    )
    return ranked.withColumn("segment", bucket + 1)


def _assign(payers: DataFrame, centroids: list[Point]) -> DataFrame:
    distances = F.col("distances")
    return payers.withColumn(
        "distances", F.transform(F.lit(centroids), _distance)
    ).select(
        *payers.columns,
        F.array_position(distances, F.array_min(distances))
        .cast("int")
        .alias("segment"),
        F.array_min(distances).alias("distance"),
    )


def _distance(centre: Column) -> Column:
    return F.sqrt(
        sum_columns(
            (F.col(share) - centre[i]) ** 2 for i, share in enumerate(SHARE_COLUMNS)
        )
    )


def _row_to_point(row: Row) -> Point:
    return [row[share] for share in SHARE_COLUMNS]
