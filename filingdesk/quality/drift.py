"""Detect distribution drift across export files, such as when a site changes its format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.states import item_state
from filingdesk.storage.scratch import materialize


def export_drift(items: DataFrame) -> DataFrame:
    """Compare each file's status, state and amount magnitude distributions with those of all items.

    ``distance`` is the total variation distance: the fraction of the file's items that would have
    to change value for the distributions to match. ``top_value`` is the file's most overrepresented
    value. For example, state 2 is overrepresented in a file whose filing dates no longer parse.
    Small files are subject to sampling noise, so interpret ``distance`` alongside ``n_items``.
    """
    integer_amount = F.floor(F.abs("amount")).cast("bigint")
    features = {
        "status": F.col("status"),
        "state": item_state(),
        "amount_digits": F.when(integer_amount == 0, 0).otherwise(
            F.length(integer_amount.cast("string"))
        ),
    }
    value_counts = materialize(
        items.groupBy(
            "source_file", *[expr.alias(name) for name, expr in features.items()]
        )
        .count()
        .withColumns({name: F.col(name).cast("string") for name in features})
        .unpivot(["source_file", "count"], list(features), "trait", "value")
        .groupBy("source_file", "trait", "value")
        .agg(F.sum("count").alias("n"))
    )
    # Low cardinality (accepted statuses, four states, 0 to 18 digits) keeps the window partitions
    # and the broadcast table small.
    overall_distribution = (
        value_counts.groupBy("trait", "value")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "overall_share", F.col("n") / F.sum("n").over(Window.partitionBy("trait"))
        )
        .drop("n")
    )
    share_diff = F.col("file_share") - F.col("overall_share")
    most_overrepresented = F.max(
        F.struct(share_diff, "value", "file_share", "overall_share")
    )
    group_keys = ["source_file", "trait"]
    return (
        value_counts.withColumn(
            "file_share", F.col("n") / F.sum("n").over(Window.partitionBy(*group_keys))
        )
        .join(F.broadcast(overall_distribution), ["trait", "value"])
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_items"),
            F.sum(F.greatest(share_diff, F.lit(0.0))).alias("distance"),
            most_overrepresented["value"].alias("top_value"),
            most_overrepresented["file_share"].alias("file_share"),
            most_overrepresented["overall_share"].alias("overall_share"),
        )
    )
