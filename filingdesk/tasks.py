"""Run Python over Arrow batches on the executors, for the few steps that SQL cannot express."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs: Any
) -> DataFrame:
    """Run ``mapInArrow`` with this package pickled by value, so executors need not install it."""
    _register_pickle_by_value()
    return df.mapInArrow(partial(func, **kwargs), schema)


def map_groups(
    groups: GroupedData, func: Callable[..., pa.Table], schema: str, **kwargs: Any
) -> DataFrame:
    """Run ``applyInArrow`` with this package pickled by value. Group sizes must be bounded."""
    _register_pickle_by_value()
    return groups.applyInArrow(lambda group: func(group, **kwargs), schema)


def map_values(
    input_col: Column, func: Callable[..., pa.Array], return_type: str, **kwargs: Any
) -> Column:
    """Apply an Arrow UDF, pickled by value, to one column. Other columns stay in the JVM."""
    _register_pickle_by_value()
    return F.arrow_udf(lambda batch: func(batch, **kwargs), return_type)(input_col)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input with expensive per-row work so that it uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def _register_pickle_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
