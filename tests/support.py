"""Shared test data builders and assertion helpers. All names and numbers are synthetic."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa

from filingdesk.operators import joins, slices
from filingdesk.spec import EXPORT_COLUMNS

# Lowered thresholds that trigger the code paths for large tables and groups.
TINY_LIMITS = {
    (slices, "MIN_ROWS_PER_SLICE"): 2,
    (joins, "MAX_BROADCAST_BYTES"): 0,
    (joins, "SAMPLE_RATE"): 1.0,
    (joins, "MIN_SAMPLED_ROWS"): 3,
}
DEFAULT_LIMITS = {limit: getattr(*limit) for limit in TINY_LIMITS}

EXPORT_COLUMN_NAMES = list(EXPORT_COLUMNS.values())
TIMESTAMP_TYPE = pa.timestamp("us")
RAW_ITEM_SCHEMA = pa.schema(
    {"source_file": pa.string(), "source_row": pa.int64()}
    | {
        name: TIMESTAMP_TYPE if name in ("gl_fecha", "fecha_gl") else pa.string()
        for name in EXPORT_COLUMN_NAMES
    }
)
CHANGE_LOG_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()),
        ("changed_at", TIMESTAMP_TYPE),
        ("logged_at", TIMESTAMP_TYPE),
        ("deleted", pa.bool_()),
    ]
    + list(RAW_ITEM_SCHEMA)
)

# Account number and filing timestamp that produce each item state.
STATE_CELLS = {
    1: {"gr_docn": "5001", "fecha_rep": "2024-03-05 10:00:00"},
    2: {"gr_docn": "5001", "fecha_rep": None},
    3: {"gr_docn": "0", "fecha_rep": None},
    4: {"gr_docn": None, "fecha_rep": "2024-03-05 10:00:00"},
}


def item(row, invoice=1, state=1, **cells):
    """Build a raw item record with an accepted status. ``cells`` overrides column values."""
    return {
        "source_file": "a.xlsx",
        "source_row": row,
        "gl_fecha": datetime(2024, 1, 10, 9),
        "fc_serie": "FE",
        "fc_docn": None if invoice is None else str(invoice),
        "gl_docn": "10",
        "nom_terce": "Alfa",
        "vr_glosa": "10",
        "estatus1": "AI",
        "fecha_gl": datetime(2024, 2, 1, 17),
        **STATE_CELLS[state],
        **cells,
    }


def make_change(change_id, changed_at, row, deleted=False, logged_at=None, **cells):
    """Build a change log record for an item. Timestamps are passed as ISO 8601 strings."""
    record = item(row, **cells)
    return {
        "change_id": change_id,
        "changed_at": datetime.fromisoformat(changed_at),
        "logged_at": datetime.fromisoformat(logged_at or changed_at),
        "deleted": deleted,
        **record,
        **(dict.fromkeys(EXPORT_COLUMN_NAMES) if deleted else {}),
    }


def create_df(spark, rows, schema=RAW_ITEM_SCHEMA):
    """Create a DataFrame from dictionaries, using timezone-naive timestamps."""
    spark_types = {
        "timestamp[us]": "timestamp_ntz",
        "int64": "bigint",
        "bool": "boolean",
    }
    ddl = ", ".join(
        f"`{f.name}` {spark_types.get(str(f.type), f.type)}" for f in schema
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema), ddl)


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns (default: all) as tuples, sorted for a deterministic order."""
    rows = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=nulls_first)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def to_multiset(rows):
    """Convert records to a multiset, rounding floats to nine places and treating NaNs as equal."""

    def normalize(value):
        if isinstance(value, float):
            return ("NaN",) if math.isnan(value) else round(value, 9)
        return value

    return Counter(
        tuple((name, normalize(v)) for name, v in row.items()) for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of dictionaries have the same rows, in any order."""
    actual, expected = (
        to_multiset(t if isinstance(t, list) else collect_records(t))
        for t in (actual, expected)
    )
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert not surplus and not missing, f"surplus {surplus[:3]}, missing {missing[:3]}"


def assert_matches_sql(table, sql, data_dir):
    """Assert that column names, types and rows match DuckDB's result over the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = table if isinstance(table, pa.Table) else table.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def run_selected_queries(request, queries, spark, data_dir):
    """Run the queries given by the ``name`` parameter of the module's selected tests.

    Return futures keyed by query name. Queries run concurrently because jobs on small tables
    leave most cores idle.
    """
    test_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    names = dict.fromkeys(params["name"] for params in test_params if "name" in params)

    def run_query(name):
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages(spark):
    """Yield a session with auto-broadcast disabled and a list of its stages, populated on exit."""
    session = spark.newSession()
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sc.addJobTag(tag)
    try:
        yield session, stages
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages.extend(map(scala_sc.statusStore().lastStageAttempt, tracked_stage_ids))


def max_shuffle_records(stages):
    return max(stage.shuffleWriteRecords() for stage in stages)


def max_post_shuffle_tasks(stages):
    return max(
        stage.numCompleteTasks() for stage in stages if stage.shuffleReadRecords()
    )


def components(edges):
    """Compute connected components by merging node sets one edge at a time."""
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, frozenset([left])) | component_by_node.get(
            right, frozenset([right])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
