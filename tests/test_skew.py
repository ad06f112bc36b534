"""Skew-handling operators return exact results and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from filingdesk.operators import joins, slices, windows
from filingdesk.operators.components import connected_components
from filingdesk.operators.joins import join_lookup, join_on_key, join_salted
from filingdesk.operators.slices import SLICE, RangeSlices
from filingdesk.plans.queries import filing_report
from tests.support import assert_same_rows, components, get_physical_plan, values

N_ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: half the rows have a null key, and other keys have about five rows each."""
    row_id = F.col("id")
    return spark.range(N_ROWS).select(
        "id",
        F.when(row_id % 2 == 0, F.concat(F.lit('k"\n'), F.floor(row_id / 10))).alias(
            "key"
        ),
        F.when(row_id % 7 > 0, (F.hash("id") % 100 / 8).cast("decimal(24,6)")).alias(
            "value"
        ),
    )


@pytest.fixture
def only_shuffle_joins(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def max_partition_rows(df):
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, only_shuffle_joins, how):
    counts_df = rows.filter(F.col("id") < 2000).groupBy("key").count()
    salted_df = join_salted(rows, counts_df, ["key"], how, spread_by=["id"])
    assert_same_rows(salted_df, join_on_key(rows, counts_df, ["key"], how))


def test_salted_join_distributes_hot_key(rows, only_shuffle_joins):
    counts_df = rows.groupBy("key").count()
    assert max_partition_rows(join_on_key(rows, counts_df, ["key"])) >= N_ROWS / 2
    assert (
        max_partition_rows(join_salted(rows, counts_df, ["key"], spread_by=["id"]))
        < N_ROWS / 4
    )


@pytest.mark.parametrize("note_length, broadcast", [(1, True), (20_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    rows, only_shuffle_joins, monkeypatch, note_length, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1 << 20)
    lookup_df = (
        rows.groupBy("key")
        .count()
        .withColumn("note", F.array(F.lit("x" * note_length)))
    )
    joined_df = join_lookup(rows, lookup_df, ["key"], spread_by=["id"]).drop("note")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert_same_rows(joined_df, join_on_key(rows, lookup_df.drop("note"), ["key"]))


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 40])
def test_slices_are_ordered_balanced_and_flag_split_keys(
    rows, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(slices, "TARGET_ROWS_PER_SLICE", rows_per_slice)
    partitioner = RangeSlices(rows, ["key"], ["id"])
    sliced_df = partitioner.number(rows).withColumn(
        "splits", partitioner.splits(["key"])
    )
    actual = values(sliced_df, "key", "id", SLICE, "splits")
    slice_ids = [slice_id for _, _, slice_id, _ in actual]
    assert slice_ids == sorted(slice_ids) and set(slice_ids) == set(
        range(len(partitioner))
    )
    assert max(map(slice_ids.count, set(slice_ids))) < 2 * N_ROWS / len(partitioner)

    first_slice = {key: slice_id for key, _, slice_id, _ in reversed(actual)}
    assert all(
        is_split
        for key, _, slice_id, is_split in actual
        if slice_id != first_slice[key]
    )
    assert len({key for key, _, _, is_split in actual if is_split}) < len(partitioner)


@pytest.mark.parametrize("group", [["key"], []])
def test_sliced_windows_match_native_windows(rows, group):
    value = F.col("value")
    ordered_window = Window.partitionBy(*group).orderBy("id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sparse_col = F.when(F.col("id") % 999 == 998, F.struct("id", "value"))
    pairs = {
        "place": (windows.row_number(), F.row_number().over(ordered_window)),
        "running": (windows.running_sum(value), F.sum(value).over(ordered_window)),
        "highest": (
            windows.running_max(sparse_col),
            F.max(sparse_col).over(ordered_window),
        ),
        "total": (windows.group_sum(value), F.sum(value).over(unbounded_window)),
        "lowest": (
            windows.group_min(sparse_col),
            F.min(sparse_col).over(unbounded_window),
        ),
        "following": (
            windows.next_value(F.col("id")),
            F.lead("id").over(ordered_window),
        ),
    }
    sliced_df = windows.with_window_measures(
        rows, group, ["id"], **{n: pair[0] for n, pair in pairs.items()}
    )
    native_df = rows.withColumns({n: pair[1] for n, pair in pairs.items()})
    assert sliced_df.columns == native_df.columns
    assert sliced_df.orderBy("id").collect() == native_df.orderBy("id").collect()


def test_spread_gives_each_slice_its_own_partition(rows, monkeypatch):
    monkeypatch.setattr(slices, "TARGET_ROWS_PER_SLICE", N_ROWS // 8)
    repartitioned_df = RangeSlices(rows, ["key"], ["id"]).spread(rows)
    assert all(
        slice_id == partition_id
        for slice_id, partition_id in values(
            repartitioned_df, SLICE, F.spark_partition_id()
        )
    )
    assert max_partition_rows(repartitioned_df) < N_ROWS / 4


@pytest.mark.parametrize("links_per_merge", [4, 100_000])
def test_connected_components_on_chain_star_and_random_edges(spark, links_per_merge):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 100), 200)
    edges = list(zip(chain, chain[1:])) + [(1099, leaf) for leaf in range(1000, 1099)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(80)]
    edges += [(7000, 7000), edges[0], edges[0][::-1]]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame([*edges, (None, 5)], "a bigint, b bigint")
    expected = [
        (node, min(nodes)) for nodes in components(edges) for node in sorted(nodes)[1:]
    ]
    assert values(connected_components(edges_df, links_per_merge)) == sorted(expected)


def test_stored_boundaries_avoid_plan_literals_and_produce_same_slices(
    rows, monkeypatch
):
    partitioner = RangeSlices(rows, ["key"], ["id"], rows_per_slice=10)
    from_literals_df = partitioner.number(rows)
    monkeypatch.setattr(slices, "MAX_CUT_CHARS_IN_PLAN", 0)
    from_table_df = partitioner.number(rows)
    assert "[null," in get_physical_plan(
        from_literals_df
    ) and "[null," not in get_physical_plan(from_table_df)
    assert values(from_table_df, "id", SLICE) == values(from_literals_df, "id", SLICE)


def test_report_is_unchanged_with_stored_boundaries(spark, odd_dir, monkeypatch):
    expected_df = filing_report(spark, odd_dir)
    monkeypatch.setattr(slices, "MAX_CUT_CHARS_IN_PLAN", 0)
    assert_same_rows(filing_report(spark, odd_dir), expected_df)
