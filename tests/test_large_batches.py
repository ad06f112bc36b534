"""Test that applying a large batch shuffles only the batch rows, not the target tables."""

import pytest
from pyspark.sql import functions as F

from filingdesk.changes.merge import MergedItems
from filingdesk.changes.refresh import StoredSummaries
from filingdesk.operators import sieves
from filingdesk.streaming.categories import CategoryCountStream
from tests.support import (
    CHANGE_LOG_SCHEMA,
    make_change,
    create_df,
    item,
    max_shuffle_records,
    recorded_stages,
    values,
)

N_ITEMS = 6000
EXPORTED_ITEMS = [item(n, n // 2, nom_terce=str(n)) for n in range(N_ITEMS)]
# Each change deletes the first item of an invoice.
DELETIONS = [make_change(n, "2025-01-01", n, deleted=True) for n in range(0, 400, 2)]


@pytest.mark.parametrize("max_words, most_passing", [(1, 5000), (1 << 20, 400)])
def test_bloom_filter_join_has_no_false_negatives_or_dropped_rows(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(sieves, "MAX_WORDS", max_words)
    left_df = spark.range(5000).withColumn("key", F.nullif("id", F.lit(7)))
    right_df = left_df.filter("id < 200").select(F.col("key").cast("int"))
    candidate_rows, unmatched_rows = (
        values(sieves.bloom_filter_join(left_df, right_df, ["key"], 200, how))
        for how in ("left_semi", "left_anti")
    )
    assert sorted(candidate_rows + unmatched_rows) == values(left_df)
    assert (
        candidate_rows[:200] == values(left_df)[:200]
        and len(candidate_rows) <= most_passing
    )


def test_summary_refresh_avoids_full_shuffle(spark, tmp_path):
    StoredSummaries(spark, tmp_path).start_from(create_df(spark, EXPORTED_ITEMS))
    with recorded_stages(spark) as (session, stages):
        summaries = StoredSummaries(session, tmp_path)
        summaries.apply(create_df(session, DELETIONS, CHANGE_LOG_SCHEMA), "a")
    assert max_shuffle_records(stages) < N_ITEMS / 6
    expected = [(n, str(2 * n + (n < 200)), 2 - (n < 200)) for n in range(N_ITEMS // 2)]
    assert values(summaries.read(), "invoice_no", "entity", "n_items") == expected


def test_item_merge_and_read_avoid_full_shuffle(spark, tmp_path):
    with recorded_stages(spark) as (session, stages):
        merged = MergedItems(session, tmp_path)
        merged.start_from(create_df(session, [*EXPORTED_ITEMS, *EXPORTED_ITEMS[:2]]))
        merged.merge(create_df(session, DELETIONS, CHANGE_LOG_SCHEMA))
        rows = [row for (row,) in values(merged.read(), "source_row")]
    assert max_shuffle_records(stages) < N_ITEMS / 6
    assert rows == [1, *range(1, 400, 2), *range(400, N_ITEMS)]


def test_category_totals_update_avoids_full_shuffle(spark, tmp_path):
    job = CategoryCountStream(spark, tmp_path, create_df(spark, EXPORTED_ITEMS))
    with job.editions.writing(batch_id=-1) as version:
        job.create_tables(create_df(spark, [], CHANGE_LOG_SCHEMA), version)
    with recorded_stages(spark) as (session, stages):
        job = CategoryCountStream(session, tmp_path, create_df(session, EXPORTED_ITEMS))
        job.publish_batch(create_df(session, DELETIONS, CHANGE_LOG_SCHEMA), 0)
    assert max_shuffle_records(stages) < N_ITEMS / 6
    assert values(job.result(), "n_invoices", "n_items", "total")[-1] == (
        3000,
        5800,
        3000,
    )
