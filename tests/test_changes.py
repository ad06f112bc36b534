import random

import pytest

from filingdesk import ReportSpec, clean_items, invoice_summary
from filingdesk.changes.merge import MergedItems
from filingdesk.changes.refresh import StoredSummaries
from filingdesk.sources.tables import read_table
from filingdesk.sqltext import statement
from filingdesk.storage.editions import Editions
from tests import odd_tables
from tests.support import (
    CHANGE_LOG_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    make_change,
    create_df,
    item,
    values,
)


def create_change_log(spark, *changes):
    return create_df(spark, changes, CHANGE_LOG_SCHEMA)


def stop(*_):
    raise InterruptedError


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    changes = odd_tables.generate_tables()["objection_changes"]
    random.Random(1).shuffle(changes)
    for batch in (changes[:150], changes[300:], changes[100:350]):
        merged = MergedItems(spark, tmp_path)
        merged.start_from(read_table(spark, odd_dir))
        merged.merge(create_change_log(spark, *batch))
    assert_matches_sql(merged.read(), statement("merge_item_changes"), odd_dir)


def test_late_arriving_older_change_does_not_restore_deleted_item(spark, tmp_path):
    merged = MergedItems(spark, tmp_path)
    merged.start_from(create_df(spark, [item(1), item(2)]))
    merged.merge(
        create_change_log(spark, make_change(5, "2025-02-01", 1, deleted=True))
    )
    merged.merge(
        create_change_log(
            spark, make_change(9, "2025-01-31", 1), make_change(4, "2025-02-01", 1)
        )
    )
    assert values(merged.read(), "source_row", "last_change_id") == [(2, None)]
    merged.merge(create_change_log(spark, make_change(6, "2025-02-01", 1)))
    assert values(merged.read(), "source_row", "last_change_id") == [(1, 6), (2, None)]


def test_interrupted_merge_leaves_table_readable(spark, tmp_path, monkeypatch):
    merged = MergedItems(spark, tmp_path)
    batch = create_change_log(spark, make_change(1, "2025-01-01", 2))
    merged.start_from(create_df(spark, [item(1)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Editions, "publish", stop)
        merged.merge(batch)
    assert values(merged.read(), "source_row") == [(1,)]
    merged.merge(batch)
    assert values(merged.read(), "source_row") == [(1,), (2,)]


def test_incremental_refresh_matches_full_rebuild_and_writes_only_affected_invoices(
    spark, tmp_path
):
    exported_items = create_df(
        spark, [item(1, 1), item(2, 1, 2), item(3, None), item(4, 4), item(5, 5)]
    )
    batches = [
        ([make_change(1, "2025-01-05", 1, invoice=None, state=3)], [None, 1]),
        (
            [
                make_change(2, "2025-02-01", 4, deleted=True),
                make_change(3, "2025-02-01", 9, invoice=9),
            ],
            [4, 9],
        ),
        (
            [
                make_change(4, "2025-03-01", 2, estatus1="XX"),
                make_change(5, "2025-01-01", 1, invoice=5),
            ],
            [1],
        ),
    ]
    root = tmp_path / "summaries"
    summaries = StoredSummaries(spark, root)
    merged = MergedItems(spark, tmp_path / "items")
    summaries.start_from(exported_items)
    merged.start_from(exported_items)
    for batch_index, (changes, affected_invoices) in enumerate(batches):
        summaries.apply(create_change_log(spark, *changes), f"batch {batch_index}")
        merged.merge(create_change_log(spark, *changes))
        assert_same_rows(summaries.read(), invoice_summary(clean_items(merged.read())))
        delta_df = spark.read.parquet(
            Editions(spark, root).current().path("summaries_delta")
        )
        assert [
            invoice_no for (invoice_no,) in values(delta_df, "invoice_no")
        ] == affected_invoices


def test_refresh_resumes_after_interruption_and_skips_completed_months(
    spark, tmp_path, monkeypatch
):
    january = make_change(1, "2025-01-05", 1, state=2)
    february = make_change(2, "2025-02-05", 2, state=2)
    summaries = StoredSummaries(spark, tmp_path)
    summaries.start_from(create_df(spark, [item(1), item(2)]))
    summaries.apply_by_month(create_change_log(spark, january))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Editions, "publish", stop)
        summaries.apply_by_month(create_change_log(spark, january, february))
    assert values(summaries.read(), "category") == [("T5",)]

    resumed = StoredSummaries(spark, tmp_path)
    resumed.apply_by_month(create_change_log(spark, january, february))
    assert values(resumed.read(), "category") == [("T2",)]
    paths_before = sorted(tmp_path.iterdir())
    resumed.apply_by_month(create_change_log(spark, january, february))
    assert (
        sorted(tmp_path.iterdir()) == paths_before
        and len(resumed.finished_batches()) == 2
    )

    resumed.apply_by_month(
        create_change_log(
            spark, january, february, make_change(3, "2025-02-20", 3, state=2)
        )
    )
    assert values(resumed.read(), "category", "n_items") == [("T2", 3)]


def test_refresh_identifies_monthly_batch_by_content_not_row_count(spark, tmp_path):
    first, second = (
        make_change(n, "2025-02-05", n, invoice=n, state=3) for n in (1, 2)
    )
    summaries = StoredSummaries(spark, tmp_path)
    summaries.start_from(create_df(spark, [item(1, 1), item(2, 2)]))
    summaries.apply_by_month(create_change_log(spark, first))
    summaries.apply_by_month(create_change_log(spark, second))
    assert_same_rows(
        summaries.read(),
        invoice_summary(clean_items(create_change_log(spark, first, second))),
    )
    paths_before = sorted(tmp_path.rglob("*"))
    summaries.apply_by_month(create_change_log(spark, second, second))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_stored_tables_reject_mismatched_spec_or_job(spark, tmp_path):
    StoredSummaries(spark, tmp_path).start_from(create_df(spark, [item(1)]))
    for open_incompatible in [
        lambda: StoredSummaries(spark, tmp_path, ReportSpec(statuses=("C1",))),
        lambda: StoredSummaries(
            spark, tmp_path, ReportSpec(key=("series", "invoice_no"))
        ),
        lambda: MergedItems(spark, tmp_path),
        lambda: Editions(spark, tmp_path).begin(),
    ]:
        with pytest.raises(ValueError, match="other rules"):
            open_incompatible()
    assert len(list(tmp_path.glob("edition-*"))) == 1
