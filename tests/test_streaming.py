"""Each stream receives one batch per run, so every batch also tests restarting from a checkpoint."""

import os
from datetime import date, datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from filingdesk import clean_items, invoice_summary
from filingdesk.sources.workbooks import decode_workbooks
from filingdesk.storage.editions import Editions
from filingdesk.streaming import feeds
from filingdesk.streaming.activity import ChangeActivityStream
from filingdesk.streaming.categories import CategoryCountStream
from filingdesk.streaming.items import EntityWindowStream, InvoiceSummaryStream
from filingdesk.streaming.overdue import OverdueFilingStream
from filingdesk.streaming.sessions import EditSessionStream
from filingdesk.streaming.workbooks import WorkbookIngestStream
from tests.spreadsheets import (
    EDGE_CASE_FILENAMES,
    build_export_workbook,
    create_files_df,
    write_files,
)
from tests.support import (
    CHANGE_LOG_SCHEMA,
    RAW_ITEM_SCHEMA,
    assert_same_rows,
    make_change,
    create_df,
    item,
    values,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new source file and runs a job on the available data."""
    input_dir, file_ids = tmp_path / "in", count()
    input_dir.mkdir()

    def run_batch(job, *rows):
        is_change_log = "change_id" in rows[0]
        table = pa.Table.from_pylist(
            list(rows), CHANGE_LOG_SCHEMA if is_change_log else RAW_ITEM_SCHEMA
        )
        pq.write_table(table, input_dir / f"{next(file_ids)}.parquet")
        read_stream = feeds.change_feed if is_change_log else feeds.item_feed
        return job.catch_up(read_stream(spark, str(input_dir)))

    return run_batch


def format_time(col_name):
    return F.date_format(col_name, "HH:mm").alias(col_name)


def test_streaming_summary_matches_batch_summary_after_each_batch(spark, root, deliver):
    job = InvoiceSummaryStream(spark, root)
    all_items = []
    for batch in [
        [item(5, 1), item(6, None), item(7, 3)],
        [item(1, 1, 2, nom_terce=None), item(8, None), item(9, 3, 2, estatus1="XX")],
    ]:
        all_items += batch
        assert_same_rows(
            deliver(job, *batch),
            invoice_summary(clean_items(create_df(spark, all_items))),
        )


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_failure(
    spark, root, deliver, monkeypatch, published
):
    job = InvoiceSummaryStream(spark, root)
    original_publish = Editions.publish

    def failing_publish(output, version):
        if published:
            original_publish(output, version)
        raise InterruptedError

    deliver(job, item(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Editions, "publish", failing_publish)
        deliver(job, item(2))
    assert values(job.result(), "n_items") == [(1 + published,)]
    assert values(deliver(InvoiceSummaryStream(spark, root), item(3)), "n_items") == [
        (3,)
    ]


def test_late_items_update_all_four_sliding_windows(spark, root, deliver):
    job = EntityWindowStream(spark, root)
    deliver(
        job,
        item(1, gl_fecha=datetime(2204, 1, 1)),
        item(2, gl_fecha=datetime(2024, 1, 28)),
    )
    result_df = deliver(
        job, item(3, 1, 3, gl_fecha=datetime(2024, 1, 29)), item(4, gl_fecha=None)
    )
    assert values(result_df.filter(F.year("window_start") == 2024)) == [
        (date(2024, 1, 1), "Alfa", 1, 0, 10),
        *[(date(2024, 1, day), "Alfa", 2, 1, 20) for day in (8, 15, 22)],
        (date(2024, 1, 29), "Alfa", 1, 1, 10),
    ]
    assert result_df.count() == 9


def test_category_totals_reflect_updates_and_deletes(spark, root, deliver, caplog):
    def collect_nonzero_totals(totals_df):
        assert totals_df.count() == 5
        return values(
            totals_df.filter((F.col("n_invoices") != 0) | (F.col("amount") != 0))
        )

    job = CategoryCountStream(
        spark, root, create_df(spark, [item(1, 1), item(2, 1), item(3, 2, 3)])
    )
    update = make_change(1, "2025-01-02", 2, invoice=2, state=2, vr_glosa="5")
    assert collect_nonzero_totals(deliver(job, update)) == [
        ("T1", 1, 1, 10, 2),
        ("T5", 1, 2, 15, 2),
    ]
    late = make_change(2, "2025-01-01", 2, invoice=7)
    deletion = make_change(3, "2025-01-03", 1, deleted=True)
    assert collect_nonzero_totals(deliver(job, update, late, deletion)) == [
        ("T5", 1, 2, 15, 1)
    ]
    assert "add up" not in caplog.text


def test_redeliveries_are_counted_and_deduplicated(spark, root, deliver):
    job = ChangeActivityStream(spark, root)
    on_time = make_change(1, "2025-04-05 12:00", 1, logged_at="2025-04-06 12:00")
    late = make_change(
        2, "2025-04-05 13:00", 1, deleted=True, logged_at="2025-04-06 13:00:00.5"
    )
    early = make_change(3, "2025-04-07 10:00", 1, logged_at="2025-04-07 09:59:58.5")
    deliver(job, on_time, on_time, early)
    assert values(deliver(job, on_time, late)) == [
        (date(2025, 4, 5), 2, 2, 1, 1, 86_400),
        (date(2025, 4, 7), 1, 0, 0, 0, -2),
    ]
    assert_same_rows(
        job.distinct_changes(),
        create_df(spark, [on_time, late, early], CHANGE_LOG_SCHEMA),
    )


def test_batch_retry_does_not_count_new_change_as_duplicate(
    spark, root, deliver, monkeypatch
):
    def failing_publish(output, version):
        raise InterruptedError

    first = make_change(1, "2025-04-05", 1)
    second = make_change(2, "2025-04-05", 2)
    deliver(ChangeActivityStream(spark, root), first)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Editions, "publish", failing_publish)
        deliver(ChangeActivityStream(spark, root), first, second)
    daily_activity_df = deliver(ChangeActivityStream(spark, root), second)
    assert values(daily_activity_df, "n_changes", "n_redelivered") == [(2, 2)]


def test_alerts_become_overdue_and_are_corrected_by_late_changes(spark, root, deliver):
    job = OverdueFilingStream(spark, root)

    def run_batch(*changes):
        return [
            outcome
            for _, outcome in values(deliver(job, *changes), "source_row", "outcome")
        ]

    start_events = [make_change(row, "2025-01-10", row, state=2) for row in (1, 2, 3)]
    assert (
        run_batch(*start_events, make_change(4, "2025-01-05", 3, deleted=True))
        == ["waiting"] * 3
    )
    assert run_batch(make_change(5, "2025-02-09", 9)) == ["waiting"] * 3
    assert run_batch(make_change(6, "2025-02-09 00:00:01", 1)) == ["overdue"] * 3
    filed = make_change(7, "2025-02-09", 2, estatus1="XX")
    earlier_start = make_change(8, "2025-01-02", 3, state=2)
    assert run_batch(filed, earlier_start) == ["overdue", "filed", "deleted"]


def test_late_change_merges_two_sessions(spark, root, deliver):
    job = EditSessionStream(spark, root)

    def run_batch(*event_times):
        changes = [
            make_change(int(t.replace(":", "")), f"2025-01-01 {t}", 1, t == "11:00")
            for t in event_times
        ]
        bounds = format_time("first_change_at"), format_time("last_change_at")
        return values(deliver(job, *changes), *bounds, "n_changes", "n_deletions")

    assert run_batch("10:00", "11:00", "11:31") == [
        ("10:00", "10:00", 1, 0),
        ("11:00", "11:00", 1, 1),
        ("11:31", "11:31", 1, 0),
    ]
    assert run_batch("10:30", "11:00", "09:45") == [
        ("09:45", "11:00", 4, 1),
        ("11:31", "11:31", 1, 0),
    ]


def test_workbooks_are_ingested_once_regardless_of_mtime(spark, root, tmp_path):
    valid_workbook = build_export_workbook([item(0, 1), item(0, 2, estatus1="XX")])
    initial_files = {"sede 1/envío 5%.xlsx": valid_workbook, "vacío.xlsx": b""}
    new_files = {"copia.xlsx": valid_workbook, "cortado.xlsx": valid_workbook[:50]}
    input_dir = write_files(tmp_path / "in", initial_files)
    job = WorkbookIngestStream(spark, root, input_dir, files_per_batch=1)
    assert job.catch_up(feeds.workbook_feed(spark, input_dir)).count() == 1

    write_files(tmp_path / "in", new_files)
    os.utime(tmp_path / "in/copia.xlsx", (86_400, 86_400))
    expected = decode_workbooks(create_files_df(spark, initial_files | new_files))
    assert_same_rows(
        job.catch_up(feeds.workbook_feed(spark, input_dir)), clean_items(expected.rows)
    )
    assert_same_rows(job.refused(), expected.refused)


def test_edge_case_filenames_are_ingested_once_across_restarts(
    spark, root, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    original_publish = Editions.publish

    def ingest(*names):
        write_files(input_dir, dict.fromkeys(names, build_export_workbook([item(0)])))
        job = WorkbookIngestStream(spark, root, str(input_dir))
        items_df = job.catch_up(feeds.workbook_feed(spark, str(input_dir)))
        return [name for (name,) in values(items_df, "source_file")]

    def failing_publish(output, version):
        original_publish(output, version)
        raise InterruptedError

    assert ingest("_enero.xlsx") == ingest() == ["_enero.xlsx"]
    assert len(list(Editions(spark, root).published())) == 2
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Editions, "publish", failing_publish)
        ingest(*EDGE_CASE_FILENAMES[:4])
    assert ingest(*EDGE_CASE_FILENAMES[4:]) == ingest() == sorted(EDGE_CASE_FILENAMES)
