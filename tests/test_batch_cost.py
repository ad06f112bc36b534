"""Test that small batches scan a fraction of the stored tables and reports parse input once."""

from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingdesk import clean_items
from filingdesk.changes.refresh import StoredSummaries
from filingdesk.plans import reports
from filingdesk.sources.tables import read_table
from filingdesk.storage import upserts
from filingdesk.storage.editions import Editions
from filingdesk.streaming import feeds
from filingdesk.streaming.categories import CategoryCountStream
from filingdesk.streaming.overdue import OverdueFilingStream
from filingdesk.streaming.sessions import EditSessionStream
from tests.support import CHANGE_LOG_SCHEMA, make_change, create_df, item, values

N_ITEMS = 1200
# Skewed data: a third of the items belong to one invoice.
EXPORTED_ITEMS = [item(n, n if n % 3 else 0) for n in range(N_ITEMS)]


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(upserts, "ROWS_PER_PARTITION", 60)


@contextmanager
def opening_at_most(n_rows):
    """Assert that stored table files scanned by the block's plans total 1 to ``n_rows`` rows."""
    scanned_files = set()
    original_read_parquet = upserts.read_parquet

    def spy_read_parquet(spark, paths, schema):
        df = original_read_parquet(spark, paths, schema)
        scanned_files.update(df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(upserts, "read_parquet", spy_read_parquet)
        yield
    assert 0 < sum(pq.read_metadata(path).num_rows for path in scanned_files) <= n_rows


def process_changes(job, input_dir, changes):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(changes, CHANGE_LOG_SCHEMA),
        input_dir / f"{len(changes)}.parquet",
    )
    job.start(feeds.change_feed(job.spark, str(input_dir))).awaitTermination()


def test_lookup_skips_non_matching_parquet_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "ROWS_PER_PARTITION", 1_000_000)
    output = Editions(spark, tmp_path)
    table = upserts.UpsertTable(output, "t", ["id"], found_by=["id"])
    for write in (table.replace, table.upsert):
        with output.writing() as version:
            write(version, spark.range(50_000, numPartitions=1))
    lookup_keys = spark.range(7, 10)
    assert values(table.find(lookup_keys)) == values(lookup_keys)

    pruned_df = table.versions(near=lookup_keys)
    pruned_df.collect()
    scans = pruned_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_per_scan = [
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    ]
    assert len(rows_per_scan) == 2 and all(3 <= n <= 5000 for n in rows_per_scan)


def test_refreshing_one_item_of_largest_invoice_scans_few_rows(spark, tmp_path):
    summaries = StoredSummaries(spark, tmp_path)
    summaries.start_from(create_df(spark, EXPORTED_ITEMS))
    update_df = create_df(
        spark, [make_change(1, "2025-01-01", 9, invoice=0, state=2)], CHANGE_LOG_SCHEMA
    )
    with opening_at_most(N_ITEMS / 6):
        summaries.apply(update_df, "a")
    summaries.apply(
        create_df(
            spark, [make_change(2, "2025-01-01", 0, deleted=True)], CHANGE_LOG_SCHEMA
        ),
        "b",
    )
    largest_invoice = summaries.read().filter("invoice_no = 0")
    assert values(largest_invoice, "category", "entity", "n_items", "n_t2") == [
        ("T5", "Alfa", 399, 1)
    ]


def test_updating_category_totals_for_one_item_scans_few_rows(spark, tmp_path):
    job = CategoryCountStream(spark, tmp_path / "out", create_df(spark, EXPORTED_ITEMS))
    process_changes(job, tmp_path / "in", [])
    with opening_at_most(N_ITEMS / 6):
        process_changes(
            job, tmp_path / "in", [make_change(1, "2025-01-01", 1, deleted=True)]
        )
    assert values(job.result(), "n_invoices", "total")[-1] == (800, 800)


@pytest.mark.parametrize("job_type", [OverdueFilingStream, EditSessionStream])
def test_appending_one_change_to_long_history_scans_few_rows(
    spark, tmp_path, monkeypatch, job_type
):
    job = job_type(spark, tmp_path / "out")
    history = [
        make_change(n, "2025-01-01", 1, state=2, source_file=str(n))
        for n in range(N_ITEMS)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(upserts, "MAX_DELTAS", 0)
        process_changes(job, tmp_path / "in", history)
    with opening_at_most(N_ITEMS / 10):
        process_changes(
            job,
            tmp_path / "in",
            [make_change(-1, "2025-01-01 00:10", 1, source_file="7")],
        )
    changed_predicate = (
        "outcome = 'filed'" if job_type is OverdueFilingStream else "n_changes = 2"
    )
    assert values(job.result().filter(changed_predicate), "source_file") == [("7",)]
    assert job.result().count() == N_ITEMS


def test_full_report_job_reads_raw_rows_once(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = clean_items(raw_df.mapInArrow(count_rows, raw_df.schema))
    reports.publish_report(items, tmp_path, formats=reports.FORMATS).collect()
    assert rows_read.value == raw_df.count()
