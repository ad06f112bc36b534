"""Check the storage, scan and memory costs of publishing a report."""

import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingdesk import clean_items, reconcile_categories
from filingdesk.layout import DEFAULT_LAYOUT, REPORT_COLUMNS
from filingdesk.operators import slices
from filingdesk.plans import queries, reports
from filingdesk.sinks import workbooks
from filingdesk.storage import scratch, task_files
from tests.support import assert_same_rows, create_df, item, recorded_stages, values


def test_report_reuses_materialized_items_and_is_zstd_compressed(
    spark, tmp_path, monkeypatch
):
    items = scratch.materialize(clean_items(create_df(spark, [item(1), item(2)])))
    stored_columns, original_store = [], scratch.store

    def store_spy(df, path, **options):
        stored_columns.append(df.columns)
        return original_store(df, path, **options)

    monkeypatch.setattr(scratch, "store", store_spy)
    report = reports.publish_report(items, tmp_path)
    assert report.count() == 3 and items.columns not in stored_columns
    footers = [pq.read_metadata(path) for path in report.inputFiles()]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_report_and_audit_share_input_scans(spark, tmp_path):
    n_items = 3000
    clean_items(
        create_df(spark, [item(n, n // 3) for n in range(n_items)])
    ).write.parquet(str(tmp_path / "items"))
    with recorded_stages(spark) as (session, stages):
        reports.publish_report(
            session.read.parquet(str(tmp_path / "items")), tmp_path / "out"
        )
    # Allow six scans: materialize, count, sample and aggregate the items, count their invoices,
    # and emit the detail rows.
    assert sum(stage.inputRecords() for stage in stages) < 6.5 * n_items


@pytest.mark.parametrize("rows_per_slice", [2, 1000])
def test_report_audit_matches_item_reconciliation(
    spark, tmp_path, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(slices, "MIN_ROWS_PER_SLICE", rows_per_slice)
    # Two invoices span multiple slices. The first is mixed-state only because of its last item.
    large_invoice_rows = [item(n, 1, 1 + (n == 19)) for n in range(20)] + [
        item(20, None, 3)
    ] * 20
    small_invoice_rows = [
        item(21, 2, 4, fc_serie=None),
        item(22, 3, 2, gl_docn=None),
        item(None, 4),
    ]
    items = clean_items(create_df(spark, large_invoice_rows + small_invoice_rows))
    reports.write_audit_and_build_report(items, str(tmp_path))
    audit = spark.read.parquet(str(tmp_path / "audit"))
    assert_same_rows(audit, reconcile_categories(items))
    assert values(audit, "n_invoices", "total", "balanced") == [(1, 5, True)] * 5


def test_precomputed_counts_are_reconciled_against_items(spark, tmp_path):
    items = clean_items(create_df(spark, [item(n, n) for n in range(3)]))
    counts = spark.sql("SELECT 'T1' AS category, 2L AS n_invoices")
    audit = reports.write_audit(items, str(tmp_path), counts=counts)
    assert values(audit, "classified", "total", "balanced") == [(2, 3, False)] * 5


def test_large_workbook_is_never_fully_buffered_in_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "MAX_BYTES_IN_MEMORY", 1 << 20)
    rng = random.Random(1)

    def make_batch():
        # Use random hex strings as payer names so that the data compresses poorly.
        columns = dict.fromkeys(REPORT_COLUMNS, pa.nulls(50, pa.string()))
        columns["entity"] = [rng.randbytes(5000).hex() for _ in range(50)]
        return pa.record_batch(
            {"workbook": ["a.xlsx"] * 50, "category": ["T1"] * 50, **columns}
        )

    uri = f"file:{tmp_path}"
    list(workbooks._write([make_batch()], uri, DEFAULT_LAYOUT))
    tracemalloc.start()
    try:
        manifest = workbooks._write(
            (make_batch() for _ in range(100)), uri, DEFAULT_LAYOUT
        )
        batches = workbooks._read_written_workbooks(
            manifest, f"{uri}/workbooks", DEFAULT_LAYOUT
        )
        n_rows = sum(map(len, batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        n_rows == 5001
        and peak_bytes < (tmp_path / "workbooks" / "a.xlsx").stat().st_size * 0.7
    )


def test_publishing_all_formats_parses_items_once(spark, tmp_path, monkeypatch):
    raw_df = create_df(spark, [item(1), item(2)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = clean_items(raw_df.mapInArrow(count_rows, raw_df.schema))
    monkeypatch.setattr(queries, "read_items", lambda *_: items)
    audits = queries.audit_published_reports(spark, "", str(tmp_path)).collect()
    assert sum(row.n_published for row in audits) == 4 and rows_read.value == 2
