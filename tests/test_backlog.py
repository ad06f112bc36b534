"""Test that a multi-month backlog scans stored tables once and matches month-by-month results."""

import pytest

from filingdesk.changes import refresh
from filingdesk.changes.bookings import ItemLedger
from filingdesk.changes.refresh import StoredSummaries
from filingdesk.spec import DEFAULT_SPEC
from filingdesk.storage import upserts
from filingdesk.storage.editions import Editions
from tests.support import (
    CHANGE_LOG_SCHEMA,
    assert_same_rows,
    make_change,
    create_df,
    item,
    get_physical_plan,
    recorded_stages,
    values,
)

N_ITEMS = 30_000


def test_backlog_scans_stored_tables_once(spark, tmp_path):
    exported_items = [item(n, n // 2, nom_terce=str(n)) for n in range(N_ITEMS)]
    StoredSummaries(spark, tmp_path).start_from(create_df(spark, exported_items))
    # Each of the three monthly batches deletes the first item of 120 invoices.
    changes = [
        make_change(n, f"2025-0{1 + n % 3}-01", 2 * n, deleted=True) for n in range(360)
    ]
    with recorded_stages(spark) as (session, stages):
        summaries = StoredSummaries(session, tmp_path)
        summaries.apply_by_month(create_df(session, changes, CHANGE_LOG_SCHEMA))
    n_stored_rows = 2.5 * N_ITEMS
    assert sum(stage.inputRecords() for stage in stages) < 1.5 * n_stored_rows
    expected = [(n, str(2 * n + (n < 360)), 2 - (n < 360)) for n in range(N_ITEMS // 2)]
    assert values(summaries.read(), "invoice_no", "entity", "n_items") == expected


def test_backlog_with_edge_cases_matches_month_by_month_results(
    spark, tmp_path, monkeypatch
):
    rows_by_invoice = {
        1: [10, 11, 12],
        2: [20, 21],
        None: [30, 31],
        4: [40, 40, 41],
        5: [50, 50],
        6: [None],
    }
    exported_items = [
        item(row, key, nom_terce=str(row))
        for key in rows_by_invoice
        for row in rows_by_invoice[key]
    ]
    changes = [
        # Invoice 1 has its first item removed in two consecutive months.
        make_change(1, "2025-01-01", 10, deleted=True),
        make_change(2, "2025-02-01", 11, estatus1=None),
        # Invoice 2 gets a new first item, which is later reassigned to a new invoice.
        make_change(3, "2025-01-01", 2, invoice=2),
        make_change(4, "2025-03-01", 2, invoice=7, nom_terce=None),
        # A null key, duplicate items, a redelivery, a late-arriving change and a null source_row.
        make_change(5, "2025-02-01", 30, invoice=4, nom_terce="30"),
        make_change(6, "2025-01-01", 40, deleted=True),
        *[make_change(7, "2025-01-01", 50, deleted=True)] * 2,
        make_change(8, "2025-03-01", 51, invoice=5),
        make_change(9, "2024-12-01", 10, logged_at="2025-03-01"),
        make_change(10, "2025-02-01", None, invoice=6),
    ]
    results = []
    for min_batches in (0, 4):
        monkeypatch.setattr(refresh, "MIN_BATCHES_TO_NARROW", min_batches)
        summaries = StoredSummaries(spark, tmp_path / str(min_batches))
        summaries.start_from(create_df(spark, exported_items))
        summaries.apply_by_month(create_df(spark, changes, CHANGE_LOG_SCHEMA))
        results.append(summaries.read())
    assert_same_rows(*results)
    expected_entities = [(None, "31"), (1, "12"), (2, "20"), (4, "30")]
    assert values(results[0], "invoice_no", "entity")[:4] == expected_entities


def test_key_pruning_preserves_all_rows_on_read_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_DELTAS", 0)
    output = Editions(spark, tmp_path)
    table = upserts.UpsertTable(output, "t", ["id"], found_by=["id"])
    with output.writing() as version:
        table.replace(version, spark.range(9))
    with table.narrowed_to(spark.range(0), 1) as row_versions:
        assert row_versions.isEmpty() and table.read().count() == 9
    assert values(table.find(spark.range(5, 6))) == [(5,)]
    with table.narrowed_to(spark.range(8, 10), 2):
        with output.writing() as version:
            table.upsert(version, spark.range(9, 10))
        assert values(table.find(spark.range(8, 10))) == [(8,), (9,)]
    assert values(table.read()) == values(spark.range(10))


def test_ledger_computes_additions_and_retractions_in_one_scan(spark, tmp_path):
    output = Editions(spark, tmp_path)
    ledger = ItemLedger(output, DEFAULT_SPEC)
    with output.writing() as version:
        ledger.start_from(create_df(spark, [item(1), item(2)]), 2, version)
    changes = [
        make_change(1, "2025-01-01", 1, invoice=None),
        make_change(2, "2025-01-01", 2, deleted=True),
    ]
    deltas = ledger.apply(create_df(spark, changes, CHANGE_LOG_SCHEMA), output.begin())
    assert get_physical_plan(deltas).count("FileScan") == 1
    assert values(deltas, "source_row", "invoice_no", "n_items", "last") == [
        (1, None, 1, True),
        (1, 1, -1, False),
        (2, 1, -1, True),
    ]
