from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingdesk import (
    MissingColumnsError,
    ReportSpec,
    classify_items,
    clean_items,
    filing_report,
    invoice_summary,
    pure_groups,
    reconcile_categories,
    residual_items,
)
from filingdesk.functions.states import STATE_COUNTS, STATES, item_state
from filingdesk.operators import slices
from filingdesk.operators.audit import reconcile_unmatched_nulls, warn_if_unbalanced
from filingdesk.operators.groups import union_keys
from filingdesk.operators.preview import preview
from filingdesk.operators.report import is_summary
from filingdesk.spec import INVOICE_KEY, ITEM_ID
from tests.support import assert_same_rows, create_df, item, nulls_first, values

# Synthetic export covering every category, with fields in COLUMNS order. Rows are numbered from 1.
COLUMNS = (
    "fc_serie fc_docn gl_docn nom_terce vr_glosa estatus1 gr_docn fecha_rep".split()
)
EXPORT_ROWS = [
    ("FE", "1.001", "10", "Alfa", "100,50", "AI", "5.001", "2024-03-06 10:00:00"),
    ("FE", "1001", "10", "Alfa", "200", "C1", "5001", "2024-03-05 00:00:00"),
    ("FE", "1001", "10", "Alfa", "999", "XX", None, None),
    ("FE", "1002", "11", "Beta", "50", "C2", "5.002", "  -   -"),
    ("FE", "1002", "11", "Beta", "1.234,56", "C3", "-7", "2024-03-05"),
    ("FE", "1003", "12", "Beta", None, "CO", None, None),
    ("FE", "1003", "12", "Beta", "1.234", "AI", "abc", "2024-02-30 00:00:00"),
    ("FV", "1004", "13", "Gama", "75", "AI", "0", "2024-04-01 23:59:59"),
    ("FV", "1004", "13", "Gama", "75", "AI", "0", "2024-04-01 23:59:59"),
    ("FV", "1005", "14", None, "10", "C1", "0", None),
    ("FV", "1005", "14", "Delta", "20", "C1", "6001", "2024-05-01 08:00:00"),
    ("FV", "1005", "14", "Delta", "30", "C1", "6001", None),
    ("FV", "1005", "14", "Delta", "40", "C1", "0", "2024-05-02 08:00:00"),
    ("FE", "1001", "99", "Alfa", "5", "AI", "0", None),
    (None, "1006", "15", "Alfa", "60", "AI", "7001", "2024-06-01 00:00:00"),
    ("FV", "1007", "16", "Alfa", "1", "ai", "1", None),
    ("FV", "1007", "16", "Alfa", "1", None, "1", None),
]


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        item(row, **dict(zip(COLUMNS, fields)))
        for row, fields in enumerate(EXPORT_ROWS, 1)
    ]
    return clean_items(create_df(spark, rows))


@pytest.fixture(scope="module")
def report(items):
    return filing_report(items, extra=ITEM_ID)


def test_invoice_summaries_match_expected_values(items, report):
    cols = [
        "category",
        *INVOICE_KEY,
        "entity",
        "filing_date",
        "amount",
        "n_items",
        *STATE_COUNTS,
    ]
    expected = [
        ("T1", None, 1006, 15, "Alfa", date(2024, 6, 1), 60, 1, 1, 0, 0, 0),
        (
            "T1",
            "FE",
            1001,
            10,
            "Alfa",
            date(2024, 3, 6),
            Decimal("300.5"),
            2,
            2,
            0,
            0,
            0,
        ),
        ("T2", "FE", 1002, 11, "Beta", None, 50, 2, 0, 2, 0, 0),
        ("T3", "FE", 1001, 99, "Alfa", None, 5, 1, 0, 0, 1, 0),
        ("T3", "FE", 1003, 12, "Beta", None, Decimal("1.234"), 2, 0, 0, 2, 0),
        ("T4", "FV", 1004, 13, "Gama", date(2024, 4, 1), 150, 2, 0, 0, 0, 2),
        ("T5", "FV", 1005, 14, None, None, 100, 4, 1, 1, 1, 1),
    ]
    assert values(invoice_summary(items), *cols) == expected
    assert values(report.filter(is_summary()), *cols) == expected


def test_each_summary_precedes_its_items(report):
    rows = {
        "T1": [None, 15, None, 1, 2],
        "T2": [None, 4, 5],
        "T3": [None, 14, None, 6, 7],
        "T4": [None, 8, 9],
        "T5": [None, 10, 11, 12, 13],
    }
    expected = [
        (c, position, row) for c in rows for position, row in enumerate(rows[c], 1)
    ]
    assert values(report, "category", "position", "source_row") == expected


def test_report_is_independent_of_row_order_and_partitioning(
    items, report, monkeypatch
):
    monkeypatch.setattr(slices, "MIN_ROWS_PER_SLICE", 1000)
    assert_same_rows(
        filing_report(items.repartition(5, "amount"), extra=ITEM_ID), report
    )


def test_audit_balances(items):
    audit = values(
        reconcile_categories(items), "category", "n_invoices", "total", "balanced"
    )
    assert audit == [(f"T{i}", n, 7, True) for i, n in enumerate([2, 1, 2, 1, 1], 1)]


def test_audit_detects_missing_invoice(items, caplog):
    incomplete_df = invoice_summary(items).filter(F.col("category") != "T4")
    counts = reconcile_categories(items, invoices=incomplete_df).first()
    warn_if_unbalanced(counts.total, counts.classified)
    assert not counts.balanced
    assert "add up to 6 invoices, but there are 7" in caplog.text


def test_excluding_single_state_invoices_leaves_mixed_invoices(items):
    single_state_keys = union_keys(
        pure_groups(items, item_state() == state) for state in STATES
    )
    mixed_df = classify_items(items).filter(F.col("category") == "T5")
    assert values(residual_items(items, single_state_keys), "source_row") == values(
        mixed_df, "source_row"
    )

    null_unsafe_df = residual_items(items, single_state_keys, null_safe=False)
    assert values(null_unsafe_df.filter(~F.col("unclaimed")), "source_row") == [(15,)]


def test_unmatched_null_keys_are_double_counted(items):
    counts = reconcile_unmatched_nulls(items).first()
    assert (counts.total, counts.classified, counts.balanced) == (7, 8, False)
    assert (counts.n_double_counted, counts.double_counted_amount) == (1, 60)


def test_null_predicate_does_not_exclude_group(spark):
    rows = [
        (1, "a", None),
        (2, "b", True),
        (3, "b", None),
        (4, None, False),
        (5, None, True),
    ]
    df = spark.createDataFrame(rows, "id int, parent string, passes boolean")
    filtered_df = pure_groups(df, F.col("passes"), key=["parent"], row_id=["id"])
    assert values(filtered_df, "id") == [(1,), (2,), (3,)]


def test_grouping_key_can_include_detail_only_column(items):
    spec = ReportSpec(key=("entity", "status"))
    summaries_df = filing_report(items, spec).filter(is_summary())
    cols = ["entity", "status", "category", "invoice_label", "amount", "n_items"]
    assert values(summaries_df, *cols) == values(invoice_summary(items, spec), *cols)
    assert set(values(summaries_df, *INVOICE_KEY)) == {(None, None, None)}


def test_preview_logs_types_and_rejects_unknown_columns(items, caplog):
    with caplog.at_level("INFO", "filingdesk"):
        preview_df = preview(items.repartition(3), ["amount"], n_rows=3)
    assert values(preview_df, "position", "source_row") == [(1, 1), (2, 2), (3, 4)]
    assert "amount: decimal(24,6)" in caplog.text
    with pytest.raises(MissingColumnsError, match="folio"):
        preview(items, ["amount", "folio"])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["x", "x", "y", None]),
            st.sampled_from([None, 1, 1, 1, 2, 10]),
            st.sampled_from([1, 1, 1, 1, 1, 2, 3, 4]),
            st.integers(-50, 50),
        ),
        min_size=20,
        max_size=80,
    )
)
def test_scoped_reports_match_reference_implementation(spark, records):
    invoices = defaultdict(list)
    sheets = defaultdict(list)
    for row, (scope, invoice, state, amount) in enumerate(records):
        invoices[scope, invoice].append((row, state, amount))
    for scope, invoice in sorted(invoices, key=nulls_first):
        rows, states, amounts = zip(*invoices[scope, invoice])
        category = f"T{states[0]}" if len(set(states)) == 1 else "T5"
        sheets[scope, category].append((invoice, None, sum(amounts), len(rows)))
        sheets[scope, category] += [
            (invoice, *detail, None) for detail in zip(rows, amounts)
        ]
    expected = [
        (*sheet, n, *row) for sheet in sheets for n, row in enumerate(sheets[sheet], 1)
    ]

    raw_rows = [
        item(row, invoice, state, vr_glosa=str(amount), nom_terce=scope)
        for row, (scope, invoice, state, amount) in enumerate(records)
    ]
    scoped_df = clean_items(create_df(spark, raw_rows)).withColumn(
        "site", F.col("entity")
    )
    result_df = filing_report(scoped_df, scope=["site"], extra=ITEM_ID)
    cols = [
        "site",
        "category",
        "position",
        "invoice_no",
        "source_row",
        "amount",
        "n_items",
    ]
    assert values(result_df, *cols) == sorted(expected, key=nulls_first)
