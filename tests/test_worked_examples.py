"""Boundary tests that compare each query's output with manually calculated results.

Unless overridden, an item has an amount of 10, an objection date of 2024-01-10, a response date
of 2024-02-01 and, if filed, a filing date of 2024-03-05. All data is synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from filingdesk.catalog import QUERIES
from tests import odd_tables
from tests.support import make_change, item, nulls_first, values

OBJECTED = datetime(2024, 1, 10)
REPORT_DAY = datetime(2024, 12, 31)


@dataclass
class Case:
    """Query inputs and the ``expected`` values of ``columns`` after filtering by ``where``."""

    items: list[dict]
    columns: str
    expected: list[tuple]
    changes: list[dict] = field(default_factory=list)
    where: str = "true"


def add_days(days, start=OBJECTED):
    return start + timedelta(days=days)


def assign_row_numbers(*rows):
    """Assign sequential ``source_row`` values in input order, starting at 1."""
    return [row | {"source_row": row_number} for row_number, row in enumerate(rows, 1)]


def each(column, raw_values, **overrides):
    """Build one item per value of ``column``, using its row number as its invoice number."""
    return [
        item(n, n, **{column: value}, **overrides)
        for n, value in enumerate(raw_values, 1)
    ]


def invoices(*states):
    """Build the items for one invoice per string of state codes, numbering invoices from 1."""
    return assign_row_numbers(
        *[item(0, n, int(s)) for n, codes in enumerate(states, 1) for s in codes]
    )


def make_two_item_invoices(payer, first_invoice_no, n_mixed, n_uniform):
    return [
        item(0, first_invoice_no + n, state, nom_terce=payer)
        for n in range(n_mixed + n_uniform)
        for state in (1, 2 if n < n_mixed else 1)
    ]


# Two updates in the same second logged out of order, a delete, a restore and a duplicate delivery.
MIXED_CHANGES = [
    make_change(7, "2025-01-05", 1, estatus1="C2"),
    make_change(3, "2025-01-05", 1, estatus1="C1", logged_at="2025-03-01"),
    make_change(2, "2025-01-06", 1, deleted=True),
    *[make_change(1, "2025-01-07", 1, estatus1=None, vr_glosa="4")] * 2,
]
STATUS_FLIP_CHANGES = [
    make_change(change_id, "2025-02-01", 2, estatus1=status)
    for change_id, status in enumerate(["C1", "C1", "AI", "C1"], 10)
]
AGES = [-1, 0, 30, 31, 60, 61, 90, 91, 180, 181, 360, 361]

CASES = {
    "item_history": Case(
        [item(1)],
        "version_no change_id valid_to is_current",
        [
            (1, None, datetime(2025, 1, 5), False),
            (2, 3, datetime(2025, 1, 5), False),
            (3, 7, datetime(2025, 1, 6), False),
            (4, 1, None, True),
        ],
        MIXED_CHANGES,
    ),
    "status_transitions": Case(
        [item(1), item(2)],
        "from_status to_status n_transitions n_items amount",
        [
            ("AI", "C1", 3, 2, 30),
            ("C1", "AI", 1, 1, 10),
            ("C1", "C2", 1, 1, 10),
            ("C2", None, 1, 1, 4),
        ],
        MIXED_CHANGES + STATUS_FLIP_CHANGES,
    ),
    "filing_reversals": Case(
        [item(1), item(2), item(3), item(4), item(5), item(6, state=2)],
        "source_row reversal",
        [(1, "unfiled"), (2, "refiled"), (3, "rebooked"), (4, "revalued")],
        [
            make_change(1, "2025-01-01", 1, state=3),
            make_change(
                2, "2025-01-01", 2, fecha_rep="2024-03-06 00:00:00", gr_docn="7"
            ),
            make_change(3, "2025-01-01", 3, gr_docn="7", vr_glosa="11"),
            make_change(4, "2025-01-01", 4, vr_glosa="10,000001"),
            make_change(
                5, "2025-01-01", 5, fecha_rep="2024-03-05 23:59:59", gr_docn="5.001"
            ),
            make_change(6, "2025-01-01", 6, state=2, vr_glosa="11"),
        ],
    ),
    "report_diff": Case(
        invoices("1", "1", "1", "1"),
        "invoice_no difference old_category new_category old_amount new_amount",
        [
            (1, "removed", "T1", None, 10, None),
            (None, "added", None, "T1", None, 10),
            (2, "reclassified", "T1", "T2", 10, 5),
            (3, "revalued", "T1", "T1", 10, 11),
        ],
        [
            make_change(1, "2025-01-01", 1, invoice=None),
            make_change(2, "2025-01-01", 2, invoice=2, state=2, vr_glosa="5"),
            make_change(3, "2025-01-01", 3, invoice=3, vr_glosa="11"),
            make_change(4, "2025-01-01", 4, invoice=4, nom_terce="Beta"),
        ],
    ),
    "month_end_categories": Case(
        [item(1)],
        "month_end category n_invoices n_invoices_known",
        [
            (date(2025, 1, 31), "T1", 0, 1),
            (date(2025, 1, 31), "T2", 1, 0),
            (date(2025, 2, 28), "T2", 1, 1),
        ],
        [
            make_change(1, "2025-01-31 23:59:59", 1, state=2, logged_at="2025-02-01"),
            make_change(2, "2025-03-01", 1, deleted=True, logged_at="2025-02-28"),
        ],
        "n_invoices + n_invoices_known > 0",
    ),
    "parse_loss_profile": Case(
        assign_row_numbers(
            item(0, vr_glosa=None, fecha_rep="  -   -"),
            item(0, vr_glosa=" \t", fecha_rep="x  -   -x"),
            item(0, vr_glosa="0", fecha_rep=" -   -"),
            item(0, vr_glosa="1.234,5", fecha_rep="2024-03-05"),
        ),
        "column_name n_null n_blank n_read n_lost lost_share first_lost_row",
        [("fecha_rep", 0, 2, 0, 2, 0.5, 3), ("vr_glosa", 1, 1, 1, 1, 0.25, 4)]
        + [(name, 0, 0, 4, 0, 0, None) for name in ("fc_docn", "gl_docn", "gr_docn")],
    ),
    "misread_amounts": Case(
        each(
            "vr_glosa",
            ["1.234", " $ -1.234,56 ", "$5", "1" + ".000" * 5, "1" + ".000" * 6]
            + ["100,50", "12.5", "0.123", "1234.567", "1.234,567", "$  5"],
        ),
        "source_row amount intended_amount",
        [
            (1, Decimal("1.234"), 1234),
            (2, 0, Decimal("-1234.56")),
            (3, 0, 5),
            (4, 0, 10**15),
        ],
    ),
    "recoverable_filing_dates": Case(
        each(
            "fecha_rep",
            ["2024-02-29", " 2024-03-05Tx ", "05/03/2024", "45356"]
            + [
                "2023-02-29",
                "5/03/2024",
                "05/03/2024 10:00",
                "4535",
                "453560",
                "0000-01-01",
            ],
        )
        + [item(20, 1, 2)],
        "source_row recovered_date category new_category",
        [(1, date(2024, 2, 29), "T2", "T5")]
        + [(n, date(2024, 3, 5), "T2", "T1") for n in (2, 3, 4)],
    ),
    "rejected_status_profile": Case(
        each("estatus1", ["AI", " c1\t", " c1\t", "", None, "C4"])
        + [item(1, estatus1="C4", source_file="b.xlsx")],
        "status n_rows n_files amount likely_status",
        [
            (None, 1, 1, 10, None),
            ("", 1, 1, 10, None),
            (" c1\t", 2, 1, 20, "C1"),
            ("C4", 2, 2, 20, None),
        ],
    ),
    "status_filter_effect": Case(
        invoices("1", "1", "1")
        + [
            item(n + 10, n, state, estatus1="XX")
            for n, state in [(2, 1), (3, 2), (4, 3)]
        ],
        "category unfiltered_category n_invoices n_rejected_items rejected_amount",
        [("T1", "T1", 2, 1, 10), ("T1", "T5", 1, 1, 10), ("none", "T3", 1, 1, 10)],
    ),
    "date_order_violations": Case(
        assign_row_numbers(
            item(0, fecha_gl=OBJECTED, fecha_rep=str(OBJECTED)),
            item(0, fecha_gl=add_days(-1), fecha_rep=str(add_days(-3))),
            item(0, gl_fecha=None, fecha_rep="2024-12-31 23:59:59"),
            item(0, state=2, fecha_gl=add_days(1, REPORT_DAY)),
        ),
        "source_row rule days_off",
        [
            (2, "response_before_objection", 1),
            (2, "filing_before_objection", 3),
            (2, "filing_before_response", 2),
            (4, "future_date", 1),
        ],
    ),
    # Alfa's quartiles are the 6th and 16th of its 21 positive amounts. Beta has 20, Gama has 19.
    "amount_outliers": Case(
        assign_row_numbers(
            *each("vr_glosa", map(str, [*range(1, 20), 46, 47, 0, -5])),
            *each("vr_glosa", map(str, [*range(1, 20), 99]), nom_terce="Beta"),
            *each("vr_glosa", map(str, [*range(19), 99]), nom_terce="Gama"),
        ),
        "entity amount lower_quartile upper_quartile fence",
        [("Alfa", 47, 6, 16, 46), ("Beta", 99, 5, 15, 45)],
    ),
    "duplicate_items": Case(
        [
            item(1, 1001, nom_terce=None, source_file="b.xlsx"),
            item(
                10, fc_docn="1.001", nom_terce=None, vr_glosa="10,0", gl_fecha=OBJECTED
            ),
            item(9, 1001, nom_terce=None),
            item(2, 1001, nom_terce=""),
        ],
        "source_file source_row copy_no n_copies first_file first_row",
        [("a.xlsx", 10, 2, 3, "a.xlsx", 9), ("b.xlsx", 1, 3, 3, "a.xlsx", 9)],
    ),
    "invoice_header_conflicts": Case(
        [
            item(1, state=2),
            item(2, nom_terce="alfa", gl_fecha=OBJECTED),
            item(3),
            item(4, 2),
        ],
        "field n_values n_items n_differing shown_null",
        [("entity", 2, 3, 1, False), ("filing_date", 2, 3, 2, True)],
    ),
    "label_collisions": Case(
        assign_row_numbers(
            item(0, 123, 3),
            item(0, 23, fc_serie="FE1"),
            item(0, 123, gl_docn=None),
            item(0, 123, fc_serie="fe"),
            *[item(0, None, gl_docn=patient) for patient in "12"],
        ),
        "invoice_label n_invoices n_numbers n_patients categories amount",
        [("FE123", 3, 2, 1, "T1,T3", 30)],
    ),
    "broken_key_candidates": Case(
        assign_row_numbers(
            *[
                item(0, 1, 2, gl_docn=None),
                item(0, 1),
                item(0, 1, gl_docn="11", gl_fecha=add_days(1)),
            ],
            *[item(0, 2, fc_serie=series) for series in (None, "FE", "FV")],
            *[item(0, number, gl_docn="30", gl_fecha=None) for number in (None, 3)],
            item(0, None, gl_docn=None),
        ),
        "missing_column n_candidates match_patient_no merged_category",
        [
            ("patient_no", 1, 10, "T5"),
            ("series", 2, None, None),
            ("invoice_no", 0, None, None),
        ],
    ),
    "split_invoices": Case(
        invoices("12", "3", "12")
        + [item(1, 1, source_file="b"), item(2, 2, 3, source_file="b")],
        "invoice_no source_file n_items file_category category n_files misleading",
        [
            (1, "a.xlsx", 2, "T5", "T5", 2, False),
            (1, "b", 1, "T1", "T5", 2, True),
            *[(2, name, 1, "T3", "T3", 2, False) for name in ("a.xlsx", "b")],
        ],
    ),
    "mixed_invoice_patterns": Case(
        invoices("21", "122", "41", "432", "33"),
        "pattern n_invoices n_items unfiled_amount invoice_share",
        [("1+2", 2, 5, 30, 0.5), ("1+4", 1, 2, 0, 0.25), ("2+3+4", 1, 3, 20, 0.25)],
    ),
    "mixed_invoice_worklist": Case(
        invoices("3223", "414", "11"),
        "source_row state usual_state model_row model_account_no",
        [(1, 3, 2, 2, 5001), (4, 3, 2, 3, 5001), (6, 1, 4, 5, 0)],
    ),
    # Half of the 100 invoices are mixed. Beta is one short of the minimum invoice count, and
    # Gama is one short of the minimum mixed invoice count.
    "mixed_invoice_drivers": Case(
        assign_row_numbers(
            *make_two_item_invoices("Alfa", 100, 15, 5),
            *make_two_item_invoices("Beta", 200, 19, 0),
            *make_two_item_invoices("Gama", 300, 14, 6),
            *make_two_item_invoices("Delta", 400, 2, 39),
            item(0, 999),
        ),
        "grouped_by entity n_invoices n_mixed lift",
        [
            (f"entity{suffix}", "Alfa", 20, 15, 1.5)
            for suffix in ("", "+series", "+objection_year", "+series+objection_year")
        ],
    ),
    "objection_rounds": Case(
        [item(n, 1, 1 + n // 40, gl_fecha=add_days(n)) for n in (0, 14, 28, 43)]
        + [item(1, gl_fecha=None)],
        "round_no last_date n_items round_category gap_days",
        [
            (1, add_days(28).date(), 3, "T1", None),
            (2, add_days(43).date(), 1, "T2", 15),
        ],
    ),
    "collection_account_statement": Case(
        [
            *invoices("12", "3"),
            item(10, None, nom_terce=None, fecha_rep="2024-04-01 00:00:00"),
            item(11, gr_docn="-5001"),
            item(12, state=2, gr_docn="7"),
        ],
        "account_no n_items n_invoices n_entities unfiled_amount last_filing_date filing_status",
        [
            (5001, 3, 2, 1, 10, date(2024, 4, 1), "partial"),
            (-5001, 1, 1, 1, 0, date(2024, 3, 5), "filed"),
            (7, 1, 1, 1, 10, None, "unfiled"),
        ],
    ),
    "entity_category_matrix": Case(
        [item(0, 5, nom_terce=None), *invoices("11", "2", "2", "12", "2")],
        "entity invoices_t1 invoices_t2 invoices_t5 amount_t1 amount_t5 n_invoices filed_share",
        [(None, 0, 0, 1, 0, 20, 1, 0), ("Alfa", 1, 2, 1, 20, 20, 4, 0.25)],
    ),
    "category_period_rollup": Case(
        [
            item(1, 1, gl_fecha=datetime(2024, 1, 31, 23)),
            item(2, 1, gl_fecha=datetime(2023, 5, 1)),
            item(3, 2, 2, gl_fecha=datetime(2024, 2, 1)),
            item(4, 3, gl_fecha=None, nom_terce=None),
        ],
        "level objection_year objection_month category n_invoices n_items n_entities",
        [
            ("month", 2024, 1, "ALL", 1, 2, 1),
            *[("month", 2024, 2, category, 1, 1, 1) for category in ("ALL", "T2")],
            *[(level, None, None, "ALL", 1, 1, 0) for level in ("month", "year")],
            ("year", 2024, None, "ALL", 2, 3, 1),
            ("year", 2024, None, "T2", 1, 1, 1),
            ("all", None, None, "ALL", 3, 4, 1),
            ("all", None, None, "T2", 1, 1, 1),
        ],
        where="category != 'T1'",
    ),
    "unfiled_aging": Case(
        assign_row_numbers(
            *[
                item(
                    0, 1, 2 + n % 2, gl_fecha=add_days(-n, REPORT_DAY), vr_glosa=str(n)
                )
                for n in AGES
            ],
            *[item(0, 1, state, gl_fecha=None) for state in (1, 2)],
        ),
        "age_band n_items n_invoices amount amount_without_account",
        [
            ("future", 1, 1, -1, -1),
            ("0-30", 2, 1, 30, 0),
            ("31-60", 2, 1, 91, 31),
            ("61-90", 2, 1, 151, 61),
            ("91-180", 2, 1, 271, 91),
            ("181-360", 2, 1, 541, 181),
            ("over 360", 1, 1, 361, 361),
            ("undated", 1, 1, 10, 0),
        ],
    ),
    "top_unfiled_invoices": Case(
        invoices(*"2" * 10, "122")
        + [item(20, None, 3), item(21, 20, 3, nom_terce="Beta", vr_glosa="0")],
        "position invoice_no n_unfiled unfiled_amount",
        [(1, 11, 2, 20), (2, None, 1, 10)] + [(n + 2, n, 1, 10) for n in range(1, 9)],
    ),
    "unfiled_concentration": Case(
        invoices("21", "23", "2", "1")
        + [item(20, 3, 2, vr_glosa="-10"), item(21, None, 3)],
        "position invoice_no unfiled_amount running_amount running_share",
        [(1, 2, 20, 20, 0.5), (2, None, 10, 30, 0.75), (3, 1, 10, 40, 1)],
    ),
    "daily_unfiled_backlog": Case(
        [
            item(1, gl_fecha=datetime(2021, 6, 1), fecha_rep="2022-01-02 10:00:00"),
            *[
                item(10 + days, 2, fecha_rep=str(add_days(days)))
                for days in (-1, 0, 1, 2)
            ],
            item(20, 3, 2, gl_fecha=REPORT_DAY),
        ],
        "backlog_date n_open_items n_open_invoices open_amount",
        [
            (date(2022, 1, 1), 1, 1, 10),
            (date(2024, 1, 10), 2, 1, 20),
            (date(2024, 1, 11), 1, 1, 10),
            (date(2024, 12, 31), 1, 1, 10),
        ],
        where="n_open_items != 0 OR n_open_invoices != 0",
    ),
    # p50 and p90 are the 6th and 10th of 11 durations, and the 5th and 9th of 10 durations.
    "turnaround_percentiles": Case(
        [
            item(n, fecha_gl=add_days(n), fecha_rep=str(add_days(2 * n - 1)))
            for n in range(11)
        ],
        "stage n_items mean_days p50_days p90_days max_days",
        [("response", 11, 5, 5, 9, 10), ("filing", 10, 4.5, 4, 8, 9)],
    ),
    "filing_cohorts": Case(
        each("fecha_rep", [str(add_days(days)) for days in AGES])
        + [item(20, 20, gl_fecha=add_days(22)), item(21, 20, 2, gl_fecha=add_days(21))]
        + [item(22, 22, gl_fecha=None)],
        "cohort n_invoices amount n_complete within_30 within_60 within_90 within_180",
        [(date(2024, 1, 1), 13, 140, 12, 3, 5, 7, 9)],
    ),
    "filing_survival": Case(
        [
            *[item(10 + days, fecha_rep=str(add_days(days))) for days in (-1, 0)],
            *[
                item(
                    20 + n,
                    gl_fecha=add_days(-5, REPORT_DAY),
                    fecha_rep=str(add_days(n, REPORT_DAY)),
                )
                for n in (0, 1)
            ],
            *[item(30 + n, state=2, gl_fecha=add_days(n, REPORT_DAY)) for n in (-4, 1)],
        ],
        "n_days n_at_risk n_filed still_unfiled",
        [(0, 4, 1, 0.75), (5, 2, 1, 0.375)],
    ),
    # Of 2,000 items, five are just over 0.2% and one is under 0.1%.
    "approx_heavy_invoices": Case(
        assign_row_numbers(
            *[item(0, n) for n in [*[None] * 5, *[0] * 5, *range(1, 1991)]]
        ),
        "invoice_no total_items",
        [(None, 2000), (0, 2000)],
        where="approx_items BETWEEN 3 AND 7 OR invoice_no > 0",
    ),
    "unmatched_nulls_report": Case(
        [*invoices("1", "12"), item(10, None, 3)],
        "category position invoice_no n_items",
        [
            *[
                ("T1", 1, 1, 1),
                ("T1", 2, 1, None),
                ("T3", 1, None, 1),
                ("T3", 2, None, None),
            ],
            *[("T5", 1, None, 1), ("T5", 2, None, None)],
            *[("T5", 3, 2, 2), ("T5", 4, 2, None), ("T5", 5, 2, None)],
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    def run_case(name, data_dir):
        case = CASES[name]
        tables = {"objections": case.items, "objection_changes": case.changes}
        result_df = QUERIES[name](spark, odd_tables.write(data_dir, tables))
        return values(result_df.filter(case.where), *case.columns.split())

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    assert outcomes[name].result() == sorted(CASES[name].expected, key=nulls_first)
