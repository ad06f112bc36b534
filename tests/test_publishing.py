import csv
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from filingdesk import clean_items, filing_report
from filingdesk.layout import DETAIL_ROW, HEADERS, SHEET_NAMES, SUMMARY_ROW
from filingdesk.plans import reports, workbook_reports, yearly
from filingdesk.plans.verification import verify_published
from filingdesk.sinks import workbooks
from filingdesk.sinks.folders import report_totals
from filingdesk.storage.editions import Editions
from tests.spreadsheets import build_export_workbook, create_files_df, read_sheets
from tests.support import assert_same_rows, create_df, item, collect_records, values

# Synthetic names containing characters that CSV or spreadsheet output could corrupt.
EDGE_CASE_STRINGS = [
    "=1+1",
    " a ",
    'x"y\\',
    "a,b;c",
    "a\r\nb\rc\n",
    "#\x00\x01",
    "<&>_x0041_",
    "\U0001f4c4",
]


def create_cleaned_df(spark, *rows):
    return clean_items(create_df(spark, rows))


def current(spark, output_dir):
    return Path(Editions(spark, output_dir).current().folder)


def list_subfolders(folder):
    return sorted(path.name for path in folder.iterdir() if path.is_dir())


def test_rerun_replaces_report_and_drops_stale_partitions(spark, tmp_path):
    reports.publish_report(
        create_cleaned_df(spark, item(1, 1, 1), item(2, 2, 3)), tmp_path
    )
    assert list_subfolders(current(spark, tmp_path) / "report") == [
        "category=T1",
        "category=T3",
    ]

    report = reports.publish_report(create_cleaned_df(spark, item(2, 2, 3)), tmp_path)
    folder = current(spark, tmp_path)
    assert list_subfolders(folder / "report") == ["category=T3"]
    assert values(report, "position", "account_no") == [(1, None), (2, 0)]
    assert values(spark.read.parquet(f"{folder}/report"), "account_no") == [
        (None,),
        (None,),
    ]
    audit = values(
        spark.read.parquet(f"{folder}/audit"), "category", "n_invoices", "balanced"
    )
    assert audit == [(f"T{n}", int(n == 3), True) for n in range(1, 6)]


def test_logs_and_skips_report_when_no_items_are_accepted(spark, tmp_path, caplog):
    report = reports.publish_report(
        create_cleaned_df(spark, item(1, estatus1="XX")), tmp_path
    )
    assert report.collect() == [] and len(report.columns) == 19
    assert "no report" in caplog.text
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "publish",
    [
        reports.publish_report,
        reports.publish_category_folders,
        reports.publish_csv,
        reports.publish_workbooks,
        yearly.publish_yearly_reports,
    ],
)
def test_report_is_audited_and_preserved_after_empty_run(spark, tmp_path, publish):
    dtypes = publish(
        create_cleaned_df(spark, item(1, 1), item(2, 2, 3)), tmp_path
    ).dtypes
    empty_df = publish(create_cleaned_df(spark, item(1, estatus1="XX")), tmp_path)
    assert empty_df.collect() == [] and empty_df.dtypes == dtypes
    assert (tmp_path / "CURRENT").read_text() == "edition-000001\n"
    assert Editions(spark, tmp_path).superseded() == []
    audit = spark.read.parquet(f"{tmp_path}/edition-000001/audit")
    assert values(audit, "category", "n_invoices", "total")[::2] == [
        ("T1", 1, 2),
        ("T3", 1, 2),
        ("T5", 0, 2),
    ]


@pytest.mark.parametrize(
    "publish",
    [
        workbook_reports.publish_workbook_report,
        workbook_reports.publish_report_per_workbook,
    ],
)
def test_workbooks_without_items_are_rejected_and_not_published(
    spark, tmp_path, publish
):
    assert publish(create_files_df(spark, {"a.xlsx": b""}), tmp_path).collect() == []
    assert Editions(spark, tmp_path).current() is None
    assert spark.read.parquet(f"{tmp_path}/edition-000001/refused").count() == 1


def test_verification_detects_truncated_file(spark, tmp_path):
    reports.publish_csv(create_cleaned_df(spark, item(1, 1), item(2, 2, 3)), tmp_path)
    for path in current(spark, tmp_path).glob("csv/category=T3/*.csv"):
        path.write_text("")
    result_df = verify_published(spark, tmp_path, "csv").filter("n_invoices > 0")
    assert values(result_df, "category", "n_invoices", "n_published") == [
        ("T1", 1, 1),
        ("T3", 1, 0),
    ]


def test_failed_write_raises_and_preserves_previous_report(
    spark, tmp_path, monkeypatch
):
    files_df = create_files_df(spark, {"a.xlsx": build_export_workbook([item(0)])})
    workbook_reports.publish_workbook_report(files_df, tmp_path)
    previous_folder = current(spark, tmp_path)

    def fail_write(*_):
        raise OSError("disk full")

    monkeypatch.setattr(workbooks, "write_workbooks", fail_write)
    with pytest.raises(OSError, match="disk full"):
        workbook_reports.publish_workbook_report(files_df, tmp_path)
    assert current(spark, tmp_path) == previous_folder


def test_backfill_overwrites_only_selected_years(spark, tmp_path):
    def make_item(row, year, state):
        return item(row, 1, state, gl_fecha=year and datetime(year, 6, 1))

    def read_partitions():
        totals = report_totals(
            yearly.read_yearly_reports(spark, tmp_path), [yearly.YEAR_COLUMN]
        )
        audits = yearly.read_yearly_audits(spark, tmp_path).filter("n_invoices > 0")
        assert values(audits, yearly.YEAR_COLUMN, "category") == values(
            totals, yearly.YEAR_COLUMN, "category"
        )
        return values(totals, yearly.YEAR_COLUMN, "category")

    initial_df = create_cleaned_df(
        spark, make_item(1, 2022, 1), make_item(2, 2023, 2), make_item(3, None, 3)
    )
    yearly.publish_yearly_reports(initial_df, tmp_path)
    assert read_partitions() == [(None, "T3"), (2022, "T1"), (2023, "T2")]

    backfill_df = create_cleaned_df(spark, make_item(1, 2022, 4), make_item(2, 2023, 4))
    yearly.publish_yearly_reports(backfill_df, tmp_path, years=[2023, None])
    assert read_partitions() == [(2022, "T1"), (2023, "T4")]


def test_csv_preserves_strings_and_row_order(spark, tmp_path):
    rows = [
        item(n, n, 1 + n % 2, nom_terce=name, vr_glosa="-2,5")
        for n, name in enumerate(EDGE_CASE_STRINGS)
    ]
    csv_rows = values(reports.publish_csv(create_cleaned_df(spark, *rows), tmp_path))
    assert {row[6] for row in csv_rows} == set(EDGE_CASE_STRINGS) and {
        row[12] for row in csv_rows
    } == {"-$ 3"}

    positions = {
        (category, *fields): position for category, position, *fields in csv_rows
    }
    for path in current(spark, tmp_path).glob("csv/category=*/*.csv"):
        with path.open(encoding="utf-8", newline="") as stream:
            header, *lines = csv.reader(stream)
        assert header == list(HEADERS.values())
        file_positions = [
            positions.pop((path.parent.name[-2:], *line)) for line in lines
        ]
        assert file_positions == sorted(file_positions)
    assert positions == {}


def test_workbook_cells_are_typed_and_formatted(spark, tmp_path):
    items = create_cleaned_df(
        spark, item(1, 1001, 4, vr_glosa="1234,56"), item(2, 5, 1)
    )
    reports.publish_workbooks(items, tmp_path)
    (path,) = (current(spark, tmp_path) / "workbooks").iterdir()
    sheets = read_sheets(path)
    assert list(sheets) == ["Radicadas", "Sin CC y Con FR"]

    header, summary, detail = sheets["Sin CC y Con FR"]
    assert [title for title, _ in header] == list(HEADERS.values())
    assert [cell and cell[0] for cell in summary[8:]] == [
        *(None, None, 1234.56, SUMMARY_ROW),
        *(1, 0, 0, 0, 1),
    ]
    assert detail == [
        *[
            ("FE", "General"),
            (1001, "0"),
            ("FE1001", "General"),
            (10, "0"),
            ("Alfa", "General"),
        ],
        *[(serial, "dd/mm/yy") for serial in (45301, 45323, 45356)],
        *[None, ("AI", "General"), (1234.56, "$ #,##0"), (DETAIL_ROW, "General")],
        *[None] * 5,
    ]


def test_edge_case_strings_are_written_as_text_and_counted_on_read_back(
    spark, tmp_path
):
    names = [*EDGE_CASE_STRINGS, "é" * 40_000]
    items = create_cleaned_df(
        spark, *[item(n, 1, 3, nom_terce=name) for n, name in enumerate(names)]
    )
    result_df = reports.publish_workbooks(items, tmp_path, read_back=True)
    assert values(result_df) == [("T3", "Sin CC y Sin FR", 1, 1, 9, 9, 0, 1, 90.0)]
    rows = read_sheets(current(spark, tmp_path) / "workbooks/report.xlsx")[
        "Sin CC y Sin FR"
    ]
    assert [row[4][0] for row in rows[2:]] == [*EDGE_CASE_STRINGS, "é" * 32_767]


@pytest.mark.parametrize("rows_per_sheet", [4, 10])
def test_invoice_is_split_only_if_it_overflows_a_sheet(spark, tmp_path, rows_per_sheet):
    sizes = [1, 2, 9, 3, 25, 1, 1, 6, 3, 3, 2, 10]
    rows = [
        item(100 * n + i, n, 1 + n % 2)
        for n, size in enumerate(sizes)
        for i in range(size)
    ]
    report = filing_report(
        create_cleaned_df(spark, *rows), extra=workbooks.INVOICE_LINE_COLUMNS
    )
    assigned_df = workbooks.assign_workbooks(
        report, rows_per_sheet=rows_per_sheet, capacity=10
    )
    manifest = workbooks.write_workbooks(assigned_df, str(tmp_path))

    rows_by_invoice = defaultdict(list)
    expected_manifest = []
    for path in (tmp_path / "workbooks").iterdir():
        sheets = read_sheets(path)
        assert list(sheets) == [name for name in SHEET_NAMES.values() if name in sheets]
        for name, (_, *data_rows) in sheets.items():
            invoice_numbers = [row[1][0] for row in data_rows]
            assert 0 < len(data_rows) <= 10 and invoice_numbers == sorted(
                invoice_numbers
            )
            expected_manifest.append((path.name, name, len(data_rows)))
            for row in data_rows:
                rows_by_invoice[row[1][0]].append((path.name, row[11][0]))
    assert values(manifest, "workbook", "sheet_name", "n_rows") == sorted(
        expected_manifest
    )
    for invoice_no, size in enumerate(sizes):
        workbook_names, row_types = zip(*rows_by_invoice[invoice_no])
        assert (row_types.count(SUMMARY_ROW), row_types.count(DETAIL_ROW)) == (1, size)
        assert len(set(workbook_names)) == size // 10 + 1
    assert list((tmp_path / "_staging").iterdir()) == []


def test_many_workbooks_are_sharded_across_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "SHEETS_PER_FOLDER", 3)
    monkeypatch.setattr(workbooks, "SHEETS_PER_TASK", 1)
    items = create_cleaned_df(spark, *[item(n, n) for n in range(40)])
    result_df = reports.publish_workbooks(
        items, tmp_path, rows_per_sheet=4, read_back=True
    )
    assert values(result_df, "n_sheets", "n_summary_rows", "n_detail_rows") == [
        (20, 40, 40)
    ]

    folder = current(spark, tmp_path)
    paths = [path.relative_to(folder / "workbooks") for path in folder.rglob("*.xlsx")]
    assert max(Counter(path.parent for path in paths).values()) == 3
    manifest_rows = values(spark.read.parquet(f"{folder}/manifest"), "workbook")
    assert manifest_rows == sorted((str(path),) for path in paths)


def test_workbooks_are_combined_into_one_report(spark, tmp_path, caplog):
    rows = {"a.xlsx": [item(2, 1, 1), item(3, 2, 2)], "b.xlsx": [item(2, 1, 3)]}
    contents = {name: build_export_workbook(items) for name, items in rows.items()} | {
        "bad.xlsx": b""
    }
    report = workbook_reports.publish_workbook_report(
        create_files_df(spark, contents), tmp_path
    )

    raw_rows = [
        row | {"source_file": name} for name, items in rows.items() for row in items
    ]
    assert_same_rows(report, filing_report(create_cleaned_df(spark, *raw_rows)))
    folder = current(spark, tmp_path)
    sheets = read_sheets(folder / "workbooks/report.xlsx")
    assert list(sheets) == ["Con CC y Sin FR", "Inconsistencias"]
    assert values(spark.read.parquet(f"{folder}/refused"), "source_file") == [
        ("bad.xlsx",)
    ]
    assert "Left out as unreadable: 1" in caplog.text
    assert all(
        row["balanced"]
        for row in collect_records(spark.read.parquet(f"{folder}/audit"))
    )


def test_publishes_one_report_per_workbook_without_path_traversal(spark, tmp_path):
    contents = {
        "x/a.xlsx": build_export_workbook(
            [item(0, 1, 4), item(0, 2, 2), item(0, 2, 2)]
        ),
        "../b.xlsx": build_export_workbook([item(0, 1, 3)]),
        "none.xlsx": build_export_workbook([]),
    }
    sheets = workbook_reports.publish_report_per_workbook(
        create_files_df(spark, contents), tmp_path
    )
    assert values(sheets) == [
        ("../b.xlsx", "T3", "Sin CC y Sin FR", 1, 1, 1, 10),
        ("x/a.xlsx", "T2", "Con CC y Sin FR", 1, 1, 2, 20),
        ("x/a.xlsx", "T4", "Sin CC y Con FR", 2, 1, 1, 10),
    ]
    folder = current(spark, tmp_path)
    paths = {
        str(path.relative_to(folder)): path for path in tmp_path.rglob("report*.xlsx")
    }
    assert {
        name: list(map(len, read_sheets(path).values())) for name, path in paths.items()
    } == {
        "workbooks/%2E./b.xlsx/report.xlsx": [3],
        "workbooks/x/a.xlsx/report.xlsx": [4, 3],
    }
    audit = values(
        spark.read.parquet(f"{folder}/audit"), "input_file", "total", "balanced"
    )
    assert audit == [("../b.xlsx", 1, True)] * 5 + [("x/a.xlsx", 2, True)] * 5
    assert values(spark.read.parquet(f"{folder}/refused"), "verdict") == [("no_items",)]
