from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingdesk import catalog, cli
from filingdesk.changes.merge import MergedItems
from filingdesk.changes.refresh import StoredSummaries
from filingdesk.streaming.sessions import EditSessionStream
from tests.spreadsheets import build_export_workbook, write_files, read_sheets
from tests.support import (
    CHANGE_LOG_SCHEMA,
    RAW_ITEM_SCHEMA,
    EXPORT_COLUMN_NAMES,
    make_change,
    item,
    values,
)


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands ``@`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    rows = [item(1, 1), item(2, 1, 3, gl_docn="11"), item(3, 2, estatus1="C1")]
    pq.write_table(
        pa.Table.from_pylist(rows, RAW_ITEM_SCHEMA), tmp_path / "objections.parquet"
    )
    (tmp_path / "log").mkdir()
    deletion = pa.Table.from_pylist(
        [make_change(1, "2025-01-01", 3, deleted=True)], CHANGE_LOG_SCHEMA
    )
    pq.write_table(deletion, tmp_path / "log/1.parquet")
    csv_text = f"{';'.join(EXPORT_COLUMN_NAMES)}\n;FE;1;10;Alfa;1;AI;;;\ncut;short\n"
    write_files(
        tmp_path,
        {"books/a.xlsx": build_export_workbook(rows), "texts/a.csv": csv_text.encode()},
    )

    def run_cli(command, status=0):
        assert (
            cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
            == status
        )
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).strip()

    return run_cli


def test_report_with_custom_settings(spark, run):
    settings = "--statuses AI --key series invoice_no"
    version_dir = run(f"report --input @/objections.parquet --output @/out {settings}")
    assert (
        values(spark.read.parquet(f"{version_dir}/report"), "category") == [("T5",)] * 3
    )
    assert run("current --output @/out") == version_dir


def test_multi_format_report_is_audited_and_superseded_by_rerun(run, caplog):
    first_dir = run(
        "report --input @/objections.parquet --output @/out --format csv xlsx"
    )
    assert {"audit", "report", "csv", "workbooks"} <= {
        path.name for path in Path(first_dir).iterdir()
    }
    assert "T1 (Radicadas): 2 of 3 invoices" in caplog.text
    assert run("superseded --output @/out") == ""

    assert run("report --input @/objections.parquet --output @/out --statuses CO") == ""
    assert (
        run("superseded --output @/out") == ""
        and run("current --output @/out") == first_dir
    )
    second_dir = run("report --input @/objections.parquet --output @/out")
    assert run("current --output @/out") == second_dir
    assert run("superseded --output @/out") == first_dir


def test_custom_order_blank_date_marker_and_labels(spark, run):
    layout_args = (
        "--first-columns row_type status --header row_type A.`b` --header status Serie"
    )
    layout_args += " --header series S --sheet-name T2 Open --label T2 Waiting --row-tags <All> One&"
    spec_args = (
        "--order estatus1 source_row --key series --blank-date 10:00 --statuses C1"
    )
    path_args = "--input @/objections.parquet --output @/o"
    version_dir = run(f"report {path_args} --format csv xlsx {spec_args} {layout_args}")
    ((sheet_name, rows),) = read_sheets(f"{version_dir}/workbooks/report.xlsx").items()
    cell_values = [[cell and cell[0] for cell in row[:3]] for row in rows]
    assert sheet_name == "Open"
    assert cell_values == [
        ["A.`b`", "Serie", "S"],
        ["<All>", None, "FE"],
        ["One&", "C1", "FE"],
    ]
    assert (
        next(Path(version_dir).rglob("*.csv")).read_text().startswith("A.`b`,Serie,S,")
    )
    for output_format in ("csv", "workbooks"):
        output = run(f"verify {output_format} --output @/o {layout_args}").replace(
            " ", ""
        )
        assert "|T2|Waiting|1|1|1|true|1|" in output


def test_detail_rows_are_sorted_by_order_columns(spark, run, tmp_path):
    table = pq.read_table(tmp_path / "objections.parquet").select(EXPORT_COLUMN_NAMES)
    pq.write_table(table.append_column("line", [[3, 2, 1]]), tmp_path / "other.parquet")
    version_dir = run(
        "report --input @/other.parquet --output @/out --order line --key series"
    )
    rows = values(
        spark.read.parquet(f"{version_dir}/report"),
        "position",
        "invoice_no",
        "patient_no",
    )
    assert rows[1:] == [(2, 2, 10), (3, 1, 11), (4, 1, 10)]


def test_single_workbook_input_produces_report_workbook(run):
    version_dir = run("workbooks --input @/books/a.xlsx --output @/out")
    assert list(read_sheets(f"{version_dir}/workbooks/report.xlsx")) == [
        "Radicadas",
        "Sin CC y Sin FR",
    ]


def test_csv_input_and_output(spark, run, caplog):
    version_dir = run("report --kind csv --input @/texts --format csv --output @/out")
    assert "Left out as malformed: 1" in caplog.text
    assert values(spark.read.parquet(f"{version_dir}/refused"), "line") == [
        ("cut;short",)
    ]
    assert {path.parent.name for path in Path(version_dir).rglob("*.csv")} == {
        "category=T3"
    }


@pytest.mark.parametrize("command", ["report", "yearly"])
def test_rejected_input_is_recorded_even_if_nothing_is_published(
    spark, run, tmp_path, command
):
    assert (
        run(f"{command} --kind workbooks --input @/books --sheet Otra --output @/out")
        == ""
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/edition-000001/refused")
    assert values(rejected_df, "verdict") == [("no_sheet",)]
    assert "nothing is published" in run("current --output @/out", status=2)


def test_yearly_report_for_selected_years(run):
    version_dir = run(
        "yearly --input @/objections.parquet --output @/out --years 2024 undated"
    )
    assert Path(version_dir, "report/report_year=2024/category=T1").is_dir()


def test_consolidates_multiple_sources(spark, run):
    source_args = (
        "--source main parquet @/objections.parquet --source site workbooks @/books"
    )
    version_dir = run(f"consolidate {source_args} --output @/out")
    counts_df = spark.read.parquet(f"{version_dir}/counts")
    assert values(counts_df, "origin", "n_kept") == [("main", 3), ("site", 3)]

    version_dir = run(
        f"consolidate {source_args} --output @/out --statuses AI --key series --sheet Otra"
    )
    assert values(
        spark.read.parquet(f"{version_dir}/report"), "category", "origin"
    ) == [
        ("T5", None),
        *[("T5", "main")] * 2,
    ]


def test_scheduled_jobs(spark, run, tmp_path):
    assert "Landed" in run("land --input @/books --output @/landing")
    assert "no new" in run("land --input @/books --output @/landing")
    run("merge --export @/objections.parquet --input @/log --output @/merged")
    assert MergedItems(spark, tmp_path / "merged").read().count() == 2
    run("refresh --export @/objections.parquet --input @/log --output @/summaries")
    assert StoredSummaries(spark, tmp_path / "summaries").read().count() == 2
    snapshot_path = run(
        "refresh --export @/objections.parquet --input @/log --output @/s --snapshot @/copy"
    )
    assert spark.read.parquet(snapshot_path).count() == 2
    run("stream sessions --input @/log --output @/sessions")
    assert EditSessionStream(spark, tmp_path / "sessions").result().count() == 1


def test_named_queries(spark, run):
    assert "unfiled_aging" in run("list")
    assert "T1 (Radicadas)" in run("query category_counts --data @")
    version_dir = run("query reconcile_categories --data @ --output @/out")
    assert set(values(spark.read.parquet(f"{version_dir}/result"), "total")) == {(3,)}


def test_query_settings(run):
    assert "--set report_date 2024-12-31" in run("list")
    assert "181-360" in run("query unfiled_aging --data @")
    assert "0-30" in run("query unfiled_aging --data @ --set report_date 2024-01-20")
    assert "entity|status" in run(
        "query preview_items --data @ --set columns entity status"
    )


def test_setting_defaults_round_trip_through_strings():
    for query in catalog.QUERIES:
        for name, setting in catalog.get_query_settings(query).items():
            parts = (
                setting.default
                if isinstance(setting.default, tuple)
                else [setting.default]
            )
            assert (
                catalog.parse_setting(query, name, list(map(str, parts)))
                == setting.default
            )


@pytest.mark.parametrize(
    "command, message",
    [
        ("report --input @/objections.parquet --key folio", "folio"),
        ("report --input @/objections.parquet --column amount valor", "valor"),
        (
            "report --input @/objections.parquet --kind legacy --column amount monto",
            "monto",
        ),
        ("report --input @/objections.parquet --order line", "line"),
        ("report --input @/objections.parquet --header total Total", "total"),
        ("report --input @/objections.parquet --first-columns total", "total"),
        ("report --input @/objections.parquet --sheet-name T1 a/b", "a/b"),
        ("report --input @/objections.parquet --row-tags Row row", "must differ"),
        ("report --input @/nowhere", "nowhere"),
        ("workbooks --input @/nowhere", "nowhere"),
        ("stream categories --input @/log", "--export"),
        ("current", "nothing is published"),
        ("query unfiled_aging --data @ --set day 2024-01-20", "report_date"),
        ("query unfiled_aging --data @ --set report_date soon", "soon"),
        ("land --input @/books --snapshot @/out/", "--snapshot"),
    ],
)
def test_invalid_commands_exit_with_error_and_write_no_output(
    run, tmp_path, command, message
):
    assert message in run(f"{command} --output @/out", status=2)
    assert not (tmp_path / "out").exists()
