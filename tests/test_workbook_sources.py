import zipfile

import pytest

from filingdesk import ReportSpec
from filingdesk.plans.workbook_reports import publish_workbook_report
from filingdesk.quality.repeats import resent_workbooks
from filingdesk.sources.csv_exports import read_lines
from filingdesk.sources.folders import read_files
from filingdesk.sources.landing import WorkbookLanding
from filingdesk.sources.workbooks import decode_workbooks, land_workbooks
from filingdesk.sources.xlsx import Workbook
from filingdesk.storage.editions import current_folder
from tests.spreadsheets import (
    EDGE_CASE_FILENAMES,
    RawCell,
    build_export_workbook,
    create_files_df,
    write_files,
    build_sheet_xml,
    build_workbook,
)
from tests.support import (
    EXPORT_COLUMN_NAMES,
    assert_same_rows,
    item,
    collect_records,
    values,
)

VALID_WORKBOOK = build_export_workbook([item(0, 1), item(0, 2, estatus1="XX")])


def read_column_values(spark, col_name, cells, **options):
    """Build a workbook with one row per cell in the given column and return the decoded values."""
    rows = [
        [{col_name: cell, "estatus1": "AI"}.get(name) for name in EXPORT_COLUMN_NAMES]
        for cell in cells
    ]
    content = build_workbook(
        {"Hoja1": build_sheet_xml([EXPORT_COLUMN_NAMES, *rows])}, **options
    )
    decoded = decode_workbooks(create_files_df(spark, {"a.xlsx": content}))
    return [value for _, value in values(decoded.rows, "source_row", col_name)]


def test_reports_validation_status_per_workbook(spark):
    uncompressed = build_export_workbook([item(0)], compression=zipfile.ZIP_STORED)
    header = [
        name for name in EXPORT_COLUMN_NAMES if name not in ("fc_docn", "gl_fecha")
    ]
    header += ["FC_DOCN", "gl_fecha "]
    sheet_xml = build_sheet_xml([EXPORT_COLUMN_NAMES, ["AI"] * 10])
    # The first five files are corrupted on purpose.
    files = {
        "no bytes": b"",
        "cut short": VALID_WORKBOOK[:-30],
        "not a workbook": b"gl_fecha;fc_serie",
        "wrong checksum": uncompressed.replace(b"Alfa", b"Beta"),
        "broken after a row": build_workbook({"Hoja1": sheet_xml + "<row"}),
        "unknown string": build_workbook(
            {
                "Hoja1": build_sheet_xml(
                    [EXPORT_COLUMN_NAMES, [RawCell('t="s"><v>4</v>')]]
                )
            }
        ),
        "other sheet": build_workbook({"hoja1": sheet_xml}),
        "renamed columns": build_workbook({"Hoja1": build_sheet_xml([header])}),
        "header in row 2": build_workbook(
            {"Hoja1": build_sheet_xml([None, EXPORT_COLUMN_NAMES])}
        ),
        "header only": build_export_workbook([]),
        "all rejected": build_export_workbook([item(0, estatus1="ai")]),
        "second sheet": build_workbook({"Borrador": "", "Hoja1": sheet_xml}),
        "good": VALID_WORKBOOK,
    }
    decoded = decode_workbooks(create_files_df(spark, files))
    assert {name: tuple(rest) for name, *rest in values(decoded.files)} == {
        **dict.fromkeys(list(files)[:5], ("unreadable", None, None, None)),
        "unknown string": ("no_items", None, 0, 0),
        "other sheet": ("no_sheet", None, None, None),
        "renamed columns": ("missing_columns", "gl_fecha,fc_docn", None, None),
        "header in row 2": (
            "missing_columns",
            ",".join(EXPORT_COLUMN_NAMES),
            None,
            None,
        ),
        "header only": ("no_items", None, 0, 0),
        "all rejected": ("no_items", None, 1, 0),
        "second sheet": ("ok", None, 1, 1),
        "good": ("ok", None, 2, 1),
    }
    files_with_rows = {name for (name,) in values(decoded.rows, "source_file")}
    assert files_with_rows == {"all rejected", "second sheet", "good"}


def test_unparseable_cell_values_do_not_reject_workbook(spark):
    unparseable_cells = [
        RawCell(f't="{cell_type}"><v>10:30:00</v>') for cell_type in "dns"
    ]
    rows = [
        [
            cell,
            *[
                {"estatus1": "AI", "fecha_rep": cell}.get(name)
                for name in EXPORT_COLUMN_NAMES
            ],
        ]
        for cell in unparseable_cells
    ]
    content = build_workbook(
        {
            "Hoja1": build_sheet_xml(
                [[unparseable_cells[0], *EXPORT_COLUMN_NAMES], *rows]
            )
        }
    )
    decoded = decode_workbooks(create_files_df(spark, {"a.xlsx": content}))
    assert values(decoded.files, "verdict", "n_accepted") == [("ok", 3)]
    assert values(decoded.rows, "fecha_rep") == [("10:30:00",)] * 3


def test_decoder_bug_is_not_reported_as_corrupt_file(monkeypatch):
    monkeypatch.setattr(Workbook, "_text", lambda *_: {}["a bug"])
    with pytest.raises(KeyError, match="a bug"):
        Workbook(build_workbook({"Hoja1": ""}, shared=["<t>a</t>", "<t>b</t>"]))


def test_decodes_text_cells(spark):
    shared_strings = [
        "<t>uno</t>",
        "<r><t>do</t></r><r><t>s </t></r><rPh><t>x</t></rPh>",
        "<t/>",
    ]
    cases = {
        " a&b ": " a&b ",
        "a_x000D_b_x005F_x0041_": "a\rb_x0041_",
        "é" * 70_000: "é" * 70_000,
        "": None,
        RawCell('t="s"><v>0</v>'): "uno",
        RawCell('t="s"><v>1</v>'): "dos ",
        RawCell('t="s"><v>2</v>'): None,
        RawCell('t="str"><f>UPPER("c")</f><v>C</v>'): "C",
        RawCell('t="e"><v>#N/A</v>'): None,
        RawCell('t="b"><v>1</v>'): "TRUE",
        RawCell('s="3">'): None,
    }
    assert read_column_values(spark, "nom_terce", cases, shared=shared_strings) == list(
        cases.values()
    )


def test_numbers_are_normalized_to_shortest_decimal_form(spark):
    cases = {
        "1234.0": "1234",
        "12.50": "12.5",
        "1E+21": "1" + "0" * 21,
        "1E-7": "0.0000001",
    }
    cases |= {"0": "0", "-0": "0", "-3": "-3", "0.10000000000000001": "0.1"}
    cells = [RawCell(f"><f>1+1</f><v>{number}</v>") for number in cases]
    assert read_column_values(spark, "vr_glosa", cells) == list(cases.values())


def test_numbers_in_date_columns_are_parsed_as_excel_serial_dates(spark):
    cases = {
        45356.416666666: "2024-03-05 10:00:00",
        45356.999999: "2024-03-06 00:00:00",
        0: "1899-12-30 00:00:00",
        -693593: "0001-01-01 00:00:00",
        20240305: None,
        1e300: None,
        "05/03/2024": "05/03/2024",
        RawCell('t="d"><v>2024-03-05T10:00:00Z</v>'): "2024-03-05 10:00:00",
    }
    assert read_column_values(spark, "fecha_rep", cases) == list(cases.values())
    assert read_column_values(spark, "gl_fecha", [1.5], from_1904=True) == [
        "1904-01-02 12:00:00"
    ]


def test_uses_leftmost_matching_header_and_preserves_row_numbers(spark):
    header = ["nota", *EXPORT_COLUMN_NAMES[::-1], "fecha_rep"]
    sheet_xml = build_sheet_xml(
        [header, None, ["only a note"], ["x", "left", *[None] * 9, "right"]]
    )
    unnumbered_row = '<row><c/><c t="str"><v>next</v></c></row>'
    files_df = create_files_df(
        spark, {"a.xlsx": build_workbook({"Datos": sheet_xml + unnumbered_row})}
    )
    decoded = decode_workbooks(files_df, ReportSpec(sheet="Datos"))
    assert values(decoded.rows, "source_row", "fecha_rep") == [(4, "left"), (5, "next")]


def test_reads_all_rows_of_large_sheet(spark):
    content = build_export_workbook([item(0, number) for number in range(20_000)])
    rows_df = decode_workbooks(create_files_df(spark, {"a.xlsx": content})).rows
    assert values(rows_df, "source_row", "fc_docn") == [
        (n + 2, str(n)) for n in range(20_000)
    ]


def test_read_files_preserves_names_and_includes_empty_files(spark, tmp_path):
    files = {
        f"sede {n}/año/envío #{n} 100%+[x].xlsx": VALID_WORKBOOK for n in range(20)
    }
    unreadable = {".oculto": b"x", "vacío.xlsx": b"", "~$abierto.xlsx": b"x"}
    files |= {"_primero.xlsx": VALID_WORKBOOK, **unreadable}
    input_dir = write_files(tmp_path / "in put", files)
    assert dict(values(read_files(spark, input_dir))) == files
    assert values(read_files(spark, f"{input_dir}/_primero.xlsx")) == [
        ("_primero.xlsx", VALID_WORKBOOK)
    ]

    ingested = land_workbooks(read_files(spark, input_dir), str(tmp_path / "out"))
    assert ingested.rows.count() == 42
    rejected_df = spark.read.parquet(str(tmp_path / "out/refused"))
    assert values(rejected_df, "source_file", "verdict") == [
        (n, "unreadable") for n in unreadable
    ]


def test_jobs_do_not_skip_edge_case_filenames(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        dict.fromkeys(EDGE_CASE_FILENAMES, VALID_WORKBOOK) | {"~$ok.xlsx": b"x"},
    )
    ingested = land_workbooks(read_files(spark, input_dir), str(tmp_path / "landed"))
    landing = WorkbookLanding(spark, tmp_path / "landing")
    landing.run(input_dir)
    for rows_df in (ingested.rows, landing.rows()):
        assert {name for (name,) in values(rows_df, "source_file")} == set(
            EDGE_CASE_FILENAMES
        )
    report_df = publish_workbook_report(
        read_files(spark, input_dir), tmp_path / "report"
    )
    assert values(report_df.filter("n_items > 0"), "n_items") == [(7,)]
    rejected_df = spark.read.parquet(f"{current_folder(tmp_path / 'report')}/refused")
    assert values(rejected_df, "source_file", "verdict") == [
        ("~$ok.xlsx", "unreadable")
    ]


def test_read_lines_is_consistent_across_filenames(spark, tmp_path):
    names = [name.replace("xlsx", "csv") for name in EDGE_CASE_FILENAMES]
    content = "\ufeffa\r\n\nñ\rb".encode()
    input_dir = write_files(tmp_path, dict.fromkeys(names, content) | {"0.csv": b""})
    lines = list(enumerate(["a", "", "ñ", "b"], 1))
    assert values(read_lines(spark, input_dir)) == [
        (n, *row) for n in sorted(names) for row in lines
    ]
    assert (
        values(read_lines(spark, f"{input_dir}/_enero.csv"), "source_row", "line")
        == lines
    )


def test_missing_directory_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_files(spark, str(tmp_path / "nowhere"))


def test_landing_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    initial_files = {"a.xlsx": VALID_WORKBOOK, "bad.xlsx": b""}
    new_files = {"x/b.xlsx": VALID_WORKBOOK}
    input_dir = write_files(tmp_path / "in", initial_files)
    output_dir = tmp_path / "out"
    assert WorkbookLanding(spark, output_dir).run(input_dir)

    # Processed files are never reread, so corrupting one must not affect the output.
    write_files(tmp_path / "in", new_files | {"a.xlsx": b"damaged"})
    interrupted_landing = WorkbookLanding(spark, output_dir)
    interrupted_landing.stage(input_dir)
    assert interrupted_landing.rows().count() == 2

    landing = WorkbookLanding(spark, output_dir)
    assert landing.run(input_dir)
    paths_before = sorted(output_dir.rglob("*"))
    assert not landing.run(input_dir)
    assert sorted(output_dir.rglob("*")) == paths_before
    assert values(landing.receipt()) == [
        ("a.xlsx", 1, "ok", 2),
        ("bad.xlsx", 1, "unreadable", 0),
        ("x/b.xlsx", 2, "ok", 2),
    ]
    assert_same_rows(
        landing.rows(),
        decode_workbooks(create_files_df(spark, initial_files | new_files)).rows,
    )


def test_duplicate_workbooks_are_matched_by_row_multiset(spark):
    item_a = item(0, 1)
    item_b = item(0, 2, nom_terce=None)
    original = build_export_workbook([item_a, item_a, item_b])
    files = {
        "z original": original,
        "copy": original,
        "saved anew": build_export_workbook([item_b, item_a, item_a]),
        "other counts": build_export_workbook([item_a, item_b, item_b]),
        "value in another column": build_export_workbook(
            [item_a, item_a, item(0, 2, vr_glosa=None)]
        ),
        "no rows": build_export_workbook([]),
        "no rows either": build_export_workbook([]),
    }
    assert sorted(
        collect_records(resent_workbooks(create_files_df(spark, files))), key=str
    ) == [
        {
            "source_file": name,
            "original_file": "z original",
            "n_rows": 3,
            "same_bytes": same_bytes,
        }
        for name, same_bytes in [("copy", True), ("saved anew", False)]
    ]
