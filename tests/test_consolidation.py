from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from filingdesk import MissingColumnsError
from filingdesk.catalog import QUERIES
from filingdesk.operators.report import is_detail
from filingdesk.sources.consolidation import TableSource, consolidate_items
from filingdesk.sources.csv_exports import land_csv_lines, read_lines
from filingdesk.sources.tables import all_sources
from filingdesk.spec import INVOICE_KEY, ReportSpec
from filingdesk.sqltext import expand_subqueries
from tests.spreadsheets import write_files
from tests.support import (
    EXPORT_COLUMN_NAMES,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    item,
    recorded_stages,
    collect_records,
    values,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("consolidated")


@pytest.fixture(scope="module")
def items(spark, odd_dir, folder):
    return consolidate_items(all_sources(spark, odd_dir), str(folder))


def test_consolidated_items_match_each_cleaned_source(spark, odd_dir, items):
    for origin, query in [
        ("objections", "clean_items"),
        ("objections_numeric", "clean_numeric_items"),
        ("objections_legacy", "clean_mapped_items"),
    ]:
        expected_df = QUERIES[query](spark, odd_dir)
        assert_same_rows(
            items.filter(F.col("origin") == origin).select(*expected_df.columns),
            expected_df,
        )


def test_parses_date_strings_from_csv_and_workbooks(items):
    filtered_df = items.filter(F.col("source_file").isin("reversed.csv", "x/uno.xlsx"))
    string_cols = [
        F.col(name).cast("string")
        for name in ("invoice_no", "objection_date", "filing_date")
    ]
    assert values(filtered_df, "origin", *string_cols) == [
        ("objection_csv_lines", "101", "2024-01-10", "2024-03-05"),
        ("objection_workbooks", "101", "2024-01-10", "2024-03-05"),
        ("objection_workbooks", "77", "2024-01-10", None),
    ]


def test_counts_and_quarantine_account_for_every_row(spark, odd_dir, items, folder):
    counts = {
        row["origin"]: row
        for row in collect_records(spark.read.parquet(f"{folder}/counts"))
    }
    valid_counts = dict(values(items.groupBy("origin").count()))
    assert {origin: row["n_kept"] for origin, row in counts.items()} == valid_counts
    assert all(
        row["n_read"] == row["n_kept"] + row["n_rejected"] for row in counts.values()
    )

    csv_counts = counts["objection_csv_lines"]
    n_lines = QUERIES["read_csv_exports"](spark, odd_dir).count()
    assert csv_counts["n_read"] + csv_counts["n_refused"] == n_lines
    quarantined_df = spark.read.parquet(f"{folder}/quarantine/objection_workbooks")
    assert values(quarantined_df, "source_file") == [("0.xlsx",), ("cut.xlsx",)]


def test_source_is_counted_and_cleaned_in_single_scan(spark, tmp_path):
    create_df(spark, map(item, range(100))).write.parquet(str(tmp_path / "raw"))
    with recorded_stages(spark) as (session, stages):
        source = TableSource("main", session.read.parquet(str(tmp_path / "raw")))
        consolidate_items([source], str(tmp_path))
    assert sum(stage.inputRecords() for stage in stages) == 100


def test_counts_for_edge_case_empty_and_fully_rejected_sources(spark, tmp_path):
    raw_df = create_df(spark, [item(1), item(1), item(2, None), item(3, estatus1=None)])
    sources = [
        TableSource("a", raw_df),
        TableSource("again", raw_df),
        TableSource("empty", raw_df.limit(0)),
        TableSource("no statuses", raw_df, ReportSpec(statuses=())),
        TableSource("null status", raw_df.withColumn("estatus1", F.lit(None))),
        TableSource("other status", raw_df, ReportSpec(statuses=("C1",))),
    ]
    assert consolidate_items(sources, str(tmp_path)).count() == 6
    assert values(spark.read.parquet(str(tmp_path / "counts"))) == [
        ("a", 4, 1, 3, 0),
        ("again", 4, 1, 3, 0),
        ("empty", 0, 0, 0, 0),
        ("no statuses", 4, 4, 0, 0),
        ("null status", 4, 4, 0, 0),
        ("other status", 4, 4, 0, 0),
    ]


def test_missing_column_or_duplicate_origin_fails_before_writing(
    spark, odd_dir, tmp_path
):
    *other_sources, last_source = all_sources(spark, odd_dir)
    with pytest.raises(MissingColumnsError, match="content"):
        consolidate_items(
            [
                *other_sources,
                replace(last_source, table=last_source.table.drop("content")),
            ],
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="origin"):
        consolidate_items([last_source, last_source], str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_consolidated_report_orders_items_by_origin_first(
    spark, odd_dir, items, folder
):
    report_df = QUERIES["consolidated_filing_report"](spark, odd_dir)
    sql = expand_subqueries(f"""
        WITH items AS (
            SELECT * REPLACE ([origin, source_file] AS source_file) FROM '{folder}/items/*.parquet')
        SELECT * EXCLUDE (source_file, source_row), source_file[1] AS origin,
               source_file[2] AS source_file, source_row
        FROM ${{report_rows}}""")
    assert_matches_sql(report_df, sql, odd_dir)
    assert report_df.filter(is_detail()).count() == items.count()


def test_sources_are_reconciled_with_the_main_export(spark, odd_dir, items):
    invoices_by_origin = defaultdict(lambda: defaultdict(list))
    for row in collect_records(items):
        key = tuple(row[name] for name in INVOICE_KEY)
        if None not in key:
            state = [[3, 4], [2, 1]][row["account_no"] != 0][
                row["filing_date"] is not None
            ]
            invoices_by_origin[row["origin"]][key].append((f"T{state}", row["amount"]))

    def summarize_invoice(rows):
        states = {state for state, _ in rows} or {"none"}
        return min(states) if len(states) == 1 else "T5", sum(
            amount for _, amount in rows
        )

    main_invoices = invoices_by_origin.pop("objections")
    totals = defaultdict(list)
    for origin, other_invoices in invoices_by_origin.items():
        for key in {*main_invoices, *other_invoices}:
            categories, amounts = zip(
                summarize_invoice(main_invoices.get(key, [])),
                summarize_invoice(other_invoices.get(key, [])),
            )
            totals[origin, *categories].append((1, *amounts))
    expected = sorted((*group, *map(sum, zip(*rows))) for group, rows in totals.items())
    assert values(QUERIES["cross_source_reconciliation"](spark, odd_dir)) == expected


def test_file_names_and_line_numbers_are_preserved_across_splits(spark, tmp_path):
    header = ";".join(EXPORT_COLUMN_NAMES)
    csv_lines = [
        header,
        *[f";FE;{number};1;Alfa;1;AI;;;" for number in range(2, 600)],
        "",
        "cut;short",
    ]
    files = {
        "año 1/a+b 5%.csv": "\r\n".join(csv_lines),
        "b.csv": f"﻿{header}\n{csv_lines[1]}\n",
    }
    input_dir = write_files(
        tmp_path / "in", {name: text.encode() for name, text in files.items()}
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = read_lines(spark, input_dir)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    land_csv_lines(lines_df, str(tmp_path / "out"))

    landed_df = spark.read.parquet(str(tmp_path / "out/rows"))
    expected = [("año 1/a+b 5%.csv", n, str(n)) for n in range(2, 600)] + [
        ("b.csv", 2, "2")
    ]
    assert values(landed_df, "source_file", "source_row", "fc_docn") == expected
    rejected_df = spark.read.parquet(str(tmp_path / "out/refused"))
    assert values(rejected_df, "source_row", "verdict", "line") == [
        (600, "blank", ""),
        (601, "malformed", "cut;short"),
    ]


def test_single_file_input_preserves_file_name(spark, tmp_path):
    input_dir = write_files(tmp_path, {"año 1.csv": b"a\nb\n"})
    lines_df = read_lines(spark, f"{input_dir}/año 1.csv")
    assert values(lines_df) == [("año 1.csv", 1, "a"), ("año 1.csv", 2, "b")]
