from decimal import Decimal

from pyspark.sql import functions as F

from filingdesk import clean_items
from filingdesk.quality import losses, statuses
from filingdesk.quality.drift import export_drift
from filingdesk.quality.repairs import repair_impact, repair_items
from filingdesk.sources.tables import NUMERIC_EXPORT, read_table
from filingdesk.storage.scratch import materialize
from tests.support import create_df, item, values


def test_repairs_are_recorded_and_reclassify_invoice(spark):
    # The second item is synthetic, with a malformed value in every repairable column.
    malformed = {
        "fc_serie": "fe ",
        "vr_glosa": "$ 1.234,5",
        "estatus1": " ai",
        "fecha_rep": "45356",
    }
    raw_df = create_df(
        spark,
        [
            item(1, state=2),
            item(2, **malformed),
            item(3, estatus1="XX", vr_glosa="1.5"),
        ],
    )
    assert values(repair_items(raw_df), "source_row", *malformed, "repairs") == [
        (1, "FE", "10", "AI", None, ""),
        (
            2,
            "FE",
            "1234,5",
            "AI",
            "2024-03-05 00:00:00",
            "series,amount,status,filing_date",
        ),
        (3, "FE", "1.5", "XX", "2024-03-05 10:00:00", ""),
    ]
    assert values(repair_impact(raw_df)) == [
        ("T2", 1, 1, 10, 0, 0, 0),
        ("T5", 0, 0, 0, 1, 2, Decimal("1244.5")),
    ]


def test_repaired_export_passes_quality_checks(spark, odd_dir):
    repaired_df = materialize(repair_items(read_table(spark, odd_dir)))
    assert losses.misread_amounts(repaired_df).isEmpty()
    assert losses.recoverable_filing_dates(repaired_df).isEmpty()
    assert (
        statuses.rejected_status_profile(repaired_df)
        .filter(F.isnotnull("likely_status"))
        .isEmpty()
    )
    assert repair_items(repaired_df).filter(F.col("repairs") != "").isEmpty()


def test_numeric_columns_are_not_repaired(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, NUMERIC_EXPORT)
    repaired_df = repair_items(raw_df)
    assert repaired_df.drop("repairs").dtypes == raw_df.dtypes
    fields = {
        field for (text,) in values(repaired_df, "repairs") for field in text.split(",")
    }
    assert fields <= {"", "series", "status"}


def test_file_with_different_date_format_has_highest_drift(spark):
    rows = [
        item(n, n, 1 + n % 2 * 2, source_file=f"{n // 20}.xlsx") for n in range(100)
    ]
    for row in rows[:20]:
        row["fecha_rep"] = row["fecha_rep"] and "05/03/2024"
    drift_df = export_drift(clean_items(create_df(spark, rows)))
    assert values(drift_df, "distance", "source_file", "trait", "top_value")[-1] == (
        0.4,
        "0.xlsx",
        "state",
        "2",
    )
