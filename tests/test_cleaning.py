import pytest
from pyspark.sql import functions as F

from filingdesk import MissingColumnsError, ReportSpec, clean_items
from filingdesk.spec import EXPORT_COLUMNS, ITEM_ID, ITEM_VALUES
from tests.support import assert_same_rows, create_df, item, values


def test_statuses_match_exactly(spark):
    statuses = ["AI", "C1", "C2", "C3", "CO", "ai", "AI ", "C0", "", None]
    raw_df = create_df(
        spark, [item(row, estatus1=status) for row, status in enumerate(statuses)]
    )
    assert values(clean_items(raw_df), "source_row") == [(row,) for row in range(5)]


def test_missing_columns_are_reported_before_reading_rows(spark):
    unreadable_df = create_df(spark, [item(1)]).filter(
        F.raise_error("a row was read").isNull()
    )
    with pytest.raises(MissingColumnsError, match="vr_glosa, fecha_rep"):
        clean_items(unreadable_df.drop("vr_glosa", "fecha_rep"))


def test_extra_columns_are_dropped_unless_passed_through(spark):
    raw_df = create_df(spark, [item(1)]).withColumn("nota.1", F.lit("x"))
    assert clean_items(raw_df).columns == [*ITEM_ID, *ITEM_VALUES]
    assert clean_items(raw_df, ReportSpec(carry=("nota.1",))).first()["nota.1"] == "x"


def test_column_mapping_supports_swapped_and_dotted_names(spark):
    raw_df = create_df(spark, [item(1)])
    renamed_df = raw_df.withColumnsRenamed(
        {"nom_terce": "status", "estatus1": "No. Estado"}
    )
    spec = ReportSpec({**EXPORT_COLUMNS, "entity": "status", "status": "No. Estado"})
    assert_same_rows(clean_items(renamed_df, spec), clean_items(raw_df))


@pytest.mark.parametrize(
    "settings, message",
    [
        ({"key": ()}, "at least one column"),
        ({"key": ("series", "series")}, "none twice"),
        ({"key": ("series", "folio")}, "unknown key columns: folio"),
        ({"key": ("amount",)}, "summed"),
        ({"columns": {"series": "serie"}}, "account_no"),
        ({"order": ()}, "sheet order"),
        ({"blank_date": ""}, "marker"),
    ],
)
def test_invalid_settings_are_rejected(settings, message):
    with pytest.raises(ValueError, match=message):
        ReportSpec(**settings)
