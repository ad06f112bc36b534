from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import product

import pytest
from pyspark.sql import functions as F

from filingdesk.functions import display, parsing
from filingdesk.functions.common import hash_columns
from tests.support import collect_records

NAN, INFINITY = float("nan"), float("inf")
DAY = date(2024, 3, 5)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Check a column function against (input, expected) pairs, with ANSI mode on and off."""

    def assert_cases(function, data_type, cases, typed=False):
        df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {data_type}"
        )
        type_args = [df.schema["value"].dataType] if typed else []
        results = collect_records(
            df.select(function(F.col("value"), *type_args).alias("result"))
        )
        assert [(case[0], row["result"]) for case, row in zip(cases, results)] == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_document_no_strips_dots(check):
    valid_cases = [
        ("1.234.567", 1234567),
        ("12.5", 125),
        (" 007\t", 7),
        ("+5", 5),
        ("-7", -7),
    ]
    valid_cases += [("-.1.", -1), ("114180.0", 1141800)]
    boundary_cases = [(str(2**63 - 1), 2**63 - 1), (str(-(2**63)), -(2**63))]
    invalid_inputs = [
        None,
        "",
        ".",
        "-",
        "1,234",
        "abc",
        "9" * 20,
        str(2**63),
        "1e3",
        "1 2",
        "12\xa0",
    ]
    invalid_inputs += ["\x0012", "12\x1f", "12\x7f", "١٢", "12 "]
    check(
        parsing.parse_document_no,
        "string",
        valid_cases + boundary_cases + [(text, None) for text in invalid_inputs],
    )


def test_numeric_document_numbers_are_truncated_toward_zero(check):
    valid_cases = [(1234.0, 1234), (1234.75, 1234), (-3.9, -3), (12345678.0, 12345678)]
    invalid_cases = [(value, None) for value in (None, NAN, INFINITY, 1e20, 2.0**63)]
    check(parsing.parse_document_no, "double", valid_cases + invalid_cases, typed=True)


def test_unparseable_account_defaults_to_zero(check):
    cases = [("5.001", 5001), ("-7", -7), ("abc", 0), ("", 0), (None, 0)]
    check(parsing.parse_account_no, "string", cases)


def test_parses_amount_strings(check):
    valid_cases = {
        "100,50": "100.5",
        "1.234": "1.234",
        " -3,5 ": "-3.5",
        "1,5E+3": "1500",
        ",5": "0.5",
    }
    rounding_cases = {
        "0,0000005": "0.000001",
        "-0,0000005": "-0.000001",
        "0,00000049": "0",
    }
    invalid_inputs = [
        None,
        "",
        "1.234,56",
        "$ 5",
        "abc",
        "NaN",
        "Infinity",
        "1e18",
        "1e-999999999",
        "5d",
    ]
    cases = {**valid_cases, **rounding_cases, **dict.fromkeys(invalid_inputs, "0")}
    check(
        parsing.parse_amount,
        "string",
        [(text, Decimal(v)) for text, v in cases.items()],
    )


def test_short_string_parsing_matches_python_reference(check):
    def parse_int(text):
        try:
            return int(text.replace(".", ""))
        except ValueError:
            return None

    def parse_decimal(text):
        try:
            value = Decimal(text.replace(",", ".")).quantize(
                Decimal("1e-6"), ROUND_HALF_UP
            )
        except InvalidOperation:
            return 0
        return value if abs(value) < 10**18 else 0

    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("07.,-+ e", repeat=length)
    ]
    check(
        parsing.parse_document_no,
        "string",
        [(text, parse_int(text)) for text in inputs],
    )
    check(
        parsing.parse_amount, "string", [(text, parse_decimal(text)) for text in inputs]
    )


def test_double_amounts_use_shortest_decimal_representation(check):
    valid_cases = {
        0.1 + 0.2: "0.3",
        1.0000005: "1.000001",
        2.82879384806159e17: "282879384806159000",
    }
    cases = {**valid_cases, **dict.fromkeys([None, NAN, -INFINITY, 1e18, -1e21], "0")}
    check(
        parsing.parse_amount,
        "double",
        [(n, Decimal(v)) for n, v in cases.items()],
        typed=True,
    )


def test_date_string_must_be_complete_valid_timestamp(check):
    valid_cases = [
        ("2024-03-05 10:00:00", DAY),
        ("2024-3-5 1:2:3", DAY),
        ("0001-1-1 0:0:0", date.min),
    ]
    invalid_inputs = [
        None,
        "",
        "  -   -",
        "2024-03-05",
        "2024-02-30 00:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid_inputs += [
        f"2024-03-05{time}" for time in (" 24:00:00", " 1:1:60", "T1:1:1", " 1:1:1\n")
    ]
    check(
        parsing.normalize_date,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_timestamp_preserves_local_time_in_dst_gap(check):
    check(
        parsing.parse_timestamp,
        "string",
        [("2024-9-8 0:30:00", datetime(2024, 9, 8, 0, 30))],
    )


def test_parses_excel_serial_dates(check):
    valid_cases = [(45356.75, DAY), (61.0, date(1900, 3, 1)), (0.0, date(1899, 12, 30))]
    boundary_cases = [
        (-1.5, date(1899, 12, 28)),
        (-693593.0, date.min),
        (2958465.9, date.max),
    ]
    invalid_cases = [
        (value, None) for value in (None, NAN, INFINITY, 2e9, 2958466.0, -693593.1)
    ]
    check(
        parsing.normalize_date,
        "double",
        valid_cases + boundary_cases + invalid_cases,
        typed=True,
    )


def test_timestamps_and_dates_are_only_truncated(check):
    check(
        parsing.normalize_date,
        "timestamp_ntz",
        [(datetime(2024, 3, 5, 23), DAY)],
        typed=True,
    )
    check(parsing.normalize_date, "date", [(DAY, DAY), (None, None)], typed=True)


def test_invoice_label_propagates_nulls(check):
    check(
        lambda n: parsing.invoice_label(F.lit("FE"), n),
        "bigint",
        [(7, "FE7"), (None, None)],
    )
    check(
        lambda s: parsing.invoice_label(s, F.lit(7)),
        "string",
        [("", "7"), (None, None)],
    )


def test_display_formats(check):
    currency_cases = {
        "1234567.5": "$ 1,234,568",
        "2.5": "$ 3",
        "-2.5": "-$ 3",
        "-0.4": "$ 0",
    }
    currency_cases["9" * 25] = "$ 9" + ",999" * 8
    check(
        display.format_currency,
        "decimal(38,6)",
        [(Decimal(n), t) for n, t in currency_cases.items()],
    )
    check(
        display.format_date,
        "date",
        [(DAY, "05/03/24"), (date.min, "01/01/01"), (None, None)],
    )
    check(
        display.format_identifier,
        "bigint",
        [(1234567, "1234567"), (-7, "-7"), (None, "")],
    )
    check(display.blank_zero_account, "bigint", [(0, None), (5001, 5001), (None, None)])
    check(display.coerce_export_date, "string", [("2024-03-05", DAY), ("soon", None)])


def test_hash_columns_distinguishes_null_positions(spark):
    df = spark.createDataFrame([(5, None), (None, 5)], "a bigint, b bigint")
    assert df.select(hash_columns("a", "b")).distinct().count() == 2
