"""Tests for the field parsing functions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, to_date, transform

from salesmill.functions.csv_text import split_fields, unquote
from salesmill.functions.missing import MISSING_MARKERS, nullify_markers
from salesmill.functions.numbers import CommaMode, parse_amount, parse_number
from salesmill.functions.status import normalize_status
from salesmill.functions.times import (
    match_layout,
    format_month,
    parse_timestamp,
    format_weekday,
)
from salesmill.session import temporary_settings
from salesmill.sources.scratch import create_literal_table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def reads(request, spark):
    """Yield a helper that checks a column function's output for each input string, with ANSI mode on and off."""

    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = create_literal_table(
            spark, [(text,) for text in expected], {"text": "string"}
        )
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_parse_number_accepts_only_finite_decimals(reads):
    invalid = [
        "12d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "$1",
        "1,5",
        ".",
        "",
        "7\n",
        "\t7",
        "١٢",
        None,
    ]
    valid = {"12.5": 12.5, " -3 ": -3.0, "+.5": 0.5, "5.": 5.0, "1.25E+01": 12.5}
    reads(parse_number, valid | dict.fromkeys(invalid))


def test_commas_are_thousands_separators_by_default(reads):
    expected = {
        "€12,50": 1250.0,
        "$1,234.56": 1234.56,
        "1.234,56": 1.23456,
        "-$4": -4.0,
        "R$5": None,
        "$": None,
    }
    reads(parse_amount, expected)


def test_commas_are_decimal_separators_in_decimal_mode(reads):
    expected = {"12,50 €": 12.5, "12.50": 12.5, "1,234.56": None, "1.234,56": None}
    reads(lambda text: parse_amount(text, CommaMode.DECIMAL), expected)


def test_infers_separator_type_from_comma_position(reads):
    decimal_comma_cases = {
        "12,50 €": 12.5,
        "-€3,5": -3.5,
        "1.234,56": 1234.56,
        "1234,56": 1234.56,
    }
    other_cases = {
        "$1,234.56": 1234.56,
        "1,234": 1234.0,
        "1.234": 1.234,
        ",": None,
        None: None,
    }
    reads(
        lambda text: parse_amount(text, CommaMode.BY_POSITION),
        decimal_comma_cases | other_cases,
    )


def test_parse_timestamp_requires_valid_datetime_in_exact_format(reads):
    invalid = [
        "2025-02-29 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-3-1 10:00:00",
        "2025",
        " 2025-03-01 10:00:00",
        "2025-03-01 10:00:00\n",
        "2025-03-01T10:00:00",
        "0000-01-01 00:00:00",
        None,
    ]
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    reads(parse_timestamp, valid | dict.fromkeys(invalid))


def test_match_layout_returns_format_number_and_parses_day_first(reads):
    expected = {
        "2025-03-04T05:06:07": (datetime(2025, 3, 4, 5, 6, 7), 2),
        "2025/03/04 05:06:07": (datetime(2025, 3, 4, 5, 6, 7), 3),
        "03/04/2025 05:06": (datetime(2025, 4, 3, 5, 6), 4),
        "2025-03-04": (datetime(2025, 3, 4), 5),
        "03/13/2025 05:06": None,
    }
    reads(match_layout, expected)


def test_parse_timestamp_rejects_format_without_full_date(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parse_timestamp("text", "yyyy-MM")


def test_calendar_fields_preserve_date_skipped_by_session_time_zone(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        ts = parse_timestamp(lit("2011-12-30 12:00:00"))
        fields = (
            spark.range(1)
            .select(to_date(ts), format_month(ts), format_weekday(ts))
            .first()
        )
    assert fields == (date(2011, 12, 30), "2011-12", "Friday")


def test_normalize_status_maps_unlisted_spellings_to_unknown(reads):
    known_statuses = {
        "PAID": "paid",
        "Paid": "paid",
        "Refunded": "refunded",
        "cancelled": "cancelled",
    }
    reads(
        normalize_status,
        known_statuses
        | dict.fromkeys(["REFUNDED", "Cancelled", " paid", "pending", None], "unknown"),
    )


def test_nullify_markers_matches_exactly_and_handles_special_column_names(spark):
    values = [*MISSING_MARKERS, " NA", "na", "none", " "]
    df = create_literal_table(
        spark, [(text,) for text in values], {"text": "string"}
    ).toDF("odd `name`.here")
    assert [text for (text,) in nullify_markers(df).collect() if text is not None] == [
        " NA",
        "na",
        "none",
        " ",
    ]


def test_csv_fields_must_be_unquoted_or_fully_quoted(reads):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"a\\", b': ["a\\", " b"],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
        '"cut off,b': None,
    }
    reads(lambda text: transform(split_fields(text), unquote), expected)
