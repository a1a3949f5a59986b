"""Tests for parsing string values into nulls, numbers and timestamps."""

from datetime import datetime

import pytest

from postlens.functions.cells import (
    MISSING_TOKENS,
    coerce_int,
    is_missing,
    null_if_missing,
    parse_number,
    parse_time,
)
from tests.support import evaluate


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_missing_tokens_match_exactly(spark):
    assert all(evaluate(spark, is_missing, [None, *MISSING_TOKENS]))
    near_misses = [" ", " NA", "na", "NONE", "Null", "0"]
    assert evaluate(spark, null_if_missing, near_misses) == near_misses


def test_parses_valid_numbers(spark):
    cases = {
        "007": 7,
        "+3": 3,
        "-12.7": -12.7,
        ".5": 0.5,
        "5.": 5,
        "2.5E2": 250,
        "1e-2": 0.01,
        "  42 ": 42,
        "999999999999999": 999_999_999_999_999,
    }
    assert evaluate(spark, parse_number, cases) == list(cases.values())


def test_invalid_numbers_parse_to_null(spark):
    malformed = [
        "5f",
        "1d",
        "1,204",
        "1.2K",
        "0x1F",
        "1_000",
        "1 2",
        "- 1",
        "1e",
        "e5",
        ".",
        "+",
        "1.2.3",
        "--1",
        " ",
    ]
    edge_cases = [
        "inf",
        "Infinity",
        "NaN",
        "1e15",
        "-1e15",
        "1e999",
        "9" * 20,
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    assert set(evaluate(spark, parse_number, malformed + edge_cases)) == {None}


def test_coerce_int_truncates_toward_zero_and_uses_default_on_overflow(spark):
    values = ["12.7", "-3.9", "1e3", "abc", None, "3000000000"]
    assert evaluate(spark, lambda col: coerce_int(parse_number(col)), values) == [
        12,
        -3,
        1000,
        0,
        0,
        3_000_000_000,
    ]
    assert evaluate(
        spark, lambda col: coerce_int(parse_number(col), 7, "int"), values
    ) == [12, -3, 1000, 7, 7, 7]


def test_timestamps_parse_to_utc_regardless_of_session_timezone(spark):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        " 2025-01-06T18:30:05.999Z ": datetime(2025, 1, 6, 18, 30, 5),
        "2024-01-07T23:30:00-02:00": datetime(2024, 1, 8, 1, 30),
        "2024-01-07T23:45:00-00:30": datetime(2024, 1, 8, 0, 15),
        "2024-03-01T05:00:00.1234567890+05:30": datetime(2024, 2, 29, 23, 30),
    }
    assert evaluate(spark, parse_time, cases) == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    invalid_dates = [
        "2025-02-30",
        "2025-13-01",
        "0000-01-01",
        "2025-1-2",
        "2025",
        "3 days ago",
        "2025-01-01Z",
        "",
        None,
    ]
    invalid_times = [
        "T24:00:00",
        "T10:60:00",
        "T10:00:60",
        "T10:00",
        "t10:00:00",
        "T10:00:00.",
        "T10:00:00+0200",
        "T",
    ]
    assert set(
        evaluate(
            spark,
            parse_time,
            invalid_dates + [f"2025-01-01{time}" for time in invalid_times],
        )
    ) == {None}
