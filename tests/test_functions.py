"""Tests for cell parsing, ratios and labels. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.functions import calendar, cells, measures
from tests.support.frames import evaluate, make_df

few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)


def assert_evaluates_to(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


@few_examples
@given(
    st.lists(st.text(cells.WHITESPACE + "a!~é\u200b\x7f😀", max_size=5), min_size=40)
)
def test_clean_text_strips_only_whitespace(spark, texts):
    cleaned = evaluate(spark, cells.clean_text("cell"), texts)
    assert cleaned == [text.strip(cells.WHITESPACE) for text in texts]


def test_clean_text_replaces_blanks_with_default_label(spark):
    expected = {
        None: "Unmapped",
        "": "Unmapped",
        "\xa0\t": "Unmapped",
        " West ": "West",
    }
    assert_evaluates_to(spark, cells.clean_text("cell", cells.UNMAPPED), expected)


def test_unwrap_cell(spark):
    expected = {
        '="007"': "007",
        '=""': "",
        '\xa0=" a "\n': " a ",
        '="say "hi""': 'say "hi"',
        '="a\nb"': '="a\nb"',
        '="a\rb"': "a\rb",
        '="': '="',
        " bare ": " bare ",
        None: None,
    }
    assert_evaluates_to(spark, cells.unwrap_cell("cell"), expected)


def test_number_or_zero(spark):
    valid = {
        "12.5": "12.5",
        " 7 ": "7",
        "1.250E+03": "1250",
        "-.5": "-0.5",
        "0.00005": "0.0001",
    }
    invalid = (
        None,
        "",
        "-",
        "NaN",
        "Infinity",
        "1,250",
        "12 pcs",
        "1e14",
        "1e-999999999",
        "٣",
        "1d",
    )
    expected = {cell: Decimal(value) for cell, value in valid.items()} | dict.fromkeys(
        invalid, 0
    )
    assert_evaluates_to(spark, cells.number_or_zero("cell"), expected)


def test_parse_flag(spark):
    expected = {
        "TRUE": True,
        "true": True,
        "true ": False,
        "true\n": False,
        "1": False,
        None: False,
    }
    assert_evaluates_to(spark, cells.parse_flag("cell"), expected)


def test_parse_time(spark):
    valid = {
        "2025-09-07": datetime(2025, 9, 7),
        " 2025-06-30 23:59:59\t": datetime(2025, 6, 30, 23, 59, 59),
    }
    invalid = (
        "2025-06-31",
        "2025-6-3",
        "2025-06-03T10:00:00",
        "2025-06-03 24:00:00",
        "0000-01-01",
        "now",
    )
    assert_evaluates_to(spark, cells.parse_time("cell"), valid | dict.fromkeys(invalid))


def test_parse_time_tries_fallback_formats_in_order(spark):
    expected = {
        "2025-05-07": datetime(2025, 5, 7),
        " 07-MAY-2025 ": datetime(2025, 5, 7),
        # This time falls in a DST gap in the session time zone.
        "7/9/2025 00:30": datetime(2025, 9, 7, 0, 30),
        "31-Jun-2025": None,
        None: None,
    }
    assert_evaluates_to(
        spark, cells.parse_time("cell", ["dd-MMM-yyyy", "d/M/yyyy HH:mm"]), expected
    )


def test_parse_day_first(spark):
    valid = {"1/4/2026": date(2026, 4, 1), "07/05/2025": date(2025, 5, 7)}
    invalid = (
        "31/06/2025",
        "7/5/25",
        "2025-05-07",
        "7/5/2025 ",
        "7/5/2025\n",
        "7/13/2025",
        None,
    )
    assert_evaluates_to(
        spark, cells.parse_day_first("cell"), valid | dict.fromkeys(invalid)
    )


def test_extract_month_from_file_name(spark):
    expected = {
        "Report_01-09-25_to_30-10-25_to_.xlsx": "September",
        "Report_01-13-25_to_.xlsx": None,
        "Report_01-00-25_to_.xlsx": None,
        "Report.xlsx": None,
    }
    assert_evaluates_to(spark, calendar.extract_month_from_file_name("cell"), expected)


@pytest.mark.parametrize(
    "months", [[], ["April", "April"], ["april"], ["2025-13"], ["2025-04", "May"]]
)
def test_rejects_invalid_reporting_months(months):
    with pytest.raises(ValueError, match="month names"):
        calendar.validate_reporting_months(months)


def test_default_label_preserves_quotes_escapes_and_variables(spark):
    text = "it's \\n ${spark.app.name} $1"
    assert evaluate(spark, cells.clean_text("cell", blank=text), [None]) == [text]


def test_pct_rounds_half_to_even(spark):
    pairs = [
        (part, whole)
        for whole in (0, 3, 16, 80, -400, 2000)
        for part in range(-40, 120)
    ]
    pairs += [(10**15 + 1, 16 * 10**3), (25_000_000_001, 10**13)]
    result_df = make_df(spark, "part BIGINT, whole BIGINT", pairs).select(
        measures.pct("part", "whole")
    )
    expected = [
        round(Fraction(100 * part, whole), 1) if whole else 0 for part, whole in pairs
    ]
    assert [Fraction(row[0]) for row in result_df.collect()] == expected


def test_rate_tolerance_boundary_is_inclusive(spark):
    cases = [(1, 3, 103, 300), (1, 3, 10301, 30000), (1, 100, 5, 0), (2, 100, 5, 0)]
    within_tolerance = measures.rates_within_tolerance(("a", "b"), ("c", "d"), 1)
    result_df = make_df(spark, "a INT, b INT, c INT, d INT", cases).select(
        within_tolerance
    )
    assert [row[0] for row in result_df.collect()] == [True, False, True, False]
