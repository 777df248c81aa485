"""Tests for field splitting and type parsing. All malformed lines are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tableferry.functions import fields
from tableferry.functions.sql import literal
from tableferry.operators.records import (
    ERROR_COLUMN,
    normalize_nulls,
    parse_strict,
    split_fields,
)
from tableferry.sources.catalog import parse_type
from tests.support import assert_rows_equal, definition, create_df

# Data type -> (valid inputs mapped to their parsed values, invalid inputs).
PARSING_CASES = {
    "tinyint": (
        {"+6": 6, "0042": 42, "-128": -128},
        ["128", "12.5", " 4", "4 ", "1e2", "٣"],
    ),
    "bigint": (
        {str(2**63 - 1): 2**63 - 1, "0" * 30 + "1": 1},
        [str(2**63), "-", "1L", "4\n"],
    ),
    "double": (
        {
            " 2.5 ": 2.5,
            "4.": 4.0,
            ".5": 0.5,
            "2.5E2": 250.0,
            "1d": 1.0,
            "-NaN": math.nan,
        },
        ["nan", "inf", "0x1p3", "1e", ".", "\t1"],
    ),
    "float": ({"1e39": math.inf, "-Infinity": -math.inf, "0.25f": 0.25}, ["1,5"]),
    "decimal(4,2)": (
        {"7": Decimal(7), "1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
        ["99.995", "1e1", ".5", "5."],
    ),
    "boolean": ({"tRuE": True, "FALSE": False}, ["yes", "1", " true"]),
    "date": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "0000-01-01", "2024-1-1", "2024"],
    ),
    "timestamp_ntz": (
        {"2023-03-12 02:30:00.12": datetime(2023, 3, 12, 2, 30, 0, 120000)},
        ["2024-01-31 24:00:00", "2024-01-31T12:00:00", "2024-01-31 12:00:00.1234567"],
    ),
    "varchar(2)": ({" long ": " long ", "NULL": "NULL"}, []),
    "binary": ({"é": "é".encode()}, []),
}


def lines(spark, *texts):
    return create_df(spark, "line_text string", *zip(texts))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", PARSING_CASES)
def test_parse_accepts_only_valid_formats_for_type(spark, setting, data_type, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid, invalid = PARSING_CASES[data_type]
    expected = valid | dict.fromkeys([*invalid, "", "\\N", None])
    parse_expr = fields.parse("line_text", parse_type(data_type))
    assert_rows_equal(
        lines(spark, *expected).selectExpr("*", parse_expr), expected.items()
    )


def test_splitting_drops_only_trailing_empty_fields(spark):
    expected = {
        "": [""],
        ",,": [],
        ",a,,a,,": ["", "a", "", "a"],
        '"a,b"': ['"a', 'b"'],
    }
    split_df = split_fields(lines(spark, *expected), "','")
    assert_rows_equal(
        split_df, [(line, parts, len(parts)) for line, parts in expected.items()]
    )


@pytest.mark.parametrize("delimiter", [*"|.\\$^*[{(+?'\t\x01", "::", "¦"])
def test_delimiter_is_matched_literally(spark, delimiter):
    line = delimiter.join(["ab", "", "c", ""])
    normalized_df = normalize_nulls(lines(spark, line), delimiter)
    assert_rows_equal(normalized_df, [(line, ["ab", None, "c", None], 2)])


def test_rejects_empty_delimiter():
    with pytest.raises(ValueError, match="empty"):
        fields.delimiter_pattern("")


def test_null_marker_requires_exact_match(spark):
    (row,) = normalize_nulls(lines(spark, "\\N,\\n, ,NULL,\\N "), ",").collect()
    assert row.fields == [None, "\\n", " ", "NULL", "\\N "]


def test_parse_error_reports_first_extra_field_else_first_invalid_field(spark, space):
    expected_errors = {
        "1,a,2,,\\N": None,
        "1": None,
        "": None,
        "x,a,y": ("invalid_value", 1, "x", "id"),
        "1,a,y": ("invalid_value", 3, "y", "v"),
        "x,a,2,,more,most": ("surplus_field", 5, "more", None),
    }
    table = definition(space, "id int, name string, v double")
    errors_df = parse_strict(lines(spark, *expected_errors), table, ",").select(
        ERROR_COLUMN
    )
    assert_rows_equal(
        errors_df,
        [[error and (line, *error)] for line, error in expected_errors.items()],
    )


@pytest.mark.parametrize(
    "text", ["it's", "a\\b", "${spark.master}", "\x00\n", "\\u0041", "😀"]
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
