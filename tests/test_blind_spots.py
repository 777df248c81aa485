"""Tests for checksum false matches: different values with identical row text. Corruption is synthetic."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tableferry.errors import MismatchError
from tableferry.operators import joins
from tableferry.operators.diff import find_checksum_false_matches
from tests.support import assert_rows_equal, create_df, collect_shuffle_metrics

SCHEMA = "id int, a string, b string"


@pytest.mark.parametrize(
    ("key", "whole_rows"),
    [("id", 6), ("least(id, 1600)", 6), ("greatest(id, 399)", 800)],
    ids=["unique ids", "a sound hot id", "a damaged hot id"],
)
def test_shuffles_full_rows_only_for_candidate_keys(spark, key, whole_rows):
    def build_df(swap_condition: str):
        a = f"if({swap_condition}, NULL, 'x') AS a"
        b = f"if({swap_condition}, 'x', NULL) AS b"
        extra_columns = ["id / 2 AS half", *(f"id + {n} AS c{n}" for n in range(30))]
        return spark.range(0, 2000, 1, 4).selectExpr(
            f"{key} AS key", a, b, *extra_columns
        )

    result_df = find_checksum_false_matches(
        build_df("false"), build_df("id < 3"), "key"
    )
    shuffles = collect_shuffle_metrics(result_df)
    assert [(row.row_count, row.moved_rows) for row in result_df.collect()] == [
        (1, 1)
    ] * 3
    assert (
        sum(shuffle.rows for shuffle in shuffles if "a" in shuffle.columns)
        == whole_rows
    )


@pytest.mark.parametrize("words", [1, 1000], ids=["crowded bitmap", "sparse bitmap"])
def test_handles_nulls_and_duplicates(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    row_pairs = [
        ((None, "x", None), (None, None, "x")),
        ((None, None, None), (None, None, None)),
        ((None, "1", "x"), (1, "x", None)),
        ((2, "a,b", "c"), (2, "a,b", "c")),
        *[((2, "a,b", "c"), (2, "a", "b,c"))] * 2,
        ((2, "other", "row"), (2, "other", "row")),
        ((3, "x", None), (3, "x", "")),
        ((4, "", None), (4, None, "")),
        ((5, "x", None), (5, None, "x")),
        ((5, None, "x"), (5, "x", None)),
        ((6, "x", None), (6, None, "x")),
        ((6, "x", None), (7, "x", None)),
        ((8, "é,", ","), (8, "é", ",,")),
    ]
    source_df, target_df = (
        create_df(spark, SCHEMA, *rows) for rows in zip(*row_pairs, strict=True)
    )
    expected = [
        (None, "x", 1, 1),
        (2, "2,a,b,c", 3, 2),
        (4, "4,", 1, 1),
        (8, "8,é,,,", 1, 1),
    ]
    assert_rows_equal(find_checksum_false_matches(source_df, target_df, "id"), expected)


def test_empty_input_has_no_false_matches(spark):
    empty_df = create_df(spark, SCHEMA)
    data_df = create_df(spark, SCHEMA, (1, "x", None), (1, None, "x"))
    for dfs in [(empty_df, empty_df), (empty_df, data_df), (data_df, empty_df)]:
        assert_rows_equal(find_checksum_false_matches(*dfs, "id"), [])


@pytest.mark.parametrize(
    ("columns", "before", "after", "text"),
    [
        ("a int, b bigint", (5, None), (None, 5), "5"),
        ("a double, b float", (-0.0, None), (None, -0.0), "-0.0"),
        ("a string, b int, c string", ("x,5", 6, "y"), ("x", 5, "6,y"), "x,5,6,y"),
        ("a binary, b binary", (b"x,y", b"z"), (b"x", b"y,z"), "x,y,z"),
        ("a array<string>", (["x", None],), ([None, "x"],), "x"),
    ],
)
def test_detects_shifted_values_across_data_types(spark, columns, before, after, text):
    dfs = (
        create_df(spark, f"id int, {columns}", (1, *values))
        for values in (before, after)
    )
    assert_rows_equal(find_checksum_false_matches(*dfs, "id"), [(1, f"1,{text}", 1, 1)])


def test_detects_distinct_timestamps_in_dst_overlap(spark):
    timestamps = (datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (5, 6))
    dfs = (create_df(spark, "id int, at timestamp", (1, ts)) for ts in timestamps)
    assert_rows_equal(
        find_checksum_false_matches(*dfs, "id"), [(1, "1,2024-11-03 01:30:00", 1, 1)]
    )


def test_rejects_schema_mismatch(spark):
    source_df = create_df(spark, SCHEMA)
    with pytest.raises(MismatchError):
        find_checksum_false_matches(
            source_df, source_df.selectExpr("string(id) AS id", "a", "b"), "id"
        )
