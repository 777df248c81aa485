"""Tests for which kinds of corruption each verification method detects, using synthetic data."""

from __future__ import annotations

import pytest

from tableferry.operators.verify import (
    compare_digests,
    verify_tables,
    verify_tables_strict,
)
from tests.support import create_df

SCHEMA = "id int, a string, b string"
ROWS = [(1, "x", None), (2, "a,b", "c"), (2, "a,b", "c")]


@pytest.mark.parametrize(
    ("copy", "same_checksum", "same_rows"),
    [
        pytest.param(ROWS[::-1], True, True, id="reordered"),
        pytest.param(ROWS[:2], False, False, id="a repeat lost"),
        pytest.param(ROWS + ROWS[:1] * 2, False, False, id="a row tripled"),
        pytest.param([(1, "x", ""), *ROWS[1:]], False, False, id="null made empty"),
        pytest.param(
            [(1, None, "x"), *ROWS[1:]], True, False, id="moved across a null"
        ),
        pytest.param(
            [*ROWS[:2], (2, "a", "b,c")], True, False, id="moved across a comma"
        ),
    ],
)
def test_verification_results_for_corrupted_copy(spark, copy, same_checksum, same_rows):
    dfs = create_df(spark, SCHEMA, *ROWS), create_df(spark, SCHEMA, *copy)
    assert verify_tables(*dfs).first().matches == same_checksum
    assert verify_tables_strict(*dfs).first().matches == same_rows
    assert compare_digests(*dfs, keys=[]).first().matches == same_rows


@pytest.mark.parametrize(
    ("columns", "missing_rows"),
    [(["b", "a", "id"], 0), (["string(id) AS id", "a", "b"], 3)],
)
def test_only_strict_verification_detects_schema_mismatch(spark, columns, missing_rows):
    source_df = create_df(spark, SCHEMA, *ROWS)
    copy_df = source_df.selectExpr(*columns)
    assert verify_tables(source_df, copy_df).first().matches
    result = verify_tables_strict(source_df, copy_df).first()
    assert result == (False, 3, 3, missing_rows, missing_rows, False)


@pytest.mark.parametrize("value", ["double(id)", "'0' || id", "'no number'"])
def test_checksums_use_each_tables_own_column_types(spark, value):
    source_df = spark.range(3)
    copy_df = source_df.selectExpr(f"{value} AS id")
    assert not verify_tables(source_df, copy_df).first().matches
    assert not compare_digests(source_df, copy_df, []).first().matches
