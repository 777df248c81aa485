"""Test canonical text, checksums and fingerprints against known values and reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.errors import UnsupportedTableError
from tableferry.functions.equality import wrapping_sum
from tableferry.functions.murmur import checksum_batch
from tableferry.functions.text import row_text
from tableferry.operators.checksums import (
    canonical_rows,
    rollup_checksums,
    digest,
    raw_checksum,
    row_checksums,
    table_checksum,
)
from tests.support import assert_rows_equal, create_df, reference_checksum

KNOWN_CHECKSUMS = {
    "": 377927480,
    "a": 1454233463,
    "ab": 1952917200,
    "abc": 112296173,
    "a,b,c": 326295879,
    "ação": 732829831,
    "日本語": 138077432,
    "😀": 505616009,
    "a😀": 857026609,
}


def test_row_checksums_match_known_values(spark):
    df = create_df(spark, "text string", *zip(KNOWN_CHECKSUMS))
    assert_rows_equal(row_checksums(df), KNOWN_CHECKSUMS.items())


@pytest.mark.parametrize(
    ("table", "expected"),
    [("lineitem", (6000, 6409400297140)), ("documents", (200, 213597841204))],
)
def test_table_checksums_match_known_values(spark, data_root, table, expected):
    df = spark.read.parquet(str(data_root / "sf0.001" / f"{table}.parquet"))
    assert table_checksum(df).first() == expected


def test_checksums_match_scala_string_hash(spark):
    texts = [
        *KNOWN_CHECKSUMS,
        *("é😀x" * length for length in range(50)),
        "long " * 20_000,
    ]
    murmur = getattr(getattr(spark._jvm, "scala.util.hashing.MurmurHash3$"), "MODULE$")
    hashes = map(murmur.stringHash, texts)
    assert checksum_batch(pa.array(texts)).to_pylist() == [max(h, ~h) for h in hashes]


@given(st.lists(st.none() | st.text(max_size=90), max_size=30), st.integers(0, 3))
def test_checksum_batch_matches_reference_implementation(texts, offset):
    texts = texts * 4
    expected = [
        None if text is None else reference_checksum(text) for text in texts[offset:]
    ]
    assert checksum_batch(pa.array(texts, pa.string())[offset:]).to_pylist() == expected


def test_invalid_utf8_is_hashed_as_replacement_character(spark):
    # The corrupted text is synthetic.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert table_checksum(invalid_df).first().checksum == reference_checksum("a�b")


@pytest.mark.parametrize("ansi", [True, False])
def test_canonical_text_for_each_data_type(spark, setting, ansi):
    text_by_expr = {
        "7D": "7.0",
        "-0.0D": "-0.0",
        "0.001D": "0.001",
        "0.0001D": "1.0E-4",
        "12500000D": "1.25E7",
        "2e23D": "2.0E23",
        "3e10F": "3.0E10",
        "229.7F": "229.7",
        "double('-inf')": "-Infinity",
        "float('nan')": "NaN",
        "0.50BD": "0.50",
        "0.00000001BD": "0.00000001",
        "true": "true",
        "DATE '0001-01-01'": "0001-01-01",
        "TIMESTAMP_NTZ '2024-01-31 12:00:00.120'": "2024-01-31 12:00:00.12",
        "binary('xy')": "xy",
        "array(1.50D, NULL, 2D)": "1.5,2.0",
        "''": "",
    }
    setting("spark.sql.ansi.enabled", ansi)
    select_exprs = (
        f"{expr} AS c{i}" for i, expr in enumerate([*text_by_expr, "int(NULL)"])
    )
    df = spark.range(1).selectExpr(*select_exprs)
    assert canonical_rows(df).select("row_text").first()[0] == ",".join(
        text_by_expr.values()
    )


def test_map_columns_support_fingerprint_but_not_checksum(spark):
    df = spark.sql("SELECT map('a', 1) AS attrs")
    assert digest(df).checksum is None
    with pytest.raises(UnsupportedTableError):
        table_checksum(df)


def test_checksum_is_order_independent_and_additive(spark):
    df = spark.range(500).selectExpr(
        "id", "if(id % 7 = 0, NULL, string(id % 3)) AS text"
    )
    baseline = digest(df)
    assert digest(df.repartition(5, "text").sortWithinPartitions("text")) == baseline
    assert digest(df.union(df)).checksum == 2 * baseline.checksum
    assert (
        sum(row.checksum for row in table_checksum(df, ["text"]).collect())
        == baseline.checksum
    )


def test_empty_input_has_zero_count_and_checksum(spark):
    empty_df = create_df(spark, "y int, line_text string")
    assert_rows_equal(table_checksum(empty_df), [(0, 0)])
    assert_rows_equal(raw_checksum(empty_df, "','"), [(0, 0)])
    assert_rows_equal(rollup_checksums(empty_df, ["y"]), [(None, 0, 0, 0)])


@pytest.mark.parametrize(
    "numbers", [[2**63 - 1] * 3, [-(2**63), -1], [2**62, 2**62], [-5, 3]]
)
def test_sum_wraps_on_overflow(spark, numbers):
    total = (
        create_df(spark, "n bigint", *zip(numbers))
        .selectExpr(wrapping_sum("n", 64))
        .first()[0]
    )
    assert total == (sum(numbers) + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("struct('x', string(NULL))", "struct(string(NULL), 'x')"),
        ("struct(array(1), array(2, 3))", "struct(array(1, 2), array(3))"),
        ("array(1, NULL)", "array(NULL, 1)"),
        ("array(1, 2)", "array(2, 1)"),
        ("cast(array() AS array<int>)", "cast(NULL AS array<int>)"),
        ("named_struct('x', int(NULL))", "cast(NULL AS struct<x:int>)"),
        ("map('a', 1, 'b', 2)", "map('a', 2, 'b', 1)"),
        ("X''", "binary(NULL)"),
        ("X'FFFE'", "X'FFFD'"),
    ],
)
def test_fingerprint_detects_nested_value_changes(spark, one, other):
    digests = (
        digest(spark.sql(f"SELECT {v} AS v"), with_checksum=False) for v in (one, other)
    )
    assert len(set(digests)) == 2


def test_fingerprint_ignores_map_entry_order(spark):
    map_exprs = ("array(map('a', 1, 'b', 2))", "array(map('b', 2, 'a', 1))")
    assert len({digest(spark.sql(f"SELECT {expr} AS v")) for expr in map_exprs}) == 1


@pytest.mark.parametrize(
    ("number", "bits"), [(np.float64, np.uint64), (np.float32, np.uint32)]
)
def test_row_text_matches_canonical_float_formatting(spark, number, bits):
    bit_patterns = np.random.default_rng(0).integers(
        0, np.iinfo(bits).max, 20_000, bits
    )
    edge_cases = [
        *(2.0**power for power in range(-149, 128)),
        2e23,
        1e7,
        1e-3,
        -0.0,
        np.inf,
        -np.inf,
    ]
    values = np.r_[
        bit_patterns.view(number),
        np.arange(300, dtype=bits).view(number),
        number(edge_cases),
    ]
    df = spark.createDataFrame(pa.table({"x": values}))
    canonical_df = canonical_rows(df)
    assert (
        canonical_df.filter(f"NOT row_text <=> {row_text(df.schema)}").collect() == []
    )
