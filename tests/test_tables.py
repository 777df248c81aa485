"""Tests for catalog definitions and reading catalog text tables. Malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tableferry.errors import NoInputError
from tableferry.functions import fields
from tableferry.functions.sql import literal
from tableferry.sinks.publish import define_text_table
from tableferry.sources.catalog import TextFormat, describe_table, parse_type
from tableferry.sources.tables import (
    preview_table,
    read_table,
    scan_table,
    list_table_partitions,
)
from tests.support import (
    assert_rows_equal,
    definition,
    create_df,
    to_local_path,
    create_parquet_table,
    create_text_table,
    write_files,
)

MONTH_PARTITION_FILES = {
    "y=2024/m=01/a.lzo": "1\n2",
    "y=2024/m=1/a.lzo": "3",
    "y=02023/m=a%2Fb%3Dc/a.lzo": "4",
    "y=__HIVE_DEFAULT_PARTITION__/m=__HIVE_DEFAULT_PARTITION__/a.lzo": "5",
}
MONTH_PARTITION_ROWS = [
    (1, 2024, "01"),
    (2, 2024, "01"),
    (3, 2024, "1"),
    (4, 2023, "a/b=c"),
    (5, None, None),
]


@pytest.fixture
def months(space):
    return create_text_table(
        space, "id int, y int, m string", MONTH_PARTITION_FILES, keys=["y", "m"]
    )


def test_table_definition_round_trips_through_catalog(spark, space):
    schema = "`odd name` varchar(5) COMMENT 'it\\'s; ok', d decimal(10,2), y int COMMENT 'year'"
    table = replace(
        definition(space, schema, ["y"]),
        comment="a 'table' ${x}",
        text_format=TextFormat("|", ";", ":", "NULL"),
    )
    define_text_table(spark, table)
    assert describe_table(spark, table.database, table.name) == table


def test_unknown_table_raises(spark, space):
    with pytest.raises(NoInputError):
        scan_table(spark, space.database, "absent")


def test_malformed_fields_become_null_without_dropping_lines(spark, space):
    expected_by_line = {
        "2,bob,\\N": (2, "bob", None),
        "3,,7.0": (3, "", 7.0),
        "5,eve": (5, "eve", None),
        '6,"q",1.0': (6, '"q"', 1.0),
        "": (None, None, None),
        "7,x,1.0,extra": (7, "x", 1.0),
        "abc,y,nan": (None, "y", None),
        "-3.9,v,1.0": (-3, "v", 1.0),
        " 9,w,1.0": (None, "w", 1.0),
        "2147483648,u,1.0": (None, "u", 1.0),
    }
    create_text_table(
        space, "id int, name string, v double", {"a.lzo": "\n".join(expected_by_line)}
    )
    assert_rows_equal(scan_table(spark, space.database, "t"), expected_by_line.values())


def test_nested_types_are_parsed_with_declared_delimiters(spark, space):
    schema = (
        "tags array<string>, counts map<string,int>, p struct<x:decimal(3,1),d:date>"
    )
    table = replace(
        definition(space, schema), text_format=TextFormat("|", ";", ":", "NULL")
    )
    lines = "a;;NULL|b:2;a:1;b:3;NULL:4;c|1.25;2024-02-29\n||x\nNULL|NULL|NULL"
    write_files(to_local_path(table.location), {"a.lzo": lines})
    assert [
        tuple(row)
        for row in read_table(spark, define_text_table(spark, table)).collect()
    ] == [
        (
            ["a", "", None],
            {"a": 1, "b": 2, "c": None},
            (Decimal("1.3"), date(2024, 2, 29)),
        ),
        ([], {}, (None, None)),
        (None, None, None),
    ]


@pytest.mark.parametrize("keys", [[], ["y"]])
def test_table_without_files_has_no_rows(spark, space, keys):
    df = read_table(spark, create_text_table(space, "id int, y int", {}, keys=keys))
    assert (df.dtypes, df.count()) == ([("id", "int"), ("y", "int")], 0)


def test_partition_values_come_from_directory_names(spark, months):
    assert_rows_equal(read_table(spark, months), MONTH_PARTITION_ROWS)
    assert_rows_equal(
        read_table(spark, months, "y = 2023 OR m = '1'"), MONTH_PARTITION_ROWS[2:4]
    )
    assert list_table_partitions(spark, months, "y < 2024") == [("2023", "a/b=c")]


def test_unregistered_directories_are_ignored(spark, months):
    unregistered_files = {
        "y=1999/m=01/a.lzo": "6",
        "y=2024/m=01/old/a.lzo": "7",
        "y=2024/a.lzo": "8",
    }
    write_files(to_local_path(months.location), unregistered_files)
    assert_rows_equal(read_table(spark, months), MONTH_PARTITION_ROWS)


def test_partition_is_read_from_its_catalog_location(spark, months, tmp_path):
    moved_location = write_files(tmp_path / "moved 50%", {"a.lzo": "30"})
    added_location = write_files(tmp_path / "added", {"a.lzo": "60"})
    alter_table = f"ALTER TABLE {months.sql_name}"
    spark.sql(
        f"{alter_table} PARTITION (y = 2024, m = '1') SET LOCATION {literal(moved_location)}"
    )
    spark.sql(
        f"{alter_table} ADD PARTITION (y = 2025, m = NULL) LOCATION {literal(added_location)}"
    )
    spark.sql(f"{alter_table} ADD PARTITION (y = 2026, m = 'no files')")
    expected = [
        *MONTH_PARTITION_ROWS[:2],
        (30, 2024, "1"),
        *MONTH_PARTITION_ROWS[3:],
        (60, 2025, None),
    ]
    assert_rows_equal(read_table(spark, months), expected)


@pytest.mark.parametrize("is_text", [True, False])
@pytest.mark.parametrize(("keys", "lost"), [([], ""), (["y"], ""), (["y"], "y=1")])
def test_missing_directory_raises(spark, space, tmp_path, is_text, keys, lost):
    if is_text:
        table = create_text_table(
            space, "id int, y int", {"y=1/a.lzo": "1", "y=2/a.lzo": "2"}, keys=keys
        )
    else:
        table = create_parquet_table(
            space, create_df(spark, "id int, y int", (1, 1), (2, 2)), keys
        ).table
    (to_local_path(table.location) / lost).rename(tmp_path / "elsewhere")
    with pytest.raises(NoInputError, match="does not exist"):
        scan_table(spark, table.database, table.name)


def test_timestamp_in_dst_gap_parses_as_null(spark):
    raw_df = create_df(
        spark, "field string", ["2024-03-10 02:30:00"], ["2024-03-10 03:30:00"]
    )
    parsed_df = raw_df.selectExpr(
        f"string({fields.parse('field', parse_type('timestamp'))})"
    )
    assert_rows_equal(parsed_df, [[None], ["2024-03-10 03:30:00"]])


def test_own_reader_option_omits_text_format(spark, months):
    assert (
        describe_table(spark, months.database, months.name, own_reader=True).text_format
        is None
    )


def test_preview_respects_row_limit(spark, months):
    assert preview_table(spark, months, 2).count() == 2
    assert_rows_equal(preview_table(spark, months), MONTH_PARTITION_ROWS)
