"""End-to-end migration tests, including cleanup after failures. Malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tableferry import Gate, errors, migrate_files, migrate_table, storage
from tableferry.plans import migrate
from tableferry.plans.quarantine import migrate_with_quarantine
from tableferry.plans.split import split_large_files
from tableferry.plans.warehouse import migrate_warehouse, list_tables
from tableferry.sinks.publish import define_text_table, build_target_definition
from tableferry.sinks.target import NewTarget, get_target_state
from tableferry.sources.catalog import describe, describe_table
from tableferry.sources.lzo import scan_lzo_text
from tests.support import (
    SPARK_JOB_ERRORS,
    assert_rows_equal,
    definition,
    snapshot_files,
    create_df,
    to_local_path,
    encode_lzop,
    create_parquet_table,
    create_text_table,
    write_files,
)

SCHEMA = "id int, name string, v double"
TEXT = '1,alice,10.5\n2,bob,\\N\n3,,7.0\n4,\\N,\\N\n5,eve\n6,"q",1.0\n'
ROWS = [
    (1, "alice", 10.5),
    (2, "bob", None),
    (3, None, 7.0),
    (4, None, None),
    (5, "eve", None),
    (6, '"q"', 1.0),
]
CHECKSUM = 9160123703


@pytest.fixture
def people(space):
    return create_text_table(space, SCHEMA, {"a.lzo": TEXT})


def from_files(space, table, *delimiter, **options):
    target_args = (space.destination, table.database, table.name)
    return migrate_files(
        space.spark, table.location, *target_args, *delimiter, **options
    )


def from_catalog(space, table, **options):
    return migrate_table(
        space.spark, space.destination, table.database, table.name, **options
    )


def assert_no_target(space, table):
    assert get_target_state(
        space.spark, build_target_definition(table, space.destination)
    ) == (False, False)


def patch_corrupted_target_reads(monkeypatch, *columns):
    """Patch target reads to return different values from those written."""
    original_rows = NewTarget.rows
    monkeypatch.setattr(
        NewTarget, "rows", lambda target: original_rows(target).selectExpr(*columns)
    )


@pytest.mark.parametrize("delimiter", [",", "|", "\x01"])
def test_migrate_files_creates_verified_snappy_table(spark, space, delimiter):
    table = create_text_table(
        space, SCHEMA, {"a.lzo": TEXT.replace(",", delimiter), "b.txt": b"7"}
    )
    migration = from_files(space, table, delimiter)
    assert_rows_equal(migration.report(), [(6, 6, CHECKSUM, CHECKSUM, CHECKSUM, True)])
    assert_rows_equal(spark.table(f"{space.database}.t_snappy"), ROWS)
    (file,) = snapshot_files(storage.join(space.destination, "t_snappy"))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_catalog_migration_preserves_empty_strings(space, people):
    migration = from_catalog(space, people)
    assert migration.target_digest.checksum == 9308094023
    assert_rows_equal(migration.target.rows(), [*ROWS[:2], (3, "", 7.0), *ROWS[3:]])


@pytest.mark.parametrize("job", [from_files, from_catalog])
def test_preserves_declared_scalar_types(spark, space, job):
    cases = {
        "t tinyint": ("-1", -1),
        "b bigint": ("9223372036854775807", 2**63 - 1),
        "f float": ("1.5", 1.5),
        "ok boolean": ("true", True),
        "amount decimal(10,2)": ("1.50", Decimal("1.50")),
        "day date": ("1500-01-31", date(1500, 1, 31)),
        "at timestamp_ntz": (
            "2023-03-12 02:30:00.000001",
            datetime(2023, 3, 12, 2, 30, 0, 1),
        ),
        "`odd.name` varchar(5)": ("ação", "ação"),
        "code char(3)": ("x", "x  "),
        "raw binary": ("xy", b"xy"),
    }
    raw_values, expected = zip(*cases.values(), strict=True)
    table = create_text_table(
        space, ", ".join(cases), {"a.lzo": ",".join(raw_values) + "\n\\N"}
    )
    assert_rows_equal(
        job(space, table).target.rows(), [expected, [None] * len(expected)]
    )
    assert describe_table(spark, space.database, "t_snappy").columns == table.columns


@pytest.mark.parametrize("job", [from_files, from_catalog])
def test_preserves_sentinel_and_dst_transition_timestamps(space, job):
    timestamps = [
        "0001-01-01 00:00:00",
        "1899-12-30 00:00:00",
        "2024-01-31 12:00:00.123456",
    ]
    timestamps += ["2024-03-10 02:30:00", "2024-11-03 01:30:00"]
    migration = job(
        space,
        create_text_table(space, "at timestamp", {"a.lzo": "\n".join(timestamps)}),
    )
    assert_rows_equal(migration.target.rows().selectExpr("string(at)"), zip(timestamps))


@pytest.mark.parametrize("job", [from_files, from_catalog])
def test_source_columns_do_not_collide_with_report_columns(space, job):
    columns = "line_text string, file_name string, checksum int, `rows` int, item int, _raw int"
    migration = job(space, create_text_table(space, columns, {"a.lzo": "a,b,1,2,3,4"}))
    assert_rows_equal(migration.target.rows(), [("a", "b", 1, 2, 3, 4)])


def test_preserves_partitions_and_comments(spark, space):
    columns = (
        "id int COMMENT 'it\\'s', name varchar(5), d decimal(10,2), y int, m string"
    )
    table = replace(definition(space, columns, ["y", "m"]), comment="by month; 'so'")
    files = {"y=2024/m=01/a.lzo": "1,a,1.50", "y=2024/m=02/a.lzo": "2,b,2.00"}
    write_files(to_local_path(table.location), files)
    migration = from_catalog(space, define_text_table(spark, table), per_partition=True)
    assert migration.target_digest.checksum == 1375628412
    assert_rows_equal(
        migration.partition_report(),
        [
            (2024, "01", 1, 1, 887821538, 887821538),
            (2024, "02", 1, 1, 487806874, 487806874),
        ],
    )
    target = describe_table(spark, space.database, "t_snappy")
    assert target == build_target_definition(table, space.destination)
    assert (
        describe(spark, target.sql_name)["table_properties"]["parquet.compression"]
        == "SNAPPY"
    )


def test_csv_table_uses_native_reader(spark, space, tmp_path):
    folder = write_files(tmp_path, {"a.lzo": "1,a\n2,b"})
    spark.sql(
        f"CREATE TABLE {space.database}.t (id int, a string) USING csv LOCATION '{folder}'"
    )
    migration = migrate_table(
        spark, space.destination + "/", space.database, "t", gate="exact"
    )
    assert_rows_equal(migration.target.rows(), [(1, "a"), (2, "b")])
    assert migration.target.folder.path == f"{space.destination}/t_snappy"


def test_delimiter_is_literal_unless_is_pattern_is_set(space):
    table = create_text_table(space, "a string, b string", {"a.lzo": "1;2\n3[;|]4"})
    literal_migration = from_files(space, table, "[;|]")
    assert_rows_equal(literal_migration.target.rows(), [("1;2", None), ("3", "4")])
    literal_migration.target.roll_back()
    regex_migration = from_files(space, table, r"[\[;|\]]+", is_pattern=True)
    assert_rows_equal(regex_migration.target.rows(), [("1", "2"), ("3", "4")])


def test_preview_shows_ten_target_rows(space, capsys):
    table = create_text_table(space, "id int", {"a.lzo": "7\n" * 25})
    assert_rows_equal(from_files(space, table).preview, [["7"]] * 10)
    assert capsys.readouterr().out.count("|  7|") == 10


def test_catalog_migration_reports_data_loss_counts(space, caplog):
    columns = (
        "id int, at timestamp, d decimal(5,2), n map<int,array<int>>, p struct<x:int>"
    )
    lines = [
        "1.0,2024-01-01 00:00:00,1,\\N,,\\N,",
        "1.5,2024-01-01 00:00:00.123456789,.5",
        "x,,1E3,,,extra,more",
        "2,,,1\x031\x04x\x021\x032\x02y\x033,x\x027",
    ]
    migration = from_catalog(
        space, create_text_table(space, columns, {"a.lzo": "\n".join(lines)})
    )
    assert migration.matches and migration.losses == migrate.DataLossCounts(
        nulled=9, cut=1, surplus=2
    )
    assert "nulled=9" in caplog.text


def test_empty_files_produce_empty_table(space):
    migration = from_files(space, create_text_table(space, SCHEMA, {"a.lzo": ""}))
    assert_rows_equal(migration.report(), [(0, 0, 0, 0, 0, True)])


def test_split_file_is_written_by_multiple_tasks(spark, space, tmp_path):
    table = create_text_table(space, SCHEMA, {"a.lzo": TEXT * 500})
    split_large_files(
        spark, table.location, split_dir := str(tmp_path / "pieces"), 4000
    )
    migration = from_files(space, replace(table, location=split_dir))
    assert migration.target_digest.checksum == 500 * CHECKSUM
    assert len(snapshot_files(migration.target.folder.path)) > 1


def test_task_retries_do_not_double_count_rows(spark, space, monkeypatch, setting):
    def fail_late_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    source = create_parquet_table(space, spark.range(0, 2000, 1, 2))
    flaky_df = source.rows().mapInArrow(fail_late_on_first_attempt, "id bigint")
    monkeypatch.setattr(migrate, "read_table", lambda *_, **__: flaky_df)
    migration = from_catalog(space, source.table)
    assert migration.source_digest.row_count == migration.target.rows().count() == 2000


def test_bad_lines_are_counted_and_trigger_rollback(space):
    bad_lines = [
        "7,x,1.0,extra",
        "abc,y,2.0",
        "1.5,v,1.0",
        " 9,w,1.0",
        "2147483648,u,1.0",
    ]
    table = create_text_table(
        space, SCHEMA, {"a.lzo": TEXT + "\n7,x,1.0,,\\N", "b.lzo": "\n".join(bad_lines)}
    )
    before = snapshot_files(table.location, "*")
    with pytest.raises(errors.BadLinesError, match=r'5 of 13 .* field 1 \(id\): " 9"'):
        from_files(space, table)
    assert_no_target(space, table)
    assert snapshot_files(table.location, "*") == before


def test_fail_fast_aborts_on_first_bad_line(space, people):
    from_files(space, people, fail_fast=True).target.roll_back()
    write_files(to_local_path(people.location), {"b.lzo": "7,x,1.0,extra"})
    with pytest.raises(
        errors.BadInputError, match='^surplus_field in field 4: "extra"'
    ):
        from_files(space, people, fail_fast=True)
    assert_no_target(space, people)


@pytest.mark.parametrize("job", [from_files, from_catalog])
def test_corrupt_file_leaves_no_target(space, job):
    table = create_text_table(
        space, SCHEMA, {"a.lzo": TEXT, "b.lzo": encode_lzop(TEXT)[:-9]}
    )
    with pytest.raises(SPARK_JOB_ERRORS):
        job(space, table)
    assert_no_target(space, table)


def test_only_raw_gate_rejects_formatting_differences(space):
    table = create_text_table(space, SCHEMA, {"a.lzo": "8,z,1.50"})
    with pytest.raises(errors.MismatchError) as exc_info:
        from_files(space, table, gate=Gate.RAW)
    assert (exc_info.value.raw_checksum, exc_info.value.found.checksum) == (
        1295415461,
        1956248371,
    )
    assert_no_target(space, table)
    assert from_files(space, table).matches


def test_only_checksum_gate_accepts_value_swapped_with_null(spark, space, monkeypatch):
    source = create_parquet_table(
        space, create_df(spark, "a string, b string", ("x", None))
    ).table
    patch_corrupted_target_reads(monkeypatch, "b AS a", "a AS b")
    with pytest.raises(errors.MismatchError):
        from_catalog(space, source)
    assert_no_target(space, source)
    assert not from_catalog(space, source, gate=Gate.CHECKSUM).matches


@pytest.mark.parametrize("job", [from_files, from_catalog])
def test_fingerprint_gate_detects_corruption_without_checksum(
    space, people, monkeypatch, job
):
    migration = job(space, people, gate=Gate.FINGERPRINT)
    assert_rows_equal(migration.report(), [(6, 6, None, None, None, True)])
    migration.target.roll_back()
    patch_corrupted_target_reads(monkeypatch, "id", "upper(name) AS name", "v")
    with pytest.raises(errors.MismatchError):
        job(space, people, gate=Gate.FINGERPRINT)


def test_nested_values_are_verified_without_checksum(spark, space, monkeypatch):
    source = create_parquet_table(
        space, spark.sql("SELECT array(1, 2) AS a, map('k', 1) AS m")
    ).table
    with pytest.raises(errors.UnsupportedTableError):
        from_catalog(space, source, gate=Gate.CHECKSUM)
    from_catalog(space, source, gate=Gate.EXACT).target.roll_back()
    patch_corrupted_target_reads(monkeypatch, "reverse(a) AS a", "m")
    with pytest.raises(errors.MismatchError):
        from_catalog(space, source)


def test_empty_partition_value_fails_verification(spark, space):
    source = create_parquet_table(
        space, create_df(spark, "m string, id int", ("", 1), ("a/b=c", 2))
    ).table
    with pytest.raises(errors.MismatchError):
        from_catalog(space, source, partition_by=["m"])
    assert_no_target(space, source)


@pytest.mark.parametrize("job", [from_files, from_catalog])
def test_rerun_does_not_overwrite_existing_target(spark, space, people, job):
    target = job(space, people).target
    before = snapshot_files(target.folder.path, "*")
    with pytest.raises(errors.RefusedError, match="table"):
        job(space, people)
    spark.sql(f"DROP TABLE {target.table.sql_name}")
    with pytest.raises(errors.RefusedError, match="folder"):
        job(space, people)
    assert snapshot_files(target.folder.path, "*") == before


def test_rejects_target_path_overlapping_source(spark, space, people):
    with pytest.raises(errors.RefusedError, match="overlaps"):
        migrate_table(
            spark, f"{to_local_path(people.location)}/../t/inside", space.database, "t"
        )
    assert [path.name for path in to_local_path(people.location).iterdir()] == ["a.lzo"]


@pytest.mark.parametrize(
    ("columns", "keys", "error"),
    [
        ("id int, y int", ["y"], errors.UnsupportedTableError),
        ("tags array<string>", [], errors.UnsupportedTableError),
        ("id int", [], errors.NoInputError),
    ],
)
def test_rejects_unsupported_or_missing_input_before_writing(
    space, columns, keys, error
):
    with pytest.raises(error):
        from_files(space, create_text_table(space, columns, {}, keys=keys))
    assert not to_local_path(space.destination).exists()


def test_repeated_rollback_preserves_newer_target(space, people):
    first_target = from_files(space, people).target
    first_target.roll_back()
    second_target = from_files(space, people).target
    first_target.roll_back()
    assert_rows_equal(second_target.rows(), ROWS)


def test_quarantines_bad_lines_with_source_file_name(spark, space):
    table = create_text_table(space, SCHEMA, {"a.lzo": TEXT, "b.lzo": "x\nx"})
    lines_df = scan_lzo_text(spark, table.location)
    target, validation = migrate_with_quarantine(lines_df, table, space.destination)
    assert_rows_equal(target.rows(), ROWS)
    assert_rows_equal(
        validation.quarantine, [("b.lzo", "x", "invalid_value", 1, "x", "id")] * 2
    )


def test_warehouse_migration_continues_after_table_failure(spark, space):
    contents = {
        "good": "1",
        "bad": "x\n1",
        "damaged": encode_lzop("1")[:-4],
        "done": "1",
    }
    for name, content in contents.items():
        create_text_table(space, "id int", {"a.lzo": content}, name=name)
    create_parquet_table(space, spark.range(1), name="done_snappy")
    report_df = migrate_warehouse(
        spark, list_tables(spark, [space.database]), space.destination
    )
    assert {
        row.table_name.split(".")[1]: row.status for row in report_df.collect()
    } == {
        "good": "migrated",
        "bad": "rolled_back",
        "damaged": "failed",
        "done": "refused",
        "done_snappy": "skipped",
    }
    assert [path.name for path in to_local_path(space.destination).glob("*/*")] == [
        "good_snappy"
    ]


def test_unreadable_tables_are_reported_with_reason(spark, space):
    with_header = create_text_table(space, "id int", {"a.lzo": "id\n1"}, name="headed")
    spark.sql(
        f"ALTER TABLE {with_header.sql_name} SET TBLPROPERTIES ('skip.header.line.count' = '1')"
    )
    define_text_table(spark, definition(space, "id int", name="lost"))
    report_df = migrate_warehouse(
        spark, list_tables(spark, [space.database]), space.destination
    )
    with_header, missing_location = sorted(report_df.collect())
    assert (
        with_header.status == "rejected"
        and "skip.header.line.count" in with_header.detail
    )
    assert missing_location.status == "failed"
