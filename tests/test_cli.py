"""Tests for CLI commands, reports and exit codes. Invalid input is synthetic."""

from __future__ import annotations

import re

import pytest

from tableferry import cli, scan_table
from tests.support import (
    assert_rows_equal,
    to_local_path,
    encode_lzop,
    create_text_table,
    write_files,
)


@pytest.fixture
def command(spark):
    return lambda *args: cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))


def test_files_command_writes_report_and_rejects_rerun(
    spark, space, command, tmp_path, capsys, caplog
):
    table = create_text_table(space, "id int, name string", {"a.lzo": "1|a"})
    args = (
        "files",
        table.location,
        space.destination,
        space.database,
        "t",
        "|",
        "--report",
    )
    assert command(*args, tmp_path / "first") == 0
    assert "target_checksum" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "first")).first().matches
    assert command(*args, tmp_path / "second") == 1
    assert "already exists" in caplog.text and not (tmp_path / "second").exists()
    assert_rows_equal(spark.table(f"{space.database}.t_snappy"), [(1, "a")])


@pytest.mark.parametrize("migration", ["table", "resume"])
def test_stale_target_is_detected_and_repaired(spark, space, command, migration):
    table = create_text_table(
        space, "id int, y int", {"y=1/a.lzo": "1", "y=1/b.lzo": "2"}, keys=["y"]
    )
    table_args = (space.database, "t")
    assert command(migration, space.destination, *table_args) == 0
    write_files(to_local_path(table.location), {"y=1/late.lzo": "3"})
    assert [command(step, *table_args) for step in ("verify", "repair", "verify")] == [
        1,
        0,
        0,
    ]
    assert command("compact", *table_args, "--rows-per-file", 2) == 0
    assert_rows_equal(
        spark.table(f"{space.database}.t_snappy"), [(1, 1), (2, 1), (3, 1)]
    )


def test_load_is_idempotent(spark, space, command):
    table = create_text_table(space, "id int", {"a.lzo": "1"})
    for _ in range(2):
        assert (
            command("load", table.location, space.destination, space.database, "t") == 0
        )
    assert_rows_equal(spark.table(f"{space.database}.t_snappy").select("id"), [[1]])


def test_table_with_malformed_rows_is_profiled_and_migrated(
    space, command, tmp_path, capsys
):
    create_text_table(space, "id int", {"a.lzo": "1\nheader"})
    assert command("warehouse", space.destination, space.database) == 1
    assert command("export", tmp_path / "export", space.database) == 0
    capsys.readouterr()
    assert command("profile", tmp_path / "export", "parse-errors") == 0
    assert "header" in capsys.readouterr().out
    assert command("quarantine", space.destination, space.database, "t") == 0


@pytest.mark.parametrize(
    ("content", "status"),
    [(encode_lzop("1"), "sound"), (encode_lzop("1")[:-4], "damaged"), (b"", "empty")],
)
def test_audit_fails_on_corrupt_or_empty_files(
    command, tmp_path, capsys, content, status
):
    folder = write_files(
        tmp_path, {"y=1/a.lzo": content, "y=1/b.txt": b"x", "_tmp/c.lzo": b"x"}
    )
    assert command("audit", folder) == (status != "sound")
    assert f"|y=1/a.lzo|{status}" in capsys.readouterr().out


def test_missing_argument_prints_usage(capsys):
    with pytest.raises(SystemExit):
        cli.main(["table", "/destination", "database"])
    assert "usage:" in capsys.readouterr().err


def test_audit_saves_full_report_and_prints_corrupt_files_first(
    spark, command, tmp_path, capsys
):
    files = {f"{i}.lzo": "1" for i in range(cli.PRINTED_ROWS + 20)}
    assert (
        command(
            "audit", write_files(tmp_path, files | {"bad.lzo": encode_lzop("1")[:-4]})
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert "damaged" in stdout.splitlines()[3]
    assert (
        spark.read.parquet(re.search("are in (.*);", stdout)[1]).count()
        == len(files) + 1
    )


def test_export_reports_skipped_tables(spark, space, command, tmp_path, capsys):
    table = create_text_table(space, "id int", {"a.lzo": "1"})
    spark.sql(f"ALTER TABLE {table.sql_name} SET TBLPROPERTIES ('escape.delim' = '#')")
    assert command("export", tmp_path / "export", space.database) == 1
    assert "escape.delim" in capsys.readouterr().out


def test_migration_end_to_end(spark, space, command, tmp_path, capsys):
    table = create_text_table(space, "id int", {"a.lzo": "1"})
    table_args = (space.database, "t")
    assert command("table", space.destination, *table_args) == 0
    write_files(to_local_path(table.location), {"late.lzo": "2"})
    assert command("split", table.location, tmp_path / "in" / "pieces") == 0
    assert command("deliveries", tmp_path / "in", tmp_path / "export") == 0
    steps = ("cutover", "replace", "cutover", "revert", "cutover")
    assert [command(step, *table_args) for step in steps] == [1, 0, 0, 0, 0]
    assert "_t_snappy_retired" in capsys.readouterr().out
    assert command("retire", tmp_path / "holding", *table_args) == 0
    assert command("restore", tmp_path, *table_args) == 0
    assert_rows_equal(scan_table(spark, space.database, "t_legacy"), [])
    assert_rows_equal(scan_table(spark, space.database, "t_lzo"), [[1], [2]])
