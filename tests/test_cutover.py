"""Tests for target replacement, cutover, source archival and rollback. Malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from tableferry import migrate_table, scan_table, storage
from tableferry.errors import MismatchError, RefusedError
from tableferry.plans import cutover
from tableferry.plans.restore import restore_text_table
from tableferry.plans.retire import archive_source_files
from tableferry.sinks import revisions
from tableferry.sources.catalog import describe_table
from tests.support import (
    assert_rows_equal,
    assert_table_rows,
    snapshot_files,
    create_df,
    to_local_path,
    create_parquet_table,
    stopping,
    create_text_table,
)


@pytest.fixture
def migrated(spark, space):
    create_text_table(
        space, "id int, y int", {"y=1/a.lzo": "1", "y=2/a.lzo": "2"}, keys=["y"]
    )
    migrate_table(spark, space.destination, space.database, "t", gate="fingerprint")
    return spark, space.database, "t"


def names(spark, space) -> set[str]:
    return {
        row.tableName for row in spark.sql(f"SHOW TABLES IN {space.database}").collect()
    }


def test_replace_target_is_atomic(spark, space):
    create_text_table(space, "id int, y int", {"a.lzo": "1,1\n2,2"})
    target = create_parquet_table(
        space, create_df(spark, "id int, y int", (9, 1), (9, 3)), ["y"], "t_snappy"
    )
    with stopping(revisions, "digest"):
        cutover.replace_target(spark, space.database, "t")
    assert_table_rows(spark, target.table, [(9, 1), (9, 3)])
    assert len(cutover.replace_target(spark, space.database, "t").retired) == 2
    assert_table_rows(spark, target.table, [(1, 1), (2, 2)])


def test_cutover_and_revert_leave_files_unchanged(spark, space, migrated):
    files_before = snapshot_files(space.folder, "*")
    assert [cutover.cut_over(*migrated) for _ in range(2)] == [True, False]
    assert (
        names(spark, space) == {"t", "t_legacy"}
        and not describe_table(*migrated).text_format
    )
    for name in names(spark, space):
        assert_rows_equal(scan_table(spark, space.database, name), [(1, 1), (2, 2)])
    assert [cutover.revert_cut_over(*migrated) for _ in range(2)] == [True, False]
    assert (
        names(spark, space) == {"t", "t_snappy"}
        and describe_table(*migrated).text_format
    )
    assert snapshot_files(space.folder, "*") == files_before


def test_cutover_can_be_retried_after_failure_or_crash(spark, space, migrated):
    with stopping(cutover, "require_external", after=1):
        cutover.cut_over(*migrated)
    assert names(spark, space) == {"t", "t_snappy"}
    spark.sql(f"ALTER TABLE {space.database}.t RENAME TO {space.database}.t_legacy")
    assert cutover.cut_over(*migrated) and names(spark, space) == {"t", "t_legacy"}


def test_cutover_rejects_managed_source_table(spark, space):
    spark.range(1).write.saveAsTable(f"{space.database}.t")
    migrate_table(spark, space.destination, space.database, "t", gate="fingerprint")
    with pytest.raises(RefusedError):
        cutover.cut_over(spark, space.database, "t")


def test_rerun_does_not_reuse_rows_matched_to_archived_files(spark, space, tmp_path):
    files = {
        "a.lzo": "1\nNaN",
        "b.lzo": "-0.0\n\n",
        "c.lzo": "1\n1",
        "d.lzo": "x",
        "e.lzo": "",
    }
    table = create_text_table(space, "v double", files)
    target_rows = zip([1.0, 1.0, float("nan"), 0.0, None, None])
    create_parquet_table(
        space, create_df(spark, "v double", *target_rows), name="t_snappy"
    )
    arrival_order_df = create_df(spark, "turn int, file_name string", *enumerate(files))
    args = (spark, str(tmp_path), space.database, "t", arrival_order_df)
    with stopping(storage, "move", after=2):
        archive_source_files(*args)
    archive_source_files(*args)
    assert_rows_equal(
        archive_source_files(*args), [("c.lzo", 2, 1, "kept"), ("d.lzo", 1, 0, "kept")]
    )
    assert {path.name for path in to_local_path(table.location).iterdir()} == {
        "c.lzo",
        "d.lzo",
    }
    assert {path.name for path in tmp_path.glob("*.lzo")} == {"a.lzo", "b.lzo", "e.lzo"}


def test_restore_quarantines_rows_not_representable_as_text(spark, space):
    ts = datetime(2024, 3, 10, 2, 30)
    valid = [("", ts, "x"), (None, None, " ")]
    invalid = [("a;\n", ts, "\\N"), ("a", ts, "\\N")]
    create_parquet_table(
        space,
        create_df(spark, "a string, at timestamp_ntz, b string", *valid, *invalid),
    )
    restored = restore_text_table(spark, space.destination, space.database, "t", ";")
    assert_rows_equal(scan_table(spark, space.database, "t_lzo"), valid)
    expected_quarantine = [
        (invalid[0], "a", "line_break"),
        (invalid[1], "b", "null_marker"),
    ]
    assert_rows_equal(restored.quarantine, expected_quarantine)


def test_restore_removes_output_on_round_trip_mismatch(spark, space):
    create_parquet_table(space, spark.sql("SELECT DATE '+12345-01-01' AS day"))
    with pytest.raises(MismatchError):
        restore_text_table(spark, space.destination, space.database, "t")
    assert names(spark, space) == {"t"} and not snapshot_files(space.destination, "*")
