"""Tests for resume, incremental load, merge, repair and compaction, including failure recovery."""

from __future__ import annotations

from unittest import mock

import pyarrow.parquet as pq
import pytest

from tableferry import storage
from tableferry.errors import MismatchError, RefusedError
from tableferry.plans import incremental
from tableferry.plans.compact import compact_table
from tableferry.plans.footprint import audit_parquet_files
from tableferry.plans.incremental import GrowingTarget, LoadResult
from tableferry.plans.manifest import write_manifest, verify_manifest
from tableferry.plans.merge import merge_changes
from tableferry.plans.repair import repair_partitions
from tableferry.plans.resume import ResumableMigration, migrate_resumably
from tableferry.sinks import revisions
from tableferry.sinks.parquet import write_parquet
from tableferry.sinks.publish import publish, drop_external_table
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    assert_table_rows,
    definition,
    run_duckdb_query,
    dying,
    snapshot_files,
    create_df,
    to_local_path,
    create_parquet_table,
    stopping,
    create_text_table,
    write_files,
)

SCHEMA = "id int, text string, m string"
CHANGE_SCHEMA = f"change_id bigint, change_kind string, {SCHEMA}"
ROWS = [
    (1, "a", "01"),
    (1, "a", "01"),
    (2, "b", "01"),
    (3, "c", "a/b=c"),
    (4, None, None),
]
CHANGES = [
    (2, "update", 1, "new", "02"),
    (1, "update", 1, "old", "01"),
    (3, "delete", 4, None, None),
    (4, "delete", 99, None, None),
]
MERGED_ROWS = [(1, "new", "02"), *ROWS[2:4]]
# Each scenario is (partition keys, number of renames before the merge crashes).
CRASH_SCENARIOS = [
    ([], 1),
    (["text", "m"], 2),
    *((["m"], renames) for renames in range(4)),
]


@pytest.fixture
def months(spark, space):
    return create_parquet_table(space, create_df(spark, SCHEMA, *ROWS), ["m"])


@pytest.fixture
def place(spark, space, months):
    return spark, space.destination, space.database, months.table.name


@pytest.mark.parametrize("damage", [None, b"", b"made-up damage"])
def test_resume_keeps_verified_partitions_and_cleans_up_staging(spark, place, damage):
    first_run = ResumableMigration(*place)
    first_run.copy("m = '01'")
    verified = snapshot_files(storage.join(first_run.table.location, "m=01"))
    (staged_file,) = snapshot_files(
        first_run.write(first_run.pending("m IS NULL")).folder.path
    )
    if damage is not None:
        staged_file.write_bytes(damage)

    report = migrate_resumably(*place, partitions_per_step=1).drop("checksum")
    assert_rows_equal(report, [("01", 1, 3), ("a/b=c", 2, 1), (None, 2, 1)])
    assert_rows_equal(spark.table(first_run.table.sql_name), ROWS)
    assert (
        verified
        and snapshot_files(storage.join(first_run.table.location, "m=01")) == verified
    )
    assert not snapshot_files(storage.join(first_run.table.location, "_steps/_drafts"))
    assert bool(snapshot_files(first_run.table.location, staged_file.name)) == (
        damage is None
    )


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_resume_after_partial_commit_does_not_lose_or_duplicate_rows(
    spark, space, place, moves
):
    with stopping(storage, "move", after=moves):
        migrate_resumably(*place)
    migrate_resumably(*place)
    assert_rows_equal(spark.table(f"{space.database}.t_snappy"), ROWS)


def test_commit_fails_when_staged_file_is_missing(place):
    migration = ResumableMigration(*place)
    staged = migration.write(migration.pending())
    next(iter(snapshot_files(staged.folder.path))).unlink()
    with pytest.raises(MismatchError):
        migration.commit(staged)
    assert len(migration.pending()) == 3


def test_resume_detects_missing_file_in_verified_partition(spark, space, place):
    migrate_resumably(*place)
    next(iter(snapshot_files(f"{space.destination}/t_snappy/m=01"))).unlink()
    with pytest.raises(MismatchError):
        migrate_resumably(*place)


def test_resume_detects_source_change_between_runs(spark, space):
    table = create_text_table(
        space, "id int, y int", {"y=1/a.lzo": "1", "y=2/a.lzo": "2"}, keys=["y"]
    )
    migration_args = (spark, space.destination, space.database, table.name)
    ResumableMigration(*migration_args).copy("y = 1")
    write_files(to_local_path(table.location), {"y=1/a.lzo": "9"})
    with pytest.raises(MismatchError, match="y=1"):
        migrate_resumably(*migration_args)


def test_resume_rejects_directory_created_by_another_job(space, place):
    (to_local_path(space.destination) / "t_snappy").mkdir(parents=True)
    with pytest.raises(RefusedError):
        migrate_resumably(*place)


def test_migrates_text_table_in_batches(spark, space):
    files = {"y=01/a.lzo": "1", "y=1/a.lzo": "2", "y=2/a.lzo": "3", "y=3/a.lzo": ""}
    create_text_table(space, "id int, y int", files, keys=["y"])
    migrate_resumably(
        spark, space.destination, space.database, "t", partitions_per_step=2
    )
    assert_rows_equal(
        spark.table(f"{space.database}.t_snappy"), [(1, 1), (2, 1), (3, 2)]
    )


def test_loads_each_file_exactly_once_despite_interruptions(spark, space, either_join):
    lines_df = create_df(
        spark, "file string, line_text string", ("a", "1"), ("b", "2"), ("b", "bad")
    )

    def load_files(file_names: str) -> LoadResult:
        files_df = create_df(spark, "file string", *zip(file_names))
        return open_target().load_new_files(files_df, lines_df, "file")

    def open_target() -> GrowingTarget:
        return GrowingTarget(spark, definition(space, "id int"), space.destination)

    assert load_files("a") == LoadResult(new_files=1, new_rows=1, bad_lines=0)
    with stopping(incremental, "write_parquet"):
        load_files("ab")
    assert_rows_equal(open_target().rows(), [[1]])
    assert load_files("abc") == LoadResult(new_files=2, new_rows=1, bad_lines=1)
    spark.sql(f"DROP TABLE {space.database}.t_snappy")
    assert load_files("abc") == LoadResult(0, 0, 0)
    assert open_target().verify(lines_df).row_count == 2
    assert_rows_equal(
        open_target().quarantine().select("file", "line_text"), [("b", "bad")]
    )


def test_load_folder_does_not_reread_loaded_files(spark, space):
    files = {
        "it's 5%+.lzo": "1",
        "large.lzo": "2\n" * 2000,
        "none.lzo": "",
        "old/a.lzo": "9",
    }
    table = create_text_table(space, "id int", files)
    target = GrowingTarget(spark, table, space.destination)
    assert [result.new_files for result in target.load_folder(table.location, 2)] == [
        2,
        1,
    ]

    # Corrupt the loaded files so that any job that rereads them fails.
    write_files(
        to_local_path(table.location),
        dict.fromkeys(files, b"x" * 9000) | {"new.lzo": "3\nbad"},
    )
    assert target.load_folder(table.location) == [
        LoadResult(new_files=1, new_rows=1, bad_lines=1)
    ]
    assert target.load_folder(table.location) == []
    assert_rows_equal(target.rows(), [[1], *[[2]] * 2000, [3]])


def test_compaction_preserves_load_history(spark, space):
    table = create_text_table(space, "id int", {"a.lzo": "1\nbad", "b.lzo": "2"})
    target = GrowingTarget(spark, table, space.destination)
    target.load_folder(table.location)
    assert compact_table(spark, target.table, 10)[1].partitions
    assert target.load_folder(table.location) == [] and target.quarantine().count() == 1
    assert_table_rows(spark, target.table, [(1, 1), (2, 1)])


@pytest.mark.parametrize("keys", [[], ["m"]])
def test_merge_is_idempotent(spark, space, either_join, keys):
    target = create_parquet_table(space, create_df(spark, SCHEMA, *ROWS), keys)
    changes_df = create_df(spark, CHANGE_SCHEMA, *CHANGES * 2)
    for _ in range(2):
        revision = merge_changes(
            changes_df, target.table, "id", own_folders=[target.folder]
        )
        assert not revision.retired
        assert_table_rows(spark, target.table, MERGED_ROWS)


def test_merge_into_many_partitions_writes_one_file_per_partition(
    spark, months, either_join
):
    inserts_df = spark.range(10, 250, 1, 6).selectExpr(
        "id AS change_id",
        "'insert' AS change_kind",
        "int(id)",
        "'' AS text",
        "string(id % 12) m",
    )
    revision = merge_changes(inserts_df, months.table, "id")
    assert sum(len(snapshot_files(folder.path)) for folder in revision.installed) == 12
    assert_rows_equal(
        months.rows(), ROWS + [(n, "", str(n % 12)) for n in range(10, 250)]
    )


def test_merge_does_not_delete_files_from_previous_runs(spark, months):
    before = snapshot_files(months.folder.path)
    revision = merge_changes(
        create_df(spark, CHANGE_SCHEMA, *CHANGES), months.table, "id"
    )
    assert set(revision.partitions) == {("01",), ("02",), (None,)}
    assert len(revision.retired) == 2
    paths = (months.folder.path, *revision.retired)
    assert {*before.values()} <= {
        file for path in paths for file in snapshot_files(path).values()
    }
    assert_table_rows(spark, months.table, MERGED_ROWS)


@pytest.mark.parametrize(
    "stop",
    [
        (revisions, "write_verified"),
        (storage, "move", 3),
        (revisions, "add_partitions"),
    ],
)
def test_failed_merge_leaves_table_unchanged(spark, months, stop):
    changes_df = create_df(spark, CHANGE_SCHEMA, *CHANGES)
    before = snapshot_files(months.folder.path)
    with stopping(*stop):
        merge_changes(changes_df, months.table, "id", own_folders=[months.folder])
    assert_table_rows(spark, months.table, ROWS)
    assert snapshot_files(months.folder.path) == before


@pytest.mark.parametrize(("keys", "renames"), CRASH_SCENARIOS)
def test_merge_retry_succeeds_after_crash_during_renames(spark, space, keys, renames):
    table = create_parquet_table(space, create_df(spark, SCHEMA, *ROWS), keys).table
    changes_df = create_df(spark, CHANGE_SCHEMA, *CHANGES)
    with dying(after=renames):
        merge_changes(changes_df, table, "id")
    merge_changes(changes_df, table, "id")
    assert_table_rows(spark, table, MERGED_ROWS)


def test_merge_retry_removes_orphaned_staging_directory_from_table(spark, months):
    changes_df = create_df(spark, CHANGE_SCHEMA, *CHANGES)
    with dying(after=0), mock.patch.object(
        revisions, "_plan_exchange", side_effect=SimulatedCrash
    ):
        merge_changes(changes_df, months.table, "id")
    assert list(to_local_path(months.folder.path).glob("_swap*"))
    merge_changes(changes_df, months.table, "id")
    assert not list(to_local_path(months.folder.path).glob("_swap*"))


def test_republishing_table_recovers_crashed_merge(spark, months):
    with dying(after=2):
        merge_changes(create_df(spark, CHANGE_SCHEMA, *CHANGES), months.table, "id")
    drop_external_table(spark, months.table)
    assert_table_rows(spark, publish(spark, months.table), MERGED_ROWS)


def test_overwrite_replaces_all_partitions_or_rolls_back(spark, space):
    schema = "id int, y int, m string"
    rows = [(3, 1, "50%"), (4, None, "a/b=c")]
    target = create_parquet_table(
        space, create_df(spark, schema, (1, 1, "01"), (2, 2, "02")), ["y", "m"]
    )
    before = set(to_local_path(target.folder.path).rglob("*"))
    with stopping(revisions, "add_partitions"):
        target.overwrite(create_df(spark, schema, *rows))
    assert set(to_local_path(target.folder.path).rglob("*")) == before
    assert_table_rows(spark, target.table, [(1, 1, "01"), (2, 2, "02")])

    target.overwrite(create_df(spark, schema, *rows))
    assert_table_rows(spark, target.table, rows)
    assert not (to_local_path(target.folder.path) / "y=2").exists()
    assert len(snapshot_files(space.folder)) == 2


@pytest.mark.parametrize("is_own", [True, False])
def test_repair_rewrites_only_mismatched_partitions(spark, space, is_own):
    schema = "a string, b string, m string"
    source_rows = [("x", None, "moved"), ("x", "y", "same"), ("x", "y", None)]
    corrupted_rows = [(None, "x", "moved"), ("x", "y", "same"), ("x", "y", "foreign")]
    target = create_parquet_table(
        space, create_df(spark, schema, *corrupted_rows), ["m"]
    )
    unchanged_files = snapshot_files(f"{target.folder.path}/m=same")

    source_df = create_df(spark, schema, *source_rows)
    report, _ = repair_partitions(
        source_df, target.table, own_folders=[target.folder] * is_own
    )
    expected_actions = {
        "moved": "rewritten",
        "same": "kept",
        None: "added",
        "foreign": "dropped",
    }
    assert_rows_equal(report.select("m", "action"), expected_actions.items())
    assert_table_rows(spark, target.table, source_rows)
    assert (
        unchanged_files
        and snapshot_files(f"{target.folder.path}/m=same") == unchanged_files
    )
    assert not (to_local_path(target.folder.path) / "m=foreign").exists()
    assert not repair_partitions(source_df, target.table)[1].partitions


@pytest.mark.parametrize(
    ("keys", "sizes"), [([], [21, 40, 40]), (["m"], [1, 20, 40, 40])]
)
def test_compaction_minimizes_file_count(spark, space, either_join, keys, sizes):
    df = spark.range(101).selectExpr("id % 2 AS id", "if(id = 0, 'one row', NULL) AS m")
    target = create_parquet_table(space, df, keys)
    write_parquet(df, target.folder, keys, max_rows_per_file=7)
    spark.catalog.refreshTable(target.table.sql_name)

    compact_table(spark, target.table, 40)
    row_counts = (
        pq.read_metadata(file).num_rows for file in snapshot_files(target.folder.path)
    )
    assert sorted(row_counts) == sizes
    assert_table_rows(spark, target.table, df.collect())
    assert not compact_table(spark, target.table, 40)[1].partitions


def test_replace_partitions_keeps_original_files_on_row_mismatch(spark, months):
    before = snapshot_files(months.folder.path)
    incomplete_df = create_df(spark, SCHEMA, *ROWS[1:3])
    with pytest.raises(MismatchError):
        revisions.replace_partitions(
            months.table,
            [("01",)],
            incomplete_df,
            own_folders=[months.folder],
            keeps_rows=True,
        )
    assert snapshot_files(months.folder.path) == before


def test_unpartitioned_table_has_single_row_manifest(spark, tmp_path):
    df = create_df(spark, SCHEMA, *ROWS)
    write_manifest(df, [], str(tmp_path))
    assert_rows_equal(
        verify_manifest(df, str(tmp_path)).select("source_rows", "matches"), [(5, True)]
    )


def test_manifest_is_replaced_atomically(spark, tmp_path):
    old_df = create_df(spark, SCHEMA, *ROWS)
    new_df = create_df(spark, SCHEMA, *ROWS[:4])
    write_manifest(old_df, ["m"], str(tmp_path))
    write_manifest(new_df, ["m"], str(tmp_path))
    with stopping(storage, "move"):
        write_manifest(old_df, ["m"], str(tmp_path))
    mismatches_df = (
        verify_manifest(old_df, str(tmp_path))
        .filter("NOT matches")
        .select("depth", "m")
    )
    assert_rows_equal(mismatches_df, [(0, None), (1, None)])
    manifest_df = spark.read.parquet(str(tmp_path)).select("m", "row_count")
    assert_rows_equal(manifest_df, [(None, 4), ("01", 3), ("a/b=c", 1)])


def test_write_manifest_rejects_directory_with_unrelated_files(spark, months):
    with pytest.raises(RefusedError):
        write_manifest(months.rows(), ["m"], months.folder.path)


def test_audit_handles_mix_of_empty_and_nonempty_part_files(spark, space, setting):
    target = create_parquet_table(space, spark.range(0, 9, 1, 3).filter("id > 4"))
    assert 0 in (
        pq.read_metadata(file).num_rows for file in snapshot_files(target.folder.path)
    )
    setting("spark.sql.files.minPartitionNum", 1)
    audit_df = audit_parquet_files(spark, target.table)
    assert_rows_equal(
        audit_df.select("codec", "file_count", "value_count"), [("SNAPPY", 2, 4)]
    )
    size_aggregates = "sum(total_uncompressed_size), sum(total_compressed_size)"
    footers = f"parquet_metadata('{to_local_path(target.folder.path)}/*.parquet')"
    _, expected = run_duckdb_query(
        space.folder, f"SELECT {size_aggregates} FROM {footers}"
    )
    assert_rows_equal(audit_df.select("plain_bytes", "stored_bytes"), expected)
