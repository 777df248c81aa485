"""Streaming tests over multiple micro-batches, with failures, restarts and batch replays."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry import storage
from tableferry.queries import migrations_sql, streams_sql
from tableferry.queries.ledger import ENTRY_KEY, read_entries
from tableferry.queries.streams import CHANGE_SCHEMA, ENTRY_SCHEMA
from tableferry.sources.warehouse import SCHEMAS, read_warehouse
from tableferry.streaming.changes import stream_apply_changes
from tableferry.streaming.lines import stream_migrate_files, stream_raw_checksums
from tableferry.streaming.reconcile import stream_verify_copy
from tableferry.streaming.runs import stream_parquet
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    assert_table_rows,
    snapshot_files,
    create_df,
    to_local_path,
    create_parquet_table,
    stopping,
)

NUM_BATCHES = 3


def deliveries(data_dir: str, name: str, input_dir: Path) -> Iterator[str]:
    """Write a table one batch at a time, each file's mtime years older than the previous one."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    (input_dir / name).mkdir()
    for batch_id in range(NUM_BATCHES):
        file = input_dir / name / f"{batch_id}.parquet"
        pq.write_table(table[batch_id::NUM_BATCHES], file)
        os.utime(file, (0, 10**9 - batch_id * 10**8))
        yield str(input_dir / name)


def run_batch_with_faults(
    start_query, output_dir: str, batch_id: int, renames: int = 0
):
    """Process one micro-batch. Batch 1 fails midway and is retried; batch 2 is replayed."""
    if batch_id == 1:
        with stopping(storage, "move", after=renames):
            start_query()[0].awaitTermination()
    if batch_id == 2:
        start_query()[0].awaitTermination()
        for commit_file in (to_local_path(output_dir) / "_progress/commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()
    query, result = start_query()
    query.awaitTermination()
    assert query.lastProgress.batchId == batch_id
    return result


def test_each_line_is_migrated_or_quarantined_exactly_once(
    spark, space, awkward_dir, tmp_path
):
    warehouse = read_warehouse(spark, awkward_dir)
    table = warehouse.table("web.page_hits")

    def start_query():
        lines = stream_parquet(spark, input_dir, SCHEMAS["raw_lines"])
        return stream_migrate_files(
            lines, warehouse, table, space.destination, database=space.database
        )

    for batch_id, input_dir in enumerate(
        deliveries(awkward_dir, "raw_lines", tmp_path)
    ):
        target = run_batch_with_faults(
            start_query, f"{space.destination}/page_hits_snappy", batch_id, renames=1
        )
        assert target.rows().count() > 0
    assert_matches_sql(target.rows(), awkward_dir, streams_sql.GOOD_PAGE_HITS)
    lines = warehouse.table_lines(table)
    assert target.verify(lines).row_count + target.quarantine().count() == lines.count()


def test_each_line_is_counted_exactly_once(spark, awkward_dir, tmp_path):
    warehouse = read_warehouse(spark, awkward_dir)
    output_dir = str(tmp_path / "totals")

    def start_query():
        lines = stream_parquet(spark, input_dir, SCHEMAS["raw_lines"])
        return stream_raw_checksums(lines, warehouse, output_dir)

    for batch_id, input_dir in enumerate(
        deliveries(awkward_dir, "raw_lines", tmp_path)
    ):
        totals = run_batch_with_faults(start_query, output_dir, batch_id)
    assert_matches_sql(totals.latest(), awkward_dir, streams_sql.DAILY_RAW_CHECKSUMS)


def test_streamed_changes_match_batch_merge(spark, space, awkward_dir, tmp_path):
    entries_df = read_entries(spark, awkward_dir)
    output_dir = str(tmp_path / "applied")
    target = create_parquet_table(space, entries_df, ["book_year"])

    def start_query():
        changes = stream_parquet(spark, input_dir, CHANGE_SCHEMA)
        options = {"own_folders": [target.folder]}
        return stream_apply_changes(
            changes, target.table, ENTRY_KEY, output_dir, **options
        )

    for batch_id, input_dir in enumerate(
        deliveries(awkward_dir, "ledger_changes", tmp_path)
    ):
        run_batch_with_faults(start_query, output_dir, batch_id)
    merged_df = target.rows().select(entries_df.columns)
    assert_matches_sql(merged_df, awkward_dir, migrations_sql.MERGED_LEDGER)


@pytest.mark.parametrize("keys", [[], ["y"]])
def test_late_update_does_not_restore_deleted_row(spark, space, tmp_path, keys):
    schema = "change_id bigint, change_kind string, id int, y int"
    target = create_parquet_table(
        space, create_df(spark, "id int, y int", (1, 1), (2, 1)), keys
    )
    (input_dir := tmp_path / "inbox").mkdir()
    changes = stream_parquet(spark, str(input_dir), schema)
    options = {
        "own_folders": [target.folder],
        "interval": "0.1 seconds",
        "batches_per_fold": 1,
    }
    query, _ = stream_apply_changes(
        changes, target.table, "id", f"{tmp_path}/applied", **options
    )
    try:
        for change in [(9, "delete", 1, None), (8, "update", 1, 2)]:
            create_df(spark, schema, change).write.parquet(str(input_dir), "append")
            query.processAllAvailable()
            assert_rows_equal(target.rows(), [(2, 1)])
    finally:
        query.stop()


def test_stream_deletes_its_own_superseded_files(spark, space, tmp_path):
    schema = "change_id bigint, change_kind string, id int, v int"
    input_dir = str(tmp_path / "inbox")
    target = create_parquet_table(
        space, create_df(spark, "id int, v int", (1, 0)), ["id"]
    )
    before = snapshot_files(target.folder.path)
    for change_id in (1, 2, 3):
        create_df(spark, schema, (change_id, "update", 1, change_id)).write.parquet(
            input_dir, "append"
        )
    changes = stream_parquet(spark, input_dir, schema, bytes_per_batch=1)
    stream_apply_changes(
        changes, target.table, "id", f"{tmp_path}/applied", batches_per_fold=1
    )
    assert_table_rows(spark, target.table, [(3, 1)])
    after = snapshot_files(space.folder)
    assert {*before.values()} < {*after.values()} and len(after) == len(before) + 1
    assert not snapshot_files(f"{tmp_path}/applied/deltas")


def test_small_batches_do_not_rewrite_table_until_deltas_are_merged(
    spark, space, tmp_path
):
    schema = "change_id bigint, change_kind string, id int, y int"
    target = create_parquet_table(
        space, create_df(spark, "id int, y int", (1, 1), (2, 1)), ["y"]
    )
    before = snapshot_files(target.folder.path)
    (input_dir := tmp_path / "inbox").mkdir()
    changes = stream_parquet(spark, str(input_dir), schema)
    log_dir = str(tmp_path / "log")
    query, log = stream_apply_changes(
        changes, target.table, "id", log_dir, interval="0.1 seconds"
    )
    try:
        for change in [(9, "update", 1, 3), (8, "delete", 1, None)]:
            create_df(spark, schema, change).write.parquet(str(input_dir), "append")
            query.processAllAvailable()
            assert_rows_equal(log.rows(), [(1, 3), (2, 1)])
    finally:
        query.stop()
    assert snapshot_files(target.folder.path) == before
    log.fold()
    assert_table_rows(spark, target.table, [(1, 3), (2, 1)])
    assert_rows_equal(log.last_applied(), [(1, 9)])


@pytest.mark.parametrize("migrates", [True, False], ids=["migration", "checksums"])
def test_lines_are_deferred_until_their_file_is_listed(
    spark, space, awkward_dir, tmp_path, migrates
):
    full_warehouse = read_warehouse(spark, awkward_dir)
    partial_warehouses = [
        replace(
            full_warehouse,
            list_files=lambda: full_warehouse.files.filter("file_id % 2 = 0"),
        )
    ] * 2
    migration_args = (full_warehouse.table("web.page_hits"), space.destination)
    for warehouse, input_dir in zip(
        [*partial_warehouses, full_warehouse],
        deliveries(awkward_dir, "raw_lines", tmp_path),
    ):
        lines = stream_parquet(spark, input_dir, SCHEMAS["raw_lines"])
        if migrates:
            query, result = stream_migrate_files(
                lines, warehouse, *migration_args, database=space.database
            )
        else:
            query, result = stream_raw_checksums(lines, warehouse, space.destination)
        query.awaitTermination()
    if migrates:
        assert_matches_sql(result.rows(), awkward_dir, streams_sql.GOOD_PAGE_HITS)
    else:
        assert_matches_sql(
            result.latest(), awkward_dir, streams_sql.DAILY_RAW_CHECKSUMS
        )


@pytest.mark.parametrize(
    "renames", [0, 1], ids=["before the log", "before the open list"]
)
def test_reconciliation_matches_rows_across_batches(
    spark, awkward_dir, tmp_path, renames
):
    output_dir = str(tmp_path / "books")

    def start_query():
        source_df, copy_df = (
            stream_parquet(spark, input_dir, ENTRY_SCHEMA) for input_dir in input_dirs
        )
        return stream_verify_copy(source_df, copy_df, ENTRY_KEY, output_dir)

    batch_iterators = (
        deliveries(awkward_dir, name, tmp_path)
        for name in ("ledger_entries", "ledger_copy")
    )
    for batch_id, input_dirs in enumerate(zip(*batch_iterators, strict=True)):
        reconciliation = run_batch_with_faults(
            start_query, output_dir, batch_id, renames
        )
    assert_matches_sql(
        reconciliation.unmatched(), awkward_dir, streams_sql.UNMATCHED_ROWS
    )
    assert reconciliation.open_rows().count() == reconciliation.unmatched().count()
