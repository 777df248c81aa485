"""Tests for delete and overwrite safeguards, and for non-destructive table publishing."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tableferry import storage
from tableferry.errors import RefusedError
from tableferry.frames import materialize
from tableferry.sinks.batches import BatchStore, SnapshotStore
from tableferry.sinks.parquet import read_parquet, write_parquet
from tableferry.sinks.publish import publish_external, publish_like, drop_external_table
from tableferry.sources.catalog import describe, describe_table
from tableferry.storage import OwnFolder
from tests.support import assert_rows_equal, snapshot_files, create_df, to_local_path


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(RefusedError):
        OwnFolder(spark, str(tmp_path))


@pytest.mark.parametrize("other", ["own2", "own/../own2", "."])
def test_cannot_remove_paths_outside_owned_folder(spark, tmp_path, other):
    folder = OwnFolder(spark, f"{tmp_path}/own")
    (tmp_path / "own2").mkdir()
    with pytest.raises(RefusedError):
        folder.remove_part(f"{tmp_path}/{other}")


def test_removing_folder_releases_ownership(spark, tmp_path):
    folder = OwnFolder(spark, f"{tmp_path}/own")
    folder.remove()
    (tmp_path / "own").mkdir()
    folder.remove()
    with pytest.raises(RefusedError):
        write_parquet(spark.range(1), folder)
    assert (tmp_path / "own").exists()


def test_overwrite_removes_stale_partitions(spark, tmp_path, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    folder = OwnFolder(spark, f"{tmp_path}/odd [name]")
    for row in [(1, "old"), (2, "01")]:
        df = create_df(spark, "id int, m string", row)
        write_parquet(df, folder, ["m"])
    assert_rows_equal(read_parquet(spark, folder.path, df.schema), [(2, "01")])


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(to_local_path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(to_local_path(checkpoint_dir).glob("*/rdd-*")) > before


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RefusedError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_batch_commit_is_atomic_and_rejects_duplicates(spark, tmp_path):
    batches = BatchStore(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), batches.commit(1) as staging_folder:
        write_parquet(spark.range(5), staging_folder)
        raise KeyboardInterrupt
    assert batches.read() is None
    with batches.commit(1) as staging_folder:
        write_parquet(spark.range(1), staging_folder)
    with pytest.raises(RefusedError), batches.commit(1) as staging_folder:
        write_parquet(spark.range(5), staging_folder)
    assert_rows_equal(batches.read(), [[0]])


def test_cleanup_deletes_only_snapshots_from_current_run(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path), "id bigint").replace(spark.range(1), 1)
    snapshots = SnapshotStore(spark, str(tmp_path), "id bigint")
    for batch_id in (2, 9, 10):
        snapshots.replace(spark.range(batch_id), batch_id)
    assert (snapshots.numbers(), snapshots.latest().count()) == ([1, 9, 10], 10)


def test_publish_and_drop_preserve_data_files(spark, space):
    folder = OwnFolder(spark, storage.join(space.folder, "it's 100%"))
    write_parquet(create_df(spark, "a int, b string, c int", (1, "x", 2)), folder)
    before = snapshot_files(folder.path, "*")
    table = publish_external(
        spark, space.database, "t", [("c", "int"), ("a", "int")], folder.path
    )
    assert_rows_equal(spark.table(table.sql_name), [(2, 1)])
    drop_external_table(spark, table)
    drop_external_table(spark, table)
    assert not spark.catalog.tableExists(table.sql_name)
    assert snapshot_files(folder.path, "*") == before


def test_drop_external_table_rejects_managed_table(spark, space):
    spark.range(1).write.saveAsTable(f"{space.database}.t")
    with pytest.raises(RefusedError):
        drop_external_table(spark, describe_table(spark, space.database, "t"))


def test_publish_like_preserves_partitioning_but_not_bucketing(spark, space):
    spark.sql(f"""
        CREATE TABLE {space.database}.t (id int, y int, m string) USING parquet
        PARTITIONED BY (y, m) CLUSTERED BY (id) INTO 4 BUCKETS
    """)
    folder = OwnFolder(spark, space.destination)
    write_parquet(
        create_df(spark, "id int, y int, m string", (1, 2024, "01")), folder, ["y", "m"]
    )
    table = publish_like(spark, space.database, "t", folder.path)
    assert table.partition_keys == ["y", "m"]
    assert "num_buckets" in describe(spark, f"{space.database}.t")
    assert "num_buckets" not in describe(spark, table.sql_name)
    assert_rows_equal(spark.table(table.sql_name), [(1, 2024, "01")])
