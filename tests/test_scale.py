"""Scalability tests for query plans and code paths that only large datasets reach."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from random import Random
from unittest import mock

import pytest
from pyspark.sql import Catalog, DataFrame, DataFrameReader

from tableferry import frames, migrate_files, migrate_table
from tableferry.errors import BadLinesError, UnsupportedTableError
from tableferry.operators import joins, keys
from tableferry.operators.checksums import canonical_rows
from tableferry.operators.joins import join_lookup, join_salted
from tableferry.operators.ordering import number_runs
from tableferry.operators.records import ERROR_COLUMN, parse_strict
from tableferry.operators.rejoin import rejoin_broken_lines
from tableferry.operators.verify import verify_partitions
from tableferry.plans.resume import ResumableMigration, migrate_resumably
from tableferry.queries import ledger, migrations, warehouse, warehouse_sql
from tableferry.sinks.parquet import rebalance_partitions
from tableferry.sinks.target import NewTarget
from tableferry.sources import tables
from tableferry.sources.lzo import LzoFolder
from tableferry.sources.partitions import partition_filter, filter_by_partitions
from tableferry.sources.warehouse import read_warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    definition,
    create_df,
    to_local_path,
    create_parquet_table,
    create_text_table,
)
from tests.test_queries import EXACT_REFERENCE_SQL


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_task(df: DataFrame) -> list[int]:
    rows = df.selectExpr("spark_partition_id()", "*").collect()
    return sorted(Counter(row[0] for row in rows).values())


@pytest.fixture
def nothing_is_small(monkeypatch, setting):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 50 END AS key"
    )
    df = spark.range(0, 600, 1, 6).selectExpr(key_expr, "id")
    lookup_df = create_df(
        spark, "key bigint, label string", (0, "hot"), (7, "x"), (None, "y"), (99, "z")
    )
    assert_rows_equal(
        join_lookup(df, lookup_df, "key", 4, how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "anti"])
def test_salted_join_tolerates_wrong_or_missing_key_counts(
    spark, nothing_is_small, how
):
    df = spark.range(0, 600, 1, 6).selectExpr("id % 4 AS key", "id")
    lookup_df = create_df(
        spark, "key bigint, label string", (0, "x"), (0, "y"), (1, "z")
    )
    counts_df = create_df(
        spark, "key bigint, n bigint", (0, 35), (2, 900), (None, 50), (8, 20)
    )
    assert_rows_equal(
        join_salted(df, lookup_df, "key", counts_df, how),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
@pytest.mark.parametrize("words", [3, 1000], ids=["crowded", "sparse"])
def test_lookup_bitmap_has_no_false_negatives(
    spark, nothing_is_small, monkeypatch, key_type, words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    lookup_df = spark.range(-500, 500, 7).selectExpr(f"{key_type}(id) AS id")
    assert_rows_equal(
        join_lookup(spark.range(-500, 500), lookup_df, "id", lookup_df.count(), "semi"),
        lookup_df,
    )


def test_skewed_join_key_is_spread_across_tasks(spark, nothing_is_small):
    df = spark.range(0, 3200, 1, 32).selectExpr("id div 9999 AS key")
    row_counts = count_rows_per_task(
        join_lookup(df, spark.range(5).toDF("key"), "key", 5)
    )
    assert sum(row_counts) == 3200 and row_counts[-1] < 3200 / 3


def test_skewed_partition_is_rebalanced_across_tasks(spark, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 8000, 1, 16).selectExpr("sha1(string(id))", "id div 7900 AS y")
    assert count_rows_per_task(rebalance_partitions(df, ["y"]))[-1] < 8000 / 4


@pytest.mark.parametrize(
    "query",
    [
        ledger.approx_missing_rows,
        ledger.checksum_after_changes,
        ledger.duplicate_keys,
        migrations.merge_changes,
        migrations.migrate_with_quarantine,
        warehouse.duplicate_files,
        warehouse.layout_changes,
        warehouse.raw_checksum,
    ],
    ids=lambda query: query.__name__,
)
def test_results_do_not_depend_on_broadcasts(
    spark, awkward_dir, nothing_is_small, query
):
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, EXACT_REFERENCE_SQL[query]
    )


@pytest.mark.parametrize(
    "choices", [[1], [1, 1, 1, 2, None]], ids=["one run", "many runs"]
)
def test_runs_are_numbered_across_partitions(spark, nothing_is_small, choices):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), position, rng.choice(choices)) for position in range(200)
    ]
    expected = [
        (*row, run_number)
        for _, group_rows in groupby(sorted(rows), lambda row: row[0])
        for run_number, (_, run) in enumerate(
            groupby(group_rows, lambda row: row[2]), start=1
        )
        for row in run
    ]
    input_df = create_df(spark, "name string, place int, value int", *rows)
    assert_rows_equal(
        number_runs(input_df, "name", ["place"], "value", "run_no"), expected
    )


@pytest.mark.parametrize("lines_per_stretch", [1, 2, 7])
def test_records_are_rejoined_across_chunks(spark, awkward_dir, lines_per_stretch):
    export = read_warehouse(spark, awkward_dir)
    table = export.table("crm.tickets")
    records_df = rejoin_broken_lines(
        export.table_lines(table), table, lines_per_stretch
    )
    assert_matches_sql(records_df, awkward_dir, warehouse_sql.REJOINED_TICKETS)


def test_key_discovery_detects_duplicates_across_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    df = create_df(
        spark,
        "a int, b int, c int",
        (None, 1, 1),
        (2, 1, 2),
        (None, 2, 2),
        (None, 2, 2),
    )
    unique_keys_df = keys.discover_unique_keys(df, ["a", "b", "c"])
    assert_rows_equal(unique_keys_df, [("a,b", 2, 3), ("a,c", 2, 3), ("b,c", 2, 3)])


@pytest.fixture
def lines_read(spark, monkeypatch):
    """Return an accumulator counting the lines that successful tasks read from LZO files."""
    line_count = spark.sparkContext.accumulator(0)
    original_lines = LzoFolder.lines

    def count_lines(batches):
        for batch in batches:
            line_count.add(len(batch))
            yield batch

    def read_and_count_lines(*args, **kwargs):
        df = original_lines(*args, **kwargs)
        return df.mapInArrow(count_lines, df.schema)

    monkeypatch.setattr(LzoFolder, "lines", read_and_count_lines)
    return line_count


@pytest.mark.parametrize("from_files", [True, False])
def test_migration_scans_source_once(spark, space, lines_read, from_files):
    table = create_text_table(space, "id int", {"a.lzo": "1\n2\n3"})
    if from_files:
        migrate_files(
            spark, table.location, space.destination, space.database, table.name
        )
    else:
        migrate_table(spark, space.destination, space.database, table.name)
    assert lines_read.value == 3


def test_partition_report_does_not_rescan_source(spark, space, lines_read):
    create_text_table(
        space, "id int, y int", {"y=1/a.lzo": "1\n2", "y=2/a.lzo": "3"}, keys=["y"]
    )
    migration = migrate_table(
        spark, space.destination, space.database, "t", per_partition=True
    )
    assert_rows_equal(
        migration.partition_report().select("y", "source_rows"), [(1, 2), (2, 1)]
    )
    assert lines_read.value == 3


def test_resumable_migration_scans_source_once(spark, space, lines_read):
    create_text_table(
        space, "id int, y int", {"y=1/a.lzo": "1\n2", "y=2/a.lzo": "3"}, keys=["y"]
    )
    migrate_resumably(
        spark, space.destination, space.database, "t", partitions_per_step=1
    )
    assert lines_read.value == 3


def test_bad_lines_abort_write_and_are_still_counted(spark, space, monkeypatch):
    table = create_text_table(
        space, "id int", {"a.lzo": "made-up header\n" + "1\n" * 99, "b.lzo": "x"}
    )
    monkeypatch.setattr(NewTarget, "roll_back", lambda target: None)
    with pytest.raises(BadLinesError, match="2 of 101"):
        migrate_files(
            spark, table.location, space.destination, space.database, table.name
        )
    assert not list(to_local_path(space.destination).glob("*/*.parquet"))


def test_migration_step_lists_only_its_own_partitions(spark, space):
    create_text_table(
        space, "id int, y int", {f"y={y}/a.lzo": "1" for y in range(3)}, keys=["y"]
    )
    migration = ResumableMigration(spark, space.destination, space.database, "t")
    # The first step loads the partition list from the catalog; later steps reuse it.
    migration.copy("y = 2")
    step_partitions = migration.pending()[:1]
    original_load = DataFrameReader.load
    with (
        mock.patch.object(
            DataFrameReader, "load", autospec=True, side_effect=original_load
        ) as mock_load,
        mock.patch.object(Catalog, "recoverPartitions", side_effect=AssertionError),
        mock.patch.object(tables, "partition_locations", side_effect=AssertionError),
    ):
        migration.commit(migration.write(step_partitions))
    listed_paths = {path for call in mock_load.call_args_list for path in call.args[1]}
    assert listed_paths == {f"{space.folder}/t/y=0"}


def test_filter_on_canonical_rows_is_pushed_down(spark, given_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    df = canonical_rows(ledger.read_entries(spark, given_dir)).filter(
        "book_year = 2024"
    )
    assert "EqualTo(book_year,2024)" in get_executed_plan(df) and get_executed_plan(
        df
    ).startswith("*(2) Project")


def test_partition_filter_is_pushed_down_to_unpartitioned_files(spark, given_dir):
    df = ledger.read_entries(spark, given_dir)
    partitions = [("2024", "03"), ("2023", None)]
    filtered_df = filter_by_partitions(df, ledger.MONTH_KEYS, partitions)
    assert "PushedFilters: [In(book_year" in get_executed_plan(filtered_df)
    assert_rows_equal(
        filtered_df, df.filter(partition_filter(ledger.MONTH_KEYS, partitions))
    )


def test_verifies_partitions_beyond_metadata_row_limit(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(frames, "MAX_METADATA_ROWS", 3)
    source_df = spark.range(10).selectExpr("nullif(id, 0) AS y", "id")
    results_df = verify_partitions(source_df, source_df.filter("id != 5"), ["y"])
    assert_rows_equal(
        results_df.select("y", "rows_match"), ((y or None, y != 5) for y in range(10))
    )


@pytest.mark.parametrize(
    "query",
    [ledger.row_checksums, warehouse.apply_table_schema, warehouse.split_fields],
    ids=lambda query: query.__name__,
)
def test_row_level_transformations_do_not_shuffle(spark, given_dir, query):
    assert not re.search(r"\bExchange", get_executed_plan(query(spark, given_dir)))


def test_split_is_evaluated_once_when_filtering_on_error_column(spark, space):
    lines_df = spark.range(1).selectExpr("string(id) AS line_text")
    records_df = parse_strict(
        lines_df, definition(space, "a int, b date, c double"), ","
    )
    assert (
        get_executed_plan(records_df.filter(f"{ERROR_COLUMN} IS NULL")).count("split(")
        == 1
    )


def test_counting_lines_prunes_text_column(spark, given_dir):
    assert "line_text" not in get_executed_plan(
        warehouse.plan_migration(spark, given_dir)
    )


def test_partition_filter_enables_partition_pruning(spark, space):
    table = create_parquet_table(
        space, create_df(spark, "id int, y int", (1, 1), (2, None)), ["y"]
    )
    filtered_df = table.rows().filter(partition_filter(["y"], [(None,)]))
    assert "DataFilters: []" in get_executed_plan(
        filtered_df
    ) and "PartitionFilters: []" not in get_executed_plan(filtered_df)
    assert_rows_equal(filtered_df, [(2, None)])


def test_collect_metadata_raises_over_limit_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_METADATA_ROWS", 3)
    assert len(frames.collect_metadata(spark.range(3), "partitions")) == 3
    with pytest.raises(UnsupportedTableError):
        frames.collect_metadata(spark.range(4), "partitions")


def test_folder_size_task_count_does_not_grow_with_file_count(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "4m")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    file_count = 20 * sc.defaultParallelism
    for index in range(file_count):
        # Dummy content: the files are never opened, so they need not be valid lzop.
        (tmp_path / f"{index}.lzo").write_bytes(b"abc")
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        assert LzoFolder(spark, str(tmp_path)).volume == (
            file_count,
            0,
            3 * file_count,
            3,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= 2 * sc.defaultParallelism
