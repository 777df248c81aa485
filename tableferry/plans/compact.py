"""Compact a table's small Parquet files into fewer, larger files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import MismatchError
from tableferry.frames import materialize
from tableferry.functions.equality import wrapping_sum
from tableferry.functions.sql import quote_all
from tableferry.operators.checksums import partition_digests
from tableferry.operators.joins import join_partition_summaries, join_lookup
from tableferry.sinks.revisions import (
    Revision,
    replace_partitions,
    recover_pending_revision,
)
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.partitions import partition_filter, collect_partitions
from tableferry.storage import OwnFolder

# Each partition's files are split into this many groups so that no single window holds them all.
_FILE_GROUPS = 1024
_FILE_ID_EXPR = "xxhash64(_metadata.file_path) AS _file"


def compact_table(
    spark: SparkSession,
    table: TableDefinition,
    rows_per_file: int,
    *,
    own_folders: Sequence[OwnFolder] = (),
) -> tuple[DataFrame, Revision]:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows.

    Partitions that are already compact are skipped. The report contains each partition's
    ``files_before``, plus ``files_after``, ``row_count`` and ``checksum`` read back afterwards.
    """
    keys = table.partition_keys
    recover_pending_revision(spark, table)
    rows = spark.table(table.sql_name).selectExpr(
        "*", _FILE_ID_EXPR, "_metadata.row_index AS _row"
    )
    files = materialize(
        rows.groupBy(*quote_all(keys), "_file").agg(F.expr("count(*) AS _rows"))
    )
    stats_before = files.groupBy(quote_all(keys)).agg(
        F.expr("count(*) AS files_before"),
        F.expr("sum(_rows) AS rows_before"),
        F.expr(f"ceil(sum(_rows) / {rows_per_file}) AS files_needed"),
        F.expr("max(_rows) AS largest_file"),
    )
    to_compact = stats_before.filter(
        f"files_before > files_needed OR largest_file > {rows_per_file}"
    )
    partitions = collect_partitions(to_compact, keys)
    num_old_files, num_new_files = to_compact.selectExpr(
        "sum(files_before)", "sum(files_needed)"
    ).first()

    # Derive each row's position in its partition from its file's offset to avoid sorting rows. A
    # partition's new files go to consecutive tasks, so large partitions are written in parallel.
    needs_compaction = partition_filter(keys, partitions)
    offsets = _compute_file_offsets(files.filter(needs_compaction), keys)
    first_task_id = f"hash({', '.join(quote_all(keys))}) >>> 1" if keys else "0"
    task_id = F.expr(f"int(({first_task_id}) + (_offset + _row) div {rows_per_file})")
    with_offsets = join_lookup(
        rows.filter(needs_compaction), offsets, "_file", num_old_files or 0
    )
    repartitioned = with_offsets.repartitionById(num_new_files or 1, task_id)
    revision = replace_partitions(
        table,
        partitions,
        repartitioned,
        own_folders=own_folders,
        max_rows_per_file=rows_per_file,
        keeps_rows=True,
    )

    report = materialize(
        join_partition_summaries(
            stats_before, _compute_partition_stats(spark, table), keys
        )
    )
    if mismatch := report.filter("NOT rows_before <=> row_count").first():
        raise MismatchError(f"a partition of {table.full_name} changed: {mismatch}")
    columns = [*quote_all(keys), "files_before", "files_after", "row_count", "checksum"]
    return report.selectExpr(*columns), revision


def _compute_file_offsets(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the starting row offset of each ``_file`` within its partition."""
    files = files.selectExpr(
        "_file",
        "_rows",
        f"struct({', '.join(['0', *quote_all(keys)])}) AS _partition",
        f"pmod(_file, {_FILE_GROUPS}) AS _group",
    )
    group_offsets = (
        files.groupBy("_partition", "_group")
        .agg(F.expr("sum(_rows) AS _rows"))
        .selectExpr(
            "_partition",
            "_group",
            "sum(_rows) OVER (PARTITION BY _partition ORDER BY _group) - _rows AS _start",
        )
    )
    offset_in_group = (
        "sum(_rows) OVER (PARTITION BY _partition, _group ORDER BY _file) - _rows"
    )
    return files.join(group_offsets, ["_partition", "_group"]).selectExpr(
        "_file", f"_start + {offset_in_group} AS _offset"
    )


def _compute_partition_stats(spark: SparkSession, table: TableDefinition) -> DataFrame:
    keys = table.partition_keys
    rows = spark.table(table.sql_name).selectExpr("*", _FILE_ID_EXPR)
    return (
        partition_digests(rows, [*keys, "_file"], table.column_names)
        .groupBy(quote_all(keys))
        .agg(
            F.expr("count(*) AS files_after"),
            F.expr("sum(`rows`) AS row_count"),
            F.expr(
                f"if(count(checksum) > 0, {wrapping_sum('checksum', 64)}, NULL) AS checksum"
            ),
        )
    )
