"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.operators.checksums import row_checksums
from tableferry.operators.joins import join_lookup
from tableferry.queries.ledger import ENTRY_KEY, read_entries
from tableferry.queries.migrations import write_partitioned_by_year
from tableferry.queries.workspace import Workspace, table_path
from tableferry.sources.warehouse import SCHEMAS, read_warehouse
from tableferry.streaming import changes, lines, reconcile
from tableferry.streaming.runs import stream_parquet

ENTRY_SCHEMA = (
    "entry_id bigint, account_id bigint, branch string, channel tinyint, terminal smallint,"
    " quantity int, amount decimal(14,2), fx_rate double, risk float, settled boolean,"
    " value_date date, posted_at timestamp_ntz, payee string, memo string,"
    " book_year int, book_month string"
)
CHANGE_SCHEMA = (
    f"change_id bigint, change_kind string, changed_at timestamp_ntz, {ENTRY_SCHEMA}"
)


def stream_migrate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page hits into a table, verify it against all source lines, and return its rows."""
    workspace = Workspace(spark)
    warehouse = read_warehouse(spark, data_dir)
    source = warehouse.table("web.page_hits")
    query, target = lines.stream_migrate_files(
        _read_line_stream(spark, data_dir),
        warehouse,
        source,
        workspace.destination,
        database=workspace.database,
    )
    query.awaitTermination()
    target.verify(warehouse.table_lines(source))
    return target.rows()


def stream_raw_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw line stream into line counts and checksums per table and day."""
    query, totals = lines.stream_raw_checksums(
        _read_line_stream(spark, data_dir),
        read_warehouse(spark, data_dir),
        storage.new_scratch_path(spark, "totals"),
    )
    query.awaitTermination()
    return totals.latest()


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change stream into the ledger table and report each changed key's final state."""
    workspace = Workspace(spark)
    entries_df = read_entries(spark, data_dir)
    target = write_partitioned_by_year(workspace, entries_df)
    change_stream = stream_parquet(
        spark, table_path(data_dir, "ledger_changes"), CHANGE_SCHEMA
    )
    state_folder = storage.join(workspace.folder, "changes")
    _, change_log = changes.stream_apply_changes(
        change_stream,
        target.table,
        ENTRY_KEY,
        state_folder,
        own_folders=[target.folder],
    )

    applied_df = change_log.last_applied()
    changed_df = join_lookup(
        target.rows(), applied_df, ENTRY_KEY, applied_df.count(), "semi"
    )
    target_stats_df = (
        row_checksums(changed_df, entries_df.columns)
        .groupBy(ENTRY_KEY)
        .agg(F.expr("count(*) AS target_rows"), F.expr("max(checksum) AS row_checksum"))
    )
    return applied_df.join(target_stats_df, ENTRY_KEY, "left").fillna(
        0, ["target_rows"]
    )


def stream_verify_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger stream with its copy and return the unmatched rows."""
    source_stream, copy_stream = (
        stream_parquet(spark, table_path(data_dir, name), ENTRY_SCHEMA)
        for name in ("ledger_entries", "ledger_copy")
    )
    state_folder = storage.new_scratch_path(spark, "unmatched")
    query, state = reconcile.stream_verify_copy(
        source_stream, copy_stream, ENTRY_KEY, state_folder
    )
    query.awaitTermination()
    return state.unmatched()


def _read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "raw_lines"), SCHEMAS["raw_lines"]
    )
