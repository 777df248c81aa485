"""Queries that write, publish and migrate the input tables, each in an isolated workspace."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.errors import MismatchError
from tableferry.frames import local_frame
from tableferry.operators.records import parse_lenient
from tableferry.operators.rejoin import rejoin_broken_lines
from tableferry.operators.sides import normalize_map_columns
from tableferry.plans import footprint, merge, migrate, quarantine, restore
from tableferry.queries.ledger import ENTRY_KEY, read_entries
from tableferry.queries.workspace import Workspace, load
from tableferry.sinks import publish
from tableferry.sinks.parquet import rebalance_partitions, write_parquet
from tableferry.sinks.target import NewTarget, get_target_state, write_table
from tableferry.sources import catalog, tables
from tableferry.sources.warehouse import read_warehouse
from tableferry.storage import OwnFolder

PUBLISHED_COLUMNS = ("entry_id", "payee", "amount", "posted_at")


def migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the ledger as an unpartitioned catalog table and return the validation report."""
    workspace = Workspace(spark)
    source = workspace.register(data_dir, "ledger_entries")
    migration = migrate.migrate_table(
        spark, workspace.destination, source.database, source.name
    )
    return migration.report().drop("raw_checksum")


def migrate_nested_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the device table and read the target back, normalizing maps to sorted entries."""
    workspace = Workspace(spark)
    source = workspace.register(data_dir, "device_profiles")
    migration = migrate.migrate_table(
        spark, workspace.destination, source.database, source.name
    )
    return normalize_map_columns(migration.target.rows())


def migrate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to migrate the ledger partitioned by branch and report the resulting state.

    A partition path cannot represent an empty string, so an empty branch triggers a rollback.
    """
    workspace = Workspace(spark)
    source = workspace.register(data_dir, "ledger_entries")
    try:
        migration = migrate.migrate_table(
            spark,
            workspace.destination,
            source.database,
            source.name,
            partition_by=["branch"],
        )
        status, expected, actual = (
            "migrated",
            migration.source_digest,
            migration.target_digest,
        )
    except MismatchError as mismatch:
        status, expected, actual = "rolled_back", mismatch.expected, mismatch.found
    metrics = (expected.row_count, actual.row_count, expected.checksum, actual.checksum)
    state = get_target_state(
        spark, publish.build_target_definition(source, workspace.destination)
    )
    return local_frame(
        spark,
        [(status, *metrics, *state, tables.read_table(spark, source).count())],
        "status string, source_rows bigint, target_rows bigint, source_checksum bigint,"
        " target_checksum bigint, table_exists boolean, folder_exists boolean,"
        " source_rows_after bigint",
    )


def migrate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate valid shipment lines and return quarantined lines with the target row count."""
    workspace = Workspace(spark)
    warehouse = read_warehouse(spark, data_dir)
    source = warehouse.table("ops.shipments")
    _, validation = quarantine.migrate_with_quarantine(
        warehouse.table_lines(source),
        replace(source, database=workspace.database),
        workspace.destination,
    )
    return validation.quarantine.selectExpr(
        "*", f"{validation.good_rows}L AS target_rows"
    )


def migrate_rejoined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble and migrate multiline tickets, keeping line breaks, then read the target back."""
    workspace = Workspace(spark)
    warehouse = read_warehouse(spark, data_dir)
    source = warehouse.table("crm.tickets")
    records = rejoin_broken_lines(warehouse.table_lines(source), source)
    target, _ = quarantine.migrate_with_quarantine(
        records.selectExpr("file_id", "line_no", "record_text AS line_text"),
        replace(source, database=workspace.database),
        workspace.destination,
    )
    return target.rows()


def audit_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the ledger and report each column's codec and size from the Parquet footers."""
    workspace = Workspace(spark)
    source = workspace.register(data_dir, "ledger_entries")
    migration = migrate.migrate_table(
        spark,
        workspace.destination,
        source.database,
        source.name,
        gate="fingerprint",
        preview_rows=0,
    )
    return footprint.audit_parquet_files(spark, migration.target.table)


def write_partitioned_by_year(workspace: Workspace, df: DataFrame) -> NewTarget:
    """Write the ledger partitioned by year. There are too few years to justify a shuffle."""
    return write_table(
        df, workspace.target_for("ledger_entries", df, ["book_year"]), gather=False
    )


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by year, merge its change log and read the full target back."""
    df = read_entries(spark, data_dir)
    target = write_partitioned_by_year(Workspace(spark), df)
    cdc_df = load(spark, data_dir, "ledger_changes")
    merge.merge_changes(cdc_df, target.table, ENTRY_KEY, own_folders=[target.folder])
    return target.rows().select(*df.columns)


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as a table and read ten rows through the catalog."""
    df = read_entries(spark, data_dir)
    target = write_table(df, Workspace(spark).target_for("ledger_entries", df))
    return tables.preview_table(spark, target.table)


def restore_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the ledger to pipe-delimited text and return its lines and quarantined rows."""
    workspace = Workspace(spark)
    source = workspace.register(data_dir, "ledger_entries")
    table_args = (workspace.destination, source.database, source.name)
    restored = restore.restore_text_table(spark, *table_args, delimiter="|")
    lines = tables.table_lines(spark, restored.target.table).selectExpr(
        f"bigint(substring_index(line_text, '|', 1)) AS {ENTRY_KEY}", "line_text"
    )
    quarantined_df = restored.quarantine.select(
        f"row.{ENTRY_KEY}", "col_name", "reason"
    )
    return lines.unionByName(quarantined_df, allowMissingColumns=True)


def publish_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish four ledger columns as an external table whose files persist after it is dropped."""
    workspace = Workspace(spark)
    df = read_entries(spark, data_dir)
    folder = OwnFolder(
        spark, storage.join(workspace.destination, "ledger_entries_snappy")
    )
    write_parquet(df, folder)
    columns = df.select(*PUBLISHED_COLUMNS).dtypes
    publish_args = (spark, workspace.database, "ledger_entries", columns, folder.path)
    publish.drop_external_table(spark, publish.publish_external(*publish_args))
    return tables.read_table(spark, publish.publish_external(*publish_args))


def publish_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish invoice Parquet files using the text table's definition and list the new columns."""
    workspace = Workspace(spark)
    warehouse = read_warehouse(spark, data_dir)
    source = warehouse.table("fin.invoices")
    path = storage.join(workspace.folder, source.name)
    publish.define_text_table(
        spark, replace(source, database=workspace.database, location=path)
    )
    df = parse_lenient(warehouse.table_lines(source), source)
    partition_keys = source.partition_keys
    folder = OwnFolder(
        spark, publish.build_target_definition(source, workspace.destination).location
    )
    write_parquet(rebalance_partitions(df, partition_keys), folder, partition_keys)

    table_name = publish.publish_like(
        spark, workspace.database, source.name, folder.path
    ).name
    table = catalog.describe_table(spark, workspace.database, table_name)
    is_bucketed = "num_buckets" in catalog.describe(spark, table.sql_name)
    table_info = (table.comment, is_bucketed, tables.read_table(spark, table).count())
    return local_frame(
        spark,
        (
            (
                position,
                c.name,
                c.data_type.simpleString(),
                c.comment,
                c.is_partition,
                *table_info,
            )
            for position, c in enumerate(table.columns, start=1)
        ),
        "col_position int, col_name string, data_type string, col_comment string,"
        " is_partition boolean, table_comment string, is_bucketed boolean, row_count bigint",
    )
