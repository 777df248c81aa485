"""Metadata-only catalog operations on existing files. No file is copied, rewritten or deleted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import TimestampType

from tableferry import storage
from tableferry.errors import RefusedError
from tableferry.functions.sql import literal, quote, quote_all, type_name
from tableferry.sinks.swaps import recover_pending_swaps
from tableferry.sources import catalog
from tableferry.sources.catalog import ColumnDefinition, TableDefinition
from tableferry.sources.partitions import Partition, partition_clause

TARGET_SUFFIX = "_snappy"


def build_target_definition(
    source: TableDefinition, destination: str
) -> TableDefinition:
    """Derive the ``<table>_snappy`` definition from ``source``.

    The target is located at ``<destination>/<table>_snappy``.
    """
    name = source.name + TARGET_SUFFIX
    location = storage.join(destination, name)
    return replace(
        source, name=name, location=location, text_format=None, own_format=None
    )


def create_table(spark: SparkSession, table: TableDefinition) -> None:
    """Create an external Parquet table without registering partitions. Fail if it already exists.

    Bucketing is never declared: the files are not bucketed, and readers would trust the metadata.
    """
    clauses = [
        f"CREATE EXTERNAL TABLE {table.sql_name} ({_build_columns_ddl(table)}) USING parquet"
    ]
    if table.partition_keys:
        clauses.append(f"PARTITIONED BY ({', '.join(quote_all(table.partition_keys))})")
    if table.comment is not None:
        clauses.append(f"COMMENT {literal(table.comment)}")
    clauses.append(f"LOCATION {literal(storage.qualify_path(spark, table.location))}")
    clauses.append("TBLPROPERTIES ('parquet.compression' = 'SNAPPY')")
    spark.sql(" ".join(clauses))


def recover_partitions(spark: SparkSession, table: TableDefinition) -> None:
    """Discover and register partition folders. Until then, a partitioned table reads as empty."""
    if table.partition_keys:
        spark.catalog.recoverPartitions(table.sql_name)


def add_partitions(
    spark: SparkSession, table: TableDefinition, partitions: Sequence[Partition]
) -> None:
    """Register partitions at their default locations without listing other folders."""
    if clauses := " ".join(
        partition_clause(table.partition_keys, p) for p in partitions
    ):
        spark.sql(f"ALTER TABLE {table.sql_name} ADD IF NOT EXISTS {clauses}")


def drop_partitions(
    spark: SparkSession, table: TableDefinition, partitions: Sequence[Partition]
) -> None:
    """Drop partitions of an external table from the catalog."""
    if clauses := ", ".join(
        partition_clause(table.partition_keys, p) for p in partitions
    ):
        require_external(spark, table)
        spark.sql(f"ALTER TABLE {table.sql_name} DROP IF EXISTS {clauses}")


def require_external(spark: SparkSession, table: TableDefinition) -> None:
    """Raise unless the table is external, since DDL can move or delete a managed table's files."""
    if catalog.describe(spark, table.sql_name)["type"] != "EXTERNAL":
        raise RefusedError(f"{table.full_name} is not an external table")


def publish(spark: SparkSession, table: TableDefinition) -> TableDefinition:
    """Register the Parquet files at the table's location, including all partitions.

    Any file swap left pending by an interrupted job is completed first.
    """
    recover_pending_swaps(spark, table.location)
    create_table(spark, table)
    recover_partitions(spark, table)
    return table


def publish_like(
    spark: SparkSession, database: str, table: str, location: str
) -> TableDefinition:
    """Register ``location`` as ``<table>_snappy``, based on the source table's definition.

    Columns, comments and partition keys are copied. The returned definition lists the
    ``partition_keys`` in order.
    """
    source = catalog.describe_table(spark, database, table)
    return publish(
        spark, replace(build_target_definition(source, location), location=location)
    )


def publish_external(
    spark: SparkSession,
    database: str,
    table: str,
    columns: Iterable[tuple[str, str]],
    location: str,
) -> TableDefinition:
    """Register ``location`` as ``<table>_snappy`` with (name, type) columns resolved by name."""
    column_defs = tuple(
        ColumnDefinition(name, catalog.parse_type(data_type))
        for name, data_type in columns
    )
    return publish(
        spark, TableDefinition(database, table + TARGET_SUFFIX, column_defs, location)
    )


def drop_external_table(spark: SparkSession, table: TableDefinition) -> None:
    """Drop an external table if it exists. Reject managed tables, whose files would be deleted."""
    if not spark.catalog.tableExists(table.sql_name):
        return
    require_external(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table.sql_name}")


def define_text_table(spark: SparkSession, table: TableDefinition) -> TableDefinition:
    """Create a table over a folder of LZO text files that has no metastore entry.

    Without Hive support, Spark only accepts Hive's row format in ``CREATE TABLE LIKE``, so the
    schema is copied from a temporary template table.
    """
    text_format = table.text_format
    # Hive uses ``timestamp`` for timestamps without a time zone.
    template = replace(
        table.with_times_as(TimestampType()), name=storage.unique_name("template")
    )
    create_table(spark, template)
    try:
        spark.sql(f"""
            CREATE TABLE {table.sql_name} LIKE {template.sql_name}
            ROW FORMAT SERDE '{catalog.TEXT_SERDE}' WITH SERDEPROPERTIES (
                'field.delim' = {literal(text_format.delimiter)},
                'collection.delim' = {literal(text_format.item_separator)},
                'mapkey.delim' = {literal(text_format.key_separator)},
                'serialization.null.format' = {literal(text_format.null_marker)}
            )
            STORED AS INPUTFORMAT '{catalog.LZO_INPUT_FORMAT}'
                OUTPUTFORMAT '{catalog.TEXT_OUTPUT_FORMAT}'
            LOCATION {literal(storage.qualify_path(spark, table.location))}
        """)
    finally:
        spark.sql(f"DROP TABLE {template.sql_name}")
    if table.comment is not None:
        spark.sql(f"COMMENT ON TABLE {table.sql_name} IS {literal(table.comment)}")
    if storage.exists(spark, table.location):
        recover_partitions(spark, table)
    return table


def _build_columns_ddl(table: TableDefinition) -> str:
    return ", ".join(
        f"{quote(column.name)} {type_name(column.data_type)}"
        + ("" if column.comment is None else f" COMMENT {literal(column.comment)}")
        for column in table.columns
    )
