"""Export text tables so they can be profiled repeatedly without being decoded again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.errors import UnsupportedTableError
from tableferry.frames import local_frame, union_all
from tableferry.functions.paths import relative_path
from tableferry.functions.sql import literal, type_name
from tableferry.operators.records import require_delimited_text
from tableferry.sinks.parquet import write_parquet
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.lzo import LzoFolder, add_line_numbers
from tableferry.sources.warehouse import SCHEMAS, Warehouse, read_warehouse
from tableferry.storage import OwnFolder

NOT_TEXT_REASON = "it is not a text table"

_MODIFIED_AT_EXPR = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def export_warehouse(
    spark: SparkSession, tables: Sequence[TableDefinition], output_dir: str
) -> Warehouse:
    """Export the definitions, file listings and numbered lines of LZO text tables.

    Every non-hidden file is listed, but only data files are read. The file system provides only a
    modification time, which is used for both ``written_at`` and ``arrived_at``. The new
    ``output_dir`` is published atomically.
    """
    for table in tables:
        require_delimited_text(table)
    storage.require_path_absent(spark, output_dir)
    staging_path = storage.unique_name(
        f"{storage.qualify_path(spark, output_dir)}_draft"
    )
    with OwnFolder(spark, staging_path) as staging:
        datasets = {
            "catalog_tables": _build_catalog_tables(spark, tables),
            "catalog_columns": _build_catalog_columns(spark, tables),
            "raw_files": _list_files(spark, tables).hint("rebalance"),
            "raw_lines": _read_lines(spark, tables),
        }
        for name, df in datasets.items():
            write_parquet(
                df, OwnFolder(spark, storage.join(staging.path, f"{name}.parquet"))
            )
        files = read_warehouse(spark, staging.path).files
        if collision := files.groupBy("file_id").count().filter("count > 1").first():
            raise UnsupportedTableError(
                f"two file names have the same hash, {collision.file_id}"
            )
        staging.move_to(output_dir)
    return read_warehouse(spark, output_dir)


def get_unsupported_reason(spark: SparkSession, table: TableDefinition) -> str | None:
    """Return the reason a table's lines cannot be exported, or ``None`` if they can."""
    if not table.is_text:
        return NOT_TEXT_REASON
    if table.own_format:
        return f"it declares {table.own_format}"
    return (
        None if storage.exists(spark, table.location) else "its folder does not exist"
    )


def _build_catalog_tables(
    spark: SparkSession, tables: Sequence[TableDefinition]
) -> DataFrame:
    rows = (
        (t.full_name, t.location, t.text_format.delimiter, t.comment) for t in tables
    )
    return local_frame(spark, rows, SCHEMAS["catalog_tables"])


def _build_catalog_columns(
    spark: SparkSession, tables: Sequence[TableDefinition]
) -> DataFrame:
    rows = (
        (
            table.full_name,
            position,
            c.name,
            type_name(c.data_type),
            c.comment,
            c.is_partition,
        )
        for table in tables
        for position, c in enumerate(table.columns, start=1)
    )
    return local_frame(spark, rows, SCHEMAS["catalog_columns"])


def _list_files(spark: SparkSession, tables: Sequence[TableDefinition]) -> DataFrame:
    listings = [local_frame(spark, [], SCHEMAS["raw_files"])]
    for table in (t for t in tables if storage.exists(spark, t.location)):
        root = storage.qualify_path(spark, table.location)
        files = spark.read.load(
            storage.escape_glob(root), "binaryFile", recursiveFileLookup=True
        )
        file_name = relative_path("_metadata.file_path", root)
        columns = (_file_id_expr(table, file_name), literal(table.full_name), file_name)
        listings.append(
            files.selectExpr(*columns, _MODIFIED_AT_EXPR, _MODIFIED_AT_EXPR)
        )
    return union_all(listings)


def _read_lines(spark: SparkSession, tables: Sequence[TableDefinition]) -> DataFrame:
    scans = [local_frame(spark, [], "file_id bigint, line_text string")]
    for table in tables:
        lzo_folder = LzoFolder(spark, table.location, table.partition_keys)
        if lzo_folder.volume.files:
            lines = lzo_folder.located_lines()
            scans.append(
                lines.selectExpr(_file_id_expr(table, "_file_path"), "line_text")
            )
    return add_line_numbers(union_all(scans), "file_id").select(
        "file_id", "line_no", "line_text"
    )


def _file_id_expr(table: TableDefinition, file_name: str) -> str:
    """Build a hash-based file ID, so the listing and the lines share IDs without a join."""
    return f"xxhash64({literal(table.full_name)}, {file_name})"
