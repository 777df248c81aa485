"""Read catalog tables as DataFrames."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.errors import NoInputError
from tableferry.frames import collect_metadata, local_frame, union_all
from tableferry.functions.sql import literal, quote, quote_all
from tableferry.operators.records import cast_partition_values, parse_lenient
from tableferry.sources.catalog import TableDefinition, describe, describe_table
from tableferry.sources.codec import lzo_reader, register_codec
from tableferry.sources.lzo import LzoFolder
from tableferry.sources.partitions import (
    Partition,
    partition_filter,
    is_default_location,
    list_partition_folders,
    partition_locations,
    partition_values_expr,
    collect_partitions,
)

PREVIEW_ROWS = 10


def scan_table(
    spark: SparkSession, database: str, table: str, own_reader: bool = False
) -> DataFrame:
    """Read an entire catalog table, with its columns in catalog order.

    ``own_reader`` forces the table's declared reader, even for plain delimited text.
    """
    return read_table(spark, describe_table(spark, database, table, own_reader))


def read_table(
    spark: SparkSession, table: TableDefinition, predicate: str | None = None
) -> DataFrame:
    """Read a table from its definition, optionally filtering partitions by ``predicate``.

    LZO text is parsed and cast with Spark expressions according to the definition, so it needs
    neither Hive's reader nor a native LZO library. Other formats use their declared reader. A
    missing directory raises an error instead of being treated as an empty table.
    """
    if table.text_format is None:
        if table.location:
            _require_folders(
                spark, table, _get_catalog_partition_locations(spark, table)
            )
        register_codec(spark)
        df = lzo_reader(spark).table(table.sql_name)
        return df.filter(predicate) if predicate else df
    locations = None
    if predicate and table.partition_keys:
        matches = get_text_partition_paths(spark, table, predicate).values()
        locations = {
            partition: path
            for variants in matches
            for partition, path in variants.items()
        }
    return parse_lenient(table_lines(spark, table, locations), table)


def table_lines(
    spark: SparkSession,
    table: TableDefinition,
    locations: Mapping[Partition, str] | None = None,
) -> DataFrame:
    """Read ``line_text`` and partition values from an LZO text table, or only from ``locations``.

    The catalog is the source of truth for partitions and their locations. Partitions in their
    default location share one scan, while each custom location is scanned separately.
    """
    keys = table.partition_keys
    root = storage.qualify_path(spark, table.location)
    columns = ["line_text", *quote_all(keys)]
    is_full_scan = locations is None
    locations = partition_locations(spark, table) if is_full_scan else locations
    _require_folders(spark, table, locations, is_full_scan)

    scans, default_locations = [], {}
    for partition, path in locations.items():
        if is_default_location(path, root, keys, partition):
            default_locations[partition] = path
        elif (custom_folder := LzoFolder(spark, path)).volume.files:
            partition_exprs = (f"string({literal(value)})" for value in partition)
            scans.append(
                custom_folder.lines().selectExpr("line_text", *partition_exprs)
            )
    folder = LzoFolder(
        spark, root, keys, None if is_full_scan else list(default_locations.values())
    )
    if default_locations and folder.volume.files:
        scans.append(
            folder.lines(partition_filter(keys, list(default_locations))).selectExpr(
                *columns
            )
        )
    if not scans:
        return local_frame(
            spark, [], ", ".join(f"{column} string" for column in columns)
        )
    return union_all(scans).toDF("line_text", *keys)


def list_table_partitions(
    spark: SparkSession, table: TableDefinition, predicate: str = "true"
) -> list[Partition]:
    """List the partitions matching ``predicate`` without reading any non-partition columns."""
    if table.text_format is not None:
        return list(get_text_partition_paths(spark, table, predicate))
    return collect_partitions(read_table(spark, table, predicate), table.partition_keys)


def get_text_partition_paths(
    spark: SparkSession, table: TableDefinition, predicate: str = "true"
) -> dict[Partition, dict[Partition, str]]:
    """Map each matching partition to its raw catalog values (e.g. '1', '01') and their paths."""
    locations = partition_locations(spark, table)
    keys = table.partition_keys
    matching_df = (
        local_frame(spark, zip(locations), "_spelling array<string>")
        .selectExpr(
            "*", *(f"_spelling[{i}] AS {quote(key)}" for i, key in enumerate(keys))
        )
        .selectExpr("_spelling", *cast_partition_values(table))
        .filter(predicate)
        .selectExpr(partition_values_expr(keys), "_spelling")
    )
    paths_by_partition = defaultdict(dict)
    for partition, raw_values in (
        map(tuple, row) for row in collect_metadata(matching_df, "partitions")
    ):
        paths_by_partition[partition][raw_values] = locations[raw_values]
    return dict(paths_by_partition)


def preview_table(
    spark: SparkSession, table: TableDefinition, row_count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``row_count`` arbitrary rows as an inexpensive preview."""
    return read_table(spark, table).limit(row_count)


def _get_catalog_partition_locations(
    spark: SparkSession, table: TableDefinition
) -> dict[Partition, str]:
    """Return catalog partition locations, or an empty dict if Spark uses partition discovery."""
    if table.partition_keys and describe(spark, table.sql_name).get(
        "partition_provider"
    ):
        return partition_locations(spark, table)
    return {}


def _require_folders(
    spark: SparkSession,
    table: TableDefinition,
    locations: Mapping[Partition, str],
    is_full_scan: bool = True,
) -> None:
    """Raise if a directory is missing. For a full scan, one listing covers most partitions."""
    paths = set(locations.values())
    if is_full_scan and paths:
        paths -= set(
            list_partition_folders(spark, table.location, table.partition_keys).values()
        )
    for path in (table.location, *sorted(paths)):
        if not storage.exists(spark, path):
            raise NoInputError(
                f"folder {path} of table {table.full_name} does not exist"
            )
