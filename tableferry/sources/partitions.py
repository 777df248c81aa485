"""Identify table partitions in the catalog, in directory paths and in SQL predicates.

A partition is a tuple of its key values as strings, with ``None`` for null. An unpartitioned
table has the single partition ``()``. Partition lists are catalog metadata, not data.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.frames import collect_metadata
from tableferry.functions.paths import NULL_PARTITION
from tableferry.functions.sql import literal, quote, type_name
from tableferry.sources.catalog import TableDefinition

Partition = tuple[str | None, ...]


def partition_locations(
    spark: SparkSession, table: TableDefinition
) -> dict[Partition, str]:
    """Map each partition registered in the catalog to its fully qualified location."""
    keys = table.partition_keys
    if not keys:
        return {(): storage.qualify_path(spark, table.location)}
    # SQL returns only one partition location per query and cannot address an int stored as '01'.
    state = spark._jsparkSession.sessionState()
    identifier = state.sqlParser().parseTableIdentifier(table.sql_name)
    entries = state.catalog().listPartitions(
        identifier, spark._jvm.scala.Option.empty()
    )
    # Serialize to JSON to fetch all partitions from the JVM in a single call.
    jackson = spark._jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper()
    mapper.registerModule(jackson.module.scala.DefaultScalaModule())
    root = storage.qualify_path(spark, table.location)
    locations = {}
    for entry in json.loads(mapper.writeValueAsString(entries)):
        values = (entry["spec"][key] for key in keys)
        partition = tuple(
            None if value in ("", NULL_PARTITION) else value for value in values
        )
        path = unquote(entry["storage"]["locationUri"].replace(":///", ":/", 1)).rstrip(
            "/"
        )
        is_qualified = storage.is_within(path, root)
        locations[partition] = (
            path if is_qualified else storage.qualify_path(spark, path)
        )
    return locations


def is_default_location(
    path: str, root: str, keys: Sequence[str], partition: Partition
) -> bool:
    """Return whether ``path`` is the partition's default ``key=value`` directory under ``root``."""
    partition_pattern = "".join(f"/{re.escape(key)}=[^/]+" for key in keys)
    layout_match = re.fullmatch(
        re.escape(root.rstrip("/")) + partition_pattern, path.rstrip("/")
    )
    return bool(layout_match) and (
        not keys or _parse_partition_path(path, len(keys)) == partition
    )


def partition_values_expr(keys: Sequence[str]) -> str:
    """Build a SQL array expression for the partition values a row would be written under."""
    return f"array({', '.join(map(_partition_string_expr, keys))})"


def collect_partitions(df: DataFrame, keys: Sequence[str]) -> list[Partition]:
    """Collect the distinct partitions that ``df`` would be written to."""
    partitions_df = df.selectExpr(partition_values_expr(keys)).distinct()
    return [tuple(row[0]) for row in collect_metadata(partitions_df, "partitions")]


def list_partition_folders(
    spark: SparkSession, root: str, keys: Sequence[str]
) -> dict[Partition, str]:
    """Map each partition found in storage under ``root`` to its directory path."""
    if not keys:
        return {(): root}
    paths = storage.GlobListing(spark, root, *("*=*" for _ in keys)).paths
    return {_parse_partition_path(path, len(keys)): path for path in paths}


def partition_filter(keys: Sequence[str], partitions: Sequence[Partition]) -> str:
    """Build a single ``IN`` predicate that matches ``partitions`` and allows partition pruning."""
    if not partitions:
        return "false"
    concat_args = "".join(
        f", coalesce(hex({_partition_string_expr(key)}), '')" for key in keys
    )
    encoded_partitions = (
        literal("/".join((value or "").encode().hex().upper() for value in partition))
        for partition in partitions
    )
    return f"concat_ws('/'{concat_args}) IN ({', '.join(encoded_partitions)})"


def filter_by_partitions(
    df: DataFrame, keys: Sequence[str], partitions: Sequence[Partition]
) -> DataFrame:
    """Filter to ``partitions``. Typed predicates allow Parquet pushdown on keys stored in files."""
    df = df.filter(partition_filter(keys, partitions))
    for key, values in zip(keys, zip(*partitions, strict=True)):
        sql_type = type_name(df.schema[key].dataType)
        typed_values = ", ".join(
            f"try_cast({literal(v or '')} AS {sql_type})" for v in dict.fromkeys(values)
        )
        null_clause = f" OR {quote(key)} IS NULL" if None in values else ""
        df = df.filter(f"{quote(key)} IN ({typed_values}){null_clause}")
    return df


def partition_clause(keys: Sequence[str], partition: Partition) -> str:
    """Build the DDL ``PARTITION`` clause, or an empty string for an unpartitioned table."""
    pairs = (f"{quote(k)} = {literal(v)}" for k, v in zip(keys, partition, strict=True))
    return f"PARTITION ({', '.join(pairs)})" if keys else ""


def _partition_string_expr(key: str) -> str:
    return f"nullif(cast({quote(key)} AS string), '')"


def _parse_partition_path(path: str, depth: int) -> Partition:
    values = (segment.partition("=")[2] for segment in path.split("/")[-depth:])
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in values
    )
