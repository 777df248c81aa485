"""Warehouse file inventory: the migration plan, skipped files and duplicate files."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import local_frame, materialize
from tableferry.functions.equality import wrapping_sum
from tableferry.functions.sql import zero_if_null
from tableferry.operators.joins import join_lookup
from tableferry.sinks.publish import build_target_definition
from tableferry.sources.warehouse import Warehouse


def plan_migration(warehouse: Warehouse, destination: str) -> DataFrame:
    """Build a dry-run plan of each table's target, strategy, volume and location conflicts."""
    targets = [
        build_target_definition(table, destination) for table in warehouse.tables
    ]
    location_counts = Counter(target.location for target in targets)
    plan_df = local_frame(
        warehouse.spark,
        (
            (
                table.full_name,
                target.full_name,
                target.location,
                location_counts[target.location] > 1,
                ",".join(table.partition_keys) or None,
                "either" if table.is_flat else "catalog",
                len(table.columns),
            )
            for table, target in zip(warehouse.tables, targets, strict=True)
        ),
        "table_name string, target_name string, target_folder string, folder_clash boolean,"
        " partition_keys string, strategy string, column_count int",
    )
    volumes_df = (
        warehouse.data_files()
        .join(_line_counts(warehouse), "file_id", "left")
        .groupBy("table_name")
        .agg(
            F.expr("count(*) AS data_files"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("max(line_count) AS largest_file_lines"),
        )
    )
    return plan_df.join(volumes_df, "table_name", "left").selectExpr(
        *plan_df.columns,
        *zero_if_null("data_files", "line_count", "largest_file_lines"),
    )


def skipped_files(warehouse: Warehouse) -> DataFrame:
    """Return the non-empty files that are not data files, each with its skip ``reason``."""
    return (
        warehouse.classified_files()
        .filter("skip_reason IS NOT NULL")
        .join(_line_counts(warehouse), "file_id")
        .selectExpr(
            "file_id", "table_name", "file_name", "skip_reason AS reason", "line_count"
        )
    )


def duplicate_files(warehouse: Warehouse) -> DataFrame:
    """Find data files that duplicate an earlier file of the same table, ignoring line order.

    A file's fingerprint is its line count and three 64-bit sums of differently seeded line hashes.
    Sums account for repeated lines and are order-independent, so a file's lines never need to be
    shuffled to one task.
    """
    seeds = (1, 2, 3)
    sums_sql = ", ".join(wrapping_sum(f"hash_{seed}", 64) for seed in seeds)
    hash_exprs = (f"xxhash64({seed}, line_text) AS hash_{seed}" for seed in seeds)
    fingerprints_df = materialize(
        warehouse.lines.selectExpr("file_id", *hash_exprs)
        .groupBy("file_id")
        .agg(F.expr("count(*) AS line_count"), F.expr(f"array({sums_sql}) AS sums"))
        .join(warehouse.data_files(), "file_id")
        .selectExpr(
            "file_id", "arrived_at", "struct(table_name, line_count, sums) AS content"
        )
    )
    originals_df = (
        fingerprints_df.groupBy("content")
        .agg(
            F.expr("min(struct(arrived_at, file_id)).file_id AS original_file_id"),
            F.expr("count(*) AS deliveries"),
        )
        .filter("deliveries > 1")
    )
    return (
        join_lookup(fingerprints_df, originals_df, "content", warehouse.file_count // 2)
        .filter("file_id != original_file_id")
        .selectExpr(
            "file_id", "content.table_name", "original_file_id", "content.line_count"
        )
    )


def _line_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.lines.groupBy("file_id").agg(F.expr("count(*) AS line_count"))
