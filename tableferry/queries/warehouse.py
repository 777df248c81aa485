"""Read-only queries that parse and profile the exported text warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import (
    attribution,
    field_profiles,
    inventory,
    line_profiles,
    outliers,
    records,
    rejoin,
    type_profiles,
)
from tableferry.sources.warehouse import read_warehouse

LINE_KEYS = ("file_id", "line_no")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every data line into fields using its table's delimiter."""
    lines_df = read_warehouse(spark, data_dir).data_lines("table_name", "pattern")
    fields_df = records.split_fields(lines_df, "pattern")
    return fields_df.select(*LINE_KEYS, "table_name", "fields", "field_count")


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split meter readings into fields and normalize missing values to null."""
    warehouse = read_warehouse(spark, data_dir)
    table = warehouse.table("ops.meter_readings")
    normalized_df = records.normalize_nulls(
        warehouse.table_lines(table), table.text_format.delimiter
    )
    return normalized_df.drop("line_text")


def apply_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shipment lines using the catalog schema and flag malformed records."""
    warehouse = read_warehouse(spark, data_dir)
    table = warehouse.table("ops.shipments")
    lines_df = warehouse.table_lines(table)
    return records.apply_table_schema(
        lines_df, table, table.text_format.delimiter, keep=LINE_KEYS
    )


def rejoin_broken_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline help desk tickets into single records."""
    warehouse = read_warehouse(spark, data_dir)
    table = warehouse.table("crm.tickets")
    return rejoin.rejoin_broken_lines(warehouse.table_lines(table), table)


def raw_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count and checksum of each table's raw text."""
    return line_profiles.raw_checksums(read_warehouse(spark, data_dir))


def plan_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan for migrating all tables to ``/migrated/``."""
    return inventory.plan_migration(read_warehouse(spark, data_dir), "/migrated/")


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a migration would skip."""
    return inventory.skipped_files(read_warehouse(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery."""
    return inventory.duplicate_files(read_warehouse(spark, data_dir))


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter from its contents."""
    return line_profiles.detect_delimiters(read_warehouse(spark, data_dir))


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes over time in the field count of each table's files."""
    return line_profiles.layout_changes(read_warehouse(spark, data_dir))


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with encoding errors or non-printable characters per table."""
    return line_profiles.encoding_audit(read_warehouse(spark, data_dir))


def approx_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total bytes and approximate line length percentiles per table."""
    return line_profiles.approx_line_lengths(read_warehouse(spark, data_dir))


def parse_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile values that fail to parse as their column's declared type."""
    return field_profiles.parse_error_profile(read_warehouse(spark, data_dir))


def null_marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how missing values are represented in each column."""
    return field_profiles.null_marker_profile(read_warehouse(spark, data_dir))


def rendering_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values in each column whose text representation changes after casting."""
    return type_profiles.rendering_drift(read_warehouse(spark, data_dir))


def strategy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how catalog reads and direct file reads would differ for each table."""
    return type_profiles.strategy_differences(read_warehouse(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer data types for columns declared as strings."""
    return type_profiles.infer_column_types(read_warehouse(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return field_profiles.approx_column_cardinality(read_warehouse(spark, data_dir))


def attribute_stray_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which table each file belongs to from its contents."""
    return attribution.attribute_stray_files(read_warehouse(spark, data_dir))


def flag_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each table's files by outlier score."""
    return outliers.flag_unusual_files(read_warehouse(spark, data_dir))
