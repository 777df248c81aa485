"""Checksum and reconciliation queries for the typed ledger and device tables and their old copies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.operators import changes, checksums, diff, keys, statistics, verify
from tableferry.plans import manifest
from tableferry.queries.workspace import Workspace, load
from tableferry.sources.tables import read_table

ENTRY_KEY = "entry_id"
MONTH_KEYS = ("book_year", "book_month")

# Tolerate rates rounded to four decimal places and timestamps truncated to milliseconds.
TOLERANCES = {
    "fx_rate": 0.0001,
    "risk": 0.0001,
    "posted_at": timedelta(microseconds=999),
}
ROW_KEY_CANDIDATES = (
    "entry_id",
    "account_id",
    "branch",
    "terminal",
    "amount",
    "posted_at",
)
PARTITION_CANDIDATES = (
    MONTH_KEYS,
    ("value_date",),
    ("branch",),
    ("channel",),
    ("account_id",),
)

_GRAIN_EXPR = "array('table', 'year', 'month')[depth] AS grain"


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger entries."""
    return load(spark, data_dir, "ledger_entries")


def read_entries_and_copy(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ledger and its unverified copy."""
    return read_entries(spark, data_dir), load(spark, data_dir, "ledger_copy")


def canonical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical string used to compute each entry's checksum."""
    return checksums.canonical_rows(read_entries(spark, data_dir)).select(
        ENTRY_KEY, "row_text"
    )


def row_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its 31-bit checksum."""
    return checksums.row_checksums(read_entries(spark, data_dir))


def table_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ledger's row count and checksum."""
    summary = checksums.table_checksum(read_entries(spark, data_dir))
    return summary.withColumnRenamed("checksum", "hash_sum")


def checksum_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger's manifest of month, year and table checksums twice, and read it back."""
    folder = storage.new_scratch_path(spark, "manifest")
    for _ in range(2):
        manifest_df = manifest.write_manifest(
            read_entries(spark, data_dir), MONTH_KEYS, folder
        )
    return manifest_df.selectExpr(_GRAIN_EXPR, "* EXCEPT (depth)")


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the copy using only the stored manifest, as if the source ledger were unavailable."""
    source, copy = read_entries_and_copy(spark, data_dir)
    folder = storage.new_scratch_path(spark, "manifest")
    manifest.write_manifest(source, MONTH_KEYS, folder)
    return manifest.verify_manifest(copy, folder).selectExpr(
        _GRAIN_EXPR, "* EXCEPT (depth)"
    )


def checksum_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's expected row count and checksum after merging the change log."""
    cdc_df = load(spark, data_dir, "ledger_changes")
    return changes.checksum_after_changes(
        read_entries(spark, data_dir), cdc_df, ENTRY_KEY, MONTH_KEYS
    )


def verify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the copy, read through the catalog, matches the ledger's checksum."""
    copy_table = Workspace(spark).register(data_dir, "ledger_copy")
    return verify.verify_tables(
        read_entries(spark, data_dir), read_table(spark, copy_table)
    )


def verify_tables_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the copy's schema and rows exactly match the ledger's."""
    return verify.verify_tables_strict(*read_entries_and_copy(spark, data_dir))


def verify_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monthly partitions of the copy differ, by checksum and by exact comparison."""
    return verify.verify_partitions(*read_entries_and_copy(spark, data_dir), MONTH_KEYS)


def verify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns differ in each monthly partition."""
    return verify.verify_columns(*read_entries_and_copy(spark, data_dir), MONTH_KEYS)


def locate_mismatch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find progressively narrower ID ranges in which the copy differs."""
    return verify.locate_mismatch_ranges(
        *read_entries_and_copy(spark, data_dir), ENTRY_KEY
    )


def verify_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact comparison on a random 10% sample of IDs."""
    return diff.verify_by_sample(
        *read_entries_and_copy(spark, data_dir), ENTRY_KEY, fraction=0.1
    )


def verify_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries per month that are identical, within tolerance or mismatched."""
    source, copy = read_entries_and_copy(spark, data_dir)
    return diff.verify_with_tolerance(source, copy, ENTRY_KEY, TOLERANCES, MONTH_KEYS)


def verify_nested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that are missing, extra, duplicated or changed in the copy."""
    source, copy = (
        load(spark, data_dir, name) for name in ("device_profiles", "device_copy")
    )
    return diff.diff_records(source, copy, "device_id")


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the ledger and the copy."""
    return diff.diff_rows(*read_entries_and_copy(spark, data_dir))


def diff_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that differ in the copy, with the type of mismatch."""
    return diff.diff_keys(*read_entries_and_copy(spark, data_dir), ENTRY_KEY)


def diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and copy values of each changed cell."""
    return diff.diff_cells(*read_entries_and_copy(spark, data_dir), ENTRY_KEY)


def checksum_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupted entries whose checksums still match the source."""
    return diff.find_checksum_false_matches(
        *read_entries_and_copy(spark, data_dir), ENTRY_KEY
    )


def approx_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries missing from the copy using an approximate, hash-based check."""
    return diff.approx_missing_rows(*read_entries_and_copy(spark, data_dir))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and min/max values for each column of the ledger and the copy."""
    return statistics.compute_column_statistics(*read_entries_and_copy(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the ledger and report whether their rows conflict."""
    return keys.find_duplicate_keys(read_entries(spark, data_dir), ENTRY_KEY)


def discover_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that uniquely identify an entry."""
    return keys.discover_unique_keys(read_entries(spark, data_dir), ROW_KEY_CANDIDATES)


def partition_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's row distribution for each candidate set of partition keys."""
    return keys.partition_key_report(
        read_entries(spark, data_dir), PARTITION_CANDIDATES
    )
