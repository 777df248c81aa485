"""Migration cutover: refresh a stale target and rename it to replace its source."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession

from tableferry.errors import MismatchError, RefusedError
from tableferry.functions.sql import quote
from tableferry.operators.verify import verify_tables_strict
from tableferry.sinks.publish import TARGET_SUFFIX, require_external
from tableferry.sinks.revisions import (
    Revision,
    overwrite_table,
    recover_pending_revision,
)
from tableferry.sinks.target import require_disjoint_paths
from tableferry.sources.catalog import TableDefinition, describe_table
from tableferry.sources.tables import read_table
from tableferry.storage import OwnFolder

LEGACY_SUFFIX = "_legacy"


def replace_target(
    spark: SparkSession,
    database: str,
    table: str,
    *,
    own_folders: Sequence[OwnFolder] = (),
) -> Revision:
    """Fully refresh an existing ``<table>_snappy``, keeping its location and layout.

    When read through the catalog, the target must match the source's row count and fingerprint.
    On a mismatch or any failure, the target is rolled back. No other job overwrites a target.
    """
    source = describe_table(spark, database, table)
    target = describe_table(spark, database, table + TARGET_SUFFIX)
    require_disjoint_paths(spark, target.location, [source.location])
    source_df = read_table(spark, source)
    if sorted(source_df.dtypes) != sorted(spark.table(target.sql_name).dtypes):
        raise MismatchError(
            f"{target.full_name} does not have the columns of its source"
        )
    return overwrite_table(source_df, target, own_folders=own_folders, rereads=True)


def cut_over(spark: SparkSession, database: str, table: str) -> bool:
    """Rename the source to ``<table>_legacy`` and ``<table>_snappy`` to ``<table>``.

    Both tables must hold identical rows at cutover, and be external so that no files are moved.
    Returns ``False`` if the cutover is already complete. An interrupted cutover is retried.
    """
    target_name = table + TARGET_SUFFIX
    legacy_name = table + LEGACY_SUFFIX
    if _is_cut_over(spark, database, table):
        return False
    source, target = resolve_source_and_target(spark, database, table)
    if spark.catalog.tableExists(quote(database, legacy_name)):
        raise RefusedError(f"table {database}.{legacy_name} already exists")
    recover_pending_revision(spark, target)
    comparison = verify_tables_strict(
        read_table(spark, source), read_table(spark, target)
    ).first()
    if not comparison.matches:
        raise MismatchError(f"{target.full_name} differs from its source: {comparison}")
    _rename_tables(spark, database, (table, legacy_name), (target_name, table))
    return True


def revert_cut_over(spark: SparkSession, database: str, table: str) -> bool:
    """Restore both tables' original names. Returns ``False`` if there is no cutover to revert."""
    if not _is_cut_over(spark, database, table):
        return False
    _rename_tables(
        spark, database, (table, table + TARGET_SUFFIX), (table + LEGACY_SUFFIX, table)
    )
    return True


def resolve_source_and_target(
    spark: SparkSession, database: str, table: str
) -> tuple[TableDefinition, TableDefinition]:
    """Return the source and target definitions of a migration under their current names."""
    suffixes = (
        (LEGACY_SUFFIX, "")
        if _is_cut_over(spark, database, table)
        else ("", TARGET_SUFFIX)
    )
    source, target = (
        describe_table(spark, database, table + suffix) for suffix in suffixes
    )
    return source, target


def _is_cut_over(spark: SparkSession, database: str, table: str) -> bool:
    """Return whether the cutover is complete, rolling back one interrupted between renames."""
    has_table, has_target, has_legacy = (
        spark.catalog.tableExists(quote(database, table + suffix))
        for suffix in ("", TARGET_SUFFIX, LEGACY_SUFFIX)
    )
    if has_target and has_legacy and not has_table:
        _rename_tables(spark, database, (table + LEGACY_SUFFIX, table))
    return has_table and has_legacy and not has_target


def _rename_tables(
    spark: SparkSession, database: str, *renames: tuple[str, str]
) -> None:
    """Apply the renames in order, rolling back the completed ones if any fails."""

    def rename(old_name: str, new_name: str) -> None:
        require_external(spark, describe_table(spark, database, old_name))
        spark.sql(
            f"ALTER TABLE {quote(database, old_name)} RENAME TO {quote(database, new_name)}"
        )

    with ExitStack() as rollback:
        for old_name, new_name in renames:
            rename(old_name, new_name)
            rollback.callback(rename, new_name, old_name)
        rollback.pop_all()
