"""Replace partitions of a live table while keeping its files and catalog entry consistent.

New files are written and verified in a hidden staging folder before being swapped into their
default ``key=value`` paths. A failure at any step leaves the table unchanged.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.errors import MismatchError, RefusedError
from tableferry.functions.sql import quote_all
from tableferry.operators.checksums import digest
from tableferry.sinks.parquet import rebalance_partitions, write_verified
from tableferry.sinks.publish import add_partitions, drop_partitions
from tableferry.sinks.swaps import Swap, recover_pending_swaps, list_visible_entries
from tableferry.sources.catalog import TableDefinition, describe
from tableferry.sources.partitions import (
    Partition,
    partition_filter,
    is_default_location,
    list_partition_folders,
    partition_locations,
)
from tableferry.storage import OwnFolder


@dataclass(frozen=True)
class Revision:
    """Replaced partitions, ownership handles for their new files, and paths of retired files."""

    partitions: Sequence[Partition] = ()
    installed: Sequence[OwnFolder] = ()
    retired: Sequence[str] = ()


def recover_pending_revision(spark: SparkSession, table: TableDefinition) -> None:
    """Complete an interrupted revision in storage and the catalog. Call this before reading."""
    recover_pending_swaps(
        spark, table.location, partial(_sync_catalog_partitions, spark, table)
    )


def overwrite_table(
    df: DataFrame,
    table: TableDefinition,
    *,
    own_folders: Sequence[OwnFolder] = (),
    rereads: bool = False,
) -> Revision:
    """Overwrite a registered table with ``df``, replacing all existing partitions."""
    recover_pending_revision(df.sparkSession, table)
    rebalanced_df = rebalance_partitions(df, table.partition_keys)
    return replace_partitions(
        table, None, rebalanced_df, own_folders=own_folders, rereads=rereads
    )


def replace_partitions(
    table: TableDefinition,
    partitions: Sequence[Partition] | None,
    df: DataFrame,
    *,
    own_folders: Sequence[OwnFolder] = (),
    max_rows_per_file: int | None = None,
    keeps_rows: bool = False,
    rereads: bool = False,
) -> Revision:
    """Overwrite ``partitions`` (all if ``None``) with ``df``, adding and dropping them as needed.

    With ``keeps_rows``, the new files must contain the same rows as the old ones. After the swap,
    the data is read through the catalog and verified by row count, or by digest with ``rereads``.
    Finally, old files under ``own_folders`` are deleted. Files from other runs are retired instead.
    """
    if partitions is not None and not partitions:
        return Revision()
    spark = df.sparkSession
    partition_keys = table.partition_keys
    df = df.selectExpr(*quote_all(table.column_names))
    predicate = (
        "true" if partitions is None else partition_filter(partition_keys, partitions)
    )

    def read_target() -> DataFrame:
        return spark.table(table.sql_name).filter(predicate)

    if df.dtypes != read_target().dtypes:
        raise ValueError(f"{table.full_name} does not have the types {df.dtypes}")
    table = replace(table, location=_get_table_location(spark, table))
    with Swap(spark, table.location, own_folders) as swap:
        written_digest = write_verified(
            df, swap.draft, partition_keys, max_rows_per_file
        )
        if (
            keeps_rows
            and (old_digest := digest(read_target(), with_checksum=False))
            != written_digest
        ):
            raise MismatchError(
                f"the rows of {table.full_name} would change",
                old_digest,
                written_digest,
            )
        partitions, outgoing_paths, incoming_paths = _plan_exchange(
            spark, table, partitions, swap.draft.path
        )
        try:
            swap.exchange(outgoing_paths, incoming_paths, partitions)
            _sync_catalog_partitions(spark, table, partitions)
            if (
                rereads
                and (actual_digest := digest(read_target(), with_checksum=False))
                != written_digest
            ):
                raise MismatchError(
                    f"{table.full_name} is served wrongly",
                    written_digest,
                    actual_digest,
                )
            if (
                not rereads
                and (row_count := read_target().count()) != written_digest.row_count
            ):
                raise MismatchError(
                    f"the catalog serves {row_count} of {written_digest.row_count} rows"
                )
        except BaseException:
            swap.undo()
            _sync_catalog_partitions(spark, table, partitions)
            raise
    return Revision(partitions, swap.installed, swap.retired)


def _get_table_location(spark: SparkSession, table: TableDefinition) -> str:
    metadata = describe(spark, table.sql_name)
    if (
        metadata["type"] != "EXTERNAL"
        or metadata.get("provider", "").lower() != "parquet"
    ):
        raise RefusedError(f"{table.full_name} is not an external Parquet table")
    return storage.qualify_path(spark, metadata["location"])


def _plan_exchange(
    spark: SparkSession,
    table: TableDefinition,
    partitions: Sequence[Partition] | None,
    staging_path: str,
) -> tuple[list[Partition], list[str], list[str]]:
    """Return the partitions to replace, the paths to swap out, and the staged paths to swap in."""
    partition_keys = table.partition_keys
    root = table.location
    if not partition_keys:
        return (
            [()],
            list_visible_entries(spark, root),
            list_visible_entries(spark, staging_path),
        )
    existing, staged = (
        list_partition_folders(spark, folder, partition_keys)
        for folder in (root, staging_path)
    )
    registered = partition_locations(spark, table)
    target_partitions = (
        {*existing, *staged, *registered} if partitions is None else set(partitions)
    )
    if unexpected_partitions := staged.keys() - target_partitions:
        raise ValueError(
            f"some rows belong to other partitions: {unexpected_partitions}"
        )
    for partition in target_partitions & registered.keys():
        if not is_default_location(
            registered[partition], root, partition_keys, partition
        ):
            raise RefusedError(
                f"{registered[partition]} is not in the layout of {table.full_name}"
            )

    # Partitions with hidden subfolders (e.g. load metadata) stay in place; only files are swapped.
    hidden_paths = storage.GlobListing(
        spark, root, *("*=*" for _ in partition_keys), "_*", "*"
    ).paths
    pinned_folders = {path.rsplit("/", 2)[0] for path in hidden_paths}
    old_folders = {
        path for partition, path in existing.items() if partition in target_partitions
    }
    new_folders = {root + path.removeprefix(staging_path) for path in staged.values()}
    retained_folders = {*existing.values()} - old_folders | pinned_folders
    destinations = _find_topmost_swap_folders(
        root, new_folders - pinned_folders, retained_folders
    )
    outgoing_paths = _find_topmost_swap_folders(
        root, old_folders - pinned_folders, retained_folders
    )
    outgoing_paths |= {
        destination
        for destination in destinations
        if storage.exists(spark, destination)
    }
    incoming_paths = {
        staging_path + destination.removeprefix(root) for destination in destinations
    }
    for folder in pinned_folders & old_folders:
        outgoing_paths.update(list_visible_entries(spark, folder))
        incoming_paths.update(
            list_visible_entries(spark, staging_path + folder.removeprefix(root))
        )
    return (
        sorted(target_partitions, key=str),
        sorted(outgoing_paths),
        sorted(incoming_paths),
    )


def _find_topmost_swap_folders(
    root: str, swap_folders: Collection[str], retained_folders: Collection[str]
) -> set[str]:
    """Return the topmost subfolders that cover ``swap_folders`` but no ``retained_folders``.

    Renaming these neither empties nor creates a parent folder, so each rename can be rolled back.
    """
    retained_ancestors = {root}
    topmost_folders = set()
    for path in retained_folders:
        while (path := posixpath.dirname(path)) not in retained_ancestors:
            retained_ancestors.add(path)
    for path in swap_folders:
        while posixpath.dirname(path) not in retained_ancestors:
            path = posixpath.dirname(path)
        topmost_folders.add(path)
    return topmost_folders


def _sync_catalog_partitions(
    spark: SparkSession, table: TableDefinition, partitions: Sequence
) -> None:
    """Register the ``partitions`` that exist in storage and drop those that do not."""
    existing = list_partition_folders(spark, table.location, table.partition_keys)
    partitions = [tuple(partition) for partition in partitions]
    drop_partitions(spark, table, [p for p in partitions if p not in existing])
    add_partitions(spark, table, [p for p in partitions if p in existing])
    spark.catalog.refreshTable(table.sql_name)
