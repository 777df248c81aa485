"""Merge source changes captured since the snapshot (CDC) into a migrated table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.frames import materialize
from tableferry.functions.sql import quote, quote_all
from tableferry.operators.changes import get_upserted_rows, get_latest_changes
from tableferry.operators.joins import fits_broadcast, join_lookup
from tableferry.sinks.parquet import rebalance_partitions
from tableferry.sinks.revisions import (
    Revision,
    replace_partitions,
    recover_pending_revision,
)
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.partitions import partition_filter, collect_partitions
from tableferry.storage import OwnFolder

# Above this many partitions, a shuffle is cheaper than every task writing a file to each one.
_PARTITION_COUNT_THRESHOLD = 8


def merge_changes(
    changes_df: DataFrame,
    target: TableDefinition,
    key: str,
    *,
    own_folders: Sequence[OwnFolder] = (),
) -> Revision:
    """Apply a change log to ``target``, rewriting only the affected partitions.

    The new partitions are verified before they replace the old ones, so a failed merge leaves the
    table unchanged. If a merge is interrupted during the file swap, rerun it to recover.
    """
    latest_changes_df = materialize(get_latest_changes(changes_df, key))
    return merge_deduplicated_changes(
        latest_changes_df, target, key, own_folders=own_folders
    )


def merge_deduplicated_changes(
    changes_df: DataFrame,
    target: TableDefinition,
    key: str,
    *,
    own_folders: Sequence[OwnFolder] = (),
) -> Revision:
    """Like ``merge_changes``, for changes that are already materialized and deduplicated by key."""
    partition_keys = target.partition_keys
    recover_pending_revision(changes_df.sparkSession, target)
    target_df = changes_df.sparkSession.table(target.sql_name)
    changed_keys_df = changes_df.selectExpr(quote(key))
    change_count = changes_df.count()
    upserts_df = get_upserted_rows(changes_df, target.column_names)

    # Column pruning means only the merge key is read from the data files.
    matched_df = join_lookup(target_df, changed_keys_df, key, change_count, "semi")
    affected_partitions = collect_partitions(
        matched_df.unionByName(upserts_df), partition_keys
    )

    affected_df = target_df.filter(
        partition_filter(partition_keys, affected_partitions)
    )
    unchanged_df = join_lookup(affected_df, changed_keys_df, key, change_count, "anti")
    unchanged_df = unchanged_df.selectExpr(*quote_all(target.column_names))
    if len(affected_partitions) <= _PARTITION_COUNT_THRESHOLD:
        merged_df = unchanged_df.union(upserts_df)
    elif fits_broadcast(change_count):
        # The unchanged rows were not shuffled, so they are still grouped by partition.
        merged_df = unchanged_df.union(rebalance_partitions(upserts_df, partition_keys))
    else:
        merged_df = rebalance_partitions(unchanged_df.union(upserts_df), partition_keys)
    return replace_partitions(
        target, affected_partitions, merged_df, own_folders=own_folders
    )
