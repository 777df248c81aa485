"""Change data capture (CDC) logs: the inserts, updates and deletes since a table's snapshot.

Each change has a ``change_id`` (higher is later), a ``change_kind`` and the full new row. Only the
latest change per key applies. A delete removes all rows for the key, and any other kind is an
upsert that replaces them with the new row. Applying a log is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.equality import wrapping_sum
from tableferry.functions.sql import quote, quote_all
from tableferry.operators.checksums import row_checksums
from tableferry.operators.joins import join_lookup


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_columns = ", ".join(quote(name) for name in changes.columns if name != key)
    return (
        changes.groupBy(quote(key))
        .agg(F.expr(f"max_by(struct({value_columns}), change_id) AS _change"))
        .selectExpr(quote(key), "_change.*")
    )


def get_upserted_rows(latest_changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows inserted or updated by the latest changes."""
    return latest_changes.filter("change_kind != 'delete'").selectExpr(
        *quote_all(columns)
    )


def checksum_after_changes(
    snapshot: DataFrame, changes: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Compute partition row counts and checksums before and after the changes, without a merge."""
    changed_keys = changes.selectExpr(quote(key), "true AS _is_changed").distinct()
    hashed_df = row_checksums(snapshot, name="_checksum").selectExpr(
        *quote_all(dict.fromkeys([key, *by])), "_checksum"
    )
    snapshot_checksums = join_lookup(
        hashed_df, changed_keys, key, changes.count(), "left"
    ).selectExpr(
        *quote_all(by), "_checksum", "true AS _before", "_is_changed IS NULL AS _after"
    )
    upserts = get_upserted_rows(get_latest_changes(changes, key), snapshot.columns)
    upsert_checksums = row_checksums(upserts, name="_checksum").selectExpr(
        *quote_all(by), "_checksum", "false AS _before", "true AS _after"
    )
    return (
        snapshot_checksums.union(upsert_checksums)
        .groupBy(quote_all(by))
        .agg(
            F.expr("count_if(_before) AS rows_before"),
            F.expr(f"{wrapping_sum('if(_before, _checksum, 0)')} AS checksum_before"),
            F.expr("count_if(NOT _after) AS rows_removed"),
            F.expr("count_if(NOT _before) AS rows_added"),
            F.expr("count_if(_after) AS rows_after"),
            F.expr(f"{wrapping_sum('if(_after, _checksum, 0)')} AS checksum_after"),
        )
    )
