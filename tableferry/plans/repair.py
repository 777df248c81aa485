"""Repair a target table by rewriting only the partitions that differ from the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.errors import MismatchError
from tableferry.frames import materialize
from tableferry.functions.sql import quote_all
from tableferry.operators.checksums import partition_digests
from tableferry.operators.joins import join_partition_summaries
from tableferry.operators.verify import compare_partitions
from tableferry.sinks.parquet import rebalance_partitions
from tableferry.sinks.revisions import (
    Revision,
    replace_partitions,
    recover_pending_revision,
)
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.partitions import collect_partitions, filter_by_partitions
from tableferry.storage import OwnFolder

_ACTION_EXPR = """CASE
    WHEN rows_match THEN 'kept'
    WHEN copy_rows = 0 THEN 'added'
    WHEN source_rows = 0 THEN 'dropped'
    ELSE 'rewritten'
END AS action"""


def repair_partitions(
    source_df: DataFrame,
    target: TableDefinition,
    *,
    own_folders: Sequence[OwnFolder] = (),
) -> tuple[DataFrame, Revision]:
    """Sync ``target`` with ``source_df``, leaving the files of matching partitions untouched.

    A partition is kept only if its rows match the source exactly. The report lists each partition's
    ``action`` and ``rows_before``, plus ``rows_after`` and ``checksum_after`` as read back through
    the catalog. Only mismatched partitions are read from the source a second time.
    """
    spark = source_df.sparkSession
    keys = target.partition_keys
    recover_pending_revision(spark, target)
    comparison_df = materialize(
        compare_partitions(
            source_df, spark.table(target.sql_name), keys, with_checksum=False
        )
    )
    mismatched_partitions = collect_partitions(
        comparison_df.filter("NOT rows_match"), keys
    )
    replacement_df = rebalance_partitions(
        filter_by_partitions(source_df, keys, mismatched_partitions), keys
    )
    revision = replace_partitions(
        target, mismatched_partitions, replacement_df, own_folders=own_folders
    )

    target_digests_df = partition_digests(
        spark.table(target.sql_name), keys, source_df.columns
    )
    report_df = materialize(
        join_partition_summaries(comparison_df, target_digests_df, keys).selectExpr(
            *quote_all(keys),
            _ACTION_EXPR,
            "copy_rows AS rows_before",
            "coalesce(`rows`, 0) AS rows_after",
            "if(`rows` IS NULL, 0, checksum) AS checksum_after",
            "coalesce(`rows`, 0) <=> source_rows"
            " AND coalesce(fingerprint, 0) <=> source_fingerprint AS matches",
        )
    )
    if mismatch := report_df.filter("NOT matches").first():
        raise MismatchError(
            f"a partition of {target.full_name} still differs: {mismatch}"
        )
    return report_df.drop("matches"), revision
