"""Checksum manifests for validating a copy after its source has been deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.errors import NoInputError, RefusedError
from tableferry.functions.sql import quote_all
from tableferry.operators.checksums import rollup_checksums
from tableferry.operators.joins import join_partition_summaries
from tableferry.sinks.parquet import write_parquet
from tableferry.sinks.swaps import Swap, recover_pending_swaps, list_visible_entries

_MANIFEST_MARKER_FILE = "_MANIFEST"
_METRIC_COLUMNS = ("depth", "row_count", "checksum")


def write_manifest(df: DataFrame, keys: Sequence[str], manifest_dir: str) -> DataFrame:
    """Write the ``rollup_checksums`` of ``df`` to ``manifest_dir`` and return the stored manifest.

    A rerun replaces the manifest, so the directory always holds a single version. The previous
    version is archived next to it. Raises ``RefusedError`` if the directory contains other data.
    """
    spark = df.sparkSession
    if not storage.exists(
        spark, marker_path := storage.join(manifest_dir, _MANIFEST_MARKER_FILE)
    ):
        if list_visible_entries(spark, manifest_dir):
            raise RefusedError(
                f"folder {manifest_dir} holds something other than a manifest"
            )
        storage.write_text_file(spark, marker_path, "row counts and checksums")
    recover_pending_swaps(spark, manifest_dir)
    with Swap(spark, manifest_dir) as swap:
        write_parquet(rollup_checksums(df, keys), swap.draft)
        swap.exchange(
            list_visible_entries(spark, manifest_dir),
            list_visible_entries(spark, swap.draft.path),
        )
    return read_manifest(spark, manifest_dir)


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Read the latest manifest from ``manifest_dir``."""
    recover_pending_swaps(spark, manifest_dir)
    if not list_visible_entries(spark, manifest_dir):
        raise NoInputError(f"nothing has been stored in {manifest_dir}")
    return spark.read.parquet(storage.escape_glob(manifest_dir))


def verify_manifest(target_df: DataFrame, manifest_dir: str) -> DataFrame:
    """Compare ``target_df`` (in source column order) with a manifest at each rollup level."""
    manifest_df = read_manifest(target_df.sparkSession, manifest_dir)
    keys = [name for name in manifest_df.columns if name not in _METRIC_COLUMNS]
    join_keys = ["depth", *keys]
    expected_df = manifest_df.withColumnsRenamed(
        {"row_count": "_rows", "checksum": "_checksum"}
    )
    return join_partition_summaries(
        expected_df, rollup_checksums(target_df, keys), join_keys
    ).selectExpr(
        *quote_all(join_keys),
        "coalesce(_rows, 0) AS source_rows",
        "coalesce(row_count, 0) AS copy_rows",
        "coalesce(_checksum, 0) AS source_checksum",
        "coalesce(checksum, 0) AS copy_checksum",
        "_rows <=> row_count AND _checksum <=> checksum AS matches",
    )
