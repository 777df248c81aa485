"""Write Snappy Parquet files using Spark's output committer, so task retries are safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry import storage
from tableferry.errors import MismatchError, RefusedError
from tableferry.functions.sql import quote, quote_all
from tableferry.operators.checksums import (
    Digest,
    digest,
    digest_aggregates,
    with_row_hashes,
)
from tableferry.storage import OwnFolder


def write_parquet(
    df: DataFrame,
    folder: OwnFolder,
    partition_keys: Sequence[str] = (),
    max_rows_per_file: int | None = None,
) -> None:
    """Overwrite ``folder`` with ``df``, partitioned by ``partition_keys``."""
    if not folder.holds(folder.path):
        raise RefusedError(f"{folder.path} no longer belongs to this run")
    # Append if empty: overwrite deletes the folder first, so a concurrent run could claim it.
    mode = "append" if folder.is_empty() else "overwrite"
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(
        folder.path, partitionBy=list(partition_keys) or None, compression="snappy"
    )


def rebalance_partitions(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Shuffle rows by partition key to avoid every task writing to every partition folder.

    Unlike ``repartition``, a rebalance splits a skewed partition across multiple tasks.
    """
    if not partition_keys:
        return df
    return df.hint("rebalance", *(F.col(quote(key)) for key in partition_keys))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, so partition values such as '01' remain strings."""
    read_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    df = spark.read.schema(read_schema).parquet(storage.escape_glob(path))
    return df.selectExpr(*quote_all(schema.names))


def write_with_metrics(
    df: DataFrame,
    folder: OwnFolder,
    columns: Sequence[str],
    partition_keys: Sequence[str] = (),
    *,
    gather: bool = False,
    with_checksum: bool = True,
    also_measure: Sequence[Column] = (),
    max_rows_per_file: int | None = None,
) -> tuple[Digest, dict]:
    """Write ``columns`` and compute their digest in a single scan of the source.

    Return the digest and the observed metrics, including the aggregates in ``also_measure``.
    Metrics are collected in the write stage, where Spark counts each task once regardless of
    retries. Set ``gather`` to rebalance input that is not yet clustered by partition key.
    """
    hashed_df = with_row_hashes(df, columns, with_checksum)
    if gather:
        hashed_df = rebalance_partitions(hashed_df, partition_keys)
    observation = Observation()
    observed_df = hashed_df.observe(
        observation, *digest_aggregates(hashed_df), *also_measure
    )
    output_df = observed_df.selectExpr(*quote_all(columns))
    write_parquet(output_df, folder, partition_keys, max_rows_per_file)
    metrics = observation.get
    return Digest.of(metrics), metrics


def write_verified(
    df: DataFrame,
    folder: OwnFolder,
    partition_keys: Sequence[str] = (),
    max_rows_per_file: int | None = None,
) -> Digest:
    """Write ``df``, read the files back, and raise if the row count or fingerprint differs."""
    expected, _ = write_with_metrics(
        df,
        folder,
        df.columns,
        partition_keys,
        with_checksum=False,
        max_rows_per_file=max_rows_per_file,
    )
    actual = digest(
        read_parquet(df.sparkSession, folder.path, df.schema), with_checksum=False
    )
    if actual != expected:
        raise MismatchError(
            f"the files in {folder.path} differ from their input", expected, actual
        )
    return actual
