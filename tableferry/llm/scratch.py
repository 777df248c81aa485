"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Context manager for an operator's temporary tables, which are deleted on exit.

    Both sides of a join between materialized tables are plain shuffles, which adaptive query
    execution requires in order to split a skewed key across tasks.
    """

    def __init__(self, spark: SparkSession):
        self._folder = storage.OwnFolder(
            spark, storage.new_scratch_path(spark, "scratch")
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame that reads the stored result."""
        return _write(
            rows, storage.join(self._folder.path, storage.unique_name("table"))
        )


def store_for_application(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the lifetime of the application directory, so results can depend on them."""
    return _write(rows, storage.new_scratch_path(rows.sparkSession, "result"))


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with _shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(path))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
