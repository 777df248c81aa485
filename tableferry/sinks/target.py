"""Migration targets, which are reserved before any write and rolled back on failure."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.errors import RefusedError
from tableferry.functions.sql import quote, quote_all
from tableferry.sinks.parquet import rebalance_partitions, write_parquet
from tableferry.sinks.publish import (
    create_table,
    define_text_table,
    recover_partitions,
    drop_external_table,
)
from tableferry.sinks.revisions import (
    Revision,
    overwrite_table,
    recover_pending_revision,
)
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.tables import read_table
from tableferry.storage import OwnFolder

log = logging.getLogger(__name__)

_JOB_MARKER_FILE = "_JOB"


class NewTarget:
    """A directory and table created by this run. As a context manager, rolls back on any error.

    An existing table or directory is rejected, so a rollback cannot affect an earlier run's output.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: TableDefinition,
        source_paths: Sequence[str | None] = (),
    ):
        """Reserve the table's location, which must not overlap any of ``source_paths``."""
        if spark.catalog.tableExists(table.sql_name):
            raise RefusedError(f"table {table.full_name} already exists")
        require_disjoint_paths(spark, table.location, source_paths)
        self.spark = spark
        self.table = table
        self.folder = OwnFolder(spark, table.location)
        self._registered = False

    def __enter__(self) -> NewTarget:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            log.warning(
                "Rolling back %s after %s", self.table.full_name, exc_type.__name__
            )
            self.roll_back()

    def publish(self) -> DataFrame:
        """Register the table and its partitions, then read it back through the catalog."""
        register_table = (
            create_table if self.table.text_format is None else define_text_table
        )
        register_table(self.spark, self.table)
        self._registered = True
        recover_partitions(self.spark, self.table)
        return self.rows()

    def overwrite(self, df: DataFrame) -> Revision:
        """Overwrite the published table's contents, both in storage and in the catalog.

        As with ``write_table``, an empty string in a partition column is read back as null.
        """
        string_keys = (
            key for key in self.table.partition_keys if (key, "string") in df.dtypes
        )
        df = df.withColumns(
            {key: F.expr(f"nullif({quote(key)}, '')") for key in string_keys}
        )
        return overwrite_table(df, self.table, own_folders=[self.folder])

    def rows(self) -> DataFrame:
        """Read the table through the catalog."""
        if self.table.text_format is not None:
            return read_table(self.spark, self.table)
        return self.spark.table(self.table.sql_name)

    def roll_back(self) -> None:
        """Drop the table and delete its directory, if they exist. Idempotent."""
        if self._registered:
            drop_external_table(self.spark, self.table)
            self._registered = False
        self.folder.remove()


def require_disjoint_paths(
    spark: SparkSession, path: str, other_paths: Sequence[str | None]
) -> None:
    """Raise if ``path`` contains, or is contained in, any of ``other_paths``."""
    path = storage.qualify_path(spark, path)
    for other in (storage.qualify_path(spark, other) for other in other_paths if other):
        if storage.is_within(path, other) or storage.is_within(other, path):
            raise RefusedError(f"folder {path} overlaps folder {other}")


def get_target_state(spark: SparkSession, table: TableDefinition) -> tuple[bool, bool]:
    """Return whether the table is registered and whether its location exists."""
    return spark.catalog.tableExists(table.sql_name), storage.exists(
        spark, table.location
    )


def write_table(
    df: DataFrame, table: TableDefinition, gather: bool = True
) -> NewTarget:
    """Write ``df`` as a new Snappy Parquet table, partitioned by its keys, and register it.

    An empty string in a partition column is read back as null. The output is not validated;
    ``migrate_table`` does that. ``gather`` shuffles rows by partition key to avoid small files,
    which is unnecessary when there are only a few partitions.
    """
    keys = table.partition_keys
    with NewTarget(df.sparkSession, table) as target:
        output_df = df.selectExpr(*quote_all(table.column_names))
        write_parquet(
            rebalance_partitions(output_df, keys) if gather else output_df,
            target.folder,
            keys,
        )
        target.publish()
    return target


def open_target(
    spark: SparkSession,
    table: TableDefinition,
    job: str,
    source_paths: Sequence[str | None] = (),
) -> None:
    """Create a target for incremental loads, or reopen the one this job created earlier.

    A marker file identifies the job and table, and a directory without a matching marker is
    rejected. All progress is stored in the directory, so a missing catalog entry is recreated.
    """
    marker_path = storage.join(table.location, _JOB_MARKER_FILE)
    marker_text = f"{job} into {table.full_name}"
    if not storage.exists(spark, table.location):
        with NewTarget(spark, table, source_paths):
            storage.write_text_file(spark, marker_path, marker_text)
    elif storage.read_text_file(spark, marker_path) != marker_text:
        raise RefusedError(
            f"folder {table.location} does not hold an earlier {marker_text}"
        )
    if not spark.catalog.tableExists(table.sql_name):
        create_table(spark, table)
    recover_pending_revision(spark, table)
    recover_partitions(spark, table)
