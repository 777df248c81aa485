"""Reconcile a source and its copy while both are still being written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from tableferry import storage
from tableferry.frames import local_frame
from tableferry.functions.sql import quote, quote_all, type_name
from tableferry.operators.checksums import row_checksums
from tableferry.operators.sides import (
    union_sides,
    count_rows_by_side,
    sum_counts_by_side,
)
from tableferry.sinks.batches import BatchStore, SnapshotStore
from tableferry.sinks.parquet import read_parquet, write_parquet
from tableferry.sources.catalog import parse_type
from tableferry.streaming.runs import start_foreach_batch


class ReconciliationState:
    """Row counts of two streams per key and ``row_checksum``, persisted in ``folder``.

    A row's match may arrive arbitrarily late, so streaming state could never expire and would
    grow to the size of the table. Instead, each batch appends its counts to a log that later
    batches never read, and updates a snapshot of unmatched rows, dropping those that now match.
    """

    def __init__(self, spark: SparkSession, folder: str, key: StructField):
        match_keys_ddl = (
            f"{quote(key.name)} {type_name(key.dataType)}, row_checksum int"
        )
        self.spark = spark
        self._identity = [key.name, "row_checksum"]
        self._log = BatchStore(spark, storage.join(folder, "delivered"))
        self._log_schema = parse_type(
            f"{match_keys_ddl}, source_rows bigint, copy_rows bigint"
        )
        self._open = SnapshotStore(
            spark, storage.join(folder, "open"), f"{match_keys_ddl}, balance bigint"
        )

    def add(self, checksums_df: DataFrame, batch_id: int) -> None:
        """Record a batch idempotently, skipping any writes that an earlier attempt committed."""
        match_keys = quote_all(self._identity)
        if not self._log.has(batch_id):
            with self._log.commit(batch_id) as batch_folder:
                write_parquet(
                    checksums_df.groupBy(match_keys).agg(*count_rows_by_side()),
                    batch_folder,
                )
        if not self._open.has(batch_id):
            balances_df = (
                read_parquet(self.spark, self._log.path(batch_id), self._log_schema)
                .selectExpr(*match_keys, "source_rows - copy_rows AS balance")
                .filter("balance != 0")
                .union(self.open_rows())
                .groupBy(match_keys)
                .agg(F.expr("sum(balance) AS balance"))
            )
            self._open.replace(balances_df.filter("balance != 0"), batch_id)

    def open_rows(self) -> DataFrame:
        """Return the unmatched rows. ``balance`` is the source count minus the copy count."""
        return self._open.latest()

    def unmatched(self) -> DataFrame:
        """Return the unmatched rows with their cumulative count per side. This scans the log."""
        log_df = self._log.read(schema=self._log_schema)
        unmatched_df = self.open_rows()
        if log_df is None:
            return local_frame(self.spark, [], self._log_schema)
        match_keys = quote_all(self._identity)
        join_conditions = [
            log_df[name].eqNullSafe(unmatched_df[name]) for name in match_keys
        ]
        return (
            log_df.join(unmatched_df, join_conditions, "semi")
            .groupBy(match_keys)
            .agg(*sum_counts_by_side())
        )


def stream_verify_copy(
    source_df: DataFrame,
    copy_df: DataFrame,
    key: str,
    folder: str,
    interval: str | None = None,
) -> tuple[StreamingQuery, ReconciliationState]:
    """Track in ``folder`` each key and ``row_checksum`` whose count differs between the streams."""
    state = ReconciliationState(source_df.sparkSession, folder, source_df.schema[key])
    hashed_df = row_checksums(
        union_sides(source_df, copy_df), source_df.columns, "row_checksum"
    )
    checksums_df = hashed_df.select(quote(key), "row_checksum", "_is_source")
    return start_foreach_batch(checksums_df, state.add, folder, interval), state
