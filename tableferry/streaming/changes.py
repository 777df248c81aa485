"""Keep a migrated table in sync with a CDC stream that contains late and duplicate changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry import storage
from tableferry.functions.sql import quote, quote_all
from tableferry.operators.changes import get_upserted_rows, get_latest_changes
from tableferry.operators.joins import join_lookup
from tableferry.plans.merge import merge_deduplicated_changes
from tableferry.sinks.batches import BatchStore, SnapshotStore
from tableferry.sinks.parquet import read_parquet, write_parquet
from tableferry.sources.catalog import TableDefinition
from tableferry.storage import OwnFolder
from tableferry.streaming.runs import start_foreach_batch

BATCHES_PER_MERGE = 100


class ChangeLog:
    """Tracks a table's pending changes and the last change applied to each key.

    Each batch is appended as a delta, so its cost does not depend on the size of the table.
    ``fold`` merges all deltas at once and stores a snapshot of the last change ID per key. Deletes
    are tracked too, so a stale update cannot restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        target: TableDefinition,
        key: str,
        folder: str,
        own_folders: Sequence[OwnFolder] = (),
    ):
        self.spark = spark
        self._schema = schema
        self._target = target
        self._key = key
        self._deltas = BatchStore(spark, storage.join(folder, "deltas"))
        applied_schema = (
            StructType()
            .add(schema[key])
            .add("last_change_id", schema["change_id"].dataType)
        )
        self._record = SnapshotStore(
            spark, storage.join(folder, "applied"), applied_schema
        )
        self._own_folders = list(own_folders)
        self._own_deltas = []

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch's latest change per key, unless the batch is already stored or merged."""
        if batch_id > self._last_folded() and not self._deltas.has(batch_id):
            with self._deltas.commit(batch_id) as batch_folder:
                write_parquet(get_latest_changes(batch_df, self._key), batch_folder)
            self._own_deltas.append(batch_folder)

    def waiting(self) -> list[int]:
        """Return the IDs of the batches that have not been merged yet."""
        last_merged_id = self._last_folded()
        return [
            batch_id for batch_id in self._deltas.numbers() if batch_id > last_merged_id
        ]

    def fold(self) -> None:
        """Merge all pending changes into the table. Safe to retry if interrupted."""
        if not (pending_ids := self.waiting()):
            return
        with OwnFolder(
            self.spark, storage.new_scratch_path(self.spark, "changes")
        ) as scratch:
            write_parquet(self._newer_than_record(pending_ids), scratch)
            changes_df = read_parquet(self.spark, scratch.path, self._schema)
            revision = merge_deduplicated_changes(
                changes_df, self._target, self._key, own_folders=self._own_folders
            )
            # Keep ownership of the new files so that a later merge can delete those it replaces.
            self._own_folders += revision.installed
            applied_df = self.last_applied().union(
                changes_df.select(quote(self._key), "change_id")
            )
            max_change_id = F.max("last_change_id").alias("last_change_id")
            self._record.replace(
                applied_df.groupBy(quote(self._key)).agg(max_change_id), pending_ids[-1]
            )
        scratch.remove()
        while self._own_deltas:
            self._own_deltas.pop().remove()

    def rows(self) -> DataFrame:
        """Return the table's rows with all pending changes applied (merge-on-read)."""
        target_df = self.spark.table(self._target.sql_name)
        columns = self._target.column_names
        if not (pending_ids := self.waiting()):
            return target_df
        changes_df = self._newer_than_record(pending_ids)
        unchanged_df = join_lookup(
            target_df,
            changes_df.select(quote(self._key)),
            self._key,
            changes_df.count(),
            "anti",
        )
        return unchanged_df.selectExpr(*quote_all(columns)).union(
            get_upserted_rows(changes_df, columns)
        )

    def last_applied(self) -> DataFrame:
        """Return the ``last_change_id`` of each key whose changes have been merged."""
        return self._record.latest()

    def _last_folded(self) -> int:
        return max(self._record.numbers(), default=-1)

    def _newer_than_record(self, batch_ids: Sequence[int]) -> DataFrame:
        paths = [
            storage.escape_glob(self._deltas.path(batch_id)) for batch_id in batch_ids
        ]
        return (
            get_latest_changes(
                self.spark.read.load(paths, "parquet", self._schema), self._key
            )
            .join(self.last_applied(), self._key, "left")
            .filter("last_change_id IS NULL OR change_id > last_change_id")
            .drop("last_change_id")
        )


def stream_apply_changes(
    changes: DataFrame,
    target: TableDefinition,
    key: str,
    folder: str,
    *,
    own_folders: Sequence[OwnFolder] = (),
    interval: str | None = None,
    batches_per_fold: int = BATCHES_PER_MERGE,
) -> tuple[StreamingQuery, ChangeLog]:
    """Log ``changes`` in ``folder`` and merge into ``target`` every ``batches_per_fold`` batches.

    Without an ``interval``, this blocks until all available data is processed and merged. With
    one, it returns immediately: the log's ``rows`` are always current, and calling its ``fold``
    after stopping the query brings the table itself up to date.
    """
    change_log = ChangeLog(
        changes.sparkSession, changes.schema, target, key, folder, own_folders
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log.append(batch_df, batch_id)
        if len(change_log.waiting()) >= batches_per_fold:
            change_log.fold()

    query = start_foreach_batch(changes, process_batch, folder, interval)
    if interval is None:
        query.awaitTermination()
        change_log.fold()
    return query, change_log
