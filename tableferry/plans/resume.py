"""Resumable migration for partitioned tables too large to restart after every interruption."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

from tableferry import storage
from tableferry.errors import MismatchError, UnsupportedTableError
from tableferry.frames import materialize
from tableferry.functions.sql import quote_all
from tableferry.operators.checksums import (
    Digest,
    digest,
    digest_totals,
    partition_digests,
)
from tableferry.operators.joins import join_partition_summaries
from tableferry.operators.records import parse_lenient
from tableferry.sinks.batches import BatchStore
from tableferry.sinks.parquet import read_parquet, write_with_metrics, write_parquet
from tableferry.sinks.publish import add_partitions, build_target_definition
from tableferry.sinks.swaps import archive_path
from tableferry.sinks.target import open_target
from tableferry.sources.catalog import describe_table
from tableferry.sources.partitions import (
    Partition,
    partition_filter,
    list_partition_folders,
    collect_partitions,
)
from tableferry.sources.tables import (
    read_table,
    table_lines,
    list_table_partitions,
    get_text_partition_paths,
)
from tableferry.storage import OwnFolder

log = logging.getLogger(__name__)

PARTITIONS_PER_STEP = 200

_VERIFIED_PARTITIONS_DIR = "_verified/partitions"


@dataclass(frozen=True)
class StagedPartitions:
    """Staged partitions awaiting verification, and the digest of their source rows."""

    folder: OwnFolder
    expected: Digest


class ResumableMigration:
    """A single migration run that resumes solely from the state stored in the target.

    Each step writes a batch of partitions to a hidden staging directory, verifies them, checkpoints
    them and moves them into the table. The table therefore contains only verified partitions, which
    are never rewritten. Data staged by an interrupted run is checked against the source, then
    committed or archived outside the target. A step lists and registers only its own partitions.
    """

    def __init__(
        self, spark: SparkSession, destination: str, database: str, table: str
    ):
        self.spark = spark
        self.source = describe_table(spark, database, table)
        self.table = build_target_definition(self.source, destination)
        self._keys = self.source.partition_keys
        if not self._keys:
            raise UnsupportedTableError(
                f"{self.source.full_name} has no partitions to resume from"
            )
        open_target(spark, self.table, "resumable migration", [self.source.location])

        run_store = BatchStore(spark, storage.join(self.table.location, "_runs"))
        self.run_no = run_store.next_number()
        storage.write_text_file(
            spark, run_store.path(self.run_no), spark.sparkContext.applicationId
        )
        self._steps = BatchStore(spark, storage.join(self.table.location, "_steps"))
        # The previous run may have stopped between committing its last step and moving the files.
        for step in self._steps.numbers()[-1:]:
            self._move_into_table(step)
        for staging_dir in self._steps.drafts():
            self._adopt(staging_dir)

    def pending(self, predicate: str = "true") -> list[Partition]:
        """Return the source partitions matching ``predicate`` that no run has verified yet."""
        verified_df = self._steps.read(_VERIFIED_PARTITIONS_DIR)
        completed = (
            set()
            if verified_df is None
            else set(collect_partitions(verified_df, self._keys))
        )
        return sorted(
            set(list_table_partitions(self.spark, self.source, predicate)) - completed,
            key=str,
        )

    def write(self, partitions: Sequence[Partition]) -> StagedPartitions:
        """Write ``partitions`` to a staging directory, computing their digest in the same pass."""
        source_df = self._source_rows(partitions)
        with self._steps.draft() as folder:
            source_digest, _ = write_with_metrics(
                source_df, folder, source_df.columns, self._keys, with_checksum=False
            )
        return StagedPartitions(folder, source_digest)

    def commit(self, staged: StagedPartitions) -> None:
        """Verify the staged partitions, record their digests and publish them."""
        step = self._steps.next_number()
        with self._steps.commit(step, staged.folder) as folder:
            self._record(folder.path, staged.expected)
        self._move_into_table(step)

    def copy(
        self, predicate: str = "true", partitions_per_step: int = PARTITIONS_PER_STEP
    ) -> None:
        """Migrate the pending partitions matching ``predicate``, checkpointing after each step."""
        pending = self.pending(predicate)
        for start in range(0, len(pending), partitions_per_step):
            self.commit(self.write(pending[start : start + partitions_per_step]))

    def verify(self) -> DataFrame:
        """Verify the target, read through the catalog, against the current source.

        Only partitions copied by earlier runs are reread from the source, as they may have changed.
        Returns each partition's ``row_count``, ``checksum`` and run number (``finished_in``).
        """
        if not self._steps.numbers():
            self.commit(self.write([]))
        quoted_keys = quote_all(self._keys)
        current_run_df = self._steps.read(_VERIFIED_PARTITIONS_DIR).filter(
            f"finished_in = {self.run_no}"
        )
        partitions_to_rescan = set(list_table_partitions(self.spark, self.source)) - {
            *collect_partitions(current_run_df, self._keys)
        }
        expected_df = (
            partition_digests(
                self._source_rows(list(partitions_to_rescan)),
                self._keys,
                with_checksum=False,
            )
            .selectExpr(
                *quoted_keys,
                "`rows` AS source_rows",
                "fingerprint AS source_fingerprint",
            )
            .union(
                current_run_df.selectExpr(
                    *quoted_keys, "verified_rows", "verified_fingerprint"
                )
            )
        )
        actual_df = partition_digests(self._rows(), self._keys)
        comparison_df = materialize(
            join_partition_summaries(expected_df, actual_df, self._keys)
        )
        match_condition = (
            "`rows` <=> source_rows AND fingerprint <=> source_fingerprint"
        )
        if mismatch := comparison_df.filter(f"NOT ({match_condition})").first():
            raise MismatchError(
                f"a partition of {self.table.full_name} differs: {mismatch}"
            )
        return join_partition_summaries(
            comparison_df, self._steps.read(_VERIFIED_PARTITIONS_DIR), self._keys
        ).selectExpr(*quoted_keys, "finished_in", "`rows` AS row_count", "checksum")

    def _rows(self) -> DataFrame:
        return self.spark.table(self.table.sql_name)

    @cached_property
    def _text_partitions(self) -> dict[Partition, dict[Partition, str]]:
        return get_text_partition_paths(self.spark, self.source)

    @cached_property
    def _whole_source(self) -> DataFrame:
        return read_table(self.spark, self.source)

    def _source_rows(self, partitions: Sequence[Partition]) -> DataFrame:
        if self.source.text_format is None:
            return self._whole_source.filter(partition_filter(self._keys, partitions))
        partition_paths = {}
        for partition in partitions:
            partition_paths |= self._text_partitions.get(partition, {})
        return parse_lenient(
            table_lines(self.spark, self.source, partition_paths), self.source
        )

    def _record(self, staging_dir: str, expected: Digest) -> None:
        """Store per-partition digests in ``staging_dir`` if their totals match ``expected``."""
        staged_df = read_parquet(self.spark, staging_dir, self._rows().schema)
        observation = Observation()
        digests_df = partition_digests(staged_df, self._keys, with_checksum=False)
        checkpoint_df = digests_df.observe(observation, *digest_totals()).selectExpr(
            *quote_all(self._keys),
            f"{self.run_no} AS finished_in",
            "`rows` AS verified_rows",
            "fingerprint AS verified_fingerprint",
        )
        with OwnFolder(
            self.spark, storage.join(staging_dir, _VERIFIED_PARTITIONS_DIR)
        ) as folder:
            write_parquet(checkpoint_df, folder)
            # Fingerprints include the partition keys, so equal totals imply correct partitioning.
            actual = Digest(
                observation.get["rows"], None, observation.get["fingerprint"]
            )
            if actual != expected:
                raise MismatchError(
                    f"a draft of {self.table.full_name}", expected, actual
                )
        log.info("Verified %d more rows of %s", actual.row_count, self.table.full_name)

    def _adopt(self, staging_dir: str) -> None:
        """Commit an interrupted run's staged data if it matches the source, or else archive it."""
        staged_partitions = list_partition_folders(
            self.spark, staging_dir, self._keys
        ).keys()
        partitions_to_recover = [
            partition for partition in self.pending() if partition in staged_partitions
        ]
        expected = digest(self._source_rows(partitions_to_recover), with_checksum=False)
        if storage.exists(
            self.spark,
            checkpoint_path := storage.join(staging_dir, _VERIFIED_PARTITIONS_DIR),
        ):
            archive_path(self.spark, checkpoint_path, self.table.location)
        try:
            self._record(staging_dir, expected)
        except (MismatchError, Py4JJavaError):
            log.warning(
                "The draft %s of a stopped run cannot be used",
                staging_dir,
                exc_info=True,
            )
            partitions_to_recover = []
        if not partitions_to_recover:
            archive_path(self.spark, staging_dir, self.table.location)
            return
        step = self._steps.next_number()
        storage.move(self.spark, staging_dir, self._steps.path(step))
        self._move_into_table(step)

    def _move_into_table(self, step: int) -> None:
        partition_paths = list_partition_folders(
            self.spark, self._steps.path(step), self._keys
        )
        for path in partition_paths.values():
            partition_segments = path.split("/")[-len(self._keys) :]
            storage.move(
                self.spark, path, storage.join(self.table.location, *partition_segments)
            )
        add_partitions(self.spark, self.table, list(partition_paths))


def migrate_resumably(
    spark: SparkSession,
    destination: str,
    database: str,
    table: str,
    *,
    partitions_per_step: int = PARTITIONS_PER_STEP,
) -> DataFrame:
    """Start or resume the migration of a partitioned table and return a per-partition report."""
    migration = ResumableMigration(spark, destination, database, table)
    migration.copy(partitions_per_step=partitions_per_step)
    return migration.verify()
