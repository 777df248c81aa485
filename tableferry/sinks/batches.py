"""Atomically committed batch folders for restartable jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry import storage
from tableferry.frames import local_frame
from tableferry.sinks.parquet import write_parquet
from tableferry.storage import GlobListing, OwnFolder

BATCH_KEY = "batch_no"

_STAGING_DIR = "_drafts"


class BatchStore:
    """Store batches in ``batch_no=<n>`` subfolders.

    Each batch is written to a hidden staging folder and committed with a single rename. Like
    Spark's streaming checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, batch_no: int) -> str:
        return storage.join(self.folder, f"{BATCH_KEY}={batch_no}")

    def has(self, batch_no: int) -> bool:
        return storage.exists(self.spark, self.path(batch_no))

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        paths = GlobListing(self.spark, self.folder, f"{BATCH_KEY}=*").paths
        return sorted(int(path.rpartition("=")[2]) for path in paths)

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def draft(self) -> OwnFolder:
        """Return a new staging folder, hidden from readers until it is moved to a batch path."""
        return OwnFolder(
            self.spark,
            storage.join(self.folder, _STAGING_DIR, storage.unique_name("d")),
        )

    def drafts(self) -> list[str]:
        """List staging folders that are in progress or were left by an interrupted run."""
        return GlobListing(self.spark, self.folder, _STAGING_DIR, "*").paths

    @contextmanager
    def commit(
        self, batch_no: int, staging_folder: OwnFolder | None = None
    ) -> Iterator[OwnFolder]:
        """Yield a staging folder. Commit it as ``batch_no`` on success, or remove it on failure."""
        with staging_folder or self.draft() as folder:
            yield folder
            folder.move_to(self.path(batch_no))

    def read(
        self, subfolder: str = "", schema: StructType | None = None
    ) -> DataFrame | None:
        """Read ``subfolder`` from all committed batches, or return ``None`` if there are none."""
        if not GlobListing(self.spark, self.folder, f"{BATCH_KEY}=*"):
            return None
        pattern = storage.join(
            storage.escape_glob(self.folder), f"{BATCH_KEY}=*", subfolder
        )
        return self.spark.read.load(pattern, "parquet", schema)


class SnapshotStore(BatchStore):
    """A batch store where each batch is a full snapshot that supersedes the previous one."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        super().__init__(spark, folder)
        self._schema = schema
        self._written: list[OwnFolder] = []

    def latest(self, before: float = math.inf) -> DataFrame:
        """Return the latest snapshot numbered below ``before``, or an empty DataFrame if none."""
        batch_numbers = [batch_no for batch_no in self.numbers() if batch_no < before]
        paths = [
            storage.escape_glob(self.path(batch_no)) for batch_no in batch_numbers[-1:]
        ]
        if not paths:
            return local_frame(self.spark, [], self._schema)
        return self.spark.read.load(paths, "parquet", self._schema)

    def replace(self, df: DataFrame, batch_no: int) -> None:
        """Commit a new snapshot and expire older ones written by this run.

        The previous snapshot is retained for in-flight readers.
        """
        with self.commit(batch_no) as snapshot_folder:
            write_parquet(df, snapshot_folder)
        self._written.append(snapshot_folder)
        if len(self._written) > 2:
            self._written.pop(0).remove()
