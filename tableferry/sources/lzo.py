"""Lazily read lines from a directory of lzop-compressed text files, the same way at any size."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.errors import DamagedInputError, NoInputError
from tableferry.frames import input_files
from tableferry.functions import paths
from tableferry.functions.sql import literal, quote_all
from tableferry.sources.codec import lzo_reader

log = logging.getLogger(__name__)

DATA_FILE_PATTERN = "[!_.]*.lzo"
# Files above this size trigger a warning. Like any other file, each is read by a single task.
OVERSIZED_BYTES = 2**30

_FILE_NAME_EXPR = paths.unescape("_metadata.file_name")
_IS_DATA_FILE = r"url RLIKE r'/(?![_.])[^/]*\.lzo\z'"
_SCHEMAS_BY_FORMAT = {
    "text": "line_text string",
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
}


class FileStats(NamedTuple):
    """Data file statistics: file count, empty file count, total size and largest size."""

    files: int
    empty_files: int
    total_bytes: int
    largest_bytes: int


@dataclass(frozen=True)
class LzoFolder:
    """A table's data files: the non-hidden ``*.lzo`` files directly under its directory.

    With ``partition_keys``, the files are instead nested in one ``key=value`` directory per key,
    and ``only`` can restrict the listing to specific partition paths. Index files, marker files,
    hidden files and other subdirectories are ignored.
    """

    spark: SparkSession
    path: str
    partition_keys: Sequence[str] = ()
    only: Sequence[str] | None = None

    @property
    def volume(self) -> FileStats:
        return self._listing[0]

    def require_data(self) -> None:
        """Raise if there are no data files or any is zero bytes, which Spark silently skips."""
        if not self.volume.files:
            pattern = storage.join(self.path, *self._levels, DATA_FILE_PATTERN)
            raise NoInputError(f"no data file matches {pattern}")
        if empty_count := self.volume.empty_files:
            raise DamagedInputError(
                f"{empty_count} .lzo file(s) in {self.path} have no bytes"
            )

    def files(self) -> DataFrame:
        """Return ``file_name``, ``length`` and ``modified_at`` per data file without opening it."""
        self.require_data()
        columns = (
            f"{_FILE_NAME_EXPR} AS file_name",
            "length",
            "modificationTime AS modified_at",
        )
        return self._load("binaryFile").selectExpr(*columns)

    def lines(self, predicate: str = "true") -> DataFrame:
        """Return one row per line: ``file_name``, ``line_text`` and partition values as strings.

        ``predicate`` filters partitions, or files when built with ``file_name_filter``. Each file
        is read sequentially by a single task, and a corrupt file fails the job.
        """
        return self.located_lines(predicate).drop("_file_path")

    def located_lines(self, predicate: str = "true") -> DataFrame:
        """Return ``lines`` with an extra ``_file_path`` column, relative to the root directory."""
        self.require_data()
        if self.volume.largest_bytes > OVERSIZED_BYTES:
            message = "%s has a file of %d bytes that one task must read; see split_large_files"
            log.warning(message, self.path, self.volume.largest_bytes)
        file_columns = (
            f"{_FILE_NAME_EXPR} AS file_name",
            f"{self._path_below} AS _file_path",
        )
        text_df = self._load("text").filter(predicate)
        return text_df.selectExpr(
            *file_columns, "line_text", *quote_all(self.partition_keys)
        )

    @property
    def _levels(self) -> list[str]:
        return [f"{storage.escape_glob(key)}=*" for key in self.partition_keys]

    @cached_property
    def _root(self) -> str:
        return storage.qualify_path(self.spark, self.path)

    @property
    def _path_below(self) -> str:
        return paths.relative_path("_metadata.file_path", self._root)

    @property
    def _folders(self) -> list[str]:
        if self.only is None:
            return [storage.join(storage.escape_glob(self.path), *self._levels)]
        return [storage.escape_glob(folder) for folder in self.only]

    @cached_property
    def _listing(self) -> tuple[FileStats, bool]:
        """File stats and whether unexpected subdirectories exist, from Spark's parallel listing."""
        try:
            scan_df = self.spark.read.load(
                self._folders, "binaryFile", recursiveFileLookup=True
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return FileStats(0, 0, 0, 0), False
        # Every file appears once with a null length. Non-empty files appear again with a length.
        sizes_df = scan_df.selectExpr("_metadata.file_path AS url", "length")
        # Coalesce because Spark plans a task for every few files, even though none is opened.
        sizes_df = sizes_df.coalesce(self.spark.sparkContext.defaultParallelism)
        depth_check = paths.is_at_depth("url", self._root, len(self.partition_keys))
        num_files, num_nonempty, total_bytes, max_bytes, num_unexpected = (
            sizes_df.unionByName(input_files(scan_df), allowMissingColumns=True)
            .selectExpr(
                "*",
                f"{depth_check} AS in_place",
                f"in_place AND {_IS_DATA_FILE} AS data",
            )
            .selectExpr(
                "count_if(data AND length IS NULL)",
                "count_if(data AND length > 0)",
                "sum(length) FILTER (WHERE data)",
                "max(length) FILTER (WHERE data)",
                "count_if(NOT in_place)",
            )
            .first()
        )
        return (
            FileStats(
                num_files, num_files - num_nonempty, total_bytes or 0, max_bytes or 0
            ),
            num_unexpected > 0,
        )

    def _load(self, file_format: str) -> DataFrame:
        """Load the data files as ``file_format``, with partition values as strings."""
        reader = lzo_reader(self.spark).option("pathGlobFilter", DATA_FILE_PATTERN)
        folders, (_, has_unexpected_dirs) = self._folders, self._listing
        base_schema = _SCHEMAS_BY_FORMAT[file_format]
        keys = quote_all(self.partition_keys)
        if not has_unexpected_dirs:
            schema = ", ".join([base_schema, *(f"{key} string" for key in keys)])
            return reader.load(folders, file_format, schema, basePath=self.path)

        # Disable partition discovery, which would treat unexpected subdirectories as partitions.
        # Spark evaluates a path filter once per file and never opens the files it excludes.
        all_files_df = reader.load(
            folders, file_format, base_schema, recursiveFileLookup=True
        )
        partition_exprs = (
            f"{paths.partition_value(self._path_below, level)} AS {key}"
            for level, key in enumerate(keys, start=1)
        )
        is_data_file = paths.is_at_depth("_metadata.file_path", self._root, len(keys))
        return all_files_df.filter(is_data_file).selectExpr("*", *partition_exprs)


def file_name_filter(file_names: Sequence[str]) -> str:
    """Build a predicate for ``LzoFolder.lines`` so that only the named files are opened."""
    return f"{_FILE_NAME_EXPR} IN ({', '.join(map(literal, file_names))})"


def add_line_numbers(lines: DataFrame, file: str) -> DataFrame:
    """Add a 1-based ``line_no`` per ``file``. ``lines`` must come directly from the file scan."""
    lines = lines.selectExpr("*", f"xxhash64({file}) AS line_no")

    def assign_line_numbers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_file_hash, last_line_no = None, 0
        for batch in filter(len, batches):
            file_hashes = batch["line_no"].to_numpy()
            row_idx = np.arange(len(batch))
            is_file_start = np.r_[
                file_hashes[0] != last_file_hash, file_hashes[1:] != file_hashes[:-1]
            ]
            line_nos = (
                row_idx
                - np.maximum.accumulate(np.where(is_file_start, row_idx, -last_line_no))
                + 1
            )
            last_file_hash = file_hashes[-1]
            last_line_no = line_nos[-1]
            yield batch.drop_columns("line_no").append_column(
                "line_no", pa.array(line_nos)
            )

    return lines.mapInArrow(assign_line_numbers, lines.schema)


def scan_lzo_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.lzo`` files directly under ``folder`` as ``file_name``, ``line_text`` rows."""
    return LzoFolder(spark, folder).lines()
