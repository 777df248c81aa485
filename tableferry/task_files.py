"""File access from Spark tasks via PyArrow, which supports seeking, unlike Spark's readers."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BUFFER_BYTES = 2**22


class TaskFileSystem:
    """Opens qualified Hadoop paths, caching one connection per file system."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def open(self, path: str) -> pa.NativeFile:
        file_system, location = self._locate(path)
        return file_system.open_input_file(location)

    def below(self, path: str) -> list[str]:
        """List all files at or under ``path``, including hidden ones, with that prefix removed."""
        file_system, location = self._locate(path)
        if file_system.get_file_info(location).is_file:
            return [""]
        file_infos = file_system.get_file_info(
            fs.FileSelector(location, recursive=True)
        )
        return [info.path.removeprefix(location) for info in file_infos if info.is_file]

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically, so that a task and its retry can both safely write it."""
        file_system, location = self._locate(path)
        folder = location.rpartition("/")[0]
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
        file_system.move(temp_path, location)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        root, subpath = re.fullmatch(
            r"([^/]*(?://[^/]*)?)(.*)", path, re.DOTALL
        ).groups()
        if root not in self._roots:
            url = re.sub(r"^s3[an]:", "s3:", quote(root, safe="/:@"))
            self._roots[root] = fs.FileSystem.from_uri(f"{url}/")
        file_system, prefix = self._roots[root]
        return file_system, prefix.rstrip("/") + subpath


def copy_files(files_df: DataFrame, source_folder: str, target_folder: str) -> None:
    """Copy each ``file_name`` from one qualified folder to another on the executors."""

    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs = TaskFileSystem()
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                with task_fs.open(f"{source_folder}/{name}") as file:
                    task_fs.write(
                        f"{target_folder}/{name}",
                        iter(partial(file.read, _COPY_BUFFER_BYTES), b""),
                    )
            yield batch

    files_df.mapInArrow(copy_partition, files_df.schema).write.save(
        format="noop", mode="append"
    )
