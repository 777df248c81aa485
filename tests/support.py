"""Shared test helpers: Python reference implementations, data builders and assertions."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, repeat
from pathlib import Path
from types import ModuleType
from typing import NamedTuple
from unittest import mock

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.frames import local_frame
from tableferry.queries.workspace import Workspace
from tableferry.sinks.parquet import read_parquet
from tableferry.sinks.publish import (
    define_text_table,
    publish,
    recover_partitions,
    drop_external_table,
)
from tableferry.sinks.target import NewTarget, write_table
from tableferry.sources.catalog import (
    TableDefinition,
    TextFormat,
    columns_from_schema,
    parse_type,
)
from tableferry.sources.partitions import partition_locations

SPARK_JOB_ERRORS = (Py4JJavaError, PySparkException)


def reference_checksum(text: str) -> int:
    """Compute the MurmurHash3 checksum over UTF-16 code units, without vectorization."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    encoded = text.encode("utf-16-be")
    state = 0xF7CA7FD2
    for start in range(0, len(encoded), 4):
        word = encoded[start : start + 4]
        state ^= rotate_left(int.from_bytes(word) * 0xCC9E2D51, 15) * 0x1B873593 % 2**32
        if len(word) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(encoded) // 2
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return min(state, 2**32 - 1 - state)


def encode_lzop(
    text: str | bytes, block_bytes: int = 64, flags: int = 0, name: bytes = b""
) -> bytes:
    """Build an lzop stream of uncompressed blocks. Flags 0x1 and 0x100 add per-block checksums."""
    data = text.encode() if isinstance(text, str) else text
    header = struct.pack(
        ">3H2B4IB", 0x1010, 0x2050, 0x0940, 1, 5, flags, 0o100644, 0, 0, len(name)
    )
    header += name
    parts = [b"\x89LZO\x00\r\n\x1a\n", header, struct.pack(">I", zlib.adler32(header))]
    checksum_fns = [
        fn for flag, fn in ((0x1, zlib.adler32), (0x100, zlib.crc32)) if flags & flag
    ]
    for start in range(0, len(data), block_bytes):
        block = data[start : start + block_bytes]
        block_header = [len(block), len(block), *(fn(block) for fn in checksum_fns)]
        parts += [struct.pack(f">{len(block_header)}I", *block_header), block]
    return b"".join([*parts, bytes(4)])


class SimulatedCrash(Exception):
    """Injected failure that interrupts a running job."""


@contextmanager
def stopping(module: ModuleType, name: str, after: int = 0) -> Iterator[None]:
    """Patch a function to fail once after ``after`` calls, and assert that the block raises."""
    effects = chain([mock.DEFAULT] * after, [SimulatedCrash], repeat(mock.DEFAULT))
    mock_fn = mock.Mock(wraps=getattr(module, name), side_effect=effects)
    with mock.patch.object(module, name, mock_fn), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield
    assert mock_fn.call_count > after


@contextmanager
def dying(after: int) -> Iterator[None]:
    """Simulate a process crash with no rollback after ``after`` renames; the block must raise."""
    effects = chain([mock.DEFAULT] * after, repeat(SimulatedCrash))
    with (
        mock.patch.object(storage, "move", wraps=storage.move, side_effect=effects),
        mock.patch.object(storage.OwnFolder, "remove_part", side_effect=SimulatedCrash),
        pytest.raises(SimulatedCrash),
    ):
        yield


def create_df(spark: SparkSession, columns: str, *rows: Sequence) -> DataFrame:
    return local_frame(spark, rows, columns)


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write files under ``folder``, encoding strings as lzop and leaving bytes unchanged."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            encode_lzop(content) if isinstance(content, str) else content
        )
    return str(folder)


def snapshot_files(
    folder: str, pattern: str = "[!.]*.parquet"
) -> dict[Path, tuple[int, bytes]]:
    """Return the mtime and contents of each matching file under ``folder``, to detect changes."""
    paths = (path for path in to_local_path(folder).rglob(pattern) if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in paths}


def definition(
    space: Workspace,
    columns: str,
    keys: Sequence[str] = (),
    name: str = "t",
    delimiter: str = ",",
) -> TableDefinition:
    location = storage.join(space.folder, name)
    column_defs = columns_from_schema(parse_type(columns))
    table = TableDefinition(
        space.database, name, column_defs, location, None, TextFormat(delimiter)
    )
    return table.partitioned_by(keys)


def create_text_table(
    space: Workspace, columns: str, files: dict[str, str | bytes], **options
) -> TableDefinition:
    table = definition(space, columns, **options)
    write_files(to_local_path(table.location), files)
    return define_text_table(space.spark, table)


def create_parquet_table(
    space: Workspace, df: DataFrame, keys: Sequence[str] = (), name: str = "t"
) -> NewTarget:
    location = storage.join(space.folder, name)
    table = TableDefinition(
        space.database, name, columns_from_schema(df.schema), location
    )
    return write_table(df, table.partitioned_by(keys))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison, treating NaNs as equal."""

    def normalize(value):
        if isinstance(value, dict):
            return tuple(map(normalize, value.values()))
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        if isinstance(value, bytearray):
            return bytes(value)
        return "NaN" if value != value else value

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, lacking {missing[:3]}"


def assert_table_rows(
    spark: SparkSession, table: TableDefinition, expected: Iterable
) -> None:
    """Assert the table's rows via the catalog, via its location, and after re-registering it."""
    expected = list(expected)
    assert_rows_equal(spark.table(table.sql_name), expected)
    assert_rows_equal(read_parquet(spark, table.location, table.schema), expected)
    original_locations = partition_locations(spark, table)
    recover_partitions(spark, table)
    assert partition_locations(spark, table) == original_locations
    drop_external_table(spark, table)
    assert_rows_equal(spark.table(publish(spark, table).sql_name), expected)
    assert partition_locations(spark, table) == original_locations


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    rows: int
    bytes: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute ``df`` and return the write metrics for each shuffle in its physical plan."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        if node.nodeName() == "Exchange":
            write_metrics = (
                node.metrics().apply(f"shuffle{x}Written") for x in ("Records", "Bytes")
            )
            columns = {column.name() for column in to_list(node.output())}
            yield ShuffleMetrics(columns, *(metric.value() for metric in write_metrics))
        is_stage = node.nodeName().endswith("QueryStage")
        for child in [node.plan()] if is_stage else to_list(node.children()):
            yield from walk_plan(child)

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            scan_sql = f"read_parquet('{file_glob}', hive_partitioning = false)"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan_sql}")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_duckdb_query(data_dir, sql)
    assert actual.columns == columns, f"{actual.columns} instead of {columns}"
    assert_rows_equal(actual, rows)
