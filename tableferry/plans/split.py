"""Split oversized LZO files into chunks so they can be migrated in parallel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.errors import MismatchError
from tableferry.frames import materialize
from tableferry.functions.equality import wrapping_sum
from tableferry.functions.murmur import text_checksum
from tableferry.functions.sql import zero_if_null
from tableferry.operators.joins import join_lookup
from tableferry.sinks.lzo_text import write_lzo_text
from tableferry.sinks.target import require_disjoint_paths
from tableferry.sources.lzo import LzoFolder, add_line_numbers
from tableferry.storage import OwnFolder
from tableferry.task_files import copy_files

# Bytes reserved for a chunk's header and end marker. Block overhead adds under 1% to the text size.
_FRAME_OVERHEAD_BYTES = 100


def split_large_files(
    spark: SparkSession, source_folder: str, destination: str, max_bytes: int
) -> DataFrame:
    """Copy a folder's ``.lzo`` files to a new folder, splitting those larger than ``max_bytes``.

    Files are split on line boundaries, and chunk names sort in source order. Only a single-line
    chunk can exceed the limit. The source is not modified; the destination is removed on failure.

    Returns each file's ``file_name``, ``stored_bytes``, ``piece_count``, ``largest_piece_bytes``,
    and the ``line_count`` and ``hash_sum`` of its chunks. Chunks are read back to verify line
    content and order. Each file is decoded by one task, but its chunks are compressed in parallel.
    """
    if max_bytes <= 2 * _FRAME_OVERHEAD_BYTES:
        raise ValueError(f"a piece needs more than {2 * _FRAME_OVERHEAD_BYTES} bytes")
    require_disjoint_paths(spark, destination, [source_folder])
    source = LzoFolder(spark, source_folder)
    files = source.files().selectExpr("file_name", "length AS stored_bytes")
    small_files = files.filter(f"stored_bytes <= {max_bytes}").select("file_name")
    lines = add_line_numbers(
        source.lines(f"_metadata.file_size > {max_bytes}"), "file_name"
    )
    lines = _with_chunk_start_line(lines, max_bytes * 99 // 100 - _FRAME_OVERHEAD_BYTES)
    chunk_plan = materialize(
        lines.groupBy("file_name", "first_line")
        .agg(_fingerprint_agg("line_no - first_line + 1").alias("expected"))
        .selectExpr(
            "*", "row_number() OVER (ORDER BY file_name, first_line) - 1 AS piece_no"
        )
    )
    with OwnFolder(spark, destination) as folder:
        chunks = (
            _compute_file_fingerprints(source, f"_metadata.file_size <= {max_bytes}")
            .join(small_files, "file_name", "right")
            .selectExpr("file_name", "file_name AS piece", "fingerprint AS expected")
        )
        if chunk_count := chunk_plan.count():
            chunks = chunks.unionByName(
                _write_chunks(lines, chunk_plan, chunk_count, folder)
            )
        copy_files(small_files, storage.qualify_path(spark, source_folder), folder.path)
        report = materialize(
            files.join(_read_chunk_stats(chunks, folder.path), "file_name", "left")
        )
        if mismatch := report.filter("NOT matches").first():
            raise MismatchError(f"the pieces of {mismatch.file_name} differ from it")
    metric_columns = ("piece_count", "largest_piece_bytes", "line_count", "hash_sum")
    return report.selectExpr(
        "file_name", "stored_bytes", *zero_if_null(*metric_columns)
    )


def _with_chunk_start_line(lines: DataFrame, max_text_bytes: int) -> DataFrame:
    """Add ``first_line``, the starting line number of the chunk each line belongs to."""
    lines = lines.selectExpr("*", "0L AS first_line")

    def assign_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_line, bytes_left = 0, 0
        for batch in batches:
            line_numbers = batch["line_no"].to_numpy()
            offsets = np.r_[
                0, np.cumsum(pc.binary_length(batch["line_text"]).to_numpy() + 1)
            ]
            file_starts = np.r_[np.flatnonzero(line_numbers == 1), len(batch)]
            starts, i = np.empty(len(batch), np.int64), 0
            while i < len(batch):
                if line_numbers[i] == 1 or offsets[i + 1] - offsets[i] > bytes_left:
                    start_line = line_numbers[i]
                    bytes_left = max_text_bytes
                max_end = max(
                    np.searchsorted(offsets, offsets[i] + bytes_left, "right") - 1,
                    i + 1,
                )
                end = min(
                    max_end, file_starts[np.searchsorted(file_starts, i, "right")]
                )
                starts[i:end] = start_line
                i, bytes_left = end, bytes_left - (offsets[end] - offsets[i])
            yield batch.drop_columns("first_line").append_column(
                "first_line", pa.array(starts)
            )

    return lines.mapInArrow(assign_chunks, lines.schema)


def _write_chunks(
    lines: DataFrame, plan: DataFrame, count: int, folder: OwnFolder
) -> DataFrame:
    """Write one chunk per task and return the plan with file names, joined on partition ID."""
    key = "struct(file_name, first_line) AS cut"
    lines = lines.selectExpr(key, "line_no", "line_text")
    chunk_ids = plan.selectExpr(key, "piece_no")
    chunked_lines = join_lookup(lines, chunk_ids, "cut", count)
    # Readers strip one leading byte order mark (BOM), so duplicate it when a chunk starts with one.
    needs_bom = r"line_no = cut.first_line AND startswith(line_text, '\ufeff')"
    sorted_lines = chunked_lines.repartitionById(
        count, "piece_no"
    ).sortWithinPartitions("line_no")
    write_lzo_text(
        sorted_lines.selectExpr(rf"if({needs_bom}, '\ufeff', '') || line_text"), folder
    )
    files = materialize(LzoFolder(folder.spark, folder.path).files())
    names = files.selectExpr(
        "file_name AS piece", "int(split_part(file_name, '-', 2)) AS piece_no"
    )
    return plan.join(names, "piece_no", "left").select("file_name", "piece", "expected")


def _read_chunk_stats(chunks: DataFrame, folder: str) -> DataFrame:
    output = LzoFolder(chunks.sparkSession, folder)
    actual_stats = output.files().join(
        _compute_file_fingerprints(output), "file_name", "left"
    )
    return (
        chunks.join(
            actual_stats.withColumnRenamed("file_name", "piece"), "piece", "left"
        )
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS piece_count"),
            F.expr("max(length) AS largest_piece_bytes"),
            F.expr("sum(line_count) AS line_count"),
            F.expr(f"{wrapping_sum('hash_sum', 64)} AS hash_sum"),
            F.expr(
                "bool_and(length IS NOT NULL AND expected <=> fingerprint) AS matches"
            ),
        )
    )


def _compute_file_fingerprints(folder: LzoFolder, where: str = "true") -> DataFrame:
    return (
        add_line_numbers(folder.lines(where), "file_name")
        .withColumn("checksum", text_checksum("line_text"))
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"{wrapping_sum('checksum')} AS hash_sum"),
            _fingerprint_agg("line_no").alias("fingerprint"),
        )
    )


def _fingerprint_agg(position_expr: str) -> Column:
    return F.expr(wrapping_sum(f"xxhash64({position_expr}, line_text)", 64))
