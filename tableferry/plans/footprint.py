"""Measure the storage footprint of migrated tables using only file listings and Parquet footers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.frames import local_frame, union_all
from tableferry.functions.sql import literal
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.lzo import LzoFolder, FileStats
from tableferry.sources.partitions import partition_locations
from tableferry.task_files import TaskFileSystem
from tableferry.threads import run_concurrently


def audit_parquet_files(spark: SparkSession, table: TableDefinition) -> DataFrame:
    """Return a Parquet table's file, value and byte counts per stored column and ``codec``.

    This shows whether every file uses Snappy and which columns use the most storage. Tasks read
    only the footers of files in the table's catalog locations. Files with no rows are not counted.
    """

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open(path) as file:
                footer = pq.read_metadata(file)
            chunks = [
                {
                    "col_name": chunk.path_in_schema,
                    "codec": chunk.compression,
                    "row_group": group_index,
                    "value_count": chunk.num_values,
                    "plain_bytes": chunk.total_uncompressed_size,
                    "stored_bytes": chunk.total_compressed_size,
                }
                for group_index in range(footer.num_row_groups)
                for chunk in map(
                    footer.row_group(group_index).column, range(footer.num_columns)
                )
            ]
            if chunks:
                yield pa.RecordBatch.from_pylist(chunks)

    metrics = ("value_count", "plain_bytes", "stored_bytes")
    columns = [
        "col_name string, codec string, row_group bigint",
        *(f"{m} bigint" for m in metrics),
    ]
    folders = [
        storage.escape_glob(path) for path in partition_locations(spark, table).values()
    ]
    return (
        spark.read.load(folders, "binaryFile")
        .select("path")
        .mapInArrow(read_footers, ", ".join(columns))
        .groupBy("col_name", "codec")
        .agg(
            F.expr("count_if(row_group = 0) AS file_count"),
            F.expr("count(*) AS row_groups"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )


def compute_storage_savings(
    spark: SparkSession, table_pairs: Sequence[tuple[TableDefinition, TableDefinition]]
) -> DataFrame:
    """Return file counts, sizes and storage savings for each text table and its target.

    Only file listings are read. Small tables can grow because each Parquet file has its own footer.
    """

    def get_stats(source: TableDefinition) -> tuple[str, FileStats]:
        return (
            source.full_name,
            LzoFolder(spark, source.location, source.partition_keys).volume,
        )

    lzo_stats = dict(
        run_concurrently(
            spark, (partial(get_stats, source) for source, _ in table_pairs)
        )
    )
    sizes = [
        local_frame(
            spark,
            (
                (name, True, stats.files, stats.total_bytes)
                for name, stats in lzo_stats.items()
            ),
            "table_name string, is_text boolean, files bigint, bytes bigint",
        )
    ]
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    for source, target in table_pairs:
        files = reader.load(storage.escape_glob(target.location), "binaryFile")
        sizes.append(
            files.selectExpr(literal(source.full_name), "false", "1L", "length")
        )
    return (
        union_all(sizes)
        .groupBy("table_name")
        .agg(
            F.expr("sum(if(is_text, files, 0)) AS lzo_files"),
            F.expr("sum(if(is_text, bytes, 0)) AS lzo_bytes"),
            F.expr("sum(if(is_text, 0, files)) AS parquet_files"),
            F.expr("sum(if(is_text, 0, bytes)) AS parquet_bytes"),
        )
        .selectExpr(
            "*",
            "lzo_bytes - parquet_bytes AS saved_bytes",
            "round(try_divide(lzo_bytes - parquet_bytes, lzo_bytes), 4) AS saved_share",
        )
    )
