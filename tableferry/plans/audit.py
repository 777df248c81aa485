"""Check that LZO files are readable without failing the job on a corrupt file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.frames import input_files
from tableferry.functions.equality import wrapping_sum
from tableferry.functions.fields import delimiter_pattern
from tableferry.functions.paths import relative_path
from tableferry.functions.sql import literal, zero_if_null
from tableferry.operators.checksums import line_checksums
from tableferry.sources.codec import lzo_reader
from tableferry.sources.lzop_frames import (
    CorruptFrameError,
    NotLzopError,
    read_uncompressed_size,
)
from tableferry.task_files import TaskFileSystem

# Hadoop's line reader strips the byte order mark, so a valid file may decode this many bytes short.
_BYTE_ORDER_MARK_BYTES = 3


def list_lzo_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each non-hidden ``.lzo`` file, as a path relative to ``folder``.

    The names come from Spark's file index, because a scan returns no rows for a zero-byte file.
    """
    urls = input_files(_recursive_lzo_reader(spark).text(storage.escape_glob(folder)))
    file_name = relative_path("url", storage.qualify_path(spark, folder))
    return urls.selectExpr(f"{file_name} AS file_name")


def audit_lzo_files(listing: DataFrame, folder: str, delimiter: str = ",") -> DataFrame:
    """Fully decompress each listed file, and compute line counts and checksums for valid files.

    ``listing`` holds the ``file_name`` of non-hidden ``.lzo`` files under ``folder``. The resulting
    ``status`` is ``empty``, ``not_lzo``, ``damaged`` or ``sound``.

    Spark can ignore corrupt files but does not report which ones they were. To detect them, each
    file's decoded size is compared with the uncompressed size declared by its blocks.
    """
    folder = storage.qualify_path(listing.sparkSession, folder)
    decoded_size = f"coalesce(decoded_bytes, 0) + {_BYTE_ORDER_MARK_BYTES}"
    status = f"if(framing = 'sound' AND {decoded_size} < plain_bytes, 'damaged', framing) AS status"
    return (
        _inspect_framing(listing, folder)
        .join(
            _compute_decoded_stats(listing.sparkSession, folder, delimiter),
            "file_name",
            "left",
        )
        .selectExpr(
            "file_name", status, "stored_bytes", *zero_if_null("line_count", "hash_sum")
        )
        .selectExpr(
            "* EXCEPT (line_count, hash_sum)",
            "if(status = 'sound', line_count, NULL) AS line_count",
            "if(status = 'sound', hash_sum, NULL) AS hash_sum",
        )
    )


def read_decodable_text(
    spark: SparkSession, folder: str, line_sep: str | None = None
) -> DataFrame:
    """Read all decodable text from non-hidden ``.lzo`` files under ``folder`` into ``value``."""
    reader = _recursive_lzo_reader(spark).option("ignoreCorruptFiles", "true")
    return reader.text(storage.escape_glob(folder), lineSep=line_sep)


def _inspect_framing(listing: DataFrame, folder: str) -> DataFrame:
    prefix = storage.join(folder, "")

    def inspect_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for batch in batches:
            results = []
            for name in batch["file_name"].to_pylist():
                with fs.open(prefix + name) as file:
                    file_size, uncompressed_size, framing_status = (
                        file.size(),
                        0,
                        "sound",
                    )
                    try:
                        uncompressed_size = read_uncompressed_size(file)
                    except NotLzopError:
                        framing_status = "not_lzo" if file_size else "empty"
                    except CorruptFrameError:
                        framing_status = "damaged"
                results.append((name, framing_status, file_size, uncompressed_size))
            if results:
                column_names = ["file_name", "framing", "stored_bytes", "plain_bytes"]
                yield pa.record_batch(
                    list(map(pa.array, zip(*results, strict=True))), column_names
                )

    # The listing is small but each row is expensive to process, so repartition it for parallelism.
    num_tasks = listing.sparkSession.sparkContext.defaultParallelism
    schema = "file_name string, framing string, stored_bytes bigint, plain_bytes bigint"
    return (
        listing.select("file_name")
        .repartition(num_tasks, "file_name")
        .mapInArrow(inspect_files, schema)
    )


def _compute_decoded_stats(
    spark: SparkSession, folder: str, delimiter: str
) -> DataFrame:
    # Split only on LF so that every other byte can be counted; CR and CRLF are handled below.
    text = read_decodable_text(spark, folder, "\n")
    without_trailing_cr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    lines = text.selectExpr(
        "_metadata.file_path AS path",
        "octet_length(value) + 1 AS bytes",
        rf"posexplode(split({without_trailing_cr}, '\r', -1)) AS (place, line_text)",
    )
    return (
        line_checksums(lines, literal(delimiter_pattern(delimiter)))
        .groupBy("path")
        .agg(
            F.expr("sum(if(place = 0, bytes, 0)) AS decoded_bytes"),
            F.expr("count(*) AS line_count"),
            F.expr(f"{wrapping_sum('checksum')} AS hash_sum"),
        )
        .selectExpr(f"{relative_path('path', folder)} AS file_name", "* EXCEPT (path)")
    )


def _recursive_lzo_reader(spark: SparkSession) -> DataFrameReader:
    return lzo_reader(spark).options(recursiveFileLookup=True, pathGlobFilter="*.lzo")
