"""Export folders of delivered LZO files that are not part of any table and may be corrupt."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.frames import local_frame, materialize
from tableferry.functions.paths import relative_path
from tableferry.operators.joins import join_lookup
from tableferry.plans.audit import audit_lzo_files, read_decodable_text
from tableferry.sinks.parquet import read_parquet, write_parquet
from tableferry.sinks.swaps import list_visible_entries
from tableferry.sources.lzo import add_line_numbers
from tableferry.storage import OwnFolder
from tableferry.task_files import TaskFileSystem

_IS_DATA_FILE = r"path RLIKE r'\A[^/]++/(?![_.])[^/]*\.lzo\z'"
_STATUS_EXPR = """CASE
    WHEN status IS NULL THEN 'skipped'
    WHEN status = 'sound' THEN 'exported'
    ELSE 'unreadable'
END"""


class DeliveryExport(NamedTuple):
    """Export result: each file's ``path`` and ``status``, and its lines with their ``line_no``."""

    files: DataFrame
    lines: DataFrame


def export_deliveries(
    spark: SparkSession, root: str, output_dir: str
) -> DeliveryExport:
    """List every file in the subfolders of ``root`` and export the lines of the valid LZO files.

    A file is ``skipped`` unless it is a non-hidden ``.lzo`` file directly in its subfolder, and
    ``unreadable`` if it is empty, not lzop or corrupt. Such files contribute no lines and do not
    fail the export. The new ``output_dir`` is published atomically, and ``root`` is not modified.
    """
    storage.require_path_absent(spark, output_dir)
    root = storage.qualify_path(spark, root)
    listing = materialize(_list_all_files(spark, root))
    audited = audit_lzo_files(listing.filter(_IS_DATA_FILE).toDF("file_name"), root)
    files = listing.join(
        audited.selectExpr("file_name AS path", "status"), "path", "left"
    )
    files = files.selectExpr("path", f"{_STATUS_EXPR} AS status")
    text = read_decodable_text(spark, root).selectExpr(
        f"{relative_path('_metadata.file_path', root)} AS path", "value AS line_text"
    )
    with OwnFolder(
        spark, storage.unique_name(f"{storage.qualify_path(spark, output_dir)}_draft")
    ) as staging:
        write_parquet(
            files, files_dir := OwnFolder(spark, storage.join(staging.path, "files"))
        )
        valid_files = read_parquet(spark, files_dir.path, files.schema).filter(
            "status = 'exported'"
        )
        lines = join_lookup(
            add_line_numbers(text, "path"),
            valid_files,
            "path",
            valid_files.count(),
            "semi",
        )
        write_parquet(lines, OwnFolder(spark, storage.join(staging.path, "lines")))
        staging.move_to(output_dir)
    paths = (
        storage.join(storage.escape_glob(output_dir), name)
        for name in DeliveryExport._fields
    )
    return DeliveryExport(*map(spark.read.parquet, paths))


def _list_all_files(spark: SparkSession, root: str) -> DataFrame:
    """List each subfolder's files in tasks, because Spark's own listing omits hidden files."""
    prefix = storage.join(root, "")

    def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            paths = [name + subpath for subpath in fs.below(prefix + name)]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    names = ([path.removeprefix(prefix)] for path in list_visible_entries(spark, root))
    return local_frame(spark, names, "name string").mapInArrow(
        list_files, "path string"
    )
