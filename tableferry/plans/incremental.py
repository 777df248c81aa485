"""Incrementally load new files into a migrated table, processing each file exactly once."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from tableferry import storage
from tableferry.errors import MismatchError
from tableferry.frames import local_frame, materialize
from tableferry.functions.sql import quote
from tableferry.operators.checksums import Digest, digest
from tableferry.operators.joins import join_lookup
from tableferry.operators.records import ERROR_COLUMN, parse_strict, require_flat_text
from tableferry.plans.quarantine import (
    QUARANTINE_DIR,
    get_lineage_columns,
    write_with_quarantine,
)
from tableferry.sinks.batches import BATCH_KEY, BatchStore
from tableferry.sinks.parquet import write_parquet
from tableferry.sinks.publish import build_target_definition
from tableferry.sinks.target import open_target
from tableferry.sources.catalog import (
    ColumnDefinition,
    TableDefinition,
    columns_from_schema,
)
from tableferry.sources.lzo import LzoFolder, file_name_filter
from tableferry.storage import OwnFolder

# A larger backlog is split into separately committed loads, so progress survives an interruption.
FILES_PER_LOAD = 20_000

_LOADED_FILES_DIR = "_loaded/files"


@dataclass(frozen=True)
class LoadResult:
    """File, row and quarantined line counts for a single load."""

    new_files: int
    new_rows: int
    bad_lines: int


class GrowingTarget:
    """The ``<table>_snappy`` target table, with one ``batch_no`` partition per load.

    Each load stages its rows, quarantined lines and file manifest in one folder, which is verified
    and then committed with a single rename. If a run is interrupted, each file is either both
    loaded and recorded, or neither. A failed run does not affect earlier loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: TableDefinition,
        destination: str,
        lineage_schema: StructType | None = None,
    ):
        """Create or reopen the target, prepending any ``lineage_schema`` columns to its schema."""
        require_flat_text(source)
        batch_column = ColumnDefinition(
            BATCH_KEY, LongType(), "Number of the load", True
        )
        columns = (
            *columns_from_schema(lineage_schema or StructType()),
            *source.columns,
            batch_column,
        )
        self.spark = spark
        self.source = source
        self.table = replace(
            build_target_definition(source, destination), columns=columns
        )
        self.batches = BatchStore(spark, self.table.location)
        self._keeps_origin = lineage_schema is not None
        job = "load of lines" if self._keeps_origin else "load of files"
        open_target(spark, self.table, job, [source.location])

    def rows(self) -> DataFrame:
        """Read all loaded rows through the catalog."""
        return self.spark.table(self.table.sql_name).drop(BATCH_KEY)

    def quarantine(self) -> DataFrame | None:
        """Return the quarantined lines from all loads, or ``None`` before the first load."""
        return self.batches.read(QUARANTINE_DIR)

    def append(
        self, number: int, lines: DataFrame, files: DataFrame | None = None
    ) -> tuple[int, int]:
        """Commit ``lines`` as load ``number``. Returns valid row and quarantined line counts."""
        with self.batches.commit(number) as staging:
            result = write_with_quarantine(
                lines, self.source, staging, self._keeps_origin
            )
            if files is not None:
                write_parquet(
                    files,
                    OwnFolder(
                        self.spark, storage.join(staging.path, _LOADED_FILES_DIR)
                    ),
                )
        partition_spec = f"PARTITION ({BATCH_KEY} = {number})"
        self.spark.sql(
            f"ALTER TABLE {self.table.sql_name} ADD IF NOT EXISTS {partition_spec}"
        )
        return result.good_rows, result.bad_lines

    def load_new_files(
        self, files: DataFrame, lines: DataFrame, file_key: str
    ) -> LoadResult:
        """Load the ``lines`` of any ``files`` not yet loaded, regardless of file age."""
        new_files = materialize(self._not_loaded(files, file_key))
        file_count = new_files.count()
        if not file_count:
            return LoadResult(0, 0, 0)
        new_lines = join_lookup(lines, new_files, file_key, file_count, "semi")
        return LoadResult(
            file_count, *self.append(self.batches.next_number(), new_lines, new_files)
        )

    def load_folder(
        self, folder: str, files_per_load: int = FILES_PER_LOAD
    ) -> list[LoadResult]:
        """Load all ``.lzo`` files in ``folder`` with new names, without reopening loaded files."""
        lzo_folder = LzoFolder(self.spark, folder)
        results = []
        while pending := self._not_loaded(lzo_folder.files(), "file_name").take(
            files_per_load
        ):
            lines = lzo_folder.lines(
                file_name_filter([row.file_name for row in pending])
            )
            manifest = local_frame(self.spark, pending, "file_name string")
            results.append(
                LoadResult(
                    len(pending),
                    *self.append(self.batches.next_number(), lines, manifest),
                )
            )
        return results

    def verify(self, lines: DataFrame) -> Digest:
        """Raise unless the table, read through the catalog, matches the valid ``lines``."""
        delimiter = self.source.text_format.delimiter
        records = parse_strict(
            lines, self.source, delimiter, keep=get_lineage_columns(lines)
        )
        rows = self.rows()
        expected = digest(
            records.filter(f"{ERROR_COLUMN} IS NULL"), rows.columns, with_checksum=False
        )
        actual = digest(rows, with_checksum=False)
        if actual != expected:
            raise MismatchError(
                f"{self.table.full_name} differs from its lines", expected, actual
            )
        return actual

    def _not_loaded(self, files: DataFrame, file_key: str) -> DataFrame:
        keys = files.selectExpr(quote(file_key))
        loaded_keys = self.batches.read(_LOADED_FILES_DIR, keys.schema)
        return keys if loaded_keys is None else keys.join(loaded_keys, file_key, "anti")
