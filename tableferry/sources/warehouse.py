"""A full text warehouse, exported as four Parquet tables so that a single scan covers all of it.

``catalog_tables`` and ``catalog_columns`` hold the table definitions, ``raw_files`` lists the
files in each table's folder, and ``raw_lines`` holds every line of those files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from tableferry import storage
from tableferry.errors import NoInputError
from tableferry.frames import collect_metadata, local_frame
from tableferry.functions.fields import delimiter_pattern
from tableferry.functions.paths import partition_value
from tableferry.functions.sql import literal, quote
from tableferry.operators.joins import join_lookup
from tableferry.sources.catalog import (
    ColumnDefinition,
    TableDefinition,
    TextFormat,
    parse_type,
)

SCHEMAS = {
    "catalog_tables": "table_name string, folder string, field_delim string, table_comment string",
    "catalog_columns": (
        "table_name string, col_position int, col_name string, data_type string,"
        " col_comment string, is_partition boolean"
    ),
    "raw_files": (
        "file_id bigint, table_name string, file_name string,"
        " written_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "raw_lines": "file_id bigint, line_no bigint, line_text string",
}

_BASE_NAME_EXPR = "substring_index(file_name, '/', -1)"
# Extract the partition layout, e.g. 'y=2024/m=01/a.lzo' -> 'y=/m=/'.
_LAYOUT_EXPR = (
    r"regexp_replace(regexp_replace(file_name, r'[^/]*+\z', ''), '=[^/]*', '=')"
)
_SKIP_REASON_EXPR = f"""CASE
    WHEN layout IS NULL THEN 'no_table'
    WHEN NOT endswith(file_name, '.lzo') THEN 'not_lzo'
    WHEN left({_BASE_NAME_EXPR}, 1) IN ('_', '.') THEN 'hidden'
    WHEN {_LAYOUT_EXPR} != layout THEN 'wrong_folder'
END"""


@dataclass(frozen=True)
class Warehouse:
    """The table definitions, files and lines of a text warehouse.

    Only the definitions are small; their count is validated on read, which makes them safe to
    broadcast. Files and lines both grow with the size of the warehouse.
    """

    tables: Sequence[TableDefinition]
    list_files: Callable[[], DataFrame]
    lines: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession

    @cached_property
    def files(self) -> DataFrame:
        """The file listing as of the first access."""
        return self.list_files()

    def with_lines(self, lines: DataFrame) -> Warehouse:
        """Return a copy with the given lines (e.g. a micro-batch) and a refreshed file listing."""
        return replace(self, lines=lines)

    def table(self, full_name: str) -> TableDefinition:
        """Look up a table definition by its ``database.table`` name."""
        for table in self.tables:
            if table.full_name == full_name:
                return table
        raise NoInputError(f"the warehouse has no table {full_name}")

    def only(self, *tables: TableDefinition) -> Warehouse:
        """Return the warehouse filtered to ``tables``."""
        names = ", ".join(literal(table.full_name) for table in tables) or "NULL"
        return Warehouse(
            tables, lambda: self.files.filter(f"table_name IN ({names})"), self.lines
        )

    @cached_property
    def file_count(self) -> int:
        return self.files.count()

    @cached_property
    def stored_columns(self) -> list[tuple[TableDefinition, ColumnDefinition]]:
        """The stored columns of all tables. A column's index in this list is its ``column_no``."""
        return [
            (table, column) for table in self.tables for column in table.stored_columns
        ]

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per table, with the metadata needed to find its files and split its lines."""
        rows, first_column_no = [], 0
        for table in self.tables:
            delimiter = table.text_format.delimiter
            column_count = len(table.stored_columns)
            layout = "".join(f"{key}=/" for key in table.partition_keys)
            pattern = delimiter_pattern(delimiter)
            rows.append(
                (
                    table.full_name,
                    delimiter,
                    pattern,
                    layout,
                    column_count,
                    first_column_no,
                )
            )
            first_column_no += column_count
        return local_frame(
            self.spark,
            rows,
            "table_name string, delimiter string, pattern string, layout string,"
            " width int, first_column_no int",
        )

    def classified_files(self) -> DataFrame:
        """Return each file with its table's catalog row and ``skip_reason`` (null for data files)."""
        joined_df = self.files.join(F.broadcast(self.catalog), "table_name", "left")
        return joined_df.selectExpr("*", f"{_SKIP_REASON_EXPR} AS skip_reason")

    def data_files(self) -> DataFrame:
        """Return the files that a migration reads."""
        return self.classified_files().filter("skip_reason IS NULL")

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Join the lines to ``files`` on ``file_id``. ``files`` should have few, small columns."""
        return join_lookup(self.lines, files, "file_id", self.file_count)

    def data_lines(self, *file_columns: str) -> DataFrame:
        """Return the lines of all data files, with the given expressions over ``data_files``."""
        return self.lines_of(self.data_files().selectExpr("file_id", *file_columns))

    def table_lines(self, table: TableDefinition) -> DataFrame:
        """Return the data lines of one table, with its partition values as strings."""
        partition_exprs = (
            f"{partition_value('file_name', level)} AS {quote(key)}"
            for level, key in enumerate(table.partition_keys, start=1)
        )
        return self.only(table).data_lines(*partition_exprs)


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Read the export in ``folder``, which holds ``<name>.parquet`` for each of the four tables."""

    def read_table(name: str) -> DataFrame:
        path = storage.join(storage.escape_glob(folder), f"{name}.parquet")
        return spark.read.schema(SCHEMAS[name]).parquet(path)

    tables = _build_table_definitions(
        read_table("catalog_tables"), read_table("catalog_columns")
    )
    return Warehouse(tables, lambda: read_table("raw_files"), read_table("raw_lines"))


def format_declared_type(data_type: DataType) -> str:
    """Return the name that the export uses for a scalar type."""
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )


def _build_table_definitions(
    tables: DataFrame, columns: DataFrame
) -> list[TableDefinition]:
    metadata_df = tables.unionByName(columns, allowMissingColumns=True)
    rows = collect_metadata(metadata_df, "tables and columns")
    columns_by_table = defaultdict(list)
    for row in sorted(
        (r for r in rows if r.col_name is not None), key=lambda r: r.col_position
    ):
        # Hive timestamps have no time zone, so the session time zone must not shift them.
        data_type = parse_type(
            "timestamp_ntz" if row.data_type == "timestamp" else row.data_type
        )
        column = ColumnDefinition(
            row.col_name, data_type, row.col_comment, row.is_partition
        )
        columns_by_table[row.table_name].append(column)

    definitions = []
    for row in sorted(
        (r for r in rows if r.col_name is None), key=lambda r: r.table_name
    ):
        database, _, name = row.table_name.rpartition(".")
        table_columns = tuple(columns_by_table[row.table_name])
        text_format = TextFormat(row.field_delim)
        definitions.append(
            TableDefinition(
                database,
                name,
                table_columns,
                row.folder,
                row.table_comment,
                text_format,
            )
        )
    return definitions
