"""Table metadata from the catalog: columns, comments, partitioning, location and text format."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from tableferry.errors import NoInputError
from tableferry.functions.fields import NULL_MARKER, is_scalar, with_times_as
from tableferry.functions.sql import quote

# Hive's class names for delimited text, and its default separators, outermost first.
TEXT_SERDE = "org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe"
LZO_INPUT_FORMAT = "com.hadoop.mapred.DeprecatedLzoTextInputFormat"
TEXT_OUTPUT_FORMAT = "org.apache.hadoop.hive.ql.io.HiveIgnoreKeyTextOutputFormat"
_DEFAULT_SEPARATORS = "\x01\x02\x03\x04\x05\x06\x07\x08"

# Options that affect line parsing and are only supported by Hive's own reader.
_HIVE_ONLY_OPTIONS = {
    "escape.delim",
    "hive.lazysimple.extended_boolean_literal",
    "serialization.encoding",
    "serialization.last.column.takes.rest",
    "skip.footer.line.count",
    "skip.header.line.count",
    "timestamp.formats",
}


@dataclass(frozen=True)
class TextFormat:
    """The delimiters and null marker of an LZO text table."""

    delimiter: str = _DEFAULT_SEPARATORS[0]
    item_separator: str = _DEFAULT_SEPARATORS[1]
    key_separator: str = _DEFAULT_SEPARATORS[2]
    null_marker: str = NULL_MARKER

    @property
    def nested_separators(self) -> list[str]:
        """The separators inside a field, outermost first."""
        return [self.item_separator, self.key_separator, *_DEFAULT_SEPARATORS[3:]]


@dataclass(frozen=True)
class ColumnDefinition:
    """Column metadata. The data type preserves char and varchar lengths."""

    name: str
    data_type: DataType
    comment: str | None = None
    is_partition: bool = False


@dataclass(frozen=True)
class TableDefinition:
    """Table metadata, with partition columns ordered last.

    ``text_format`` is set for plain delimited LZO text. For text that requires the table's declared
    reader, ``own_format`` describes the custom format or options instead.
    """

    database: str
    name: str
    columns: tuple[ColumnDefinition, ...]
    location: str | None = None
    comment: str | None = None
    text_format: TextFormat | None = None
    own_format: str | None = None

    @property
    def full_name(self) -> str:
        """The unquoted ``database.table`` name, for messages and reports."""
        return f"{self.database}.{self.name}"

    @property
    def sql_name(self) -> str:
        """The quoted name, for SQL and ``spark.table``."""
        return quote(self.database, self.name)

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.data_type) for c in self.columns])

    @property
    def stored_columns(self) -> list[ColumnDefinition]:
        """The non-partition columns, whose values are stored in the data files."""
        return [column for column in self.columns if not column.is_partition]

    @property
    def partition_columns(self) -> list[ColumnDefinition]:
        return [column for column in self.columns if column.is_partition]

    @property
    def partition_keys(self) -> list[str]:
        return [column.name for column in self.partition_columns]

    @property
    def is_text(self) -> bool:
        return bool(self.text_format or self.own_format)

    @property
    def is_flat(self) -> bool:
        """Whether the table is unpartitioned with only scalar columns, so a line is a full row."""
        return not self.partition_keys and all(
            is_scalar(c.data_type) for c in self.columns
        )

    def partitioned_by(self, keys: Sequence[str]) -> TableDefinition:
        """Return a copy partitioned by ``keys``, with those columns moved to the end."""
        by_name = {column.name: column for column in self.columns}
        if unknown_keys := [key for key in keys if key not in by_name]:
            raise ValueError(
                f"{self.full_name} has no column {', '.join(unknown_keys)}"
            )
        column_order = [*(name for name in by_name if name not in keys), *keys]
        columns = (
            replace(by_name[name], is_partition=name in keys) for name in column_order
        )
        return replace(self, columns=tuple(columns))

    def with_times_as(self, time_type: DataType) -> TableDefinition:
        """Return a copy using ``time_type`` for every timestamp, with or without a time zone."""
        columns = (
            replace(c, data_type=with_times_as(c.data_type, time_type))
            for c in self.columns
        )
        return replace(self, columns=tuple(columns))


@cache
def parse_type(ddl: str) -> DataType:
    """Parse a DDL type string such as ``varchar(5)`` or ``map<string,int>``."""
    return DataType.fromDDL(ddl)


def columns_from_schema(schema: StructType) -> tuple[ColumnDefinition, ...]:
    """Build column definitions from a schema, preserving comments and char/varchar lengths."""
    columns = []
    for field in schema:
        declared_type = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
        data_type = parse_type(declared_type) if declared_type else field.dataType
        columns.append(
            ColumnDefinition(field.name, data_type, field.metadata.get("comment"))
        )
    return tuple(columns)


def describe(spark: SparkSession, table_spec: str) -> dict:
    """Return catalog metadata for a quoted table name with an optional partition clause."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table_spec} AS JSON").first()[0])


def describe_table(
    spark: SparkSession, database: str, table: str, own_reader: bool = False
) -> TableDefinition:
    """Load a table definition from the catalog. Nothing is inferred from the data.

    Timestamps in delimited text have no time zone, so ``timestamp`` is mapped to ``timestamp_ntz``
    for such tables and session settings cannot shift the values. With ``own_reader``, the table
    uses its declared reader, such as Hive's, and keeps that reader's types.
    """
    sql_name = quote(database, table)
    if not spark.catalog.tableExists(sql_name):
        raise NoInputError(f"table {database}.{table} does not exist")
    metadata = describe(spark, sql_name)
    options = metadata.get("storage_properties", {}) | metadata.get(
        "table_properties", {}
    )
    columns = columns_from_schema(spark.table(sql_name).schema)
    definition = TableDefinition(
        database, table, columns, metadata.get("location"), metadata.get("comment")
    ).partitioned_by(metadata.get("partition_columns", []))
    custom_format = _detect_custom_format(metadata, options)
    if own_reader or custom_format or metadata.get("input_format") != LZO_INPUT_FORMAT:
        return replace(definition, own_format=custom_format)
    ntz_definition = definition.with_times_as(TimestampNTZType())
    return replace(ntz_definition, text_format=_parse_text_format(options))


def _detect_custom_format(metadata: dict, options: dict[str, str]) -> str | None:
    if (provider := metadata.get("provider", "").lower()) in ("csv", "text"):
        return f"the {provider} format"
    if not re.search("Lzo|TextInputFormat", metadata.get("input_format", "")):
        return None
    classes = {metadata["input_format"], metadata.get("serde_library", TEXT_SERDE)}
    unsupported = (classes - {LZO_INPUT_FORMAT, TEXT_SERDE}) | (
        options.keys() & _HIVE_ONLY_OPTIONS
    )
    return ", ".join(sorted(unsupported)) or None


def _parse_text_format(options: dict[str, str]) -> TextFormat:
    return TextFormat(
        _parse_separator(
            options, _DEFAULT_SEPARATORS[0], "field.delim", "serialization.format"
        ),
        # The typo in "colelction.delim" is intentional: Hive used that spelling until version 3.
        _parse_separator(
            options, _DEFAULT_SEPARATORS[1], "collection.delim", "colelction.delim"
        ),
        _parse_separator(options, _DEFAULT_SEPARATORS[2], "mapkey.delim"),
        options.get("serialization.null.format", NULL_MARKER),
    )


def _parse_separator(options: dict[str, str], default: str, *option_names: str) -> str:
    """Parse a separator like Hive: as a character code if numeric, else as its first character."""
    value = next((options[name] for name in option_names if options.get(name)), default)
    return chr(int(value)) if value.isdecimal() and int(value) < 128 else value[0]
