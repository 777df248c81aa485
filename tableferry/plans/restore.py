"""Restore a migrated table to verified LZO text for consumers that cannot read Parquet."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType, TimestampType

from tableferry import storage
from tableferry.errors import MismatchError
from tableferry.functions.fields import NULL_MARKER
from tableferry.functions.sql import pushdown_barrier, literal, quote, quote_all
from tableferry.functions.text import canonical_text
from tableferry.operators.checksums import digest
from tableferry.operators.records import ERROR_COLUMN, require_flat_schema
from tableferry.plans.quarantine import QUARANTINE_DIR
from tableferry.sinks.lzo_text import write_lzo_text
from tableferry.sinks.parquet import read_parquet, write_parquet
from tableferry.sinks.target import NewTarget
from tableferry.sources.catalog import TextFormat, describe_table
from tableferry.sources.tables import read_table
from tableferry.storage import OwnFolder

TEXT_SUFFIX = "_lzo"


@dataclass(frozen=True)
class RestoreResult:
    """The text table, and each quarantined ``row`` with its ``col_name`` and ``reason``."""

    target: NewTarget
    quarantine: DataFrame


def restore_text_table(
    spark: SparkSession,
    destination: str,
    database: str,
    table: str,
    delimiter: str = ",",
) -> RestoreResult:
    """Write a flat table as the unpartitioned text table ``<table>_lzo`` and register it.

    Values are serialized as canonical text without quoting or escaping, and zoned timestamps use
    the session time zone. A row is quarantined if a value contains a ``line_break`` or the
    ``delimiter``, or equals the ``null_marker``. The parsed output and the quarantined rows must
    together equal the input; on a mismatch or any other failure, both are removed.
    """
    if len(delimiter) != 1:
        raise ValueError("a text table's delimiter is one character")
    source = describe_table(spark, database, table)
    text_table = replace(
        source.partitioned_by([]).with_times_as(TimestampNTZType()),
        name=table + TEXT_SUFFIX,
        location=storage.join(destination, table + TEXT_SUFFIX),
        text_format=TextFormat(delimiter),
        own_format=None,
    )
    require_flat_schema(text_table)
    source_df = read_table(spark, source)
    timestamp_columns = (
        field.name
        for field in source_df.schema
        if isinstance(field.dataType, TimestampType)
    )
    source_df = source_df.withColumns(
        {
            name: source_df[quote(name)].cast("timestamp_ntz")
            for name in timestamp_columns
        }
    )

    text_exprs = {
        f.name: canonical_text(quote(f.name), f.dataType) for f in source_df.schema
    }
    values_sql = ", ".join(
        f"coalesce({expr}, {literal(NULL_MARKER)})" for expr in text_exprs.values()
    )
    errors_sql = ", ".join(
        _serialization_error_expr(name, expr, delimiter)
        for name, expr in text_exprs.items()
    )
    checked_df = source_df.selectExpr(
        "*", f"{pushdown_barrier(f'coalesce({errors_sql})')} AS {ERROR_COLUMN}"
    )
    line_expr = f"concat_ws({literal(delimiter)}, {values_sql})"
    lines_df = checked_df.filter(f"{ERROR_COLUMN} IS NULL").selectExpr(line_expr)
    row_expr = f"struct({', '.join(quote_all(source_df.columns))}) AS row"
    invalid_df = checked_df.filter(f"{ERROR_COLUMN} IS NOT NULL").selectExpr(
        row_expr, f"{ERROR_COLUMN}.*"
    )

    with NewTarget(spark, text_table, [source.location]) as target:
        write_lzo_text(lines_df, target.folder)
        quarantine_folder = OwnFolder(
            spark, storage.join(target.folder.path, QUARANTINE_DIR)
        )
        write_parquet(invalid_df.hint("rebalance"), quarantine_folder)
        quarantine_df = read_parquet(spark, quarantine_folder.path, invalid_df.schema)
        combined_df = target.publish().union(quarantine_df.select("row.*"))
        expected, actual = (
            digest(df, with_checksum=False) for df in (source_df, combined_df)
        )
        if actual != expected:
            raise MismatchError(
                f"{text_table.full_name} does not read back", expected, actual
            )
    return RestoreResult(target, quarantine_df)


def _serialization_error_expr(column_name: str, text_expr: str, delimiter: str) -> str:
    error_conditions = {
        "line_break": rf"contains({text_expr}, '\n') OR contains({text_expr}, '\r')",
        "delimiter": f"contains({text_expr}, {literal(delimiter)})",
        "null_marker": f"{text_expr} = {literal(NULL_MARKER)}",
    }
    when_clauses = (
        f"WHEN {condition} THEN struct({literal(column_name)} AS col_name, '{reason}' AS reason)"
        for reason, condition in error_conditions.items()
    )
    return f"CASE {' '.join(when_clauses)} END"
