"""Parse lines of text into typed rows. Every step is a projection; nothing is shuffled.

There are two parsing modes. *Strict* mode marks a line as malformed if it has an invalid field or
a value beyond the last column. *Lenient* mode matches the catalog's reader: invalid fields become
null and extra fields are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.errors import UnsupportedTableError
from tableferry.functions import fields
from tableferry.functions.sql import (
    pushdown_barrier,
    literal,
    quote,
    quote_all,
    type_name,
)
from tableferry.sources.catalog import ColumnDefinition, TableDefinition

FIELDS_COLUMN = "_fields"
ERROR_COLUMN = "_fault"
LOSS_COLUMNS = ("_nulled", "_cut", "_surplus")

PARSE_ERROR_MESSAGE = (
    f"format_string('%s in field %d%s: \"%s\"', {ERROR_COLUMN}.reason, {ERROR_COLUMN}.field_no,"
    f" coalesce(' (' || {ERROR_COLUMN}.col_name || ')', ''), {ERROR_COLUMN}.field_text)"
)


def split_fields(lines_df: DataFrame, pattern: str) -> DataFrame:
    """Add ``fields`` and ``field_count`` by splitting ``line_text`` like Java's ``String.split``.

    Trailing empty fields are dropped, but an empty line yields one empty field. ``pattern`` is a
    SQL expression for the delimiter regex, so it may differ from row to row.
    """
    last_non_empty_from_end = (
        "array_position(reverse(_all), get(array_remove(reverse(_all), ''), 0))"
    )
    trimmed_expr = f"""CASE
        WHEN line_text = '' OR element_at(_all, -1) != '' THEN _all
        ELSE slice(_all, 1, coalesce(size(_all) + 1 - int({last_non_empty_from_end}), 0))
    END"""
    return (
        lines_df.selectExpr("*", f"split(line_text, {pattern}, -1) AS _all")
        .selectExpr("* EXCEPT (_all)", f"{trimmed_expr} AS fields")
        .selectExpr("*", "size(fields) AS field_count")
    )


def normalize_nulls(
    lines_df: DataFrame, delimiter: str, is_pattern: bool = False
) -> DataFrame:
    """Add ``fields``, with missing fields replaced by null, and their ``null_count``."""
    return lines_df.selectExpr(
        "*", f"{fields.split('line_text', delimiter, is_pattern)} AS _all"
    ).selectExpr(
        "* EXCEPT (_all)",
        f"{fields.missing_as_null('_all')} AS fields",
        f"size(_all) - size({fields.present_fields('_all')}) AS null_count",
    )


def parse_strict(
    lines_df: DataFrame,
    table: TableDefinition,
    delimiter: str,
    is_pattern: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse lines, returning the ``keep`` columns, the table columns, ``_fields`` and ``_fault``.

    ``_fault`` is null for a valid line. For a malformed line it holds the ``line_text``, the
    ``reason``, and the ``field_no``, ``field_text`` and ``col_name`` of the first field with that
    error.
    """
    require_flat_schema(table)
    value_cols = [f"_value_{index}" for index in range(len(table.columns))]
    parse_exprs = (
        f"{fields.parse(f'get({FIELDS_COLUMN}, {index})', column.data_type)} AS {value_cols[index]}"
        for index, column in enumerate(table.columns)
    )
    alias_exprs = (
        f"{v} AS {quote(n)}"
        for v, n in zip(value_cols, table.column_names, strict=True)
    )
    return (
        lines_df.selectExpr(
            "*",
            f"{fields.split('line_text', delimiter, is_pattern)} AS {FIELDS_COLUMN}",
        )
        .selectExpr("*", *parse_exprs)
        .selectExpr(
            "*",
            f"{pushdown_barrier(_error_field_number_expr(table.columns, value_cols))} AS _field_no",
        )
        .selectExpr(
            *quote_all(keep),
            *alias_exprs,
            FIELDS_COLUMN,
            f"{_parse_error_expr(table)} AS {ERROR_COLUMN}",
        )
    )


def apply_table_schema(
    lines_df: DataFrame,
    table: TableDefinition,
    delimiter: str,
    is_pattern: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse lines, returning the ``keep`` columns, ``is_bad`` and the table columns.

    All table columns are null for a malformed line.
    """
    quoted_names = quote_all(table.column_names)
    return parse_strict(lines_df, table, delimiter, is_pattern, keep).selectExpr(
        *quote_all(keep),
        f"{ERROR_COLUMN} IS NOT NULL AS is_bad",
        *(
            f"if({ERROR_COLUMN} IS NULL, {name}, NULL) AS {name}"
            for name in quoted_names
        ),
    )


def parse_lenient(
    lines_df: DataFrame, table: TableDefinition, with_losses: bool = False
) -> DataFrame:
    """Parse each line as the catalog's reader would. ``lines_df`` has partition values as strings.

    ``with_losses`` adds ``LOSS_COLUMNS``, which count each line's values coerced to null, integers
    with a truncated fraction, and extra values beyond the last column.
    """
    text_format = table.text_format
    columns = table.stored_columns
    options = (text_format.nested_separators, text_format.null_marker)
    parse_exprs = []
    alias_exprs = []
    nulled_terms = ["0"]
    truncated_terms = ["0"]
    for index, column in enumerate(columns):
        field = f"get({FIELDS_COLUMN}, {index})"
        value_col = f"_value_{index}"
        parse_exprs.append(
            f"{fields.parse_leniently(field, column.data_type, *options)} AS {value_col}"
        )
        alias_exprs.append(f"{value_col} AS {quote(column.name)}")
        nulled_terms.append(
            fields.count_lost_values(field, value_col, column.data_type, *options)
        )
        if isinstance(column.data_type, fields.INTEGER_TYPES):
            truncated_terms.append(
                f"int({value_col} IS NOT NULL AND {fields.has_fraction(field)})"
            )
    extra_values = (
        f"array_remove({fields.extra_fields(FIELDS_COLUMN, len(columns))}, '')"
    )
    extra_count = (
        f"size(array_remove({extra_values}, {literal(text_format.null_marker)}))"
    )
    has_extra = f"size({FIELDS_COLUMN}) > {len(columns)}"
    count_exprs = (
        " + ".join(nulled_terms),
        " + ".join(truncated_terms),
        f"if({has_extra}, {extra_count}, 0)",
    )
    loss_exprs = [
        f"{expr} AS {name}"
        for expr, name in zip(count_exprs, LOSS_COLUMNS, strict=True)
    ]

    split_expr = (
        f"{fields.split('line_text', text_format.delimiter)} AS {FIELDS_COLUMN}"
    )
    return (
        lines_df.selectExpr(split_expr, *quote_all(table.partition_keys))
        .selectExpr("*", *parse_exprs)
        .selectExpr(
            *alias_exprs,
            *cast_partition_values(table),
            *(loss_exprs if with_losses else []),
        )
    )


def cast_partition_values(table: TableDefinition) -> list[str]:
    """Build expressions that cast partition values from directory names to their declared types."""
    return [
        f"{_cast_partition_value(c)} AS {quote(c.name)}"
        for c in table.partition_columns
    ]


def require_flat_schema(table: TableDefinition) -> None:
    """Raise unless the table supports strict parsing: unpartitioned, with only scalar columns."""
    if not table.is_flat:
        raise UnsupportedTableError(
            f"{table.full_name} is partitioned or has columns that are not scalar;"
            " read it through the catalog, with migrate_table"
        )


def require_delimited_text(table: TableDefinition) -> None:
    """Raise unless the table's lines can be split on its declared delimiter."""
    if table.own_format:
        raise UnsupportedTableError(
            f"{table.full_name} declares {table.own_format}, which only its own reader follows"
        )
    if table.text_format is None:
        raise UnsupportedTableError(f"{table.full_name} is not an LZO text table")


def require_flat_text(table: TableDefinition) -> None:
    """Raise unless the table is flat and stored as delimited text."""
    require_flat_schema(table)
    require_delimited_text(table)


def _error_field_number_expr(
    columns: Sequence[ColumnDefinition], value_cols: Sequence[str]
) -> str:
    """Build an expression for the 1-based position of the field that makes a line malformed.

    This is the first non-missing extra field or, if there is none, the first invalid field.
    """
    num_columns = len(columns)
    extra_values = fields.extra_fields(FIELDS_COLUMN, num_columns)
    first_extra_pos = (
        f"array_position({extra_values}, get({fields.present_fields(extra_values)}, 0))"
    )
    checks = [
        f"if(size({FIELDS_COLUMN}) > {num_columns}, {num_columns} + int({first_extra_pos}), NULL)"
    ]
    for index, column in enumerate(columns):
        if not isinstance(column.data_type, fields.VERBATIM_TYPES):
            is_present = fields.is_present(f"get({FIELDS_COLUMN}, {index})")
            checks.append(
                f"if({value_cols[index]} IS NULL AND {is_present}, {index + 1}, NULL)"
            )
    return f"coalesce({', '.join(checks)})"


def _parse_error_expr(table: TableDefinition) -> str:
    names_sql = ", ".join(map(literal, table.column_names))
    return f"""if(_field_no IS NULL, NULL, struct(
        line_text,
        if(_field_no > {len(table.columns)}, 'surplus_field', 'invalid_value') AS reason,
        _field_no AS field_no,
        get({FIELDS_COLUMN}, _field_no - 1) AS field_text,
        get(array({names_sql}), _field_no - 1) AS col_name
    ))"""


def _cast_partition_value(column: ColumnDefinition) -> str:
    if isinstance(column.data_type, fields.STRING_TYPES):
        return quote(column.name)
    return f"try_cast({quote(column.name)} AS {type_name(column.data_type)})"
