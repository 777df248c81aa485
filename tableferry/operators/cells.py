"""Explode all warehouse fields into one long-format DataFrame of cells for column profiling.

A cell is a ``field`` plus its ``column_no``, an index into the stored columns of all tables.
This lets one scan cover every table, and the query plan needs one branch per distinct data type
instead of one per table or column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tableferry.frames import local_frame
from tableferry.functions import fields
from tableferry.sources.warehouse import Warehouse, format_declared_type

TypePredicate = Callable[[DataType], bool]

IS_PRESENT = fields.is_present("field")


def split_lines(warehouse: Warehouse) -> DataFrame:
    """Split data lines into ``fields``, with their table's ``width`` and ``first_column_no``."""
    lines = warehouse.data_lines("pattern", "width", "first_column_no")
    return lines.selectExpr("*", "split(line_text, pattern, -1) AS fields")


def field_cells(warehouse: Warehouse) -> DataFrame:
    """Return ``file_id``, ``column_no`` and ``field`` for each data line and stored column.

    ``field`` is null where the line has too few fields.
    """
    padded = "slice(concat(fields, array_repeat(string(NULL), width - size(fields))), 1, width)"
    return (
        split_lines(warehouse)
        .selectExpr(
            "*", f"posexplode(if(size(fields) = width, fields, {padded})) AS (i, field)"
        )
        .selectExpr("file_id", "first_column_no + i AS column_no", "field")
    )


def present_cells(warehouse: Warehouse, type_filter: TypePredicate) -> DataFrame:
    """Return the populated ``field_cells`` whose column type matches ``type_filter``."""
    type_matches = _lookup_by_column(warehouse, lambda dtype: int(type_filter(dtype)))
    return field_cells(warehouse).filter(f"{type_matches} = 1 AND {IS_PRESENT}")


def column_types(warehouse: Warehouse, type_filter: TypePredicate) -> list[DataType]:
    """Return the distinct stored column types that match ``type_filter``."""
    types = (column.data_type for _, column in warehouse.stored_columns)
    return list(dict.fromkeys(filter(type_filter, types)))


def case_by_column_type(
    warehouse: Warehouse, exprs_by_type: Mapping[DataType, str], otherwise: str
) -> str:
    """Build a SQL CASE that selects an expression for each cell based on its column type."""
    if not exprs_by_type:
        return otherwise
    type_ids = {dtype: index for index, dtype in enumerate(exprs_by_type)}
    type_id_expr = _lookup_by_column(warehouse, lambda dtype: type_ids.get(dtype, -1))
    branches = " ".join(
        f"WHEN {type_ids[dtype]} THEN {expr}" for dtype, expr in exprs_by_type.items()
    )
    return f"CASE {type_id_expr} {branches} ELSE {otherwise} END"


def list_columns(
    warehouse: Warehouse, type_filter: TypePredicate | None = None
) -> DataFrame:
    """List each stored column's ``column_no``, ``table_name``, ``col_name`` and ``data_type``."""
    rows = (
        (
            column_no,
            table.full_name,
            column.name,
            format_declared_type(column.data_type),
        )
        for column_no, (table, column) in enumerate(warehouse.stored_columns)
        if type_filter is None or type_filter(column.data_type)
    )
    schema = "column_no int, table_name string, col_name string, data_type string"
    return local_frame(warehouse.spark, rows, schema)


def build_column_report(
    warehouse: Warehouse,
    type_filter: TypePredicate | None,
    stats_df: DataFrame,
    *columns: str,
) -> DataFrame:
    """Build a report row for every matching column, including those missing from ``stats_df``."""
    report_df = list_columns(warehouse, type_filter).join(stats_df, "column_no", "left")
    return report_df.selectExpr("table_name", "col_name", *columns)


def _lookup_by_column(
    warehouse: Warehouse, value_for_type: Callable[[DataType], int]
) -> str:
    values = ", ".join(
        str(value_for_type(c.data_type)) for _, c in warehouse.stored_columns
    )
    return f"array({values})[column_no]"
