"""Pre-migration profiles of how type conversion would affect a warehouse's raw fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tableferry.functions import fields
from tableferry.functions.fields import is_parsed
from tableferry.functions.sql import pushdown_barrier, literal, zero_if_null
from tableferry.functions.text import canonical_text
from tableferry.operators.cells import (
    IS_PRESENT,
    case_by_column_type,
    column_types,
    build_column_report,
    present_cells,
    split_lines,
)
from tableferry.sources.warehouse import Warehouse

# Candidate types for a string column. Their canonical text forms do not overlap, except that
# every int is also a bigint.
_SUGGESTED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _DATE, _TIMESTAMP, _STRING = range(
    len(_SUGGESTED_TYPES)
)

# How the catalog's lenient parsing of a field differs from strict parsing, by increasing severity.
_SAME, _EMPTY_TEXT, _CUT, _NULLED, _DROPPED = range(5)


def rendering_drift(warehouse: Warehouse) -> DataFrame:
    """Count the valid fields in each parsed column whose canonical text differs from the raw text.

    Any such field causes a correct copy to fail raw checksum validation.
    """
    value_exprs, text_exprs = [], []
    for index, data_type in enumerate(column_types(warehouse, is_parsed)):
        value = case_by_column_type(
            warehouse, {data_type: fields.parse("field", data_type)}, "NULL"
        )
        value_exprs.append(f"{value} AS value_{index}")
        text_exprs.append(canonical_text(f"value_{index}", data_type))
    canonical_expr = f"coalesce({', '.join([*text_exprs, 'string(NULL)'])})"
    drift_expr = "if(standard != field, struct(field, standard), NULL)"
    column_stats = (
        present_cells(warehouse, is_parsed)
        .selectExpr("column_no", "field", *value_exprs)
        .selectExpr("column_no", "field", f"{canonical_expr} AS standard")
        .filter("standard IS NOT NULL")
        # A direct min() over strings would make Spark sort all fields, not just drifting ones.
        .groupBy("column_no", F.expr(f"{drift_expr} AS drift"))
        .agg(F.expr("count(*) AS fields"))
        .groupBy("column_no")
        .agg(
            F.expr("sum(fields) AS valid_fields"),
            F.expr("sum(if(drift IS NULL, 0, fields)) AS drifting_fields"),
            F.expr("min(drift) AS example"),
        )
    )
    return build_column_report(
        warehouse,
        is_parsed,
        column_stats,
        *zero_if_null("valid_fields", "drifting_fields"),
        "example.field AS example_raw",
        "example.standard AS example_standard",
    )


def infer_column_types(warehouse: Warehouse) -> DataFrame:
    """Infer the narrowest type for each string column whose canonical text matches every value.

    Switching a column to the suggested type therefore leaves checksums unchanged.
    """
    warehouse = warehouse.only(
        *(
            t
            for t in warehouse.tables
            if any(_is_string(c.data_type) for c in t.stored_columns)
        )
    )
    column_stats = (
        _with_narrowest_type(present_cells(warehouse, _is_string))
        .groupBy("column_no")
        .agg(
            F.expr("count(*) AS present_fields"),
            F.expr("max(length(field)) AS max_length"),
            F.expr("min(type_no) AS least_type"),
            F.expr("max(type_no) AS greatest_type"),
        )
    )
    has_common_type = f"least_type = greatest_type OR greatest_type = {_BIGINT}"
    type_names = f"array({', '.join(map(literal, _SUGGESTED_TYPES))})"
    type_expr = f"if({has_common_type}, {type_names}[greatest_type], 'string') AS suggested_type"
    return build_column_report(
        warehouse,
        _is_string,
        column_stats,
        *zero_if_null("present_fields"),
        "max_length",
        type_expr,
    )


def strategy_differences(warehouse: Warehouse) -> DataFrame:
    """Count the lines and values in each flat table where strict and lenient parsing differ.

    Only a total is shuffled for lines that parse identically, and a few counts for each other line.
    """
    warehouse = warehouse.only(*(table for table in warehouse.tables if table.is_flat))
    outcome_by_type = {
        t: _lenient_outcome_expr(t) for t in column_types(warehouse, fields.is_scalar)
    }
    outcome_expr = f"""CASE
        WHEN i < width THEN {case_by_column_type(warehouse, outcome_by_type, str(_SAME))}
        WHEN {IS_PRESENT} THEN {_DROPPED}
        ELSE {_SAME}
    END"""
    cells = (
        split_lines(warehouse)
        .selectExpr("*", "posexplode(fields) AS (i, field)")
        .selectExpr("*", "first_column_no + i AS column_no")
        .selectExpr("*", f"{pushdown_barrier(outcome_expr)} AS outcome")
        .filter(f"i = 0 OR outcome != {_SAME}")
    )
    line_keys = (
        F.expr(f"if(outcome = {_SAME}, NULL, {key})") for key in ("file_id", "line_no")
    )
    metrics = {
        "same_lines": f"sum(lines) - count_if(worst != {_SAME})",
        "empty_text_lines": f"count_if(worst = {_EMPTY_TEXT})",
        "bad_lines": f"count_if(worst > {_EMPTY_TEXT})",
        "cut_values": "sum(cut)",
        "nulled_values": "sum(nulled)",
        "dropped_values": "sum(dropped)",
    }
    table_stats = (
        cells.groupBy("first_column_no", *line_keys)
        .agg(
            F.expr("count_if(i = 0) AS lines"),
            F.expr("max(outcome) AS worst"),
            F.expr(f"count_if(outcome = {_CUT}) AS cut"),
            F.expr(f"count_if(outcome = {_NULLED}) AS nulled"),
            F.expr(f"count_if(outcome = {_DROPPED}) AS dropped"),
        )
        .groupBy("first_column_no")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()))
    )
    return warehouse.catalog.join(table_stats, "first_column_no", "left").selectExpr(
        "table_name", *zero_if_null(*metrics)
    )


def _is_string(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def _with_narrowest_type(cells: DataFrame) -> DataFrame:
    """Add ``type_no``, the index of the first candidate type whose canonical text matches."""

    def round_trips(value: str, data_type: DataType) -> str:
        return f"{canonical_text(value, data_type)} = field"

    date_type = DateType()
    timestamp_type = TimestampNTZType()
    # The first character is enough to rule out numeric and temporal types for text like 'Smith'.
    may_be_number = "(field >= '-' AND field < ':' OR field IN ('NaN', 'Infinity'))"
    narrowest_type_expr = f"""CASE
        WHEN field IN ('true', 'false') THEN {_BOOLEAN}
        WHEN NOT {may_be_number} THEN {_STRING}
        WHEN {round_trips("whole", LongType())}
            THEN if(whole BETWEEN {-(2**31)} AND {2**31 - 1}, {_INT}, {_BIGINT})
        WHEN {round_trips("fraction", DoubleType())} THEN {_DOUBLE}
        WHEN {round_trips(fields.parse("field", date_type), date_type)} THEN {_DATE}
        WHEN {round_trips(fields.parse("field", timestamp_type), timestamp_type)} THEN {_TIMESTAMP}
        ELSE {_STRING}
    END"""
    return cells.selectExpr(
        "*",
        f"if({may_be_number}, {fields.parse('field', LongType())}, NULL) AS whole",
        f"if({may_be_number}, {fields.parse('field', DoubleType())}, NULL) AS fraction",
    ).selectExpr(*cells.columns, f"{narrowest_type_expr} AS type_no")


def _lenient_outcome_expr(data_type: DataType) -> str:
    """Build SQL that classifies how lenient parsing differs from strict parsing for this type."""
    if isinstance(data_type, fields.STRING_TYPES):
        return f"if(field = '', {_EMPTY_TEXT}, {_SAME})"
    return f"""CASE
        WHEN NOT {IS_PRESENT} OR {fields.parse("field", data_type)} IS NOT NULL THEN {_SAME}
        WHEN {fields.parse_leniently("field", data_type)} IS NOT NULL THEN {_CUT}
        ELSE {_NULLED}
    END"""
