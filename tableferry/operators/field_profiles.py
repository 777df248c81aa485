"""Column-level profiling of raw warehouse fields: parse errors, nulls and cardinality.

Each report scans the lines of all tables once. Valid fields are partially aggregated into counts
or sketches before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import fields
from tableferry.functions.sql import literal, zero_if_null
from tableferry.operators.cells import (
    IS_PRESENT,
    case_by_column_type,
    column_types,
    field_cells,
    build_column_report,
)
from tableferry.sources.warehouse import Warehouse

# Null-like strings that a migration would preserve as text.
_NULL_LIKE_PATTERN = r"(?i)\A *+(?:null|none|n/a|-|\\n)? *+\z"


def parse_error_profile(warehouse: Warehouse) -> DataFrame:
    """Profile parse errors for each scalar column.

    Reports the number of present fields, invalid fields and affected files, along with the most
    frequent invalid value.
    """
    parsed_types = column_types(warehouse, fields.is_parsed)
    error_conditions = {
        dtype: f"{fields.parse('field', dtype)} IS NULL" for dtype in parsed_types
    }
    is_invalid = case_by_column_type(warehouse, error_conditions, "false")
    counts_df = (
        field_cells(warehouse)
        .filter(IS_PRESENT)
        .selectExpr("column_no", "file_id", f"if({is_invalid}, field, NULL) AS text")
        .groupBy(
            "column_no", "text", F.expr("if(text IS NULL, NULL, file_id) AS bad_file")
        )
        .agg(F.expr("count(*) AS fields"))
        .groupingSets(
            [["column_no", "text"], ["column_no", "bad_file"]],
            "column_no",
            "text",
            "bad_file",
        )
        .agg(F.expr("if(grouping(text) = 0, sum(fields), 0) AS fields"))
        .groupBy("column_no")
        .agg(
            F.expr("sum(fields) AS present_fields"),
            F.expr("sum(if(text IS NULL, 0, fields)) AS invalid_fields"),
            F.expr("count(bad_file) AS affected_files"),
            F.expr(
                "min(if(text IS NULL, NULL, struct(-fields, text))).text AS top_invalid"
            ),
        )
    )
    count_exprs = zero_if_null("present_fields", "invalid_fields", "affected_files")
    return build_column_report(
        warehouse, fields.is_scalar, counts_df, "data_type", *count_exprs, "top_invalid"
    )


def null_marker_profile(warehouse: Warehouse) -> DataFrame:
    """Count the null-marker, empty, absent, present and null-like fields in each column."""
    conditions = {
        "marker_fields": f"field = {literal(fields.NULL_MARKER)}",
        "empty_fields": "field = ''",
        "absent_fields": "field IS NULL",
        "present_fields": IS_PRESENT,
        "lookalike_fields": f"{IS_PRESENT} AND field RLIKE {literal(_NULL_LIKE_PATTERN)}",
    }
    count_exprs = (
        F.expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items()
    )
    counts_df = field_cells(warehouse).groupBy("column_no").agg(*count_exprs)
    return build_column_report(warehouse, None, counts_df, *zero_if_null(*conditions))


def approx_column_cardinality(
    warehouse: Warehouse, precision_bits: int = 14
) -> DataFrame:
    """Count each column's present fields and estimate its distinct raw values with HyperLogLog.

    The standard error is about 0.8 percent at 14 bits. Only fixed-size sketches are shuffled.
    """
    estimate_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(field), {precision_bits}))"
    )
    counts_df = (
        field_cells(warehouse)
        .filter(IS_PRESENT)
        .groupBy("column_no")
        .agg(
            F.expr("count(*) AS present_fields"),
            F.expr(f"least({estimate_expr}, count(*)) AS distinct_estimate"),
        )
    )
    count_exprs = zero_if_null("present_fields", "distinct_estimate")
    return build_column_report(warehouse, None, counts_df, *count_exprs)
