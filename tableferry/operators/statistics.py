"""Exact column statistics for a source and its copy, for human-readable reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.frames import local_frame
from tableferry.functions.sql import quote, type_name, zero_if_null
from tableferry.functions.text import canonical_text
from tableferry.operators.sides import union_sides, count_rows_by_side


def compute_column_statistics(source_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts, plus min and max, per side and scalar column.

    All columns of both sides share one scan and one shuffle. Each value is unpivoted into a struct
    field (slot) for its data type, which preserves that type's sort order. Duplicate values are
    combined map-side before the shuffle.
    """
    data_types = dict.fromkeys(field.dataType for field in source_df.schema)
    slots = {dtype: f"slot_{index}" for index, dtype in enumerate(data_types)}
    cell_exprs = []
    for field in source_df.schema:
        slot_exprs = {
            slot: f"cast(NULL AS {type_name(dtype)})" for dtype, slot in slots.items()
        }
        slot_exprs[slots[field.dataType]] = quote(field.name)
        cell_exprs.append(
            f"struct({', '.join(f'{v} AS {slot}' for slot, v in slot_exprs.items())})"
        )

    is_null = " AND ".join(f"{slot} IS NULL" for slot in slots.values())
    is_empty = f"{slots[StringType()]} = ''" if StringType() in slots else "false"
    stats_df = (
        union_sides(source_df, copy_df)
        .selectExpr(
            "_is_source",
            f"posexplode(array({', '.join(cell_exprs)})) AS (column_no, cell)",
        )
        .selectExpr("_is_source", "column_no", "cell.*")
        .groupBy("column_no", *slots.values())
        .agg(*count_rows_by_side())
        .selectExpr(
            "*", "stack(2, 0, source_rows, 1, copy_rows) AS (side_no, row_count)"
        )
        .filter("row_count > 0")
        .groupBy(F.expr("2 * column_no + side_no AS line"))
        .agg(
            F.expr(f"sum(if({is_null}, row_count, 0)) AS null_count"),
            F.expr(f"sum(if({is_empty}, row_count, 0)) AS empty_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            *(
                F.expr(f"{agg}({s}) AS {agg}_{s}")
                for s in slots.values()
                for agg in ("min", "max")
            ),
        )
    )

    def format_min_max(agg: str) -> str:
        text_exprs = (
            canonical_text(f"{agg}_{slot}", dtype) for dtype, slot in slots.items()
        )
        return f"coalesce({', '.join(text_exprs)}) AS {agg}_text"

    labels = [(side, name) for name in source_df.columns for side in ("source", "copy")]
    labels_df = local_frame(
        source_df.sparkSession,
        ((index, *label) for index, label in enumerate(labels)),
        "line int, side string, col_name string",
    )
    count_exprs = zero_if_null("null_count", "empty_count", "distinct_count")
    return labels_df.join(stats_df, "line", "left").selectExpr(
        "side", "col_name", *count_exprs, format_min_max("min"), format_min_max("max")
    )
