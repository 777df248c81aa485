"""Union a source and its copy into one DataFrame, the starting point for every comparison.

Rows are equal when all their values are equal. Comparison is null-safe, NaN equals NaN, -0.0
equals 0.0, strings must match exactly, and map entry order is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import MismatchError
from tableferry.functions.equality import to_comparable
from tableferry.functions.sql import quote, quote_all

# Maps each side's output column prefix to the predicate that selects its rows.
SIDE_FILTERS = {"source_": "_is_source", "copy_": "NOT _is_source"}


def union_sides(source_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Union both sides in the source's column order, tagging each row with ``_is_source``.

    Raises if a column is missing from the copy or has a different type, which a union would
    silently coerce.
    """
    if mismatched := sorted(set(source_df.dtypes) - set(copy_df.dtypes)):
        raise MismatchError(
            f"the copy has no column {', '.join(map(' '.join, mismatched))}"
        )
    columns = quote_all(source_df.columns)
    return source_df.selectExpr(*columns, "true AS _is_source").union(
        copy_df.selectExpr(*columns, "false AS _is_source")
    )


def normalize_map_columns(df: DataFrame) -> DataFrame:
    """Convert each map to its entries sorted by key, so that rows can be grouped."""
    return df.selectExpr(
        *(
            f"{to_comparable(quote(f.name), f.dataType)} AS {quote(f.name)}"
            for f in df.schema
        )
    )


def count_rows_by_side() -> list[Column]:
    """Return the ``source_rows`` and ``copy_rows`` count aggregates for ``union_sides`` output."""
    return [
        F.expr(f"count_if({cond}) AS {prefix}rows")
        for prefix, cond in SIDE_FILTERS.items()
    ]


def sum_counts_by_side() -> list[Column]:
    """Return aggregates that sum ``source_rows`` and ``copy_rows``."""
    return [F.expr(f"sum({prefix}rows) AS {prefix}rows") for prefix in SIDE_FILTERS]


def count_row_occurrences(source_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences on each side, comparing values rather than hashes.

    The shuffle key is the whole row, so a hot ID is spread across tasks, and duplicate rows are
    combined map-side before the shuffle.
    """
    combined_df = normalize_map_columns(union_sides(source_df, copy_df))
    return combined_df.groupBy(quote_all(source_df.columns)).agg(*count_rows_by_side())
