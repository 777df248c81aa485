"""Ordered row numbering for groups that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.frames import materialize


def number_runs(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str | Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, numbering each group's consecutive runs of equal ``value_col`` from 1.

    ``order_by`` must have no ties, and the number of groups must be small, comparable to the
    number of tables in a catalog. If ``value_col`` is unique, the result is a rank.

    Rows are range-partitioned evenly and numbered within each partition. Only one summary row per
    partition goes through the group-wide window, which computes that partition's offset.
    """
    # Range bounds are sampled, so materialize the partitions before they are read twice.
    partitioned_df = materialize(
        df.repartitionByRange(group_col, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_window = Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    numbered_df = (
        partitioned_df.selectExpr("*", f"struct({value_col} AS value) AS _value")
        .withColumn("_before", F.lag("_value").over(partition_window))
        .withColumn(
            "_run", F.expr("count_if(NOT _value <=> _before)").over(partition_window)
        )
    )

    group_window = f"OVER (PARTITION BY {group_col} ORDER BY _slice)"
    offsets_df = (
        numbered_df.groupBy(group_col, "_slice")
        .agg(
            F.expr("max(_run) AS runs"),
            F.expr("min_by(_value, _run) AS opening"),
            F.expr("max_by(_value, _run) AS closing"),
        )
        .selectExpr("*", f"int(opening <=> lag(closing) {group_window}) AS continued")
        .selectExpr(
            group_col,
            "_slice",
            f"sum(runs - continued) {group_window} - runs AS _offset",
        )
    )
    # Safe to broadcast: one row per partition and group, so at most the number of shuffle
    # partitions plus the number of groups.
    return numbered_df.join(F.broadcast(offsets_df), [group_col, "_slice"]).selectExpr(
        *df.columns, f"_offset + _run AS {output_col}"
    )
