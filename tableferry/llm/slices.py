"""Global ordering without a single-partition sort, using balanced key ranges with fixed bounds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.expressions import long_array

_SAMPLES_PER_PARTITION = 100


def range_partition_bounds(df: DataFrame, key: str, weight: str = "1") -> list[int]:
    """Return the ``key`` boundaries that split ``df`` into partitions of similar total ``weight``.

    Boundaries come from a sample, which affects load balancing but never the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_weight = df.selectExpr(f"sum({weight})").first()[0] or 1
    draws = F.floor(
        F.expr(weight) * (_SAMPLES_PER_PARTITION * num_partitions / total_weight)
        + F.rand(0)
    ).cast("int")
    sample = sorted(
        row[0] for row in df.select(F.explode(F.array_repeat(key, draws))).collect()
    )
    return sorted(set(sample[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION]))


def range_partition_id(key: str, bounds: Sequence[int]) -> Column:
    """Return the partition id: the number of sorted ``bounds`` below ``key``, by binary search."""
    steps = long_array(2**bit for bit in reversed(range(len(bounds).bit_length())))
    bounds_array = long_array(bounds)

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + step - 1) < F.col(key), acc + step
        ).otherwise(acc)

    return F.aggregate(steps.cast("array<int>"), F.lit(0), advance)


def with_start_offset(
    df: DataFrame, order_by: Sequence[str], length_col: str
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``length_col`` over rows sorted by ``order_by``.

    The first ``order_by`` column must be a long with few ties. ``df`` should be materialized: two
    columns are scanned to compute each partition's start offset, then all columns are shuffled once.
    """
    bounds = range_partition_bounds(df, order_by[0], length_col)
    partitioned = df.withColumn("slice", range_partition_id(order_by[0], bounds))
    totals = dict(partitioned.groupBy("slice").agg(F.sum(length_col)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(len(bounds))), initial=0
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        long_array(offsets)[F.col("slice")]
        + F.sum(length_col).over(running_window)
        - F.col(length_col)
    )
    return (
        partitioned.repartitionById(len(bounds) + 1, "slice")
        .withColumn("start", start)
        .drop("slice")
    )
