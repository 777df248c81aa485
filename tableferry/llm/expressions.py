"""Column expression helpers composed from Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUMS_PER_BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than on each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call."""
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<bigint>")


def prefix_sums(array_col: Column) -> Column:
    """Return the cumulative sums of an array with a leading 0.

    Each append copies the array, so sums are accumulated in blocks to keep long arrays efficient.
    """

    def append_sum(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + x))

    def compute_sums(values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.slice(values, start + 1, _SUMS_PER_BLOCK)
            block_sums = F.aggregate(block, F.slice(acc, -1, 1), append_sum)
            return F.concat(acc, F.slice(block_sums, 2, _SUMS_PER_BLOCK))

        block_starts = F.sequence(F.lit(0), F.size(values), F.lit(_SUMS_PER_BLOCK))
        return F.aggregate(block_starts, long_array([0]), append_block)

    return let(array_col, compute_sums)
