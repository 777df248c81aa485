"""Verify a copy against its source at the table, partition, column and ID range level.

The two sides are unioned and aggregated rather than joined. This lets each task partially
aggregate a skewed group, so no single task has to receive all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import materialize, union_all
from tableferry.functions.equality import wrapping_sum
from tableferry.functions.murmur import text_checksum
from tableferry.functions.sql import literal, quote, quote_all
from tableferry.functions.text import canonical_text
from tableferry.operators.checksums import (
    digest_aggregates,
    row_checksums,
    with_row_hashes,
)
from tableferry.operators.joins import join_partition_summaries, rows_of_partitions
from tableferry.operators.sides import (
    SIDE_FILTERS,
    union_sides,
    count_rows_by_side,
    sum_counts_by_side,
    count_row_occurrences,
)

# Each range splits into 256 subranges, down to ranges of 16 IDs.
RANGE_BITS = (36, 28, 20, 12, 4)


def same_schema(source: DataFrame, copy: DataFrame) -> bool:
    """Return whether column names, order and types match."""
    return source.dtypes == copy.dtypes


def verify_tables(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return one row with each side's row count and checksum, and whether the checksums match.

    Values are compared as text, so the copy may use a different column order or different types.
    """
    sides = (
        row_checksums(side, source.columns, "_checksum") for side in (source, copy)
    )
    hashed = union_sides(*(side.select("_checksum") for side in sides))
    return hashed.agg(*count_rows_by_side(), *_sum_checksums_by_side()).selectExpr(
        "*", "source_checksum = copy_checksum AS matches"
    )


def verify_tables_strict(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return one row with exact missing and extra row counts, and whether the schemas match."""
    if sorted(source.dtypes) == sorted(copy.dtypes):
        row_counts = count_row_occurrences(source, copy)
    else:
        # If the columns or types differ, no row in the copy can equal a source row.
        sides = union_sides(
            source.selectExpr("1 AS side"), copy.selectExpr("2 AS side")
        )
        row_counts = sides.groupBy("side").agg(*count_rows_by_side())
    return row_counts.selectExpr(
        f"{same_schema(source, copy)} AS same_schema",
        "coalesce(sum(source_rows), 0) AS source_rows",
        "coalesce(sum(copy_rows), 0) AS copy_rows",
        "coalesce(sum(greatest(source_rows - copy_rows, 0)), 0) AS missing_rows",
        "coalesce(sum(greatest(copy_rows - source_rows, 0)), 0) AS extra_rows",
    ).selectExpr("*", "same_schema AND missing_rows = 0 AND extra_rows = 0 AS matches")


def compare_digests(
    source: DataFrame, copy: DataFrame, keys: Sequence[str], with_checksum: bool = True
) -> DataFrame:
    """Compare row counts, checksums and fingerprints per partition, shuffling only aggregates."""
    value_columns = [name for name in source.columns if name not in keys]
    sides = (
        with_row_hashes(side, source.columns, with_checksum) for side in (source, copy)
    )
    hashed = union_sides(*(side.drop(*value_columns) for side in sides))
    aggs = [
        agg
        for side, cond in SIDE_FILTERS.items()
        for agg in digest_aggregates(hashed, cond, side)
    ]
    matches = (
        "source_rows = copy_rows AND source_checksum <=> copy_checksum"
        " AND source_fingerprint = copy_fingerprint AS matches"
    )
    return hashed.groupBy(quote_all(keys)).agg(*aggs).selectExpr("*", matches)


def compare_partitions(
    source: DataFrame, copy: DataFrame, keys: Sequence[str], with_checksum: bool = True
) -> DataFrame:
    """Return the ``compare_digests`` result with an exact ``rows_match`` flag per partition.

    Different fingerprints prove that rows differ, but equal ones could be a hash collision. Only
    partitions with equal counts and fingerprints are therefore shuffled and compared row by row.
    """
    digests = materialize(compare_digests(source, copy, keys, with_checksum))
    matching = digests.filter(
        "source_rows = copy_rows AND source_fingerprint = copy_fingerprint"
    )
    filter_rows = partial(
        rows_of_partitions, partitions=matching, keys=keys, count=matching.count()
    )
    row_comparison = (
        count_row_occurrences(filter_rows(source), filter_rows(copy))
        .groupBy(quote_all(keys))
        .agg(F.expr("bool_and(source_rows = copy_rows) AS rows_match"))
    )
    rows_match = F.expr("coalesce(rows_match, source_rows + copy_rows = 0)")
    return join_partition_summaries(digests, row_comparison, keys).withColumn(
        "rows_match", rows_match
    )


def verify_partitions(
    source: DataFrame, copy: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return row counts, checksums, ``checksums_match`` and exact ``rows_match`` per partition."""
    return compare_partitions(source, copy, keys).selectExpr(
        *quote_all(keys),
        "source_rows",
        "copy_rows",
        "source_checksum",
        "copy_checksum",
        "source_checksum = copy_checksum AS checksums_match",
        "rows_match",
    )


def verify_columns(
    source: DataFrame, copy: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare value counts and checksums for each partition and non-key column.

    All columns are aggregated in one pass, and only the totals are unpivoted to a row per column.
    """
    checksums, stack_args = [], []
    for index, field in enumerate(f for f in source.schema if f.name not in keys):
        name = f"_checksum_{index}"
        text_expr = canonical_text(quote(field.name), field.dataType)
        checksums.append(text_checksum(text_expr).alias(name))
        stack_args.append(f"{literal(field.name)}, count({name}), {wrapping_sum(name)}")
    stats_by_side = (
        union_sides(source, copy)
        .select(*quote_all(keys), "_is_source", *checksums)
        .groupBy(*quote_all(keys), "_is_source")
        .agg(
            F.expr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (col_name, _values, _checksum)"
            )
        )
    )
    counts = (
        F.expr(f"sum(if({cond}, _values, 0)) AS {side}values")
        for side, cond in SIDE_FILTERS.items()
    )
    matches = (
        "source_values = copy_values AND source_checksum = copy_checksum AS matches"
    )
    return (
        stats_by_side.groupBy(*quote_all(keys), "col_name")
        .agg(*counts, *_sum_checksums_by_side(bits=64))
        .selectExpr("*", matches)
    )


def locate_mismatch_ranges(
    source: DataFrame, copy: DataFrame, key: str, range_bits: Sequence[int] = RANGE_BITS
) -> DataFrame:
    """Find successively narrower ranges of the integer ``key`` whose counts or checksums differ.

    A range is reported only if all its enclosing ranges are. Both tables are scanned once to
    aggregate the narrowest ranges, which are then rolled up into the wider ones.
    """
    leaf_ranges = (
        row_checksums(union_sides(source, copy), source.columns, "_checksum")
        .groupBy(F.expr(f"bigint({quote(key)}) >> {range_bits[-1]} AS leaf"))
        .agg(*count_rows_by_side(), *_sum_checksums_by_side())
    )
    stack_args = ", ".join(
        f"{2**bits}L, leaf >> {bits - range_bits[-1]}" for bits in range_bits
    )
    totals = (
        F.expr(f"{wrapping_sum(f'{s}checksum', 64)} AS {s}checksum")
        for s in SIDE_FILTERS
    )
    mismatches = materialize(
        leaf_ranges.selectExpr(
            f"stack({len(range_bits)}, {stack_args}) AS (range_width, range_no)",
            "* EXCEPT (leaf)",
        )
        .groupBy("range_width", "range_no")
        .agg(*sum_counts_by_side(), *totals)
        .filter("source_rows != copy_rows OR source_checksum != copy_checksum")
    )

    # Each range has a bounded number of children, so none of these joins has a hot key.
    levels = [mismatches.filter(f"range_width = {2 ** range_bits[0]}")]
    for parent_bits, bits in pairwise(range_bits):
        parents = levels[-1].selectExpr("range_no AS parent")
        in_parent = F.expr(f"range_no >> {parent_bits - bits} <=> parent")
        levels.append(
            mismatches.filter(f"range_width = {2**bits}").join(
                parents, in_parent, "semi"
            )
        )
    return union_all(levels)


def _sum_checksums_by_side(bits: int = 32) -> list[Column]:
    return [
        F.expr(f"{wrapping_sum(f'if({cond}, _checksum, 0)', bits)} AS {side}checksum")
        for side, cond in SIDE_FILTERS.items()
    ]
