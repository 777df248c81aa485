"""Duplicate key detection, unique key discovery and partition key evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.frames import local_frame, materialize
from tableferry.functions.equality import has_multiple_values
from tableferry.functions.sql import literal, names_where, quote, quote_all
from tableferry.operators.joins import join_lookup
from tableferry.operators.sides import normalize_map_columns

MAX_KEY_CANDIDATES = 12

ColumnSet = frozenset[str]


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count, distinct row count and conflicting columns.

    Duplicates are found from the key column alone, and only their rows are compared.
    """
    duplicate_keys_df = materialize(
        df.groupBy(quote(key))
        .agg(F.expr("count(*) AS _rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )
    conflicts_expr = names_where(
        {name: has_multiple_values(quote(name)) for name in df.columns if name != key}
    )
    return (
        join_lookup(
            normalize_map_columns(df),
            duplicate_keys_df,
            key,
            duplicate_keys_df.count(),
            "semi",
        )
        .groupBy(quote_all(df.columns))
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(quote(key))
        .agg(
            F.expr("sum(_copies) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
            F.expr(f"{conflicts_expr} AS conflicting_columns"),
        )
    )


def discover_unique_keys(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Find the minimal sets of the scalar columns ``candidates`` that identify each distinct row.

    One duplicate rules a set out, and most sets have one within a single batch, where it can be
    detected without a shuffle. The smallest remaining sets are checked against the whole table,
    and their supersets are checked only if that finds a duplicate.
    """
    if len(candidates) > MAX_KEY_CANDIDATES:
        raise ValueError(f"name at most {MAX_KEY_CANDIDATES} candidate columns")
    values_df = materialize(
        normalize_map_columns(df).distinct().selectExpr(*quote_all(candidates))
    )
    key_sizes = range(1, len(candidates) + 1)
    column_sets = [
        frozenset(cols) for size in key_sizes for cols in combinations(candidates, size)
    ]

    pending = _filter_unique_within_batches(values_df, column_sets)
    unique_keys: list[ColumnSet] = []
    while pending:
        minimal_sets = [
            cols for cols in pending if not any(other < cols for other in pending)
        ]
        non_unique = _find_non_unique_sets(values_df, minimal_sets)
        unique_keys += [cols for cols in minimal_sets if cols not in non_unique]
        pending = [
            s
            for s in pending
            if s not in non_unique and not any(k <= s for k in unique_keys)
        ]

    distinct_count = values_df.count()
    return local_frame(
        df.sparkSession,
        (
            (",".join(c for c in candidates if c in key), len(key), distinct_count)
            for key in unique_keys
        ),
        "key_columns string, key_size int, distinct_rows bigint",
    )


def partition_key_report(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Report each candidate's partition count, partition sizes and rows with null or empty keys.

    An empty string is written to the null partition directory, so it would not round-trip.
    """
    columns = list(dict.fromkeys(name for keys in candidates for name in keys))
    string_columns = {
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    }
    stored_exprs = {
        c: f"nullif({quote(c)}, '')" if c in string_columns else quote(c)
        for c in columns
    }

    def build_partition_struct(keys: Sequence[str]) -> str:
        values_sql = ", ".join(
            f"if({c in keys}, {stored_exprs[c]}, NULL) AS {quote(c)}" for c in columns
        )
        is_null = " OR ".join(f"{quote(key)} IS NULL" for key in keys)
        is_empty = (
            " OR ".join(f"{quote(key)} <=> ''" for key in keys if key in string_columns)
            or "false"
        )
        return f"struct({values_sql}, {is_null} AS _is_null, {is_empty} AS _is_empty)"

    structs_sql = ", ".join(map(build_partition_struct, candidates))
    # n rows have fewer than sqrt(2n) distinct partition sizes, so the window below stays small
    # however many partitions a candidate has.
    size_histogram_df = (
        df.selectExpr(f"posexplode(array({structs_sql})) AS (_candidate, _place)")
        .selectExpr("_candidate", "_place.*")
        .groupBy("_candidate", *quote_all(columns))
        .agg(
            F.expr("count(*) AS _size"),
            F.expr("count_if(_is_null) AS _nulls"),
            F.expr("count_if(_is_empty) AS _empties"),
        )
        .groupBy("_candidate", "_size")
        .agg(
            F.expr("count(*) AS partitions"),
            F.expr("sum(_nulls) AS null_rows"),
            F.expr("sum(_empties) AS empty_rows"),
        )
    )
    is_upper_half = (
        "2 * sum(partitions) OVER (PARTITION BY _candidate ORDER BY _size)"
        " >= sum(partitions) OVER (PARTITION BY _candidate) AS is_upper_half"
    )
    labels_sql = ", ".join(literal(",".join(keys)) for keys in candidates)
    return (
        df.sparkSession.sql(
            f"SELECT posexplode(array({labels_sql})) AS (_candidate, candidate)"
        )
        .unionByName(size_histogram_df, allowMissingColumns=True)
        .selectExpr("*", is_upper_half)
        .groupBy("_candidate")
        .agg(
            F.expr("max(candidate) AS candidate"),
            F.expr("coalesce(sum(partitions), 0) AS partition_count"),
            F.expr("min(_size) AS smallest_rows"),
            F.expr("min(if(is_upper_half, _size, NULL)) AS median_rows"),
            F.expr("max(_size) AS largest_rows"),
            F.expr("coalesce(sum(null_rows), 0) AS null_rows"),
            F.expr("coalesce(sum(empty_rows), 0) AS empty_rows"),
        )
        .drop("_candidate")
    )


def _filter_unique_within_batches(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Return the column sets that are unique within every Arrow batch.

    ``column_sets`` must be ordered smallest first.
    """

    def find_non_unique_indices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        non_unique_indices: set[int] = set()
        for batch in batches:
            table = pa.Table.from_batches([batch])
            unique_sets: list[ColumnSet] = []
            for index, cols in enumerate(column_sets):
                if index in non_unique_indices or any(
                    key <= cols for key in unique_sets
                ):
                    continue
                if len(
                    table.group_by(list(cols), use_threads=False).aggregate([])
                ) < len(table):
                    non_unique_indices.add(index)
                else:
                    unique_sets.append(cols)
        yield pa.record_batch({"number": pa.array(non_unique_indices, pa.int32())})

    indices_df = df.mapInArrow(find_non_unique_indices, "number int").selectExpr(
        "collect_set(number)"
    )
    non_unique_indices = set(indices_df.first()[0])
    return [
        cols
        for index, cols in enumerate(column_sets)
        if index not in non_unique_indices
    ]


def _find_non_unique_sets(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> set[ColumnSet]:
    """Return the column sets that have duplicate values, checking all of them in one shuffle."""

    def build_projection(cols: ColumnSet) -> str:
        masked_exprs = (
            f"if({c in cols}, {quote(c)}, NULL) AS {quote(c)}" for c in df.columns
        )
        return f"struct({', '.join(masked_exprs)})"

    projections_sql = ", ".join(map(build_projection, column_sets))
    indices_df = (
        df.selectExpr(f"posexplode(array({projections_sql})) AS (_number, _values)")
        .selectExpr("_number", "_values.*")
        .groupBy("_number", *quote_all(df.columns))
        .agg(F.expr("count(*) AS _rows"))
        .filter("_rows > 1")
        .selectExpr("collect_set(_number)")
    )
    return {column_sets[index] for index in indices_df.first()[0]}
