"""Find the rows, keys and cells that differ between a source table and its copy.

Either side may have duplicate keys, so rows are never paired with a join, which would fan out.
Each key is instead reduced to a fixed-size aggregate that supports partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tableferry.frames import materialize
from tableferry.functions.equality import has_multiple_values, row_fingerprint
from tableferry.functions.sql import literal, names_where, quote, quote_all
from tableferry.functions.text import (
    FLOAT_TYPES,
    NESTED_TYPES,
    row_text,
    canonical_text,
)
from tableferry.operators.joins import join_lookup, prefilter_rows
from tableferry.operators.sides import (
    union_sides,
    normalize_map_columns,
    count_rows_by_side,
    sum_counts_by_side,
    count_row_occurrences,
)

_COMMA_FREE_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def diff_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between source and copy, with both counts."""
    return count_row_occurrences(source, copy).filter("source_rows != copy_rows")


def diff_keys(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Return mismatched keys, labeled ``missing``, ``extra``, ``changed`` or ``miscounted``."""
    return _compare_by_key(source, copy, key).filter("status IS NOT NULL")


def verify_by_sample(
    source: DataFrame, copy: DataFrame, key: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Run an exact comparison on a random ``fraction`` of the keys.

    Sampling is hash-based, so both sides select the same keys before any shuffle.
    """
    is_sampled = f"xxhash64({quote(key)}, {seed}) >>> 32 < {round(fraction * 2**32)}"
    return _compare_by_key(
        source.filter(is_sampled), copy.filter(is_sampled), key
    ).selectExpr(
        quote(key), "source_rows", "copy_rows", "status IS NOT NULL AS differs"
    )


def diff_cells(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Return each changed cell's source and copy text, for keys with one distinct row per side."""
    value_fields = [field for field in source.schema if field.name != key]
    row_struct = f"struct({', '.join(quote(field.name) for field in value_fields)})"
    # For rows present on both sides, only the key goes into the next shuffle.
    pairs = (
        count_row_occurrences(source, copy)
        .selectExpr(
            quote(key),
            f"if(copy_rows = 0, {row_struct}, NULL) AS _source",
            f"if(source_rows = 0, {row_struct}, NULL) AS _copy",
        )
        .groupBy(quote(key))
        .agg(
            F.expr("count(*) AS _forms"),
            F.expr("any_value(_source, true) AS _source"),
            F.expr("any_value(_copy, true) AS _copy"),
        )
        .filter("_forms = 2 AND _source IS NOT NULL AND _copy IS NOT NULL")
    )
    cell_exprs = []
    for field in value_fields:
        source_col = f"_source.{quote(field.name)}"
        copy_col = f"_copy.{quote(field.name)}"
        cell_exprs.append(f"""if({source_col} <=> {copy_col}, NULL, struct(
            {literal(field.name)} AS col_name,
            {canonical_text(source_col, field.dataType)} AS source_text,
            {canonical_text(copy_col, field.dataType)} AS copy_text
        ))""")
    return (
        pairs.selectExpr(
            quote(key), f"explode(array({', '.join(cell_exprs)})) AS _cell"
        )
        .filter("_cell IS NOT NULL")
        .selectExpr(quote(key), "_cell.*")
    )


def find_checksum_false_matches(
    source: DataFrame, copy: DataFrame, key: str
) -> DataFrame:
    """Find groups of rows with the same key and canonical text on both sides but different values.

    These occur when a value shifts across a null or a comma, which checksums cannot detect.
    """
    # Convert floats to text first, or grouping would merge 0.0 and -0.0, whose text differs.
    columns = [
        (
            f"{canonical_text(quote(f.name), f.dataType)} AS {quote(f.name)}"
            if isinstance(f.dataType, FLOAT_TYPES)
            else quote(f.name)
        )
        for f in source.schema
    ]
    source = source.selectExpr(*columns)
    return (
        count_row_occurrences(
            *_false_match_candidates(source, copy.selectExpr(*columns), key)
        )
        .groupBy(quote(key), F.expr(f"{row_text(source.schema)} AS row_text"))
        .agg(
            *sum_counts_by_side(),
            F.expr("sum(greatest(source_rows - copy_rows, 0)) AS moved_rows"),
        )
        .filter("source_rows = copy_rows AND moved_rows > 0")
        .selectExpr(quote(key), "row_text", "source_rows AS row_count", "moved_rows")
    )


def diff_records(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Return the keys that were not copied exactly once and unchanged. Source keys must be unique.

    Supports nested columns. With one source row per key, a column has changed if and only if it
    has multiple values across that key's source and copy rows.
    """
    changed_columns = names_where(
        {
            name: has_multiple_values(quote(name))
            for name in source.columns
            if name != key
        }
    )
    status = """CASE
        WHEN source_rows = 0 THEN 'extra'
        WHEN copy_rows = 0 THEN 'missing'
        WHEN _changed IS NOT NULL THEN 'changed'
        WHEN copy_rows > 1 THEN 'repeated'
    END"""
    return (
        normalize_map_columns(union_sides(source, copy))
        .groupBy(quote(key))
        .agg(*count_rows_by_side(), F.expr(f"{changed_columns} AS _changed"))
        .selectExpr(
            quote(key),
            f"{status} AS status",
            "copy_rows",
            "if(source_rows > 0, _changed, NULL) AS changed_columns",
        )
        .filter("status IS NOT NULL")
    )


def verify_with_tolerance(
    source: DataFrame,
    copy: DataFrame,
    key: str,
    tolerances: Mapping[str, float | timedelta],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count identical, close and different row pairs for keys that occur once on each side.

    ``tolerances`` maps column names to the maximum absolute difference that counts as close.
    """
    row_struct = f"struct({', '.join(quote_all(source.columns))})"
    pairs = (
        normalize_map_columns(union_sides(source, copy))
        .selectExpr(quote(key), "_is_source", f"{row_struct} AS _row")
        .groupBy(quote(key))
        .agg(
            *count_rows_by_side(),
            F.expr("any_value(if(_is_source, _row, NULL), true) AS _source"),
            F.expr("any_value(if(_is_source, NULL, _row), true) AS _copy"),
        )
        .filter("source_rows = 1 AND copy_rows = 1")
    )
    is_equal = {
        name: f"_source.{quote(name)} <=> _copy.{quote(name)}"
        for name in source.columns
    }
    is_close = is_equal | {
        name: f"({is_equal[name]} OR {_is_within_tolerance(name, tolerance)})"
        for name, tolerance in tolerances.items()
    }
    return (
        pairs.selectExpr(
            *(f"_source.{quote(name)}" for name in by),
            f"{' AND '.join(is_equal.values())} AS _identical",
            f"{' AND '.join(is_close.values())} AS _close",
        )
        .groupBy(quote_all(by))
        .agg(
            F.expr("count(*) AS compared_pairs"),
            F.expr("count_if(_identical) AS identical_pairs"),
            F.expr("count_if(_close AND NOT _identical) AS close_pairs"),
            F.expr("count_if(NOT _close) AS different_pairs"),
        )
    )


def approx_missing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return the distinct source rows missing from the copy, found by shuffling only 64-bit hashes.

    Equal rows have equal hashes, so there are no false positives. A missing row goes undetected
    only if its hash collides with that of a row in the copy.
    """
    fingerprint = f"{row_fingerprint(source.schema)} AS _fingerprint"
    missing_hashes = materialize(
        union_sides(source, copy)
        .groupBy(F.expr(fingerprint))
        .agg(F.expr("bool_and(_is_source) AS _is_lost"))
        .filter("_is_lost")
        .drop("_is_lost")
    )
    hashed_df = source.selectExpr("*", fingerprint)
    missing_rows = join_lookup(
        hashed_df, missing_hashes, "_fingerprint", missing_hashes.count(), "semi"
    )
    return normalize_map_columns(missing_rows.drop("_fingerprint")).distinct()


def _false_match_candidates(
    source: DataFrame, copy: DataFrame, key: str
) -> list[DataFrame]:
    """Prefilter both sides to keys that may have a false checksum match. A few others may remain.

    Rows with the same text are equal if they share a layout: the same nulls and comma count per
    value. Only keys with multiple layouts are candidates, so only their rows need to be shuffled.
    """
    # An array's comma count does not determine the positions of its elements and nulls.
    if any(isinstance(field.dataType, NESTED_TYPES) for field in source.schema):
        return [source, copy]
    layout = (
        f"concat_ws(',', {', '.join(map(_value_layout, source.schema))}) AS _layout"
    )
    candidate_keys = materialize(
        union_sides(source, copy)
        .selectExpr(quote(key), layout)
        .groupBy(quote(key))
        .agg(F.expr("min(_layout) != max(_layout) AS _is_suspect"))
        .filter("_is_suspect")
        .drop("_is_suspect")
    )
    return [prefilter_rows(df, quote(key), candidate_keys) for df in (source, copy)]


def _value_layout(field: StructField) -> str:
    """Build SQL for the metadata needed to recover a value from row text (empty only for null)."""
    value = quote(field.name)
    if isinstance(field.dataType, _COMMA_FREE_TYPES):
        return f"if({value} IS NULL, '', '0')"
    if isinstance(field.dataType, TimestampType):
        # When daylight saving time ends, two different instants can have the same text.
        return f"coalesce(string(unix_seconds({value})), '')"
    text = canonical_text(value, field.dataType)
    return f"coalesce(string(octet_length({text}) - octet_length(replace({text}, ','))), '')"


def _compare_by_key(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    status = """CASE
        WHEN sum(copy_rows) = 0 THEN 'missing'
        WHEN sum(source_rows) = 0 THEN 'extra'
        WHEN bool_or(source_rows = 0 OR copy_rows = 0) THEN 'changed'
        WHEN bool_or(source_rows != copy_rows) THEN 'miscounted'
    END AS status"""
    return (
        count_row_occurrences(source, copy)
        .groupBy(quote(key))
        .agg(F.expr(status), *sum_counts_by_side())
    )


def _is_within_tolerance(name: str, tolerance: float | timedelta) -> str:
    source_col = f"_source.{quote(name)}"
    copy_col = f"_copy.{quote(name)}"
    if isinstance(tolerance, timedelta):
        delta = f"timestampdiff(MICROSECOND, {source_col}, {copy_col})"
        limit = f"{tolerance // timedelta(microseconds=1)}L"
    else:
        delta = f"double({source_col}) - double({copy_col})"
        limit = f"{float(tolerance)!r}D"
    return f"coalesce(abs({delta}) <= {limit}, false)"
