"""Document keys and helpers for joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.storage import unique_name

# Non-null composite key that identifies and orders documents: the ID, then a hash of the text.
KEY = ("doc", "version")
KEY_SCHEMA = "doc long, version long"
_MAX_ID = 2**63 - 1


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return expressions that derive ``KEY`` from ``doc_id`` and ``text``."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [doc_id.alias("doc"), F.xxhash64(text()).alias("version")]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``KEY``, and ``text`` as UTF-8 bytes."""
    return docs.select(
        F.col("doc_id").cast("long"),
        *key_columns(),
        text().cast("binary").alias("text"),
    )


def nest_original_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text``, and a ``row`` struct protecting all columns from overwrites."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Nest ``KEY`` in a ``key`` struct and all input columns in a ``row`` struct."""
    return docs.select(
        F.struct(*key_columns()).alias("key"), F.struct("*").alias("row")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_name("fields")
    # Wrap the struct in a generator so it is evaluated once, even if a later filter uses it.
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def annotate(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the struct fields returned by ``build_fields``.

    ``build_fields`` receives each document's matching result row, or null if there is none.
    ``results`` must be unique on ``KEY``.
    """
    key, row = unique_name("key"), unique_name("row")
    left = docs.withColumn(key, F.struct(*key_columns()))
    right = results.select(F.struct("*").alias(row))
    joined = left.join(
        right, [F.col(key)[name] == F.col(row)[name] for name in KEY], "left"
    )
    return with_struct_fields(joined, build_fields(F.col(row))).drop(key, row)
