"""Order-independent checksums of rows, partitions, tables and raw text.

A *checksum* is the wrapping 64-bit sum of the 31-bit hashes of each row's canonical text. It is
comparable across formats and with raw lines, but cannot detect a value shifted across a null or a
comma. A *fingerprint* sums 64-bit hashes of the typed values and does detect such shifts.
Both are additive, so only each task's partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tableferry.functions import fields
from tableferry.functions.equality import row_fingerprint, wrapping_sum
from tableferry.functions.murmur import text_checksum
from tableferry.functions.sql import quote, quote_all
from tableferry.functions.text import (
    FLOAT_TYPES,
    float_text,
    supports_row_text,
    row_text,
)


@dataclass(frozen=True)
class Digest:
    """Row count and hash sums of a multiset of rows. ``checksum`` is ``None`` if not computed."""

    row_count: int
    checksum: int | None
    fingerprint: int

    @classmethod
    def of(cls, metrics: Mapping, prefix: str = "") -> Digest:
        """Build a digest from the results of ``digest_aggregates``."""
        return cls(
            *(metrics[prefix + name] for name in ("rows", "checksum", "fingerprint"))
        )


def canonical_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``row_text``, the input to each row's checksum, without blocking predicate pushdown."""
    text_fields = _fields(df, columns)
    float_columns = {}
    for index, field in enumerate(text_fields):
        if isinstance(field.dataType, FLOAT_TYPES):
            float_columns[f"_float_{index}"] = float_text(quote(field.name))
            text_fields[index] = StructField(f"_float_{index}", StringType())
    return (
        df.withColumns(float_columns)
        .selectExpr("*", f"{row_text(text_fields)} AS row_text")
        .drop(*float_columns)
    )


def row_checksums(
    df: DataFrame, columns: Sequence[str] | None = None, name: str = "checksum"
) -> DataFrame:
    """Add a per-row checksum over ``columns`` in the given order, defaulting to all columns."""
    return df.select("*", text_checksum(row_text(_fields(df, columns))).alias(name))


def table_checksum(
    df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``row_count`` and ``checksum``, optionally grouped by the ``by`` columns."""
    return (
        row_checksums(df, columns, "_checksum")
        .groupBy(quote_all(by))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"{wrapping_sum('_checksum')} AS checksum"),
        )
    )


def line_checksums(lines: DataFrame, pattern: str) -> DataFrame:
    """Add the ``checksum`` of each raw line, split on the SQL expression ``pattern``."""
    text = fields.raw_text(f"split(line_text, {pattern}, -1)")
    return lines.withColumn("checksum", text_checksum(text))


def raw_checksum(lines: DataFrame, pattern: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``line_count`` and ``hash_sum`` for raw lines, overall or per ``by`` group.

    The sum equals the checksum of the typed rows if every value is in canonical text form.
    """
    return (
        line_checksums(lines, pattern)
        .groupBy(quote_all(by))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"{wrapping_sum('checksum')} AS hash_sum"),
        )
    )


def rollup_checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``checksum`` for every prefix of ``keys`` in a single scan.

    ``depth`` is the number of grouping keys, which distinguishes a subtotal from a null key.
    """
    leaf_checksums = table_checksum(df, keys)
    if not keys:
        return leaf_checksums.selectExpr("0 AS depth", "*")
    # A rollup of empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_row = df.sparkSession.sql("SELECT 0L AS row_count, 0L AS checksum")
    depth = " + ".join(f"(1 - grouping({quote(key)}))" for key in keys)
    return (
        leaf_checksums.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*quote_all(keys))
        .agg(
            F.expr(f"int({depth}) AS depth"),
            F.expr("sum(row_count) AS row_count"),
            F.expr(f"{wrapping_sum('checksum', 64)} AS checksum"),
        )
        .filter("row_count > 0 OR depth = 0")
    )


def with_row_hashes(
    df: DataFrame, columns: Sequence[str] | None = None, with_checksum: bool = True
) -> DataFrame:
    """Add the per-row hashes that ``digest_aggregates`` sums.

    The checksum is much more expensive than the fingerprint. It is skipped if ``with_checksum``
    is false or the rows have no canonical text form.
    """
    hashed_fields = _fields(df, columns)
    if with_checksum and supports_row_text(hashed_fields):
        df = row_checksums(df, columns, "_checksum")
    return df.selectExpr("*", f"{row_fingerprint(hashed_fields)} AS _fingerprint")


def digest_aggregates(
    hashed_df: DataFrame, where: str = "true", prefix: str = ""
) -> list[Column]:
    """Build ``rows``, ``checksum`` and ``fingerprint`` aggregates over rows matching ``where``."""
    checksum = "bigint(NULL)"
    if "_checksum" in hashed_df.columns:
        checksum = wrapping_sum(f"if({where}, _checksum, 0)")
    return [
        F.expr(f"count(if({where}, 1, NULL)) AS {prefix}rows"),
        F.expr(f"{checksum} AS {prefix}checksum"),
        F.expr(
            f"{wrapping_sum(f'if({where}, _fingerprint, 0)', 64)} AS {prefix}fingerprint"
        ),
    ]


def digest_totals(prefix: str = "") -> list[Column]:
    """Build aggregates that sum the results of ``digest_aggregates``, keeping the column names."""
    checksum = wrapping_sum(f"{prefix}checksum", 64)
    return [
        F.expr(f"coalesce(sum({prefix}rows), 0) AS {prefix}rows"),
        F.expr(
            f"if(count({prefix}checksum) = count(*), {checksum}, NULL) AS {prefix}checksum"
        ),
        F.expr(f"{wrapping_sum(f'{prefix}fingerprint', 64)} AS {prefix}fingerprint"),
    ]


def partition_digests(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    with_checksum: bool = True,
) -> DataFrame:
    """Compute ``rows``, ``checksum`` and ``fingerprint``, grouped by ``keys``."""
    hashed_df = with_row_hashes(df, columns, with_checksum)
    return hashed_df.groupBy(quote_all(keys)).agg(*digest_aggregates(hashed_df))


def digest(
    df: DataFrame, columns: Sequence[str] | None = None, with_checksum: bool = True
) -> Digest:
    """Compute the digest of ``df`` in a single scan."""
    hashed_df = with_row_hashes(df, columns, with_checksum)
    return Digest.of(hashed_df.agg(*digest_aggregates(hashed_df)).first())


def _fields(df: DataFrame, columns: Sequence[str] | None) -> list[StructField]:
    return list(df.schema) if columns is None else [df.schema[name] for name in columns]
