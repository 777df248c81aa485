"""Join helpers that handle data skew and null join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.sql import quote, quote_all

# Lookups have a few short columns, so this many rows take about 100 MB on each executor.
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 1_000_000
# Only the most frequent keys are salted. Any other key has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# Maximum number of 64-bit words in a lookup's key bitmap. Each word is one broadcast row.
BITMAP_WORDS = 1_000_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow lookup of ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    ``max_lookup_rows`` is an upper bound on the size of ``lookup_df``, based on an actual count.
    A small lookup is broadcast. Otherwise an extra pass over the key column computes the key
    frequencies for ``join_salted``.
    """
    if fits_broadcast(max_lookup_rows):
        return rows.join(F.broadcast(lookup_df), key, how)
    key_types_match = rows.schema[key].dataType == lookup_df.schema[key].dataType
    if (
        how in ("inner", "semi")
        and key_types_match
        and max_lookup_rows < 64 * BITMAP_WORDS
    ):
        rows = _prefilter_by_lookup(rows, lookup_df, key)
    return join_salted(rows, lookup_df, key, rows.groupBy(quote(key)).count(), how)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_counts_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread their rows across tasks.

    ``key_counts_df`` has two columns: the key and its frequency in ``rows``. It may omit
    infrequent keys and only affects how work is distributed. The lookup rows of a hot key are
    replicated once per salt.
    """
    hot_keys_df = F.broadcast(
        key_counts_df.toDF(key, "_rows")
        .selectExpr(quote(key), f"cast(ceil(_rows / {ROWS_PER_SALT}) AS int) AS _salts")
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), quote(key))
        .limit(MAX_SALTED_KEYS)
    )
    # Salt by input partition ID. Unlike a random salt, it is stable across task retries.
    # Unlike a row hash, it also spreads out identical rows.
    salted_df = rows.join(hot_keys_df, key, "left").selectExpr(
        "* EXCEPT (_salts)", "pmod(spark_partition_id(), coalesce(_salts, 1)) AS _salt"
    )
    salted_lookup_df = lookup_df.join(hot_keys_df, key, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def prefilter_rows(rows: DataFrame, key_expr: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key_expr`` is in the single-column ``keys_df``, allowing false positives.

    The key types must match. Rows with equal keys, including null, are kept or dropped together.
    ``rows`` is not shuffled, and the broadcast bitmap stays bounded however large ``keys_df`` is.
    """
    keyed_df = rows.selectExpr("*", f"{key_expr} AS _wanted")
    return _prefilter_by_lookup(keyed_df, keys_df.toDF("_wanted"), "_wanted").drop(
        "_wanted"
    )


def join_partition_summaries(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe full outer join of two summaries that have one row per partition."""
    left, right = (
        side.selectExpr("*", _partition(keys)).drop(*keys) for side in (left, right)
    )
    return left.join(right, "_partition", "full").selectExpr(
        *(f"_partition.{quote(key)}" for key in keys), "* EXCEPT (_partition)"
    )


def rows_of_partitions(
    rows: DataFrame, partitions: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Filter ``rows`` to the given ``partitions`` with a null-safe semi join.

    ``count`` is the number of rows in ``partitions``.
    """
    keyed_df = rows.selectExpr("*", _partition(keys))
    keys_df = partitions.selectExpr(_partition(keys))
    return join_lookup(keyed_df, keys_df, "_partition", count, "semi").drop(
        "_partition"
    )


def _partition(keys: Sequence[str]) -> str:
    """Build a null-safe join key by wrapping the keys in a struct, which is never null."""
    return f"struct({', '.join(['0', *quote_all(keys)])}) AS _partition"


def _prefilter_by_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` with a broadcast single-hash Bloom filter of the lookup keys.

    Keeps every matching row and some false positives, without shuffling ``rows``.
    """
    word_expr = f"pmod(xxhash64({quote(key)}) >> 6, {BITMAP_WORDS}) AS _word"
    bit_mask = f"shiftleft(1L, int(xxhash64({quote(key)}) & 63))"
    bitmap_df = lookup_df.groupBy(F.expr(word_expr)).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined_df = rows.selectExpr("*", word_expr).join(F.broadcast(bitmap_df), "_word")
    return joined_df.filter(f"(_bits & {bit_mask}) != 0").drop("_word", "_bits")
