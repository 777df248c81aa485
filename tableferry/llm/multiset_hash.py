"""Homomorphic fingerprints: the hash of a text is the sum of the hashes of its paragraphs.

A paragraph is a non-empty line. Each hashes to a vector of 64 lanes, and vectors are added
element-wise modulo 2**32. The result ignores paragraph order but counts duplicates, and can be
updated incrementally after an insertion or deletion without reading the rest of the text.

Each paragraph adds its SHA-512 to the first 16 lanes, which determine equality. It also adds to
exactly one of the other 48, so the lanes unchanged by an edit estimate the similarity of two texts.
The hash resists accidental collisions, but not a deliberate search for colliding paragraph sets.

Only built-in column expressions are used, so there are no Python UDFs and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.expressions import let

DENSE_LANES = 16
SPARSE_LANES = 48
_LANES = DENSE_LANES + SPARSE_LANES
_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the hex-encoded hash of each text.

    Null or empty text hashes to all zeros. Rows are hashed independently, regardless of id or
    length, so duplicate rows are preserved and empty input returns an empty DataFrame.
    """
    return docs.withColumn("fingerprint", to_hex(multiset_hash(F.col("text"))))


def multiset_hash(text: Column) -> Column:
    """Sum a text's paragraph vectors into an ``array<bigint>``. Null text hashes to all zeros."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    zeros = F.array_repeat(F.lit(0).cast("long"), _LANES)
    return F.aggregate(
        F.transform(paragraphs, _paragraph_hash), zeros, _add_paragraph, _apply_modulus
    )


def add(left: Column, right: Column) -> Column:
    """Add two hashes to get the hash of their combined paragraphs."""
    return _apply_modulus(F.zip_with(left, right, lambda x, y: x + y))


def subtract(left: Column, right: Column) -> Column:
    """Return the hash of the paragraphs in ``left`` minus those in ``right``."""
    return _apply_modulus(F.zip_with(left, right, lambda x, y: x - y))


def update(vector: Column, deleted_text: Column, inserted_text: Column) -> Column:
    """Update a hash by removing the paragraphs of ``deleted_text`` and adding those of ``inserted_text``."""
    return add(
        subtract(vector, multiset_hash(deleted_text)), multiset_hash(inserted_text)
    )


def similarity(left: Column, right: Column) -> Column:
    """Return the match rate over sparse lanes that are non-zero in either hash, or 1 if there are none.

    For up to a few dozen paragraphs, this approximates the fraction of paragraphs in common. In
    longer texts several paragraphs share a lane, so similarity is underestimated.
    """
    lane_matches = F.zip_with(
        F.slice(left, DENSE_LANES + 1, SPARSE_LANES),
        F.slice(right, DENSE_LANES + 1, SPARSE_LANES),
        lambda x, y: F.when((x != 0) | (y != 0), x == y),
    )

    def match_rate(matches: Column) -> Column:
        return F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches))

    return F.coalesce(
        let(F.filter(lane_matches, lambda lane: lane.isNotNull()), match_rate),
        F.lit(1.0),
    )


def to_hex(vector: Column) -> Column:
    """Encode a hash as 512 lowercase hex digits."""
    lanes = F.transform(vector, lambda lane: F.lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return F.lower(F.array_join(lanes, ""))


def from_hex(hex_digest: Column) -> Column:
    """Decode a hash encoded by ``to_hex``."""
    lanes = F.sequence(F.lit(0), F.lit(_LANES - 1))
    return let(
        hex_digest,
        lambda digest: F.transform(lanes, lambda lane: _parse_lane(digest, lane)),
    )


def _parse_lane(hex_digest: Column, lane: Column | int) -> Column:
    return F.conv(
        F.substring(hex_digest, lane * _LANE_DIGITS + 1, _LANE_DIGITS), 16, 10
    ).cast("long")


def _paragraph_hash(paragraph: Column) -> Column:
    # Cast to binary so that substring can slice by byte offset without scanning characters.
    hex_digest = F.sha2(paragraph, 512).cast("binary")
    lane = DENSE_LANES + F.pmod(F.xxhash64(paragraph), F.lit(SPARSE_LANES)).cast("int")
    return F.struct(hex_digest.alias("digits"), lane.alias("lane"))


def _add_paragraph(sums: Column, paragraph: Column) -> Column:
    """Add a paragraph to the lane sums. The modulus is deferred, as no text can push a sum past 2**63."""
    return F.transform(
        sums,
        lambda total, lane: F.when(
            lane < DENSE_LANES, total + _parse_lane(paragraph["digits"], lane)
        )
        .when(lane == paragraph["lane"], total + _parse_lane(paragraph["digits"], 0))
        .otherwise(total),
    )


def _apply_modulus(sums: Column) -> Column:
    return F.transform(sums, lambda total: total.bitwiseAND(_MODULUS - 1))
