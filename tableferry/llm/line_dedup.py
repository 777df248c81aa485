"""Exact and fuzzy line-level deduplication across a corpus.

Two lines are within k edits if deleting up to k characters from each, at the same k positions,
yields the same variant. Joining on hashed deletion variants therefore avoids an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm import corpus
from tableferry.llm.arrays import make_list_array, lengths_to_offsets
from tableferry.llm.corpus import KEY, KEY_SCHEMA
from tableferry.llm.expressions import let
from tableferry.llm.hashing import RollingHash, mix
from tableferry.llm.scratch import ScratchSpace, store_for_application
from tableferry.operators.joins import join_lookup

_KEYS_PER_BATCH = 1 << 19
_VARIANT_SCHEMA = f"place struct<{KEY_SCHEMA}, line_no int>, variants array<long>"


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of an earlier line.

    Text is split on line feeds, and lines are ordered by document id, then line number. Matching
    runs against the input, so a removed line still counts as an earlier occurrence. Lines shorter
    than ``min_chars`` characters after trimming whitespace are always kept. A line of n characters
    can have about ``n ** max_edits`` variants, so keep ``max_edits`` small.

    Returns ``docs`` with the deduplicated ``text``, plus ``n_lines`` and ``n_removed``, replacing
    any existing columns with those names. Null text becomes an empty string with zero lines. Null
    ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and text
    are treated as one document and get the same result. Empty input returns an empty DataFrame.
    """
    if max_edits < 0 or min_chars < 1:
        raise ValueError(
            "max_edits must not be negative, and min_chars must be positive"
        )
    lines = (
        docs.select(*corpus.key_columns(), _split_lines().alias("lines"))
        .select(*KEY, F.posexplode_outer("lines").alias("line_no", "line"))
        .filter(_is_eligible(F.col("line"), min_chars))
        .select(F.struct(*KEY, "line_no").alias("place"), "line")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_lines = scratch.store(_first_occurrences(lines, max_edits))
        retained = distinct_lines.select("place")
        if max_edits:
            candidate_spans = scratch.store(
                _find_candidate_lines(distinct_lines, scratch)
            )
            candidates = join_lookup(
                lines, candidate_spans, "place", candidate_spans.count()
            )
            # Duplicate rows share a join key, so drop them to avoid a many-to-many join.
            candidates = scratch.store(candidates.dropDuplicates(["place"]))
            retained = retained.join(
                _find_near_duplicates(candidates, max_edits), "place", "anti"
            )
        by_doc = (
            retained.select("place.*")
            .groupBy(*KEY)
            .agg(F.collect_list("line_no").alias("kept"))
        )
        return corpus.annotate(
            docs, store_for_application(by_doc), partial(_rebuild_text, min_chars)
        )


def _split_lines() -> Column:
    return F.when(corpus.text() != "", F.split(corpus.text(), "\n")).otherwise(
        F.array()
    )


def _is_eligible(line: Column, min_chars: int) -> Column:
    return F.substring(F.btrim(line, F.lit(" \t\r\f\v")), min_chars, 1) != ""


def _first_occurrences(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each distinct line's first occurrence, grouping by digest with map-side aggregation."""
    segments = let(F.length("line"), partial(_hash_segments, max_edits))
    occurrence = F.struct("place", segments.alias("segments"))
    return (
        lines.select(F.unhex(F.md5("line")).alias("digest"), occurrence.alias("first"))
        .groupBy("digest")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _hash_segments(max_edits: int, length: Column) -> Column:
    """Hash segments of ``line`` such that any line within ``max_edits`` shares at least one.

    That many edits leave one of the shorter line's ``max_edits + 1`` segments intact, and can shift
    it only by a bounded amount (Li et al., "Pass-Join", 2011).
    """
    num_parts, segments = max_edits + 1, []
    for length_diff in range(num_parts):
        shorter_length = length - length_diff
        for part in range(num_parts):
            start, end = (
                (shorter_length * bound / num_parts).cast("int")
                for bound in (part, part + 1)
            )
            remaining = max_edits - part
            for shift in range(
                max(-part, length_diff - remaining),
                min(part, length_diff + remaining) + 1,
            ):
                content = F.substring("line", start + shift + 1, end - start)
                segments.append(
                    F.struct(
                        F.xxhash64(shorter_length, F.lit(part), content).alias(
                            "segment"
                        ),
                        (start + shift).alias("start"),
                        (end + shift).alias("end"),
                    )
                )
    return F.array(*segments)


def _find_candidate_lines(
    distinct_lines: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return lines that share a segment with another line, with the intersection of those segments.

    Only these lines can match in the variant join, and deletions inside the intersection can be skipped.
    """
    segments = distinct_lines.select("place", F.inline("segments"))
    shared_segments = scratch.store(
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    return (
        join_lookup(
            segments, shared_segments, "segment", shared_segments.count(), "semi"
        )
        .groupBy("place")
        .agg(F.max("start").alias("start"), F.min("end").alias("end"))
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines that are near-duplicates of an earlier line.

    Lines that share a variant are all near-duplicates, so each is checked only against the earliest.
    They differ only in the deleted characters, so the alphabet size bounds the size of each group.
    """
    pairs = (
        candidates.repartition("place")
        .mapInArrow(partial(_emit_variants, max_edits), _VARIANT_SCHEMA)
        .select("place", F.explode("variants").alias("variant"))
        .select(
            "place",
            F.min("place").over(Window.partitionBy("variant")).alias("earliest"),
        )
        .filter("earliest < place")
        .distinct()
    )
    earlier_lines = candidates.select(
        F.col("place").alias("earliest"), F.col("line").alias("other")
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines, other_lines):
        line_pairs = zip(lines.to_pylist(), other_lines.to_pylist(), strict=True)
        return pa.array(
            [within_edits(*pair, max_edits) for pair in line_pairs], pa.bool_()
        )

    text_pairs = pairs.join(earlier_lines, "earliest").join(candidates, "place")
    return text_pairs.filter(
        is_near_duplicate(*map(F.make_valid_utf8, ("line", "other")))
    ).select("place")


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if left == right:
        return True
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_length = len(commonprefix([left, right]))
    return any(
        within_edits(
            left[prefix_length + left_skip :],
            right[prefix_length + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def _emit_variants(
    max_edits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = batch["line"].cast(pa.large_binary()).to_pylist()
        spans = zip(
            lines, batch["start"].to_pylist(), batch["end"].to_pylist(), strict=True
        )
        rows, variants, num_buffered = [], [], 0
        for row, (line, start, end) in enumerate(spans):
            for keys in _variant_keys(
                line.decode(errors="replace"), start, end, max_edits
            ):
                rows.append(row)
                variants.append(keys)
                num_buffered += len(keys)
                if num_buffered >= _KEYS_PER_BATCH:
                    yield _variant_batch(batch["place"].take(rows), variants)
                    rows, variants, num_buffered = [], [], 0
        if rows:
            yield _variant_batch(batch["place"].take(rows), variants)


def _variant_batch(positions: pa.Array, variants: list[np.ndarray]) -> pa.RecordBatch:
    offsets = lengths_to_offsets([len(keys) for keys in variants])
    keys = make_list_array(np.concatenate(variants).view(np.int64), offsets)
    return pa.record_batch({"place": positions, "variants": keys})


def _variant_keys(
    line: str, start: int, end: int, num_edits: int
) -> Iterator[np.ndarray]:
    """Hash the deletion variants formed by choosing ``num_edits`` edit slots outside ``start:end``.

    Slot ``2i + 1`` deletes character i. Slot ``2i`` deletes nothing, and represents a character
    inserted before character i in a longer line.
    """
    hashes = RollingHash(np.frombuffer(line.encode("utf-32-le"), np.uint32))
    slots = np.arange(2 * len(line) + 1)
    slots = slots[(slots <= 2 * start) | (slots >= 2 * end)]

    def generate_keys(
        key: np.uint64, position: int, remaining_edits: int
    ) -> Iterator[np.ndarray]:
        next_slots = slots[np.searchsorted(slots, 2 * position) :]
        keys = mix(key + hashes.of(position, next_slots // 2))
        positions = (next_slots + 1) // 2
        if remaining_edits == 1:
            yield mix(keys + hashes.of(positions, len(line)))
        else:
            for next_key, next_position in zip(keys, positions, strict=True):
                yield from generate_keys(next_key, next_position, remaining_edits - 1)

    return generate_keys(np.uint64(1), 0, num_edits)


def _rebuild_text(min_chars: int, annotation: Column) -> Column:
    def build_result(lines: Column) -> Column:
        short_indices = F.transform(
            lines, lambda line, i: F.when(~_is_eligible(line, min_chars), i)
        )
        retained_indices = F.concat(
            F.coalesce(annotation["kept"], F.array()),
            F.filter(short_indices, lambda i: i.isNotNull()),
        )
        return let(
            F.transform(F.sort_array(retained_indices), lambda i: lines[i]),
            lambda retained_lines: F.struct(
                F.array_join(retained_lines, "\n").alias("text"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(retained_lines))
                .cast("long")
                .alias("n_removed"),
            ),
        )

    return let(_split_lines(), build_result)
