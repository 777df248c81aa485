"""Remove every long byte sequence that occurs more than once, using suffix sorting.

A suffix array of the whole corpus would be many times its size. Only suffixes that start with the
same byte window need to be compared, so they are bucketed by the window's anchor: its substring
with the lowest rolling hash. Consecutive suffixes with the same anchor are shuffled as one span of
text, and identical spans are deduplicated and counted. The text in each task is highly repetitive,
and its suffixes are sorted by prefix-free parsing. A window is a duplicate if and only if an
adjacent suffix in that order starts with the same window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.llm import corpus
from tableferry.llm.arrays import (
    CHUNK_BYTES,
    run_start_mask,
    take_columns,
    list_lengths,
    make_list_array,
    merge_spans,
    lengths_to_offsets,
    row_indices,
    pack_binary,
    chunk_slices,
    concat_ranges,
    split_batches,
    make_struct_array,
    text_udf,
    unpack_binary,
)
from tableferry.llm.corpus import KEY, KEY_SCHEMA
from tableferry.llm.hashing import winnow
from tableferry.llm.prefix_free import has_common_prefix, suffix_order
from tableferry.llm.scratch import ScratchSpace, store_for_application
from tableferry.operators.joins import join_salted

# Each split of an oversized bucket divides the candidate anchor positions per window by this factor.
_SPLIT_FACTOR = 16

_ANCHOR_SPAN_SCHEMA = f"{KEY_SCHEMA}, origin int, copies long, start int, end int, anchor long, high long, low long"
_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_bucket_stretches: int = 2048
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. Matches may overlap or fall within a single
    document, but never cross document boundaries. A bucket with more than ``max_bucket_stretches``
    distinct spans is split using longer anchors until it fits, which bounds task memory without
    affecting the result.

    Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the remaining bytes as
    ``kept``, replacing any columns with those names. A span may end inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Ids are
    ignored, even if null or equal, so duplicate rows count as duplicate text. Empty input gives
    empty output.
    """
    if min(min_bytes, max_bucket_stretches) < 1:
        raise ValueError("min_bytes and max_bucket_stretches must be positive")
    chunks = _split_overlapping_chunks(docs, min_bytes)
    with ScratchSpace(docs.sparkSession) as scratch:
        runs = union_all(
            list(_find_unique_windows(chunks, min_bytes, max_bucket_stretches, scratch))
        )
        runs_agg = F.collect_list(F.struct("start", "end")).alias("runs")
        unique_runs = store_for_application(runs.groupBy(*KEY).agg(runs_agg))
    remove_spans_udf = text_udf(
        partial(_remove_duplicate_spans, min_bytes), _RESULT_SCHEMA
    )
    return corpus.annotate(
        docs,
        unique_runs,
        lambda row: remove_spans_udf(corpus.text().cast("binary"), row["runs"]),
    )


def _split_overlapping_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-size chunks that overlap so each window is in exactly one chunk."""
    origins_expr = f"sequence(0, greatest(length(text) - {window}, 0), {CHUNK_BYTES})"
    chunk_expr = f"substring(text, origin + 1, {CHUNK_BYTES + window - 1}) AS text"
    return (
        corpus.select_keyed_text(docs)
        .selectExpr(*KEY, "text", f"explode_outer({origins_expr}) AS origin")
        .selectExpr(*KEY, "origin", "1L AS copies", chunk_expr)
    )


def _find_unique_windows(
    chunks: DataFrame, window: int, max_bucket_spans: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield runs of start offsets for windows that occur exactly once.

    Each row of ``chunks`` starts at document offset ``origin`` and occurs ``copies`` times. A unique
    window belongs to one document, so listing those instead of the duplicates avoids a join back to
    every copy.
    """
    num_candidates = window - window // 4
    while True:
        emit_spans = partial(_emit_anchor_spans, window, window - num_candidates + 1)
        spans = scratch.store(
            _deduplicate_spans(chunks.mapInArrow(emit_spans, _ANCHOR_SPAN_SCHEMA))
        )
        shared_anchors = scratch.store(
            spans.groupBy("anchor").count().filter("count > 1")
        )
        unique_spans = join_salted(
            spans.filter("copies = 1"), shared_anchors, "anchor", shared_anchors, "anti"
        )
        yield unique_spans.select(
            *KEY, "start", (F.col("end") - window + 1).alias("end")
        )

        chunks = scratch.store(
            _with_text(
                join_salted(spans, shared_anchors, "anchor", shared_anchors), chunks
            )
        )
        buckets = chunks.filter(F.col("count") <= max_bucket_spans).repartition(
            "anchor"
        )
        yield buckets.sortWithinPartitions("anchor").mapInArrow(
            partial(_sort_windows, window), _RUN_SCHEMA
        )

        chunks = chunks.filter(F.col("count") > max_bucket_spans)
        if chunks.isEmpty():
            return
        num_candidates = max(num_candidates // _SPLIT_FACTOR, 1)


def _emit_anchor_spans(
    window: int, anchor: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = unpack_binary(batch["text"])
        anchor_spans = winnow(data, offsets, window, anchor)
        raw, bounds = data.tobytes(), zip(
            anchor_spans.starts.tolist(), anchor_spans.ends.tolist(), strict=True
        )
        digests = b"".join(
            [xxhash.xxh3_128_digest(raw[start:end]) for start, end in bounds]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        shifts = (batch["origin"].to_numpy() - offsets[:-1])[anchor_spans.rows]
        yield pa.record_batch(
            {
                **take_columns(batch, (*KEY, "origin", "copies"), anchor_spans.rows),
                "start": (anchor_spans.starts + shifts).astype(np.int32),
                "end": (anchor_spans.ends + shifts).astype(np.int32),
                # For full-window anchors, use the digest to avoid rolling hash collisions.
                "anchor": anchor_spans.anchors if anchor < window else high,
                "high": high,
                "low": low,
            }
        )


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans by 128-bit digest, keeping the first occurrence and the total count."""
    first_span = F.min(F.struct(*KEY, "origin", "start", "end"))
    return (
        spans.groupBy("high", "low", "anchor")
        .agg(F.sum("copies").alias("copies"), first_span.alias("first"))
        .select("anchor", "copies", "first.*")
    )


def _with_text(spans: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each span's bytes as a new chunk, once per span even if input rows are duplicated."""
    spans_agg = F.collect_list(
        F.struct("start", "end", "anchor", "count", "copies")
    ).alias("wanted")
    text = F.substring(
        "text", F.expr("start - origin + 1"), F.expr("end - start")
    ).alias("text")
    return (
        chunks.select(*KEY, "origin", "text")
        .join(spans.groupBy(*KEY, "origin").agg(spans_agg), [*KEY, "origin"])
        .dropDuplicates([*KEY, "origin"])
        .select(*KEY, "origin", "text", F.inline("wanted"))
        .select(*KEY, F.col("start").alias("origin"), "copies", "anchor", "count", text)
    )


def _sort_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(batches):
        text, offsets = unpack_binary(batch["text"])
        window_counts = np.diff(offsets) - window + 1
        starts = concat_ranges(offsets[:-1], window_counts)
        order = suffix_order(text, starts)
        matches_next = has_common_prefix(
            text, starts[order[:-1]], starts[order[1:]], window
        )
        is_unique = np.repeat(batch["copies"].to_numpy() == 1, window_counts)
        is_unique[order[:-1][matches_next]] = is_unique[order[1:][matches_next]] = False

        # Pad between spans so that runs from adjacent spans are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        positions = (starts + row_indices(window_counts))[is_unique]
        run_starts, run_ends = merge_spans(positions, positions + 1)
        rows = np.searchsorted(padded_offsets, run_starts, "right") - 1
        shifts = (batch["origin"].to_numpy() - padded_offsets[:-1])[rows]
        yield pa.record_batch(
            {
                **take_columns(batch, KEY, rows),
                "start": (run_starts + shifts).astype(np.int32),
                "end": (run_ends + shifts).astype(np.int32),
            }
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by anchor into small batches without splitting any bucket."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(batch)
        )
        bucket_sizes = np.diff(unpack_binary(batch["text"])[1][bounds])
        parts = chunk_slices(bucket_sizes, CHUNK_BYTES)
        *complete_batches, remainder = (
            batch[bounds[part.start] : bounds[part.stop]] for part in parts
        )
        yield from complete_batches
    if remainder is not None:
        yield remainder


def _remove_duplicate_spans(
    window: int, texts: pa.Array, unique_runs: pa.Array
) -> pa.Array:
    """Remove the windows of each text that do not start in one of its ``unique_runs``."""
    data, offsets = unpack_binary(texts)
    lengths = np.diff(offsets)
    padded_offsets = offsets + np.arange(len(offsets))
    shifts = np.repeat(padded_offsets[:-1], list_lengths(unique_runs))
    starts, ends = (
        field.to_numpy() + shifts for field in unique_runs.flatten().flatten()
    )
    # No window can start in the last ``window - 1`` bytes of a text or in the padding after it.
    tail_starts = padded_offsets[:-1] + np.maximum(lengths - window + 1, 0)
    starts, ends = merge_spans(
        np.concatenate([[0], starts, tail_starts]), np.append(ends, padded_offsets)
    )
    starts, ends = merge_spans(ends[:-1], starts[1:] + window - 1)

    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = row_indices(np.diff(span_offsets))
    removed_counts = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
    remaining_bytes = np.delete(data, concat_ranges(starts - rows, ends - starts))
    return make_struct_array(
        n_bytes=lengths,
        n_removed=removed_counts,
        spans=make_list_array(
            make_struct_array(
                start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
            ),
            span_offsets,
        ),
        kept=pack_binary(remaining_bytes, lengths_to_offsets(lengths - removed_counts)),
    )
