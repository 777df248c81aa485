"""Remove passages duplicated from an earlier document, using seed-and-extend matching.

Winnowing assigns an anchor to every window of words, so identical windows share a seed. Each seed
is joined to the earliest document containing it, and the match is extended word by word in both
directions. A window the extension does not cover is absent from that source position, but two
later documents may still share it, so it becomes a seed for the next pass. No duplicate is missed,
even though each seed is compared only once, regardless of how many documents contain it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.llm import corpus
from tableferry.llm.arrays import (
    run_start_mask,
    take_columns,
    list_lengths,
    make_list_array,
    merge_spans,
    lengths_to_offsets,
    row_indices,
    pack_binary,
    concat_ranges,
    split_batches,
    make_struct_array,
    text_udf,
)
from tableferry.llm.corpus import KEY, KEY_SCHEMA
from tableferry.llm.hashing import AnchorSpans, winnow
from tableferry.llm.scratch import ScratchSpace, store_for_application
from tableferry.llm.words import Words
from tableferry.operators.joins import MAX_SALTED_KEYS, join_salted

# This many seeds per anchor take tens of kilobytes, too little to cause task skew.
CROWDED_SEEDS = 128
# With at most MAX_SALTED_KEYS hot anchors, this caps the broadcast sources at about 10 MB.
MAX_BROADCAST_SOURCE_BYTES = 1024

_ANCHOR_SCHEMA = f"{KEY_SCHEMA}, anchors array<long>"
# A seed's ``text`` begins at word offset ``start``, and its anchor begins ``lead`` words into it.
_SEED_SCHEMA = f"{KEY_SCHEMA}, start int, lead int, text binary, anchor long"
# An anchor's source is its first seed when sorted by these columns.
_SOURCE_COLUMNS = ("doc", "lead", "text")
# Each extension row is either a match (null text) or an unresolved window.
_EXTENSION_SCHEMA = f"{KEY_SCHEMA}, start int, end int, text binary"
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim against the original input. Shorter
    anchors give fewer anchors but more chance matches; ``anchor_words`` does not affect the result.

    Returns ``docs`` with ``text`` set to the remaining words joined by spaces, plus ``n_words``,
    ``n_removed`` and the maximal removed word ``spans``, replacing any columns with those names.

    Null text has no words. Null ids sort last. Rows with the same id, including duplicate rows, are
    never deduplicated against each other, nor is a document against itself. Empty input gives
    empty output.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    with ScratchSpace(docs.sparkSession) as scratch:
        seeds = _find_shared_seeds(
            corpus.select_keyed_text(docs), min_words, anchor_words, scratch
        )
        matches = union_all(list(_matches(seeds, min_words, scratch)))
        # Duplicate rows produce identical matches, so the set size is bounded by the text length.
        spans = F.collect_set(F.struct("start", "end")).alias("matches")
        matches_by_doc = store_for_application(matches.groupBy(*KEY).agg(spans))
    remove_spans_udf = text_udf(_remove_duplicate_spans, _RESULT_SCHEMA)
    return corpus.annotate(
        docs,
        matches_by_doc,
        lambda row: remove_spans_udf(corpus.text().cast("binary"), row["matches"]),
    ).withColumn("text", F.col("text").cast("string"))


def _find_shared_seeds(
    texts: DataFrame, window: int, anchor: int, scratch: ScratchSpace
) -> DataFrame:
    """Return seeds whose anchor occurs in multiple documents. Only these are shuffled with text.

    A count identifies the anchors unique to each document, which avoids a join on hot anchors.
    """
    unique_anchors = scratch.store(
        texts.mapInArrow(partial(_emit_anchors, window, anchor), _ANCHOR_SCHEMA)
        .select(*KEY, F.posexplode("anchors").alias("number", "anchor"))
        .groupBy("anchor")
        .agg(
            F.count("*").alias("holders"),
            *(F.max(name).alias(name) for name in (*KEY, "number")),
        )
        .filter("holders = 1")
        .repartition(*KEY)
        .groupBy(*KEY)
        .agg(F.collect_list("number").alias("own"))
    )
    annotated = texts.join(unique_anchors, list(KEY), "left")
    return scratch.store(
        annotated.mapInArrow(partial(_emit_seeds, window, anchor), _SEED_SCHEMA)
    )


def _matches(
    seeds: DataFrame, window: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Extend seeds and yield matches until all are resolved. Only hash collisions need a third pass."""
    while True:
        pairs = _with_sources(seeds, scratch)
        extended = scratch.store(
            pairs.mapInArrow(partial(_extend_seeds, window), _EXTENSION_SCHEMA)
        )
        yield extended.filter("text IS NULL").drop("text")

        unresolved = extended.filter("text IS NOT NULL")
        if unresolved.isEmpty():
            return
        seeds = unresolved.selectExpr(
            "* EXCEPT (end)", "0 AS lead", "xxhash64(text) AS anchor"
        )


def _with_sources(seeds: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return seeds whose anchor occurs under multiple ids, with its earliest seed as ``source``.

    A window function finds the source, so seed text is shuffled only once. That sends all seeds for
    an anchor to one task, so the hottest anchors are joined to their source separately to avoid skew.
    """
    hot_anchors = scratch.store(
        seeds.groupBy("anchor")
        .count()
        .filter(F.col("count") > CROWDED_SEEDS)
        .orderBy(F.desc("count"), "anchor")
        .limit(MAX_SALTED_KEYS)
    )
    anchor_window = Window.partitionBy("anchor").orderBy(*_SOURCE_COLUMNS)
    full_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    source = F.struct(
        *(F.first(name).over(full_window).alias(name) for name in _SOURCE_COLUMNS)
    )
    return (
        seeds.join(F.broadcast(hot_anchors), "anchor", "anti")
        .withColumns({"source": source, "last": F.max("doc").over(full_window)})
        .unionByName(_join_sources(seeds, hot_anchors, scratch))
        .filter("source.doc < last")
        .drop("last")
    )


def _join_sources(
    seeds: DataFrame, hot_anchors: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join the seeds of ``hot_anchors`` to their anchor's ``source`` and largest id, ``last``."""

    def filter_seeds(anchors: DataFrame) -> DataFrame:
        return seeds.join(F.broadcast(anchors.select("anchor")), "anchor", "semi")

    source = F.min(F.struct(*_SOURCE_COLUMNS)).alias("source")
    last_doc = F.max("doc").alias("last")
    sources = scratch.store(
        filter_seeds(hot_anchors).groupBy("anchor").agg(source, last_doc)
    )
    # Word length is unbounded, so some sources may be too large to broadcast.
    is_small = F.length("source.text") <= MAX_BROADCAST_SOURCE_BYTES
    small_sources = sources.filter(is_small)
    large_sources = sources.filter(~is_small)
    return seeds.join(F.broadcast(small_sources), "anchor").unionByName(
        join_salted(filter_seeds(large_sources), large_sources, "anchor", hot_anchors)
    )


def _index_anchors(
    anchor_spans: AnchorSpans, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct anchors, their offsets, and each span's anchor index."""
    order = np.lexsort((anchor_spans.anchors, anchor_spans.rows))
    rows = anchor_spans.rows[order]
    anchors = anchor_spans.anchors[order]
    is_first = run_start_mask(rows) | run_start_mask(anchors)
    anchor_indices = np.empty(len(order), np.int64)
    anchor_indices[order] = np.cumsum(is_first) - 1
    return (
        anchors[is_first],
        np.searchsorted(rows[is_first], np.arange(num_texts + 1)),
        anchor_indices,
    )


def _emit_anchors(
    window: int, anchor: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        anchor_spans = winnow(words.hashes(), words.offsets, window, anchor)
        anchors, offsets, _ = _index_anchors(anchor_spans, len(batch))
        yield batch.select(KEY).append_column(
            "anchors", make_list_array(anchors, offsets)
        )


def _emit_seeds(
    window: int, anchor: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        anchor_spans = winnow(words.hashes(), words.offsets, window, anchor)
        anchors, offsets, anchor_indices = _index_anchors(anchor_spans, len(batch))
        is_shared = np.ones(len(anchors), bool)
        unique_indices = batch["own"]
        is_shared[
            unique_indices.flatten().to_numpy()
            + np.repeat(offsets[:-1], list_lengths(unique_indices))
        ] = False
        rows, starts, ends, anchor_starts, anchors = (
            field[is_shared[anchor_indices]] for field in anchor_spans
        )
        yield pa.record_batch(
            {
                **take_columns(batch, KEY, rows),
                "start": (starts - words.offsets[rows]).astype(np.int32),
                "lead": (anchor_starts - starts).astype(np.int32),
                "text": words.passages(starts, ends),
                "anchor": anchors,
            }
        )


def _extend_seeds(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        source_doc, source_lead, source_text = batch["source"].flatten()
        words = Words(pa.concat_arrays([batch["text"], source_text]))
        # In these arrays, row 0 holds the seeds and row 1 holds their sources.
        text_starts = words.offsets[:-1].reshape(2, -1)
        text_ends = words.offsets[1:].reshape(2, -1)
        anchors = text_starts + [batch["lead"].to_numpy(), source_lead.to_numpy()]
        ids = words.ids()
        left = anchors[0] - _match_lengths(
            ids, anchors - 1, (anchors - text_starts).min(axis=0), -1
        )
        right = anchors[0] + _match_lengths(
            ids, anchors, (text_ends - anchors).min(axis=0), 1
        )

        is_after_source = batch["doc"].to_numpy() > source_doc.to_numpy()
        matched = np.flatnonzero(is_after_source & (right - left >= window))
        window_counts = text_ends[0] - text_starts[0] - window + 1
        seed_indices = row_indices(window_counts)
        starts = concat_ranges(text_starts[0], window_counts)
        is_unresolved = (starts < left[seed_indices]) | (
            starts + window > right[seed_indices]
        )
        rows = np.append(matched, seed_indices[is_unresolved])
        starts = starts[is_unresolved]
        shifts = (batch["start"].to_numpy() - text_starts[0])[rows]
        texts = [
            pa.nulls(len(matched), pa.binary()),
            words.passages(starts, starts + window),
        ]
        yield pa.record_batch(
            {
                **take_columns(batch, KEY, rows),
                "start": (np.append(left[matched], starts) + shifts).astype(np.int32),
                "end": (np.append(right[matched], starts + window) + shifts).astype(
                    np.int32
                ),
                "text": pa.concat_arrays(texts),
            }
        )


def _match_lengths(
    ids: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray, step: int
) -> np.ndarray:
    """Count matching words from each pair of ``positions`` in one direction, up to ``max_lengths``."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        seed_word_ids, source_word_ids = ids[
            positions[:, active] + step * lengths[active]
        ]
        active = active[seed_word_ids == source_word_ids]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _remove_duplicate_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Merge each text's matches into maximal spans, remove them, and join the remaining words."""
    words = Words(texts)
    # Pad between texts so that spans from adjacent texts are not merged.
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    shifts = np.repeat(padded_offsets[:-1], list_lengths(matches))
    starts, ends = merge_spans(
        *(field.to_numpy() + shifts for field in matches.flatten().flatten())
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = row_indices(np.diff(span_offsets))

    word_sizes = np.diff(words.bounds)
    keep_mask = np.ones(len(word_sizes), bool)
    keep_mask[concat_ranges(starts - rows, ends - starts)] = False
    offsets = lengths_to_offsets(word_sizes * keep_mask)[words.offsets]
    is_nonempty = np.diff(offsets) > 0
    joined = np.delete(
        words.data[np.repeat(keep_mask, word_sizes)], offsets[1:][is_nonempty] - 1
    )
    return make_struct_array(
        text=pack_binary(joined, offsets - lengths_to_offsets(is_nonempty)),
        n_words=words.counts(),
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        spans=make_list_array(
            make_struct_array(
                start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
            ),
            span_offsets,
        ),
    )
