"""Detect exact and edited copies of benchmark items in training documents.

Rare n-grams from the items serve as seeds. The passage around each seed hit is joined to the items
containing that seed, and each pair is scored by word-level Smith-Waterman alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm import corpus
from tableferry.llm.arrays import (
    run_start_mask,
    take_columns,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    make_struct_array,
)
from tableferry.llm.corpus import KEY, KEY_SCHEMA
from tableferry.llm.hashing import RollingHash
from tableferry.llm.scratch import ScratchSpace, store_for_application
from tableferry.llm.words import WITHOUT_PUNCTUATION, Words
from tableferry.operators.joins import join_lookup

MATCH, MISMATCH, GAP = 2, -1, -1
# Maximum span of a positive-scoring alignment, as a multiple of the item's word count.
_MAX_SPAN_FACTOR = 1 - MATCH // GAP

# Tasks prefilter hashes with a bitmap of 2**27 bits (16 MiB, regardless of benchmark size).
_BITMAP_HASH_BITS = 27
# Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_ITEM_SCHEMA = "item_id long, item long, item_words array<long>, grams array<long>"
_PASSAGE_SCHEMA = (
    f"doc_id long, {KEY_SCHEMA}, first long, words array<long>,"
    " hits array<struct<gram long, position long>>"
)
_ALIGNMENT_SCHEMA = (
    f"doc_id long, {KEY_SCHEMA}, item_id long, score double, start long, end long"
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for selecting seeds and flagging an alignment as contamination.

    A seed is an n-gram of ``seed_words`` words whose relative corpus frequencies multiply to at
    most ``max_seed_rate``, so it stays rare no matter how often the item has leaked. An item's
    rarest n-gram is always a seed, so exact copies are never missed.

    Score thresholds are expressed in matched words. An alignment must reach ``min_share`` of the
    item's word count. To exclude chance matches, the threshold is at least ``min_words``, or the
    full length of a shorter item. It is capped at ``enough_words`` so that excerpts of long items
    are also detected.
    """

    seed_words: int = 3
    max_seed_rate: float = 1e-7
    min_share: float = 0.4
    min_words: int = 8
    enough_words: int = 13

    def required_score(self, item_words: int) -> float:
        """Return the minimum alignment score to flag an item of ``item_words`` words."""
        required_words = max(
            self.min_share * item_words, min(self.min_words, item_words)
        )
        return MATCH * min(required_words, self.enough_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Match documents to the ``benchmark`` items (``item_id``, ``text``) they contain.

    Matching ignores case and punctuation. Returns ``doc_id``, ``item_id``, the ``start`` and
    ``end`` word offsets of the best alignment, and its ``score`` relative to an exact match.

    Documents and items that are null or shorter than a seed never match. Null IDs are preserved.
    Rows with the same ID and text are deduplicated, and ties resolve to the earliest alignment.
    Other columns are ignored. The result is empty if either input is empty.
    """
    return _find_alignments(docs, benchmark, criteria).drop(*KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    flagged = _find_alignments(docs, benchmark, criteria).select(
        F.struct(*KEY).alias("key")
    )
    return join_lookup(
        corpus.whole_rows(docs), flagged, "key", flagged.count(), "anti"
    ).select("row.*")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman alignment's score and its start and end in ``passage``."""
    score, item_end, end = _best_alignment_cell(item, passage)
    _, _, length = _best_alignment_cell(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _best_alignment_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) of the first top-scoring cell, keeping one row in memory."""
    gap_scores = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # The gap penalty is linear, so gaps along the row reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_scores) + gap_scores
        column = int(row.argmax())
        if row[column] > best[0]:
            best = (int(row[column]), row_index, column)
    return best


def _find_alignments(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    if min(astuple(criteria)) <= 0:
        raise ValueError(f"all of {criteria} must be positive")
    seed_words = criteria.seed_words
    text = F.make_valid_utf8(corpus.text()).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), *corpus.key_columns(), text)
    benchmark = benchmark.select(F.col("item_id").cast("long"), text).distinct()
    with ScratchSpace(docs.sparkSession) as scratch:
        items = scratch.store(
            benchmark.withColumn("item", F.xxhash64("item_id", "text")).mapInArrow(
                partial(_read_items, seed_words), _ITEM_SCHEMA
            )
        )
        seeds = scratch.store(_find_rare_ngrams(items, texts, criteria, scratch))
        sizes = items.select(F.greatest(F.size("item_words"), F.lit(1)).alias("words"))
        max_words, total_words = (
            n or 1 for n in sizes.agg(F.max("words"), F.sum("words")).first()
        )
        with _broadcast_bitmap_filter(seeds, "gram") as bitmap_filter:
            emit = partial(
                _emit_passages, bitmap_filter, seed_words, _MAX_SPAN_FACTOR * max_words
            )
            passages = scratch.store(texts.mapInArrow(emit, _PASSAGE_SCHEMA))

        pairs = join_lookup(
            _find_candidates(passages, seeds), items.drop("grams"), "item", total_words
        )
        best = F.min(F.struct((-F.col("score")).alias("loss"), "start", "end")).alias(
            "best"
        )
        return store_for_application(
            pairs.repartition(*KEY, "first", "item")
            .mapInArrow(partial(_align_pairs, criteria), _ALIGNMENT_SCHEMA)
            .groupBy("doc_id", *KEY, "item_id")
            .agg(best)
            .selectExpr(
                "* EXCEPT (best)", "-best.loss AS score", "best.start", "best.end"
            )
        )


def _find_candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pair each ``item`` with the passage ``words`` within alignment range of its seed hits.

    Trimming keeps excerpts short for short items, regardless of other items' lengths. Passages are
    deduplicated so repeated rows are aligned only once.
    """
    passage_key = [*KEY, "first"]
    hits = join_lookup(
        passages.select(*passage_key, F.inline("hits")), seeds, "gram", seeds.count()
    )
    candidate_spans = (
        hits.groupBy(*passage_key, "item")
        .agg(
            F.greatest(F.expr("min(position - reach)"), "first").alias("start"),
            F.expr("max(position + reach)").alias("end"),
        )
        .groupBy(*passage_key)
        .agg(F.collect_list(F.struct("item", "start", "end")).alias("wanted"))
    )
    excerpt = F.expr("slice(words, int(start - first + 1), int(end - start))").alias(
        "words"
    )
    return (
        passages.join(candidate_spans, passage_key)
        .dropDuplicates(["doc_id", *passage_key])
        .select("doc_id", *passage_key, "words", F.inline("wanted"))
        .select("doc_id", *KEY, "item", F.col("start").alias("first"), excerpt)
    )


def _find_rare_ngrams(
    items: DataFrame,
    texts: DataFrame,
    criteria: ContaminationCriteria,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each seed's ``item``, maximum alignment span (``reach``) and hash (``gram``)."""
    words = items.select("item", F.posexplode("item_words").alias("position", "word"))
    with _broadcast_bitmap_filter(words, "word") as bitmap_filter:
        partial_counts = texts.mapInArrow(
            partial(_count_words, bitmap_filter), "word long, n long"
        )
        counts = scratch.store(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
    total = counts.agg(F.sum("n")).first()[0] or 1

    reach = (_MAX_SPAN_FACTOR * F.size("item_words")).alias("reach")
    ngrams = items.select(
        "item", reach, F.posexplode("grams").alias("position", "gram")
    )
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("position").rowsBetween(
        0, criteria.seed_words - 1
    )
    return (
        words.join(counts, "word", "left")
        .withColumn(
            "log_rate",
            F.sum(F.log(F.coalesce("n", F.lit(1)) / total)).over(ngram_window),
        )
        .join(ngrams, ["item", "position"])
        .withColumn("rarest", F.min("log_rate").over(item_window))
        .filter(
            F.col("log_rate")
            <= F.greatest("rarest", F.lit(math.log(criteria.max_seed_rate)))
        )
        .select("item", "reach", "gram")
        .distinct()
    )


@contextmanager
def _broadcast_bitmap_filter(df: DataFrame, column: str) -> Iterator[Broadcast]:
    """Broadcast a bitmap filter matching every hash in ``column``, with few false positives."""
    slot = F.shiftrightunsigned(column, 64 - _BITMAP_HASH_BITS).alias("slot")
    cells = (
        df.select(slot)
        .groupBy(F.expr("slot >> 6 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**_BITMAP_HASH_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    bitmap_filter = df.sparkSession.sparkContext.broadcast(bitmap)
    try:
        yield bitmap_filter
    finally:
        bitmap_filter.destroy()


def _might_contain(bitmap_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes.view(np.uint64) >> 64 - _BITMAP_HASH_BITS).view(np.int64)
    return (bitmap_filter.value[slots >> 6] >> (slots & 63) & 1).astype(bool)


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and row offsets after lowercasing and removing punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = Words(normalized, WITHOUT_PUNCTUATION)
    return words.hashes().view(np.int64), words.offsets


def _hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram that does not cross a row boundary."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    return (
        RollingHash(words.view(np.uint64)).windows(width)[starts].view(np.int64),
        starts,
    )


def _read_items(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = _hash_normalized_words(batch["text"])
        ngrams, starts = _hash_ngrams(words, offsets, width)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "item": batch["item"],
                "item_words": make_list_array(words, offsets),
                "grams": make_list_array(ngrams, np.searchsorted(starts, offsets)),
            }
        )


def _count_words(
    bitmap_filter: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each word that passes the bitmap filter, grouping all others under a null key."""
    for batch in split_batches(batches):
        words, _ = _hash_normalized_words(batch["text"])
        matched, counts = np.unique(
            words[_might_contain(bitmap_filter, words)], return_counts=True
        )
        keys = pa.concat_arrays([pa.array(matched), pa.nulls(1, pa.int64())])
        yield pa.record_batch(
            {"word": keys, "n": np.append(counts, len(words) - counts.sum())}
        )


def _emit_passages(
    bitmap_filter: Broadcast, width: int, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one passage per ``reach``-word block with possible seed hits, padded by ``reach``."""
    for batch in split_batches(batches):
        words, offsets = _hash_normalized_words(batch["text"])
        ngrams, starts = _hash_ngrams(words, offsets, width)
        is_hit = _might_contain(bitmap_filter, ngrams)
        ngrams, starts = ngrams[is_hit], starts[is_hit]
        rows = np.searchsorted(offsets, starts, "right") - 1
        positions = starts - offsets[rows]
        is_first_hit = run_start_mask(rows) | run_start_mask(positions // reach)
        hit_offsets = np.append(np.flatnonzero(is_first_hit), len(ngrams))
        rows = rows[is_first_hit]
        passage_starts = np.maximum(starts[is_first_hit] - reach, offsets[rows])
        sizes = (
            np.minimum(starts[np.roll(is_first_hit, -1)] + reach, offsets[rows + 1])
            - passage_starts
        )
        yield pa.record_batch(
            {
                **take_columns(batch, ("doc_id", *KEY), rows),
                "first": passage_starts - offsets[rows],
                "words": make_list_array(
                    words[concat_ranges(passage_starts, sizes)],
                    lengths_to_offsets(sizes),
                ),
                "hits": make_list_array(
                    make_struct_array(gram=ngrams, position=positions), hit_offsets
                ),
            }
        )


def _align_pairs(
    criteria: ContaminationCriteria, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.zeros(len(batch))
        spans = np.zeros((len(batch), 2), np.int64)
        for row, pair in enumerate(
            zip(batch["item_words"], batch["words"], strict=True)
        ):
            item, passage = (words.values.to_numpy() for words in pair)
            score, *spans[row] = align(item, passage)
            if score >= criteria.required_score(len(item)):
                scores[row] = score / (MATCH * len(item))
        matched_rows = np.flatnonzero(scores)
        starts, ends = spans[matched_rows].T + batch["first"].to_numpy()[matched_rows]
        yield pa.record_batch(
            {
                **take_columns(batch, ("doc_id", *KEY, "item_id"), matched_rows),
                "score": scores[matched_rows],
                "start": starts,
                "end": ends,
            }
        )
