"""Document quality scoring with a conditional random field that labels each line good or bad."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm import corpus
from tableferry.llm.arrays import (
    take_columns,
    make_list_array,
    row_indices,
    pack_binary,
    concat_ranges,
    split_batches,
    make_struct_array,
    text_udf,
)
from tableferry.llm.corpus import KEY, KEY_SCHEMA
from tableferry.llm.crf import LinearChainCRF, fit
from tableferry.llm.line_features import FEATURES, extract_line_features

EXAMPLE_LINES = 32
_CHAIN_LINES = 64
_EXAMPLE_SCHEMA = f"{KEY_SCHEMA}, label int, number long, features binary"


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000
) -> LinearChainCRF:
    """Train the line-level model on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Lines inherit their document's label. Examples of up to ``EXAMPLE_LINES`` lines are concatenated
    in hash order, so the model also sees transitions between good and bad text. Features are
    extracted for at most ``max_examples`` documents, and at most that many examples are collected
    to the driver, at up to 6 KB each. Both are sampled by hash, so training is deterministic.

    Labels that are null, have a null id, conflict with each other or match no document are ignored.
    Duplicate labels count once and apply to all rows with that id. With no training examples, the
    model scores every line 0.5. Other columns are ignored.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        corpus.select_keyed_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(_emit_examples, _EXAMPLE_SCHEMA)
        .orderBy(F.xxhash64(*KEY, "number"))
        .limit(max_examples)
        .collect()
    )
    matrices = [
        np.frombuffer(row.features, np.float32).reshape(-1, len(FEATURES))
        for row in examples
    ]
    features = np.concatenate([np.empty((0, len(FEATURES)), np.float32), *matrices])
    line_labels = np.array(
        [row.label for row, matrix in zip(examples, matrices) for _ in matrix], int
    )
    offsets = np.append(np.arange(0, len(features), _CHAIN_LINES), len(features))
    return fit(features, line_labels, offsets)


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``score``, the expected fraction of each text that is in good lines, and ``line_scores``.

    ``line_scores`` holds the marginal probability that each non-blank line is good, given the whole
    text. Both replace any existing columns with those names. Null, empty or blank text scores 0.
    Scoring reads the full ``text`` and no other column, so identical texts get the same score.
    Empty input returns an empty DataFrame.
    """
    score_udf = text_udf(
        partial(_score_texts, model), "score double, line_scores array<float>"
    )
    return corpus.with_struct_fields(docs, score_udf(corpus.text().cast("binary")))


def _emit_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = extract_line_features(batch["text"])
        counts = -(-np.diff(lines.offsets) // EXAMPLE_LINES)
        rows = row_indices(counts)
        example_indices = concat_ranges(np.zeros_like(counts), counts)
        offsets = np.append(
            lines.offsets[rows] + example_indices * EXAMPLE_LINES, lines.offsets[-1]
        )
        yield pa.record_batch(
            {
                **take_columns(batch, (*KEY, "label"), rows),
                "number": example_indices,
                "features": pack_binary(
                    lines.features.ravel(), offsets * len(FEATURES)
                ),
            }
        )


def _score_texts(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    line_scores = model.marginals(lines.features, lines.offsets)
    rows = row_indices(np.diff(lines.offsets))
    good_bytes = np.bincount(rows, line_scores * lines.lengths, len(texts))
    total_bytes = np.bincount(rows, lines.lengths, len(texts))
    return make_struct_array(
        score=good_bytes / np.maximum(total_bytes, 1),
        line_scores=make_list_array(line_scores.astype(np.float32), lines.offsets),
    )
