"""Language-independent numeric features for lines of text."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.arrays import (
    run_start_mask,
    list_lengths,
    lengths_to_offsets,
    row_indices,
)
from tableferry.llm.hashing import mix
from tableferry.llm.words import Words

# Every byte of a non-ASCII character is classified as a lowercase letter. Bytes that match no
# other class fall back to "symbol".
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" ",
    "stop": b".",
    "pause": b",;:'\"()-",
    "emphasis": b"!?",
    "symbol": bytes(range(256)),
}
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)

BASE_FEATURES = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "capitalised_word_share",
    "distinct_word_share",
    "repeated_pair_share",
    "starts_with_capital",
    "ends_with_stop",
)
FEATURES = tuple(
    prefix + name for prefix in ("", "previous_", "next_") for name in BASE_FEATURES
)


class LineFeatures(NamedTuple):
    """A ``FEATURES`` vector and a length for each line, plus the line offsets of each text."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract features for each non-blank line.

    At text boundaries, a line's own features are used for the missing previous or next line.
    """
    lines = pc.split_pattern(texts, b"\n")
    words = Words(lines.flatten())
    has_words = words.counts() > 0
    offsets = lengths_to_offsets(has_words)[lengths_to_offsets(list_lengths(lines))]
    word_offsets = lengths_to_offsets(words.counts()[has_words])
    line_to_text = row_indices(np.diff(offsets))
    base_features = _extract_base_features(words, word_offsets, line_to_text)

    line_indices = np.arange(len(base_features))
    prev_indices = np.maximum(line_indices - 1, offsets[line_to_text])
    next_indices = np.minimum(line_indices + 1, offsets[line_to_text + 1] - 1)
    features = np.hstack(
        [base_features, base_features[prev_indices], base_features[next_indices]]
    )
    return LineFeatures(features, np.diff(words.bounds[word_offsets]), offsets)


def _extract_base_features(
    words: Words, offsets: np.ndarray, line_to_text: np.ndarray
) -> np.ndarray:
    word_counts = np.diff(offsets)
    bounds = words.bounds[offsets]
    lengths = np.diff(bounds)
    word_to_line = row_indices(word_counts)
    classes = np.frombuffer(words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    bin_indices = row_indices(lengths) * len(_BYTE_CLASSES) + classes
    histogram = np.bincount(
        bin_indices, minlength=len(word_counts) * len(_BYTE_CLASSES)
    )
    is_capitalised = classes[words.bounds[:-1]] == _BYTE_TO_CLASS[ord("A")]

    hashes = words.hashes()
    line_word_keys = np.sort(word_to_line.astype(np.uint64) << 32 | hashes >> 32)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[offsets[:-1]] = 0
    bigram_hashes = (
        mix(prev_hashes + line_to_text[word_to_line].astype(np.uint64)) + hashes
    )
    _, bigram_ids, bigram_counts = np.unique(
        bigram_hashes, return_inverse=True, return_counts=True
    )

    def fraction_per_line(word_mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_mask)[offsets]) / word_counts

    columns = [
        histogram.reshape(-1, len(_BYTE_CLASSES)) / lengths[:, None],
        np.log(word_counts),
        np.log(lengths / word_counts),
        fraction_per_line(np.diff(words.bounds) <= 4),
        fraction_per_line(is_capitalised),
        fraction_per_line(run_start_mask(line_word_keys)),
        fraction_per_line(bigram_counts[bigram_ids] > 1),
        is_capitalised[offsets[:-1]],
        classes[bounds[1:] - 2] == _BYTE_TO_CLASS[ord(".")],
    ]
    return np.column_stack(columns).astype(np.float32)
