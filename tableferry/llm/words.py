"""Vectorized word splitting for batches of text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tableferry.llm.arrays import (
    slice_binary,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from tableferry.llm.hashing import RollingHash, mix

_SPACE = ord(" ")


def _build_separator_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Byte translation tables that normalize word separators to spaces.
PRESERVE_CASE = _build_separator_table(string.whitespace)
LOWER_CASE = PRESERVE_CASE.lower()
WITHOUT_PUNCTUATION = _build_separator_table(string.whitespace + string.punctuation)


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    ``data`` stores each word followed by one space, with word ``i`` starting at ``bounds[i]``.
    Text ``t`` contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE):
        data, offsets = unpack_binary(texts)
        normalized = (
            np.insert(data, offsets, _SPACE).tobytes().translate(translation_table)
        )
        data = np.frombuffer(normalized, np.uint8)
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        self.data = data[1:][in_word[1:] | in_word[:-1]]
        self.bounds = lengths_to_offsets(ends - starts + 1)
        self.offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return mix(RollingHash(self.data).of(self.bounds[:-1], self.bounds[1:]))

    def ids(self) -> np.ndarray:
        """Return dictionary-encoded word ids, comparable only within this batch."""
        return (
            pack_binary(self.data, self.bounds).dictionary_encode().indices.to_numpy()
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the space-joined words in each ``[start, end)`` range, which must be non-empty."""
        return slice_binary(self.data, self.bounds[starts], self.bounds[ends] - 1)
