"""31-bit string checksum: Scala's MurmurHash3 string hash, mapped to a non-negative value.

Results are compatible with checksums recorded by JVM jobs. Spark's built-in ``hash`` is not a
substitute, because it uses a different seed and hashes UTF-8 bytes rather than UTF-16 code units.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scala's string seed, followed by the standard 32-bit MurmurHash3 constants.
_SEED = 0xF7CA7FD2
_WORD_FACTORS = (0xCC9E2D51, 0x1B873593)
_STEP_ADDEND = 0xE6546B64
_FINAL_FACTORS = (0x85EBCA6B, 0xC2B2AE35)

# Fetch 32-bit words from each string one cache line at a time.
_WORDS_PER_FETCH = 16
# With at most this many strings remaining, a NumPy step is slower than plain integer arithmetic.
_SMALL_BATCH_THRESHOLD = 32


def text_checksum(text: str) -> Column:
    """Compute the checksum of the SQL string expression ``text``. Null input yields null.

    Invalid UTF-8 bytes are replaced with U+FFFD, matching JVM decoding.
    """
    checksum_udf = F.arrow_udf(checksum_batch, IntegerType())
    return checksum_udf(F.expr(f"make_valid_utf8({text})"))


def checksum_batch(texts: pa.Array) -> pa.Array:
    """Checksum an Arrow batch without allocating a Python object per string."""
    encoded, offsets = _encode_utf16(texts)
    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]

    state = _hash_words(encoded, starts, lengths // 2)
    tail_units = np.frombuffer(encoded, ">u2")[starts + lengths - 1] * (lengths % 2)
    state ^= _mix_words(tail_units.astype(np.uint32)) ^ lengths.astype(np.uint32)
    state = (state ^ (state >> 16)) * np.uint32(_FINAL_FACTORS[0])
    state = (state ^ (state >> 13)) * np.uint32(_FINAL_FACTORS[1])
    signed = (state ^ (state >> 16)).view(np.int32)

    checksums = np.empty_like(signed)
    checksums[longest_first] = np.where(signed < 0, ~signed, signed)
    buffers = [texts.is_valid().buffers()[1], pa.py_buffer(checksums)]
    return pa.Array.from_buffers(pa.int32(), len(texts), buffers)


def _encode_utf16(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a concatenated UTF-16 buffer, padded for the last fetch, and code unit offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, text_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    utf8 = np.frombuffer(text_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    # Continuation bytes add no code units; a 4-byte sequence's lead byte adds a surrogate pair.
    non_ascii = np.flatnonzero(utf8 >= 0x80)
    corrections = (utf8[non_ascii] >= 0xF0).astype(np.int64) - (utf8[non_ascii] < 0xC0)
    shifts = np.concatenate([[0], np.cumsum(corrections)])[
        np.searchsorted(non_ascii, offsets)
    ]
    return (
        str(utf8, "utf-8").encode("utf-16-be") + bytes(4 * _WORDS_PER_FETCH),
        offsets + shifts,
    )


def _hash_words(
    encoded: bytes, starts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Hash all strings in lockstep, two code units at a time. Input must be sorted longest first."""
    state = np.full(len(starts), _SEED, np.uint32)
    fetch_bytes = 4 * _WORDS_PER_FETCH
    fetch_windows = np.ndarray(
        (len(encoded) - fetch_bytes) // 2, f"V{fetch_bytes}", encoded, strides=2
    )
    vectorized_steps = (
        int(word_counts[_SMALL_BATCH_THRESHOLD])
        if len(starts) > _SMALL_BATCH_THRESHOLD
        else 0
    )

    for step, active_count in enumerate(
        np.searchsorted(-word_counts, -np.arange(vectorized_steps))
    ):
        if step % _WORDS_PER_FETCH == 0:
            fetched = (
                fetch_windows[starts[:active_count] + 2 * step]
                .view(">u4")
                .reshape(active_count, -1)
            )
            words = _mix_words(fetched.T.astype(np.uint32, order="C"))
        mixed = state[:active_count] ^ words[step % _WORDS_PER_FETCH, :active_count]
        state[:active_count] = (mixed << 13 | mixed >> 19) * np.uint32(5) + np.uint32(
            _STEP_ADDEND
        )

    for index in np.flatnonzero(word_counts > vectorized_steps):
        words = np.frombuffer(encoded, ">u4", word_counts[index], 2 * starts[index])
        value = int(state[index])
        for word in _mix_words(words[vectorized_steps:]).tolist():
            value ^= word
            value = ((value << 13 | value >> 19) * 5 + _STEP_ADDEND) & 0xFFFFFFFF
        state[index] = value
    return state


def _mix_words(words: np.ndarray) -> np.ndarray:
    words = words * np.uint32(_WORD_FACTORS[0])
    return (words << 15 | words >> 17) * np.uint32(_WORD_FACTORS[1])
