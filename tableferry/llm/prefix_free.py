"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle and Manzini, 2018).

The text is split wherever the rolling hash of a short window marks a trigger. Each phrase spans one
trigger through the next, so no phrase suffix longer than a trigger is a proper prefix of another.
Two suffixes of the text are therefore ordered by the remainder of their phrases, with ties broken
by the phrases that follow. Only the distinct phrases (the dictionary) and their sequence (the parse)
are suffix-sorted, and for repetitive text both are much shorter than the input.
"""

from __future__ import annotations

import numpy as np

from tableferry.llm.arrays import (
    run_start_mask,
    slice_binary,
    row_indices,
    unpack_binary,
)
from tableferry.llm.hashing import RollingHash


def suffix_order(
    text: np.ndarray, starts: np.ndarray, trigger_bytes: int = 6, phrase_bytes: int = 32
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` lexicographically."""
    is_trigger = RollingHash(text).windows(trigger_bytes) < 2**64 // phrase_bytes
    phrase_starts = np.append(0, np.flatnonzero(is_trigger[1:]) + 1)
    phrase_ends = np.append(phrase_starts[1:] + trigger_bytes, len(text))
    phrases = slice_binary(text, phrase_starts, phrase_ends).dictionary_encode()

    dictionary, entry_offsets = unpack_binary(phrases.dictionary)
    dictionary_ranks = suffix_ranks(dictionary, entry_offsets)
    entry_starts = entry_offsets[phrases.indices.to_numpy()]
    parse = dictionary_ranks[entry_starts]
    parse_ranks = np.append(suffix_ranks(parse, np.array([0, len(parse)])), 0)

    phrase_indices = row_indices(np.diff(phrase_starts, append=len(text)))[starts]
    phrase_suffix_ranks = dictionary_ranks[
        starts + (entry_starts - phrase_starts)[phrase_indices]
    ]
    return np.argsort(
        phrase_suffix_ranks * len(parse_ranks) + parse_ranks[phrase_indices + 1]
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the 1-based inverse suffix array of multiple strings by prefix doubling.

    Suffixes do not cross string boundaries, and equal suffixes share a rank.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    keys, depth = _leading_symbols(symbols, suffix_lengths)
    ranks = np.ones(size + 1, np.int64)
    ranks[size] = 0
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + _run_starts(is_run_start)
            - _run_starts(run_start_mask(prev_ranks))
        )
        tied = tied[
            ~(is_run_start & np.roll(is_run_start, -1))
            & (suffix_lengths[tied] >= depth)
        ]
        next_positions = np.where(suffix_lengths[tied] > depth, tied + depth, size)
        keys = ranks[tied] * (size + 1) + ranks[next_positions]
        depth *= 2
    return ranks[:size]


def has_common_prefix(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Return whether the ``length`` bytes at each pair of ``left`` and ``right`` offsets are equal."""
    step = 8 if length >= 8 else 1
    words = np.ndarray(len(text) - step + 1, f"u{step}", text, strides=(1,)).copy()
    is_equal = np.zeros(len(left), bool)
    pair_indices = np.arange(len(left))
    # Adjacent sorted suffixes tend to share a prefix, so compare from the end to reject most pairs early.
    for offset in (*range(length - step, 0, -step), 0):
        matches = words[offset:][left] == words[offset:][right]
        if not matches.all():
            pair_indices = pair_indices[matches]
            left = left[matches]
            right = right[matches]
    is_equal[pair_indices] = True
    return is_equal


def _leading_symbols(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an int64 key. Return the keys and the symbols per key."""
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 63 // bits
    padded = np.pad(symbols.astype(np.int64) + 1, (0, depth))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(depth):
        keys <<= bits
        keys |= padded[offset : offset + len(symbols)]
    excess_bits = bits * np.maximum(depth - suffix_lengths, 0)
    return keys >> excess_bits << excess_bits, depth


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )
