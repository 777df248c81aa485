"""Rolling hashes and winnowing over NumPy arrays. All arithmetic is modulo 2**64."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tableferry.llm.arrays import run_start_mask

# Standard SplitMix64 constants. The base is odd, so it has a modular inverse.
_BASE = 0x9E3779B97F4A7C15
_MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_HALF = 2**32 - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_FACTORS[0]
    values = (values ^ values >> 27) * _MIX_FACTORS[1]
    return values ^ values >> 31


class RollingHash:
    """Polynomial rolling hash over unsigned values, with constant-time hashing of any slice."""

    def __init__(self, values: np.ndarray):
        terms = _powers(_BASE, len(values))
        terms *= values + np.uint64(1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = _powers(
            pow(_BASE, -1, 2**64), len(values) + 1, first=_MIX_FACTORS[0]
        )

    def of(self, starts: np.ndarray | int, ends: np.ndarray | int) -> np.ndarray:
        """Return the hash of each ``values[start:end]`` slice."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` values."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._shifts[:-width]
        return hashes


class AnchorSpans(NamedTuple):
    """Spans of consecutive windows that share an anchor. Positions index into the flat array."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor_starts: np.ndarray
    anchors: np.ndarray


def winnow(
    values: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> AnchorSpans:
    """Anchor each sliding window in a row at its minimum-hash n-gram of length ``anchor_size``.

    Ties resolve to the leftmost n-gram. Selection depends only on the window's contents, so
    identical windows have the same anchor at the same offset. Each window is in exactly one span.
    """
    hashes = RollingHash(values).windows(anchor_size)
    sort_keys = hashes & (_LOW_HALF << 32)
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_minimum(sort_keys, window_size - anchor_size + 1)

    is_span_start = run_start_mask(min_keys)
    is_span_start[offsets[offsets < len(is_span_start)]] = True
    starts = np.flatnonzero(is_span_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(is_span_start))[1:] + window_size - 1, offsets[rows + 1]
    )
    is_valid = ends - starts >= window_size
    anchor_starts = (min_keys[starts[is_valid]] & _LOW_HALF).astype(np.int64)
    anchors = hashes[anchor_starts].view(np.int64)
    return AnchorSpans(
        rows[is_valid], starts[is_valid], ends[is_valid], anchor_starts, anchors
    )


def _powers(base: int, count: int, first: int = 1) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = first
    return np.cumprod(factors, out=factors)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
