"""Vectorized BK-trees (Burkhard and Keller, 1973) for Hamming distance search on 64-bit values."""

from __future__ import annotations

import numpy as np

from tableferry.llm.arrays import concat_ranges

# Edges are keyed by ``parent * _STRIDE + distance``, with room for the radius on either side.
_STRIDE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per row and return each value's parent index. A root is its own parent.

    A node has at most one child per distance. Other values at that distance are inserted into
    that child's subtree.
    """
    parents = np.repeat(offsets[:-1], np.diff(offsets))
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        edge_keys = _edge_keys(values, parents, pending)
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        is_occupied = children != pending
        pending = pending[is_occupied]
        parents[pending] = children[is_occupied]
    return parents


def search_trees(
    values: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, value) pairs within ``radius``, searching from each query's root.

    By the triangle inequality, an edge can lead to a match only if its distance is within
    ``radius`` of the query's distance to the node. All other edges are pruned.
    """
    children = np.flatnonzero(parents != np.arange(len(values)))
    edge_keys = _edge_keys(values, parents, children)
    order = np.argsort(edge_keys)
    children = children[order]
    edge_keys = edge_keys[order]

    matched_queries = [queries[:0]]
    matched_values = [values[:0]]
    nodes = roots
    while len(nodes):
        distances = hamming_distance(queries, values[nodes])
        matched_queries.append(queries[distances <= radius])
        matched_values.append(values[nodes[distances <= radius]])
        search_keys = nodes * _STRIDE + distances
        starts = np.searchsorted(edge_keys, search_keys - radius)
        counts = np.searchsorted(edge_keys, search_keys + radius, "right") - starts
        queries = np.repeat(queries, counts)
        nodes = children[concat_ranges(starts, counts)]
    return np.concatenate(matched_queries), np.concatenate(matched_values)


def _edge_keys(
    values: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return parents[nodes] * _STRIDE + hamming_distance(
        values[nodes], values[parents[nodes]]
    )
