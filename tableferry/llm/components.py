"""Distributed connected components for graphs too large for a single machine.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The small-star step is extended so each task contracts all its edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.scratch import ScratchSpace
from tableferry.operators.joins import join_lookup

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, links_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` follows ``EDGE_SCHEMA`` and is treated as undirected. Each task holds roughly
    ``links_per_task`` edges at a time, regardless of component size.
    """
    edges = scratch.store(edges)
    num_partitions = edges.count() // links_per_task + 1
    edges = edges.coalesce(num_partitions)
    while True:
        stars = scratch.store(
            edges.mapInArrow(partial(_contract_batches, links_per_task), EDGE_SCHEMA)
        )
        parents = scratch.store(
            stars.groupBy(F.col("node").alias("child")).agg(
                F.min("root").alias("parent"),
                (F.min("root") < F.max("root")).alias("torn"),
            )
        )
        # All edges in a component converge on one root, so the join key can be heavily skewed.
        root_parents = parents.select(F.col("child").alias("root"), "parent")
        joined = join_lookup(stars, root_parents, "root", root_parents.count(), "left")
        if (
            parents.filter("torn").isEmpty()
            and joined.filter("parent IS NOT NULL").isEmpty()
        ):
            return parents.select(
                F.col("child").alias("node"), F.col("parent").alias("root")
            )
        edges = (
            joined.select("node", F.coalesce("parent", "root").alias("root"))
            .repartition(num_partitions, "node")
            .sortWithinPartitions("node", "root")
        )


def contract_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set connecting each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _contract_batches(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return contract_edges(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * limit:
            yield contract_buffer(buffer)
            # Carry over the last edge so a node's edges stay connected across chunk boundaries.
            buffer = [batch[-1:]]
    if buffer:
        yield contract_buffer(buffer)
