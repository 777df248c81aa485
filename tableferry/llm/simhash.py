"""Cluster near-duplicate documents using SimHash fingerprints and BK-tree search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.llm import corpus
from tableferry.llm.arrays import (
    list_lengths,
    make_list_array,
    lengths_to_offsets,
    chunk_slices,
    text_udf,
)
from tableferry.llm.bk_trees import build_trees, search_trees
from tableferry.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tableferry.llm.corpus import KEY
from tableferry.llm.expressions import long_array
from tableferry.llm.scratch import ScratchSpace, store_for_application
from tableferry.llm.words import LOWER_CASE, Words
from tableferry.operators.joins import fits_broadcast, join_lookup, join_salted

_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_QUERIES_PER_BATCH = 2048
_SHARDS_PER_BUCKET = 8
_TREE_SCHEMA = "bucket long, shard long, nodes array<long>, parents array<int>"


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. Text shorter than ``shingle_words``
    words is treated as one shingle. Null text or text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = text_udf(partial(_compute_fingerprints, shingle_words), "long")
    return fingerprint_udf(F.coalesce(text.cast("binary"), F.lit(b"")))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, tree_size: int = 512
) -> DataFrame:
    """Cluster documents by linking SimHashes within a Hamming distance of ``max_distance``.

    ``tree_size`` is the approximate maximum number of fingerprints per BK-tree. It does not affect
    the result.

    Returns one row per input row, with ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest id in its connected component. Null and empty texts have fingerprint 0 and are matched
    like any other. Sharing an id does not link rows, and a component with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    members, representatives = _group_documents(
        docs, shingle_words, max_distance, tree_size
    )
    components = representatives.select("root", F.col("doc_id").alias("component_id"))
    grouped = join_lookup(members, components, "root", components.count())
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, tree_size: int = 512
) -> DataFrame:
    """Keep the full row with the smallest id from each ``group_near_duplicates`` cluster.

    Null ids sort last, and ties are broken by a hash of the text. If both are equal, an arbitrary
    row is kept. Text is shuffled at most once, and not at all if the keys of the dropped rows are
    few enough to broadcast.
    """
    members, representatives = _group_documents(
        docs, shingle_words, max_distance, tree_size
    )
    key = F.struct(*KEY).alias("key")
    duplicate_keys = store_for_application(
        members.groupBy(key)
        .count()
        .join(representatives.select(key, F.lit(True).alias("first")), "key", "left")
        .filter("first IS NULL OR count > 1")
    )
    tied_keys = duplicate_keys.filter("first")
    keyed_rows = corpus.whole_rows(docs)
    unique_rows = join_lookup(
        keyed_rows, duplicate_keys, "key", duplicate_keys.count(), "anti"
    )
    deduplicated_rows = join_lookup(
        keyed_rows, tied_keys, "key", tied_keys.count(), "semi"
    ).dropDuplicates(["key"])
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tree_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges connecting all ``fingerprint`` values within ``max_distance`` bits of each other.

    Such values share a bucket from ``assign_buckets``, so each only searches the trees in its own
    buckets. A bucket has a few shards with one BK-tree each. Every tree is joined to the shards
    that query it, using a broadcast join if the node count is small enough and a shuffle otherwise.
    """
    if not 0 <= max_distance <= 30 or tree_size < 1:
        raise ValueError("max_distance must be from 0 to 30, and tree_size positive")
    entries = assign_buckets(
        fingerprints, max_distance, _SHARDS_PER_BUCKET * tree_size, scratch
    )
    shard = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tree_size))
    trees = scratch.store(
        entries.groupBy("bucket", shard.alias("shard"))
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("nodes"))
        .mapInArrow(_build_tree_batches, _TREE_SCHEMA)
    )
    queries = trees.selectExpr("bucket", "shard AS asker", "nodes AS queries")
    if fits_broadcast(entries.count()):
        trees = F.broadcast(trees)
    shard_pairs = queries.join(trees, "bucket").filter("shard <= asker")
    repartitioned = shard_pairs.repartition("bucket", "shard", "asker")
    return repartitioned.mapInArrow(
        partial(_search_tree_batches, max_distance), EDGE_SCHEMA
    )


def assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return a row per distinct ``fingerprint`` and shared ``bucket``, with the bucket's ``count``.

    Values within ``max_distance`` bits match in two of ``max_distance + 2`` bit blocks, which form
    the bucket key. They also match in one of ``max_distance + 1`` blocks of the remaining bits, so
    buckets larger than ``max_size`` are split recursively on those blocks without losing any pair.
    Splitting stops when too few bits remain for it to help: at 32 values or fewer for distance 2.
    """
    num_blocks = max_distance + 1
    is_splittable = 64 - F.bit_count("mask") >= num_blocks * num_blocks.bit_length()
    needs_split = (F.col("count") > max_size) & is_splittable
    masks = F.explode(long_array(_block_pair_masks(max_distance)))
    entries = fingerprints.select("fingerprint").distinct().withColumn("mask", masks)
    results = []
    while True:
        entries = entries.withColumn(
            "bucket", F.expr("xxhash64(mask, fingerprint & mask)")
        )
        bucket_sizes = scratch.store(
            entries.groupBy("bucket").count().filter("count > 1")
        )
        candidates = scratch.store(
            join_salted(entries, bucket_sizes, "bucket", bucket_sizes)
        )
        results.append(
            candidates.filter(~needs_split).select("fingerprint", "bucket", "count")
        )
        if candidates.filter(needs_split).isEmpty():
            return union_all(results)
        masks = F.explode(_refine_masks(num_blocks)).alias("mask")
        entries = candidates.filter(needs_split).select("fingerprint", masks).distinct()


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents and one representative per cluster.

    Both include ``root``, the smallest fingerprint in the cluster.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
        hashed = scratch.store(
            corpus.select_keyed_text(docs).select("doc_id", *KEY, fingerprint)
        )
        edges = link_fingerprints(hashed, max_distance, tree_size, scratch)
        roots = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = join_lookup(hashed, roots, "fingerprint", roots.count(), "left")
        members = store_for_application(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
    representatives = members.groupBy("root").agg(
        F.min(F.struct(*KEY, "doc_id")).alias("first")
    )
    return members, store_for_application(representatives.select("root", "first.*"))


def _block_pair_masks(max_distance: int) -> list[int]:
    """Return the bitmask of each pair of blocks as a signed long."""
    num_blocks = max_distance + 2
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    return [
        ((left | right) + 2**63) % 2**64 - 2**63
        for left, right in combinations(block_masks, 2)
    ]


def _refine_masks(num_blocks: int) -> Column:
    """Split the unset bits of ``mask`` into blocks and return one extended mask per block."""
    unset_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    block_bits = f"filter({unset_bits}, (bit, place) -> place % {num_blocks} = block)"
    refined_mask = (
        f"aggregate({block_bits}, mask, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {refined_mask})")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    data = words.data.tobytes()
    digest = xxhash.xxh64_digest
    widths = np.clip(words.counts(), 1, shingle_words)
    shingle_counts = words.counts() - widths + 1
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for row, (offset, count, width) in enumerate(
        zip(words.offsets, shingle_counts, widths)
    ):
        for start in range(offset, offset + count, _SHINGLES_PER_BATCH):
            end = min(start + _SHINGLES_PER_BATCH, offset + count)
            byte_starts = words.bounds[start:end]
            byte_ends = words.bounds[start + width : end + width] - 1
            spans = zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
            hashes = b"".join(
                [digest(data[left:right], _SEED) for left, right in spans]
            )
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > shingle_counts[:, None])
    return pa.array(majority_bits.view(">i8").astype(np.int64))


def _build_tree_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tree_sizes = list_lengths(batch["nodes"])
        offsets = lengths_to_offsets(tree_sizes)
        parents = build_trees(batch["nodes"].flatten().to_numpy(), offsets)
        local_parents = (parents - np.repeat(offsets[:-1], tree_sizes)).astype(np.int32)
        yield batch.append_column("parents", make_list_array(local_parents, offsets))


def _search_tree_batches(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for chunk in chunk_slices(
            list_lengths(input_batch["queries"]), _QUERIES_PER_BATCH
        ):
            batch = input_batch[chunk]
            nodes, parents, queries = (
                batch[name].flatten().to_numpy()
                for name in ("nodes", "parents", "queries")
            )
            tree_sizes = list_lengths(batch["nodes"])
            roots = lengths_to_offsets(tree_sizes)[:-1]
            parents = parents + np.repeat(roots, tree_sizes)
            query_roots = np.repeat(roots, list_lengths(batch["queries"]))
            yield contract_edges(
                *search_trees(nodes, parents, queries, query_roots, radius)
            )
