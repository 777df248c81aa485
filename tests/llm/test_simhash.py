from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tableferry.llm import bk_trees, queries
from tableferry.llm.components import EDGE_SCHEMA, connected_components
from tableferry.llm.scratch import ScratchSpace
from tableferry.llm.simhash import (
    assign_buckets,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpora import (
    Document,
    create_documents_df,
    apply_random_edits,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    rank,
)
from tests.support import assert_rows_equal, create_df


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_pairs_within_radius(
    fingerprints: Iterable[int], radius: int
) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def reference_groups(rows: list[Document]) -> list[tuple[Document, int, Document]]:
    """Return each row with its fingerprint and the first row of its near-duplicate group."""
    hashed_rows = [
        (row, reference_fingerprint(row[1])) for row in sorted(rows, key=rank)
    ]
    roots = reference_component_roots(
        find_pairs_within_radius((fingerprint for _, fingerprint in hashed_rows), 2)
    )
    representatives = {}
    return [
        (
            row,
            fingerprint,
            representatives.setdefault(roots.get(fingerprint, fingerprint), row),
        )
        for row, fingerprint in hashed_rows
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(map(signed, fingerprints)))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.array(generate_clustered_fingerprints(300))
    parents = bk_trees.build_trees(fingerprints, np.array([0, 100, len(fingerprints)]))
    query_values = np.tile(fingerprints, 2)
    roots = np.repeat([0, 100], len(fingerprints))
    matches = zip(
        *(
            side.tolist()
            for side in bk_trees.search_trees(
                fingerprints, parents, query_values, roots, radius
            )
        )
    )
    pairs = find_pairs_within_radius(fingerprints.tolist(), radius)
    assert_rows_equal(
        matches,
        [*pairs, *(pair[::-1] for pair in pairs), *zip(fingerprints, fingerprints)],
    )


def test_sharding_skewed_buckets_preserves_connected_components(spark, either_join):
    fingerprints = generate_clustered_fingerprints(400)
    with ScratchSpace(spark) as scratch:
        edges_df = link_fingerprints(
            create_df(spark, "fingerprint long", *zip(fingerprints)), 2, 4, scratch
        )
        expected = reference_component_roots(find_pairs_within_radius(fingerprints, 2))
        assert_rows_equal(connected_components(edges_df, scratch), expected.items())


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_splits_oversized_buckets_without_separating_near_duplicates(spark, radius):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), 1 + n % 4)) for n in range(600)
    )
    fingerprints = {signed(centre ^ mask) for mask in flip_masks}
    with ScratchSpace(spark) as scratch:
        bucketed_df = assign_buckets(
            create_df(spark, "fingerprint long", *zip(fingerprints)),
            radius,
            32,
            scratch,
        )
        assert bucketed_df.groupBy("bucket").count().filter("count > 32").isEmpty()
        buckets_by_fingerprint = dict(
            bucketed_df.groupBy("fingerprint").agg({"bucket": "collect_set"}).collect()
        )
    pairs = find_pairs_within_radius(fingerprints, radius)
    assert pairs and all(
        set(buckets_by_fingerprint[left]) & set(buckets_by_fingerprint[right])
        for left, right in pairs
    )


def test_finds_path_and_star_components_spanning_multiple_tasks(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    path = random.Random(0).sample(range(-100, 100), 120)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(200, 300)), (500, 500)]
    random.Random(0).shuffle(edges)
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(
            create_df(spark, EDGE_SCHEMA, *edges), scratch, links_per_task=30
        )
        assert_rows_equal(components_df, reference_component_roots(edges).items())


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, either_join):
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n, apply_random_edits(generate_text(0, 900), n, n % 4))
            for n in range(40)
        ),
    ]
    docs_df = create_documents_df(spark, rows)
    expected = reference_groups(rows)
    assert_rows_equal(
        group_near_duplicates(docs_df),
        (
            (row[0], signed(fingerprint), representative[0])
            for row, fingerprint, representative in expected
        ),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {representative for _, _, representative in expected},
    )


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, given_dir):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, given_dir),
        (
            (row[0], f"{fingerprint:016x}", representative[0])
            for row, fingerprint, representative in reference_groups(
                read_input_rows(given_dir)
            )
        ),
    )
