from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from tableferry.llm import queries
from tableferry.llm.prefix_free import suffix_order
from tableferry.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    Document,
    create_documents_df,
    apply_random_edits,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal


def model(rows: list[Document], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + window] for text in texts for n in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray([1] * len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                keep_mask[start : start + window] = bytes(window)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        results.append(
            (
                doc_id,
                len(text),
                keep_mask.count(0),
                spans,
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def assert_matches_reference(
    spark, rows: list[Document], window: int, **options
) -> None:
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), window, **options
    )
    columns = ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
    assert_rows_equal(result_df.select(columns), model(rows, window))


@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abracadabra" * 3]), min_size=1
    ),
    st.integers(1, 6),
    st.integers(2, 12),
)
def test_prefix_free_parsing_matches_naive_suffix_sort(
    parts, trigger_bytes, phrase_bytes
):
    text = b"".join(parts)
    starts = np.arange(len(text))
    suffix_array = suffix_order(
        np.frombuffer(text, np.uint8), starts, trigger_bytes, phrase_bytes
    )
    assert suffix_array.tolist() == sorted(starts, key=lambda start: text[start:])


@pytest.mark.parametrize("window", [1, 5, 14])
def test_dedup_of_random_text_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("aabé", k=rng.randrange(150)))) for n in range(40)]
    assert_matches_reference(spark, [*rows, (40, "xayaz")], window)


@pytest.mark.parametrize("max_bucket_stretches", [2048, 3])
def test_splitting_oversized_buckets_preserves_results(spark, max_bucket_stretches):
    passage = generate_text(0, 200)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {apply_random_edits(passage, n, n % 3)} {generate_text(-n, 9)}",
        )
        for n in range(1, 60)
    ]
    rows += [
        (60, "a" * 400),
        (61, "b" * 401),
        (62, "start " + "again " * 300),
        (63, "c" * 399),
    ]
    rows += [(64, "c" * 399), (65, passage), (66, passage)]
    assert_matches_reference(
        spark, rows, 400, max_bucket_stretches=max_bucket_stretches
    )


def test_handles_edge_cases_and_empty_input(spark, either_join):
    assert_matches_reference(spark, make_edge_case_rows(), 60)
    assert_matches_reference(spark, [], 60)


def test_query_returns_sha256_of_retained_bytes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = model(read_input_rows(data_dir), 400)
    assert_rows_equal(
        queries.repeated_bytes(spark, data_dir),
        (
            (*row, len(spans), hashlib.sha256(retained_bytes).hexdigest())
            for *row, spans, retained_bytes in expected
        ),
    )
