from __future__ import annotations

import random
import re
from collections import Counter
from itertools import compress

import pytest

from tableferry.llm import queries, queries_sql, scratch, substring_dedup
from tableferry.llm.substring_dedup import remove_repeated_passages
from tableferry.operators import joins
from tests.llm.corpora import (
    Document,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    rank,
)
from tests.support import assert_matches_sql, assert_rows_equal, collect_shuffle_metrics


def model(rows: list[Document], window: int) -> list[tuple]:
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows, key=rank):
        words = (text or "").encode().split()
        keep_mask = bytearray([1] * len(words))
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                != doc_id
            ):
                keep_mask[start : start + window] = bytes(window)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        retained_text = b" ".join(compress(words, keep_mask)).decode()
        results.append((doc_id, len(words), keep_mask.count(0), spans, retained_text))
    return results


def assert_matches_reference(
    spark, rows: list[Document], window: int = 13, anchor: int = 6
) -> None:
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, anchor
    )
    columns = ["doc_id", "n_words", "n_removed", "spans", "text"]
    assert_rows_equal(result_df.select(columns), model(rows, window))


@pytest.fixture
def stored_shuffles(monkeypatch) -> list:
    """Collect shuffle metrics for every intermediate table written."""
    metrics, original_write = [], scratch._write

    def write_with_metrics(df, path):
        metrics.extend(collect_shuffle_metrics(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", write_with_metrics)
    return metrics


@pytest.mark.parametrize(("window", "anchor"), [(1, 1), (7, 1), (7, 3), (7, 7)])
def test_dedup_of_random_text_matches_brute_force(spark, window, anchor):
    rng = random.Random(anchor)
    rows = [(n, " ".join(rng.choices("aAé", k=rng.randrange(60)))) for n in range(50)]
    assert_matches_reference(spark, rows, window, anchor)


def test_removes_repeated_passages_absent_from_earliest_copy(spark, either_join):
    passage = generate_text(0, 120)
    rows = [
        (n, apply_random_edits(apply_random_edits(passage, n % 5, 4), n, n % 2))
        for n in range(60)
    ]
    assert_matches_reference(
        spark,
        [*rows, (60, "again " * 200), (61, "again\t\n" * 13), (62, "again " * 12)],
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_reference(spark, make_edge_case_rows())
    assert_matches_reference(spark, [])


@pytest.mark.parametrize("most_crowded", [5, 10_000], ids=["some", "all"])
def test_edge_case_results_do_not_depend_on_which_anchors_are_salted(
    spark, monkeypatch, most_crowded
):
    monkeypatch.setattr(substring_dedup, "CROWDED_SEEDS", 0)
    monkeypatch.setattr(substring_dedup, "MAX_SALTED_KEYS", most_crowded)
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_SOURCE_BYTES", 90)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    copies = [
        (20 + n // 2, apply_random_edits(generate_text(1, 120), n % 5, 4))
        for n in range(20)
    ]
    assert_matches_reference(spark, [*make_edge_case_rows(), *copies])


def test_seed_text_is_shuffled_once(spark, setting, stored_shuffles):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    # Each text produces exactly one seed and appears in two documents.
    rows = [(n, generate_text(n // 2, 13)) for n in range(100)]
    assert_matches_reference(spark, rows)
    assert (
        sum(s.rows for s in stored_shuffles if {"lead", "min", "source"} & s.columns)
        == 100
    )


@pytest.mark.parametrize("text_bytes", [10, 2000], ids=["broadcast", "salted"])
def test_hot_anchor_is_distributed_across_tasks(
    spark, monkeypatch, setting, text_bytes
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    text_expr = f"binary(rpad(id, {text_bytes}, 'a')) AS text"
    columns = ["id AS doc", "0 AS lead", text_expr, "id div 3100 AS anchor"]
    with scratch.ScratchSpace(spark) as scratch_space:
        seeds_df = spark.range(0, 3200, 1, 32).selectExpr(*columns)
        pairs_df = substring_dedup._with_sources(seeds_df, scratch_space)
        results = pairs_df.selectExpr(
            "spark_partition_id() AS task", "source.doc"
        ).collect()
        num_shuffled_rows = sum(
            shuffle.rows
            for shuffle in collect_shuffle_metrics(pairs_df)
            if "text" in shuffle.columns
        )
    assert Counter(row.doc for row in results) == {0: 3100, 3100: 100}
    assert max(Counter(row.task for row in results).values()) < 3200 / 3
    assert num_shuffled_rows == (100 if text_bytes == 10 else 3200)


def test_query_matches_reference_sql(spark, given_dir):
    result_df = queries.repeated_passages(spark, given_dir)
    assert_matches_sql(result_df, given_dir, queries_sql.PASSAGE_DEDUP_SQL)
