"""Identical null-ID rows are indistinguishable, so must be deduplicated before they skew a task."""

from __future__ import annotations

import pytest

from tableferry.llm import decontamination, line_dedup, substring_dedup, suffix_dedup
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df

NUM_DUPLICATES = 300
PASSAGE = generate_text(0, 40)


@pytest.fixture
def meter(spark, monkeypatch):
    """Instrument a function to accumulate the ``size`` of its first argument across all tasks."""

    def instrument(module, name: str, size=len):
        accumulator = spark.sparkContext.accumulator(0)
        original_func = getattr(module, name)

        def wrapper(first_arg, *args):
            accumulator.add(size(first_arg))
            return original_func(first_arg, *args)

        monkeypatch.setattr(module, name, wrapper)
        return accumulator

    return instrument


def create_duplicate_docs(spark, text: str):
    return create_documents_df(
        spark, [(1, PASSAGE), *[(None, text)] * NUM_DUPLICATES], clashing=False
    )


def test_line_dedup_compares_duplicate_rows_once(spark, meter):
    comparisons = meter(line_dedup, "within_edits", size=lambda line: 1)
    result_df = line_dedup.deduplicate_lines(
        create_duplicate_docs(spark, "a first line\na first lime")
    )
    assert_rows_equal(
        result_df.select("text"), [(PASSAGE,), *[("a first line",)] * NUM_DUPLICATES]
    )
    assert 0 < comparisons.value < NUM_DUPLICATES


def test_suffix_dedup_sorts_suffixes_of_duplicate_rows_once(spark, meter):
    sorted_bytes = meter(suffix_dedup, "suffix_order")
    result_df = suffix_dedup.remove_repeated_bytes(
        create_duplicate_docs(spark, f"<{PASSAGE}>"), 100
    )
    assert_rows_equal(result_df.select("kept"), [(b"",)] * (NUM_DUPLICATES + 1))
    assert 0 < sorted_bytes.value < 10 * len(PASSAGE)


def test_substring_dedup_collects_matches_for_duplicate_rows_once(spark, meter):
    matches = meter(substring_dedup, "merge_spans")
    result_df = substring_dedup.remove_repeated_passages(
        create_duplicate_docs(spark, PASSAGE)
    )
    assert_rows_equal(result_df.select("n_removed"), [(0,), *[(40,)] * NUM_DUPLICATES])
    assert 0 < matches.value / NUM_DUPLICATES < 40


def test_decontamination_aligns_duplicate_rows_once(spark, meter):
    alignments = meter(decontamination, "align", size=lambda item: 1)
    benchmark_df = create_df(spark, "item_id bigint, text string", (7, PASSAGE))
    matches_df = decontamination.find_contamination(
        create_duplicate_docs(spark, PASSAGE), benchmark_df
    )
    assert_rows_equal(matches_df, [(1, 7, 1.0, 0, 40), (None, 7, 1.0, 0, 40)])
    assert alignments.value == 2
