from __future__ import annotations

import numpy as np
from hypothesis import given as for_all
from hypothesis import strategies as st

from tableferry.llm import decontamination, queries
from tableferry.llm.decontamination import align, drop_contaminated, find_contamination
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

BENCHMARK_ITEM = generate_text(50, 40)
CLEAN_DOCS = [(1000 + n, generate_text(1000 + n, 300)) for n in range(50)]


def create_benchmark_df(spark, *items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_score(item: list, passage: list) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


@for_all(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_edited_copy_scores_match_full_document_alignment(spark):
    contaminated_rows = [
        (
            n,
            f"{generate_text(n, 20 * n)} {apply_random_edits(BENCHMARK_ITEM, n, n)} {generate_text(99, 200)}",
        )
        for n in range(12)
    ]
    matches_df = find_contamination(
        create_documents_df(spark, [*contaminated_rows, *CLEAN_DOCS]),
        create_benchmark_df(spark, (7, BENCHMARK_ITEM)),
    )
    scores = (
        (n, reference_score(BENCHMARK_ITEM.split(), text.split()) / 80)
        for n, text in [*contaminated_rows, *CLEAN_DOCS]
    )
    expected = [(n, 7, score) for n, score in scores if score >= 13 / 40]
    assert len(expected) == len(contaminated_rows)
    assert_rows_equal(matches_df.select("doc_id", "item_id", "score"), expected)


def test_detects_common_word_item_present_in_most_documents(spark):
    rows = [(n, "to be or not to be") for n in range(300)]
    benchmark_df = create_benchmark_df(spark, (1, "To be, or not to be?"))
    matches_df = find_contamination(create_documents_df(spark, rows), benchmark_df)
    assert_rows_equal(matches_df, ((n, 1, 1.0, 0, 6) for n in range(300)))


def test_flags_long_item_excerpt_but_not_short_item_fragment(spark):
    long_item, short_item = (
        generate_text(seed, num_words).split()
        for seed, num_words in ((60, 200), (61, 14))
    )
    rows = [
        (1, " ".join(long_item[90:103])),
        (2, " ".join(short_item[:7])),
        *CLEAN_DOCS,
    ]
    benchmark_df = create_benchmark_df(
        spark, (1, " ".join(long_item)), (2, " ".join(short_item))
    )
    assert_rows_equal(
        find_contamination(create_documents_df(spark, rows), benchmark_df),
        [(1, 1, 13 / 200, 0, 13)],
    )


def test_long_item_does_not_widen_short_item_alignment_window(spark, monkeypatch):
    def fake_align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
        return 2 * len(item), 0, len(passage)

    monkeypatch.setattr(decontamination, "align", fake_align)
    docs_df = create_documents_df(
        spark, [(1, f"{'la ' * 9000}{BENCHMARK_ITEM}{' la' * 9000}")]
    )
    benchmark_df = create_benchmark_df(
        spark, (1, BENCHMARK_ITEM), (2, " ".join(f"w{n}" for n in range(3000)))
    )
    (excerpt,) = find_contamination(docs_df, benchmark_df).collect()
    assert 9000 - 120 <= excerpt.start <= 9000 and 9040 <= excerpt.end <= 9040 + 120


def test_handles_edge_cases_in_documents_and_benchmark(spark, either_join):
    reformatted_item = "“" + BENCHMARK_ITEM.upper().replace(" ", "!! \n") + "”"
    contaminated_rows = [
        (20, reformatted_item),
        (20, reformatted_item),
        (None, f"so {BENCHMARK_ITEM}"),
        (10, f"{'la ' * 300_000}{BENCHMARK_ITEM}"),
    ]
    docs_df = create_documents_df(spark, [*make_edge_case_rows(), *contaminated_rows])
    benchmark_df = create_benchmark_df(
        spark,
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, "one"),
    )
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df),
        [
            (20, None, 1.0, 0, 40),
            (None, None, 1.0, 1, 41),
            (10, None, 1.0, 300_000, 300_040),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), make_edge_case_rows())


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_benchmark_df(spark, (1, BENCHMARK_ITEM)),
        ).collect()
        == []
    )
    assert (
        find_contamination(
            create_documents_df(spark, CLEAN_DOCS), create_benchmark_df(spark)
        ).collect()
        == []
    )


def test_query_finds_all_verbatim_matches_and_no_unrelated_documents(spark, given_dir):
    texts = dict(read_input_rows(given_dir))
    items = dict(read_input_rows(given_dir, "benchmark", "item_id", "text"))
    matches = {
        row[:2] for row in queries.benchmark_contamination(spark, given_dir).collect()
    }
    verbatim_matches = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    assert verbatim_matches and verbatim_matches <= matches
    for doc_id, item_id in matches - verbatim_matches:
        words = items[item_id].split()
        assert reference_score(words, texts[doc_id].split()) > len(words) / 2
