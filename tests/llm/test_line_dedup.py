from __future__ import annotations

import random

import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from tableferry.llm.line_dedup import deduplicate_lines, within_edits
from tests.llm.corpora import (
    Document,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rank,
)
from tests.support import assert_rows_equal


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def model(rows: list[Document], max_edits: int = 1, min_chars: int = 1) -> list[tuple]:
    seen_lines, results = [], {}
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows}, key=rank
    ):
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            is_eligible = len(line.strip(" \t\r\f\v")) >= min_chars
            if not is_eligible or not any(
                within_edits(line, seen_line, max_edits) for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines += [line] * is_eligible
        results[doc_id, text] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[doc_id, text or ""] for doc_id, text in rows]


def assert_matches_reference(spark, rows: list[Document], **options) -> None:
    result_df = deduplicate_lines(create_documents_df(spark, rows), **options)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed"),
        model(rows, **options),
    )


@for_all(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_within_edits_matches_reference_edit_distance(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (1, 1), (1, 5), (2, 1)])
def test_dedup_of_similar_short_lines_matches_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)

    def generate_line() -> str:
        return "".join(
            rng.choices("ab é\U0001f600", k=rng.randrange(4 + 4 * max_edits))
        )

    rows = [(n, "\n".join(generate_line() for _ in range(8))) for n in range(60)]
    assert_matches_reference(spark, rows, max_edits=max_edits, min_chars=min_chars)


def test_detects_near_duplicates_with_edit_at_any_position(spark, either_join):
    rows = []
    for position in range(31):
        for edit_index, (num_deleted, inserted) in enumerate(
            [(1, "#"), (1, ""), (0, "#"), (0, "##")]
        ):
            line = generate_text(4 * position + edit_index, 20)[: 29 + position % 2]
            edited_line = line[:position] + inserted + line[position + num_deleted :]
            rows += [(len(rows), line), (len(rows) + 1, edited_line)]
    assert_matches_reference(spark, rows)


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_reference(spark, make_edge_case_rows())
    assert_matches_reference(spark, [])
