from __future__ import annotations

import pytest

import corpus_pipeline
from tableferry import storage
from tableferry.llm.scratch import store_for_application
from tests.llm.corpora import (
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, to_local_path

*CLEANING, (_, PACK) = corpus_pipeline.STAGES


def test_drops_low_quality_duplicate_and_contaminated_documents_before_packing(
    spark, given_dir
):
    pieces = corpus_pipeline.run(spark, given_dir).drop("ids").collect()
    packed_doc_ids = {piece.doc_id for piece in pieces}
    texts = dict(read_input_rows(given_dir))
    benchmark_items = [
        text for (text,) in read_input_rows(given_dir, "benchmark", "text")
    ]
    assert (
        len({texts[doc_id] for doc_id in packed_doc_ids})
        == len(packed_doc_ids)
        > 0.7 * len(texts)
    )
    assert not any(texts[doc_id].count("&&&") > 20 for doc_id in packed_doc_ids)
    first_contaminated_ids = {
        min((d for d in texts if item in texts[d]), default=None)
        for item in benchmark_items
    }
    assert (
        len(first_contaminated_ids) > 1 and not first_contaminated_ids & packed_doc_ids
    )
    assert (
        max(p.sequence_id for p in pieces)
        == (sum(p.length for p in pieces) - 1) // 4096
    )
    assert not list(to_local_path(storage.get_shared_folder(spark)).glob("scratch_*"))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), CLEANING)
def test_cleaning_stage_preserves_input_columns(spark, given_dir, name, stage, rows):
    docs_df = create_documents_df(spark, rows)
    cleaned_df = store_for_application(stage(spark, docs_df, given_dir))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in cleaned_df.collect()} <= {
        doc_id for doc_id, _ in rows
    }
    assert all(set(row[2:]) == {"extra"} for row in cleaned_df.collect())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_packing_includes_every_row(spark, given_dir, rows):
    pieces_df = PACK(spark, create_documents_df(spark, rows), given_dir)
    assert_rows_equal(
        pieces_df.filter("start = 0").select("doc_id"), (row[:1] for row in rows)
    )


def test_line_dedup_updates_lengths_and_drops_emptied_documents(spark, given_dir):
    line_a = generate_text(1, 9)
    line_b = generate_text(2, 9)
    rows = [
        (1, line_a),
        (2, f"{line_a}!\n{line_b}"),
        (3, f"{line_b}\n\n{line_a}"),
        (4, None),
    ]
    docs_df = create_documents_df(spark, rows, clashing=False).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    assert_rows_equal(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, given_dir),
        [(1, line_a, len(line_a)), (2, line_b, len(line_b)), (4, "", 0)],
    )
