"""Test operators on tables of all-null or invalid UTF-8 text. The malformed bytes are synthetic."""

from __future__ import annotations

import pytest

from tableferry.llm.decontamination import drop_contaminated
from tableferry.llm.line_dedup import deduplicate_lines
from tableferry.llm.multiset_hash import fingerprint_documents
from tableferry.llm.packing import pack_documents
from tableferry.llm.quality import score_quality, train_quality_model
from tableferry.llm.secret_scan import scan_secrets
from tableferry.llm.simhash import group_near_duplicates
from tableferry.llm.substring_dedup import remove_repeated_passages
from tableferry.llm.suffix_dedup import remove_repeated_bytes
from tableferry.llm.tokens import Vocabulary


def decontaminate(docs_df):
    return drop_contaminated(
        docs_df, docs_df.selectExpr("1 AS item_id", "'no such item' AS text")
    )


def pack(docs_df):
    return pack_documents(docs_df, Vocabulary.load("byte_bpe_50k.json", 0))


def score(docs_df):
    labels_df = docs_df.selectExpr("doc_id", "doc_id AS quality")
    return score_quality(docs_df, train_quality_model(docs_df, labels_df))


@pytest.mark.parametrize(
    "text",
    ["string(NULL)", "repeat(string(X'61FF20E28220'), 90) || id"],
    ids=["only nulls", "not UTF-8"],
)
@pytest.mark.parametrize(
    "operator",
    [
        decontaminate,
        deduplicate_lines,
        fingerprint_documents,
        group_near_duplicates,
        pack,
        remove_repeated_bytes,
        remove_repeated_passages,
        scan_secrets,
        score,
    ],
)
def test_returns_one_result_per_input_row(spark, operator, text):
    docs_df = spark.range(0, 2, 1, 1).selectExpr("int(id) AS doc_id", f"{text} AS text")
    assert sorted(row.doc_id for row in operator(docs_df).collect()) == [0, 1]
