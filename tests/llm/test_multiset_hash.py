from __future__ import annotations

import hashlib
import re
import struct

import xxhash
from pyspark.sql import functions as F

from tableferry.llm import multiset_hash as hashes
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_rows_equal, create_df


def reference_fingerprint(text: str | None) -> str:
    lanes = [0] * 64
    for paragraph in filter(None, (text or "").encode().split(b"\n")):
        values = struct.unpack(">16I", hashlib.sha512(paragraph).digest())
        for lane, value in enumerate(values):
            lanes[lane] += value
        bucket = int.from_bytes(xxhash.xxh64_digest(paragraph, 42), signed=True) % 48
        lanes[16 + bucket] += values[0]
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def test_edge_case_fingerprints_equal_sum_of_paragraph_hashes(spark):
    result_df = hashes.fingerprint_documents(
        create_documents_df(spark, make_edge_case_rows())
    )
    assert_rows_equal(
        result_df.select("doc_id", "fingerprint", "start"),
        (
            (doc_id, reference_fingerprint(text), "extra")
            for doc_id, text in make_edge_case_rows()
        ),
    )
    assert hashes.fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    rows = enumerate(["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc"])
    results = (
        hashes.fingerprint_documents(create_documents_df(spark, list(rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert results[0].fingerprint == results[1].fingerprint != results[2].fingerprint


def test_updates_fingerprint_incrementally_without_original_text(spark):
    stored_df = create_df(spark, "digits string", [reference_fingerprint("a\nb\nb\nc")])
    updated_fingerprint = hashes.update(
        hashes.from_hex(F.col("digits")), F.lit("c\nb"), F.lit("d\na")
    )
    assert stored_df.select(hashes.to_hex(updated_fingerprint)).first()[
        0
    ] == reference_fingerprint("a\na\nb\nd")


def test_similarity_decreases_with_fewer_shared_paragraphs(spark):
    def generate_document(start_seed: int) -> str:
        return "\n".join(
            generate_text(seed, 9) for seed in range(start_seed, start_seed + 10)
        )

    pairs = [
        (None, ""),
        *((generate_document(0), generate_document(shift)) for shift in (0, 2, 6, 10)),
        (generate_document(0), ""),
    ]
    hash_columns = (hashes.multiset_hash(F.col(name)) for name in ("one", "other"))
    similarity_df = create_df(spark, "one string, other string", *pairs).select(
        hashes.similarity(*hash_columns)
    )
    both_empty, identical, high_overlap, low_overlap, disjoint, one_empty = (
        row[0] for row in similarity_df.collect()
    )
    assert (
        1
        == both_empty
        == identical
        > high_overlap
        > low_overlap
        > disjoint
        == one_empty
        == 0
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, given_dir):
    docs_df = spark.read.parquet(f"{given_dir}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(hashes.fingerprint_documents(docs_df)),
    )
