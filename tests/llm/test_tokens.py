from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, models

from tableferry.errors import RefusedError
from tableferry.llm import queries, token_files, tokens
from tableferry.llm.hilbert import hilbert_keys
from tableferry.llm.packing import assemble_sequences, pack_documents
from tableferry.llm.token_files import TokenFile, read_documents, write_token_files
from tableferry.llm.tokens import Vocabulary
from tests.llm.corpora import (
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    rank,
)
from tests.support import assert_rows_equal

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZ7.,;'!& \n\t\r\u00a0\u0085\u2028\u3000\u0301éΣİ漢",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def encoder(name: str):
    vocabulary = Vocabulary.load(name, 2)
    assert vocabulary.by_words
    return tokens._Encoder(vocabulary)


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(
        pa.array([text.encode() for text in texts]), True
    )
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(name, text, 2) for text in texts]


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 20)
    for text in (generate_text(seed, 200) for seed in range(3)):
        ids, _ = encoder(BYTES).encode(pa.array([text.encode()]), True)
        assert ids.tolist() == reference_token_ids(BYTES, text, 2)


def test_falls_back_to_full_text_encoding_when_tokens_cross_word_boundaries(
    spark, tmp_path
):
    model = models.BPE({"e": 0, " ": 1, "e ": 70_000}, [("e", " ")])
    Tokenizer(model).save(str(tmp_path / "wide.json"))
    vocabulary = Vocabulary.load("wide.json", 5, str(tmp_path))
    ((_, ids, _),) = vocabulary.encoder(spark)([pa.record_batch({"text": [b"e e"]})])
    assert not vocabulary.by_words and ids.tolist() == [70_000, 0, 5]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, "one text many times") for n in range(400)),
    ]
    pieces_df = pack_documents(
        create_documents_df(spark, rows), Vocabulary.load(WORDS, 2), 100
    )
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    reassembled_docs, position = [], 0
    for piece in sorted_pieces:
        assert divmod(position, 100) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= 100 - piece.offset
        if piece.start == 0:
            reassembled_docs.append([piece.doc_id, piece.doc_tokens, b""])
        assert len(reassembled_docs[-1][2]) == 4 * piece.start
        reassembled_docs[-1][2] += piece.ids
        position += piece.length
    expected = ((doc_id, reference_token_ids(WORDS, text, 2)) for doc_id, text in rows)
    assert_rows_equal(
        reassembled_docs,
        ((doc_id, len(ids), token_ids_to_bytes(ids)) for doc_id, ids in expected),
    )

    sequences = assemble_sequences(pieces_df, 9, 100).orderBy("sequence_id").collect()
    token_stream = [
        token for row in sequences for token in row.input_ids[: row.n_tokens]
    ]
    assert token_ids_to_bytes(token_stream) == b"".join(
        piece.ids for piece in sorted_pieces
    )
    assert [start for row in sequences for start in row.offsets] == [
        p.offset for p in sorted_pieces
    ]


@pytest.mark.parametrize(("count", "ids"), [(2, [2, 2]), (3, [2, 2, 2, 9, 9, 9, 9, 9])])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, count, ids):
    pieces_df = pack_documents(
        create_documents_df(spark, [(1, "")] * count), Vocabulary.load(WORDS, 2), 8
    )
    assert assemble_sequences(pieces_df, 9, 8).first().input_ids == ids


def test_packing_is_contiguous_and_clusters_by_language(spark, given_dir, setting):
    pieces = (
        queries.packed_pieces(spark, given_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    ids = {
        doc_id: reference_token_ids(WORDS, text, 2)
        for doc_id, text in read_input_rows(given_dir)
    }
    for piece in pieces:
        expected_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(token_ids_to_bytes(expected_ids))
    assert pieces[-1].sequence_id == (sum(map(len, ids.values())) - 1) // 4096

    language_by_doc = dict(read_input_rows(given_dir, "documents", "doc_id", "lang"))
    packed_languages = [
        language_by_doc[piece.doc_id] for piece in pieces if piece.start == 0
    ]
    assert np.mean([left == right for left, right in pairwise(packed_languages)]) > 0.7

    setting("spark.sql.shuffle.partitions", 3)
    assert_rows_equal(queries.packed_pieces(spark, given_dir), pieces)


def test_token_files_store_edge_case_rows_in_order(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = str(tmp_path / "token files")
    rows = sorted(make_edge_case_rows(), key=rank)
    manifest_df = write_token_files(
        create_documents_df(spark, rows), output_dir, Vocabulary.load(BYTES, 0), 16, 4
    )
    ids = [reference_token_ids(BYTES, text, 0) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    assert_rows_equal(
        read_documents(spark, output_dir),
        (
            (row[0], start, len(token_ids), token_ids_to_bytes(token_ids))
            for row, start, token_ids in zip(rows, starts, ids)
        ),
    )

    shards = manifest_df.orderBy("shard").collect()
    tokens_by_sequence = defaultdict(list)
    for shard in shards:
        with TokenFile(f"{output_dir}/{shard.file}") as file:
            assert len(file) == shard.sequences
            for index in reversed(range(len(file))):
                sequence, mask = file[index]
                assert len(sequence) == len(mask) == 16 and not sequence.flags.owndata
                tokens_by_sequence[shard.first_sequence + index] = sequence[
                    mask.to_pylist()
                ].tolist()
            with pytest.raises(IndexError):
                file[len(file)]
    assert len(shards) > 1
    assert [
        token for n in range(len(tokens_by_sequence)) for token in tokens_by_sequence[n]
    ] == sum(ids, [])
    with pytest.raises(RefusedError):
        write_token_files(
            create_documents_df(spark, rows), output_dir, Vocabulary.load(BYTES, 0)
        )


def test_shard_write_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    write_shard = token_files._write_shard

    def fail_on_first_attempt(*args):
        yield from write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_files, "_write_shard", fail_on_first_attempt)
    docs_df = create_documents_df(spark, [(1, "a"), (2, "")])
    output_dir = str(tmp_path / "tokens")
    manifest_df = write_token_files(docs_df, output_dir, Vocabulary.load(BYTES, 0))
    assert_rows_equal(
        read_documents(spark, output_dir).drop("ids"), [(1, 0, 2), (2, 2, 1)]
    )
    assert_rows_equal(
        manifest_df.select("file"),
        ([path.name] for path in Path(output_dir).glob("*.arrow")),
    )


def test_packing_distributes_duplicate_texts_across_tasks(spark):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "'one text' AS text")
    pieces_df = pack_documents(docs_df, Vocabulary.load(WORDS, 2))
    partition_sizes = (
        pieces_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 4000 / 4


def test_exported_tokens_round_trip(spark, given_dir):
    ids = {
        doc_id: reference_token_ids(BYTES, text, 0)
        for doc_id, text in sorted(read_input_rows(given_dir))
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    assert_rows_equal(
        queries.exported_tokens(spark, given_dir),
        (
            (
                doc_id,
                start,
                len(ids[doc_id]),
                zlib.crc32(token_ids_to_bytes(ids[doc_id])),
            )
            for doc_id, start in zip(ids, starts)
        ),
    )


def test_empty_input_has_no_tokens(spark, tmp_path):
    docs_df = create_documents_df(spark, [])
    vocabulary = Vocabulary.load(BYTES, 0)
    assert pack_documents(docs_df, vocabulary).collect() == []
    assert (
        write_token_files(docs_df, str(tmp_path / "none"), vocabulary).collect() == []
    )
    assert read_documents(spark, str(tmp_path / "none")).collect() == []
