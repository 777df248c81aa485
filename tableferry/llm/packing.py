"""Pack documents into training sequences, keeping similar documents adjacent."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    take_columns,
    make_list_array,
    lengths_to_offsets,
    row_indices,
    pack_binary,
    concat_ranges,
    split_batches,
    text_udf,
    unpack_binary,
)
from tableferry.llm.corpus import KEY, KEY_SCHEMA, select_keyed_text
from tableferry.llm.hashing import mix
from tableferry.llm.hilbert import hilbert_keys
from tableferry.llm.scratch import store_for_application
from tableferry.llm.slices import with_start_offset
from tableferry.llm.tokens import EncodeFn, Vocabulary

_FEATURE_BITS = 14
# The sort key is a Hilbert key followed by a hash-based salt that spreads duplicate texts across tasks.
_CURVE_BITS = 42
_TIE_BITS = 21

_ENCODED_SCHEMA = (
    f"doc_id long, {KEY_SCHEMA}, curve_key long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, doc_tokens long, curve_key long, start long, length long,"
    " sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 4096,
    dimensions: int = 6,
) -> DataFrame:
    """Sort documents along a Hilbert curve and split their tokens into fixed-length sequences.

    Each document's hashed token counts are projected to ``dimensions`` coordinates, whose Hilbert
    key sets its position in a single range-sorted token stream. Only the last sequence can be short.

    Returns one row per document piece: ``doc_id``, ``doc_tokens`` (including the end token) and
    ``curve_key``; the piece's ``start`` within the document and ``length``; its ``sequence_id`` and
    ``offset`` within that sequence; and its token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just the end token, and long texts span multiple sequences. Every
    row is packed, including duplicates and rows with a null id. Ties on the key are broken by a
    hash of id and text. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if sequence_length < 1 or not 1 <= dimensions <= _CURVE_BITS:
        raise ValueError(f"need a positive length and 1 to {_CURVE_BITS} dimensions")
    encode_with_keys = partial(
        _locate, vocabulary.encoder(docs.sparkSession), dimensions
    )
    encoded = store_for_application(
        select_keyed_text(docs).mapInArrow(encode_with_keys, _ENCODED_SCHEMA)
    )
    sort_key = F.shiftleft("curve_key", _TIE_BITS) + F.pmod(
        F.xxhash64(*KEY), F.lit(2**_TIE_BITS)
    )
    ordered = with_start_offset(
        encoded.withColumn("place", sort_key), ["place", *KEY], "doc_tokens"
    )
    return ordered.mapInArrow(
        partial(_split_into_pieces, vocabulary.id_type, sequence_length), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Assemble the pieces from ``pack_documents`` into training sequences.

    Returns ``sequence_id``, ``n_tokens``, ``input_ids``, and ``doc_ids`` with their start
    ``offsets``. A short sequence is padded unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    pad_udf = text_udf(partial(_pad_sequences, pad_id, sequence_length), "array<int>")
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .withColumns(
            {"input_ids": pad_udf(token_ids), "doc_ids": F.col("parts.doc_id")}
        )
        .withColumn("offsets", F.col("parts.offset"))
        .drop("parts")
    )


def _locate(
    encode: EncodeFn, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and compute its Hilbert curve key."""
    projection = np.random.RandomState(0).standard_normal(
        (dimensions, 2**_FEATURE_BITS)
    )
    bits = _CURVE_BITS // dimensions
    for batch, token_ids, offsets in encode(batches):
        # Coordinates are standard normal, so this logistic function makes them roughly uniform.
        quantiles = 1 / (1 + np.exp(-1.7 * _project(token_ids, offsets, projection)))
        grid_coords = np.minimum(quantiles * 2**bits, 2**bits - 1)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *KEY)},
                "curve_key": hilbert_keys(grid_coords, bits),
                "doc_tokens": np.diff(offsets),
                "ids": pack_binary(token_ids, offsets),
            }
        )


def _project(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Project each document's unit vector: the square roots of its hashed tokens' relative frequencies."""
    lengths = np.diff(offsets)
    token_to_feature = (
        mix(np.arange(int(token_ids.max()) + 1, dtype=np.uint64)) >> 64 - _FEATURE_BITS
    )
    flat_indices = (
        row_indices(lengths) << _FEATURE_BITS
        | token_to_feature.view(np.int64)[token_ids]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, features = np.divmod(flat_indices, 2**_FEATURE_BITS)
    weights = np.sqrt(counts / lengths[rows])
    return np.column_stack(
        [np.bincount(rows, weights * axis[features]) for axis in projection]
    )


def _split_into_pieces(
    id_type: np.dtype, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        doc_starts = batch["start"].to_numpy()
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
        rows = row_indices(piece_counts)
        sequence_ids = concat_ranges(doc_starts // length, piece_counts)
        piece_starts = np.maximum(doc_starts[rows], sequence_ids * length)
        piece_lengths = (
            np.minimum(doc_ends[rows], (sequence_ids + 1) * length) - piece_starts
        )
        token_ids = unpack_binary(batch["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                **take_columns(batch, ("doc_id", "doc_tokens", "curve_key"), rows),
                "start": piece_starts - doc_starts[rows],
                "length": piece_lengths,
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "ids": pack_binary(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )


def _pad_sequences(pad_id: int, length: int, sequences: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(sequences)
    token_counts = np.diff(offsets) // 4
    offsets = lengths_to_offsets(
        np.where(np.bitwise_count(token_counts) == 1, token_counts, length)
    )
    padded = np.full(offsets[-1], pad_id, np.int32)
    padded[concat_ranges(offsets[:-1], token_counts)] = data.view("<u4")
    return make_list_array(padded, offsets)
