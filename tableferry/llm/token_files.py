"""Read and write token ids as Arrow IPC files, giving trainers zero-copy access to any sequence.

A folder contains ``shard-NNNNNN.arrow`` files and a Parquet ``_manifest`` with one row per shard.
Each shard is an Arrow stream with a footer that indexes its batches. Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit for larger vocabularies.
- ``attention_mask``: a fixed-size list of booleans, false for padding at the end of a file.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their end offsets in it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.llm.arrays import (
    list_lengths,
    make_list_array,
    row_indices,
    pack_binary,
)
from tableferry.llm.corpus import KEY, select_keyed_text
from tableferry.llm.tokens import EncodeFn, Vocabulary

_MANIFEST = "_manifest"
_SHARD_SCHEMA = "shard long, file string, sequences long, tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
) -> DataFrame:
    """Tokenize all documents into a new ``folder``, sorted by ``doc_id``, and return the manifest.

    Each range partition is written atomically to one file, so task retries are safe. The manifest
    is written last and marks the output as complete. Fails if the folder already exists.
    Executors must be able to access the folder through PyArrow.

    Null or empty text encodes to just the end-of-document token, and long text spans sequences.
    Duplicate rows are kept. Null document ids sort last, and ties are broken by a hash of the text.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    if min(sequence_length, batch_sequences) < 1:
        raise ValueError("sequence_length and batch_sequences must be positive")
    spark = docs.sparkSession
    # Salt with the input partition id to spread out duplicate rows, whose order does not matter.
    keyed_df = select_keyed_text(docs).withColumn("source", F.spark_partition_id())
    sorted_df = keyed_df.repartitionByRange(*KEY, "source").sortWithinPartitions(*KEY)
    writer_factory = partial(
        _ShardWriter, vocabulary.id_type, sequence_length, batch_sequences
    )
    with storage.OwnFolder(spark, folder) as output:
        write_partition = partial(
            _write_shard, output.path, vocabulary.encoder(spark), writer_factory
        )
        shard_window = Window.orderBy("shard")
        sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA).withColumns(
            {
                "first_sequence": F.sum("sequences").over(shard_window)
                - F.col("sequences"),
                "first_token": F.sum("tokens").over(shard_window) - F.col("tokens"),
            }
        ).write.parquet(storage.join(output.path, _MANIFEST, "shards"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its ``sequences`` and ``tokens`` counts and global offsets."""
    return spark.read.parquet(
        storage.escape_glob(storage.join(folder, _MANIFEST, "shards"))
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a folder of token files.

    Returns ``doc_id``, ``start`` (the document's global token offset, excluding padding),
    ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(_read_shards, storage.qualify_path(spark, folder))
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenFile:
    """Random-access reader for the sequences in one shard. Local files are memory-mapped."""

    def __init__(self, path: str):
        filesystem, fs_path = _locate(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_sequences + len(
            self._reader.get_batch(last_index)
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row = divmod(number, self._batch_sequences)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(f"no sequence {number}")
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


class _ShardWriter:
    """Buffers document token ids and writes them in fixed-size batches."""

    def __init__(
        self, id_type: np.dtype, length: int, batch_sequences: int, sink: pa.NativeFile
    ):
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        self._schema = pa.schema(fields, {"batch_sequences": str(batch_sequences)})
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._length = length
        self._batch_ids = length * batch_sequences
        self._ids = np.empty(0, id_type)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.sequences = self.tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        while len(self._ids) >= self._batch_ids:
            self._write(self._batch_ids)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()

    def _write(self, count: int) -> None:
        ids = np.pad(self._ids[:count], (0, -count % self._length))
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, self._length), "right"
        )
        num_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < count, self._length
            ),
            make_list_array(self._doc_ids[:num_docs], doc_offsets),
            make_list_array(
                ((self._ends[:num_docs] - 1) % self._length + 1).astype(np.int32),
                doc_offsets,
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._ends = self._ids[count:], self._ends[num_docs:] - count
        self._doc_ids = self._doc_ids[num_docs:]
        self.sequences += len(doc_offsets) - 1
        self.tokens += count


def _write_shard(
    folder: str,
    encode: EncodeFn,
    writer_factory: Callable[[pa.NativeFile], _ShardWriter],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded_batches = encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    filename = f"shard-{shard:06d}.arrow"
    filesystem, fs_path = _locate(folder)
    temp_path = f"{fs_path}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        writer = writer_factory(sink)
        for batch, ids, offsets in chain([first_batch], encoded_batches):
            writer.add(batch["doc_id"], ids, offsets)
        writer.close()
    filesystem.move(temp_path, f"{fs_path}/{filename}")
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard,
                "file": filename,
                "sequences": writer.sequences,
                "tokens": writer.tokens,
            }
        ]
    )


def _read_shards(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with TokenFile(f"{folder}/{shard['file']}") as file:
            yield from _iter_documents(file, shard["first_token"])


def _iter_documents(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    ids = np.empty(0, "<u4")
    for batch in file.batches():
        sequences = batch["input_ids"]
        ends = batch["doc_ends"]
        ends = (
            row_indices(list_lengths(ends)) * sequences.type.list_size
            + ends.flatten().to_numpy()
        )
        offsets = np.concatenate([[0], len(ids) + ends])
        unpadded_ids = sequences.flatten().filter(batch["attention_mask"].flatten())
        ids = np.concatenate([ids, unpadded_ids.to_numpy()])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_binary(ids, offsets),
            }
        )
        ids = ids[offsets[-1] :]
        start = start + offsets[-1]


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute local path or qualified Hadoop path to a PyArrow filesystem and path."""
    url = re.sub(r"^s3[an]:", "s3:", quote(path, safe="/:@"))
    return fs.FileSystem.from_uri(f"file:{url}" if url.startswith("/") else url)
