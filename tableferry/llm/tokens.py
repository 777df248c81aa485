"""Tokenize text with a ``tokenizers`` vocabulary, caching each word's token ids per worker."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, compress, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tableferry.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    split_batches,
    unpack_binary,
)

# A batch, the flattened token ids of its texts, and the row offsets into those ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]
EncodeFn = Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]

_BATCH_BYTES = 1 << 21
_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 128
_MAX_CACHED_LENGTH = 64
# Matches a space followed by ASCII letters or UTF-8 encoded Latin-1, Greek or Cyrillic letters.
_PLAIN_WORD = (
    r"^ (?:[A-Za-z]|\xC3[^\x97\xB7]|\xCE[\xA3-\xBF]|\xCF[\x80-\x8E]|[\xD0\xD1].)+$"
)
# Characters that vocabularies use to represent a word's leading space.
_SPACE_MARKERS = ("\u0120", "\u2581")
# Punctuation that marks a word boundary when it follows an ASCII letter.
_PUNCTUATION = "!#$%&*,.:;?"
# Test fragments, combined to detect whether splitting at word boundaries changes the tokenization.
_PROBES = (
    "the",
    "It",
    "e.g",
    "'s",
    "7",
    "é",
    "\u0301",
    "\u00a0",
    " ",
    "  ",
    "\n",
    *_PUNCTUATION,
)


def _build_flag_table(*char_classes: str) -> bytes:
    return bytes(
        sum(1 << bit for bit, chars in enumerate(char_classes) if chr(byte) in chars)
        for byte in range(256)
    )


# Text is split between adjacent bytes that have the same bit set in these lookup tables.
_ENDS_WORD = _build_flag_table(
    string.ascii_letters, string.ascii_letters + string.digits + string.punctuation
)
_FOLLOWS_WORD = _build_flag_table(_PUNCTUATION, " \n")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and its end-of-document token id, serialized to tasks so they need no file."""

    definition: str = field(repr=False)
    end_id: int
    id_type: np.dtype
    by_words: bool

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Per-word encoding is enabled if it matches whole-text encoding on a set of edge cases,
        which holds when tokens never span word boundaries. Otherwise texts are encoded whole.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        tokenizer = Tokenizer.from_str(definition)
        max_id = max(end_id, *tokenizer.get_vocab().values())
        vocabulary = cls(
            definition, end_id, np.dtype("<u2" if max_id < 2**16 else "<u4"), True
        )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([*added_tokens, *map("".join, product(_PROBES, repeat=3))])
        texts = pa.array([probe.encode()])
        encoder = _Encoder(vocabulary)
        ids_match = np.array_equal(
            encoder.encode(texts, True)[0], encoder.encode(texts, False)[0]
        )
        return replace(vocabulary, by_words=ids_match)

    def encoder(self, spark: SparkSession) -> EncodeFn:
        """Return an executor-side function that tokenizes ``text`` in size-limited batches."""
        # Python workers reuse broadcast values across tasks, so the word cache persists too.
        encoder_cache = spark.sparkContext.broadcast([])

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            for batch in split_batches(batches, limit=_BATCH_BYTES):
                if not (encoders := encoder_cache.value):
                    encoders.append(_Encoder(self))
                yield batch, *encoders[0].encode(batch["text"], self.by_words)

        return encode


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._id_type = vocabulary.id_type
        self._known = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )

        # A vocabulary puts a boundary marker on either the first or the last token of a word.
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        has_marker = (
            t.endswith(suffix) if suffix else t.startswith(_SPACE_MARKERS)
            for t in vocab
        )
        self._marked = np.zeros(max(vocab.values()) + 1, bool)
        self._marked[list(compress(vocab.values(), has_marker))] = True
        self._marks_ends = bool(suffix)

    def encode(self, texts: pa.Array, by_words: bool) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack_binary(texts)
        is_boundary = (
            _word_boundaries(data) if by_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pack_binary(data, bounds).dictionary_encode()
        id_bytes, word_offsets = unpack_binary(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(bounds, offsets)] // self._id_type.itemsize
        )
        ids = np.insert(id_bytes.view(self._id_type), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, tokenizing only cache misses."""
        indices = pc.index_in(self._known["word"], words)
        hits = self._known.filter(indices.is_valid())
        misses = words.take(
            np.delete(np.arange(len(words)), indices.drop_null().to_numpy())
        )
        is_plain = pc.match_substring_regex(misses, _PLAIN_WORD)
        encoded = pa.concat_batches(
            [
                hits[:0],
                *map(self._encode_joined, _chunk_words(misses.filter(is_plain))),
                *map(
                    self._encode_each, _chunk_words(misses.filter(pc.invert(is_plain)))
                ),
            ]
        )
        # Skip long strings, which rarely recur. Evict newer entries, as common words appear early.
        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(encoded["word"]), _MAX_CACHED_LENGTH)
        )
        max_retained = (
            _CACHED_WORDS if len(self._known) < _CACHED_WORDS else _CACHED_WORDS // 2
        )
        self._known = pa.concat_batches([self._known[:max_retained], cacheable])
        lookup = pa.concat_batches([hits, encoded])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))

    def _encode_each(self, words: pa.Array) -> pa.RecordBatch:
        ids = self._ids_of(words.to_pylist())
        flat_ids = np.fromiter(chain(*ids), self._id_type)
        offsets = lengths_to_offsets(list(map(len, ids)))
        return pa.record_batch({"word": words, "ids": pack_binary(flat_ids, offsets)})

    def _encode_joined(self, words: pa.Array) -> pa.RecordBatch:
        """Encode plain words as one string (twice as fast) and split the ids at word markers."""
        ids = np.array(
            *self._ids_of([unpack_binary(words)[0].tobytes()]), self._id_type
        )
        marker_indices = np.flatnonzero(self._marked[ids])
        if len(marker_indices) != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, marker_indices + 1)
            if self._marks_ends
            else np.append(marker_indices, len(ids))
        )
        return pa.record_batch({"word": words, "ids": pack_binary(ids, offsets)})

    def _ids_of(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _chunk_words(words: pa.Array) -> list[pa.Array]:
    return [
        words.slice(start, _WORDS_PER_CALL)
        for start in range(0, len(words), _WORDS_PER_CALL)
    ]


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries for byte offsets 0 through ``len(data)``."""
    raw = data.tobytes()
    end_flags = np.frombuffer(bytearray(raw.translate(_ENDS_WORD)), np.uint8)
    # U+00C0 to U+07FF contains no whitespace, so treat these characters like digits.
    end_flags[1:][(data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)] = _ENDS_WORD[ord("0")]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        end_flags[:-1] & np.frombuffer(raw.translate(_FOLLOWS_WORD), np.uint8)[1:]
    )
    return is_boundary
