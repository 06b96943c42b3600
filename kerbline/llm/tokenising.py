"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbline.llm.arrays import lengths_to_offsets
from kerbline.llm.batches import (
    Batches,
    flatten_list_array,
    to_list_array,
    split_text_batches,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_BATCH_BYTES = 4_000_000
_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 2_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors.

    If ``specials_as_text`` is set, special token strings in the input are encoded as plain text.
    """

    definition: Broadcast
    specials_as_text: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, specials_as_text: bool = True
    ) -> Vocabulary:
        """Read a tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(
            spark.sparkContext.broadcast(file.read_text("utf-8")), specials_as_text
        )

    def token_id(self, token: str) -> int | None:
        return Tokenizer.from_str(self.definition.value).token_to_id(token)

    def encode(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield rows, offsets and token ids per sub-batch, appending ``end_id`` to each text."""
        encoder = _load_encoder(self.definition.value, self.specials_as_text)
        for rows in split_text_batches(batches, _ENCODE_BATCH_BYTES):
            offsets, ids = encoder.encode(rows["text"])
            # Otherwise Arrow's allocator never releases memory from old copies of the word cache.
            pa.default_memory_pool().release_unused()
            yield rows, offsets + np.arange(len(offsets)), np.insert(
                ids, offsets[1:], end_id
            )


class _Encoder:
    """Text encoder that caches token ids per word if the tokenizer never merges across words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        self._wordwise = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                " " in token.content or token.rstrip
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._wordwise:
            encodings = (
                self._tokenizer.encode(t, add_special_tokens=False)
                for t in texts.tolist()
            )
            return flatten_list_array(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        word_offsets, words = _split_before_spaces(texts)
        dict_encoded = words.dictionary_encode()
        offsets, ids = flatten_list_array(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return offsets[word_offsets], ids

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._known_words) > _REMEMBERED_WORDS:
            # Keep the older half of the cache, since frequent words tend to be seen first.
            keep_count = _REMEMBERED_WORDS // 2
            self._known_words, self._known_ids = (
                self._known_words[:keep_count],
                self._known_ids[:keep_count],
            )
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        chunks = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._known_ids, self._known_words = (
            pa.concat_arrays([self._known_ids, *map(self._encode_words, chunks)]),
            pa.concat_arrays([self._known_words, new_words]),
        )
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.tolist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(encoding.word_ids, minlength=len(words))
        return to_list_array(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.uint32())
        )


@lru_cache(maxsize=1)
def _load_encoder(definition: str, specials_as_text: bool) -> _Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _Encoder(tokenizer)


def _split_before_spaces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into words, keeping leading spaces; return per-text word offsets and the words.

    Splits occur only after a character that cannot be whitespace: a visible ASCII character or a
    two-byte UTF-8 character at or above U+00C0.
    """
    utf8_texts = texts.cast(pa.binary()).tolist()
    text_starts = lengths_to_offsets([len(text) for text in utf8_texts])
    content = np.frombuffer(b"".join(utf8_texts), np.uint8)
    ends_visible_char = (content > 0x20) & (content < 0x7F)
    ends_visible_char[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (content[1:] == 0x20)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return np.searchsorted(boundaries, text_starts), words
