"""Deduplicate passages across a corpus by hashing sliding spans of sentences.

A duplicate may start and end mid-sentence, leaving too few complete sentences to match. To catch
these, spans also include word windows that ignore sentence boundaries, sampled by winnowing
(Schleimer, Wilkerson and Aiken, 2003).

Only hashes are aggregated. Texts are shuffled once, to join them with their duplicate span hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

from kerbline.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    hash_slices,
)
from kerbline.llm.batches import (
    Batches,
    Columns,
    flatten_list_array,
    to_list_array,
    map_batches,
    split_text_batches,
)
from kerbline.llm.documents import IDENTITY_COLUMNS, select_texts_with_identity, stored
from kerbline.llm.words import TokenizedTexts, all_but_space, tokenize_words
from kerbline.operators.keys import join_many_to_one

# A sentence ends at a newline, or at a word ending in a terminator and an optional closing mark.
_SENTENCE_TERMINATORS = [ord(mark) for mark in ".!?…。！？؟।"]
_CLOSING_MARKS = [ord(mark) for mark in "\"')]»”’"]

_RESULT_SCHEMA = """doc_id long, text string, sentences long, removed_sentences long, removed_chars long,
    removed array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class MinSpanLength:
    """Length thresholds for treating a repeated span as a duplicate rather than a chance match.

    A run of consecutive sentences needs at least ``sentences`` sentences and ``words`` words in
    total. A run with fewer sentences qualifies if it has at least ``words_if_fewer`` words.

    Regardless of sentence boundaries, every passage of ``passage_words`` words contains a span of
    ``window_words`` words. Such a span removes a partial sentence only if the fragment has at
    least ``fragment_words`` words.
    """

    sentences: int = 3
    words: int = 20
    words_if_fewer: int = 30
    passage_words: int = 50
    window_words: int = 35
    fragment_words: int = 8

    def __post_init__(self) -> None:
        if not 0 < 2 * self.fragment_words <= self.window_words <= self.passage_words:
            raise ValueError("a window must hold two fragments and fit into a passage")


def remove_repeated_passages(
    docs: DataFrame, length: MinSpanLength = MinSpanLength()
) -> DataFrame:
    """Remove sentence runs that meet the ``length`` thresholds and have an earlier occurrence.

    An earlier occurrence is one in a document with a lower id, or earlier in the same text.
    Matching ignores case and whitespace type. A duplicate of ``length.passage_words`` words is
    removed even from within a sentence, though a few words may remain at either end.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original count of
    ``sentences``, the count of fully ``removed_sentences``, ``removed_chars``, and the ``removed``
    spans as code point offsets. A null text is returned as an empty string. Rows with the same id
    are not deduplicated against each other, and null ids sort last.
    """
    texts = select_texts_with_identity(docs)
    spans = map_batches(
        texts.select(*IDENTITY_COLUMNS, "text"),
        partial(_hash_spans, length=length),
        "doc_key long, text_hash long, span long, beaten boolean",
    )
    duplicates = stored(_find_duplicate_spans(stored(spans, "spans")), "lost-spans")
    return map_batches(
        texts.join(duplicates, IDENTITY_COLUMNS, "left"),
        partial(_remove_duplicate_spans, length=length),
        _RESULT_SCHEMA,
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's span hashes that also occur in a document with a lower id."""
    candidates = spans.filter("NOT beaten")
    span_stats = candidates.groupBy("span").agg(
        F.min("doc_key").alias("first_key"), count("*").alias("holders")
    )
    shared_spans = join_many_to_one(
        candidates, span_stats.filter("holders > 1"), ["span"]
    )
    cross_batch_duplicates = shared_spans.filter("doc_key > first_key").select(
        spans.columns
    )
    duplicates = cross_batch_duplicates.union(spans.filter("beaten"))
    return duplicates.groupBy(IDENTITY_COLUMNS).agg(collect_set("span").alias("lost"))


def _hash_spans(batches: Batches, length: MinSpanLength) -> Iterator[Columns]:
    """Yield each text's distinct span hashes, flagging duplicates within the batch.

    ``beaten`` is true if a document with a lower id in the same batch has the span too. Only
    unflagged spans enter the corpus-wide join, which limits skew: a very common passage
    contributes one row per batch.
    """
    for batch in batches:
        hashes, counts = [], []
        for rows in split_text_batches([batch]):
            spans = _Spans(rows["text"], length)
            distinct = ~spans.repeat_within_text()
            hashes.append(spans.hashes[distinct])
            counts.append(np.bincount(spans.text[distinct], minlength=len(rows)))
        span_hashes, spans_per_row = np.concatenate(hashes).view(
            np.int64
        ), np.concatenate(counts)
        id_columns = {
            name: np.repeat(batch[name].to_numpy(), spans_per_row)
            for name in IDENTITY_COLUMNS
        }
        distinct, group_ids = np.unique(span_hashes, return_inverse=True)
        min_doc_keys = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_keys, group_ids, id_columns["doc_key"])
        yield {
            **id_columns,
            "span": span_hashes,
            "beaten": id_columns["doc_key"] > min_doc_keys[group_ids],
        }


def _remove_duplicate_spans(
    batches: Batches, length: MinSpanLength
) -> Iterator[Columns]:
    for rows in split_text_batches(batches):
        spans = _Spans(rows["text"], length)
        removal_mask = spans.covered_by(
            spans.repeat_within_text() | spans.listed_in(rows["lost"])
        )
        text_indices, starts, ends = spans.stretches_of(removal_mask)
        offsets = np.searchsorted(text_indices, np.arange(len(rows) + 1))
        texts, is_fully_removed = rows["text"].to_pylist(), spans.whole_sentences(
            removal_mask
        )
        for row in np.unique(text_indices):
            row_slice = slice(offsets[row], offsets[row + 1])
            retained_ranges = zip([0, *ends[row_slice]], [*starts[row_slice], None])
            texts[row] = "".join(
                texts[row][start:end] for start, end in retained_ranges
            )
        yield {
            "doc_id": rows["doc_id"],
            "text": texts,
            "sentences": np.bincount(spans.text_of_sentence, minlength=len(rows)),
            "removed_sentences": np.bincount(
                spans.text_of_sentence[is_fully_removed], minlength=len(rows)
            ),
            "removed_chars": np.bincount(text_indices, ends - starts, len(rows)).astype(
                np.int64
            ),
            "removed": to_list_array(
                offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            ),
        }


class _Spans:
    """Hashed spans for a batch of texts, stored as word ranges sorted by start offset."""

    def __init__(self, texts: pa.Array, length: MinSpanLength) -> None:
        self._words = words = tokenize_words(texts, all_but_space)
        self._bounds = bounds = _sentence_bounds(words)
        self._fragment_words = length.fragment_words
        self._text_of_word = segment_ids(words.offsets)
        self.text_of_sentence = self._text_of_word[bounds[:-1]]

        span_groups = (_sentence_runs(words, bounds, length), _windows(words, length))
        starts, ends, hashes = map(np.concatenate, zip(*span_groups))
        order = np.argsort(starts, kind="stable")
        self._firsts = starts[order]
        self._stops = ends[order]
        self.hashes = hashes[order]
        self.text = self._text_of_word[self._firsts]

    def repeat_within_text(self) -> np.ndarray:
        """Return a mask of spans that also occur earlier in the same text."""
        is_duplicate = np.ones(len(self.hashes), bool)
        is_duplicate[
            np.unique(_salt_hashes_by_text(self.text, self.hashes), return_index=True)[
                1
            ]
        ] = False
        return is_duplicate

    def listed_in(self, hashes_by_text: pa.ListArray) -> np.ndarray:
        offsets, hashes = flatten_list_array(hashes_by_text)
        return np.isin(
            _salt_hashes_by_text(self.text, self.hashes),
            _salt_hashes_by_text(segment_ids(offsets), hashes),
        )

    def covered_by(self, span_mask: np.ndarray) -> np.ndarray:
        """Return a mask of words in the selected spans, excluding too-short sentence fragments."""
        start_counts = np.bincount(
            self._firsts[span_mask], minlength=self._bounds[-1] + 1
        )
        end_counts = np.bincount(self._stops[span_mask], minlength=self._bounds[-1] + 1)
        is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
        sentence_lengths = np.diff(self._bounds)
        fragment_lengths = np.diff(
            np.union1d(self._bounds, np.flatnonzero(np.diff(is_covered)) + 1)
        )
        min_lengths = np.minimum(sentence_lengths, self._fragment_words)
        return is_covered & (
            np.repeat(fragment_lengths, fragment_lengths)
            >= np.repeat(min_lengths, sentence_lengths)
        )

    def whole_sentences(self, word_mask: np.ndarray) -> np.ndarray:
        """Return a mask of sentences in which every word is selected."""
        return np.diff(lengths_to_offsets(word_mask)[self._bounds]) == np.diff(
            self._bounds
        )

    def stretches_of(
        self, word_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each contiguous run of selected words.

        Ranges are in code points and include trailing whitespace.
        """
        words = self._words
        text_indices = self._text_of_word
        word_starts = np.append(words.starts, len(words.codes))
        ends = np.minimum(word_starts[1:], words.text_starts[text_indices + 1] - 1)[
            word_mask
        ]
        starts = word_starts[:-1][word_mask]
        text_indices = text_indices[word_mask]
        is_run_start = starts != np.roll(ends, 1)
        is_run_end = ends != np.roll(starts, -1)
        text_starts = words.text_starts[text_indices[is_run_start]]
        return (
            text_indices[is_run_start],
            starts[is_run_start] - text_starts,
            ends[is_run_end] - text_starts,
        )


def _sentence_runs(
    words: TokenizedTexts, bounds: np.ndarray, length: MinSpanLength
) -> tuple[np.ndarray, ...]:
    """Return start, end and hash of the shortest qualifying runs starting or ending at each sentence.

    These runs fully cover every longer run, so longer runs do not need to be hashed.
    """
    text_offsets = np.searchsorted(bounds, words.offsets)
    num_sentences = len(bounds) - 1
    sentence_indices = np.arange(len(bounds) - 1)
    backward_starts = num_sentences - _run_ends(bounds[-1] - bounds[::-1], length)[::-1]
    starts = np.concatenate([sentence_indices, backward_starts])
    ends = np.concatenate([_run_ends(bounds, length), sentence_indices + 1])
    text_indices = np.tile(segment_ids(text_offsets), 2)
    in_bounds = (starts >= text_offsets[text_indices]) & (
        ends <= text_offsets[text_indices + 1]
    )
    starts, ends = np.divmod(
        np.unique(starts[in_bounds] * (num_sentences + 1) + ends[in_bounds]),
        num_sentences + 1,
    )
    sentence_hashes = hash_slices(words.hashes, bounds[:-1], bounds[1:])
    return bounds[starts], bounds[ends], hash_slices(sentence_hashes, starts, ends)


def _windows(words: TokenizedTexts, length: MinSpanLength) -> tuple[np.ndarray, ...]:
    """Return start, end and hash of each passage's minimum-hash window (winnowing).

    Every copy of a passage selects the same window.
    """
    passage_counts = np.maximum(np.diff(words.offsets) - length.passage_words + 1, 0)
    starts = concat_ranges(words.offsets[:-1], passage_counts)
    window_size = length.window_words
    window_starts = np.arange(len(words.hashes) - window_size + 1)
    hashes = hash_slices(words.hashes, window_starts, window_starts + window_size)
    if len(starts):
        min_hash_offsets = sliding_window_view(
            hashes, length.passage_words - window_size + 1
        ).argmin(axis=1)
        starts = np.flatnonzero(np.bincount(starts + min_hash_offsets[starts]))
    return starts, starts + window_size, hashes[starts]


def _salt_hashes_by_text(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they match only within the same text."""
    return hashes.view(np.int64) + text_indices


def _sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return sentence boundaries as word offsets."""
    last_char = words.codes[words.ends - 1]
    penultimate_char = words.codes[words.ends - 2]
    ends_sentence = np.isin(last_char, _SENTENCE_TERMINATORS) | np.isin(
        last_char, _CLOSING_MARKS
    ) & np.isin(penultimate_char, _SENTENCE_TERMINATORS)
    is_boundary = np.concatenate([[True], ends_sentence])
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.codes == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _run_ends(bounds: np.ndarray, length: MinSpanLength) -> np.ndarray:
    """Return the exclusive end of the shortest qualifying run starting at each sentence."""
    ends_by_sentences = np.arange(len(bounds) - 1) + length.sentences
    ends_by_words = np.searchsorted(bounds, bounds[:-1] + length.words)
    ends_by_words_only = np.searchsorted(bounds, bounds[:-1] + length.words_if_fewer)
    return np.minimum(np.maximum(ends_by_sentences, ends_by_words), ends_by_words_only)
