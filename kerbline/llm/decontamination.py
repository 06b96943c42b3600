"""Detect benchmark contamination in training texts with spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Benchmark
and document seeds are hash-joined, and the words around every hit are compared. The masks ensure
that at least one seed matches wherever the allowed substitutions fall, so no overlap is missed.

The benchmark is broadcast, so the documents are never shuffled. A benchmark too large to
broadcast is split into chunks based on its size, and each chunk takes one pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from kerbline.llm.arrays import segment_ids, iter_range_pairs
from kerbline.llm.batches import Batches, Columns, map_batches, split_text_batches
from kerbline.llm.documents import (
    IDENTITY_COLUMNS,
    TEXT,
    select_texts_with_identity,
    exclude_by_identity,
    stored,
)
from kerbline.llm.words import TokenizedTexts, letters_and_digits, tokenize_words

_HITS_PER_BATCH = 20_000
_PASSAGE_COLUMNS = ["doc_id", "item_id", "start", "end", "matched_words"]


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``words`` consecutive words with at most ``substitutions`` mismatches.

    Shorter items must match exactly and in full. Items with fewer than ``shortest_item`` words
    are too short to indicate contamination and never match.
    """

    words: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        alignments = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.words - len(mask) + 1)
        ]
        for substituted in combinations(range(self.words), self.substitutions):
            if not any(alignment.isdisjoint(substituted) for alignment in alignments):
                raise ValueError(
                    f"the masks miss substitutions at the positions {substituted}"
                )
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("no mask fits into the shortest item")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    part_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per document passage that overlaps a benchmark item (``item_id``, ``text``).

    Words are runs of letters and digits; case and punctuation are ignored. Returns ``doc_id``,
    ``item_id``, the passage's ``start`` and ``end`` in code points, and ``matched_words``. Null
    and empty texts never match. Duplicate documents are each reported, while items are
    deduplicated. ``part_chars`` is the target number of benchmark characters per broadcast.
    """
    return _find_passages(docs, benchmark, overlap, part_chars).select(_PASSAGE_COLUMNS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    part_chars: int = 4_000_000,
) -> DataFrame:
    """Drop the documents in which ``find_benchmark_passages`` finds a match."""
    return exclude_by_identity(
        docs, _find_passages(docs, benchmark, overlap, part_chars)
    )


def _find_passages(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, part_chars: int
) -> DataFrame:
    items = benchmark.selectExpr("item_id", f"{TEXT} AS text").distinct()
    num_chunks = math.ceil(
        (items.selectExpr("sum(length(text) + 1)").first()[0] or 1) / part_chars
    )
    chunk_id = pmod(xxhash64("item_id", "text"), lit(num_chunks))
    results = [
        _search_items(docs, items.filter(chunk_id == i), overlap)
        for i in range(num_chunks)
    ]
    return reduce(DataFrame.union, results)


def _search_items(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        _SeedIndex(items.toArrow(), overlap)
    )

    def search_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            doc_idx, passages = index.value.passages_in(
                tokenize_words(batch["text"], letters_and_digits)
            )
            yield {
                name: batch[name].take(doc_idx)
                for name in ("doc_id", *IDENTITY_COLUMNS)
            } | passages

    schema = f"""doc_id long, doc_key long, text_hash long, item_id {dict(items.dtypes)["item_id"]},
        start long, end long, matched_words long"""
    passages = stored(
        map_batches(select_texts_with_identity(docs), search_batches, schema),
        "passages",
    )
    index.destroy()
    return passages


class _SeedTable:
    """Sorted benchmark seeds for one mask, with a bitmap prefilter that avoids most lookups."""

    def __init__(self, hashes: np.ndarray, mask: str) -> None:
        seeds = _seeds(hashes, mask)
        self._mask = mask
        self._places = np.argsort(seeds).astype(np.int32)
        self._seeds = seeds[self._places]
        bits = len(seeds).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[seeds >> self._shift] = True

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of document positions and benchmark positions that share a seed."""
        seeds = _seeds(hashes, self._mask)
        candidates = np.flatnonzero(
            self._occupied.take((seeds >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self._seeds, seeds[candidates])
        is_hit = self._seeds.take(starts, mode="clip") == seeds[candidates]
        candidates = candidates[is_hit]
        starts = starts[is_hit]
        counts = np.searchsorted(self._seeds, seeds[candidates], "right") - starts
        for candidate_idx, seed_idx in iter_range_pairs(
            starts, counts, _HITS_PER_BATCH
        ):
            yield candidates[candidate_idx], self._places[seed_idx]


class _SeedIndex:
    """Word hashes and seed tables for a chunk of benchmark items."""

    def __init__(self, items: pa.Table, overlap: OverlapConfig) -> None:
        words = tokenize_words(items["text"], letters_and_digits)
        self._overlap = overlap
        self._item_ids = items["item_id"].combine_chunks()
        self._hashes = words.hashes
        self._offsets = words.offsets
        self._tables = [_SeedTable(words.hashes, mask) for mask in overlap.masks]

    def passages_in(self, words: TokenizedTexts) -> tuple[np.ndarray, dict]:
        """Merge nearby matches into passages and return their document indices and columns."""
        matches = np.zeros(0, np.int64)
        for table in self._tables:
            for doc_hits, item_hits in table.hits(words.hashes):
                matches = np.union1d(
                    matches, self._matches_around(words, doc_hits, item_hits)
                )
        item_idx = matches >> 32
        word_idx = matches & 0xFFFFFFFF
        doc_idx = segment_ids(words.offsets)[word_idx]
        has_gap = np.diff(matches, prepend=-(1 << 32)) > self._overlap.words
        starts = np.flatnonzero(has_gap | (np.diff(doc_idx, prepend=-1) != 0))
        counts = np.diff(starts, append=len(word_idx))
        doc_starts = words.text_starts[doc_idx[starts]]
        return doc_idx[starts], {
            "item_id": self._item_ids.take(item_idx[starts]),
            "start": words.starts[word_idx[starts]] - doc_starts,
            "end": words.ends[word_idx[starts + counts - 1]] - doc_starts,
            "matched_words": counts,
        }

    def _matches_around(
        self, words: TokenizedTexts, doc_hits: np.ndarray, item_hits: np.ndarray
    ) -> np.ndarray:
        """Extend hits into overlaps and return matching words as packed (item index, position)."""
        config = self._overlap
        deltas = np.arange(1 - config.words, config.words)
        _, doc_windows, in_doc = _context_windows(words.offsets, doc_hits, deltas)
        item_idx, item_windows, in_item = _context_windows(
            self._offsets, item_hits, deltas
        )
        in_bounds = in_doc & in_item
        is_match = words.hashes.take(doc_windows, mode="clip") == self._hashes.take(
            item_windows, mode="clip"
        )
        is_match &= in_bounds

        is_overlap_start = (
            _window_sums(is_match, config.words) >= config.words - config.substitutions
        )
        is_overlap_start &= _window_sums(in_bounds, config.words) == config.words
        padding = (config.words - 1, config.words - 1)
        in_overlap = (
            _window_sums(np.pad(is_overlap_start, [(0, 0), padding]), config.words) > 0
        )
        item_lengths = np.diff(self._offsets)[item_idx]
        is_full_match = (is_match.sum(axis=1) == item_lengths) & (
            item_lengths >= config.shortest_item
        )
        return (item_idx[:, None] << 32 | doc_windows)[
            is_match & (in_overlap | is_full_match[:, None])
        ]


def _context_windows(
    offsets: np.ndarray, positions: np.ndarray, deltas: np.ndarray
) -> tuple:
    """Return each position's text index, context window and mask of entries within that text."""
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    windows = positions[:, None] + deltas
    return (
        text_idx,
        windows,
        (windows >= offsets[text_idx, None]) & (windows < offsets[text_idx + 1, None]),
    )


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.cumsum(np.pad(flags, [(0, 0), (1, 0)]), axis=1)
    return prefix_sums[:, width:] - prefix_sums[:, :-width]


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    for position in _mask_positions(mask):
        seeds *= np.uint64(0x100000001B3)
        seeds += hashes[position : position + len(seeds)]
    return seeds
