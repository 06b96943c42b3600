"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

A document is split only if it exceeds the sequence length: it fills whole sequences, and the
remainder is packed like any short document. Each task packs its own partition in bounded pools, so
there is no shuffle and no dependency between tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from kerbline.llm.batches import Batches, Columns, map_batches
from kerbline.llm.documents import select_texts
from kerbline.llm.tokenising import Vocabulary

ID_BYTES = 4

_TOKENS_PER_BATCH = 1 << 20
_SEQUENCE_SCHEMA = """tokens long, ids binary, pieces array<struct<
    doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    max_length: int = 1024,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack documents into unpadded sequences of at most ``max_length`` tokens, one per row.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text is
    just ``end_id``. Every row is packed, regardless of its id and including duplicates. A sequence
    has a unique ``sequence_id``, a ``tokens`` count, its ``ids`` as little-endian 32-bit integers,
    and ``pieces`` recording the source document, range and ``offset`` of each piece. Pieces of
    equal length are placed in input order.
    """

    def iter_sequences(batches: Batches) -> Iterator[list[_Piece]]:
        pool, pooled_tokens = [], 0
        for piece in _split_into_pieces(vocabulary.encode(batches, end_id), max_length):
            if piece.length == max_length:
                yield [piece]
                continue
            pool.append(piece)
            pooled_tokens += piece.length
            if pooled_tokens >= pool_tokens:
                yield from _pack_pool(pool, max_length)
                pool, pooled_tokens = [], 0
        yield from _pack_pool(pool, max_length)

    def pack(batches: Batches) -> Iterator[Columns]:
        sequences = iter_sequences(batches)
        while chunk := list(islice(sequences, _TOKENS_PER_BATCH // max_length + 1)):
            yield _sequences_to_columns(chunk)

    packed = map_batches(select_texts(docs), pack, _SEQUENCE_SCHEMA)
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin it fits. Return item indices per bin."""
    bins = []
    open_bins = _CapacitySegmentTree(capacity)
    for item in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        free_space, contents = open_bins.take_tightest(lengths[item]) or (capacity, [])
        if not contents:
            bins.append(contents)
        contents.append(item)
        if free_space > lengths[item]:
            open_bins.add(free_space - lengths[item], contents)
    return bins


class _CapacitySegmentTree:
    """A segment tree whose leaf ``r`` holds ``r`` while some bin has exactly that much free space.

    Internal nodes hold the maximum of their subtree. The depth depends only on the bin capacity,
    not on the number of open bins.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._windows = defaultdict(list)

    def add(self, free_space: int, contents: list[int]) -> None:
        self._windows[free_space].append(contents)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, list[int]] | None:
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        contents = self._windows[free_space].pop()
        if not self._windows[free_space]:
            self._set_leaf(free_space, 0)
        return free_space, contents

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        tree = self._most_room
        tree[node] = value
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _split_into_pieces(encoded: Iterator[tuple], max_length: int) -> Iterator[_Piece]:
    for rows, offsets, ids in encoded:
        documents = np.split(ids.astype(f"<u{ID_BYTES}", copy=False), offsets[1:-1])
        for doc_id, document in zip(rows["doc_id"].to_pylist(), documents):
            for start in range(0, len(document), max_length):
                token_ids = document[start : start + max_length]
                yield _Piece(
                    doc_id, start, len(token_ids), len(document), token_ids.tobytes()
                )


def _pack_pool(pool: list[_Piece], max_length: int) -> Iterator[list[_Piece]]:
    for indices in best_fit_decreasing([piece.length for piece in pool], max_length):
        yield [pool[index] for index in indices]


def _sequences_to_columns(sequences: list[list[_Piece]]) -> Columns:
    def build_piece_metadata(pieces: list[_Piece]) -> list[tuple]:
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        return [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]

    return {
        "tokens": [sum(piece.length for piece in pieces) for pieces in sequences],
        "ids": [b"".join(piece.ids for piece in pieces) for pieces in sequences],
        "pieces": [build_piece_metadata(pieces) for pieces in sequences],
    }
