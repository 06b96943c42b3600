from __future__ import annotations

import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.packing import best_fit_decreasing, pack_documents
from kerbline.llm.queries import read_corpus_table, packed_pieces
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_random_words,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(20, 33))
def test_best_fit_decreasing_matches_linear_search(lengths, window_size):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= window_size]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    windows = best_fit_decreasing(lengths, window_size)
    assert sorted(item for items in windows for item in items) == list(
        range(len(lengths))
    )
    assert sorted(sum(lengths[item] for item in items) for items in windows) == sorted(
        loads
    )


def test_packs_each_token_once_and_splits_only_long_documents(
    spark, vocabulary, plain_ids
):
    rng, window_size = random.Random(6), 64
    rows = [
        (n, " ".join(generate_random_words(rng, rng.randint(1, 60))))
        for n in range(200)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (300, " the" * (2 * window_size - 1)),
        (301, "long text " * 20_000),
    ]
    docs_df = create_documents_df(spark, rows)
    packed = pack_documents(
        docs_df, vocabulary, 7, window_size, pool_tokens=500
    ).collect()

    actual = []
    for sequence in packed:
        ids, position = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == position
            position += length
            actual.append((doc_id, start, doc_tokens, ids[offset:position]))
        assert position == len(ids) == sequence.tokens <= window_size
    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 7]
        expected += [
            (doc_id, i, len(ids), ids[i:][:window_size])
            for i in range(0, len(ids), window_size)
        ]
    assert_same_rows(actual, expected)
    assert len({sequence.sequence_id for sequence in packed}) == len(packed)


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary, 0).isEmpty()


def test_packed_sample_has_low_padding_and_valid_checksums(
    spark, sample_folder, plain_ids
):
    pieces = packed_pieces(spark, sample_folder).collect()
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * num_sequences
    texts = dict(
        read_corpus_table(spark, sample_folder).select("doc_id", "text").collect()
    )
    for piece in random.Random(7).sample(pieces, 100):
        ids = np.array([*plain_ids(texts[piece.doc_id]), 0], "<u4")
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
