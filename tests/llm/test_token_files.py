from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm import tokenising
from kerbline.llm.token_files import count_tokens, write_token_files
from kerbline.llm.tokenising import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_random_words,
)

SEPARATOR_TOKEN_ID = 50256
EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u2028\u0085a1é'.😀漢",
    "  ",
    "'s",
    "<|endoftext|>",
    "word",
]


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ((_, offsets, ids),) = vocabulary.encode([pa.record_batch({"text": texts})], 0)
    return [doc_tokens[:-1].tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert encode_texts(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenising, "_REMEMBERED_WORDS", 20)
    words = generate_random_words(random.Random(0), 100)
    for start in range(0, 80, 10):
        text = " ".join(words[start : start + 30])
        assert encode_texts(vocabulary, [text]) == [plain_ids(text)]


def test_normalising_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words.", add_special_tokens=False).ids
    )
    assert encode_texts(Vocabulary.load(spark, path), ["Two  Words.", ""]) == [
        expected,
        [],
    ]


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 1000)])
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_bytes, block_tokens):
    # The bytes at the boundary between these two token IDs match the separator's bytes.
    filler = [0x5000, 0x00C4]
    lengths = {
        "closed": [3, 0, 0, 40, 6, 7, 1],
        "sub folder/open": [0, 6, 23],
        "endless": [50],
    }
    (tmp_path / "sub folder").mkdir()
    (tmp_path / "empty").touch()
    expected = []
    for name, sizes in lengths.items():
        ids = []
        for ordinal, size in enumerate(sizes):
            terminated = name == "closed" or ordinal + 1 < len(sizes)
            expected.append((name, ordinal, len(ids), size, terminated))
            ids += (filler * size)[:size] + [SEPARATOR_TOKEN_ID] * terminated
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    counts_df = count_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, id_bytes, block_tokens
    )
    assert_same_rows(counts_df.collect(), expected)


def test_token_counts_round_trip_through_files(spark, tmp_path, vocabulary, plain_ids):
    long_text = " ".join(generate_random_words(random.Random(1), 30_000))
    rows = [*EDGE_CASE_DOCUMENTS, (1, long_text), (2, "no <|endoftext|> ends here")]
    folder = str(tmp_path / "token files")
    index_df = write_token_files(
        create_documents_df(spark, rows), folder, vocabulary, SEPARATOR_TOKEN_ID
    )
    counts_df = count_tokens(spark, folder, SEPARATOR_TOKEN_ID, block_tokens=5_000)
    actual_df = counts_df.join(index_df, ["file", "ordinal"], "full").select(
        "doc_id", "tokens"
    )
    assert_same_rows(
        actual_df.collect(), [(doc_id, len(plain_ids(text))) for doc_id, text in rows]
    )


def test_empty_input_returns_no_counts(spark, tmp_path, vocabulary):
    folder = str(tmp_path / "tokens")
    assert write_token_files(
        create_documents_df(spark, []), folder, vocabulary, SEPARATOR_TOKEN_ID
    ).isEmpty()
    assert count_tokens(spark, folder, SEPARATOR_TOKEN_ID).isEmpty()


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "torn").write_bytes(b"abc")
    with pytest.raises(Exception, match="torn does not consist of 2-byte ids"):
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID)


def test_rejects_separator_that_occurs_in_text(spark, tmp_path, vocabulary):
    with pytest.raises(Exception, match="also occurs inside a text"):
        write_token_files(
            create_documents_df(spark, [(1, "Stop!")]),
            str(tmp_path),
            vocabulary,
            separator=0,
        )
