from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from kerbline.llm.tokenising import DEFAULT_TOKENIZER, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a whole text to token ids using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
