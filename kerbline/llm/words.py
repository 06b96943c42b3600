"""Vectorised tokenization into case-folded word hashes, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import mix64, lengths_to_offsets, hash_slices

# Maps an array of single characters to a boolean mask of the word characters.
CharacterClass = Callable[[np.ndarray], np.ndarray]

_NUM_CODE_POINTS = 0x110000
_CASED_CODE_POINTS = 0x20000


def letters(characters: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(characters)


def letters_and_digits(characters: np.ndarray) -> np.ndarray:
    return np.strings.isalnum(characters)


def all_but_space(characters: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(characters)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, stored as flat arrays.

    ``offsets`` delimits each text's tokens. ``starts``, ``ends`` and ``text_starts`` index into
    ``codes``, the concatenated code points of all texts with a newline after each.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    text_starts: np.ndarray


def tokenize_words(texts: pa.Array, made_of: CharacterClass) -> TokenizedTexts:
    """Split texts into maximal runs of ``made_of`` characters, hashed case-insensitively."""
    code_points, text_starts = encode_code_points(texts)
    char_hashes = character_hashes(made_of).take(code_points)
    boundaries = np.flatnonzero(np.diff(char_hashes != 0, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    offsets = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        hash_slices(char_hashes, starts, ends),
        offsets,
        starts,
        ends,
        code_points,
        text_starts,
    )


def encode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the newline-terminated texts and their offsets."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) + 1 for text in strings])


@cache
def character_hashes(made_of: CharacterClass) -> np.ndarray:
    """Build a lookup table of each code point's lowercase hash, or zero if not in ``made_of``."""
    code_points = np.arange(_NUM_CODE_POINTS, dtype="<u4")
    characters = code_points.view("<U1")
    is_word_char = made_of(characters)
    characters[:_CASED_CODE_POINTS] = np.strings.lower(characters[:_CASED_CODE_POINTS])
    return mix64(code_points.astype(np.uint64) + np.uint64(1)) * is_word_char
