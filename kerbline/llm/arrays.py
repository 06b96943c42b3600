"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``, or of one oversized element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_range_pairs(
    starts: np.ndarray, lengths: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode ranges into (range index, value) pairs, in batches of about ``batch_size``."""
    for chunk in slice_by_weight(lengths, batch_size):
        indices = np.repeat(np.arange(chunk.start, chunk.stop), lengths[chunk])
        yield indices, concat_ranges(starts[chunk], lengths[chunk])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, which maps only zero to zero."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each ``values[start:end]``."""
    powers, inverse_powers = _hash_base_powers(len(values).bit_length())
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


@lru_cache(maxsize=4)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
