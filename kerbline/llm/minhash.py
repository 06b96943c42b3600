"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np

from kerbline.llm.arrays import mix64, lengths_to_offsets, concat_ranges, hash_slices
from kerbline.llm.words import TokenizedTexts

# Signatures store 16 bits of each minimum. Collisions can only prevent a pair from being pruned.
SIGNATURE_DTYPE = np.dtype("<u2")

_VALUES_PER_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for near-duplicate detection.

    Two texts are similar if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. A pair is a candidate if its signatures match on any of ``bands``
    bands of ``band_values`` values. It is pruned once its probability of reaching the threshold
    falls below ``tolerance``. With the defaults, the false negative rate for pairs exactly at the
    threshold is about five in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    @property
    def values(self) -> int:
        return self.bands * self.band_values


def hash_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and shingle hashes. A text shorter than a shingle counts as one."""
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - shingle_size + 1, 1)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_size), counts)
    return lengths_to_offsets(counts), hash_slices(words.hashes, starts, ends)


def compute_signatures(
    offsets: np.ndarray, hashes: np.ndarray, num_perm: int
) -> np.ndarray:
    """Compute one row of ``num_perm`` MinHash values per text from its shingle hashes."""
    low = hashes.astype(np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    minima = np.empty((len(offsets) - 1, num_perm), SIGNATURE_DTYPE)
    permuted = np.empty_like(low)
    for column, factor in enumerate(factors):
        np.multiply(low, factor, out=permuted)
        permuted += high
        minima[:, column] = np.minimum.reduceat(permuted, offsets[:-1])
    return minima


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping pairs that are unlikely to reach the threshold."""
    match_counts = np.zeros(len(left), np.int64)
    for start in range(0, similarity.values, _VALUES_PER_STEP):
        chunk = signatures[:, start : start + _VALUES_PER_STEP]
        match_counts += np.count_nonzero(chunk[left] == chunk[right], axis=1)
        is_candidate = match_counts >= fewest_agreements(
            start + chunk.shape[1], similarity
        )
        left = left[is_candidate]
        right = right[is_candidate]
        match_counts = match_counts[is_candidate]
    return left, right


@cache
def fewest_agreements(compared: int, similarity: SimilarityConfig) -> int:
    """Return the minimum number of matches among ``compared`` values needed to avoid pruning.

    Under a uniform prior, m matches among n give the posterior Beta(m + 1, n - m + 1). Its mass
    above t equals the probability of at most m successes in n + 1 trials of probability t.
    """
    t, trials = similarity.threshold, compared + 1
    pmf = (
        math.comb(trials, m) * t**m * (1 - t) ** (trials - m) for m in range(compared)
    )
    return sum(posterior < similarity.tolerance for posterior in accumulate(pmf))


def first_shared_band(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return the index of each pair's first matching band, or -1 if there is none."""
    matches = signatures[left] == signatures[right]
    band_matches = matches.reshape(
        len(left), similarity.bands, similarity.band_values
    ).all(axis=2)
    return np.where(band_matches.any(axis=1), band_matches.argmax(axis=1), -1)


def jaccard(query: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Compute the exact Jaccard similarity of a sorted, non-empty set to each of ``others``."""
    sizes = np.array([len(other) for other in others])
    members = np.concatenate(others)
    is_shared = query.take(np.searchsorted(query, members), mode="clip") == members
    intersection_sizes = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return intersection_sizes / (len(query) + sizes - intersection_sizes)
