"""Logistic regression on sparse term-presence features, fitted on a bounded sample."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from kerbline.llm.arrays import segment_ids, sigmoid

_MAX_TERMS = 4096
_NUM_SWEEPS = 25
_L2_PENALTY = 0.05
_MIN_STD = 0.01


@dataclass(frozen=True)
class LinearModel:
    """Weights for the vocabulary terms, the intercept and the numeric features."""

    of_terms: np.ndarray
    of_inputs: np.ndarray

    def predict(
        self, offsets: np.ndarray, terms: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        margins = np.bincount(segment_ids(offsets), self.of_terms[terms], len(inputs))
        return sigmoid(margins + self.of_inputs[0] + inputs @ self.of_inputs[1:])


def fit_logistic(
    offsets: np.ndarray,
    terms: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
    vocab_size: int,
) -> LinearModel:
    """Minimise the L2-regularised log loss by coordinate descent with Newton steps.

    Terms associated with the label no more strongly than by chance get zero weight, so a text is
    not flagged for its length alone.
    """
    selected = _select_informative_terms(
        terms, np.repeat(labels, np.diff(offsets)), labels, vocab_size
    )
    positions = np.flatnonzero(np.isin(terms, selected))
    positions = positions[np.argsort(terms[positions])]
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    rows_by_term = np.split(row_indices, np.searchsorted(terms[positions], selected))[
        1:
    ]
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0) + _MIN_STD
    numeric = (1.0, *((inputs - mean) / std).T)
    columns = [
        *((slice(None), x) for x in numeric),
        *((rows, 1.0) for rows in rows_by_term),
    ]

    weights = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    for _ in range(_NUM_SWEEPS):
        for column, (rows, x) in enumerate(columns):
            probs = sigmoid(margins[rows])
            neg_gradient = ((labels[rows] - probs) * x).sum() - _L2_PENALTY * weights[
                column
            ]
            step = min(
                max(
                    neg_gradient / ((probs * (1 - probs) * x * x).sum() + _L2_PENALTY),
                    -1,
                ),
                1,
            )
            weights[column] += step
            margins[rows] += step * x
    intercept, scaled_weights, term_weights = np.split(weights, [1, len(numeric)])
    input_weights = np.append(
        intercept - scaled_weights @ (mean / std), scaled_weights / std
    )
    return LinearModel(
        np.bincount(selected, term_weights, vocab_size).astype(float), input_weights
    )


def _select_informative_terms(
    terms: np.ndarray, in_positive: np.ndarray, labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return sorted ids of the top terms with a log-likelihood ratio above a multiple-testing cutoff."""
    positive_rate = (np.count_nonzero(labels) + 1) / (len(labels) + 2)
    doc_freq = np.bincount(terms, minlength=vocab_size)
    positive_freq = np.bincount(terms[in_positive], minlength=vocab_size)
    llr = sum(
        count * np.log(np.maximum(count, 1) / (np.maximum(doc_freq, 1) * prior))
        for count, prior in (
            (positive_freq, positive_rate),
            (doc_freq - positive_freq, 1 - positive_rate),
        )
    )
    top_terms = np.argsort(-llr, kind="stable")[:_MAX_TERMS]
    return np.sort(top_terms[llr[top_terms] > math.log(vocab_size + 1)])
