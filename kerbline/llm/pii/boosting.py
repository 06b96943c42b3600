"""Gradient-boosted trees over a few small integer features, compiled to a single SQL expression.

Spark ML's trees score through a UDF and need one row per candidate. A SQL expression can score a
text's candidates within its row, without exploding them.
"""

from __future__ import annotations

import numpy as np

from kerbline.llm.arrays import sigmoid

_NUM_TREES = 40
_MAX_DEPTH = 4
_LEARNING_RATE = 0.4
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.1


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray, features_sql: str
) -> tuple[str, np.ndarray]:
    """Minimise the log loss on the rows in ``train_mask`` by Newton boosting.

    Return the margin as a SQL expression over the array ``features_sql``, and its value for every
    row, including held-out rows.
    """
    trees, margins = [], np.zeros(len(labels))
    for _ in range(_NUM_TREES):
        probs = sigmoid(margins)
        residuals = (labels - probs) * train_mask
        hessians = probs * (1 - probs) * train_mask
        tree, values = _grow_tree(
            features, residuals, hessians, _MAX_DEPTH, features_sql
        )
        trees.append(tree)
        margins += values
    return " + ".join(trees), margins


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    features_sql: str,
) -> tuple[str, np.ndarray]:
    split = _find_best_split(features, residuals, hessians) if depth else None
    if split is None:
        leaf_value = round(
            _LEARNING_RATE * residuals.sum() / (hessians.sum() + _L2_PENALTY), 6
        )
        return f"{leaf_value:.6f}D", np.full(len(residuals), leaf_value)
    column, threshold = split
    is_left = features[:, column] <= threshold
    values = np.zeros(len(residuals))
    branches = []
    for mask in (is_left, ~is_left):
        branch, values[mask] = _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, features_sql
        )
        branches.append(branch)
    return f"if({features_sql}[{column}] <= {threshold}, {', '.join(branches)})", values


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    best_split, best_gain = None, _MIN_SPLIT_GAIN
    for column, values in enumerate(features.T):
        cum_residual = np.cumsum(np.bincount(values, residuals, 1))
        cum_hessian = np.cumsum(np.bincount(values, hessians, 1))
        scores = cum_residual**2 / (cum_hessian + _L2_PENALTY)
        scores += (cum_residual[-1] - cum_residual) ** 2 / (
            cum_hessian[-1] - cum_hessian + _L2_PENALTY
        )
        if scores.max() - scores[-1] > best_gain:
            best_split = (column, int(scores.argmax()))
            best_gain = scores.max() - scores[-1]
    return best_split


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999)."""
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
