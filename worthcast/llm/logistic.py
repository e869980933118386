"""Logistic regression on a bounded sample with a custom quadratic penalty, which MLlib does not support."""

from typing import NamedTuple

import numpy as np

_NEW_PER_SWEEP = 16
_CONVERGENCE_TOLERANCE = 1e-3


class Entries(NamedTuple):
    """The non-zero entries of a sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def minus(self, other: "Entries") -> "Entries":
        """Subtract ``other`` and return the non-zero entries, sorted by row."""
        packed_keys = np.concatenate(
            [self.rows << 32 | self.columns, other.rows << 32 | other.columns]
        )
        unique_keys, inverse = np.unique(packed_keys, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, -other.values])
        ).astype(float)
        return Entries(
            unique_keys[values != 0] >> 32,
            unique_keys[values != 0] & 2**32 - 1,
            values[values != 0],
        )

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        splits = np.searchsorted(self.columns[order], np.arange(1, n_columns))
        return list(
            zip(
                np.split(self.rows[order], splits),
                np.split(self.values[order], splits),
                strict=True,
            )
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_sparse_logistic(
    design: Entries,
    labels: np.ndarray,
    n_features: int,
    penalty: Entries,
    lasso: float,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Return the weights w >= 0 and the bias that minimise log loss + lasso * sum(w) + (ridge * w'w + w'Pw) / 2.

    Coordinate descent runs on an active set, which gains the features with the highest estimated gain each time it
    converges. The bias is smoothed with one pseudo-observation labelled 0.25, so it stays finite for any labels.
    """
    design_columns, penalty_columns = design.by_column(n_features), penalty.by_column(
        n_features
    )
    scales = (
        np.bincount(design.columns, np.square(design.values), n_features) / 4 + ridge
    )
    weights, bias = np.zeros(n_features), float(
        np.log((labels.sum() + 0.25) / ((1 - labels).sum() + 0.75))
    )
    log_odds, is_active = np.full(len(labels), bias), np.zeros(n_features, bool)

    def run_sweep(feature_indices: np.ndarray) -> float:
        """Take a clipped Newton step on each given weight and the bias, and return the expected objective decrease."""
        nonlocal bias, log_odds
        expected_decrease = 0.0
        for column in feature_indices:
            (rows, values), (penalty_rows, penalty_values) = (
                design_columns[column],
                penalty_columns[column],
            )
            probs = sigmoid(log_odds[rows])
            gradient = (
                (probs - labels[rows]) @ values
                + lasso
                + ridge * weights[column]
                + weights[penalty_rows] @ penalty_values
            )
            curvature = (
                probs * (1 - probs) @ np.square(values)
                + ridge
                + penalty_values[penalty_rows == column].sum()
            )
            max_step = 1 / values.max(initial=1e-3)
            step = min(
                max(-gradient / curvature, -max_step, -weights[column]), max_step
            )
            weights[column] += step
            log_odds[rows] += step * values
            expected_decrease -= step * gradient
        probs = sigmoid(np.append(log_odds, bias))
        gradient = probs.sum() - labels.sum() - 0.25
        step = float(np.clip(-gradient / (probs @ (1 - probs)), -1, 1))
        bias, log_odds = bias + step, log_odds + step
        return expected_decrease - step * gradient

    while True:
        gradients = (
            np.bincount(
                design.columns,
                (sigmoid(log_odds) - labels)[design.rows] * design.values,
                n_features,
            )
            + lasso
        )
        gradients += np.bincount(
            penalty.columns, weights[penalty.rows] * penalty.values, n_features
        )
        candidates = np.flatnonzero(~is_active & (gradients < 0))
        if not len(candidates):
            return weights, bias
        gains = np.square(gradients[candidates]) / scales[candidates]
        is_active[
            candidates[
                np.argsort(-gains, kind="stable")[
                    : max(_NEW_PER_SWEEP, is_active.sum() // 2)
                ]
            ]
        ] = True
        while run_sweep(np.flatnonzero(is_active)) > _CONVERGENCE_TOLERANCE:
            while run_sweep(np.flatnonzero(weights)) > _CONVERGENCE_TOLERANCE:
                pass
