"""Cumulative-link (proportional odds) regression on sparse features.

A single score ``w @ x`` is compared with increasing thresholds: the probability of a grade above
``k`` is ``sigmoid(w @ x - thresholds[k])``. All grades share the same weights (McCullagh, 1980).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerlake.llm.lbfgs import minimize

_MAX_STEPS = 300
_TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """A sparse matrix with ``n_rows`` rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.features], self.n_rows)


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model over ``len(thresholds) + 1`` zero-based grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, examples: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and every grade ``k`` except the last."""
        return _sigmoid(examples.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    examples: SparseRows,
    grades: np.ndarray,
    n_features: int,
    n_grades: int,
    ridge: float,
) -> OrdinalModel:
    """Fit a model by maximum likelihood with a ridge (L2) penalty on the weights.

    A few featureless pseudo-observations keep the thresholds of unseen grades finite. Most have
    grade 0, so a model trained on no examples predicts grade 0.
    """
    pseudo_grades = np.concatenate([np.arange(n_grades), np.zeros(n_grades, int)])
    grades = np.concatenate([grades, pseudo_grades])
    examples = examples._replace(n_rows=len(grades))

    def build_model(params: np.ndarray) -> OrdinalModel:
        """Unpack a vector of weights, the first threshold and log gaps between thresholds."""
        weights, first_threshold, log_gaps = np.split(
            params, [n_features, n_features + 1]
        )
        return OrdinalModel(weights, np.cumsum([*first_threshold, *np.exp(log_gaps)]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        cutpoints = np.array([-np.inf, *model.thresholds, np.inf])
        scores = examples.times(model.weights)
        low = cutpoints[grades] - scores
        high = cutpoints[grades + 1] - scores
        # Split sigmoid(high) - sigmoid(low) into three factors for numerical stability.
        losses = (
            np.logaddexp(0, -high)
            + np.logaddexp(0, low)
            - np.log(-np.expm1(low - high))
        )
        grad_gap = 1 / np.expm1(high - low)
        grad_low = _sigmoid(low) + grad_gap
        grad_high = -_sigmoid(-high) - grad_gap
        grad_entries = examples.values * (grad_low + grad_high)[examples.rows]
        grad_weights = ridge * model.weights - np.bincount(
            examples.features, grad_entries, n_features
        )
        grad_thresholds = (
            np.bincount(grades, grad_low)[1:] + np.bincount(grades, grad_high)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.diff(model.thresholds),
        ]
        penalty = ridge * (model.weights @ model.weights) / 2
        return losses.sum() + penalty, np.concatenate(
            [grad_weights, grad_threshold_params]
        )

    initial_params = np.zeros(n_features + n_grades - 1)
    return build_model(minimize(objective, initial_params, _MAX_STEPS, _TOLERANCE))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
