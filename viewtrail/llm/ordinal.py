"""Cumulative-link ordinal regression on sparse binary features.

Follows McCullagh, "Regression Models for Ordinal Data" (1980): P(grade > k) is
sigmoid(dot(w, x) - threshold[k]), with one weight vector w shared by all the ascending thresholds.
"""

from dataclasses import dataclass

import numpy as np

TOLERANCE = 1e-4


@dataclass(frozen=True)
class Examples:
    """Training examples with binary features in sparse coordinate (COO) format.

    Example `rows[n]` has feature `columns[n]`. `counts` is the number of texts each represents.
    """

    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray
    counts: np.ndarray
    n_features: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` over each example's features."""
        return np.bincount(self.rows, weights[self.columns], len(self.grades))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the examples' `values` per feature, weighted by `counts`."""
        return np.bincount(
            self.columns, (values * self.counts)[self.rows], self.n_features
        )


def fit_ordinal(
    examples: Examples, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the non-negative weights and the thresholds by penalised maximum likelihood.

    There is one threshold between each pair of adjacent observed grades. The problem is convex, and
    accelerated projected gradient descent runs until no parameter moves by more than `TOLERANCE`.
    """
    _, ranks = np.unique(examples.grades, return_inverse=True)
    counts = np.bincount(ranks, examples.counts)
    if len(counts) < 2:
        return np.zeros(examples.n_features), np.zeros(0)
    n_features = examples.n_features
    n_below = np.cumsum(counts)[:-1]
    params = np.concatenate(
        [np.zeros(n_features), np.log(n_below / (counts.sum() - n_below))]
    )
    lower_bounds = np.where(np.arange(len(params)) < n_features, 0, -np.inf)
    # Scale steps by the number of texts a parameter affects, so rare features converge as quickly.
    scale = np.concatenate(
        [examples.totals(1) + ridge + 1, np.minimum(counts[:-1], counts[1:])]
    )

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights = x[:n_features]
        loss, gradient = negative_log_likelihood(
            examples, ranks, weights, x[n_features:]
        )
        gradient[:n_features] += lasso + ridge * weights
        return loss + lasso * weights.sum() + ridge * weights @ weights / 2, gradient

    lookahead = params
    momentum_steps = 0
    step_size = 1.0
    while True:
        loss, gradient = objective(lookahead)
        while True:
            delta = (
                np.maximum(lookahead - step_size * gradient / scale, lower_bounds)
                - lookahead
            )
            loss_bound = loss + gradient @ delta + scale @ delta**2 / (2 * step_size)
            if objective(lookahead + delta)[0] <= loss_bound + 1e-12 * abs(loss):
                break
            step_size /= 2
        prev_params, params = params, lookahead + delta
        if np.abs(delta).max() <= TOLERANCE * step_size:
            return params[:n_features], params[n_features:]
        momentum_steps = (
            momentum_steps + 1 if (scale * delta) @ (params - prev_params) > 0 else 0
        )
        lookahead = params + momentum_steps / (momentum_steps + 3) * (
            params - prev_params
        )
        if np.any(np.diff(lookahead[n_features:]) <= 0):
            lookahead, momentum_steps = params, 0


def negative_log_likelihood(
    examples: Examples, ranks: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss for the grade `ranks` and its gradient (weights first, then thresholds)."""
    if np.any(np.diff(thresholds) <= 0):
        return np.inf, np.zeros(len(weights) + len(thresholds))
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = examples.scores(weights)
    lower = bounds[ranks] - scores
    upper = bounds[ranks + 1] - scores
    # To avoid catastrophic cancellation, compute sigmoid(upper) - sigmoid(lower) as
    # sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)).
    upper_loss = np.logaddexp(0, -upper)
    lower_loss = np.logaddexp(0, lower)
    gap_factor = -np.expm1(lower - upper)
    grad_upper = np.expm1(-upper_loss) - (1 - gap_factor) / gap_factor
    grad_lower = -np.expm1(-lower_loss) + (1 - gap_factor) / gap_factor
    grad_bounds = np.bincount(ranks, grad_lower * examples.counts, len(bounds))
    grad_bounds += np.bincount(ranks + 1, grad_upper * examples.counts, len(bounds))
    loss = examples.counts @ (upper_loss + lower_loss - np.log(gap_factor))
    return loss, np.concatenate(
        [examples.totals(-grad_upper - grad_lower), grad_bounds[1:-1]]
    )
