"""Cumulative-link regression on sparse binary features.

A single weight vector scores each row, and ordered thresholds map the score to grades:
``P(grade above the j-th) = sigmoid(score - threshold[j])``. An L1 penalty keeps the weights sparse.
Features that are individually predictive of the grade are penalised less, to avoid overfitting to rare words.

Based on McCullagh, "Regression Models for Ordinal Data" (1980), and fitted as in Andrew and Gao,
"Scalable Training of L1-Regularized Log-Linear Models" (2007).
"""

from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# A small L2 penalty on all parameters makes the optimum unique and finite.
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the sorted training ``grades``, the ``thresholds`` between them and the non-zero ``weights``."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: dict[int, float]

    @classmethod
    def fit(
        cls, features: Sequence[np.ndarray], ratings: np.ndarray, penalty: float
    ) -> "OrdinalModel":
        """Fit a model to each row's distinct feature ids and rating. Skips fitting with fewer than two grades."""
        grades, ranks = np.unique(ratings, return_inverse=True)
        if len(grades) < 2:
            return cls(tuple(grades.tolist()), (), {})
        selected_ids, penalties = _select_features(features, ranks, penalty)
        row_indices, col_indices = _sparse_feature_indices(features, selected_ids)
        n_thresholds = len(grades) - 1

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = np.bincount(
                row_indices, params[n_thresholds:][col_indices], len(features)
            )
            loss, score_grad, threshold_param_grad = _cumulative_loss(
                scores, params[:n_thresholds], ranks
            )
            gradient = np.concatenate(
                [
                    threshold_param_grad,
                    np.bincount(
                        col_indices, score_grad[row_indices], len(selected_ids)
                    ),
                ]
            )
            return (
                loss + RIDGE_PENALTY * params @ params / 2,
                gradient + RIDGE_PENALTY * params,
            )

        fitted_params = minimise_with_l1(
            objective, np.concatenate([np.zeros(n_thresholds), penalties])
        )
        nonzero_indices = np.flatnonzero(fitted_params[n_thresholds:])
        weights = dict(
            zip(
                selected_ids[nonzero_indices].tolist(),
                fitted_params[n_thresholds:][nonzero_indices].tolist(),
            )
        )
        return cls(
            tuple(grades.tolist()),
            tuple(_to_ordered_thresholds(fitted_params[:n_thresholds]).tolist()),
            weights,
        )

    def score(self, features: Collection[int]) -> float:
        return sum(
            self.weights[feature] for feature in sorted(self.weights.keys() & features)
        )


def _select_features(
    features: Sequence[np.ndarray], ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature ids in ascending order, and the L1 penalty for each.

    Each feature is scored by the G statistic of its presence against the grades. Its penalty is ``penalty``
    when the statistic equals the maximum expected by chance across this many features, and higher when it
    is lower. Each row contributes less than 1 to a weight's gradient, so a feature whose row count does not
    exceed its penalty would stay at zero. Such features are dropped, as are those that occur in only one row.
    """
    feature_ids = np.unique(np.concatenate(features))
    grade_counts = np.bincount(ranks)
    feature_counts = np.zeros((len(grade_counts), len(feature_ids)), np.int32)
    for row, rank in zip(features, ranks):
        feature_counts[rank, np.searchsorted(feature_ids, row)] += 1
    in_multiple_rows = feature_counts.sum(axis=0) > 1
    feature_ids = feature_ids[in_multiple_rows]
    feature_counts = feature_counts[:, in_multiple_rows]

    observed = np.stack([feature_counts, grade_counts[:, None] - feature_counts])
    expected = (
        observed.sum(axis=1, keepdims=True) * (grade_counts / len(ranks))[:, None]
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistics = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    penalties = penalty * np.sqrt(
        2 * np.log1p(len(feature_ids)) / np.maximum(g_statistics, 1e-6)
    )
    is_selected = feature_counts.sum(axis=0) > penalties
    return feature_ids[is_selected], penalties[is_selected]


def _sparse_feature_indices(
    features: Sequence[np.ndarray], selected_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices (COO format) of every occurrence of a selected feature."""
    col_indices = []
    for row in features:
        positions = np.searchsorted(selected_ids, row)
        col_indices.append(
            positions[positions < np.searchsorted(selected_ids, row, "right")]
        )
    return np.repeat(
        np.arange(len(col_indices)), list(map(len, col_indices))
    ), np.concatenate(col_indices)


def _to_ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to increasing thresholds by adding positive (softplus) increments to the first."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.logaddexp(0, threshold_params[1:])])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _cumulative_loss(
    scores: np.ndarray, threshold_params: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and threshold parameters.

    A grade's probability is a difference of two sigmoids, rewritten as a product to avoid catastrophic cancellation.
    """
    bounds = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(threshold_params), [np.inf]]
    )
    lower_margin = scores - bounds[ranks]
    upper_margin = bounds[ranks + 1] - scores
    width = np.clip(np.diff(bounds), 1e-12, 500)[ranks]
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-width))
    )

    lower_grad = _sigmoid(-lower_margin) + 1 / np.expm1(width)
    upper_grad = -_sigmoid(-upper_margin) - 1 / np.expm1(width)
    threshold_grad = (
        np.bincount(ranks, lower_grad, len(bounds))
        + np.bincount(ranks + 1, upper_grad, len(bounds))
    )[1:-1]
    threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
        [[1], _sigmoid(threshold_params[1:])]
    )
    return loss.sum(), -lower_grad - upper_grad, threshold_param_grad


def minimise_with_l1(
    objective: Objective, penalties: np.ndarray, tolerance: float = 1e-3
) -> np.ndarray:
    """Run OWL-QN from zero until the relative cost reduction over ten iterations is within ``tolerance``."""
    params = np.zeros(len(penalties))
    cost, gradient = objective(params)
    costs = deque([np.inf, cost], maxlen=11)
    history = deque(maxlen=10)
    while costs[0] - cost > tolerance * cost:
        soft_thresholded = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            params == 0, soft_thresholded, gradient + penalties * np.sign(params)
        )
        free_indices = np.flatnonzero((params != 0) | (pseudo_gradient != 0))
        direction = np.zeros(len(params))
        direction[free_indices] = -_apply_inverse_hessian(
            pseudo_gradient[free_indices],
            [(s[free_indices], y[free_indices]) for s, y in history],
        )
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        for step_size in 0.5 ** np.arange(40):
            trial_params = params + step_size * direction
            trial_params[(trial_params * orthant <= 0) & (penalties > 0)] = 0
            smooth_cost, trial_gradient = objective(trial_params)
            trial_cost = smooth_cost + penalties @ np.abs(trial_params)
            if trial_cost < cost + 1e-4 * min(
                pseudo_gradient @ (trial_params - params), 0
            ):
                break
        else:
            return params
        history.append((trial_params - params, trial_gradient - gradient))
        params = trial_params
        cost = trial_cost
        gradient = trial_gradient
        costs.append(cost)
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent parameter updates ``s`` and gradient differences ``y``."""
    history = [(s, y) for s, y in history if s @ y > 0]
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for s, y in reversed(history):
        alphas.append(s @ vector / (s @ y))
        vector = vector - alphas[-1] * y
    s, y = history[-1]
    vector = vector * (s @ y / (y @ y))
    for (s, y), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - y @ vector / (s @ y)) * s
    return vector
