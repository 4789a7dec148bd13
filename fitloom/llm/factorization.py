"""A second-order factorization machine (Rendle, 2010) over sparse binary features, trained with logistic loss."""

import warnings
from dataclasses import dataclass

import numpy as np

from fitloom.llm.blocks import parent_indices

_L1_SMOOTHING = 0.05
_CONVERGENCE_WINDOW = 20


@dataclass(frozen=True)
class FeatureSets:
    """A ragged array of the distinct feature indices of each example."""

    features: np.ndarray
    offsets: np.ndarray

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum the rows of ``values`` indexed by each example's features."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros((len(self.offsets) - 1, *values.shape[1:]))
        sums[non_empty] = np.add.reduceat(
            values[self.features], self.offsets[non_empty]
        )
        return sums

    @property
    def pair_scales(self) -> np.ndarray:
        """Per-example scales that reduce the pairwise term's quadratic growth in set size to match the linear term."""
        return 1 / np.maximum(np.diff(self.offsets) - 1, 1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a weight and a latent vector per feature. Pairwise interactions are dot products of the vectors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, feature_sets: FeatureSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's log-odds and factor sums. Computes all interactions in time linear in the set size."""
        factor_sums = feature_sets.sum(self.factors)
        interactions = (
            np.square(factor_sums).sum(axis=1)
            - feature_sets.sum(np.square(self.factors).sum(axis=1))
        ) / 2
        return (
            self.bias
            + feature_sets.sum(self.weights)
            + feature_sets.pair_scales * interactions,
            factor_sums,
        )

    def probabilities(self, feature_sets: FeatureSets) -> np.ndarray:
        """Return the probability of label 1 for each example."""
        return _sigmoid(self.logits(feature_sets)[0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_machine(
    feature_sets: FeatureSets,
    positives: np.ndarray,
    negatives: np.ndarray,
    n_features: int,
    n_factors: int,
    l1: float,
    l2: float,
    tolerance: float = 1e-4,
    max_steps: int = 5000,
) -> FactorizationMachine:
    """Fit a model by minimizing log loss. ``positives`` and ``negatives`` are per-example counts of labels 1 and 0.

    Applies a smoothed ``l1`` penalty to the weights and an ``l2`` penalty to the factors. Rprop (Riedmiller and Braun,
    1993) adapts the step size per parameter, so rare features are learned as fast as common ones. Stops once the cost
    converges within ``tolerance``, and warns if it has not converged after ``max_steps``.
    """
    example_indices = parent_indices(feature_sets.offsets)
    scales = feature_sets.pair_scales

    def unpack_model(params: np.ndarray) -> FactorizationMachine:
        factors = params[1 + n_features :].reshape(n_features, n_factors)
        return FactorizationMachine(
            float(params[0]), params[1 : 1 + n_features], factors
        )

    def sum_by_feature(per_example: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_sets.features, per_example[example_indices], n_features
        )

    def compute_cost_and_gradient(
        model: FactorizationMachine,
    ) -> tuple[float, np.ndarray]:
        logits, factor_sums = model.logits(feature_sets)
        errors = (positives + negatives) * _sigmoid(logits) - positives
        magnitudes = np.hypot(model.weights, _L1_SMOOTHING)
        loss = positives @ np.logaddexp(0, -logits) + negatives @ np.logaddexp(
            0, logits
        )
        penalty = (
            l1 * (magnitudes - _L1_SMOOTHING).sum()
            + l2 * np.square(model.factors).sum() / 2
        )
        factor_grads = model.factors * (l2 - sum_by_feature(errors * scales))[:, None]
        for factor in range(n_factors):
            factor_grads[:, factor] += sum_by_feature(
                errors * scales * factor_sums[:, factor]
            )
        weight_grads = sum_by_feature(errors) + l1 * model.weights / magnitudes
        return loss + penalty, np.concatenate(
            [[errors.sum()], weight_grads, factor_grads.ravel()]
        )

    params = np.concatenate(
        [
            np.zeros(1 + n_features),
            np.random.default_rng(0).normal(0, 0.1, n_features * n_factors),
        ]
    )
    step_sizes = np.full(len(params), 0.02)
    prev_signs = np.zeros(len(params))
    costs = []
    for _ in range(max_steps):
        cost, gradient = compute_cost_and_gradient(unpack_model(params))
        costs.append(cost)
        if (
            len(costs) >= _CONVERGENCE_WINDOW
            and np.ptp(costs[-_CONVERGENCE_WINDOW:])
            <= tolerance * _CONVERGENCE_WINDOW * cost
        ):
            return unpack_model(params)
        sign_products = np.sign(gradient) * prev_signs
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_products > 0, sign_products < 0], [1.2, 0.5], 1.0),
            1e-7,
            0.5,
        )
        prev_signs = np.where(sign_products < 0, 0, np.sign(gradient))
        params = params - step_sizes * prev_signs
    warnings.warn(
        f"The factorization machine had not settled after {max_steps} steps.",
        RuntimeWarning,
        stacklevel=2,
    )
    return unpack_model(params)
