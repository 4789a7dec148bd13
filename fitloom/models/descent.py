"""Gradient descent with per-step history, for loss curves, perceptrons and early stopping."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fitloom.functions.losses import LOG_EPSILON
from fitloom.models.linear import LinearFit
from fitloom.models.numerics import sigmoid, softmax
from fitloom.operators.moments import Moments
from fitloom.runtime.frames import ColumnOrName, column
from fitloom.runtime.shards import (
    cached_shards,
    min_rows_per_linear_shard,
    choose_shard_count,
)

UPDATE_RULES = ("plain", "momentum", "nesterov", "adagrad", "rmsprop", "adam")


@dataclass
class Optimizer:
    """A stateful optimizer that applies one of the ``UPDATE_RULES``.

    The learning rate decays by a factor of ``decay`` over every ``decay_steps`` steps, unless ``schedule`` supplies it
    from the one-based step number. ``clip`` clips the gradient element-wise.
    """

    rule: str = "plain"
    rate: float = 0.01
    decay: float = 1.0
    decay_steps: int = 1
    clip: float | None = None
    schedule: Callable[[int], float] | None = None
    steps_taken: int = 0
    velocity: np.ndarray | float = 0.0
    squares: np.ndarray | float = 0.0

    def __post_init__(self):
        if self.rule not in UPDATE_RULES:
            raise ValueError(f"Unknown update rule: {self.rule!r}")

    def step(
        self, weights: np.ndarray, gradient_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Take one optimisation step and return the updated weights."""
        learning_rate = self.rate * self.decay ** (self.steps_taken / self.decay_steps)
        self.steps_taken += 1
        learning_rate = (
            self.schedule(self.steps_taken) if self.schedule else learning_rate
        )
        gradient = gradient_fn(
            weights + 0.9 * self.velocity if self.rule == "nesterov" else weights
        )
        if self.clip is not None:
            gradient = np.clip(gradient, -self.clip, self.clip)
        if self.rule == "plain":
            return weights - learning_rate * gradient
        if self.rule in ("momentum", "nesterov"):
            self.velocity = 0.9 * self.velocity - learning_rate * gradient
            return weights + self.velocity
        if self.rule == "adam":
            self.velocity = 0.9 * self.velocity + 0.1 * gradient
            self.squares = 0.999 * self.squares + 0.001 * gradient**2
            rms = np.sqrt(self.squares / (1 - 0.999**self.steps_taken) + 1e-8)
            return (
                weights
                - learning_rate / (1 - 0.9**self.steps_taken) * self.velocity / rms
            )
        self.squares = (
            self.squares + gradient**2
            if self.rule == "adagrad"
            else 0.9 * self.squares + 0.1 * gradient**2
        )
        return weights - learning_rate * gradient / np.sqrt(self.squares + 1e-10)


def _squared_error_gradient(moments: Moments, weights: np.ndarray) -> np.ndarray:
    error_weights = np.append(weights[:-1], -1.0)
    mean_error = error_weights @ moments.mean + weights[-1]
    return 2 * np.append(
        moments.covariance(ddof=0)[:-1] @ error_weights
        + moments.mean[:-1] * mean_error,
        mean_error,
    )


def batch_descent(
    batches: Sequence[Moments | None], n_features: int, optimizer: Optimizer
) -> Iterator[LinearFit]:
    """Yield the initial fit, then the fit after one MSE gradient step per batch. Empty batches leave it unchanged.

    The MSE gradient depends on the rows only through their moments, so any number of steps needs just one pass.
    """
    weights = np.zeros(n_features + 1)
    yield LinearFit(weights[:-1], 0.0)
    for moments in batches:
        if moments:
            weights = optimizer.step(weights, partial(_squared_error_gradient, moments))
        else:
            optimizer.steps_taken += 1
        yield LinearFit(weights[:-1], float(weights[-1]))


def least_squares_descent(
    moments: Moments, optimizer: Optimizer, n_steps: int
) -> Iterator[LinearFit]:
    """Run ``batch_descent`` on the full dataset at every step."""
    return batch_descent([moments] * n_steps, len(moments.mean) - 1, optimizer)


def _perceptron_loss(scores, labels):
    misclassified = (2 * labels - 1) * scores <= 0
    return misclassified, misclassified * (1 - 2 * labels)


def _hinge_loss(scores, labels):
    losses = np.maximum(1 - (2 * labels - 1) * scores, 0)
    return losses, (losses > 0) * (1 - 2 * labels)


# Per-row loss and its gradient with respect to the score. Class labels are 0 or 1; the perceptron loss counts errors.
ROW_LOSSES = {
    "squared": lambda scores, labels: ((scores - labels) ** 2, 2 * (scores - labels)),
    "logistic": lambda scores, labels: (
        np.logaddexp(0, scores) - labels * scores,
        sigmoid(scores) - labels,
    ),
    "hinge": _hinge_loss,
    "perceptron": _perceptron_loss,
}


def _cached_examples(df: DataFrame, width: int, **columns: ColumnOrName):
    rows = df.select(*(column(value).alias(name) for name, value in columns.items()))
    return cached_shards(
        rows,
        choose_shard_count(rows, rows.count(), width, min_rows_per_linear_shard(width)),
    )


def linear_descent(
    df: DataFrame,
    features: ColumnOrName,
    label: str,
    n_features: int,
    loss: str,
    optimizer: Optimizer,
    n_steps: int,
    l1=0.0,
    l2=0.0,
) -> list[tuple[LinearFit, float]]:
    """Minimise the mean of one of the ``ROW_LOSSES`` by gradient descent from zero weights, with one pass per step.

    Returns the updated fit and the total loss evaluated during each step, or an empty list if ``df`` is empty.
    """
    loss_fn = ROW_LOSSES[loss]
    losses = []
    history = []
    with _cached_examples(df, n_features, features=features, label=label) as shards:

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            def summarise(block):
                row_losses, score_gradients = loss_fn(
                    block["features"] @ weights[:-1] + weights[-1], block["label"]
                )
                return row_losses.sum(), np.append(
                    score_gradients @ block["features"], score_gradients.sum()
                )

            total_loss, gradient = shards.sum_slices(summarise)
            losses.append(float(total_loss))
            return gradient / n_rows + np.append(
                l1 * np.sign(weights[:-1]) + l2 * weights[:-1], 0.0
            )

        n_rows, weights = shards.sum(lambda block: len(block["label"])), np.zeros(
            n_features + 1
        )
        for _ in range(n_steps if n_rows else 0):
            weights = optimizer.step(weights, compute_gradient)
            history.append((LinearFit(weights[:-1], float(weights[-1])), losses[-1]))
    return history


@dataclass(frozen=True)
class SoftmaxDescent:
    """Softmax regression with early stopping at the first step that does not improve the validation loss.

    The loss is the mean cross-entropy plus ``penalty / 2`` times the squared weights. Weights are a features-by-classes
    matrix, with the unpenalised bias as the last row. Features are divided by ``divisor``.
    """

    width: int
    n_classes: int
    rate: float = 0.1
    penalty: float = 0.1
    max_steps: int = 100
    divisor: float = 1.0

    def _measure(self, weights: np.ndarray, block) -> tuple:
        features = block["features"].astype(float)
        labels = block["label"]
        is_validation = block["validates"]
        errors = softmax(features @ (weights[:-1] / self.divisor) + weights[-1])
        label_indices = np.arange(len(features)), labels
        losses = np.bincount(
            is_validation, -np.log(errors[label_indices] + LOG_EPSILON), minlength=2
        )
        errors[label_indices] -= 1
        errors[is_validation] = 0
        gradient = np.vstack([features.T @ errors / self.divisor, errors.sum(axis=0)])
        return np.bincount(is_validation, minlength=2), losses, gradient

    def run(
        self,
        df: DataFrame,
        features: str,
        label: str,
        validates: ColumnOrName,
        start: np.ndarray | None = None,
    ):
        """Return the best weights and each step's training and validation loss. No steps run if either set is empty.

        One pass per step computes both losses for the current weights and the gradient for the next update.
        """
        weights = best_weights = (
            np.zeros((self.width + 1, self.n_classes)) if start is None else start
        )
        history = []
        with _cached_examples(
            df, self.width, features=features, label=label, validates=validates
        ) as shards:
            for step in range(self.max_steps + 1):
                summary = shards.sum_slices(
                    lambda block, weights=weights: self._measure(weights, block)
                )
                if summary is None or not summary[0].all():
                    break
                row_counts, losses, gradient = summary
                if step:
                    history.append(
                        (
                            losses / row_counts
                            + self.penalty / 2 * (weights[:-1] ** 2).sum()
                        ).tolist()
                    )
                    if step > 1 and not history[-1][1] < history[-2][1]:
                        break
                    best_weights = weights
                penalty_gradient = np.vstack(
                    [self.penalty * weights[:-1], np.zeros(self.n_classes)]
                )
                weights = weights - self.rate * (
                    gradient / row_counts[0] + penalty_gradient
                )
        return best_weights, history
