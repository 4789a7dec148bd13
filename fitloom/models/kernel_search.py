"""Kernel selection for kernel PCA, evaluating all candidate kernels and folds in shared passes over the data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.models import solver
from fitloom.models.base import row_key
from fitloom.models.decomposition import (
    inverse_kernel_map,
    leading_directions,
    fit_multi_output_ridge,
)
from fitloom.models.numerics import N_LANDMARKS, Kernel, KernelMap, append_bias
from fitloom.operators.cells import sample_vectors
from fitloom.operators.moments import Moments
from fitloom.runtime.batches import add, fold, reduce_batches, to_numpy
from fitloom.runtime.frames import column
from fitloom.runtime.shards import Block, Shards, cached_shards, choose_shard_count


class _OutOfFoldProjections:
    """Standardised kernel PCA projections for each (kernel, fold) pair, fitted with that fold held out.

    Models are ordered by kernel, then by fold.
    """

    def __init__(self, rows: DataFrame, mappings: list[KernelMap], keep: int):
        def compute_fold_moments(batch):
            points = to_numpy(batch["features"], float)
            folds = to_numpy(batch["fold"])
            return {
                fold_id: [
                    Moments.of(mapping(points[folds == fold_id]))
                    for mapping in mappings
                ]
                for fold_id in set(folds.tolist())
            }

        fold_moments = reduce_batches(rows, compute_fold_moments) or {}
        if len(fold_moments) < 2:
            raise ValueError("A kernel search needs rows in at least two folds.")
        self.mappings = mappings
        self.folds = sorted(fold_moments)
        self.maps = [[] for _ in mappings]
        self.held_out = np.tile(self.folds, len(mappings))
        for fold_id in self.folds:
            for maps, moments in zip(
                self.maps,
                fold(
                    (fold_moments[other] for other in self.folds if other != fold_id),
                    add,
                ),
            ):
                directions = leading_directions(moments, keep)
                std = np.sqrt(
                    np.diag(
                        directions.T @ moments.covariance(ddof=0) @ directions
                    ).clip(1e-30)
                )
                maps.append((moments.mean, directions / std))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Project the points, returning an array of shape (n_models, n_rows, n_components)."""
        mapped = zip((mapping(points) for mapping in self.mappings), self.maps)
        return np.array(
            [
                (features - mean) @ directions
                for features, maps in mapped
                for mean, directions in maps
            ]
        )


def _count_correct_predictions(
    shards: Shards, held_out: np.ndarray, keep: int
) -> np.ndarray:
    """Fit a logistic regression per model and count its correct predictions on the held-out fold."""
    penalty_mask = np.append(np.ones(keep), 0.0)

    def evaluate(trials: dict) -> dict:
        active_models = list(trials)
        weights = np.array([trial for trial, _ in trials.values()])

        def compute_loss_terms(block: Block):
            inputs = append_bias(block["coordinates"][active_models])
            signs = (2 * block["label"] - 1) * (
                block["fold"] != held_out[active_models, None]
            )
            losses, slopes, curvatures, _ = solver.logistic_loss(
                (inputs @ weights[..., None])[..., 0], signs
            )
            return (
                losses.sum(axis=1),
                (slopes[:, None] @ inputs)[:, 0],
                (inputs * curvatures[..., None]).mT @ inputs,
            )

        losses, gradients, hessians = shards.sum(compute_loss_terms)
        costs = losses + (penalty_mask * weights**2).sum(axis=1) / 2
        gradients = gradients + penalty_mask * weights
        hessians = hessians + np.diag(penalty_mask)
        return dict(
            zip(active_models, map(solver.Evaluation, costs, gradients, hessians))
        )

    solutions, _ = solver.minimise(
        evaluate,
        {model: solver.descent(np.zeros(keep + 1)) for model in range(len(held_out))},
    )
    weights = np.array(list(solutions.values()))

    def count_correct(block: Block) -> np.ndarray:
        predictions = (append_bias(block["coordinates"]) @ weights[..., None])[
            ..., 0
        ] > 0
        return (
            (predictions == block["label"]) & (block["fold"] == held_out[:, None])
        ).sum(axis=1)

    return shards.sum(count_correct)


def _sum_preimage_errors(
    shards: Shards, held_out: np.ndarray, inverses: list[KernelMap]
) -> np.ndarray:
    """Return each model's sum of squared pre-image reconstruction errors on its held-out fold."""

    def compute_training_moments(block: Block) -> dict:
        block_moments = {}
        for model, (inverse, coordinates) in enumerate(
            zip(inverses, block["coordinates"])
        ):
            if (train_mask := block["fold"] != held_out[model]).any():
                block_moments[model] = Moments.of(
                    np.hstack(
                        [
                            inverse(coordinates[train_mask]),
                            block["features"][train_mask],
                        ]
                    )
                )
        return block_moments

    moments = shards.sum(compute_training_moments)
    fits = [
        fit_multi_output_ridge(moments[model], inverse.whitening.shape[1])
        for model, inverse in enumerate(inverses)
    ]

    def sum_squared_errors(block: Block) -> np.ndarray:
        totals = []
        for fold_id, inverse, (weights, intercepts), coordinates in zip(
            held_out, inverses, fits, block["coordinates"]
        ):
            mask = block["fold"] == fold_id
            totals.append(
                (
                    (
                        inverse(coordinates[mask]) @ weights
                        + intercepts
                        - block["features"][mask]
                    )
                    ** 2
                ).sum()
            )
        return np.array(totals)

    return shards.sum(sum_squared_errors)


def score_kernels(
    df: DataFrame,
    key: str,
    features: str,
    label: str,
    kernels: Sequence[Kernel],
    keep=2,
    n_landmarks=N_LANDMARKS,
    seed=DEFAULT_SEED,
) -> list[tuple[float, float]]:
    """Return the cross-validated (accuracy, reconstruction error) of each kernel's top ``keep`` components.

    Accuracy is measured with a logistic regression on the components, and reconstruction error is the mean squared
    error per feature. ``df`` must have a ``fold`` column and labels of 0 or 1.
    """
    rows = df.select(
        column(features).alias("features"),
        column(label).alias("label"),
        "fold",
        row_key(key, seed).alias("key"),
    )
    n_rows = rows.count()
    sample = sample_vectors(
        rows,
        "key",
        "features",
        n_landmarks * KernelMap.SAMPLES_PER_LANDMARK,
        seed,
        n_rows,
    )
    project = _OutOfFoldProjections(
        rows, [KernelMap.fit(kernel, sample, n_landmarks) for kernel in kernels], keep
    )
    inverses = [
        inverse_kernel_map(coordinates, n_landmarks) for coordinates in project(sample)
    ]
    n_shards = choose_shard_count(rows, n_rows, len(inverses) * keep, min_rows=1024)
    with cached_shards(
        rows,
        n_shards,
        lambda block: {**block, "coordinates": project(block["features"])},
    ) as shards:
        correct = _count_correct_predictions(shards, project.held_out, keep)
        errors = _sum_preimage_errors(shards, project.held_out, inverses)
    correct, errors = (
        totals.reshape(len(kernels), -1).sum(axis=1) / n_rows
        for totals in (correct, errors)
    )
    return list(zip(correct.tolist(), (errors / sample.shape[1]).tolist()))
