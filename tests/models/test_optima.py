"""Estimators converge to an independently computed optimum, or report that they failed to converge."""

from functools import reduce
from operator import add

import numpy as np
import pytest
from fitloom.models.forests import ForestRegressor, single_tree
from fitloom.models.logistic import LogisticRegression
from fitloom.models.sketches import MAX_CELLS, ValueSketch
from fitloom.models.trees import Bins
from tests.comparing import assert_close, rows

EXAMPLES_SCHEMA = "id bigint, features array<double>, label double"


def min_hinge_objective(
    features: np.ndarray, signs: np.ndarray, margins: np.ndarray, cost: float
) -> float:
    """Return the minimum of ``|w|² / 2 + cost * sum(max(0, margins - signs * scores))``.

    Solves the dual problem with sequential minimal optimization (SMO).
    """
    gram = features @ features.T
    dual_coef = np.zeros(len(features))
    gradient = margins * signs
    lower_bounds = np.minimum(cost * signs, 0)
    upper_bounds = np.maximum(cost * signs, 0)
    while True:
        i = np.where(dual_coef < upper_bounds, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower_bounds, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return (margins * signs) @ dual_coef - dual_coef @ gram @ dual_coef / 2
        curvature = max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12)
        step = min(
            (gradient[i] - gradient[j]) / curvature,
            upper_bounds[i] - dual_coef[i],
            dual_coef[j] - lower_bounds[j],
        )
        dual_coef[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def test_tree_splits_on_rare_feature(spark):
    rare_expr = "int(id % 40000 = 123)"
    df = spark.range(200_000).selectExpr(
        "id", f"array(sin(id), {rare_expr}) AS features", f"100 * {rare_expr} AS label"
    )
    model = single_tree(ForestRegressor, depth=1, key="id").fit(df)
    assert rows(model.nodes(spark, ["noise", "rare"]))[0][:3] == (1, "rare", 0.5)


def test_sketch_merge_is_order_independent_and_bins_are_balanced():
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.normal(size=30_000) ** 3, np.zeros(70_000)])
    full_sketch = ValueSketch.of(values)
    for partitions in (
        np.array_split(np.sort(values), 7),
        np.array_split(rng.permutation(values), 40),
    ):
        for name, merged in vars(reduce(add, map(ValueSketch.of, partitions))).items():
            assert np.array_equal(merged, getattr(full_sketch, name))
    assert len(full_sketch.counts) <= MAX_CELLS and full_sketch.counts.sum() == len(
        values
    )
    bin_counts = np.sort(
        np.bincount(
            Bins.fit([full_sketch], 16)({"features": values[:, None]})["features"][:, 0]
        )
    )
    assert_close(bin_counts[1:-1], [2000] * 14, 0.1)
