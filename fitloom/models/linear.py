"""Least squares, ridge, lasso and elastic net. One pass gathers moments, and every fit is solved exactly from them.

In all ``moments`` here the last column is the target and the others are the inputs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, expr

from fitloom.functions.arrays import constant
from fitloom.functions.vectors import dot
from fitloom.models.base import PredictorSettings, SupervisedSettings
from fitloom.operators.moments import Moments, vector_moments
from fitloom.runtime.frames import ColumnOrName, column, double, quoted
from fitloom.runtime.stages import Fitted, Learner, StageParam

_RANK_TOLERANCE = 1e-13
_MAX_ITERATIONS = 100_000
# A sum that is written out is compiled, whereas one over an array is interpreted.
_MAX_UNROLLED_TERMS = 64


@dataclass(frozen=True)
class LinearFit:
    """``is_unique`` is false if other weights fit equally well, as with constant or collinear inputs."""

    weights: np.ndarray
    intercept: float
    is_unique: bool = True

    @classmethod
    def through_means(
        cls, weights: np.ndarray, moments: Moments, is_unique: bool = True
    ) -> "LinearFit":
        return cls(
            weights, float(moments.mean[-1] - moments.mean[:-1] @ weights), is_unique
        )

    def mse(self, moments: Moments) -> float:
        """The mean squared error over the rows that ``moments`` describes."""
        residual = np.append(self.weights, -1.0)
        spread = max(residual @ moments.scatter @ residual / moments.count, 0.0)
        return float(spread + (residual @ moments.mean + self.intercept) ** 2)


def fit_least_squares(moments: Moments) -> LinearFit:
    """The unpenalised fit with an intercept. Where it is not unique, that with the smallest standardised weights."""
    scales = moments.scales()
    correlation = moments.rescaled(moments.mean, scales).covariance(ddof=0)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], rcond=_RANK_TOLERANCE
    )
    return LinearFit.through_means(
        solution * scales[-1] / scales[:-1], moments, rank == len(solution)
    )


def fit_penalised_least_squares(moments: Moments, l1: float, l2: float) -> LinearFit:
    """Minimise half the mean squared error, plus ``l1`` times the absolute and ``l2 / 2`` times the squared weights."""
    covariance = moments.covariance(ddof=0)
    curvature = covariance[:-1, :-1] + l2 * np.eye(len(covariance) - 1)
    pull = covariance[:-1, -1]
    if not l1:
        return (
            LinearFit.through_means(np.linalg.solve(curvature, pull), moments)
            if l2
            else fit_least_squares(moments)
        )
    weights = np.zeros(len(pull))
    for _ in range(_MAX_ITERATIONS):
        before = weights.copy()
        for j in np.flatnonzero(np.diag(curvature)):
            alone = pull[j] - curvature[j] @ weights + curvature[j, j] * weights[j]
            weights[j] = (alone - np.clip(alone, -l1, l1)) / curvature[j, j]
        if np.abs(weights - before).max() <= 1e-14 * np.abs(weights).max():
            break
    return LinearFit.through_means(weights, moments)


def append_target(features: ColumnOrName, label: ColumnOrName) -> Column:
    """The inputs followed by the target, which is the layout that the moments of a fit need."""
    return array_append(
        column(features).cast("array<double>"), column(label).cast("double")
    )


class LinearModel(PredictorSettings, Fitted):
    """Predicts the weighted sum of the features plus an intercept; null features give null."""

    weights = StageParam("one weight per feature")
    intercept = StageParam("the constant term")

    def _transform(self, df):
        s = self.settings
        if len(s.weights) > _MAX_UNROLLED_TERMS:
            return df.withColumn(
                s.prediction, dot(s.features, constant(s.weights)) + s.intercept
            )
        terms = [
            f"{quoted(s.features)}[{place}] * {double(weight)}"
            for place, weight in enumerate(s.weights)
        ]
        return df.withColumn(
            s.prediction, expr(" + ".join([*terms, double(s.intercept)]))
        )


class LinearRegression(SupervisedSettings, Learner):
    """Least squares with an intercept."""

    def solve(self, moments: Moments) -> LinearFit:
        """Fit from moments that are already known, for instance to try many penalties after one pass."""
        return fit_least_squares(moments)

    def _fit(self, df: DataFrame):
        s = self.settings
        moments = vector_moments(
            df.filter(column(s.label).isNotNull()), append_target(s.features, s.label)
        )
        if moments is None:
            raise ValueError("There are no labelled rows to learn from.")
        fit = self.solve(moments)
        return self._fitted(
            LinearModel, weights=fit.weights.tolist(), intercept=fit.intercept
        )


class Ridge(LinearRegression):
    """Minimises the sum of squared errors plus ``alpha`` times the squared weights."""

    alpha = StageParam("strength of the penalty", 1.0)

    def solve(self, moments):
        return fit_penalised_least_squares(
            moments, 0.0, self.settings.alpha / moments.count
        )


class Lasso(LinearRegression):
    """Minimises half the mean squared error plus ``alpha`` times the absolute weights."""

    alpha = StageParam("strength of the penalty", 1.0)

    def solve(self, moments):
        return fit_penalised_least_squares(moments, self.settings.alpha, 0.0)


class ElasticNet(LinearRegression):
    """A lasso in which part of the penalty falls on half the squared weights instead."""

    alpha = StageParam("strength of the whole penalty", 1.0)
    l1_ratio = StageParam("the share of it on the absolute weights", 0.5)

    def solve(self, moments):
        s = self.settings
        return fit_penalised_least_squares(
            moments, s.alpha * s.l1_ratio, s.alpha * (1 - s.l1_ratio)
        )
