"""Cross-validation, hyperparameter search and learning curves for any ``pyspark.ml`` estimator.

The input needs a fold column, for example from ``assign_folds``. It is read many times, so materialise it with ``pin``.
Folds are fitted concurrently. To avoid data leakage, ``preprocessor`` is fitted on the training folds only.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.models.linear import fit_least_squares, append_target
from fitloom.operators import ordering
from fitloom.operators.joins import concat
from fitloom.operators.moments import grouped_moments, vector_moments
from fitloom.runtime.batches import add, fold
from fitloom.runtime.frames import (
    ColumnOrName,
    cached,
    collect_bounded,
    column,
    create_local_dataframe,
    quoted,
)
from fitloom.runtime.session import map_concurrently

MAX_FOLDS = 1000

Metric = Callable[[str], Column]


def _map_folds(
    df: DataFrame, fold_column: str, preprocessor: Estimator | None, func: Callable
) -> dict:
    """Call ``func(train_df, validation_df)`` on the preprocessed split for each non-empty fold."""
    fold_ids_df = df.select(column(fold_column)).dropna().distinct()
    fold_ids = sorted(
        row[0] for row in collect_bounded(fold_ids_df, MAX_FOLDS, "folds")
    )
    if len(fold_ids) < 2:
        raise ValueError("Cross-validation needs rows in at least two folds.")

    def run_fold(fold_id):
        train_df = df.filter(column(fold_column) != fold_id)
        validation_df = df.filter(column(fold_column) == fold_id)
        if preprocessor is None:
            return func(train_df, validation_df)
        fitted_preprocessor = preprocessor.fit(train_df)
        return func(
            fitted_preprocessor.transform(train_df),
            fitted_preprocessor.transform(validation_df),
        )

    return dict(zip(fold_ids, map_concurrently(df.sparkSession, run_fold, fold_ids)))


def cross_val_predict(
    df: DataFrame,
    estimators: Sequence[Estimator],
    preprocessor: Estimator | None = None,
    fold_column: str = "fold",
) -> DataFrame:
    """Return every row with the out-of-fold predictions and other output columns of each estimator."""

    def predict_fold(train_df: DataFrame, validation_df: DataFrame) -> DataFrame:
        models = map_concurrently(
            df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
        )
        return PipelineModel(models).transform(validation_df)

    return concat(
        list(_map_folds(df, fold_column, preprocessor, predict_fold).values())
    )


class EstimatorVariants(Estimator):
    """Fits one estimator with several parameter sets, sharing passes over the data where supported.

    Give each candidate its own output column.
    """

    def __init__(self, estimator: Estimator, candidates: Sequence[dict]):
        super().__init__()
        self._estimator = estimator
        self._maps = [_param_map(estimator, candidate) for candidate in candidates]

    def _fit(self, dataset):
        models = dict(self._estimator.fitMultiple(dataset, self._maps))
        return PipelineModel([models[i] for i in sorted(models)])


def parameter_grid(*grids: dict[str, Sequence]) -> list[dict]:
    """Return every combination of parameter values within each grid."""
    return [
        dict(zip(grid, values)) for grid in grids for values in product(*grid.values())
    ]


def sample_parameters(
    spaces: dict[str, Sequence | Callable], n: int, seed: int = DEFAULT_SEED
) -> list[dict]:
    """Sample ``n`` candidates for a random search.

    Each search space is a sequence to choose from or a callable that takes a NumPy random generator.
    """
    rng = np.random.default_rng(seed)

    def sample_value(space):
        return space(rng) if callable(space) else space[rng.integers(len(space))]

    return [
        {name: sample_value(space) for name, space in spaces.items()} for _ in range(n)
    ]


@dataclass(frozen=True)
class SearchResult:
    """The result of a hyperparameter search, with validation ``scores`` of shape ``(n_candidates, n_folds)``."""

    estimator: Estimator
    preparation: Estimator | None
    candidates: list[dict]
    folds: list
    scores: np.ndarray
    lowest_wins: bool

    @property
    def means(self) -> np.ndarray:
        return self.scores.mean(axis=1)

    @property
    def best(self) -> int:
        """The index of the first candidate with the best mean score."""
        return int(self.means.argmin() if self.lowest_wins else self.means.argmax())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the scores as a DataFrame with one row per candidate and fold."""
        rows = [
            (
                i,
                [
                    (getattr(name, "name", name), str(value))
                    for name, value in candidate.items()
                ],
                fold_id,
                score,
            )
            for i, (candidate, scores) in enumerate(zip(self.candidates, self.scores))
            for fold_id, score in zip(self.folds, scores)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "candidate int, parameters map<string, string>, fold int, score double",
        )

    def refit(self, df: DataFrame) -> PipelineModel:
        """Fit the preprocessor, if any, and the best candidate on all of ``df``."""
        best_estimator = self.estimator.copy(
            _param_map(self.estimator, self.candidates[self.best])
        )
        return Pipeline(
            stages=(
                [self.preparation, best_estimator]
                if self.preparation
                else [best_estimator]
            )
        ).fit(df)


def _param_map(estimator: Estimator, candidate: dict) -> dict:
    return {
        estimator.getParam(name) if isinstance(name, str) else name: value
        for name, value in candidate.items()
    }


def search(
    df: DataFrame,
    estimator: Estimator,
    candidates: Sequence[dict],
    metric: Metric,
    preprocessor: Estimator | None = None,
    lower_is_better: bool = True,
    fold_column: str = "fold",
    prediction_column: str = "prediction",
) -> SearchResult:
    """Score every candidate on every fold. ``metric`` maps a prediction column name to an aggregate expression.

    A candidate maps the estimator's parameter names, or any ``Param`` within a pipeline, to values. The single
    candidate ``{}`` gives a plain cross-validated score. All candidates are scored in one pass over a fold.
    """
    param_maps = [_param_map(estimator, candidate) for candidate in candidates]

    def score_fold(train_df: DataFrame, validation_df: DataFrame) -> tuple:
        for i, model in estimator.fitMultiple(train_df, param_maps):
            validation_df = add_prediction_column(
                model, validation_df, f"_candidate{i}", prediction_column
            )
        return tuple(
            validation_df.agg(
                *(metric(f"_candidate{i}") for i in range(len(param_maps)))
            ).collect()[0]
        )

    scores = _map_folds(df, fold_column, preprocessor, score_fold)
    return SearchResult(
        estimator,
        preprocessor,
        list(candidates),
        list(scores),
        np.array(list(scores.values())).T,
        lower_is_better,
    )


def add_prediction_column(
    model, df: DataFrame, name: str, prediction_column: str = "prediction"
) -> DataFrame:
    """Add a model's prediction as ``name``, preserving all input columns, even those its stages overwrite."""
    input_columns = [quoted(c) for c in df.columns]
    prediction_expr = f"{quoted(prediction_column)} AS {quoted(name)}"
    if isinstance(model, PipelineModel):
        df, input_columns = df.selectExpr("*", "struct(*) AS _before"), ["_before.*"]
    return model.transform(df).selectExpr(*input_columns, prediction_expr)


def learning_curve(
    estimator: Estimator,
    train_df: DataFrame,
    validation_df: DataFrame,
    order_by: ordering.Order,
    sizes: Sequence[int],
    metric: Metric,
) -> DataFrame:
    """For each size, fit on the first ``n_train`` training rows and return ``train_score`` and ``validation_score``."""
    with cached(
        ordering.with_position(train_df, order_by, name="_place")
    ) as indexed_df:

        def fit_and_score(size: int) -> tuple:
            subset_df = indexed_df.filter(col("_place") < size)
            model = estimator.fit(subset_df)
            scores = (
                model.transform(df).agg(metric("prediction")).first()[0]
                for df in (subset_df, validation_df)
            )
            return size, *scores

        rows = map_concurrently(train_df.sparkSession, fit_and_score, sizes)
    return create_local_dataframe(
        train_df.sparkSession,
        rows,
        "n_train bigint, train_score double, validation_score double",
    )


def linear_learning_curve(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: ColumnOrName,
    label: str,
    order_by: ordering.Order,
    steps: int = 10,
) -> DataFrame:
    """Compute a least-squares learning curve at evenly spaced training sizes, skipping fits with no unique solution.

    Moments are additive, so one pass over each DataFrame covers all sizes.
    """
    n_rows = train_df.count()
    examples = append_target(features, label)
    indexed_df = ordering.with_position(
        train_df, order_by, name="_place", n_rows=n_rows
    )
    first_step = ordering.integer_divide(
        (col("_place") + 1) * steps + (n_rows - 1), max(n_rows, 1)
    )
    step_moments = grouped_moments(indexed_df, examples, first_step)
    validation_moments = vector_moments(validation_df, examples)
    rows = []
    for step, partials in enumerate(
        accumulate(
            [step_moments[s]] if s in step_moments else [] for s in range(1, steps + 1)
        ),
        start=1,
    ):
        train_moments = fold(partials, add)
        if train_moments and (fit := fit_least_squares(train_moments)).is_unique:
            rows.append(
                (
                    step,
                    train_moments.count,
                    fit.mse(train_moments) ** 0.5,
                    validation_moments and fit.mse(validation_moments) ** 0.5,
                )
            )
    return create_local_dataframe(
        train_df.sparkSession,
        rows,
        "step int, n_train bigint, train_rmse double, validation_rmse double",
    )


def find_early_stopping_index(losses: Sequence[float], patience: int) -> int | None:
    """Return the first index at which the loss has not improved for ``patience`` consecutive steps, or ``None``."""
    best_idx = 0
    for i, loss in enumerate(losses):
        best_idx = i if loss < losses[best_idx] else best_idx
        if i - best_idx >= patience:
            return i
    return None
