"""Voting, bagging and one-vs-one ensembles of arbitrary estimators, plus baseline classifiers."""

from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sort_array, transform, zip_with

from fitloom.functions import draws
from fitloom.functions.arrays import argmax, bind
from fitloom.models.base import class_at
from fitloom.models.selection import add_prediction_column
from fitloom.operators.metrics import MAX_CLASSES, class_labels
from fitloom.operators.sampling import Resampler
from fitloom.runtime.frames import ColumnOrName, collect_bounded, column
from fitloom.runtime.session import map_concurrently
from fitloom.runtime.stages import Fitted, Learner, StageParam
from fitloom.runtime.storage import stash


def hard_vote(*predictions: ColumnOrName) -> Column:
    """Return the most frequently predicted class, breaking ties in favour of the lowest class."""

    def most_frequent(votes: Column) -> Column:
        return votes[
            argmax(
                transform(
                    votes,
                    lambda vote: F.size(F.filter(votes, lambda other: other == vote)),
                )
            )
        ]

    return bind(sort_array(array(*map(column, predictions))), most_frequent)


def soft_vote(*probabilities: ColumnOrName) -> Column:
    """Return the zero-based index of the class with the highest mean probability across models."""
    totals, *remaining_cols = map(column, probabilities)
    for probability_col in remaining_cols:
        totals = zip_with(totals, probability_col, lambda a, b: a + b)
    return bind(totals, argmax)


def predict_by_vote(
    models: Sequence[Model], df: DataFrame, prediction: str = "prediction"
) -> DataFrame:
    """Add a prediction column by hard voting across the models."""
    vote_cols = [f"_vote{i}" for i in range(len(models))]
    for model, vote_col in zip(models, vote_cols):
        df = add_prediction_column(model, df, vote_col, prediction)
    return df.withColumn(prediction, hard_vote(*vote_cols)).drop(*vote_cols)


def fit_bagged(
    estimator: Estimator,
    df: DataFrame,
    key: str,
    n_models: int,
    size: int | None = None,
    replace=True,
    seed=draws.DEFAULT_SEED,
) -> list[Model]:
    """Fit the estimator on each of ``n_models`` random samples. For trees, a forest does this in shared passes."""
    samples_df = stash(Resampler(df, key).draw(n_models, size, replace, seed))
    return map_concurrently(
        df.sparkSession,
        lambda set_no: estimator.fit(samples_df.filter(col("set_no") == set_no)),
        range(n_models),
    )


def fit_pairwise(
    estimator: Estimator, df: DataFrame, label: str = "label"
) -> list[Model]:
    """Fit a binary classifier on each pair of classes, for one-vs-one voting."""
    pairs = combinations(class_labels(df, label), 2)
    return map_concurrently(
        df.sparkSession,
        lambda pair: estimator.fit(df.filter(column(label).isin(*pair))),
        pairs,
    )


class _BaselineSettings:
    key = StageParam("the unique column from which random guesses are drawn", None)
    seed = StageParam("seed of the guesses", draws.DEFAULT_SEED)
    prediction = StageParam("name of the prediction column", "prediction")


class BaselineModel(_BaselineSettings, Fitted):
    """Predicts each class with a fixed probability, ignoring the features."""

    classes = StageParam("the classes that are ever guessed")
    chances = StageParam("the chance of each")

    def _transform(self, df):
        s = self.settings
        indicators = [
            (draws.uniform(s.key, "baseline", s.seed) >= p).cast("int")
            for p in accumulate(s.chances[:-1])
        ]
        return df.withColumn(s.prediction, class_at(s.classes, sum(indicators, lit(0))))


class Baseline(_BaselineSettings, Learner):
    """A classifier that ignores the features."""

    strategy = StageParam(
        "constant, most_frequent, or stratified for random guesses by class share",
        "most_frequent",
    )
    constant = StageParam("the class that the constant strategy predicts", False)
    label = StageParam("the column to predict", "label")

    def _fit(self, df):
        s = self.settings
        if s.strategy == "constant":
            return self._fitted(BaselineModel, classes=[s.constant], chances=[1.0])
        counts_df = (
            df.filter(column(s.label).isNotNull()).groupBy(column(s.label)).count()
        )
        counts = dict(sorted(collect_bounded(counts_df, MAX_CLASSES, "classes")))
        if s.strategy == "most_frequent":
            return self._fitted(
                BaselineModel, classes=[max(counts, key=counts.get)], chances=[1.0]
            )
        if s.strategy != "stratified" or s.key is None:
            raise ValueError(
                "The strategy must be constant, most_frequent, or stratified with a key."
            )
        return self._fitted(
            BaselineModel,
            classes=list(counts),
            chances=[n / sum(counts.values()) for n in counts.values()],
        )
