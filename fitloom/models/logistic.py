"""Logistic and softmax regression, fitted by MLlib."""

import math

import numpy as np
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    transform,
    unwrap_udt,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType

from fitloom.functions import activations
from fitloom.functions.arrays import argmax, bind, constant, total
from fitloom.models.base import (
    PredictorSettings,
    SupervisedSettings,
    check_converged,
    class_at,
    row_key,
    vector_width,
)
from fitloom.models.numerics import softmax
from fitloom.operators.metrics import MAX_CLASSES
from fitloom.runtime.batches import apply_matrix_udf
from fitloom.runtime.frames import cached, collect_bounded, column
from fitloom.runtime.shards import choose_shard_count
from fitloom.runtime.stages import Fitted, Learner, StageParam

_MIN_ROWS_PER_TASK = 4096


def _vector_scores(
    features: str, weights: np.ndarray, intercepts: np.ndarray
) -> Column:
    """Compute per-class scores for an MLlib vector. For sparse vectors, cost scales with the stored entries."""
    vector = unwrap_udt(column(features))

    def score(class_weights: Column, intercept: Column) -> Column:
        terms = transform(
            vector["values"],
            lambda x, i: x * class_weights[coalesce(vector["indices"][i], i)],
        )
        return total(terms) + intercept

    return zip_with(constant(weights.T), constant(intercepts), score)


class LogisticModel(PredictorSettings, Fitted):
    """Adds an array of class probabilities and predicts the most probable class (the first, if tied)."""

    classes = StageParam("the sorted classes")
    weights = StageParam("features by classes")
    intercepts = StageParam("one per class")
    converged = StageParam("whether the fit reached its tolerance", True)
    probabilities = StageParam("name of the column of probabilities", "probabilities")

    def _transform(self, df):
        s = self.settings
        weights = np.array(s.weights)
        intercepts = np.array(s.intercepts)
        if isinstance(df.schema[s.features].dataType, ArrayType):
            probs = apply_matrix_udf(
                lambda rows: softmax(rows @ weights + intercepts),
                "array<double>",
                s.features,
            )
        else:
            probs = bind(
                _vector_scores(s.features, weights, intercepts), activations.softmax
            )
        predicted_class = class_at(s.classes, argmax(s.probabilities))
        return df.withColumn(s.probabilities, probs).withColumn(
            s.prediction, predicted_class
        )


class LogisticRegression(SupervisedSettings, Learner):
    """L2-regularised logistic regression for any number of classes.

    Minimises half the sum of squared weights plus ``cost`` times the summed cross-entropy. Intercepts are not
    penalised. Features may be arrays or MLlib vectors.
    """

    cost = StageParam(
        "weight of the summed loss, often called C; infinity means no penalty", 1.0
    )
    standardise = StageParam(
        "whether the penalty applies to the weights of standardised features", False
    )
    max_passes = StageParam(
        "the L-BFGS iterations after which the fit gives up, with a warning", 5000
    )
    tolerance = StageParam("the relative improvement below which the fit ends", 1e-6)
    probabilities = StageParam("name of the column of probabilities", "probabilities")

    def _fit(self, df):
        s = self.settings
        is_array = isinstance(df.schema[s.features].dataType, ArrayType)

        def as_vector(name: str) -> Column:
            return (
                array_to_vector(column(name).cast("array<double>"))
                if is_array
                else column(name)
            )

        key = row_key(s.key, s.seed) if s.key else xxhash64(as_vector(s.features))
        labelled_df = df.filter(column(s.label).isNotNull()).select(
            column(s.features), column(s.label), key
        )
        labelled_df = labelled_df.toDF("features", "label", "key")
        class_counts = dict(
            collect_bounded(
                labelled_df.groupBy("label").count(), MAX_CLASSES, "classes"
            )
        )
        if not class_counts:
            raise ValueError("There are no labelled rows to learn from.")
        classes = sorted(class_counts)
        n_rows = sum(class_counts.values())
        n_shards = choose_shard_count(
            labelled_df,
            n_rows,
            vector_width(labelled_df, "features"),
            _MIN_ROWS_PER_TASK,
        )
        partitioned_df = (
            labelled_df.repartition(n_shards, "key")
            if s.key
            else labelled_df.repartition(n_shards)
        )
        # Cache bounded-size shards in the original data type: casting pixels to double makes them four times larger.
        with cached(partitioned_df.sortWithinPartitions("key")) as train_df:
            label_index = array_position(lit(classes), col("label")) - 1
            model = classification.LogisticRegression(
                regParam=0.0 if math.isinf(s.cost) else 1 / (s.cost * n_rows),
                standardization=s.standardise,
                maxIter=s.max_passes,
                tol=s.tolerance,
            ).fit(
                train_df.withColumns(
                    {"features": as_vector("features"), "label": label_index}
                )
            )
        weights = model.coefficientMatrix.toArray().T
        intercepts = model.interceptVector.toArray()
        if len(classes) <= 2:
            # In the binary case MLlib scores only the positive class, so give the negative class a score of 0.
            weights = np.pad(weights, ((0, 0), (1, 0)))[:, : len(classes)]
            intercepts = [0.0, *intercepts][: len(classes)]
        converged = check_converged(
            model.summary.totalIterations < s.max_passes, s.max_passes
        )
        return self._fitted(
            LogisticModel,
            classes=classes,
            weights=weights,
            intercepts=intercepts,
            converged=converged,
        )
