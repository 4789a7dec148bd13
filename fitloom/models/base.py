"""Shared column settings and training data preparation for supervised estimators."""

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, expr, lit

from fitloom.functions import draws
from fitloom.operators.cells import MAX_SAMPLE_VALUES, sample_vectors
from fitloom.operators.metrics import MAX_CLASSES
from fitloom.runtime.frames import SizeLimitError, collect_bounded, column
from fitloom.runtime.shards import MIN_ROWS_PER_SHARD, cached_shards, choose_shard_count
from fitloom.runtime.stages import StageParam


class PredictorSettings:
    """Settings shared by stages that make a prediction from a feature vector."""

    features = StageParam("the column of numeric arrays", "features")
    prediction = StageParam("name of the prediction column", "prediction")


class SupervisedSettings(PredictorSettings):
    """Settings shared by supervised estimators. Rows with a null label are ignored."""

    label = StageParam("the column to predict", "label")
    key = StageParam(
        "a unique column; naming it makes the fit independent of row order and partitioning",
        None,
    )
    seed = StageParam("seed of all random choices", draws.DEFAULT_SEED)


class ConvergenceWarning(UserWarning):
    """Issued when a fit reaches the maximum number of passes without converging."""


def check_converged(converged: bool, max_passes: int) -> bool:
    """Return ``converged``, issuing a ``ConvergenceWarning`` if it is false."""
    if not converged:
        warnings.warn(
            f"The fit had not reached its tolerance after {max_passes} passes.",
            ConvergenceWarning,
            stacklevel=2,
        )
    return converged


def row_key(key_col: str, seed: int) -> Column:
    """Return the seeded hash that identifies a row in all random operations during fitting."""
    return draws.random_bits(key_col, "training row", seed)


def vector_width(df: DataFrame, vector_col: str) -> int:
    """Return the vector length from the column's ``names`` metadata, or else the first row of the non-empty ``df``."""
    return len(
        df.schema[vector_col].metadata.get("names")
        or df.select(column(vector_col)).first()[0]
    )


def class_at(classes: list, index: Column) -> Column:
    """Return the class label at a zero-based index."""
    return lit(classes)[index]


def class_probability(model, label) -> Column:
    """Return a fitted classifier's predicted probability for ``label``, or 0 for an unseen class."""
    s = model.settings
    return (
        column(s.probabilities)[s.classes.index(label)]
        if label in s.classes
        else lit(0.0)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with ``features``, ``label`` and an optional ``key``. Class labels are indices into ``classes``."""

    rows: DataFrame
    n_rows: int
    width: int
    classes: list | None
    seed: int

    @classmethod
    def of(
        cls, df: DataFrame, settings, classify: bool, **extra_cols: Column
    ) -> "TrainingSet":
        """Build a training set from the labelled rows of ``df``, including any ``extra_cols``."""
        s = settings
        label = column(s.label) if classify else column(s.label).cast("double")
        columns = {"features": column(s.features), "label": label, **extra_cols}
        if s.key:
            columns["key"] = row_key(s.key, s.seed)
        train_df = df.filter(label.isNotNull()).select(
            *(col.alias(name) for name, col in columns.items())
        )
        grouped = train_df.groupBy("label") if classify else train_df.groupBy()
        counts = grouped.agg(expr("count(*) AS n"))
        counts = collect_bounded(counts, MAX_CLASSES, "classes")
        n_rows = sum(row.n for row in counts)
        if not n_rows:
            raise ValueError("There are no labelled rows to learn from.")
        classes = None
        if classify:
            classes = getattr(s, "classes", None) or sorted(row.label for row in counts)
            if unexpected := {row.label for row in counts} - set(classes):
                raise ValueError(
                    f"The labels {sorted(unexpected)} are not among the classes {classes}."
                )
            train_df = train_df.withColumn(
                "label", array_position(lit(classes), F.col("label")) - 1
            )
        return cls(
            train_df,
            n_rows,
            vector_width(df.filter(label.isNotNull()), s.features),
            classes,
            s.seed,
        )

    def sample(self, size: int) -> np.ndarray:
        """Collect the feature vectors of ``size`` random rows, or of all rows if there are fewer."""
        key = "key" if "key" in self.rows.columns else ["features", "label"]
        if min(size, self.n_rows) * self.width > MAX_SAMPLE_VALUES:
            raise SizeLimitError(
                f"A sample of {size:,} rows of {self.width:,} values is too large to collect."
            )
        return sample_vectors(self.rows, key, "features", size, self.seed, self.n_rows)

    def shards(
        self,
        preprocess=None,
        width: int | None = None,
        min_rows: int = MIN_ROWS_PER_SHARD,
    ):
        """Return a context manager that caches rows as NumPy blocks. ``width`` is the preprocessed feature count."""
        n_shards = choose_shard_count(
            self.rows, self.n_rows, width or self.width, min_rows
        )
        return cached_shards(self.rows, n_shards, preprocess)
