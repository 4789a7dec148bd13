"""Imputation, scaling and feature generation for numeric columns."""

from collections import Counter
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, transform
from pyspark.sql.types import NumericType

from fitloom.features.assembly import with_named_vector
from fitloom.functions.arrays import constant
from fitloom.functions.vectors import rbf_kernel
from fitloom.operators.columns import fill_missing
from fitloom.operators.summaries import column_modes, column_quantile, column_statistics
from fitloom.runtime.frames import double, quoted
from fitloom.runtime.stages import Fitted, Learner, StageParam, Step


class ImputerModel(Fitted):
    """Imputes missing values using the fill values learned by an ``Imputer``."""

    values = StageParam("column name to fill value")

    def _transform(self, df):
        return fill_missing(df, self.settings.values)


class Imputer(Learner):
    """Learns a fill value per column. The median is exact, and ``most_frequent`` also supports strings.

    A numeric column whose values are all missing is filled with 0.
    """

    columns = StageParam("the columns to fill")
    strategy = StageParam("mean, median or most_frequent", "median")

    def _fit(self, df):
        params = self.settings
        if params.strategy == "median":
            fill_values = column_quantile(df, params.columns)
        elif params.strategy == "mean":
            fill_values = {
                name: mean
                for name, (mean,) in column_statistics(
                    df, params.columns, ["mean"]
                ).items()
            }
        elif params.strategy == "most_frequent":
            fill_values = column_modes(df, params.columns)
        else:
            raise ValueError(f"Unknown fill strategy: {params.strategy!r}")
        empty_cols = [
            name
            for name in params.columns
            if fill_values[name] is None
            and isinstance(df.schema[name].dataType, NumericType)
        ]
        return ImputerModel(values={**fill_values, **dict.fromkeys(empty_cols, 0)})


class ScalerModel(Fitted):
    """Rescales each column as ``(value - shift) / scale``."""

    scaling = StageParam("column name to its shift and scale")

    def _transform(self, df):
        return self._apply(df, "({value} - {shift}) / {scale}")

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Restore scaled columns to their original units."""
        return self._apply(df, "{value} * {scale} + {shift}")

    def _apply(self, df: DataFrame, sql_template: str) -> DataFrame:
        return df.withColumns(
            {
                name: expr(
                    sql_template.format(
                        value=quoted(name), shift=double(shift), scale=double(scale)
                    )
                )
                for name, (shift, scale) in self.settings.scaling.items()
            }
        )


class StandardScaler(Learner):
    """Centres columns on their mean and divides by the population standard deviation, or by 1 if constant."""

    columns = StageParam("the columns to scale")

    def _fit(self, df):
        statistics = column_statistics(
            df, self.settings.columns, ["min", "max", "mean", "std"]
        )
        scaling = {
            name: [low or 0.0, 1.0] if low == high else [mean, std]
            for name, (low, high, mean, std) in statistics.items()
        }
        return ScalerModel(scaling=scaling)


class MinMaxScaler(Learner):
    """Rescales each column to [0, 1]; a constant column becomes 0."""

    columns = StageParam("the columns to scale")

    def _fit(self, df):
        bounds = column_statistics(df, self.settings.columns, ["min", "max"])
        scaling = {
            name: [low or 0.0, 1.0 if low == high else high - low]
            for name, (low, high) in bounds.items()
        }
        return ScalerModel(scaling=scaling)


class RatioFeatures(Step):
    """Adds ratios of column pairs."""

    ratios = StageParam("new column name to its numerator and divisor columns")
    on_zero = StageParam("the result for a divisor of 0", 0.0)

    def _transform(self, df):
        params = self.settings
        sql_template = f"IF({{1}} = 0, {double(params.on_zero)}, {{0}} / {{1}})"
        return df.withColumns(
            {
                name: expr(sql_template.format(*map(quoted, cols)))
                for name, cols in params.ratios.items()
            }
        )


class PolynomialFeatures(Step):
    """Adds a vector of polynomial and interaction terms up to ``degree``, ordered by degree: 1, a, b, a^2, a b, b^2."""

    columns = StageParam("the columns to multiply")
    degree = StageParam("the highest degree", 2)
    bias = StageParam("whether to start with the constant 1", True)
    powers_only = StageParam(
        "whether to leave out products of different columns", False
    )
    output = StageParam("name of the new column", "polynomial")

    def _transform(self, df):
        params = self.settings
        degrees = range(0 if params.bias else 1, params.degree + 1)
        terms = [
            term
            for degree in degrees
            for term in combinations_with_replacement(params.columns, degree)
        ]
        terms = [
            term for term in terms if not params.powers_only or len(set(term)) <= 1
        ]
        products_sql = ", ".join(
            " * ".join(["1D", *map(quoted, term)]) for term in terms
        )
        names = [
            " ".join(c if n == 1 else f"{c}^{n}" for c, n in Counter(term).items())
            or "1"
            for term in terms
        ]
        return with_named_vector(
            df, params.output, expr(f"array({products_sql})"), names
        )


class RBFFeatures(Step):
    """Adds a vector of Gaussian RBF similarities to the given landmarks."""

    landmarks = StageParam("the landmark vectors")
    gamma = StageParam("how fast similarity falls with squared distance")
    features = StageParam("the vector column", "features")
    output = StageParam("name of the new column", "similarities")

    def _transform(self, df):
        params = self.settings
        similarities = transform(
            constant(params.landmarks),
            lambda landmark: rbf_kernel(params.features, landmark, params.gamma),
        )
        return with_named_vector(
            df,
            params.output,
            similarities,
            [f"landmark {i}" for i in range(len(params.landmarks))],
        )
