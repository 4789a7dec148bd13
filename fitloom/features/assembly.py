"""Named feature vector assembly and utility pipeline stages."""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, expr, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType, StructType

from fitloom.operators.columns import assign
from fitloom.runtime.frames import column, quoted
from fitloom.runtime.stages import StageParam, Step


def with_named_vector(
    df: DataFrame, output_col: str, vector: Column, names: Sequence[str]
) -> DataFrame:
    """Add a vector column with feature names in its metadata, which survives a Parquet round trip."""
    return df.withColumn(
        output_col, vector.alias(output_col, metadata={"names": list(names)})
    )


def feature_names(df: DataFrame, vector_col: str = "features") -> list[str]:
    """Return the ordered feature names from a vector column's metadata."""
    return df.schema[vector_col].metadata["names"]


def sparse_vector(indices: Column, values: Column, size: int) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values. JSON is the only route within the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


class Assembler(Step):
    """Joins numeric columns and named vectors into one ``array<double>``."""

    columns = StageParam("the numeric and vector columns, in order")
    output = StageParam("name of the new column", "features")

    def _transform(self, df):
        array_exprs, names = [], []
        for is_vector, cols in groupby(
            self.settings.columns,
            lambda c: isinstance(df.schema[c].dataType, ArrayType),
        ):
            cols = list(cols)
            if is_vector:
                array_exprs += map(quoted, cols)
                names += [
                    name
                    for vector_col in cols
                    for name in feature_names(df, vector_col)
                ]
            else:
                array_exprs.append(
                    f"array({', '.join(f'DOUBLE({quoted(name)})' for name in cols)})"
                )
                names += cols
        return with_named_vector(
            df, self.settings.output, expr(" || ".join(array_exprs)), names
        )


def feature_union(
    branches: Sequence[Sequence], output_col: str = "features"
) -> Pipeline:
    """Build a pipeline that concatenates the branches' output vectors. Stages add columns, so no join is needed."""
    stages = [stage for branch in branches for stage in branch]
    branch_outputs = [branch[-1].settings.output for branch in branches]
    return Pipeline(
        stages=[*stages, Assembler(columns=branch_outputs, output=output_col)]
    )


class TopFeatureSelector(Step):
    """Selects the top ``k`` features by importance, preserving their original order."""

    importances = StageParam("one importance per value")
    k = StageParam("how many values to keep; ties go to the earlier")
    features = StageParam("the vector column, which is replaced", "features")

    def _transform(self, df):
        params = self.settings
        top_indices = sorted(
            np.argsort(np.negative(params.importances), kind="stable")[
                : params.k
            ].tolist()
        )
        names = feature_names(df, params.features)
        vector = array(*(column(params.features)[i] for i in top_indices))
        return with_named_vector(
            df, params.features, vector, [names[i] for i in top_indices]
        )


class ColumnDeriver(Step):
    """Derives columns, such as binary labels, from Spark SQL expressions. A no-op if none are given."""

    expressions = StageParam(
        "column name to expression; later ones may use earlier ones", {}
    )

    def _transform(self, df):
        return assign(df, self.settings.expressions)


class ColumnSelector(Step):
    """Selects the specified columns."""

    columns = StageParam("the columns to keep, in order")

    def _transform(self, df):
        return df.select(*map(column, self.settings.columns))


class ShapeObserver(Step):
    """Records row and column counts without changing the data or triggering an extra Spark job."""

    def _transform(self, df):
        self._observation, self._n_columns = Observation(), len(df.columns)
        return df.observe(self._observation, count(lit(1)).alias("n_rows"))

    def shape(self) -> tuple[int, int]:
        """Return the row and column counts of the latest ``transform``. Blocks until an action runs on its result."""
        return self._observation.get["n_rows"], self._n_columns
