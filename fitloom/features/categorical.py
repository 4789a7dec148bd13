"""Encoders for low-cardinality categorical columns, whose categories can be stored in a model.

For high-cardinality columns, see ``fitloom.operators.categories``.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    concat_ws,
    expr,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from fitloom.features.assembly import sparse_vector, with_named_vector
from fitloom.functions.arrays import constant, one_hot_sql
from fitloom.functions.numeric import row_any
from fitloom.runtime.frames import collect_bounded, column
from fitloom.runtime.stages import Fitted, Learner, StageParam

MAX_CATEGORIES = 100_000


class _BaseCategoryEncoder(Learner):
    columns = StageParam("the columns to encode")
    categories = StageParam(
        "column name to its values, in place of learning them", None
    )
    null_is_category = StageParam(
        "whether null is a value of its own, sorted last", False
    )

    def _sorted_categories(self, df: DataFrame) -> dict[str, list]:
        params = self.settings
        categories = params.categories
        if categories is None:
            wrapped_df = df.select(
                *(struct(column(name)).alias(name) for name in params.columns)
            )
            counts_df = wrapped_df.groupingSets(
                [[column(name)] for name in params.columns],
                *map(column, params.columns),
            ).count()
            rows = collect_bounded(counts_df, MAX_CATEGORIES, "categories")
            categories = {
                name: [row[i][0] for row in rows if row[i] is not None]
                for i, name in enumerate(params.columns)
            }
        return {
            name: sorted(set(categories[name]) - {None})
            + [None] * (params.null_is_category and None in categories[name])
            for name in params.columns
        }


def _slot(df: DataFrame, col_name: str, categories: list) -> Column:
    """Return the zero-based category index, or -1 if unknown. Null stays null unless it is a category."""
    known_values = constant(
        [value for value in categories if value is not None],
        df.schema[col_name].dataType.simpleString(),
    )
    index = array_position(known_values, column(col_name)) - 1
    return coalesce(index, lit(categories.index(None))) if None in categories else index


def _raise_if_unknown(col_name: str, index: Column) -> Column:
    message = concat_ws(
        " ", lit(f"Unknown value of {col_name}:"), column(col_name).cast("string")
    )
    return when(index < 0, raise_error(message)).otherwise(index)


class _OneHotSettings:
    on_unknown = StageParam(
        "error, zeros for a block of zeros, or null for a null vector", "error"
    )
    unknown_flag = StageParam(
        "name of a new column that says whether a value was unknown", None
    )
    sparse = StageParam(
        "whether to give an MLlib sparse vector in place of an array", False
    )
    output = StageParam("name of the new column", "indicators")


class OneHotModel(_OneHotSettings, Fitted):
    """One-hot encodes columns into a vector with names like ``sex=female``. Nulls encode as zeros by default."""

    categories = StageParam("column name to its sorted values")
    null_is_category = StageParam(
        "whether an unseen null counts as an unknown value", False
    )

    def _transform(self, df):
        params = self.settings
        index_exprs = {}
        for name, values in params.categories.items():
            index = _slot(df, name, values)
            index = coalesce(index, lit(-1)) if params.null_is_category else index
            index_exprs[f"_slot{len(index_exprs)}"] = (
                _raise_if_unknown(name, index)
                if params.on_unknown == "error"
                else index
            )
        indices = [column(name) for name in index_exprs]
        sizes = [len(values) for values in params.categories.values()]
        if params.sparse:
            vector_indices = (
                when(i >= 0, i + offset)
                for i, offset in zip(indices, accumulate(sizes, initial=0))
            )
            active_indices = array_compact(array(*vector_indices))
            vector = sparse_vector(
                active_indices, array_repeat(lit(1.0), size(active_indices)), sum(sizes)
            )
        else:
            vector = expr(" || ".join(map(one_hot_sql, index_exprs, sizes)))
        is_unknown = row_any(*(i < 0 for i in indices))
        vector = when(~is_unknown, vector) if params.on_unknown == "null" else vector
        names = [
            f"{name}={value}"
            for name, values in params.categories.items()
            for value in values
        ]
        encoded_df = with_named_vector(
            df.withColumns(index_exprs), params.output, vector, names
        )
        return (
            encoded_df.withColumn(params.unknown_flag, is_unknown)
            if params.unknown_flag
            else encoded_df
        ).drop(*index_exprs)


class OneHotEncoder(_OneHotSettings, _BaseCategoryEncoder):
    """Learns the sorted categories of each column for one-hot encoding."""

    def _fit(self, df):
        if self.settings.on_unknown not in ("error", "zeros", "null"):
            raise ValueError(
                f"Unknown way to treat unknown values: {self.settings.on_unknown!r}"
            )
        return self._fitted(OneHotModel, categories=self._sorted_categories(df))


class OrdinalModel(Fitted):
    """Replaces each value with its index in the sorted categories. Unknown values raise an error."""

    categories = StageParam("column name to its sorted values")
    types = StageParam("column name to its original type")

    def _transform(self, df):
        categories = self.settings.categories
        return df.withColumns(
            {
                name: _raise_if_unknown(name, _slot(df, name, values))
                for name, values in categories.items()
            }
        )

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Decode category indices back to their original values."""
        params = self.settings
        return df.withColumns(
            {
                name: constant(params.categories[name], dtype)[column(name)]
                for name, dtype in params.types.items()
            }
        )


class OrdinalEncoder(_BaseCategoryEncoder):
    """Learns integer codes for the distinct values of each column."""

    def _fit(self, df):
        types = {
            name: df.schema[name].dataType.simpleString()
            for name in self.settings.columns
        }
        return OrdinalModel(categories=self._sorted_categories(df), types=types)
