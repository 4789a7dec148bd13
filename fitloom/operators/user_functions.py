"""Batched execution of user-defined Python functions over values, vectors and groups."""

from collections.abc import Callable, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fitloom.runtime.batches import (
    apply_arrow_udf,
    apply_matrix_udf,
    map_batches,
    map_groups,
    find_group_starts,
)
from fitloom.runtime.frames import ColumnOrName, SizeLimitError, column, names

MAX_GROUP_ROWS = 2_000_000


def apply_values(
    value: ColumnOrName, function: Callable, return_type: str | DataType
) -> Column:
    """Apply ``function`` to each value, preserving nulls."""
    return apply_arrow_udf(
        lambda values: [None if x is None else function(x) for x in values.to_pylist()],
        return_type,
        value,
    )


def apply_vectors(
    vector: ColumnOrName, function: Callable, return_type: str | DataType, **kwargs
) -> Column:
    """Call ``function(values, **kwargs)`` on each vector as a NumPy array, preserving nulls."""
    return apply_matrix_udf(
        lambda rows: [function(row, **kwargs) for row in rows], return_type, vector
    )


def apply_groups(
    df: DataFrame,
    by: str | Sequence[str],
    value: str,
    function: Callable[[pd.Series], object],
    return_type: str,
    combine: Callable[[pd.Series], object] | None = None,
) -> DataFrame:
    """Aggregate the ``value`` column with ``function``, returning one row per group.

    ``combine`` merges partial aggregates, as ``min`` does for ``min``. With it, ``function`` always runs map-side, only
    its partial results are shuffled, and groups may be of any size. Without it, ``function`` receives each group in
    full, and a group larger than ``MAX_GROUP_ROWS`` raises ``SizeLimitError``.
    """
    by = names(by)
    input_df = df.select(*map(column, by), column(value))
    schema = StructType([input_df.schema[key] for key in by]).add(
        value, DataType.fromDDL(return_type)
    )

    def reduce_groups(reducer: Callable, table: pa.Table, starts):
        values = table[value].to_pandas()
        results = [
            reducer(values.iloc[start:end])
            for start, end in zip(starts, [*starts[1:], len(values)])
        ]
        yield {**{key: table[key].take(starts) for key in by}, value: results}

    if combine:
        sorted_df = input_df.sortWithinPartitions(*map(column, by))
        partials_df = map_batches(
            sorted_df,
            lambda batch: reduce_groups(function, batch, find_group_starts(batch, by)),
            schema,
        )
        return map_groups(partials_df, by, [], partial(reduce_groups, combine), schema)
    largest_group_size = (
        input_df.groupBy(*map(column, by)).count().agg(F.max("count")).collect()[0][0]
        or 0
    )
    if largest_group_size > MAX_GROUP_ROWS:
        raise SizeLimitError(
            f"A group has {largest_group_size:,} rows; pass combine so that it can be reduced in parts."
        )
    return map_groups(input_df, by, [], partial(reduce_groups, function), schema)
