"""Reshape DataFrames between long and wide formats."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    raise_error,
    when,
)

from fitloom.runtime.frames import collect_bounded, column, names, quoted

MAX_WIDE_COLUMNS = 10_000
MARGIN_LABEL = "All"

Aggregate = Callable[[Column], Column]


def stack(
    df: DataFrame,
    ids: str | Sequence[str],
    columns: Sequence[str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null cell, with the column name in ``name`` and its value in ``value``."""
    long_df = df.unpivot(
        [column(c) for c in names(ids)], [column(c) for c in columns], name, value
    )
    return long_df.filter(column(value).isNotNull())


def unique_cells(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Deduplicate to one row per key with its non-null value. Conflicting values give null and set ``is_conflict``."""
    cells = df.groupBy(*map(column, keys)).agg(
        F.min(column(value)).alias("_low"), F.max(column(value)).alias("_high")
    )
    unique = col("_low").eqNullSafe(col("_high"))
    return cells.select(
        *map(column, keys),
        when(unique, col("_low")).alias(value),
        (~unique).alias("is_conflict"),
    )


def _with_pivot_labels(
    df: DataFrame, levels: list[str], labels: Sequence[str] | None
) -> tuple[DataFrame, list[str]]:
    labelled = df.dropna(subset=[quoted(level) for level in levels])
    labelled = labelled.withColumn(
        "_label", concat_ws("_", *(column(level).cast("string") for level in levels))
    )
    if labels is None:
        distinct_labels = labelled.select(*map(column, levels), "_label").distinct()
        labels = [
            row[-1]
            for row in sorted(
                collect_bounded(distinct_labels, MAX_WIDE_COLUMNS, "column labels")
            )
        ]
    return labelled, list(labels)


def pivot_table(
    df: DataFrame,
    index: str | Sequence[str],
    levels: str | Sequence[str],
    values: str | Sequence[str] | dict[str, Aggregate],
    aggregate: Aggregate = avg,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per label, aggregating ``values``.

    A label is the row's ``levels`` joined by underscores. Passing ``labels`` saves a pass and fixes the schema.
    Multiple ``values`` produce columns named ``<value>_<label>``; pass a dictionary to give each its own aggregate.
    """
    labelled, labels = _with_pivot_labels(df, names(levels), labels)
    agg_fns = (
        values if isinstance(values, dict) else dict.fromkeys(names(values), aggregate)
    )
    pivoted = labelled.groupBy(*map(column, names(index))).pivot("_label", labels)
    wide_df = pivoted.agg(*(agg_fn(column(name)) for name, agg_fn in agg_fns.items()))
    if isinstance(values, str):
        return wide_df
    wide_df = wide_df.toDF(
        *names(index), *(f"{name}_{label}" for label in labels for name in agg_fns)
    )
    return wide_df.select(
        *map(
            column,
            [
                *names(index),
                *(f"{name}_{label}" for name in agg_fns for label in labels),
            ],
        )
    )


def unstack(
    df: DataFrame,
    index: str | Sequence[str],
    levels: str | Sequence[str],
    value: str,
    labels: Sequence[str] | None = None,
    conflicts: str | None = None,
) -> DataFrame:
    """Pivot from long to wide format without aggregating; the inverse of ``stack``.

    A cell with multiple distinct values raises an error. If ``conflicts`` names a column, such cells are null instead
    and that column counts them per row.
    """
    labelled, labels = _with_pivot_labels(df, names(levels), labels)
    cells = unique_cells(labelled, [*names(index), "_label"], value)
    label = col("_label")
    is_conflict = col("is_conflict") & label.isin(labels)
    if conflicts is None:
        conflict_error = raise_error(
            concat(lit("Several different values in one cell of column "), label)
        )
        cells = cells.withColumn(
            value, when(is_conflict, conflict_error).otherwise(column(value))
        )
    pivot_columns = [
        F.max(when(label == name, column(value))).alias(name) for name in labels
    ]
    conflict_count = count_if(is_conflict).cast("int").alias(conflicts or "_conflicts")
    return (
        cells.groupBy(*map(column, names(index)))
        .agg(*pivot_columns, conflict_count)
        .drop("_conflicts")
    )


def with_margins(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Aggregate over the cube of ``keys``. Keys are cast to strings, with ``All`` marking subtotals and totals."""
    valid_df = df.dropna(subset=[quoted(key) for key in keys])
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    if valid_df.isEmpty():
        return valid_df.agg(*(lit(MARGIN_LABEL).alias(key) for key in keys), *agg_exprs)
    totals = valid_df.cube(*map(column, keys)).agg(*agg_exprs)
    return totals.withColumns(
        {key: coalesce(column(key).cast("string"), lit(MARGIN_LABEL)) for key in keys}
    )


def transpose(df: DataFrame, key: str, name: str = "column_name") -> DataFrame:
    """Transpose a DataFrame with few rows; the values of ``key`` become the column names."""
    value_columns = [column(c) for c in df.columns if c != key]
    long_df = df.unpivot([column(key).alias("_key")], value_columns, name, "_value")
    return unstack(long_df, name, "_key", "_value")
