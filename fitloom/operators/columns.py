"""Operators for selecting, deriving, masking and filling columns, and for filtering rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    ifnull,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField, StructType

from fitloom.functions.numeric import finite, row_all, row_any
from fitloom.runtime.frames import column, names, quoted


def select_columns(
    df: DataFrame,
    columns: Sequence[int | str] | slice = slice(None),
    of_type: type[DataType] = DataType,
) -> DataFrame:
    """Select columns by name or position, keeping only those of the given type, such as ``NumericType``."""
    fields = (
        df.schema[columns]
        if isinstance(columns, slice)
        else [df.schema[key] for key in columns]
    )
    return df.select(
        *(column(field.name) for field in fields if isinstance(field.dataType, of_type))
    )


def insert_column(df: DataFrame, position: int, name: str, value: Column) -> DataFrame:
    """Insert a new column at the given position."""
    if name in df.columns:
        raise ValueError(f"There is already a column named {name!r}.")
    columns = [column(existing) for existing in df.columns]
    columns.insert(position, value.alias(name))
    return df.select(*columns)


def move_first(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Move the given columns to the front."""
    return df.select(*map(column, dict.fromkeys([*names(columns), *df.columns])))


def sort_columns(df: DataFrame, descending: bool = False) -> DataFrame:
    """Sort the columns by name."""
    return df.select(*map(column, sorted(df.columns, reverse=descending)))


def assign(
    df: DataFrame, expressions: dict[str, Column | str], variables: dict | None = None
) -> DataFrame:
    """Add or replace columns in order, so later expressions can reference earlier ones.

    Each expression is a ``Column`` or a Spark SQL string whose ``:name`` parameters are bound from ``variables``.
    """
    for name, expression in expressions.items():
        if isinstance(expression, str) and any(
            f":{variable}" in expression for variable in variables or ()
        ):
            df = _run_parameterised_sql(
                df, f"*, ({expression}) AS _value", "true", variables
            )
            df = df.withColumn(name, F.col("_value")).drop("_value")
        else:
            df = df.withColumn(
                name, expr(expression) if isinstance(expression, str) else expression
            )
    return df


def query(df: DataFrame, condition: str, variables: dict | None = None) -> DataFrame:
    """Filter rows by a Spark SQL condition whose ``:name`` parameters are bound from ``variables``."""
    return _run_parameterised_sql(df, "*", condition, variables or {})


def _run_parameterised_sql(
    df: DataFrame, projection: str, condition: str, variables: dict
) -> DataFrame:
    projection, condition = (
        clause.replace("{", "{{").replace("}", "}}")
        for clause in (projection, condition)
    )
    return df.sparkSession.sql(
        f"SELECT {projection} FROM {{rows}} WHERE {condition}", args=variables, rows=df
    )


def filter_by_labels(
    df: DataFrame, key: str, labels: Sequence, strict: bool = True
) -> DataFrame:
    """Return the rows whose ``key`` is in ``labels``. If ``strict``, raise ``KeyError`` for unmatched labels."""
    matched_df = df.filter(column(key).isin(list(labels)))
    if strict:
        matched_labels = {
            row[0] for row in matched_df.select(column(key)).distinct().collect()
        }
        if missing_labels := [label for label in labels if label not in matched_labels]:
            raise KeyError(f"No row has {key} in {missing_labels}")
    return matched_df


def map_columns(
    df: DataFrame,
    function: Callable[[Column], Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``function`` to each of the given columns (all columns by default)."""
    return df.withColumns(
        {
            name: function(column(name))
            for name in (df.columns if columns is None else columns)
        }
    )


def mask(
    df: DataFrame,
    condition: Callable[[Column], Column],
    other=None,
    columns: Sequence[str] | None = None,
):
    """Replace values that satisfy ``condition`` with ``other``."""
    return map_columns(
        df, lambda col: when(condition(col), lit(other)).otherwise(col), columns
    )


def keep_where(
    df: DataFrame,
    condition: Callable[[Column], Column],
    other=None,
    columns: Sequence[str] | None = None,
):
    """Keep values that satisfy ``condition`` and replace the rest with ``other``."""
    return map_columns(
        df, lambda col: when(condition(col), col).otherwise(lit(other)), columns
    )


def cast_columns(
    df: DataFrame, types: dict[str, str | DataType], strict: bool = True
) -> DataFrame:
    """Cast columns to the given types. If ``strict`` is false, values that cannot be cast become null."""
    return df.withColumns(
        {
            name: column(name).cast(dtype) if strict else column(name).try_cast(dtype)
            for name, dtype in types.items()
        }
    )


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def _null_if_missing(field: StructField) -> Column:
    return finite(field.name) if _is_floating(field) else column(field.name)


def missing_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and infinity with null in floating-point columns, so missing values have a single representation."""
    fields = df.schema if columns is None else [df.schema[name] for name in columns]
    return df.withColumns(
        {field.name: _null_if_missing(field) for field in fields if _is_floating(field)}
    )


def is_incomplete(columns: Sequence[str], how: str = "any") -> Column:
    """Return a boolean column that is true where ``any`` or ``all`` of the columns are null."""
    return {"any": row_any, "all": row_all}[how](
        *(column(name).isNull() for name in columns)
    )


def incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None, how: str = "any"
) -> DataFrame:
    """Return the rows that ``drop_incomplete_rows`` would drop."""
    return missing_as_null(df).filter(is_incomplete(columns or df.columns, how))


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None, how: str = "any"
) -> DataFrame:
    """Drop the rows in which ``any`` or ``all`` of the columns are missing."""
    return missing_as_null(df).filter(~is_incomplete(columns or df.columns, how))


def empty_columns(df: DataFrame, how: str = "all") -> list[str]:
    """Return the names of the columns in which ``all`` or ``any`` of the values are missing."""
    n_rows, *non_null_counts = (
        missing_as_null(df)
        .agg(F.count("*"), *(F.count(column(c)) for c in df.columns))
        .collect()[0]
    )
    min_non_null = {"all": 1, "any": n_rows}[how]
    return [
        name
        for name, count in zip(df.columns, non_null_counts)
        if count < min(min_non_null, n_rows)
    ]


def drop_empty_columns(df: DataFrame, how: str = "all") -> DataFrame:
    """Drop the columns reported by ``empty_columns``."""
    return df.drop(*empty_columns(df, how))


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Fill missing values using a mapping from column name to a constant or ``Column``."""
    return df.withColumns(
        {
            name: ifnull(_null_if_missing(df.schema[name]), lit(value))
            for name, value in values.items()
        }
    )


def interpolate_across(df: DataFrame, array_col: str) -> DataFrame:
    """Linearly interpolate nulls in an array of doubles. Leading nulls are kept; trailing nulls are forward-filled."""
    values = column(array_col)
    known_positions = F.col("_known")

    def interpolate_segment(start: Column, index: Column) -> Column:
        stop = coalesce(get(known_positions, index + 1), size(values))
        delta = coalesce(get(values, stop) - values[start], lit(0.0))
        return transform(
            sequence(start, stop - 1),
            lambda i: values[start] + delta * (i - start) / (stop - start),
        )

    non_null_positions = array_compact(
        transform(values, lambda value, i: when(value.isNotNull(), i))
    )
    leading_nulls = F.slice(values, 1, coalesce(get(known_positions, 0), size(values)))
    filled = concat(
        leading_nulls, flatten(transform(known_positions, interpolate_segment))
    )
    return (
        df.withColumn("_known", non_null_positions)
        .withColumn(array_col, filled)
        .drop("_known")
    )


def select_struct_fields(df: DataFrame, struct_col: str) -> DataFrame:
    """Select all non-struct columns and the fields of ``struct_col``."""
    non_struct_columns = [
        column(field.name)
        for field in df.schema
        if not isinstance(field.dataType, StructType)
    ]
    return df.select(*non_struct_columns, f"{quoted(struct_col)}.*")


def flatten_structs(df: DataFrame, separator: str | None = "_") -> DataFrame:
    """Expand struct columns into their fields, prefixed with the struct name unless ``separator`` is ``None``."""
    columns = []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            prefix = "" if separator is None else field.name + separator
            columns += [
                column(field.name)[name].alias(prefix + name)
                for name in field.dataType.names
            ]
        else:
            columns.append(column(field.name))
    return df.select(*columns)


def explode_cases(
    df: DataFrame, label_col: str, cases: dict[object, dict[str, Column]]
) -> DataFrame:
    """Explode each row into one row per case in a single scan, adding its name as ``label_col`` and its columns."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(field) for field, value in columns.items()),
        )
        for name, columns in cases.items()
    ]
    return df.select("*", inline(array(*structs)))
