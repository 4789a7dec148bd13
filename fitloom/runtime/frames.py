"""Helpers for referencing columns and moving small tables between the driver and Spark."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnOrName = Column | str


class SizeLimitError(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value) -> Column:
    """Convert ``value`` to a ``Column``, treating strings as exact column names and other non-columns as literals."""
    if isinstance(value, Column):
        return value
    return expr(quoted(value)) if isinstance(value, str) else lit(value)


def double(value: float | None) -> str:
    """Format a number as a full-precision SQL double literal."""
    return "DOUBLE(NULL)" if value is None else f"DOUBLE('{float(value)!r}')"


def names(value: str | Iterable[str]) -> list[str]:
    """Convert a single name or an iterable of names to a list."""
    return [value] if isinstance(value, str) else list(value)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``SizeLimitError`` rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise SizeLimitError(f"More than {max_rows:,} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, transferring them to the JVM through Arrow."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [[] for _ in arrow_schema]
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. An already persisted DataFrame stays persisted."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
