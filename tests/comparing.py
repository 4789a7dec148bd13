"""Assertion helpers. Floating-point values are compared within a tolerance, and all other values exactly."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_matrix(vectors: pd.Series) -> np.ndarray:
    """Convert a column of arrays to a matrix of doubles."""
    return np.array(vectors.tolist(), dtype=float)


def assert_close(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that shapes match and values agree within a relative or absolute ``tolerance``. Nulls compare equal."""
    actual, expected = (
        to_matrix(x) if isinstance(x, pd.Series) else np.array(x, dtype=float)
        for x in (actual, expected)
    )
    assert expected.ndim == 0 or actual.shape == expected.shape
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=tolerance)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        values = (
            column.to_numpy(zero_copy_only=False) for column in (actual, expected)
        )
        np.testing.assert_allclose(*values, rtol=1e-8, atol=1e-7, err_msg=name)
    else:
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type} is not {expected.type}"
        mismatches = pc.not_equal(actual, expected)
        assert not pc.any(
            mismatches
        ).as_py(), f"{name}: {actual.filter(mismatches)[0]} is not {expected.filter(mismatches)[0]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )
