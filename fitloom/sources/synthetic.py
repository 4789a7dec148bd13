"""Generate ranges, grids and reproducible synthetic datasets of any size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, cos, lit, sin

from fitloom.functions import draws
from fitloom.operators.ordering import integer_divide

DATASET_KINDS = ("linear", "quadratic", "signal", "moons", "roll", "arc")


def arange(
    spark: SparkSession,
    start: float,
    stop: float,
    step: float = 1.0,
    name: str = "value",
) -> DataFrame:
    """Return values from ``start`` (inclusive) to ``stop`` (exclusive), each with its ``index``."""
    count = max(0, math.ceil((stop - start) / step))
    return spark.range(count).select(
        col("id").alias("index"), (col("id") * float(step) + start).alias(name)
    )


def linspace(
    spark: SparkSession,
    start: float,
    stop: float,
    count: int,
    name="value",
    index="index",
) -> DataFrame:
    """Return ``count`` evenly spaced values from ``start`` to ``stop``, inclusive."""
    value = start + float(stop - start) * col("id") / max(count - 1, 1)
    return spark.range(count).select(col("id").alias(index), value.alias(name))


def from_function(
    spark: SparkSession, shape: Sequence[int], function: Callable[..., Column]
) -> DataFrame:
    """Return one row per element of ``shape``, with indices ``i0``, ``i1``, ... and ``value = function(*indices)``."""
    indices = [
        integer_divide("id", math.prod(shape[axis + 1 :])) % size
        for axis, size in enumerate(shape)
    ]
    index_cols = [index.alias(f"i{axis}") for axis, index in enumerate(indices)]
    return spark.range(math.prod(shape)).select(
        *index_cols, function(*indices).alias("value")
    )


def feature_grid(
    spark: SparkSession, ranges: dict[str, tuple[float, float]], points_per_axis: int
) -> DataFrame:
    """Build a regular grid over ``ranges``, with indices ``i0``, ``i1``, ..., for evaluating a decision surface."""
    grid_df = from_function(
        spark, [points_per_axis] * len(ranges), lambda *_: lit(None)
    )
    indices = [col(f"i{axis}").cast("int") for axis in range(len(ranges))]
    coords = [
        low + (high - low) * index / max(points_per_axis - 1, 1)
        for index, (low, high) in zip(indices, ranges.values())
    ]
    return grid_df.select(
        *indices, *(coord.alias(name) for name, coord in zip(ranges, coords))
    )


def dataset_columns(
    kind: str, key: draws.Key, noise: float | None = None, seed=draws.DEFAULT_SEED
) -> dict[str, Column]:
    """Return features ``x`` and target ``y`` for one of ``DATASET_KINDS``, deterministic given the seed and row key."""

    def uniform(name: str, low: float, high: float) -> Column:
        return draws.uniform(key, f"{kind}/{name}", seed, low, high)

    def add_noise(default_std: float, *values: Column) -> list[Column]:
        std = default_std if noise is None else noise
        return [
            x + draws.normal(key, f"{kind}/noise {i}", seed) * std if std else x
            for i, x in enumerate(values)
        ]

    if kind == "linear":
        u = uniform("u", 0, 2)
        x, (y,) = [u], add_noise(1.0, 4 + 3 * u)
    elif kind == "quadratic":
        u = uniform("u", -3, 3)
        x, (y,) = [u], add_noise(1.0, u * u / 2 + u + 2)
    elif kind == "signal":
        u = uniform("u", 0, 30)
        x, (y,) = [u], add_noise(0.0, u * sin(u) / 3 + 2 * sin(5 * u))
    elif kind == "moons":
        u = uniform("u", 0, math.pi)
        y = draws.integer(key, "moons/side", 0, 2, seed).cast("double")
        x = add_noise(0.15, y + (1 - 2 * y) * cos(u), y / 2 + (1 - 2 * y) * sin(u))
    elif kind == "roll":
        y = uniform("turn", 1.5 * math.pi, 4.5 * math.pi)
        x = add_noise(0.2, y * cos(y), uniform("depth", 0, 21), y * sin(y))
    elif kind == "arc":
        y = uniform("angle", -0.5, 1.5 * math.pi - 0.5)
        x0, x1 = cos(y) + sin(y) / 2, 0.7 * sin(y)
        x = add_noise(0.05, x0, x1, 0.1 * x0 + 0.3 * x1)
    else:
        raise ValueError(f"Unknown kind of dataset: {kind!r}")
    return {"x": array(*x), "y": y}


def make_dataset(
    spark: SparkSession,
    kind: str,
    n_rows: int,
    noise: float | None = None,
    seed=draws.DEFAULT_SEED,
):
    """Generate a synthetic dataset with ``n_rows`` rows of ``id``, ``x`` and ``y``."""
    return spark.range(n_rows).withColumns(dataset_columns(kind, "id", noise, seed))
