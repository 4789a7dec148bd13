"""Readers for the two-moons and Swiss roll datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from fitloom.functions.numeric import all_finite
from fitloom.sources.tables import read_table

KEY = "point_id"
PLANE, SPACE = ["x1", "x2"], ["x1", "x2", "x3"]


def _read_points(
    spark: SparkSession, data_dir: str, shape: str, coordinates: list[str], spread: bool
) -> DataFrame:
    points = read_table(spark, data_dir, "shape_points", spread)
    valid_points = points.filter((col("shape") == shape) & all_finite(*coordinates))
    return valid_points.select(
        KEY, "label", *coordinates, array(*coordinates).alias("features")
    )


def read_moons(
    spark: SparkSession, data_dir: str, labelled: bool = True, spread: bool = False
) -> DataFrame:
    """Read the two-moons points with finite coordinates, adding the coordinates as a ``features`` array."""
    points = _read_points(spark, data_dir, "moons", PLANE, spread)
    return points.filter("label IS NOT NULL") if labelled else points


def read_swiss_roll(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the Swiss roll points with finite coordinates, adding the coordinates as a ``features`` array."""
    return _read_points(spark, data_dir, "roll", SPACE, spread)
