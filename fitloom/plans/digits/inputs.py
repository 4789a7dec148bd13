"""Reader and constants for the digit images table."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.tables import read_table

KEY = "image_id"
SHAPE = (28, 28)
N_PIXELS = 784
MAX_PIXEL_VALUE = 255.0
DIGITS = list(range(10))
IS_TRAIN = "usage_set = 'train'"
IS_TEST = "usage_set = 'test'"
LABELLED_TRAIN = f"{IS_TRAIN} AND label IS NOT NULL"


def read_digits(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the digit images table, with columns ``image_id``, ``usage_set``, ``label`` and ``pixels``."""
    return read_table(spark, data_dir, "digit_images", spread)
