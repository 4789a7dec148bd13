"""Pixel intensity features for digit images."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, reverse, transform

from fitloom.functions import arrays
from fitloom.functions.numeric import maximum
from fitloom.operators.joins import lookup
from fitloom.plans.catalogue import job
from fitloom.plans.digits.inputs import KEY, LABELLED_TRAIN, SHAPE, read_digits
from fitloom.runtime.storage import pin

_EVERY_SECOND = slice(None, None, 2)


def _mean_absolute_difference(other: Column) -> Column:
    return arrays.mean(arrays.elementwise("pixels", other, lambda a, b: F.abs(a - b)))


def _sum_positive_differences(left_col: str, right_col: str) -> Column:
    return arrays.total(
        arrays.elementwise(left_col, right_col, lambda a, b: maximum(a - b, 0.0))
    )


@job
def digit_ink_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's row and column sums, thumbnail, symmetry metrics and deviation from its class mean."""
    mean_image = vector_to_array(
        Summarizer.mean(array_to_vector(col("pixels").cast("array<double>")))
    )
    images = read_digits(spark, data_dir, spread=True)
    class_means = pin(
        images.filter(LABELLED_TRAIN).groupBy("label").agg(mean_image.alias("template"))
    )
    pixel_rows = arrays.reshape("pixels", SHAPE)
    views = {
        "mirrored": arrays.ravel(transform(pixel_rows, reverse)),
        "transposed": arrays.permute_axes("pixels", SHAPE),
    }
    axis_sums = arrays.hstack(
        *(arrays.reduce_axis("pixels", SHAPE, axis) for axis in (1, 0))
    )
    downsampled_rows = arrays.take(pixel_rows, _EVERY_SECOND, SHAPE[0])
    thumbnail = transform(
        downsampled_rows, lambda row: arrays.take(row, _EVERY_SECOND, SHAPE[1])
    )
    return lookup(images, class_means, "label").select(
        KEY,
        "label",
        arrays.add_bias(axis_sums).cast("array<int>").alias("profile"),
        thumbnail.cast("array<array<int>>").alias("thumbnail"),
        arrays.bind(views["mirrored"], _mean_absolute_difference).alias("mirror_gap"),
        arrays.bind(views["transposed"], _mean_absolute_difference).alias(
            "transpose_gap"
        ),
        _sum_positive_differences("pixels", "template").alias("excess_ink"),
        _sum_positive_differences("template", "pixels").alias("lacking_ink"),
    )
