"""Serialisation, augmentation and noise injection jobs for digit images."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.images import corrupt_each
from fitloom.operators.augment import shifted_copies
from fitloom.operators.columns import explode_cases
from fitloom.operators.joins import concat
from fitloom.plans.catalogue import job
from fitloom.plans.digits.inputs import (
    IS_TRAIN,
    KEY,
    N_PIXELS,
    SHAPE,
    MAX_PIXEL_VALUE,
    read_digits,
)
from fitloom.plans.outputs import Outputs
from fitloom.runtime.batches import apply_matrix_udf
from fitloom.runtime.session import map_concurrently
from fitloom.sources.array_shards import (
    SHARD_FORMATS,
    read_array_shards,
    write_array_shards,
)


def _checksums(vectors: np.ndarray) -> dict:
    n_rows, n_cols = vectors.shape
    weights = np.arange(1.0, n_cols + 1)
    return {
        "n_values": np.full(n_rows, n_cols),
        "pixel_sum": vectors.sum(axis=1),
        "weighted_sum": vectors @ weights,
    }


@job
def array_shards_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pixels as shards in each array format, read them back, and return checksums of the reloaded data."""
    outputs = Outputs(spark, output_dir, "array_shards")

    def run_round_trip(shard_format: str) -> DataFrame:
        images = read_digits(spark, data_dir, spread=shard_format == "text")
        shard_dir = outputs.path(shard_format)
        write_array_shards(images, shard_dir, KEY, "pixels", shard_format)
        reloaded = read_array_shards(
            spark, shard_dir, KEY, "pixels", shard_format, N_PIXELS
        )
        checksums = apply_matrix_udf(
            _checksums, "n_values int, pixel_sum bigint, weighted_sum bigint", "pixels"
        )
        return reloaded.withColumn("sums", checksums).select(
            lit(shard_format).alias("shard_format"), KEY, "sums.*"
        )

    return concat(map_concurrently(spark, run_round_trip, SHARD_FORMATS))


@job
def digits_shift_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the training set to five times its size with copies shifted by one pixel in each direction."""
    train_df = read_digits(spark, data_dir, spread=True).filter(IS_TRAIN)
    return shifted_copies(train_df, "pixels", SHAPE).select(
        KEY, "dx", "dy", "label", "pixels"
    )


@job
def digits_corrupt(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate three noisy copies of each image for denoising models: integer noise, Gaussian noise and dropout."""
    noise_params = {
        "integer": (100, 1.0),
        "gaussian": (1.0, MAX_PIXEL_VALUE),
        "dropout": (0.3, MAX_PIXEL_VALUE),
    }  # (level, divisor)
    images = read_digits(spark, data_dir, spread=True)
    images = images.withColumn(
        "copies", corrupt_each("pixels", KEY, noise_params, seed)
    )
    noisy_images = explode_cases(
        images,
        "noise_kind",
        {kind: {"noisy": col("copies")[kind]} for kind in noise_params},
    )
    return noisy_images.select(KEY, "noise_kind", "label", "noisy")
