"""Assign rows to equal-sized batches, reshuffled each epoch, without sorting a copy of the table per epoch.

Each epoch orders rows by the hexadecimal MD5 of ``<epoch>:<key>``, which other tools can reproduce. A histogram of
digest prefixes identifies the few rows near a batch boundary, and only those rows are ranked.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    md5,
    sequence,
    size,
    substring,
    transform,
)

from fitloom.functions.arrays import bind, constant
from fitloom.operators.ordering import with_position
from fitloom.runtime.frames import column, create_local_dataframe
from fitloom.runtime.storage import pin

_HISTOGRAM_DIGITS = 2
_DIGEST_UPPER_BOUND = "g"


def _digest(epoch: Column, key: str) -> Column:
    return md5(concat_ws(":", epoch.cast("string"), column(key).cast("string")))


def _find_batch_boundaries(
    df: DataFrame, key: str, epochs: int, n_batches: int
) -> np.ndarray:
    """Return an ``(epochs, n_batches - 1)`` array with the starting digest of every batch except the first."""
    epoch_keys = df.select(
        column(key).alias("key"),
        explode(sequence(lit(0), lit(epochs - 1))).alias("epoch"),
    )
    digests = epoch_keys.select("epoch", _digest(col("epoch"), "key").alias("digest"))
    digests = digests.withColumn("cell", substring("digest", 1, _HISTOGRAM_DIGITS))
    splits = []
    histogram = digests.groupBy("epoch", "cell").count().toArrow().to_pandas()
    for epoch, buckets in histogram.sort_values("cell").groupby("epoch"):
        offsets = np.append(0, buckets["count"].cumsum())
        batch_size, remainder = divmod(offsets[-1], n_batches)
        for batch in range(1, min(n_batches, offsets[-1])):
            position = batch * batch_size + min(batch, remainder)
            bucket_index = np.searchsorted(offsets, position, side="right") - 1
            splits.append(
                (
                    epoch,
                    buckets["cell"].iloc[bucket_index],
                    position - offsets[bucket_index],
                    batch,
                )
            )
    splits_df = create_local_dataframe(
        df.sparkSession, splits, "epoch int, cell string, position bigint, batch int"
    )
    candidates = pin(digests.join(broadcast(splits_df), ["epoch", "cell"], "left_semi"))
    boundary_df = with_position(candidates, "digest", ["epoch", "cell"]).join(
        broadcast(splits_df), ["epoch", "cell", "position"]
    )
    boundaries = np.full((epochs, n_batches - 1), _DIGEST_UPPER_BOUND, object)
    for row in boundary_df.collect():
        boundaries[row.epoch, row.batch - 1] = row.digest
    return boundaries


def assign_epoch_batches(
    df: DataFrame, key: str, epochs: int, n_batches: int
) -> Column:
    """Return an array column with each row's batch index for every epoch. ``key`` must be unique in ``df``.

    Batch sizes within an epoch differ by at most one, with the remainder going to the first batches.
    """

    def get_batch_index(boundaries: Column, epoch: Column) -> Column:
        return bind(
            _digest(epoch, key),
            lambda digest: size(F.filter(boundaries, lambda bound: bound <= digest)),
        )

    return transform(
        constant(_find_batch_boundaries(df, key, epochs, n_batches), "string"),
        get_batch_index,
    )
