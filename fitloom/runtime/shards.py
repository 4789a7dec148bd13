"""Training data packed into NumPy blocks and cached on the executors for iterative algorithms."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from pyspark.sql.types import StructType

from fitloom.runtime import batches, noise
from fitloom.runtime.frames import cached
from fitloom.runtime.session import get_parallelism_per_job, get_parallelism

VALUES_PER_SHARD = 16_000_000
MIN_ROWS_PER_SHARD = 2048
_NON_FEATURE_VALUES_PER_ROW = 4
_VALUES_PER_SLICE = 200_000

Block = dict[str, np.ndarray]


def _iter_slices(block: Block, width: int | None) -> Iterator[Block]:
    n_rows = len(block["features"])
    width = width or block["features"].shape[1]
    rows_per_slice = max(64, _VALUES_PER_SLICE // width)
    for start in range(0, n_rows, rows_per_slice):
        yield {
            name: values[start : start + rows_per_slice]
            for name, values in block.items()
        }


def _downcast_to_bytes(values: np.ndarray) -> np.ndarray:
    """Downcast an integer matrix to ``uint8`` if its values fit (e.g. pixels), reducing data transfer on each pass."""
    fits_uint8 = (
        values.ndim == 2
        and values.dtype.kind == "i"
        and values.size
        and 0 <= values.min() <= values.max() <= 255
    )
    return values.astype(np.uint8) if fits_uint8 else values


@dataclass(frozen=True)
class Shards:
    """Cached blocks, each mapping column names to arrays. A lost shard is recomputed from its lineage."""

    packed: DataFrame
    count: int

    def sum(self, aggregate: Callable[[Block], object], finish: Callable | None = None):
        """Apply ``aggregate`` to each block and sum the results in a single pass.

        With ``finish``, the total stays on an executor and only ``finish(total)`` is returned.
        """
        return self.sum_shards(
            lambda blocks: batches.fold(map(aggregate, blocks), batches.add), finish
        )

    def sum_slices(
        self,
        aggregate: Callable[[Block], object],
        width: int | None = None,
        finish: Callable | None = None,
    ):
        """Like ``sum``, but over slices sized for the CPU cache. The row ``width`` defaults to that of ``features``."""
        return self.sum(
            lambda block: batches.fold(
                map(aggregate, _iter_slices(block, width)), batches.add
            ),
            finish,
        )

    def gathered(self, shards_per_task: int) -> "Shards":
        """Coalesce up to ``shards_per_task`` shards into each task without leaving this job's cores idle."""
        return self._in_tasks(
            max(
                get_parallelism_per_job(self.packed.sparkSession),
                math.ceil(self.count / shards_per_task),
            )
        )

    def on_all_cores(self, shards_per_task: int) -> "Shards":
        """Like ``gathered``, but balance tasks across all cluster cores, for a fit that may outlast concurrent jobs."""
        cores = get_parallelism(self.packed.sparkSession)
        return self._in_tasks(cores * math.ceil(self.count / (shards_per_task * cores)))

    def _in_tasks(self, count: int) -> "Shards":
        return (
            self if count >= self.count else Shards(self.packed.coalesce(count), count)
        )

    @contextmanager
    def thinned(self, fraction: float) -> Iterator["Shards"]:
        """Sample a ``fraction`` of the rows by key and cache them as separate shards within a ``with`` block."""

        def sample_blocks(blocks: Iterator[Block]) -> Iterator[dict]:
            samples = []
            for block in blocks:
                if (sample_mask := noise.uniform(block["key"], 0) < fraction).any():
                    samples.append(
                        {name: values[sample_mask] for name, values in block.items()}
                    )
            if samples:
                yield batches.to_pickled_row(
                    {
                        name: np.concatenate([sample[name] for sample in samples])
                        for name in samples[0]
                    }
                )

        with cached(self.map(sample_blocks, batches.PICKLED_SCHEMA)) as packed_df:
            yield Shards(packed_df, self.count).gathered(math.floor(1 / fraction))

    def sum_shards(
        self,
        aggregate: Callable[[Iterator[Block]], object],
        finish: Callable | None = None,
        merge=batches.add,
    ):
        """Apply ``aggregate`` to each shard's block iterator and merge the results in a single pass."""
        return batches.reduce_partitions(
            self.packed,
            lambda rows: aggregate(batches.unpickle_payloads(rows)),
            merge,
            self.count,
            finish,
        )

    def map(
        self,
        func: Callable[[Iterator[Block]], Iterable[dict]],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each shard's block iterator and return its output as a DataFrame."""
        return batches.map_partitions(
            self.packed, lambda rows: func(batches.unpickle_payloads(rows)), schema
        )


def min_shard_count(rows: int, width: int) -> int:
    """Return the minimum number of shards needed to stay within ``VALUES_PER_SHARD``."""
    return math.ceil(rows * (width + _NON_FEATURE_VALUES_PER_ROW) / VALUES_PER_SHARD)


def choose_shard_count(
    df: DataFrame, rows: int, width: int, min_rows: int = MIN_ROWS_PER_SHARD
) -> int:
    """Choose a shard count that bounds shard size, balances load across cores and avoids nearly empty shards."""
    cores = get_parallelism_per_job(df.sparkSession)
    min_shards = min_shard_count(rows, width)
    if min_shards > cores:
        return cores * math.ceil(min_shards / cores)
    return max(1, min_shards, min(cores, rows // min_rows))


def min_rows_per_linear_shard(width: int) -> int:
    """Return the minimum row count that justifies a task's overhead when each pass is only a matrix product."""
    return min(16_384, max(1024, 1_000_000 // width))


@contextmanager
def cached_shards(
    df: DataFrame, count: int, prepare: Callable[[Block], Block] | None = None
) -> Iterator[Shards]:
    """Repartition ``df`` evenly into ``count`` shards, apply ``prepare`` once to each block and cache the result.

    Rows are partitioned and sorted by the ``key`` column, which should hold a hash of the row ID, so that training does
    not depend on input partitioning or order. Without that column, rows are partitioned round-robin and assigned a key.
    """
    if "key" in df.columns:
        partitioned_df = df.repartition(count, "key")
    else:
        partitioned_df = df.repartition(count).withColumn(
            "key", xxhash64(monotonically_increasing_id())
        )

    def pack_batch(batch):
        block = {
            name: _downcast_to_bytes(batches.to_numpy(batch[name]))
            for name in batch.schema.names
        }
        yield batches.to_pickled_row(prepare(block) if prepare else block)

    # Identical plans share a cache entry. Make this plan unique so another fit on the same rows cannot unpersist it.
    pack_batch.cache_id = uuid.uuid4()
    with cached(
        batches.map_batches(
            partitioned_df.sortWithinPartitions("key"),
            pack_batch,
            batches.PICKLED_SCHEMA,
        )
    ) as packed_df:
        yield Shards(packed_df, count)
