"""Streaming query helpers. Queries stop after processing the available input and resume from their checkpoint."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fitloom.runtime.batches import map_batches, to_numpy
from fitloom.runtime.session import ship_package, temporary_settings
from fitloom.runtime.storage import is_local

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Run a streaming query over all available input, checkpointing offsets and state to ``<folder>/progress``.

    State can exceed memory, so clusters use the RocksDB state store unless the session configures another provider.
    """
    ship_package(spark)
    use_current_provider = is_local(spark) or spark.conf.get(
        _STATE_STORE_PROVIDER_KEY, None
    )
    with temporary_settings(
        spark,
        {} if use_current_provider else {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER},
    ):
        query = (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode="append",
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch. The last batch may be replayed after a crash."""
    run_available_now(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        folder,
    )


def deduplicate_within_batches(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every copy of a row to one task. Deduplicating locally first limits that skew.
    """

    def deduplicate_batch(batch: pa.RecordBatch):
        indexed = (
            pa.table(batch)
            .select(key_cols)
            .append_column("_row", pa.array(np.arange(batch.num_rows)))
        )
        deduplicated = batch.take(
            to_numpy(
                indexed.group_by(key_cols, use_threads=False).aggregate(
                    [("_row", "min")]
                )["_row_min"]
            )
        )
        yield dict(zip(deduplicated.schema.names, deduplicated.columns))

    return map_batches(stream, deduplicate_batch, stream.schema)


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Evaluate a micro-batch and discard the output. Stateful queries require this even for already written batches."""
    batch_df.write.format("noop").mode("append").save()
