"""Bounded streaming state: the latest observations per key, and a replay buffer of the most recent rows."""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators import ordering
from fitloom.operators.sampling import sample_rows
from fitloom.runtime.batches import map_batches
from fitloom.runtime.frames import cached, column, create_local_dataframe
from fitloom.sources.versioned import VersionedTableStore
from fitloom.streaming.runner import run_foreach_batch
from fitloom.streaming.upserts import maintain_table


def maintain_latest_per_key(
    stream: DataFrame,
    key_col: str,
    sequence_col: str,
    payload_col: str,
    n: int,
    folder: str,
) -> DataFrame:
    """Maintain and return a table of each key's ``n`` highest ``numbers``, ascending, with their binary ``payloads``.

    The state holds at most ``n`` payloads per key. Late rows are merged in sequence order and duplicates are dropped.
    """
    keyed_df = stream.select(
        column(key_col).alias("key"),
        column(sequence_col).cast("long").alias("number"),
        column(payload_col).alias("payload"),
    )

    def keep_latest_in_batch(batch: pa.RecordBatch):
        entries = (
            batch.select(["key", "number"])
            .to_pandas()
            .drop_duplicates()
            .sort_values("number")
        )
        latest_rows = batch.take(
            entries.groupby("key", dropna=False).tail(n).index.to_numpy()
        )
        yield dict(zip(latest_rows.schema.names, latest_rows.columns))

    def update_state(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = dict(zip(*state.get)) if state.exists else {}
        for batch in batches:
            latest = dict(
                sorted(
                    {
                        **latest,
                        **dict(zip(batch["number"].tolist(), batch["payload"])),
                    }.items()
                )[-n:]
            )
        numbers = list(latest)
        payloads = [bytes(payload) for payload in latest.values()]
        state.update((numbers, payloads))
        yield pd.DataFrame(
            {"key": group_key, "numbers": [numbers], "payloads": [payloads]}
        )

    # Filter before the shuffle to limit skew: a hot key sends at most n rows per Arrow batch to its single task.
    state_schema = "numbers array<bigint>, payloads array<binary>"
    output_schema = (
        f"key {keyed_df.schema['key'].dataType.simpleString()}, {state_schema}"
    )
    grouped = map_batches(keyed_df, keep_latest_in_batch, keyed_df.schema).groupBy(
        "key"
    )
    updates = grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    return maintain_table(updates, "key", folder).withColumnRenamed("key", key_col)


class ReplayBuffer:
    """Stores the latest ``capacity`` distinct rows of a stream by ``order_by``, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, order_by: Sequence[str], capacity: int
    ):
        self._spark = spark
        self._folder = folder
        self._order_by = list(order_by)
        self._capacity = capacity
        self._versions = VersionedTableStore(spark, f"{folder}/buffer")

    def feed(self, stream: DataFrame) -> DataFrame:
        """Ingest a stream and return the buffer contents. The latest row has ``age_rank`` 0."""
        run_foreach_batch(stream, self._folder, self._admit)
        buffer_df = self._versions.latest()
        if buffer_df is None:
            return create_local_dataframe(
                self._spark, [], stream.selectExpr("*", "0L AS age_rank").schema
            )
        return buffer_df

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        if (buffer_df := self._versions.latest()) is not None:
            sort_key = struct(*map(column, self._order_by))
            eviction_cutoff = (
                buffer_df.where(col("age_rank") == self._capacity - 1)
                .select(sort_key)
                .scalar()
            )
            batch_df = batch_df.where(coalesce(sort_key >= eviction_cutoff, lit(True)))
            batch_df = batch_df.unionByName(buffer_df.drop("age_rank"))
        with cached(batch_df.distinct()) as distinct_df:
            ranked_df = ordering.with_position(
                distinct_df, ordering.reverse_order(self._order_by), name="age_rank"
            )
            self._versions.write(
                batch_id, ranked_df.where(col("age_rank") < self._capacity)
            )

    def sample(
        self, buffer_df: DataFrame, size: int, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Sample a training batch from the buffer uniformly without replacement."""
        return sample_rows(buffer_df, self._order_by, size, seed)
