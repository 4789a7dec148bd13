"""Streaming ingestion of training records, and batching into shuffled mini-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.ordering import integer_divide
from fitloom.operators.sampling import shuffle
from fitloom.runtime.frames import cached, create_local_dataframe
from fitloom.sources.records import parse_records
from fitloom.sources.versioned import VersionedTableStore
from fitloom.streaming.runner import (
    run_available_now,
    run_foreach_batch,
    deduplicate_within_batches,
)

LINE_KEY = ["file_name", "line_no"]


def _deduplicate_lines(lines: DataFrame, may_repeat: bool) -> DataFrame:
    """Deduplicate lines if ``may_repeat``. Redelivery can happen at any time, so every key stays in the state store."""
    lines = lines.select(*LINE_KEY, "raw_line")
    return (
        deduplicate_within_batches(lines, LINE_KEY).dropDuplicates(LINE_KEY)
        if may_repeat
        else lines
    )


def ingest_records(
    lines: DataFrame, folder: str, n_features: int = 2, may_repeat: bool = True
) -> DataFrame:
    """Append each line of a stream exactly once to ``<folder>/records``, and return that table.

    The table is partitioned by ``is_valid``: valid rows hold ``features`` and ``target``, invalid rows ``raw_line``.
    Pass ``may_repeat=False`` to skip stateful deduplication when the source never redelivers a line.
    """
    records = parse_records(_deduplicate_lines(lines, may_repeat), n_features)
    records = records.withColumn("raw_line", expr("IF(is_valid, NULL, raw_line)"))
    writer = (
        records.writeStream.format("parquet")
        .partitionBy("is_valid")
        .option("path", f"{folder}/records")
    )
    run_available_now(lines.sparkSession, writer, folder)
    return lines.sparkSession.read.schema(records.schema).parquet(f"{folder}/records")


class MinibatchQueue:
    """Shuffles incoming records and writes each exactly once to numbered, fixed-size mini-batches.

    Every micro-batch writes one table version. Leftover records that do not fill a mini-batch are flagged
    ``is_waiting`` in that version and shuffled into the next micro-batch.
    """

    _SCHEMA = "file_name string, line_no bigint, features array<double>, target int, batch_no bigint, slot int"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int,
        n_features: int = 2,
        seed: int = DEFAULT_SEED,
    ):
        self._spark = spark
        self._folder = folder
        self._size = size
        self._n_features = n_features
        self._seed = seed
        self._versions = VersionedTableStore(spark, f"{folder}/batches")

    def feed(self, lines: DataFrame, may_repeat: bool = True) -> None:
        """Parse a stream of lines and assign the valid records to mini-batches."""
        records = parse_records(
            _deduplicate_lines(lines, may_repeat), self._n_features
        ).filter("is_valid")
        run_foreach_batch(
            records.drop("raw_line", "is_valid"), self._folder, self._hand_out
        )

    def _hand_out(self, records: DataFrame, batch_id: int) -> None:
        first_batch_no = 0
        if (previous_df := self._versions.latest()) is not None:
            records = records.unionByName(
                previous_df.filter("is_waiting").select(records.columns)
            )
            first_batch_no = previous_df.selectExpr(
                "max(batch_no + IF(is_waiting, 0, 1))"
            ).collect()[0][0]
        with cached(records) as pending_df:
            if n_rows := pending_df.count():
                position = col("_place")
                batch_columns = {
                    "batch_no": first_batch_no + integer_divide(position, self._size),
                    "slot": (position % self._size).cast("int"),
                    "is_waiting": position >= n_rows - n_rows % self._size,
                }
                shuffled_df = shuffle(
                    pending_df, LINE_KEY, self._seed, name="_place", n_rows=n_rows
                )
                self._versions.write(
                    2 * batch_id, shuffled_df.withColumns(batch_columns).drop("_place")
                )

    def close(self) -> None:
        """Flush pending records as a final partial batch. Its odd version number cannot collide with a micro-batch."""
        if versions := self._versions.numbers():
            pending_df = self._versions.latest().filter("is_waiting")
            if not pending_df.isEmpty():
                self._versions.write(
                    versions[-1] + 1, pending_df.withColumn("is_waiting", lit(False))
                )

    def batches(self) -> DataFrame:
        """Return all records emitted so far, with their ``batch_no`` and ``slot``."""
        stored_df = self._versions.read()
        if stored_df is None:
            return create_local_dataframe(self._spark, [], self._SCHEMA)
        return stored_df.filter("NOT is_waiting").drop("is_waiting")
