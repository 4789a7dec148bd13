"""Tables maintained by streaming upserts, such as window aggregates updated by late-arriving rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_seconds

from fitloom.functions import calendar
from fitloom.operators.timeseries import resample_non_empty
from fitloom.runtime.frames import column, create_local_dataframe, names
from fitloom.sources.versioned import UpsertTable
from fitloom.streaming.runner import (
    write_to_noop_sink,
    run_foreach_batch,
    deduplicate_within_batches,
)

ColumnNames = str | Sequence[str]


def maintain_table(updates: DataFrame, key_cols: ColumnNames, folder: str) -> DataFrame:
    """Upsert each micro-batch's changed rows into ``<folder>/table``, and return that table."""
    table = UpsertTable(updates.sparkSession, f"{folder}/table", key_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_id, batch_df):
            write_to_noop_sink(batch_df)

    run_foreach_batch(updates, folder, upsert_batch, mode="update")
    stored_df = table.read()
    return (
        create_local_dataframe(updates.sparkSession, [], updates.schema)
        if stored_df is None
        else stored_df
    )


def maintain_window_aggregates(
    stream: DataFrame,
    id_cols: ColumnNames,
    time_col: str,
    window_duration: timedelta,
    aggregates: dict[str, Column],
    by: ColumnNames,
    folder: str,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Maintain and return tumbling-window aggregates for each series, deduplicating rows on ``id_cols``.

    By default there is no watermark, so the state store keeps every ID and window. With ``watermark_delay``, windows
    starting more than that before the latest one are closed: their state is evicted and late rows may be dropped.
    """
    dedup_cols, group_cols = names(id_cols), names(by)
    stream = deduplicate_within_batches(
        stream.filter(column(time_col).isNotNull()), dedup_cols
    )
    if watermark_delay is not None:
        start_seconds = (
            calendar.time_bucket_index(time_col, window_duration)
            * int(window_duration.total_seconds())
            - calendar.SECONDS_BEFORE_1970
        )
        stream = stream.withColumn("_clock", timestamp_seconds(start_seconds))
        stream = stream.withWatermark(
            "_clock", f"{int(watermark_delay.total_seconds())} seconds"
        )
        dedup_cols = [*dedup_cols, "_clock"]
        group_cols = [*group_cols, "_clock"]
    aggregated_df = resample_non_empty(
        stream.dropDuplicates(dedup_cols),
        time_col,
        window_duration,
        aggregates,
        group_cols,
    )
    return maintain_table(
        aggregated_df.drop("_clock"), [*names(by), "bin_start"], folder
    )
