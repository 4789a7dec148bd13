"""Streaming jobs for training records, temperature readings, agent transitions and game frames."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.rewards import STEP_KEY
from fitloom.plans.agents.frames import COURT_LAYOUT, downsample_frames
from fitloom.plans.agents.moves import TRANSITION_COLUMNS
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.plans.readings import series
from fitloom.sources.records import read_numbered_lines
from fitloom.sources.tables import stream_table
from fitloom.streaming.recent import ReplayBuffer, maintain_latest_per_key
from fitloom.streaming.records import LINE_KEY, MinibatchQueue, ingest_records
from fitloom.streaming.upserts import maintain_window_aggregates


def _stream_lines(spark: SparkSession, data_dir: str, from_files: bool) -> DataFrame:
    return (
        read_numbered_lines(spark, data_dir, stream=True)
        if from_files
        else stream_table(spark, data_dir, "record_lines")
    )


@job
def stream_record_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, from_files=False
) -> DataFrame:
    """Ingest a stream of training records exactly once, filling empty fields and quarantining invalid lines.

    With ``from_files``, ``data_dir`` contains raw CSV files instead of the ``record_lines`` table.
    """
    folder = Outputs(spark, output_dir, "record_ingest").folder
    records = ingest_records(
        _stream_lines(spark, data_dir, from_files), folder, may_repeat=not from_files
    )
    return records.select(*LINE_KEY, "is_valid", "features", "target")


@job
def stream_record_minibatches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size=2,
    is_last=True,
    from_files=False,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Shuffle a stream of training records into mini-batches, emitting each record exactly once.

    Set ``is_last=False`` if more input will follow, so that a partial batch stays buffered until it can be filled.
    """
    queue = MinibatchQueue(
        spark, Outputs(spark, output_dir, "record_minibatches").folder, size, seed=seed
    )
    queue.feed(_stream_lines(spark, data_dir, from_files), may_repeat=not from_files)
    if is_last:
        queue.close()
    return queue.batches()


@job
def stream_reading_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, hours=2
) -> DataFrame:
    """Maintain windowed temperature aggregates per station, handling late, out-of-order and duplicate readings."""
    readings = series.filter_valid_readings(stream_table(spark, data_dir, "readings"))
    folder = Outputs(spark, output_dir, "reading_bins").folder
    window_size = timedelta(hours=hours)
    return maintain_window_aggregates(
        readings,
        series.KEY,
        "local_time",
        window_size,
        series.bin_aggregates(),
        series.STATION,
        folder,
    )


@job
def stream_replay_buffer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity=500_000,
    batch_size=50,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Maintain a replay buffer of the latest streamed transitions and flag a randomly sampled training batch."""
    buffer = ReplayBuffer(
        spark,
        Outputs(spark, output_dir, "replay_buffer").folder,
        ["logged_at", *STEP_KEY],
        capacity,
    )
    transitions = buffer.feed(
        stream_table(spark, data_dir, "agent_moves").select(
            *STEP_KEY, *TRANSITION_COLUMNS, "logged_at"
        )
    )
    sampled = buffer.sample(transitions, batch_size, seed).select(
        "age_rank", lit(True).alias("in_sample")
    )
    flagged = transitions.join(sampled, "age_rank", "left").fillna(False, "in_sample")
    return flagged.select(
        *STEP_KEY, col("age_rank").cast("int"), *TRANSITION_COLUMNS, "in_sample"
    )


@job
def stream_frame_stack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n=3,
    as_channels=False,
) -> DataFrame:
    """Stack each game's latest ``n`` streamed frames to capture motion, as one faded image or ``as_channels``."""
    frames = downsample_frames(
        stream_table(spark, data_dir, "game_frames"), COURT_LAYOUT
    )
    folder = Outputs(spark, output_dir, "frame_stacks").folder
    latest = maintain_latest_per_key(
        frames, "game_id", "frame_no", "reduced", n, folder
    )
    image = (
        COURT_LAYOUT.as_channels("payloads").alias("channels")
        if as_channels
        else COURT_LAYOUT.fade("payloads").alias("faded")
    )
    return latest.select("game_id", col("numbers").alias("frame_nos"), image)
