"""Jobs that process game frames stored as raw bytes or image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_extract, struct

from fitloom.functions.images import FrameLayout
from fitloom.operators.ordering import first_per_group
from fitloom.operators.sequences import stack_recent
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.runtime.storage import pin
from fitloom.sources.image_files import mean_intensities, read_images
from fitloom.sources.tables import read_table

FRAME_KEY = ["game_id", "frame_no"]
SCREEN_SHAPE = (210, 160, 3)
# Half-resolution crops of the play area for two game types, and the channel sum of the player's colour.
MAZE_LAYOUT = FrameLayout(
    *SCREEN_SHAPE, rows=range(1, 176, 2), columns=range(0, 160, 2)
)
COURT_LAYOUT = FrameLayout(
    *SCREEN_SHAPE, rows=range(34, 194, 2), columns=range(0, 160, 2)
)
PLAYER_COLOUR_SUM = 448


def downsample_frames(frames: DataFrame, layout: FrameLayout) -> DataFrame:
    """Keep correctly sized frames, cropping and downsampling each into ``reduced`` before any shuffle."""
    return frames.filter(layout.fits("rgb")).select(
        *FRAME_KEY, layout.reduce("rgb").alias("reduced")
    )


def _downsample_and_deduplicate(frames: DataFrame, layout: FrameLayout) -> DataFrame:
    return first_per_group(downsample_frames(frames, layout), FRAME_KEY, "frame_no", 1)


@job
def frame_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample raw frames to 88x80 signed greyscale for a value network, and report incorrectly sized frames."""
    frames = read_table(spark, data_dir, "game_frames")
    invalid_df = (
        frames.filter(~MAZE_LAYOUT.fits("rgb"))
        .select(*FRAME_KEY, length("rgb").alias("n_bytes"))
        .distinct()
    )
    Outputs(spark, output_dir, "frame_prepare").write(wrong_size=invalid_df)
    return _downsample_and_deduplicate(frames, MAZE_LAYOUT).select(
        *FRAME_KEY, MAZE_LAYOUT.signed_grey("reduced", PLAYER_COLOUR_SUM).alias("grey")
    )


@job
def frame_stack(
    spark: SparkSession, data_dir: str, n: int = 3, as_channels: bool = False
) -> DataFrame:
    """Stack each frame with the preceding frames to capture motion, either by fading them or ``as_channels``."""
    frames = pin(
        _downsample_and_deduplicate(
            read_table(spark, data_dir, "game_frames"), COURT_LAYOUT
        )
    )
    stacks = stack_recent(
        frames.withColumn("frame", struct("frame_no", "reduced")),
        "frame",
        n,
        "frame_no",
        "game_id",
    )
    recent = col("recent.reduced")
    image = (
        COURT_LAYOUT.as_channels(recent).alias("channels")
        if as_channels
        else COURT_LAYOUT.fade(recent).alias("faded")
    )
    return stacks.select(*FRAME_KEY, col("recent.frame_no").alias("frame_nos"), image)


@job
def summarise_frame_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the colour images in ``data_dir``, named like ``game_7_frame_12.png``, and summarise pixel intensities."""
    images = read_images(spark, data_dir).withColumn("levels", mean_intensities())
    keys = [
        regexp_extract("file_name", r"game_(-?\d+)_frame_(-?\d+)", i + 1).cast("long")
        for i in range(2)
    ]
    channel_means = [
        col("levels.channel_means")[i].alias(f"mean_{name}")
        for i, name in enumerate(("red", "green", "blue"))
    ]
    key_columns = [value.alias(name) for value, name in zip(keys, FRAME_KEY)]
    return images.select(
        *key_columns, "height", "width", "channels", *channel_means, "levels.row_means"
    )
