"""Read and write folders of image files. DataFrames hold each image as unsigned bytes in row-major RGB order."""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from fitloom.runtime.batches import apply_arrow_udf, map_batches
from fitloom.runtime.storage import make_new_folder
from fitloom.sources.files import create_file

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour types by number of channels: greyscale, RGB, RGBA.
_PNG_COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode an array of shape ``(height, width, channels)`` as an 8-bit PNG."""

    def encode_chunk(chunk_type: bytes, body: bytes) -> bytes:
        return (
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", zlib.crc32(chunk_type + body))
        )

    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, _PNG_COLOUR_TYPES[channels], 0, 0, 0
    )
    unfiltered_scanlines = np.pad(
        pixels.reshape(height, -1), ((0, 0), (1, 0))
    ).tobytes()
    chunks = (
        encode_chunk(b"IHDR", header),
        encode_chunk(b"IDAT", zlib.compress(unfiltered_scanlines)),
        encode_chunk(b"IEND", b""),
    )
    return _PNG_SIGNATURE + b"".join(chunks)


def write_png_files(
    images_df: DataFrame, folder: str, shape: tuple[int, int, int]
) -> int:
    """Write one PNG per row to a new folder. Rows need a unique ``file_name`` and ``rgb`` bytes matching ``shape``."""
    folder = make_new_folder(images_df.sparkSession, folder)

    def write_batch(batch: pa.RecordBatch):
        for name, rgb in zip(batch["file_name"].to_pylist(), batch["rgb"]):
            if "/" in name:
                raise ValueError(f"Not a plain file name: {name!r}")
            with create_file(f"{folder}/{name}") as stream:
                stream.write(
                    encode_png(np.frombuffer(rgb.as_buffer(), np.uint8).reshape(shape))
                )
        yield {"n": [batch.num_rows]}

    return (
        map_batches(images_df.select("file_name", "rgb"), write_batch, "n bigint")
        .agg(F.sum("n"))
        .collect()[0][0]
        or 0
    )


def _iter_pixel_arrays(
    data: pa.Array, heights: pa.Array, widths: pa.Array
) -> Iterator[np.ndarray]:
    for content, height, width in zip(data, heights.to_pylist(), widths.to_pylist()):
        yield np.frombuffer(content.as_buffer(), np.uint8).reshape(height, width, -1)


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Decode images to ``file_name``, ``height``, ``width``, ``channels`` and ``rgb``. Fails on non-image files."""

    def bgr_to_rgb(data, heights, widths, origins):
        for height, origin in zip(heights.to_pylist(), origins.to_pylist()):
            if height < 0:
                raise ValueError(f"{origin} is not an image")
        return [
            np.dstack([pixels[..., 2::-1], pixels[..., 3:]]).tobytes()
            for pixels in _iter_pixel_arrays(data, heights, widths)
        ]

    decoded_df = spark.read.format("image").load(path).select("image.*")
    return decoded_df.select(
        url_decode(
            replace(substring_index("origin", "/", -1), lit("+"), lit("%2B"))
        ).alias("file_name"),
        "height",
        "width",
        col("nChannels").alias("channels"),
        apply_arrow_udf(
            bgr_to_rgb, "binary", "data", "height", "width", "origin"
        ).alias("rgb"),
    )


def scaled_pixels() -> Column:
    """Return the pixel values of a ``read_images`` row as a flat array scaled to 0..1."""
    return apply_arrow_udf(
        lambda *image_cols: [
            pixels.ravel() / 255 for pixels in _iter_pixel_arrays(*image_cols)
        ],
        "array<double>",
        "rgb",
        "height",
        "width",
    )


def mean_intensities() -> Column:
    """Return the ``channel_means`` and top-to-bottom ``row_means`` of a ``read_images`` row, scaled to 0..1."""

    def compute_means(*image_cols):
        scanline_means = [
            pixels.mean(axis=1) / 255 for pixels in _iter_pixel_arrays(*image_cols)
        ]
        return {
            "channel_means": [m.mean(axis=0) for m in scanline_means],
            "row_means": [m.mean(axis=1) for m in scanline_means],
        }

    return apply_arrow_udf(
        compute_means,
        "channel_means array<double>, row_means array<double>",
        "rgb",
        "height",
        "width",
    )
