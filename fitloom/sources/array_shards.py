"""Read and write tables of vectors as shards in common array formats.

``npy`` and ``raw`` (little-endian 32-bit floats) shards have a ``.ids`` sidecar file of little-endian 64-bit keys,
``npz`` shards hold the arrays ``ids`` and ``values``, and ``text`` shards start each line with the key.
"""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from fitloom.runtime.batches import to_numpy
from fitloom.runtime.frames import column
from fitloom.sources.delimited import read_matrix_text, write_matrix_text
from fitloom.sources.files import create_file, map_files, open_file, write_file_shards

SHARD_FORMATS = ("npy", "npz", "raw", "text")
_VALUES_PER_BATCH = 2_000_000


def _check_format(shard_format: str) -> None:
    if shard_format not in SHARD_FORMATS:
        raise ValueError(f"Unknown shard format: {shard_format!r}")


def write_array_shards(
    df: DataFrame, folder: str, key: str, vector_col: str, shard_format: str
) -> None:
    """Write fixed-length vectors and their integer keys to a new folder."""
    _check_format(shard_format)
    if shard_format == "text":
        write_matrix_text(df, folder, vector_col, key)
        return

    def write_shard(shard: pa.Table, path_stem: str) -> None:
        ids = to_numpy(shard["id"], "<i8")
        values = to_numpy(shard["values"])
        buffer = io.BytesIO()
        if shard_format == "npz":
            np.savez(buffer, ids=ids, values=values)
        else:
            with create_file(f"{path_stem}.ids") as stream:
                stream.write(ids.tobytes())
            if shard_format == "npy":
                np.save(buffer, values)
            else:
                buffer.write(values.astype("<f4").tobytes())
        with create_file(f"{path_stem}.{shard_format}") as stream:
            stream.write(buffer.getbuffer())

    vectors_df = df.select(column(key).alias("id"), column(vector_col).alias("values"))
    write_file_shards(vectors_df, folder, "id", size("values") * 8, write_shard)


def _load_shard(
    path: str, shard_format: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    with open_file(path) as stream:
        content = stream.read()
    if shard_format == "npz":
        arrays = np.load(io.BytesIO(content), allow_pickle=False)
        ids, values = arrays["ids"], arrays["values"]
    else:
        with open_file(path.removesuffix(shard_format) + "ids") as stream:
            ids = np.frombuffer(stream.read(), "<i8")
        if shard_format == "npy":
            values = np.load(io.BytesIO(content), allow_pickle=False)
        else:
            values = (
                None
                if len(content) % (4 * width)
                else np.frombuffer(content, "<f4").reshape(-1, width)
            )
    if values is None or values.shape != (len(ids), width):
        raise ValueError(f"{path} does not hold {len(ids)} rows of {width} values")
    return ids, values


def read_array_shards(
    spark: SparkSession,
    folder: str,
    key: str,
    vector_col: str,
    shard_format: str,
    width: int,
):
    """Read shards as a DataFrame of keys and vectors of doubles. Fails if a shard does not match ``width``."""
    _check_format(shard_format)
    if shard_format == "text":
        return read_matrix_text(spark, folder, vector_col, width, key)
    batch_size = max(1, _VALUES_PER_BATCH // width)

    def read_shard(path: str):
        ids, values = _load_shard(path, shard_format, width)
        for start in range(0, len(ids), batch_size):
            yield {
                "id": ids[start : start + batch_size],
                "values": values[start : start + batch_size].astype(np.float64),
            }

    return map_files(
        spark,
        folder,
        f"*.{shard_format}",
        read_shard,
        "id bigint, values array<double>",
    ).toDF(key, vector_col)
