"""Read Parquet tables stored as ``<folder>/<name>.parquet``, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime.frames import column
from fitloom.runtime.session import get_parallelism
from fitloom.runtime.storage import qualify_path, size_in_bytes

_WELL_SPLIT_BYTES_PER_CORE = 64 << 20


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    spread: bool = False,
    bytes_per_core: int = _WELL_SPLIT_BYTES_PER_CORE,
) -> DataFrame:
    """Read a Parquet table.

    Use ``spread`` for CPU-intensive jobs: a table too small for its files to occupy all cores is repartitioned by
    its first column. A table with at least ``bytes_per_core`` bytes per core is never repartitioned.
    """
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    n_cores = get_parallelism(spark)
    if spread and size_in_bytes(spark, path) < n_cores * bytes_per_core:
        return df.repartition(n_cores, column(df.columns[0]))
    return df


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a file stream, using its current schema."""
    path = f"{folder}/{name}.parquet"
    static_df = spark.read.parquet(path)
    files_per_batch = files_per_batch or 16 * get_parallelism(spark)
    reader = spark.readStream.schema(static_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    is_single_file = [
        qualify_path(spark, file) for file in static_df.inputFiles()[:1]
    ] == [qualify_path(spark, path)]
    # A streaming file source requires a folder or a glob, so for a single file use a glob that matches only that file.
    return reader.parquet(f"{folder}/{{{name}}}.parquet" if is_single_file else path)
