"""Read and write custom file formats from within Spark tasks, on storage shared by all executors."""

import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    length,
    lit,
    pmod,
    split,
    try_element_at,
    xxhash64,
)

from fitloom.runtime.batches import MAX_TASKS, iter_groups, map_batches, map_groups
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.session import get_parallelism
from fitloom.runtime.storage import make_new_folder, pin, qualify_path

BYTES_PER_FILE = 64 << 20
_BYTES_PER_BATCH = 16 << 20
_FILE_OPEN_COST_BYTES = 16 << 10
_TEMP_FILE_PREFIX = "_draft-"


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a qualified path for reading."""
    fs, fs_path = _resolve_file_system(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    fs, fs_path = _resolve_file_system(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), _TEMP_FILE_PREFIX + uuid.uuid4().hex
    )
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def write_file_shards(
    df: DataFrame,
    folder: str,
    key: str,
    row_bytes: Column,
    write_shard: Callable[[pa.Table, str], None],
) -> int:
    """Hash-partition rows by key into shards of bounded size and call ``write_shard(shard, path_stem)`` on each.

    ``folder`` must be new. A retried task writes the same rows to the same paths. Returns the number of rows.
    """
    spark = df.sparkSession
    folder = make_new_folder(spark, folder)
    total_bytes = df.agg(F.sum(row_bytes.cast("long"))).collect()[0][0] or 0
    n_shards = max(get_parallelism(spark), math.ceil(total_bytes / BYTES_PER_FILE))

    def write_groups(table: pa.Table, group_starts):
        for shard in iter_groups(table, group_starts):
            write_shard(shard, f"{folder}/part-{shard['_bundle'][0].as_py():06d}")
            yield {"n": [shard.num_rows]}

    sharded_df = df.withColumn("_bundle", pmod(xxhash64(key), lit(n_shards)))
    row_counts_df = map_groups(
        sharded_df, ["_bundle"], [key], write_groups, "n bigint", tasks=2 * n_shards
    )
    return row_counts_df.agg(F.sum("n")).collect()[0][0] or 0


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its relative ``path`` in a new folder. Returns the number of files."""

    def write_shard(shard: pa.Table, path_stem: str) -> None:
        root = posixpath.dirname(path_stem)
        paths = shard["path"].to_pylist()
        if unsafe_paths := [path for path in paths if ".." in path.split("/")]:
            raise ValueError(f"{unsafe_paths[0]} does not lie within the folder.")
        for parent in set(map(posixpath.dirname, paths)):
            fs, fs_path = _resolve_file_system(f"{root}/{parent}")
            fs.create_dir(fs_path)
        for path, content in zip(paths, shard["content"].to_pylist()):
            with create_file(f"{root}/{path}") as stream:
                stream.write(content)

    cost_bytes = length("content") + _FILE_OPEN_COST_BYTES
    return write_file_shards(
        files_df.select("path", "content"), folder, "path", cost_bytes, write_shard
    )


def _count_read_tasks(listing_df: DataFrame) -> int:
    """Return the task count: one per large file or group of small files, to keep task retries cheap."""
    n_files, cost_bytes = listing_df.agg(
        count("*"), F.sum(col("length") + _FILE_OPEN_COST_BYTES)
    ).collect()[0]
    return min(n_files, math.ceil((cost_bytes or 0) / BYTES_PER_FILE), MAX_TASKS)


def map_files(
    spark: SparkSession,
    path: str,
    pattern: str,
    read: Callable[[str], Iterator[dict]],
    schema,
    stream: bool = False,
) -> DataFrame:
    """Return the rows that ``read(file_path)`` yields for each file under ``path`` whose name matches ``pattern``.

    Like all Spark readers, this skips empty and hidden files. With ``stream``, each new file is read once.
    """
    reader = (spark.readStream if stream else spark.read).format("binaryFile")
    reader = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    listing_df = reader.options(pathGlobFilter=pattern, recursiveFileLookup=True).load(
        path
    )

    def read_batch(batch: pa.RecordBatch):
        for uri in batch[0].to_pylist():
            yield from read(unquote(uri))

    n_tasks = max(
        get_parallelism(spark), 0 if stream else _count_read_tasks(listing_df)
    )
    return map_batches(
        listing_df.select("_metadata.file_path").repartition(n_tasks),
        read_batch,
        schema,
    )


def batch_files(
    files: Iterable[tuple[str, bytes]],
) -> Iterator[tuple[list[str], list[bytes]]]:
    """Group files into batches of a few megabytes, yielding parallel lists of names and contents."""
    names, contents, batch_bytes = [], [], 0
    for name, content in files:
        names.append(name)
        contents.append(content)
        batch_bytes += len(name) + len(content)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield names, contents
            names, contents, batch_bytes = [], [], 0
    yield names, contents


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` and ``n_bytes`` of every file under ``root``, including empty and hidden files.

    Uncommitted temporary files are excluded. Spark tasks list the folders in parallel, breadth-first.
    """

    def list_entries(batch: pa.RecordBatch):
        for folder in batch["path"].to_pylist():
            fs, fs_path = _resolve_file_system(folder)
            entries = fs.get_file_info(pyarrow.fs.FileSelector(fs_path))
            entries = [
                entry
                for entry in entries
                if not entry.base_name.startswith(_TEMP_FILE_PREFIX)
            ]
            yield {
                "path": [f"{folder}/{entry.base_name}" for entry in entries],
                "n_bytes": [entry.size if entry.is_file else None for entry in entries],
                "is_folder": [
                    entry.type == pyarrow.fs.FileType.Directory for entry in entries
                ],
            }

    schema = "path string, n_bytes bigint, is_folder boolean"
    listing_df = level_df = create_local_dataframe(
        spark, [(qualify_path(spark, root), None, True)], schema
    )
    while n_folders := level_df.filter("is_folder").count():
        folders_df = level_df.filter("is_folder").repartition(
            min(n_folders, get_parallelism(spark))
        )
        level_df = pin(map_batches(folders_df, list_entries, schema))
        listing_df = listing_df.union(level_df)
    return listing_df.dropna(subset="n_bytes").drop("is_folder")


def label_by_folder(
    files_df: DataFrame, path: str, min_name_length: int = 0
) -> DataFrame:
    """Add ``folder`` and ``file_name`` from the ``path`` column, dropping names shorter than ``min_name_length``."""
    segments = split(path, "/")
    labelled_df = files_df.withColumns(
        {
            "folder": try_element_at(segments, lit(-2)),
            "file_name": element_at(segments, -1),
        }
    )
    return labelled_df.filter(length("file_name") >= min_name_length)


def read_labelled_files(
    spark: SparkSession, root: str, min_name_length: int = 0
) -> DataFrame:
    """Read each file under ``root`` as a row of ``folder`` (its label), ``file_name`` and ``content``."""

    def read_file(path: str) -> tuple[str, bytes]:
        with open_file(path) as file:
            return path, file.read()

    def read_batch(batch: pa.RecordBatch):
        for paths, contents in batch_files(map(read_file, batch["path"].to_pylist())):
            yield {"path": paths, "content": contents}

    listing_df = label_by_folder(list_files(spark, root), "path", min_name_length)
    cost_bytes = (
        listing_df.agg(F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES)).collect()[0][0]
        or 0
    )
    paths_df = listing_df.select("path").repartition(
        max(get_parallelism(spark), math.ceil(cost_bytes / BYTES_PER_FILE)), "path"
    )
    files_df = map_batches(paths_df, read_batch, "path string, content binary")
    return label_by_folder(files_df, "path").select("folder", "file_name", "content")
