"""Read and write compressed tar and zip archives as DataFrames of members. Each archive is streamed by one task."""

import io
import tarfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fitloom.sources.files import (
    create_file,
    batch_files,
    map_files,
    open_file,
    write_file_shards,
)

ARCHIVE_FORMATS = ("tgz", "tar.bz2", "zip")
_TAR_MODES = {"tgz": "w|gz", "tar.bz2": "w|bz2"}
_ARCHIVE_GLOB = "*.{tgz,tar,tar.gz,tar.bz2,zip}"


def _write_archive(
    stream, archive_format: str, members: Iterable[tuple[str, bytes]]
) -> None:
    if archive_format == "zip":
        with zipfile.ZipFile(stream, "w") as archive:
            for name, content in members:
                archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
        return
    with tarfile.open(fileobj=stream, mode=_TAR_MODES[archive_format]) as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))


def _iter_members(path: str) -> Iterator[tuple[str, BinaryIO]]:
    with open_file(path) as stream:
        if path.endswith(".zip"):
            with zipfile.ZipFile(stream) as archive:
                yield from (
                    (entry.filename, archive.open(entry))
                    for entry in archive.infolist()
                    if not entry.is_dir()
                )
        else:
            with tarfile.open(fileobj=stream, mode="r:*") as archive:
                yield from (
                    (entry.name, archive.extractfile(entry))
                    for entry in archive
                    if entry.isfile()
                )


def write_archives(members_df: DataFrame, folder: str, archive_format: str) -> int:
    """Write rows of ``member`` (a path) and ``content`` to size-limited archives in a new folder."""
    if archive_format not in ARCHIVE_FORMATS:
        raise ValueError(f"Unknown archive format: {archive_format!r}")

    def write_shard(table: pa.Table, path_stem: str) -> None:
        with create_file(f"{path_stem}.{archive_format}") as stream:
            _write_archive(
                stream,
                archive_format,
                zip(table["member"].to_pylist(), table["content"].to_pylist()),
            )

    return write_file_shards(
        members_df.select("member", "content"),
        folder,
        "member",
        length("content") + 512,
        write_shard,
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at or under ``path`` into one row of ``archive``, ``member`` and ``content`` per regular file."""

    def read_archive(archive_path: str):
        for members, contents in batch_files(
            (name, member.read()) for name, member in _iter_members(archive_path)
        ):
            yield {
                "archive": [archive_path] * len(members),
                "member": members,
                "content": contents,
            }

    return map_files(
        spark,
        path,
        _ARCHIVE_GLOB,
        read_archive,
        "archive string, member string, content binary",
    )


def map_members(
    spark: SparkSession,
    path: str,
    read_member: Callable[[str, BinaryIO], Iterator[dict]],
    schema,
) -> DataFrame:
    """Flat-map ``read_member(name, stream)`` over archive members, streaming them as they may not fit in memory."""
    return map_files(
        spark,
        path,
        _ARCHIVE_GLOB,
        lambda file: (
            batch for member in _iter_members(file) for batch in read_member(*member)
        ),
        schema,
    )
