"""Read and write WARC files (ISO 28500) with one row per record: ordered ``headers`` and a binary ``block``.

Files are streamed within tasks, so each task buffers only a few megabytes of records regardless of file size.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    transform,
)

from fitloom.llm import blocks
from fitloom.runtime.batches import map_partitions
from fitloom.runtime.frames import ColumnOrName, column
from fitloom.runtime.storage import make_new_folder
from fitloom.sources.files import create_file, map_files, open_file

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
_COLUMNS = {
    "file": "string",
    "offset": "bigint",
    "headers": HEADERS_SCHEMA,
    "block": "binary",
    "error": "string",
}
_MAX_LINE_BYTES = 1 << 20
_MAX_BLOCK_BYTES = (1 << 31) - (1 << 24)


def header(name: str, headers: ColumnOrName = "headers") -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if there is none."""
    return get(
        F.filter(column(headers), lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def make_headers(values: dict[str, Column]) -> Column:
    """Build a ``headers`` column, omitting null values."""
    fields = (
        struct(lit(name).alias("name"), col.cast("string").alias("value"))
        for name, col in values.items()
    )
    return F.filter(array(*fields), lambda field: field["value"].isNotNull())


def record_id(*parts: Column) -> Column:
    """Generate a record id as a name-based UUID, so it is stable across task retries and reruns."""
    hex_digest = md5(concat_ws("\n", *parts))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def digest(content: Column) -> Column:
    """Return the SHA-256 digest in the ``algorithm:value`` format used in WARC headers."""
    return concat(lit("sha256:"), sha2(content, 256))


def parse_fields(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines into pairs. A line starting with whitespace continues the previous field."""
    fields = []
    for raw_line in lines:
        line = raw_line.decode("utf-8", "replace")
        if fields and line[:1] in (" ", "\t"):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _read_header_lines(stream: io.BufferedIOBase) -> Iterator[bytes]:
    while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
        yield line


def _parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Yield ``(offset, headers, block, error)`` for each record and each corrupt byte range between records."""
    offset, resyncing = 0, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if not line.startswith(b"WARC/"):
                if line.strip() and not resyncing:
                    resyncing = True
                    yield stream.tell() - len(
                        line
                    ), None, None, "bytes outside any record"
                continue
            offset = stream.tell() - len(line)
            headers = parse_fields(_read_header_lines(stream))
            length = next(
                (value for name, value in headers if name.lower() == "content-length"),
                "",
            )
            if resyncing := not (
                length.isdecimal()
                and len(length) < 20
                and int(length) <= _MAX_BLOCK_BYTES
            ):
                yield offset, headers, None, "no usable Content-Length"
            else:
                block = stream.read(int(length))
                yield offset, headers, block, (
                    None if len(block) == int(length) else "the block is cut short"
                )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield offset, None, None, f"the rest of the file cannot be unpacked: {error}"


def _read_file(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        rows, buffered_bytes = [], 0
        for record in _parse_records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        ):
            rows.append((path, *record))
            buffered_bytes += 1024 + len(record[2] or b"")
            if buffered_bytes >= blocks.BLOCK_BYTES:
                yield dict(zip(_COLUMNS, zip(*rows)))
                rows, buffered_bytes = [], 0
        if rows:
            yield dict(zip(_COLUMNS, zip(*rows)))


def read_warc(spark: SparkSession, path: str, pattern: str = "*.warc*") -> DataFrame:
    """Read records from the plain or gzipped WARC files under ``path``.

    Each row has ``file``, ``offset`` (in the decompressed file), ``headers``, ``block`` and ``error``, which is null
    for valid records. Corrupt data produces an error row, and reading resumes at the next record where possible.
    """
    return map_files(
        spark,
        path,
        pattern,
        _read_file,
        ", ".join(f"`{name}` {dtype}" for name, dtype in _COLUMNS.items()),
    )


def _serialise_record() -> Column:
    """Each row as the bytes of a record. ``Content-Length`` is set from the block, and a null block is empty."""

    def format_header(field: Column) -> Column:
        return regexp_replace(
            concat(field["name"], lit(": "), field["value"]), r"[\r\n]+", " "
        )

    block = coalesce("block", lit(b""))
    lines = transform(
        F.filter("headers", lambda field: lower(field["name"]) != "content-length"),
        format_header,
    )
    content_length = concat(lit("Content-Length: "), octet_length(block).cast("string"))
    record_header = concat_ws(
        "\r\n", lit("WARC/1.1"), lines, content_length, lit("\r\n")
    )
    return concat(record_header.cast("binary"), block, lit(b"\r\n\r\n"))


def write_warc(
    records: DataFrame,
    folder: str,
    suffix: str = ".warc.gz",
    compression_level: int = 6,
) -> int:
    """Write each partition as one file in the new ``folder``, and return the number of records.

    If ``suffix`` ends in ``.gz``, each record is compressed as a separate gzip member. A file gets its final name only
    once it is complete, and a retried task overwrites its own file.
    """
    folder = make_new_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (batch := next(batches, None)) is None:
            return
        with create_file(
            f"{folder}/part-{TaskContext.get().partitionId():06d}{suffix}"
        ) as file:
            while batch is not None:
                for row_slice in blocks.text_slices(batch[0]):
                    members = batch[0][row_slice].to_pylist()
                    if suffix.endswith(".gz"):
                        members = [
                            gzip.compress(member, compression_level, mtime=0)
                            for member in members
                        ]
                    file.write(b"".join(members))
                yield {"n": [batch.num_rows]}
                batch = next(batches, None)

    counts_df = map_partitions(
        records.select(_serialise_record().alias("record")), write_partition, "n bigint"
    )
    return counts_df.agg(F.sum("n")).first()[0] or 0
