"""Readers and writers for CSV, JSON and plain numeric text files."""

import codecs
import csv
import io
import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import batched
from typing import BinaryIO, TextIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    raise_error,
    replace,
    size,
    split,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from fitloom.operators.columns import mask, move_first
from fitloom.runtime.frames import column
from fitloom.sources.archives import map_members
from fitloom.sources.files import map_files, open_file

# RFC 4180 quoting, preserving whitespace and line breaks inside fields.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Holds the raw line when a record has too few or too many fields.
CORRUPT_RECORD_KEY = "_line"
_ROWS_PER_BATCH = 10_000
_CHARACTERS_PER_READ = 1 << 20
_JSON_KEY_PATTERN = re.compile(r'\s*[{,]\s*("(?:[^"\\]|\\.)*")\s*:\s*')
_SPARK_CHARSETS = {"iso8859-1": "ISO-8859-1", "ascii": "US-ASCII", "utf-8-sig": "UTF-8"}


def to_spark_charset(encoding: str) -> str:
    """Convert a Python encoding name or alias, such as ``latin1``, to the charset name Spark uses."""
    canonical = codecs.lookup(encoding).name
    return _SPARK_CHARSETS.get(canonical, canonical.upper())


def _deduplicate_column_names(header: Sequence[str | None]) -> list[str]:
    seen, result = Counter(), []
    for index, name in enumerate(header):
        name = (name or f"column_{index}").lstrip("\ufeff").strip('"')
        result.append(f"{name}_{seen[name.lower()]}" if seen[name.lower()] else name)
        seen[name.lower()] += 1
    return result


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _check_header(header: Sequence[str], schema: StructType, source: str) -> None:
    if sorted(header) != sorted(schema.names):
        raise ValueError(
            f"{source} has the columns {list(header)}, not {schema.names}."
        )


def _infer_schema(raw_df: DataFrame, thousands: str) -> StructType:
    def is_castable(name: str, data_type: str) -> Column:
        return count(
            replace(column(name), lit(thousands)).try_cast(data_type)
        ) == count(column(name))

    castable = raw_df.agg(
        *(
            is_castable(name, data_type)
            for name in raw_df.columns
            for data_type in ("long", "double")
        )
    ).first()
    schema = StructType()
    for name, is_integer, is_numeric in zip(
        raw_df.columns, castable[::2], castable[1::2]
    ):
        schema.add(name, "long" if is_integer else "double" if is_numeric else "string")
    return schema


def _cast_field(field: StructField, thousands: str) -> Column:
    value = column(field.name)
    value = (
        replace(value, lit(thousands))
        if isinstance(field.dataType, NumericType)
        else value
    )
    return value.try_cast(field.dataType)


def _cast_to_schema(
    raw_df: DataFrame, schema: StructType, thousands: str, bad_cells: str | None
) -> DataFrame:
    """Cast string columns to ``schema``. Record invalid values in ``bad_cells`` if given, otherwise fail the read."""
    values = {field.name: _cast_field(field, thousands) for field in schema}
    invalid_values = {
        name: when(value.isNull(), column(name)) for name, value in values.items()
    } | {CORRUPT_RECORD_KEY: col(CORRUPT_RECORD_KEY)}
    invalid_map = map_from_arrays(
        lit(list(invalid_values)), array(*invalid_values.values())
    )
    invalid_map = map_filter(invalid_map, lambda _, raw: raw.isNotNull())
    is_invalid = coalesce(*invalid_values.values()).isNotNull()
    typed_cols = [value.alias(name) for name, value in values.items()]
    if bad_cells:
        return raw_df.select(
            *typed_cols, when(is_invalid, invalid_map).alias(bad_cells)
        )
    schema_error = raise_error(
        concat(lit("These do not fit the declared schema: "), to_json(invalid_map))
    )
    return raw_df.filter(when(is_invalid, schema_error).otherwise(True)).select(
        *typed_cols
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    sep: str = ",",
    encoding: str = "utf-8",
    thousands: str = "",
    na_values: Sequence[str] = (),
    bad_cells: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read external CSV files with a header, supporting any encoding, thousands separators and null markers.

    Without a ``schema``, an extra pass infers which columns are long or double. Column names that differ only by
    case get a numeric suffix, as in ``Value`` and ``VALUE_1``; any other header must be the same in all files.

    A ``schema`` is matched to the header by name. A value that cannot be cast, or a line with the wrong number of
    fields, fails the read, unless ``bad_cells`` names a column to collect them in a map of field name to raw text.
    ``multi_line`` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    options = {
        "sep": sep,
        "encoding": to_spark_charset(encoding),
        "escape": '"',
        "multiLine": multi_line,
    }
    raw_header = spark.read.csv(path, **options).first()
    header = _deduplicate_column_names(raw_header)
    options |= {
        "header": True,
        "enforceSchema": header != list(raw_header),
        "columnNameOfCorruptRecord": CORRUPT_RECORD_KEY,
    }
    raw_df = spark.read.csv(
        path,
        _string_schema([*header, CORRUPT_RECORD_KEY] if schema else header),
        **options,
    )
    if na_values:
        raw_df = mask(raw_df, lambda value: value.isin(list(na_values)), columns=header)
    if schema is None:
        return raw_df.select(
            *(
                _cast_field(field, thousands).alias(field.name)
                for field in _infer_schema(raw_df, thousands)
            )
        )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    _check_header(header, schema, path)
    return _cast_to_schema(raw_df, schema, thousands, bad_cells)


def read_archived_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    encoding: str = "utf-8-sig",
    bad_cells: str | None = None,
) -> DataFrame:
    """Read ``.csv`` archive members like ``read_csv`` with a schema. Members are streamed regardless of size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read_member(member_name: str, member: BinaryIO) -> Iterator[dict]:
        records = filter(
            None, csv.reader(io.TextIOWrapper(member, encoding, newline=""))
        )
        if not member_name.endswith(".csv") or not (header := next(records, None)):
            return
        _check_header(header, schema, member_name)
        for rows in batched(records, _ROWS_PER_BATCH):
            columns = {
                name: ["".join(row[i : i + 1]) or None for row in rows]
                for i, name in enumerate(header)
            }
            yield columns | {
                CORRUPT_RECORD_KEY: [
                    None if len(row) == len(header) else ",".join(row) for row in rows
                ]
            }

    return _cast_to_schema(
        map_members(
            spark,
            path,
            read_member,
            _string_schema([*schema.names, CORRUPT_RECORD_KEY]),
        ),
        schema,
        "",
        bad_cells,
    )


def write_csv(df: DataFrame, path: str, key: str | Sequence[str] = ()) -> None:
    """Write UTF-8 CSV with a header, key columns first. Nulls become empty fields and empty strings become ``""``."""
    move_first(df, key).write.csv(path, **_LOSSLESS_CSV_OPTIONS)


def read_written_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the output of ``write_csv`` losslessly."""
    # Spark treats a quoted empty field as null too, unless the null marker is a string that never occurs.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
        **_LOSSLESS_CSV_OPTIONS,
    )


def write_json(df: DataFrame, path: str, key: str | Sequence[str] = ()) -> None:
    """Write one JSON record per line, with the key first."""
    move_first(df, key).write.json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read one JSON record per line."""
    return spark.read.json(path, schema, mode="FAILFAST")


def _iter_json_members(stream: TextIO) -> Iterator[tuple[str, str]]:
    """Yield the key and raw JSON of each record in a large top-level object, reading it in chunks."""
    decoder = json.JSONDecoder()
    buffer = ""
    offset = 0
    while chunk := stream.read(max(_CHARACTERS_PER_READ, len(buffer) - offset)):
        buffer, offset = buffer[offset:] + chunk, 0
        with suppress(json.JSONDecodeError):
            while key_match := _JSON_KEY_PATTERN.match(buffer, offset):
                _, offset = decoder.raw_decode(buffer, key_match.end())
                yield json.loads(key_match[1]), buffer[key_match.end() : offset]
    if "".join(buffer[offset:].split()) not in ("}", "{}"):
        raise ValueError(
            f"This is no JSON object of records: {buffer[offset : offset + 80]!r}"
        )


def read_keyed_json(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """Read files that each hold one JSON object mapping row keys to records. Files are streamed regardless of size."""

    def read_file(file_path: str) -> Iterator[dict]:
        with io.TextIOWrapper(open_file(file_path), "utf-8-sig") as stream:
            for members in batched(_iter_json_members(stream), _ROWS_PER_BATCH):
                yield dict(zip(("label", "record"), zip(*members)))

    members_df = map_files(spark, path, "*", read_file, "label string, record string")
    record = from_json(nullif("record", lit("null")), schema, {"mode": "FAILFAST"})
    return members_df.withColumn("record", record).select(
        col("label").alias(key), "record.*"
    )


def write_matrix_text(
    df: DataFrame, path: str, vector_col: str, key: str | None = None, sep: str = ","
) -> None:
    """Write one delimited line per vector, without a header, prefixed by the row's integer ``key`` if given."""
    key_cols = [column(key).cast("string")] if key else []
    df.select(
        concat_ws(sep, *key_cols, column(vector_col).cast("array<string>"))
    ).write.text(path)


def read_matrix_text(
    spark: SparkSession,
    path: str,
    vector_col: str,
    width: int,
    key: str | None = None,
    sep: str = ",",
):
    """Read the output of ``write_matrix_text``. Fails if a line does not contain ``width`` values."""
    n_key_fields = 1 if key else 0
    lines_df = spark.read.text(path).select(
        split("value", re.escape(sep)).alias("fields"), "_metadata.file_path"
    )
    width_error = raise_error(
        concat("file_path", lit(f" does not hold rows of {width} values"))
    )
    values = when(
        size("fields") == width + n_key_fields,
        F.slice("fields", 1 + n_key_fields, width),
    ).otherwise(width_error)
    key_cols = [col("fields")[0].cast("long").alias(key)] if key else []
    return lines_df.select(*key_cols, values.cast("array<double>").alias(vector_col))
