"""Read and parse CSV training records of numeric features and an integer target, with defaults for empty fields."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, size, split, trim, when

from fitloom.functions.numeric import finite, row_all
from fitloom.runtime.storage import qualify_path
from fitloom.sources.files import map_files, open_file

_BYTES_PER_BATCH = 4 << 20
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def _strip_scheme(path: str) -> str:
    return path.partition(":")[2].strip("/")


def read_numbered_lines(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read the text files under ``folder`` as ``file_name`` (the relative path), ``line_no`` and ``raw_line``.

    A task reads a file a few megabytes at a time. With ``stream``, each file is read once, when it arrives.
    """
    root = _strip_scheme(qualify_path(spark, folder)) + "/"

    def read_file(path: str) -> Iterator[dict]:
        name = _strip_scheme(path).removeprefix(root)
        first_line_no = 1
        with io.BufferedReader(
            pa.input_stream(open_file(path), _CODECS.get(path.rpartition(".")[2]))
        ) as file:
            while lines := file.readlines(_BYTES_PER_BATCH):
                decoded_lines = [
                    line.removesuffix(b"\n")
                    .removesuffix(b"\r")
                    .decode(errors="replace")
                    for line in lines
                ]
                yield {
                    "file_name": [name] * len(lines),
                    "line_no": first_line_no + np.arange(len(lines)),
                    "raw_line": decoded_lines,
                }
                first_line_no += len(lines)

    return map_files(
        spark,
        folder,
        "*",
        read_file,
        "file_name string, line_no bigint, raw_line string",
        stream,
    )


def parse_records(
    lines_df: DataFrame, n_features: int = 2, default: int = -1
) -> DataFrame:
    """Add ``is_valid``, ``features`` and ``target`` to each line after the header. The last two are null if invalid."""
    records_df = lines_df.filter("line_no > 1").withColumn(
        "_fields", split("raw_line", ",", n_features + 2)
    )

    def parse_field(index: int, pattern: str, data_type: str):
        text = trim(get("_fields", index))
        return when(text == "", lit(default).cast(data_type)).when(
            text.rlike(pattern), text.try_cast(data_type)
        )

    features = array(
        *(
            finite(parse_field(index, DECIMAL_PATTERN, "double"))
            for index in range(n_features)
        )
    )
    records_df = records_df.withColumns(
        {
            "features": features,
            "target": parse_field(n_features, INTEGER_PATTERN, "int"),
        }
    )
    not_null_checks = [
        col("features")[index].isNotNull() for index in range(n_features)
    ]
    is_valid = row_all(
        size("_fields") == n_features + 1, col("target").isNotNull(), *not_null_checks
    )
    masked_cols = {
        name: when(col("is_valid"), col(name)) for name in ("features", "target")
    }
    return (
        records_df.withColumn("is_valid", is_valid)
        .withColumns(masked_cols)
        .drop("_fields")
    )
