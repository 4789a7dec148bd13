"""Column expressions shared by the text operators: tokenization, word spans and row keys."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from fitloom.functions.arrays import bind
from fitloom.runtime.frames import ColumnOrName, column

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string and replace null with the empty string."""
    return coalesce(column(text).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def words(text: ColumnOrName, pattern: str = WORD) -> Column:
    """Tokenize text into an array of words. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_count(text: ColumnOrName, pattern: str = WORD) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.size(words(text, pattern)).cast("long")


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the sorted ``(start, stop)`` intervals of ``0..size`` not covered by ``spans``, which may overlap."""
    starts = concat(array(lit(0)), sort_array(spans["stop"]))
    stops = concat(sort_array(spans["start"]), array(size.cast("int")))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["stop"])


def merge_spans(spans: Column) -> Column:
    """Sort ``spans`` and merge those that are adjacent or overlapping. Null yields an empty array."""
    max_int = lit(2**31 - 1)
    return bind(
        complement_spans(coalesce(spans, array()), max_int),
        lambda gaps: complement_spans(gaps, max_int),
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of ``(start, stop)`` spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["stop"] - span["start"]
    )


def row_key(by_text: bool = True) -> Column:
    """Build the key for joining results back: the id plus a 64-bit text digest, to support null and duplicate ids.

    If ids are unique, pass ``by_text=False`` to use a constant digest, which adds no shuffle cost.
    """
    digest = xxhash64(null_to_empty("text")) if by_text else lit(0).cast("long")
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any ``doc_id``, including null, occurs in more than one row."""
    return (
        docs.groupBy(col("doc_id").cast("long")).count().filter("count > 1").count() > 0
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def in_fold(n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is divisible by ``n_folds``; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))
