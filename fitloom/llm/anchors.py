"""Find candidate duplicate segments across documents without shuffling any text.

A window's anchor is its minimizer (Roberts et al., 2004): the word n-gram in the window with the smallest hash.
Identical windows have identical anchors, so a window whose anchor is unique to one document is also unique to it.
Consecutive windows usually share an anchor and are merged into one segment. Hash collisions can cause false positives
but never false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from fitloom.llm import blocks
from fitloom.runtime.batches import map_groups
from fitloom.runtime.noise import random_bits
from fitloom.runtime.storage import ensure_materialized

TEXT_BYTES_PER_BUCKET = 24 << 20
_ENTRIES_PER_BATCH = 300_000
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_ARRAY_COLUMN_TYPES = {
    "check": "int",
    "doc_id": "bigint",
    "digest": "bigint",
    "start": "int",
    "windows": "smallint",
}


def _segments(texts: pa.Array, window_size: int) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, text index, starting word position and window count of each segment."""
    words = blocks.TokenisedTexts(texts)
    ngram_size = max(1, 2 * window_size // 5)
    word_hashes = blocks.hash_strings(words.vocabulary)[words.codes]
    ngrams = word_hashes
    for step in range(1, ngram_size):
        ngrams = random_bits(ngrams[:-1], word_hashes[step:])
    packed = ngrams & ~_LOW_32_BITS_MASK | np.arange(len(ngrams), dtype=np.uint64)
    minimizers = (
        blocks.sliding_minimum(packed, window_size - ngram_size + 1) & _LOW_32_BITS_MASK
    )
    text_ids = blocks.parent_indices(words.offsets)[: len(minimizers)]
    window_starts = np.flatnonzero(
        np.arange(len(minimizers)) + window_size <= words.offsets[text_ids + 1]
    )
    offsets = blocks.run_offsets(minimizers[window_starts])
    starts = window_starts[offsets[:-1]]
    return (
        ngrams[minimizers[starts]],
        text_ids[starts],
        starts - words.offsets[text_ids[starts]],
        np.diff(offsets),
    )


def _is_shared_anchor(
    anchors: np.ndarray, doc_ids: np.ndarray, known_shared: np.ndarray | bool = False
) -> np.ndarray:
    """Flag entries whose anchor occurs under multiple document IDs or has an entry marked ``known_shared``."""
    codes, uniques = pd.factorize(anchors)
    reference_ids = np.empty(len(uniques), np.int64)
    is_shared = np.zeros(len(uniques), bool)
    reference_ids[codes] = doc_ids
    is_shared[codes[(reference_ids[codes] != doc_ids) | known_shared]] = True
    return is_shared[codes]


def _bucket_segments(
    batch: pa.RecordBatch, window_size: int, n_buckets: int
) -> Iterator[dict]:
    """Bucket a block's segments by anchor, yielding one row of arrays per bucket and salt.

    Segments whose anchor occurs in multiple documents of the block are already known to be shared, so they are salted
    to avoid skew. A marker entry with zero windows replaces them in the unsalted bucket, which therefore receives only
    one entry per block even for the most frequent anchor.
    """
    anchors, text_ids, starts, n_windows = _segments(batch["text"], window_size)
    keys = batch["key"].take(text_ids)
    buckets = ((anchors & _LOW_32_BITS_MASK) % np.uint64(n_buckets)).astype(np.int32)
    columns = {
        "check": random_bits(anchors, 0).astype(np.int32),
        "doc_id": keys.field("doc_id").to_numpy(),
        "digest": keys.field("digest").to_numpy(),
        "start": starts,
    }
    is_shared = _is_shared_anchor(anchors, columns["doc_id"])
    is_duplicate = is_shared & pd.Series(anchors).duplicated().to_numpy()
    salt = 1 + int(columns["doc_id"].sum()) % (1 << 30)
    for part, mask, sizes in (
        (0, ~is_duplicate, np.where(is_shared, 0, n_windows)),
        (salt, is_shared, n_windows),
    ):
        order = np.flatnonzero(mask)[np.argsort(buckets[mask], kind="stable")]
        offsets = blocks.run_offsets(buckets[order])
        flat_columns = columns | {"windows": sizes}
        list_columns = {
            name: blocks.to_list_array(values[order], offsets)
            for name, values in flat_columns.items()
        }
        yield list_columns | {
            "bucket": buckets[order[offsets[:-1]]],
            "part": np.full(len(offsets) - 1, part),
        }


def find_repeated_segments(df: DataFrame, window_size: int) -> DataFrame:
    """Find segments whose anchor occurs in more than one document.

    ``df`` must have a ``key`` column with a non-null document ID and a ``text`` column. The result has ``anchor``,
    ``doc_id``, ``digest`` and the ``start`` and ``stop`` word positions. Every window of ``window_size`` words that
    occurs under two IDs is contained in a returned segment, with the same anchor for each occurrence.
    """
    # Materialized rows have a deterministic order, so a retried task produces the same blocks.
    df = ensure_materialized(df)
    n_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET))

    def filter_groups(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
        offsets = np.append(starts, table.num_rows)
        for span in blocks.balanced_slices(
            blocks.segment_sums(blocks.list_sizes(table["check"]), offsets),
            _ENTRIES_PER_BATCH,
        ):
            yield filter_shared_segments(
                table[offsets[span.start] : offsets[span.stop]]
            )

    def filter_shared_segments(batch: pa.Table) -> dict:
        columns = {name: blocks.from_lists(batch[name]) for name in _ARRAY_COLUMN_TYPES}
        buckets = np.repeat(
            batch["bucket"].to_numpy().astype(np.int64),
            blocks.list_sizes(batch["check"]),
        )
        columns["anchor"] = (buckets << 32) + columns["check"]
        is_marker = columns["windows"] == 0
        mask = (
            _is_shared_anchor(columns["anchor"], columns["doc_id"], is_marker)
            & ~is_marker
        )
        shared = {name: values[mask] for name, values in columns.items()}
        return shared | {"stop": shared["start"] + shared["windows"] + window_size - 1}

    schema = "bucket int, part int, " + ", ".join(
        f"`{name}` array<{dtype}>" for name, dtype in _ARRAY_COLUMN_TYPES.items()
    )
    bucketed = blocks.map_blocks(
        df, lambda batch: _bucket_segments(batch, window_size, n_buckets), schema
    )
    output_schema = "anchor bigint, doc_id bigint, digest bigint, start int, stop int"
    return map_groups(
        bucketed,
        ["bucket", "part"],
        [],
        filter_groups,
        output_schema,
        n_buckets if n_buckets > n_partitions else None,
    )
