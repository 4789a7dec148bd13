"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code blocking keys to find candidate pairs.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one segment is equal and
the next differs in at most two, so they share a key made of the first segment and a Golay codeword near the next. With
up to four differing bits, two segments differ in at most two each, and the key holds a codeword near each. Fingerprints
are self-joined on the key, verified by Hamming distance and grouped into connected components.

Exact duplicates share a fingerprint and are searched once. Hot keys are not expanded into pairs: their fingerprints
are connected through midpoint bit patterns, which yields exactly the same components.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fitloom.functions.arrays import constant
from fitloom.llm import blocks
from fitloom.llm.components import connected_components
from fitloom.llm.expressions import row_key, unique_column_name
from fitloom.llm.golay import nearby_codewords
from fitloom.operators.joins import salted_join
from fitloom.runtime.frames import ColumnOrName, column
from fitloom.runtime.storage import pin, stash

MAX_DISTANCE = 4
FINGERPRINTS_PER_KEY = 32
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = blocks.TokenisedTexts(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    offsets = blocks.sizes_to_offsets(n_shingles)
    doc_indices = blocks.parent_indices(offsets)
    starts = words.offsets[doc_indices] + blocks.local_indices(offsets)
    doc_ends = words.offsets[doc_indices + 1]
    word_columns = [
        words.strings.take(pa.array(starts + n, mask=starts + n >= doc_ends))
        for n in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *word_columns, pa.scalar(b" ", pa.large_binary()), null_handling="skip"
    )
    hashes = blocks.hash_strings(shingles)

    fingerprints = np.zeros(len(texts), np.uint64)
    nibble_bits = np.arange(16)[:, None] >> np.arange(4) & 1
    for shift in range(0, 64, 4):
        nibbles = (hashes >> np.uint64(shift) & np.uint64(15)).view(np.int64)
        bit_counts = (
            np.bincount(16 * doc_indices + nibbles, minlength=16 * len(texts)).reshape(
                -1, 16
            )
            @ nibble_bits
        )
        majority = (2 * bit_counts > n_shingles[:, None]) @ (1 << np.arange(4))
        fingerprints |= majority.astype(np.uint64) << np.uint64(shift)
    return pa.array(fingerprints.view(np.int64))


def simhash(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ASCII-lowercased text: the bits set in more than half of its shingle hashes.

    Text shorter than ``shingle_words`` words forms one shingle. Null text and text without words have fingerprint 0.
    """
    return blocks.apply_blocks(
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "bigint",
        text,
        limit=1 << 20,
    )


def _golay_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    segments = [
        shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    pairs = [
        struct(segments[n - 1].alias("first"), segments[n].alias("second"))
        for n in range(len(segments))
    ]
    keys = fingerprints.select(
        "fingerprint", posexplode(array(*pairs)).alias("number", "pair")
    )
    first = col("pair.first")
    keys = keys.withColumn(
        "first",
        first if max_distance < len(segments) else explode(nearby_codewords(first)),
    )
    keys = keys.withColumn("second", explode(nearby_codewords(col("pair.second"))))
    return keys.selectExpr(
        "fingerprint", "shiftleft(first, 14) + shiftleft(second, 2) + number AS key"
    )


def _links_through_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connectivity as all near-duplicate pairs, using a fixed number of rows per fingerprint.

    Two fingerprints within ``max_distance`` are both near some midpoint pattern. Every fingerprint near a pattern is
    within ``max_distance`` of those nearest to it, so it needs an edge to only one of them. Each window partition has
    at most as many rows as there are ``flips``.
    """
    flips = [
        bits
        for n in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), n)
    ]
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    exploded = fingerprints.withColumn("flips", explode(constant(masks, "bigint")))
    candidate = when(bit_count("flips") <= max_distance // 2, col("fingerprint"))
    representative = F.min(candidate).over(
        Window.partitionBy(expr("fingerprint ^ flips"))
    )
    return exploded.select("fingerprint", representative.alias("other")).filter(
        "fingerprint != other"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return edges between distinct fingerprints within ``max_distance`` bits, enough to connect every such pair."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE} bits.")
    keys = _golay_keys(pin(fingerprints.select("fingerprint").distinct()), max_distance)
    shared_keys = pin(
        salted_join(
            keys, keys.groupBy("key").count().filter("count > 1"), "key", "inner"
        )
    )
    is_hot_key = col("count") > FINGERPRINTS_PER_KEY
    candidates = shared_keys.filter(~is_hot_key).select("key", "fingerprint")
    pairs = candidates.join(candidates.toDF("key", "other"), "key")
    verified_pairs = pairs.filter(
        f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance:d}"
    )
    hot_key_fingerprints = (
        shared_keys.filter(is_hot_key).select("fingerprint").distinct()
    )
    return verified_pairs.drop("key").union(
        _links_through_midpoints(hot_key_fingerprints, max_distance)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key``, ``fingerprint`` and group ``root``, and each group's ``first`` key (null ids last)."""
    rows = stash(
        docs.select(
            row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(rows, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = pin(
        salted_join(rows, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    return members, members.groupBy("root").agg(min_key.alias("first"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group) for each input row.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows are grouped by text alone, regardless
    of id, and a group with only null ids has a null ``component_id``. Other columns are ignored.
    """
    members, min_keys = _cluster_documents(docs, shingle_words, max_distance)
    joined = salted_join(members, min_keys, "root")
    return joined.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping all columns of a row with the smallest id (nulls last)."""
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    min_keys = _cluster_documents(docs, shingle_words, max_distance)[1].select(
        col("first").alias(key_col)
    )
    hashable_cols = [
        column(field.name)
        for field in docs.schema
        if "map<" not in field.dataType.simpleString()
    ]
    row_num = row_number().over(
        Window.partitionBy(key_col).orderBy(xxhash64(*hashable_cols))
    )
    # Match the join key's type exactly on both sides so the join reuses the window's shuffle.
    keyed = docs.withColumn(key_col, row_key().cast(min_keys.schema[key_col].dataType))
    return (
        keyed.withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
        .join(min_keys, key_col)
        .drop(key_col, row_num_col)
    )
