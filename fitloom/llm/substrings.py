"""Exact substring deduplication across documents, using one FM-index per shard.

Searching every document against every shard would be quadratic, so the data is sharded by content. Each candidate
segment is routed by its anchor, which co-locates all copies of its windows. Each shard indexes its distinct segments
and queries the index for matches that reach the minimum length. Words are compared by value, never by hash, so the
result is exact.

Hot anchors are salted across several shards to limit skew. Their unmatched windows go through a second search,
sharded by the full window text. Only the earliest document's copy from each shard reaches this second pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    inline_outer,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fitloom.functions import draws
from fitloom.functions.arrays import bind
from fitloom.llm import blocks, expressions
from fitloom.llm.anchors import find_repeated_segments
from fitloom.llm.fm_index import FMIndex
from fitloom.operators.joins import lookup
from fitloom.runtime.batches import iter_groups, map_groups
from fitloom.runtime.frames import cached, column
from fitloom.runtime.session import get_parallelism
from fitloom.runtime.storage import pin

SEGMENTS_PER_SHARD = 32_000
SEGMENTS_PER_ANCHOR = 16_000
_SAMPLES_PER_HOT_ANCHOR = 200
_ROUTING_COLUMNS = ("start", "stop", "shard", "salted")
_OUTPUT_COLUMNS = ("n_words", "n_removed", "removed")
# Rows with non-null text still need to be searched; rows with null text are matches.
_ROW_SCHEMA = "doc_id bigint, digest bigint, start int, stop int, text string"


def _search_shard(rows: pa.Table, window: int) -> Iterator[dict]:
    """Yield the matches for one shard's segments, then the unmatched windows of its ``salted`` segments."""
    encoded = rows["text"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    doc_ids = rows["doc_id"].to_numpy()
    starts = rows["start"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(min_doc_ids, segment_ids, doc_ids)
    words = blocks.TokenisedTexts(encoded.dictionary)
    index = FMIndex(words.codes, words.offsets, min_doc_ids)

    # All later copies of a segment have the same matches, so they share one query.
    queries, row_to_query = np.unique(
        2 * segment_ids + (doc_ids > min_doc_ids[segment_ids]), return_inverse=True
    )
    queried_ids, is_later = np.divmod(queries, 2)
    query_indices, match_starts, match_stops = index.matching_statistics(
        words.codes,
        words.offsets[queried_ids],
        words.offsets[queried_ids + 1],
        min_doc_ids[queried_ids] + is_later,
        window,
    )
    query_offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))
    row_offsets = blocks.sizes_to_offsets(np.diff(query_offsets)[row_to_query])
    matched_rows = blocks.parent_indices(row_offsets)
    match_indices = query_offsets[row_to_query[matched_rows]] + blocks.local_indices(
        row_offsets
    )
    match_starts = match_starts[match_indices]
    match_stops = match_stops[match_indices]

    def build_span_rows(
        row_indices: np.ndarray, start: np.ndarray, stop: np.ndarray, text: pa.Array
    ) -> dict:
        keys = {
            "doc_id": doc_ids[row_indices],
            "digest": rows["digest"].take(row_indices),
        }
        return keys | {
            "start": starts[row_indices] + start,
            "stop": starts[row_indices] + stop,
            "text": text,
        }

    yield build_span_rows(
        matched_rows, match_starts, match_stops, pa.nulls(len(matched_rows))
    )

    window_offsets = blocks.sizes_to_offsets(
        np.diff(words.offsets)[segment_ids] - window + 1
    )
    bounds = (
        window_offsets[matched_rows] + match_starts,
        window_offsets[matched_rows] + match_stops - window + 1,
    )
    start_counts, stop_counts = (
        np.bincount(positions, minlength=window_offsets[-1] + 1) for positions in bounds
    )
    row_indices = blocks.parent_indices(window_offsets)
    is_unresolved = (np.cumsum(start_counts - stop_counts)[:-1] == 0) & rows[
        "salted"
    ].to_numpy()[row_indices]
    row_indices, positions = (
        row_indices[is_unresolved],
        blocks.local_indices(window_offsets)[is_unresolved],
    )
    tokens = words.strings.take(
        (
            (words.offsets[segment_ids[row_indices]] + positions)[:, None]
            + np.arange(window)
        ).ravel()
    )
    texts = pc.binary_join(
        blocks.to_list_array(
            tokens.cast(pa.string()), np.arange(len(row_indices) + 1) * window
        ),
        " ",
    )
    yield build_span_rows(row_indices, positions, positions + window, texts)


def _search(rows: DataFrame, window: int, tasks: int | None) -> DataFrame:
    """Search the rows with non-null text in each ``shard``, passing existing matches through."""

    def search_shards(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
        matches = table.filter(table["text"].is_null())
        yield {name: matches[name] for name in matches.column_names}
        for shard in iter_groups(table, starts):
            if shard["text"].null_count < shard.num_rows:
                yield from _search_shard(shard.filter(shard["text"].is_valid()), window)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return map_groups(rows, ["shard"], [], search_shards, _ROW_SCHEMA, tasks)


def _key() -> Column:
    return struct("doc_id", "digest").alias("key")


def _shard_id(n_shards: int, *values: Column | str) -> Column:
    return pmod(xxhash64(*values), lit(n_shards)).cast("int").alias("shard")


def _find_hot_anchors(segments: DataFrame) -> DataFrame:
    """Return the anchors to salt and their estimated ``count``. The estimate only affects shard assignment."""
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / SEGMENTS_PER_ANCHOR)
    sampled = segments.filter(
        draws.uniform(["doc_id", "start"], "crowds") < sample_fraction
    )
    counts = sampled.groupBy("anchor").agg(
        (count("*") / sample_fraction).alias("count")
    )
    return pin(counts.filter(col("count") > SEGMENTS_PER_ANCHOR))


def _plan_searches(texts: DataFrame, window: int) -> tuple[DataFrame, int, float]:
    """Return the segment routes, the number of shards and the estimated number of salted segments.

    The routes have one row per ``key``, with an array for each of ``_ROUTING_COLUMNS``.
    """
    with cached(
        find_repeated_segments(texts.filter(col("key.doc_id").isNotNull()), window)
    ) as segments:
        n_shards = max(
            2 * get_parallelism(texts.sparkSession),
            math.ceil(segments.count() / SEGMENTS_PER_SHARD),
        )
        hot_anchors = _find_hot_anchors(segments)
        salt = pmod(
            xxhash64("doc_id", "start"), ceil(col("count") / SEGMENTS_PER_ANCHOR)
        )
        route = struct(
            "start",
            "stop",
            _shard_id(n_shards, "anchor", salt),
            col("count").isNotNull().alias("salted"),
        )
        routes = (
            lookup(segments, hot_anchors, "anchor")
            .groupBy(_key())
            .agg(collect_set(route).alias("routes"))
        )
        routes = routes.select(
            "key", *(col("routes")[name].alias(name) for name in _ROUTING_COLUMNS)
        )
        pinned_routes = pin(routes)
        routes_rdd = routes.rdd
    # Delete shuffle files now to free disk space for the searches, instead of waiting for garbage collection.
    routes_rdd.cleanShuffleDependencies()
    return pinned_routes, n_shards, hot_anchors.agg(F.sum("count")).first()[0]


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ``spans`` that also occur in a document with a smaller id, for each ``key`` that has any."""
    routes, n_shards, n_salted = _plan_searches(texts, window)
    tokenised = texts.join(routes, "key").withColumn("words", expressions.words("text"))
    text = concat_ws(
        " ", F.slice("words", col("start") + 1, col("stop") - col("start"))
    )
    segments = tokenised.select(
        "key.*", "words", inline_outer(arrays_zip(*_ROUTING_COLUMNS))
    ).withColumn("text", text)
    results = _search(segments.drop("words"), window, tasks=n_shards)
    if n_salted:
        n_shards = max(n_shards, math.ceil(n_salted * window / SEGMENTS_PER_SHARD))
        match_salt = when(col("text").isNull(), col("doc_id"))
        resharded = results.select(
            "*", _shard_id(n_shards, "text", match_salt), lit(False).alias("salted")
        )
        results = _search(resharded, window, tasks=None)
    return results.groupBy(_key()).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from the text, preserving the whitespace after each remaining word."""

    def concat_remaining(tokens: Column) -> Column:
        gaps = expressions.complement_spans(spans, size(tokens))
        slices = transform(
            gaps,
            lambda gap: F.slice(tokens, gap["start"] + 1, gap["stop"] - gap["start"]),
        )
        return concat_ws("", flatten(slices))

    return bind(
        expressions.words(text, f"{expressions.WORD}{expressions.SPACE}*"),
        concat_remaining,
    )


def deduplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, so the earliest copy of a passage is always preserved, as are
    repeats within one document. Returns one row per input row, adding ``n_words``, ``n_removed`` and the ``removed``
    word spans. Text with nothing to remove, including null, is returned unchanged.

    Rows with the same id are not deduplicated against each other. Rows with a null id are excluded from matching.
    Existing columns with the same names as the added ones are replaced; all others are passed through.
    """
    if not 1 <= window <= 1000:
        raise ValueError("window must be 1 to 1000 words.")
    input_cols = [name for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS]
    aliases = {
        name: f"carried{i}"
        for i, name in enumerate(input_cols)
        if name.lower() not in ("doc_id", "text")
    }
    rows = docs.select(
        expressions.row_key(by_text=expressions.has_duplicate_ids(docs)).alias("key"),
        col("text").cast("string").alias("text"),
        *(column(name).alias(alias) for name, alias in aliases.items()),
    )
    rows = rows.join(
        _find_repeated_spans(rows.select("key", "text"), window), "key", "left"
    )
    rows = rows.withColumn("n_words", expressions.word_count("text"))
    rows = rows.withColumn("removed", expressions.merge_spans(col("spans")))
    rebuilt = {
        "doc_id": col("key.doc_id"),
        "text": when(
            size("removed") > 0, _remove_spans(col("text"), col("removed"))
        ).otherwise(col("text")),
    }
    restored = [
        (col(aliases[name]) if name in aliases else rebuilt[name.lower()]).alias(name)
        for name in input_cols
    ]
    return rows.select(
        *restored,
        "n_words",
        expressions.total_length(col("removed")).alias("n_removed"),
        "removed",
    )
