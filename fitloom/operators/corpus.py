"""Text corpus operators: word counts, vocabularies, token ids, skip-gram pairs and embedding lookups."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from fitloom.functions import draws
from fitloom.functions.arrays import value_counts
from fitloom.operators import joins, ordering
from fitloom.operators.joins import lookup
from fitloom.operators.stemming import with_stem
from fitloom.runtime.batches import (
    MERGE_FAN_IN,
    apply_arrow_udf,
    iter_groups,
    map_batches,
    map_groups,
    map_partitions,
    to_numpy,
)
from fitloom.runtime.frames import (
    ColumnOrName,
    SizeLimitError,
    column,
    create_local_dataframe,
)
from fitloom.runtime.session import get_parallelism
from fitloom.runtime.storage import pin, stash

MAX_VOCABULARY = 2_000_000
UNKNOWN_TOKEN = "UNK"
# Target block size in vector elements (tokens times vector width). Each block fetches a distinct vector only once.
VALUES_PER_BLOCK = 64_000_000


def word_counts(df: DataFrame, key: str, words: ColumnOrName) -> DataFrame:
    """Return the count ``n`` of each distinct ``word`` in each document's array column, without a shuffle."""
    return df.select(column(key), inline(value_counts(words)).alias("word", "n"))


def with_stems(rows: DataFrame) -> DataFrame:
    """Add the ``stem`` of each ``word``. Each distinct word is stemmed once, so the input is scanned twice."""
    return lookup(rows, pin(with_stem(rows.select("word").distinct(), "word")), "word")


def merge_stems(counts: DataFrame, key: str) -> DataFrame:
    """Sum word counts by document and ``stem``. ``n_forms`` is the number of word forms merged."""
    stemmed = with_stems(stash(counts))
    return stemmed.groupBy(column(key), "stem").agg(
        F.sum("n").alias("n"), count("*").cast("int").alias("n_forms")
    )


def count_tokens(df: DataFrame, tokens: ColumnOrName) -> DataFrame:
    """Return each distinct ``word`` in an array column with its corpus frequency as ``score``."""
    return (
        df.select(explode(column(tokens)).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("score"))
    )


def _split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no tokens."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def count_text_tokens(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Split text on ASCII whitespace and count the tokens, as in ``count_tokens``.

    Counts are pre-aggregated per batch to avoid exploding the text into one row per token.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        batch_counts = _split_tokens(batch["text"]).flatten().value_counts()
        yield {"word": batch_counts.field("values"), "n": batch_counts.field("counts")}

    counts = map_batches(
        df.select(make_valid_utf8(column(text)).alias("text")),
        count_batch,
        "word string, n bigint",
    )
    return counts.groupBy("word").agg(F.sum("n").alias("score"))


def sum_capped_counts(
    counts: DataFrame, cap: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Sum counts per ``word`` as ``score``, capping each document's contribution at ``cap`` so that none dominates."""
    return counts.groupBy(*map(column, by), "word").agg(
        F.sum(least("n", lit(cap))).alias("score")
    )


@dataclass(frozen=True)
class Vocabulary:
    """The highest-scoring words, with ids assigned from 1 in rank order. Out-of-vocabulary words have id 0."""

    words: list[str]
    scores: list[int]

    @classmethod
    def fit(cls, word_scores: DataFrame, size: int) -> "Vocabulary":
        """Build a vocabulary from the top ``size`` rows by ``score``, breaking ties by ``word`` in code point order.

        This can also reload a vocabulary from its stored ``table``.
        """
        if size > MAX_VOCABULARY:
            raise SizeLimitError(
                f"A vocabulary is copied to every task and holds at most {MAX_VOCABULARY:,} words."
            )
        if get_parallelism(word_scores.sparkSession) > MERGE_FAN_IN:
            # Each partition returns its own top-k words to merge, so cap the partition count on large clusters.
            word_scores = word_scores.repartition(MERGE_FAN_IN, "word")
        top_words = ordering.top_k(word_scores, "score", size, ties="word").toArrow()
        return cls(top_words["word"].to_pylist(), top_words["score"].to_pylist())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with ``word_id``, ``word`` and ``score`` columns."""
        rows = zip(range(1, len(self.words) + 1), self.words, self.scores)
        return create_local_dataframe(
            spark, rows, "word_id int, word string, score bigint"
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an ordered array of token ids. Tokenisation and lookup run in each task, without a shuffle."""
        words = pa.array(self.words, pa.string())

        def to_ids(texts: pa.Array) -> pa.ListArray:
            tokens = _split_tokens(texts)
            return pa.ListArray.from_arrays(
                tokens.offsets,
                pc.add(pc.index_in(tokens.values, words).fill_null(-1), 1),
            )

        return apply_arrow_udf(to_ids, "array<int>", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to space-separated text, using ``UNK`` for id 0."""
        words = pa.array([UNKNOWN_TOKEN, *self.words], pa.string())

        def to_text(texts: pa.ListArray) -> pa.Array:
            return pc.binary_join(
                pa.ListArray.from_arrays(texts.offsets, words.take(texts.values)), " "
            )

        return apply_arrow_udf(to_text, "string", ids)

    def count_slots(self, counts: DataFrame, key: str) -> DataFrame:
        """Convert counts to long-format sparse vectors (``slot``, ``word``, ``n``). Slot 0 sums all unknown words."""
        slots = F.broadcast(
            self.table(counts.sparkSession).select("word", col("word_id").alias("slot"))
        )
        joined = counts.join(slots, "word", "left").fillna(0, "slot")
        masked = joined.withColumn("word", when(col("slot") > 0, col("word")))
        return masked.groupBy(column(key), "slot", "word").agg(F.sum("n").alias("n"))


def skipgrams(
    df: DataFrame,
    key: str,
    ids: str,
    window: int = 1,
    n_skips: int = 2,
    seed=draws.DEFAULT_SEED,
):
    """Generate skip-gram pairs, sampling ``n_skips`` distinct context positions for each token with a full window."""
    if not 1 <= n_skips <= 2 * window:
        raise ValueError(
            f"A window of {window} each way holds no {n_skips} different neighbours."
        )
    n_centres = greatest(F.size(column(ids)) - 2 * window, lit(0))
    shifted_ids = [
        F.slice(column(ids), i + 1, n_centres).alias(f"at{i}")
        for i in range(2 * window + 1)
    ]
    windows = df.select(
        column(key), posexplode(arrays_zip(*shifted_ids)).alias("_start", "_span")
    )
    needs_sampling = n_skips < 2 * window

    def build_context(offset: int) -> Column:
        sort_key = (
            draws.random_bits([key, "_start"], f"skip {offset}", seed)
            if needs_sampling
            else lit(0)
        )
        context_id = col(f"_span.at{window + offset}").alias("context_id")
        return struct(
            sort_key.alias("_draw"), lit(offset).alias("context_offset"), context_id
        )

    contexts = array(
        *(build_context(offset) for offset in range(-window, window + 1) if offset)
    )
    pairs = windows.select(
        "*",
        inline(
            F.slice(sort_array(contexts), 1, n_skips) if needs_sampling else contexts
        ),
    )
    position = (col("_start") + window).alias("token_position")
    centre = col(f"_span.at{window}").alias("centre_id")
    return pairs.select(column(key), position, "context_offset", centre, "context_id")


def _prefilter_top_words(word_scores: DataFrame, size: int) -> DataFrame:
    """Drop words outscored by at least ``size`` others. In a large corpus, this removes most words."""
    histogram = pin(word_scores.dropna(subset="score").groupBy("score").count())
    cumulative_counts = ordering.scan(
        histogram, {"n_words": ordering.running_sum("count")}, ordering.desc("score")
    )
    cutoff = (
        cumulative_counts.where(col("n_words") >= size).agg(F.max("score")).first()[0]
    )
    return (
        word_scores
        if cutoff is None
        else word_scores.where(col("score").isNull() | (col("score") >= cutoff))
    )


def rank_words(word_scores: DataFrame, size: int) -> DataFrame:
    """Return a DataFrame of the top ``size`` words by score with a 1-based ``word_id``. ``size`` has no upper limit."""
    ranked = ordering.with_position(
        _prefilter_top_words(stash(word_scores), size),
        [ordering.desc("score"), "word"],
        name="_place",
    )
    return ranked.where(col("_place") < size).selectExpr(
        "word", "_place + 1 AS word_id"
    )


def _pack_passages(
    batches: Iterator[pa.RecordBatch], tokens_per_block: int
) -> Iterator[dict]:
    """Pack each passage (a run of consecutive tokens in a document) into one row of ``ids`` and assign a block id."""
    first_block = TaskContext.get().partitionId() << 32
    n_seen = 0
    for batch in batches:
        positions = to_numpy(batch["_place"])
        keys = batch["key"].dictionary_encode(null_encoding="encode").indices
        starts = np.flatnonzero(
            np.append(True, (np.diff(positions) != 1) | (np.diff(to_numpy(keys)) != 0))
        )
        yield {
            "block": first_block + (n_seen + starts) // tokens_per_block,
            "key": batch["key"].take(starts),
            "place": positions[starts],
            "ids": pa.ListArray.from_arrays(
                pa.array(np.append(starts, len(positions)), pa.int32()),
                batch["word_id"],
            ),
        }
        n_seen += len(positions)


def _sum_passages(
    block: pa.Table, broadcast_ids: pd.Index, broadcast_vectors: np.ndarray
) -> Iterator[dict]:
    """Yield the vector count, vector sum, and first and last vectors with their positions for each passage in a block.

    Vectors are looked up in ``broadcast_vectors`` or in the block's own embedding rows.
    """
    embeddings, passages = (
        block.filter(block[name].is_valid()) for name in ("word_id", "ids")
    )
    block_ids = pd.Index(to_numpy(embeddings["word_id"]))
    block_vectors = to_numpy(embeddings["vector"]).reshape(
        -1, broadcast_vectors.shape[1]
    )
    for batch in passages.to_batches(max_chunksize=1024):
        ids, results = to_numpy(batch["ids"].flatten()), []
        offsets = to_numpy(pc.list_value_length(batch["ids"])).cumsum()[:-1]
        indexers = (
            np.split(index.get_indexer(ids), offsets)
            for index in (broadcast_ids, block_ids)
        )
        for row, (start, broadcast_indices, block_indices) in enumerate(
            zip(to_numpy(batch["place"]), *indexers)
        ):
            vectors = np.zeros((len(block_indices), broadcast_vectors.shape[1]))
            for matrix, indices in (
                (broadcast_vectors, broadcast_indices),
                (block_vectors, block_indices),
            ):
                vectors[indices >= 0] = matrix[indices[indices >= 0]]
            if len(
                matched := np.flatnonzero(
                    np.maximum(broadcast_indices, block_indices) >= 0
                )
            ):
                endpoints = matched[[0, -1]]
                results.append(
                    (
                        row,
                        len(matched),
                        vectors.sum(axis=0),
                        *start + endpoints,
                        *vectors[endpoints],
                    )
                )
        if results:
            row_indices, *values = map(np.array, zip(*results))
            names = (
                "n",
                "total",
                "first_place",
                "last_place",
                "first_vector",
                "last_vector",
            )
            yield {"key": batch["key"].take(row_indices), **dict(zip(names, values))}


@dataclass(frozen=True)
class EmbeddingTable:
    """Distributed embedding lookup: ``words`` maps ``word`` to ``word_id``, and ``vectors`` maps that to ``vector``.

    Id 0 is reserved for out-of-vocabulary words. Both DataFrames can be any size. They are read more than once, so
    they should be materialised with ``pin``.
    """

    words: DataFrame
    vectors: DataFrame
    width: int

    def _with_ids(self, tokens_df: DataFrame) -> DataFrame:
        return lookup(tokens_df, self.words, "word").fillna(0, "word_id").drop("word")

    def sequences(self, df: DataFrame, key: str, tokens: ColumnOrName) -> DataFrame:
        """Return the embedding ``vectors`` of each non-empty document in token order."""
        tokens_df = self._with_ids(
            df.select(column(key), posexplode(column(tokens)).alias("_place", "word"))
        )
        sequence = sort_array(collect_list(struct("_place", "vector")))["vector"]
        return (
            lookup(tokens_df, self.vectors, "word_id", "inner")
            .groupBy(column(key))
            .agg(sequence.alias("vectors"))
        )

    def summaries(self, df: DataFrame, key: str, tokens: ColumnOrName) -> DataFrame:
        """Compute ``n_tokens``, ``first_vector``, ``last_vector`` and ``mean_vector`` for each non-empty document.

        Tokens are shuffled only as ids, packed into blocks. Vectors with the lowest ids (the most frequent words)
        are broadcast. Every other vector is shuffled once per block that uses it, rather than once per document.
        """
        tokens_df = df.select(
            column(key).alias("key"), posexplode(column(tokens)).alias("_place", "word")
        )
        key_field = f"key {df.schema[key].dataType.simpleString()}"
        block_size = max(1, VALUES_PER_BLOCK // self.width)
        passage_schema = f"block bigint, {key_field}, place int, ids array<bigint>"
        passages = stash(
            map_partitions(
                self._with_ids(tokens_df),
                lambda rows: _pack_passages(rows, block_size),
                passage_schema,
            )
        )
        vectors = self.vectors.select(
            col("word_id").cast("long"), col("vector").cast("array<double>")
        )
        is_broadcast = col("word_id").between(
            0, joins.BROADCAST_BYTES // (8 * self.width + 8) - 1
        )
        ids, matrix = map(to_numpy, vectors.where(is_broadcast).toArrow().columns)
        broadcast = df.sparkSession.sparkContext.broadcast(
            (pd.Index(ids), matrix.reshape(-1, self.width))
        )
        lookup_ids = (
            passages.select("block", explode("ids").alias("word_id"))
            .where(~is_broadcast)
            .distinct()
        )
        blocks = passages.unionByName(
            lookup_ids.join(vectors.where(~is_broadcast), "word_id"),
            allowMissingColumns=True,
        )

        def sum_blocks(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
            return (
                sums
                for block in iter_groups(table, starts)
                for sums in _sum_passages(block, *broadcast.value)
            )

        endpoint_fields = "first_place int, last_place int, first_vector array<double>, last_vector array<double>"
        sums = map_groups(
            blocks,
            ["block"],
            [],
            sum_blocks,
            f"{key_field}, n bigint, total array<double>, {endpoint_fields}",
        )
        mean_sql = ", ".join(f"sum(total[{i}]) / sum(n)" for i in range(self.width))
        return sums.groupBy(col("key").alias(key)).agg(
            F.sum("n").cast("int").alias("n_tokens"),
            min_by("first_vector", "first_place").alias("first_vector"),
            max_by("last_vector", "last_place").alias("last_vector"),
            expr(f"array({mean_sql})").alias("mean_vector"),
        )
