"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is kept if it recurs and its next-word distribution diverges from that of its own suffix. Every token is
predicted from the longest kept context that precedes it.

Frequent contexts are few by definition, so their tree is broadcast. Their next-word counts grow with the corpus and
are stored in a table sharded by the predicted word. Tokens and their resulting scores are shuffled as one row of
arrays per text block and shard. Regardless of the shard count, that is at most one row per distinct word in a block.
Shards with very common words are salted into parts to limit skew.

Rare contexts also grow with the corpus. They are stored with their counts in a second table, sharded by context.
Tokens are shuffled to it as packed records, and those that match a context are sent to their word's shard for a score
correction.

A token with its context is several times larger than its text. Large corpora are therefore processed in waves, each
covering a subset of that table's shards, and each wave's shuffle files are deleted before the next begins. The texts
are tokenised once for all waves, into a scratch table that is smaller than the input and records each token's wave.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from fitloom.llm import blocks
from fitloom.llm.contexts import (
    END,
    MIN_COUNT,
    NO_WORD,
    ROOT,
    ContextTree,
    CountShard,
    Smoothing,
    Tokens,
)
from fitloom.llm.expressions import null_to_empty
from fitloom.llm.packing import RecordPacker, Records
from fitloom.llm.rare_contexts import (
    STATE_GAINS_SCHEMA,
    BRANCHES_SCHEMA,
    BranchShard,
    branch_hashes,
    grow_branches,
)
from fitloom.operators.joins import concat, lookup
from fitloom.runtime.batches import (
    MAX_TASKS,
    MERGE_FAN_IN,
    iter_groups,
    map_batches,
    map_groups,
    map_partitions,
    find_group_starts,
)
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.session import get_parallelism, temporary_settings
from fitloom.runtime.storage import pin, scratch_scope, stash, ensure_materialized
from fitloom.sources.versioned import ModelStateStore

TOKENS_PER_SHARD = 4_000_000
MAX_WAVES = 6
_BYTES_PER_TOKEN = 6
# Branch shards are smaller because a task loads all of a shard's tokens and their contexts into memory at once.
_BRANCH_SHARDS_PER_SHARD = 6
_TOKENS_PER_BATCH = 400_000
# Blocks report contexts that reach this fraction of ``min_share``, so the reported counts of a globally frequent
# context sum to at least the remaining fraction.
_REPORT_THRESHOLD = 0.8
# Words with at least this share of all tokens are broadcast so that records can encode them by rank.
_RANK_THRESHOLD = 2.5e-7
# Array rows are large, so a row limit does not bound batch size. The JVM and the worker both hold copies of a batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
_WORD_SHARD_SCHEMA = (
    "shard int, part int, words array<bigint>, sizes array<int>, states array<int>"
)
_COUNTS_SCHEMA = f"{_WORD_SHARD_SCHEMA}, counts array<bigint>"
_TOKENS_SCHEMA = (
    f"{_WORD_SHARD_SCHEMA}, block bigint, texts array<smallint>, doc_ids array<bigint>"
)
_PACKED_SCHEMA = "shard int, part int, n_records int, records binary"
_TOKENISED_SCHEMA = "n_records int, records binary"
_WORD_WAVE_DTYPE = np.dtype([("word", "<i8"), ("wave", "i1")])
_NO_WAVE = -1
_TOKEN_FIELDS = [("word", "<i8"), ("state", "<i4")]
_ORIGIN_FIELDS = [("block", "<i8"), ("text", "<i2")]
_PROBABILITY_FIELDS = [("chance", "<f8")]
_HIT_DTYPE = np.dtype(
    [*_TOKEN_FIELDS, *_ORIGIN_FIELDS, ("own", "<f8"), ("weight", "<f8")]
)
_SUM_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SCORES_SCHEMA = "doc_id bigint, " + ", ".join(
    f"{name} {sql_type}" for name, sql_type in _SUM_COLUMN_TYPES.items()
)
_SHARD_SCORES_SCHEMA = (
    "block bigint, texts array<smallint>, doc_ids array<bigint>, "
    + ", ".join(
        f"{name} array<{sql_type}>" for name, sql_type in _SUM_COLUMN_TYPES.items()
    )
)


@dataclass(frozen=True)
class _Wave:
    """One of ``count`` processing passes, with work divided evenly between them by id."""

    number: int
    count: int

    @classmethod
    def plan(cls, n_tokens: float) -> list["_Wave"]:
        """Plan one wave for up to ``TOKENS_PER_SHARD`` tokens, plus one per doubling, capped at ``MAX_WAVES``."""
        count = min(
            1 + math.ceil(math.log2(max(n_tokens / TOKENS_PER_SHARD, 1))), MAX_WAVES
        )
        return [cls(number, count) for number in range(count)]

    def holds(self, numbers):
        """Return a boolean mask of the ids in an array or column that belong to this wave."""
        return numbers % self.count == self.number


@dataclass(frozen=True)
class _Sharding:
    """Shard assignment for words or branches. ``parts`` holds the number of salted parts per shard."""

    parts: np.ndarray

    @classmethod
    def plan(
        cls, n_shards: int, common_words: np.ndarray, counts: np.ndarray
    ) -> "_Sharding":
        loads = np.bincount(common_words % n_shards, counts, n_shards)
        return cls(1 + (loads // TOKENS_PER_SHARD).astype(np.int32))

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard id. In NumPy, floor division by a scalar is much faster than modulo."""
        n_shards = len(self.parts)
        return (keys - keys // n_shards * n_shards).astype(np.min_scalar_type(n_shards))

    def arrange(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct words sorted by shard, and each token's index into them."""
        codes, words = pd.factorize(tokens.hashes.view(np.int64))
        order = np.argsort(self.shards_of(words), kind="stable")
        return words[order], np.argsort(order)[codes]

    def rows(
        self, words: np.ndarray, codes: np.ndarray, states: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return one row per shard and the rows' entry offsets. Entries must be sorted by their ``arrange`` code."""
        word_offsets = blocks.run_offsets(codes)
        shards = self.shards_of(words)
        shard_offsets = blocks.run_offsets(shards)
        shards = shards[shard_offsets[:-1]]
        columns = {
            "shard": shards,
            "part": TaskContext.get().partitionId() % self.parts[shards],
            "words": blocks.to_list_array(words, shard_offsets),
            "sizes": blocks.to_list_array(np.diff(word_offsets), shard_offsets),
            "states": blocks.to_list_array(states, word_offsets[shard_offsets]),
        }
        return columns, word_offsets[shard_offsets]

    def packed(
        self, records: Records, layout: np.dtype, keys: np.ndarray, packer: RecordPacker
    ) -> dict:
        """Partition records by key and pack them into one ``_PACKED_SCHEMA`` row per shard."""
        shards = self.shards_of(keys)
        order = np.argsort(shards, kind="stable")
        offsets = blocks.run_offsets(shards[order])
        shards = shards[order[offsets[:-1]]].astype(np.int32)
        return {
            "shard": shards,
            "part": TaskContext.get().partitionId() % self.parts[shards],
            "n_records": np.diff(offsets),
            "records": packer.pack(records, layout, order, offsets),
        }

    def waves_of(self, keys: np.ndarray, n_waves: int) -> np.ndarray:
        """Return the wave number for each key's shard."""
        return (np.arange(len(self.parts)) % n_waves).astype(np.int8)[
            self.shards_of(keys)
        ]

    def deal(self, rows: DataFrame, n_waves: int = 1) -> DataFrame:
        """Repartition directly by shard id, because hash partitioning so few keys would cause skew.

        When the rows belong to one of ``n_waves`` waves, partitions are allocated only for that wave's shards.
        """
        n_partitions = min(math.ceil(self.parts.sum() / n_waves), MAX_TASKS)
        return rows.repartitionById(
            n_partitions, expr(f"INT(shard DIV {n_waves}) + part")
        )

    def meet(self, counts: DataFrame, tokens: DataFrame, n_waves: int = 1) -> DataFrame:
        """Co-partition counts and tokens, replicating counts to each salted part and sorting them before its tokens."""
        salted = np.flatnonzero(self.parts > 1)
        parts = create_local_dataframe(
            counts.sparkSession, zip(salted, self.parts[salted]), "shard int, parts int"
        )
        part_id = explode(sequence(lit(0), coalesce(col("parts") - 1, lit(0))))
        counts = (
            lookup(counts, parts, "shard").withColumn("part", part_id).drop("parts")
        )
        copartitioned = self.deal(
            counts.unionByName(tokens, allowMissingColumns=True), n_waves
        )
        return copartitioned.sortWithinPartitions(
            "shard", "part", col("counts").isNull()
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree. ``kept`` marks the states of ``smoothing.tree`` that passed the divergence test.

    ``branches`` holds the rare contexts. ``n_contexts`` counts all kept contexts, frequent and rare, including the root.
    """

    counts: DataFrame
    sharding: _Sharding
    smoothing: Smoothing
    kept: np.ndarray
    branches: DataFrame
    branch_sharding: _Sharding
    packer: RecordPacker
    max_depth: int
    n_contexts: int

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return int(self.smoothing.totals[ROOT])

    def save(self, folder: str) -> None:
        """Save the model to a new folder, with counts and branches as Parquet tables alongside the tree."""
        self.counts.write.parquet(f"{folder}/counts")
        self.branches.write.parquet(f"{folder}/branches")
        smoothing = {
            name: value
            for name, value in vars(self.smoothing).items()
            if name != "tree"
        }
        arrays = (
            smoothing
            | vars(self.smoothing.tree)
            | {"parts": self.sharding.parts, "kept": self.kept}
        )
        arrays |= {
            "branch_parts": self.branch_sharding.parts,
            "extent": np.array([self.max_depth, self.n_contexts]),
        }
        ModelStateStore(self.counts.sparkSession, folder).save(
            0, arrays | {"common": self.packer.common}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SuffixTreeModel":
        """Load a model written by ``save``."""
        counts = spark.read.parquet(f"{folder}/counts")
        saved = ModelStateStore(spark, folder).latest()
        tree = ContextTree(saved["hashes"], saved["parents"], saved["depths"])
        smoothing = Smoothing(
            tree,
            saved["totals"],
            saved["variety"],
            saved["discount"].item(),
            saved["prior"].item(),
        )
        branches = (
            spark.read.parquet(f"{folder}/branches"),
            _Sharding(saved["branch_parts"]),
            RecordPacker(saved["common"]),
        )
        return cls(
            counts,
            _Sharding(saved["parts"]),
            smoothing,
            saved["kept"],
            *branches,
            *saved["extent"].tolist(),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each input row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the text including its end token, ``base_score`` is the unigram
        equivalent, and ``n_known`` counts the tokens seen in training. Null or empty text has only the end token.
        Null ids, duplicate ids and duplicate rows are scored normally, and extra columns are ignored. Inputs that
        need multiple waves are scored eagerly.
        """
        with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
            return self._score(docs)

    def _score(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        shared = spark.sparkContext.broadcast((self.smoothing, self.kept))
        packer = spark.sparkContext.broadcast(self.packer)
        # Materialised rows have a stable order, so a retried task produces the same blocks with the same ids.
        texts = ensure_materialized(
            docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
        )
        waves = _Wave.plan(
            (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / _BYTES_PER_TOKEN
        )
        texts = texts.withColumn("number", monotonically_increasing_id())
        by_branch = self.branch_sharding
        max_depth = self.max_depth

        def tokenise(rows: pa.RecordBatch) -> Iterator[dict]:
            (smoothing, kept), doc_ids = shared.value, blocks.to_list_array(
                rows["doc_id"], np.array([0, rows.num_rows])
            )
            row = _tokenise_block(
                rows["text"],
                smoothing.tree,
                max_depth,
                by_branch,
                len(waves),
                packer.value,
                kept,
            )
            yield row | {"block": rows["number"][:1], "doc_ids": doc_ids}

        tokenised = blocks.map_blocks(
            texts, tokenise, f"{_TOKENISED_SCHEMA}, block bigint, doc_ids array<bigint>"
        )
        if len(waves) == 1:
            partial_scores = self._score_wave(pin(tokenised), waves[0], shared, packer)
        else:
            with scratch_scope(spark):
                tokenised = stash(tokenised)
                shard_scores = (
                    self._score_wave(tokenised, wave, shared, packer) for wave in waves
                )
                block_scores = (
                    map_groups(df, ["block"], [], _merge_shards, _SHARD_SCORES_SCHEMA)
                    for df in shard_scores
                )
                partial_scores = concat(
                    [_materialise_and_clean_shuffles(df) for df in block_scores]
                )
        return map_groups(
            partial_scores, ["block"], [], _sum_scores_by_document, _SCORES_SCHEMA
        )

    def _score_wave(
        self, tokenised: DataFrame, wave: _Wave, shared: Broadcast, packer: Broadcast
    ) -> DataFrame:
        """Compute frequent-context scores for a wave's blocks, plus its branches' score corrections for all blocks."""
        sharding = self.sharding

        def route_tokens(rows: pa.RecordBatch) -> Iterator[dict]:
            for row, words in _iter_tokenised_blocks(rows, packer.value):
                yield _token_rows(
                    row,
                    Tokens(packer.value.hashes(words["ids"][:, 0])),
                    sharding,
                    *shared.value,
                )

        wave_df = tokenised.where(wave.holds(pmod(xxhash64("block"), wave.count)))
        tokens = map_batches(wave_df, route_tokens, _TOKENS_SCHEMA)
        hits = self._branch_hits(tokenised, wave, shared, packer)
        copartitioned = sharding.meet(
            self.counts, tokens.unionByName(hits, allowMissingColumns=True)
        )
        return map_partitions(
            copartitioned,
            lambda rows: _score_shards(rows, shared.value[0], packer.value),
            _SHARD_SCORES_SCHEMA,
        )

    def _branch_hits(
        self, tokenised: DataFrame, wave: _Wave, shared: Broadcast, packer: Broadcast
    ) -> DataFrame:
        """Return a ``_HIT_DTYPE`` record for each token whose longest kept context is rare, packed by word shard."""
        by_word = self.sharding
        by_branch = self.branch_sharding
        max_depth = self.max_depth
        layout = _context_record_dtype(max_depth, _ORIGIN_FIELDS)

        def route_tokens(rows: pa.RecordBatch) -> Iterator[dict]:
            for row, words in _iter_tokenised_blocks(rows, packer.value):
                records = _build_context_records(
                    words, shared.value[0].tree, max_depth, wave, packer.value
                )
                records["block"] = np.full(len(records["ids"]), row["block"][0].as_py())
                yield by_branch.packed(records, layout, records["branch"], packer.value)

        def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            build_shard = partial(
                BranchShard, smoothing=shared.value[0], packer=packer.value
            )
            for shard, rows in _iter_shard_batches(batches, build_shard):
                for records in _unpack_records(rows, layout, packer.value):
                    branch_probs, backoff_weights = shard.mixtures(records)
                    hit_indices = np.flatnonzero(backoff_weights < 1)
                    records |= {
                        "ids": records["ids"][:, :1],
                        "own": branch_probs,
                        "weight": backoff_weights,
                    }
                    hits = {
                        name: values.take(hit_indices, axis=0)
                        for name, values in records.items()
                    }
                    yield by_word.packed(
                        hits,
                        _HIT_DTYPE,
                        _record_word_hashes(hits, packer.value),
                        packer.value,
                    )

        branches = self.branches.where(wave.holds(col("shard")))
        copartitioned = by_branch.meet(
            branches, map_batches(tokenised, route_tokens, _PACKED_SCHEMA), wave.count
        )
        return map_partitions(copartitioned, find_hits, _PACKED_SCHEMA)


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_share: float = 5e-5,
    min_divergence: float = 0.01,
    discount: float = 0.85,
    prior: float = 0.1,
) -> SuffixTreeModel:
    """Fit a suffix tree on the ``text`` column, in three passes over the corpus and one per wave over its tokens.

    Every context of up to ``max_depth`` words that occurs at least twice is tested, regardless of corpus size. It is
    kept if the Kullback-Leibler divergence of its next-word distribution from its parent's exceeds ``min_divergence``
    nats, or if its descendants make up the shortfall. The divergence uses a leave-one-out estimate, because the
    plug-in estimate would accept every sparse context. ``discount`` and ``prior`` smooth the distributions. Contexts
    that precede at least ``min_share`` of all tokens are broadcast and the rest are sharded; this does not affect
    which are kept.

    Null text is treated as empty, and duplicate rows count each time. With no training rows, all tokens are unknown
    and score 0.
    """
    if not (0 < discount < 1 and prior > 0 and min_share > 0):
        raise ValueError(
            "discount must lie between 0 and 1, and prior and min_share must be positive."
        )
    with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        return _fit(docs, max_depth, min_share, min_divergence, discount, prior)


def _fit(
    docs: DataFrame,
    max_depth: int,
    min_share: float,
    min_divergence: float,
    discount: float,
    prior: float,
) -> SuffixTreeModel:
    texts = ensure_materialized(docs.select(null_to_empty("text").alias("text")))
    tree, sharding = _candidate_contexts(texts, max_depth, min_share)
    counts = _materialise_and_clean_shuffles(_count_next_words(texts, tree, sharding))
    totals, n_distinct = _sum_by_state(
        counts, tree, lambda shard, codes, states, n: [n, np.ones(len(n))], 2
    )
    smoothing = Smoothing(tree, totals, n_distinct, discount, prior)

    def compute_log_ratios(
        shard: CountShard, codes: np.ndarray, states: np.ndarray, n: np.ndarray
    ) -> list[np.ndarray]:
        probs, parent_probs = (
            smoothing.probabilities(shard, codes, s, left_out=1)
            for s in (states, tree.parents[states])
        )
        return [n * np.log(probs / parent_probs)]

    (divergences,) = _sum_by_state(counts, tree, compute_log_ratios, 1)
    n_shards = math.ceil(_BRANCH_SHARDS_PER_SHARD * totals[ROOT] / TOKENS_PER_SHARD)
    waves = _Wave.plan(totals[ROOT])
    by_branch = _Sharding(
        np.ones(
            max(len(waves) * get_parallelism(docs.sparkSession), n_shards), np.int32
        )
    )
    packer = RecordPacker(
        _common_words(counts, max(MIN_COUNT, _RANK_THRESHOLD * totals[ROOT]))
    )
    shared = docs.sparkSession.sparkContext.broadcast((smoothing, packer))

    def tokenise(rows: pa.RecordBatch) -> Iterator[dict]:
        yield _tokenise_block(
            rows["text"],
            shared.value[0].tree,
            max_depth,
            by_branch,
            len(waves),
            shared.value[1],
        )

    with scratch_scope(docs.sparkSession):
        tokenised = blocks.map_blocks(texts, tokenise, _TOKENISED_SCHEMA)
        tokenised = stash(tokenised) if len(waves) > 1 else tokenised
        fit_wave = partial(
            _fit_branches,
            tokenised,
            counts,
            sharding,
            by_branch,
            shared,
            max_depth,
            min_divergence,
        )
        branches = concat(
            [_materialise_and_clean_shuffles(fit_wave(wave)) for wave in waves]
        )
    branch_gains, n_branch_contexts = _sum_branches_by_state(branches, tree)
    gains = np.where(
        totals >= MIN_COUNT,
        divergences - min_divergence * totals + branch_gains,
        -np.inf,
    )
    kept = tree.pruned(gains)
    branches = branches.drop("states", "gains", "n_kept")
    n_contexts = int((1 + n_branch_contexts)[kept].sum())
    return SuffixTreeModel(
        counts,
        sharding,
        smoothing,
        kept,
        branches,
        by_branch,
        packer,
        max_depth,
        n_contexts,
    )


def _materialise_and_clean_shuffles(table: DataFrame) -> DataFrame:
    """Materialise a table and delete its shuffle files now, instead of waiting for garbage collection."""
    pinned = pin(table)
    table.rdd.cleanShuffleDependencies(blocking=True)
    return pinned


def _common_words(counts: DataFrame, min_count: float) -> np.ndarray:
    """Return ``NO_WORD`` followed by the hashes of words seen at least ``min_count`` times, most frequent first."""

    def filter_common_words(rows: pa.RecordBatch) -> Iterator[dict]:
        n = blocks.segment_sums(
            blocks.from_lists(rows["counts"]),
            blocks.sizes_to_offsets(blocks.from_lists(rows["sizes"])),
        )
        yield {
            "words": blocks.from_lists(rows["words"])[None, n >= min_count],
            "n": n[None, n >= min_count],
        }

    word_counts = map_batches(
        counts, filter_common_words, "words array<bigint>, n array<bigint>"
    ).toArrow()
    words, n = map(blocks.from_lists, word_counts.columns)
    return pd.unique(np.append(np.int64(NO_WORD), words[np.argsort(-n)]))


def _candidate_contexts(
    texts: DataFrame, max_depth: int, min_share: float
) -> tuple[ContextTree, _Sharding]:
    """Build the candidate context tree and plan the word shards.

    The tree contains every frequent context, and at most ``5 / min_share`` contexts per depth.
    """
    block_counts = blocks.map_blocks(
        texts,
        lambda rows: Tokens.of(rows["text"]).frequent_contexts(
            max_depth, _REPORT_THRESHOLD * min_share
        ),
        "context bigint, parent bigint, word bigint, depth int, n bigint",
    )
    root = create_local_dataframe(
        texts.sparkSession, [(0, 0, 0, 0, 0)], block_counts.schema
    )
    totals = stash(
        block_counts.union(root)
        .groupBy("context", "parent", "word", "depth")
        .agg(F.sum("n").alias("n"))
    )
    n_tokens = totals.where("depth = 0").first()["n"]
    candidates = totals.where(
        col("n") >= math.floor((1 - _REPORT_THRESHOLD) * min_share * n_tokens)
    )
    contexts = candidates.toArrow().to_pandas().sort_values(["depth", "context"])
    parents = pd.Index(contexts["context"]).get_indexer(contexts["parent"])
    tree = ContextTree(
        contexts["context"].to_numpy().view(np.uint64),
        parents,
        contexts["depth"].to_numpy(),
    )
    n_shards = max(
        get_parallelism(texts.sparkSession), math.ceil(n_tokens / TOKENS_PER_SHARD)
    )
    common_words = contexts[contexts["depth"] == 1]
    return tree, _Sharding.plan(
        n_shards, common_words["word"].to_numpy(), common_words["n"].to_numpy()
    )


def _count_next_words(
    texts: DataFrame, tree: ContextTree, sharding: _Sharding
) -> DataFrame:
    """Count each (word, longest preceding context) pair, returning one row per shard."""
    shared = texts.sparkSession.sparkContext.broadcast(tree)
    n_states = len(tree)

    def count_block(rows: pa.RecordBatch) -> Iterator[dict]:
        tokens = Tokens.of(rows["text"])
        words, codes = sharding.arrange(tokens)
        pairs, counts = np.unique(
            codes * n_states + shared.value.longest_suffixes(tokens), return_counts=True
        )
        columns, offsets = sharding.rows(words, *np.divmod(pairs, n_states))
        yield columns | {"counts": blocks.to_list_array(counts, offsets)}

    def merge_counts(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
        for rows in iter_groups(table, starts):
            codes, words = pd.factorize(blocks.from_lists(rows["words"]))
            pairs = np.repeat(
                codes * n_states, blocks.from_lists(rows["sizes"])
            ) + blocks.from_lists(rows["states"])
            order, runs = blocks.sorted_runs(pairs)
            codes, states = np.divmod(pairs[order[runs[:-1]]], n_states)
            counts = blocks.segment_sums(blocks.from_lists(rows["counts"])[order], runs)
            arrays = {
                "words": words,
                "sizes": np.bincount(codes),
                "states": states,
                "counts": counts,
            }
            group_key = {
                "shard": rows["shard"][:1],
                "part": [rows["part"][0].as_py() // MERGE_FAN_IN],
            }
            yield group_key | {name: values[None] for name, values in arrays.items()}

    counts, parts = (
        blocks.map_blocks(texts, count_block, _COUNTS_SCHEMA),
        sharding.parts,
    )
    while True:
        counts = map_groups(
            counts,
            ["shard", "part"],
            [],
            merge_counts,
            _COUNTS_SCHEMA,
            tasks=2 * int(parts.sum()),
        )
        if parts.max() == 1:
            return counts
        parts = -(-parts // MERGE_FAN_IN)


def _sum_by_state(
    counts: DataFrame, tree: ContextTree, metric_fn: Callable, n_metrics: int
) -> np.ndarray:
    """Sum the ``n_metrics`` arrays returned by ``metric_fn(shard, codes, states, counts)``, grouped by state."""
    shared = counts.sparkSession.sparkContext.broadcast(tree)

    def sum_shards(rows: pa.RecordBatch) -> Iterator[dict]:
        for i in range(rows.num_rows):
            shard, sums = CountShard(rows[i : i + 1], shared.value), np.zeros(
                (n_metrics, len(shared.value))
            )
            entries = shard.entries()
            for start in range(0, len(entries[0]), _TOKENS_PER_BATCH):
                codes, states, n = (
                    values[start : start + _TOKENS_PER_BATCH] for values in entries
                )
                sums += [
                    np.bincount(states, values, sums.shape[1])
                    for values in metric_fn(shard, codes, states, n)
                ]
            cells = np.flatnonzero(sums)
            yield {"cell": cells, "value": sums.ravel()[cells]}

    cells = (
        map_batches(counts, sum_shards, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros(n_metrics * len(tree))
    sums[cells[0].to_numpy()] = cells[1].to_numpy()
    return sums.reshape(n_metrics, -1)


def _fit_branches(
    tokenised: DataFrame,
    counts: DataFrame,
    by_word: _Sharding,
    by_branch: _Sharding,
    shared: Broadcast,
    max_depth: int,
    min_divergence: float,
    wave: _Wave,
) -> DataFrame:
    """Fit a wave's branches, one row per shard. Tokens are first shuffled by word to look up their probabilities."""
    base_dtype = _context_record_dtype(max_depth, [])
    scored_dtype = _context_record_dtype(max_depth, _PROBABILITY_FIELDS)

    def route_tokens(rows: pa.RecordBatch) -> Iterator[dict]:
        smoothing, packer = shared.value
        for _, words in _iter_tokenised_blocks(rows, packer):
            records = _build_context_records(
                words, smoothing.tree, max_depth, wave, packer
            )
            yield by_word.packed(
                records, base_dtype, _record_word_hashes(records, packer), packer
            )

    def add_probs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        smoothing, packer = shared.value
        for shard, rows in _iter_shard_batches(
            batches, partial(CountShard, tree=smoothing.tree)
        ):
            for records in _unpack_records(rows, base_dtype, packer):
                codes = shard.codes(_record_word_hashes(records, packer))
                probs = smoothing.probabilities(
                    shard, codes, records["state"], left_out=1
                )
                branches = branch_hashes(records, smoothing.tree, packer)
                yield by_branch.packed(
                    records | {"chance": probs}, scored_dtype, branches, packer
                )

    def fit_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        smoothing, packer = shared.value
        runs = (
            rows
            for batch in batches
            for rows in iter_groups(batch, find_group_starts(batch, ["shard"]))
        )
        for shard_id, shard_batches in groupby(
            runs, lambda rows: rows["shard"][0].as_py()
        ):
            chunks = [
                chunk
                for rows in shard_batches
                for chunk in _unpack_records(rows, scored_dtype, packer)
            ]
            records = {
                name: np.concatenate([chunk.pop(name) for chunk in chunks])
                for name in list(chunks[0])
            }
            yield {"shard": [shard_id]} | grow_branches(
                records, smoothing, min_divergence, packer
            )

    tokens = map_partitions(
        by_word.meet(counts, map_batches(tokenised, route_tokens, _PACKED_SCHEMA)),
        add_probs,
        _PACKED_SCHEMA,
    )
    tokens = by_branch.deal(tokens, wave.count).sortWithinPartitions("shard")
    return map_partitions(
        tokens, fit_shards, f"shard int, {BRANCHES_SCHEMA}, {STATE_GAINS_SCHEMA}"
    )


def _sum_branches_by_state(branches: DataFrame, tree: ContextTree) -> np.ndarray:
    """Sum the gains and kept-context counts of the branches rooted at each state."""
    by_state = branches.select(inline(arrays_zip("states", "gains", "n_kept"))).groupBy(
        "states"
    )
    states, *values = (
        column.to_numpy()
        for column in by_state.sum("gains", "n_kept").toArrow().columns
    )
    sums = np.zeros((2, len(tree)))
    sums[:, states] = values
    return sums


def _context_record_dtype(max_depth: int, fields: list) -> np.dtype:
    """Return the dtype for token records from ``_build_context_records``, extended with ``fields``."""
    return np.dtype([*_TOKEN_FIELDS, *fields, ("older", "<u8", (max(max_depth, 1),))])


def _tokenise_block(
    texts: pa.Array,
    tree: ContextTree,
    max_depth: int,
    by_branch: _Sharding,
    n_waves: int,
    packer: RecordPacker,
    kept: np.ndarray | bool = True,
) -> dict:
    """Tokenise a block into one ``_TOKENISED_SCHEMA`` row.

    A token is assigned a wave only if its context extends beyond a ``kept`` state.
    """
    tokens = Tokens.of(texts)
    positions = np.arange(len(tokens))
    states, branches = tree.descend(tokens.before, positions)
    has_more_context = (states == ROOT) | (
        tokens.before(positions, tree.depths[states]) != END
    )
    needs_branch = has_more_context & ((tree.depths < max_depth) & kept)[states]
    waves = np.where(
        needs_branch, by_branch.waves_of(branches.view(np.int64), n_waves), _NO_WAVE
    )
    records = {"ids": packer.ids(tokens.hashes)[:, None], "wave": waves}
    payloads = packer.pack(
        records, _WORD_WAVE_DTYPE, positions, np.array([0, len(tokens)])
    )
    return {"n_records": [len(tokens)], "records": payloads}


def _iter_tokenised_blocks(
    rows: pa.RecordBatch, packer: RecordPacker
) -> Iterator[tuple[pa.RecordBatch, Records]]:
    """Yield each ``_TOKENISED_SCHEMA`` row with its unpacked tokens."""
    for row in iter_groups(rows, np.arange(rows.num_rows)):
        yield row, packer.unpack(
            row["records"].to_pylist(), row["n_records"].to_pylist(), _WORD_WAVE_DTYPE
        )


def _build_context_records(
    words: Records, tree: ContextTree, max_depth: int, wave: _Wave, packer: RecordPacker
) -> Records:
    """Build a context record for each token in a block that belongs to ``wave``.

    A record holds the token's text index, word, branch and longest frequent state, plus the words preceding that
    state's context. These are in reverse order, extend back to the ``END`` before the text or to ``max_depth``, and
    are zero-padded.
    """
    ids = words["ids"][:, 0]
    positions = np.flatnonzero(words["wave"] == wave.number)
    width = max(max_depth, 1) + 1
    states, branches = tree.descend(
        lambda pos, lag: packer.hashes(ids.take(pos - lag)), positions
    )
    offsets = np.append(0, np.flatnonzero(ids == ids[-1]) + 1)
    text_ids = blocks.parent_indices(np.searchsorted(positions, offsets))
    depths = tree.depths.take(states)
    n_preceding = np.minimum(positions + 1 - offsets.take(text_ids), max_depth) - depths
    starts = positions - depths
    preceding_ids = (
        ids.take(starts - lag, mode="wrap") * (n_preceding >= lag)
        for lag in range(1, width)
    )
    word_ids = np.column_stack([ids.take(positions), *preceding_ids])
    return {
        "text": text_ids,
        "ids": word_ids,
        "branch": branches.view(np.int64),
        "state": states,
    }


def _record_word_hashes(records: Records, packer: RecordPacker) -> np.ndarray:
    """Return the hash of each record's predicted word."""
    return packer.hashes(np.ascontiguousarray(records["ids"][:, 0])).view(np.int64)


def _unpack_records(
    rows: pa.RecordBatch, layout: np.dtype, packer: RecordPacker
) -> Iterator[Records]:
    """Unpack ``_PACKED_SCHEMA`` rows in bounded chunks, skipping rows without packed records."""
    payloads = rows["records"].drop_null()
    sizes = rows["n_records"].drop_null().to_numpy()
    for chunk in blocks.balanced_slices(sizes, _TOKENS_PER_BATCH):
        yield packer.unpack(payloads[chunk].to_pylist(), sizes[chunk].tolist(), layout)


def _token_rows(
    row: pa.RecordBatch,
    tokens: Tokens,
    sharding: _Sharding,
    smoothing: Smoothing,
    kept: np.ndarray,
) -> dict:
    """Group a block's tokens by shard, with their states and text indices. Only the first row holds ``doc_ids``."""
    doc_ids = row["doc_ids"].flatten()
    n_states, n_texts = len(kept), len(doc_ids)
    words, codes = sharding.arrange(tokens)
    pairs = codes * n_states + smoothing.tree.longest_suffixes(tokens, kept)
    pairs, text_ids = np.divmod(
        np.sort(pairs * n_texts + blocks.parent_indices(tokens.offsets)), n_texts
    )
    columns, offsets = sharding.rows(words, *np.divmod(pairs, n_states))
    return columns | {
        "block": np.full(len(offsets) - 1, row["block"][0].as_py()),
        "texts": blocks.to_list_array(text_ids, offsets),
        "doc_ids": blocks.to_list_array(doc_ids, np.where(offsets > 0, n_texts, 0)),
    }


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], build_shard: Callable
) -> Iterator[tuple]:
    """Yield (shard, token rows) pairs. Each shard is built from its counts, which must be sorted before its tokens."""
    shard_id, shard = None, None
    for batch in batches:
        for rows in iter_groups(batch, find_group_starts(batch, ["shard", "part"])):
            n_count_rows = int(rows["counts"][0].is_valid)
            if rows["shard"][0] != shard_id:
                shard_id = rows["shard"][0]
                shard = build_shard(rows[:n_count_rows])
            if rows.num_rows > n_count_rows:
                yield shard, rows[n_count_rows:]


def _score_shards(
    batches: Iterator[pa.RecordBatch], smoothing: Smoothing, packer: RecordPacker
) -> Iterator[dict]:
    for shard, rows in _iter_shard_batches(
        batches, partial(CountShard, tree=smoothing.tree)
    ):
        for chunk in blocks.balanced_slices(
            blocks.list_sizes(rows["states"]), _TOKENS_PER_BATCH
        ):
            if (
                tokens := rows[chunk].filter(rows["records"][chunk].is_null())
            ).num_rows:
                yield _score_tokens(tokens, shard, smoothing)
        for hits in _unpack_records(rows, _HIT_DTYPE, packer):
            yield _score_hits(hits, shard, smoothing, packer)


def _score_hits(
    hits: Records, shard: CountShard, smoothing: Smoothing, packer: RecordPacker
) -> dict:
    """Compute each text's rare-context correction to its score from ``_score_tokens``."""
    probs = smoothing.probabilities(
        shard, shard.codes(_record_word_hashes(hits, packer)), hits["state"]
    )
    deltas = _quantised_log10(hits["own"] + hits["weight"] * probs) - _quantised_log10(
        probs
    )
    block_offsets = blocks.run_offsets(hits["block"])
    block_codes, block_ids = pd.factorize(hits["block"][block_offsets[:-1]])
    keys = np.repeat(block_codes << 16, np.diff(block_offsets)) | hits["text"]
    order, runs = blocks.sorted_runs(keys)
    text_keys = keys[order[runs[:-1]]]
    deltas = np.add.reduceat(deltas.take(order), runs[:-1])
    sums = dict.fromkeys(_SUM_COLUMN_TYPES, np.zeros(len(text_keys))) | {
        "score": deltas,
        "texts": text_keys & 0xFFFF,
    }
    columns = {
        name: blocks.to_list_array(values, blocks.run_offsets(text_keys >> 16))
        for name, values in sums.items()
    }
    return columns | {
        "block": block_ids,
        "doc_ids": np.empty((len(block_ids), 0), np.int64),
    }


def _score_tokens(
    rows: pa.RecordBatch, shard: CountShard, smoothing: Smoothing
) -> dict:
    words = blocks.from_lists(rows["words"])
    sizes = blocks.from_lists(rows["sizes"])
    codes = shard.codes(words)
    word_counts = shard.totals(codes)
    probs = smoothing.probabilities(
        shard, np.repeat(codes, sizes), blocks.from_lists(rows["states"])
    )
    metrics = {
        "n_tokens": None,
        "n_known": np.repeat(word_counts > 0, sizes),
        "base_score": np.repeat(
            _quantised_log10(smoothing.at_root(word_counts)), sizes
        ),
        "score": _quantised_log10(probs),
    }
    row_indices = blocks.parent_indices(
        blocks.sizes_to_offsets(blocks.list_sizes(rows["texts"]))
    )
    group_ids, text_keys = pd.factorize(
        row_indices << 16 | blocks.from_lists(rows["texts"])
    )
    sums = {
        name: np.bincount(group_ids, values) for name, values in metrics.items()
    } | {"texts": text_keys & 0xFFFF}
    columns = {
        name: blocks.to_list_array(values, blocks.run_offsets(text_keys >> 16))
        for name, values in sums.items()
    }
    return columns | {"block": rows["block"], "doc_ids": rows["doc_ids"]}


def _sum_scores_by_document(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
    for rows in iter_groups(table, starts):
        text_ids = blocks.from_lists(rows["texts"])
        sums = {
            name: np.bincount(text_ids, blocks.from_lists(rows[name]))
            for name in _SUM_COLUMN_TYPES
        }
        yield sums | {"doc_id": rows["doc_ids"].combine_chunks().flatten()}


def _merge_shards(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
    """Merge per-shard partial scores into one row per block."""
    for start, sums in zip(starts, _sum_scores_by_document(table, starts)):
        arrays = sums | {
            "texts": np.arange(len(sums["score"])),
            "doc_ids": sums["doc_id"],
        }
        columns = {
            name: blocks.to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
        yield columns | {"block": table["block"][start : start + 1]}


def _quantised_log10(chances: np.ndarray) -> np.ndarray:
    """Return log10 rounded to multiples of 2**-32, so sums are exact and independent of summation order."""
    return np.round(np.log10(chances) * 2.0**32) / 2.0**32
