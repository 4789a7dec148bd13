"""Feature selection for a classifier over hashed terms, using univariate and pairwise G-tests.

Both tests aggregate ``examples``: rows with a ``terms`` array of distinct hash buckets and a ``toxic`` label.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, log, when

from fitloom.llm import blocks
from fitloom.runtime.batches import add, fold, reduce_partitions
from fitloom.runtime.frames import cached

# Critical value of the G statistic and the corresponding significance level.
_SIGNIFICANT, _CHANCE = 6.63, 0.01
# Each task returns two counts per pair, so coalesce the bounded sample of examples into a few tasks.
_PAIR_TASKS = 3


def lookup_bucket_indices(
    sorted_buckets: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return the index of each bucket in ``sorted_buckets``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_buckets, buckets)
    return np.where(np.append(sorted_buckets, -2)[indices] == buckets, indices, -1)


def _univariate_g_test(examples: DataFrame, n_toxic: int, n_rows: int) -> DataFrame:
    """Return each ``bucket`` with its example count ``n`` and the G statistic ``g`` of its presence against the label."""

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0.0)
            for n in (toxic, total - toxic)
        )

    occurrences = examples.select(explode("terms").alias("bucket"), "toxic")
    counts = occurrences.groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("n")
    )
    toxic, n = col("toxic"), col("n")
    split_ll = log_likelihood(toxic, n) + log_likelihood(n_toxic - toxic, n_rows - n)
    return counts.select(
        "bucket",
        "n",
        (2 * (split_ll - log_likelihood(lit(n_toxic), lit(n_rows)))).alias("g"),
    )


def _count_pairs(examples: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Count co-occurrences of each pair of candidate buckets per label, in ``np.triu_indices`` order."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        row_indices = blocks.parent_indices(
            blocks.sizes_to_offsets(blocks.list_sizes(batch["terms"]))
        )
        is_present = np.zeros((batch.num_rows, len(candidates) + 1), bool)
        is_present[
            row_indices,
            lookup_bucket_indices(candidates, blocks.from_lists(batch["terms"])),
        ] = True
        by_label = (
            is_present[batch["toxic"].to_numpy() == label].astype(np.float32)
            for label in (0, 1)
        )
        return np.stack(
            [
                (matrix.T @ matrix)[np.triu_indices(len(candidates))]
                for matrix in by_label
            ]
        ).astype(np.int32)

    coalesced = examples.coalesce(_PAIR_TASKS)
    return reduce_partitions(
        coalesced,
        lambda batches: fold(map(count_batch, batches), add),
        partitions=_PAIR_TASKS,
    )


def _max_interaction_gains(
    pair_counts: np.ndarray, n_buckets: int, totals: np.ndarray
) -> np.ndarray:
    """Return each bucket's maximum interaction gain: a pair's G statistic minus the sum of its two univariate ones."""

    def log_likelihood(*cells: np.ndarray) -> np.ndarray:
        return sum(
            (n * np.log(np.maximum(n, 1) / np.maximum(n.sum(axis=0), 1))).sum(axis=0)
            for n in cells
        )

    first, second = np.triu_indices(n_buckets)
    marginals = pair_counts[:, first == second]
    totals = totals[:, None]
    marginal_ll = log_likelihood(marginals, totals - marginals)
    only_first = marginals[:, first] - pair_counts
    only_second = marginals[:, second] - pair_counts
    joint_ll = log_likelihood(
        pair_counts,
        only_first,
        only_second,
        totals - pair_counts - only_first - only_second,
    )
    gains = np.zeros((n_buckets, n_buckets))
    gains[first, second] = 2 * (
        joint_ll - marginal_ll[first] - marginal_ll[second] + log_likelihood(totals)
    )
    return np.maximum(gains.max(axis=0), gains.max(axis=1))


def _select_interacting_buckets(
    examples: DataFrame, candidates: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Filter the sorted ``candidates`` to those with a significant interaction, correcting for multiple comparisons."""
    if len(candidates) < 2:
        return candidates[:0]
    gains = _max_interaction_gains(
        _count_pairs(examples, candidates), len(candidates), totals
    )
    return candidates[gains >= 2 * math.log(math.comb(len(candidates), 2) / _CHANCE)]


def select_informative_buckets(
    examples: DataFrame, n_toxic: int, n_rows: int, max_terms: int, max_paired: int
) -> np.ndarray:
    """Return sorted buckets: up to ``max_terms`` most associated with the label, plus any with a significant interaction.

    Interactions are tested among the ``max_paired`` buckets that split the examples most evenly, so they add at most
    that many buckets.
    """

    def collect_top_buckets(
        buckets: DataFrame, score: Column, limit: int
    ) -> np.ndarray:
        return (
            buckets.orderBy(score.desc(), "bucket")
            .limit(limit)
            .toArrow()["bucket"]
            .to_numpy()
        )

    with cached(_univariate_g_test(examples, n_toxic, n_rows)) as bucket_stats:
        significant = collect_top_buckets(
            bucket_stats.filter(col("g") >= _SIGNIFICANT), col("g"), max_terms
        )
        candidates = np.sort(
            collect_top_buckets(bucket_stats, least("n", n_rows - col("n")), max_paired)
        )
    interacting = _select_interacting_buckets(
        examples, candidates, np.array([n_rows - n_toxic, n_toxic])
    )
    return np.union1d(significant, interacting)
