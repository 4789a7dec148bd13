"""Sharded processing of rare suffix tree contexts, which are too numerous to replicate to every task.

A branch is a context one word longer than a frequent context, plus all its descendants. A branch never spans shards,
so it is counted, pruned and searched in a single task. Each token record holds the ``state`` of its longest frequent
context, and the ``ids`` of its word and of the words preceding that context.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from fitloom.llm import blocks
from fitloom.llm.contexts import MIN_COUNT, NO_WORD, ContextTree, Smoothing
from fitloom.llm.hashing import KeyIndex
from fitloom.llm.packing import RecordPacker, Records
from fitloom.runtime.noise import random_bits

BRANCHES_SCHEMA = "contexts array<bigint>, n_pairs int, counts binary"
STATE_GAINS_SCHEMA = "states array<int>, gains array<double>, n_kept array<bigint>"
# The packed ``counts`` column stores next-word counts contiguously for each context.
_PAIR_DTYPE = np.dtype([("word", "<i8"), ("count", "<i8"), ("is_first", "?")])
_TOKENS_PER_BATCH = 50_000


def branch_hashes(
    tokens: Records, tree: ContextTree, packer: RecordPacker
) -> np.ndarray:
    """Return the hash of each token's shortest context that is not in the tree."""
    return random_bits(
        tree.hashes.take(tokens["state"]), packer.hashes(tokens["ids"][:, 1].copy())
    ).view(np.int64)


def _build_context_levels(
    tokens: Records, smoothing: Smoothing, min_divergence: float, packer: RecordPacker
) -> list[dict]:
    """Group repeated contexts by depth below the frequent ones, with each context's next-word counts and local gain."""
    ids, *history_ids = tokens["ids"].T
    words, indices, parents, parent_probs = (
        packer.codes(ids),
        np.arange(len(ids)),
        tokens["state"],
        tokens["chance"],
    )
    contexts, vocab_size, levels = (
        smoothing.tree.hashes.take(parents),
        words.max(initial=0) + 1,
        [],
    )
    for previous_ids in history_ids:
        prefix_ids = previous_ids[indices]
        contexts = random_bits(contexts, packer.hashes(prefix_ids))
        order, run_offsets = blocks.sorted_runs(contexts)
        totals = np.diff(run_offsets)
        first_rows = order[run_offsets[:-1]]
        is_valid = (totals >= MIN_COUNT) & (prefix_ids[first_rows] != NO_WORD)
        valid_rows, totals, first_rows = (
            order[np.repeat(is_valid, totals)],
            totals[is_valid],
            first_rows[is_valid],
        )
        stats = {
            "contexts": contexts[first_rows].view(np.int64),
            "parents": parents[first_rows],
        }
        indices, parent_probs, contexts = (
            values[valid_rows] for values in (indices, parent_probs, contexts)
        )
        codes = np.repeat(np.arange(len(totals)), totals)
        order, run_offsets = blocks.sorted_runs(codes * vocab_size + words[indices])
        counts = np.diff(run_offsets)
        first_rows = order[run_offsets[:-1]]
        loo_counts = np.empty(len(codes))
        context_indices, loo_counts[order] = codes[first_rows], np.repeat(
            counts - 1.0, counts
        )
        n_distinct = np.bincount(context_indices)
        backoff_mass = (
            smoothing.discount * (n_distinct[codes] - (loo_counts == 0)) * parent_probs
        )
        probs = (np.maximum(loo_counts - smoothing.discount, 0) + backoff_mass) / (
            totals[codes] - 1
        )
        stats |= {
            "sizes": n_distinct,
            "gains": np.bincount(codes, np.log(probs / parent_probs))
            - min_divergence * totals,
        }
        levels.append(
            stats
            | {
                "owners": context_indices,
                "words": ids[indices[first_rows]],
                "counts": counts,
            }
        )
        parents, parent_probs = codes, probs
    return levels


def _iter_branch_batches(
    tokens: Records, tree: ContextTree, packer: RecordPacker
) -> Iterator[Records]:
    """Yield the tokens of repeated branches in batches of whole branches, to limit memory overhead."""
    order, run_offsets = blocks.sorted_runs(branch_hashes(tokens, tree, packer))
    sizes = np.diff(run_offsets)
    order = order[np.repeat(sizes >= MIN_COUNT, sizes)]
    sizes = sizes[sizes >= MIN_COUNT]
    offsets = blocks.sizes_to_offsets(sizes)
    for batch_slice in list(blocks.balanced_slices(sizes, _TOKENS_PER_BATCH)) or [
        slice(0, 0)
    ]:
        indices = order[offsets[batch_slice.start] : offsets[batch_slice.stop]]
        yield {name: values.take(indices, axis=0) for name, values in tokens.items()}


def grow_branches(
    tokens: Records, smoothing: Smoothing, min_divergence: float, packer: RecordPacker
) -> dict:
    """Build one row of pruned branches (``BRANCHES_SCHEMA``) and gains per frequent state (``STATE_GAINS_SCHEMA``).

    ``tokens`` must hold all training tokens of these branches. ``chance`` is each token's leave-one-out probability
    in its state.
    """
    n_states, chunks = len(smoothing.tree), []
    state_gains = np.zeros(n_states)
    n_kept = np.zeros(n_states, np.int64)
    for batch in _iter_branch_batches(tokens, smoothing.tree, packer):
        levels = _build_context_levels(batch, smoothing, min_divergence, packer)
        gains = [state_gains, *(level["gains"] for level in levels)]
        for depth in reversed(range(len(levels))):
            np.add.at(
                gains[depth], levels[depth]["parents"], np.maximum(gains[depth + 1], 0)
            )
        keep_mask = np.ones(n_states, bool)
        states = np.arange(n_states)
        for level in levels:
            keep_mask = (level["gains"] > 0) & keep_mask[level["parents"]]
            states = states[level["parents"]]
            np.add.at(n_kept, states[keep_mask], 1)
            pair_indices = np.flatnonzero(keep_mask[level["owners"]])
            context_columns = level["contexts"][keep_mask], level["sizes"][keep_mask]
            chunks.append(
                (
                    *context_columns,
                    level["words"][pair_indices],
                    level["counts"][pair_indices],
                )
            )
    contexts, sizes, words, counts = map(np.concatenate, zip(*chunks))
    records = {
        "ids": words[:, None],
        "count": counts,
        "is_first": np.zeros(len(words), bool),
    }
    records["is_first"][blocks.sizes_to_offsets(sizes)[:-1]] = True
    state_ids = np.flatnonzero(n_kept)
    arrays = {
        "contexts": contexts,
        "states": state_ids,
        "gains": state_gains[state_ids],
        "n_kept": n_kept[state_ids],
    }
    blobs = packer.pack(
        records, _PAIR_DTYPE, np.arange(len(words)), np.array([0, len(words)])
    )
    return {"n_pairs": [len(words)], "counts": blobs} | {
        name: values[None] for name, values in arrays.items()
    }


class BranchShard:
    """An index of the contexts retained after pruning a shard's branches, with their next-word frequencies."""

    def __init__(self, row: pa.RecordBatch, smoothing: Smoothing, packer: RecordPacker):
        pairs = packer.unpack(
            row["counts"].to_pylist(), row["n_pairs"].to_pylist(), _PAIR_DTYPE
        )
        offsets = np.append(np.flatnonzero(pairs["is_first"]), len(pairs["ids"]))
        sizes, counts = np.diff(offsets), pairs["count"]
        context_indices = blocks.parent_indices(offsets)
        totals = blocks.segment_sums(counts, offsets)
        codes, words = pd.factorize(pairs["ids"][:, 0])
        self._tree, self._packer = smoothing.tree, packer
        self._contexts = KeyIndex(blocks.from_lists(row["contexts"]))
        self._words = KeyIndex(words)
        self._pairs = KeyIndex(codes * len(sizes) + context_indices)
        self._shares = np.append(
            (counts - smoothing.discount) / totals[context_indices], 0
        )
        self._spared = smoothing.discount * sizes / totals

    def mixtures(self, tokens: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return the interpolation terms ``(probs, weights)`` for the tokens.

        A token's probability is ``probs + weights * p``, where ``p`` is its probability in its frequent state.
        The weight is below 1 if and only if the token follows a context in this shard.
        """
        ids, *history_ids = tokens["ids"].T
        codes = self._words.find(ids.copy())
        contexts = self._tree.hashes.take(tokens["state"])
        probs = np.zeros(len(codes))
        weights = np.ones(len(codes))
        indices = np.arange(len(codes))
        for previous_ids in history_ids:
            contexts = random_bits(contexts, self._packer.hashes(previous_ids[indices]))
            context_indices = self._contexts.find(contexts)
            hits = np.flatnonzero(context_indices >= 0)
            indices = indices[hits]
            contexts = contexts[hits]
            context_indices = context_indices[hits]
            discounted_probs = self._shares.take(
                self._pairs.find(codes[indices] * len(self._spared) + context_indices)
            )
            backoff_weights = self._spared.take(context_indices)
            probs[indices] = discounted_probs + backoff_weights * probs[indices]
            weights[indices] *= backoff_weights
        return probs, weights
