"""Task-local data structures for a probabilistic suffix tree: the context tree and one shard of the counts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm import blocks
from fitloom.llm.hashing import KeyIndex, hash_spans
from fitloom.runtime.noise import random_bits

ROOT = 0
# Words are never empty, so the empty string's hash can serve as the end-of-text token (and start-of-text in a context).
END = blocks.hash_strings(pa.array([""]))[0]
NO_WORD = np.uint64(0)
# Under leave-one-out, a context seen only once has no remaining observations, so its divergence cannot be tested.
MIN_COUNT = 2


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each whitespace-delimited word in a batch of texts."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:])
    return starts, ends + 1 - starts


@dataclass(frozen=True)
class Tokens:
    """A batch of texts stored as 64-bit hashes of their lowercased words, with each text terminated by ``END``."""

    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, offsets = blocks.from_strings(pc.ascii_lower(texts))
        starts, sizes = _word_spans(data, offsets)
        return cls(
            np.insert(
                hash_spans(data, starts, sizes),
                np.searchsorted(starts, offsets[1:]),
                END,
            )
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text, followed by the final end offset."""
        return np.append(0, np.flatnonzero(self.hashes == END) + 1)

    def __len__(self) -> int:
        return len(self.hashes)

    def before(self, positions: np.ndarray, lag: np.ndarray | int) -> np.ndarray:
        """Return the tokens ``lag`` steps before ``positions``. The first text wraps around to the final ``END``."""
        return self.hashes.take(positions - lag, mode="wrap")

    def frequent_contexts(self, max_depth: int, min_support: float) -> Iterator[dict]:
        """Yield contexts that precede at least a ``min_support`` fraction of the tokens, by depth starting at 0."""
        yield {
            "context": [0],
            "parent": [0],
            "word": [0],
            "depth": [0],
            "n": [len(self)],
        }
        positions = np.arange(len(self))
        parents = np.zeros(len(self), np.uint64)
        for depth in range(1, max_depth + 1):
            words = self.before(positions, depth)
            contexts = random_bits(parents, words)
            order, runs = blocks.sorted_runs(contexts)
            counts = np.diff(runs)
            is_frequent = counts >= min_support * len(self)
            hashes, first_rows = {
                "context": contexts,
                "parent": parents,
                "word": words,
            }, order[runs[:-1][is_frequent]]
            columns = {
                name: values[first_rows].view(np.int64)
                for name, values in hashes.items()
            }
            yield columns | {
                "depth": np.full(len(first_rows), depth),
                "n": counts[is_frequent],
            }
            is_frequent[np.flatnonzero(is_frequent)] = words[first_rows] != END
            active = order[np.repeat(is_frequent, counts)]
            positions = positions.take(active)
            parents = contexts.take(active)


@dataclass(frozen=True)
class ContextTree:
    """Contexts indexed by state ID, shortest first. A state's parent is its context without the oldest word."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def levels(self) -> list[np.ndarray]:
        """Return the states grouped by depth, starting at depth 1."""
        return [
            np.flatnonzero(self.depths == depth)
            for depth in range(1, self.depths[-1] + 1)
        ]

    def longest_suffixes(
        self, tokens: Tokens, allowed: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the deepest ``allowed`` state whose context immediately precedes each token."""
        return self.descend(tokens.before, np.arange(len(tokens)), allowed)[0]

    def descend(
        self,
        lookback: Callable,
        positions: np.ndarray,
        allowed: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``longest_suffixes`` at ``positions`` and the hash of each context's one-word extension, if any.

        ``lookback`` must return preceding word hashes, like ``Tokens.before``.
        """
        candidates = (
            np.arange(len(self)) if allowed is None else np.flatnonzero(allowed)
        )
        context_index = KeyIndex(self.hashes[candidates])
        states = np.full(len(positions), ROOT)
        rows = np.arange(len(positions))
        extended = contexts = random_bits(self.hashes[:1], lookback(positions, 1))
        for depth in range(1, self.depths[-1] + 1):
            matches = context_index.find(contexts)
            hits = np.flatnonzero(matches >= 0)
            rows = rows.take(hits)
            states[rows] = matches.take(hits)
            extended[rows] = contexts = random_bits(
                contexts.take(hits), lookback(positions.take(rows), depth + 1)
            )
        return states if allowed is None else candidates.take(states), extended

    def pruned(self, gains: np.ndarray) -> np.ndarray:
        """Return a mask of states to keep, dropping subtrees whose total gain after optimal pruning is not positive."""
        gains = gains.copy()
        keep_mask = np.ones(len(self), bool)
        for level in reversed(self.levels()):
            np.add.at(gains, self.parents[level], np.maximum(gains[level], 0))
        for level in self.levels():
            keep_mask[level] = (gains[level] > 0) & keep_mask[self.parents[level]]
        return keep_mask


class CountShard:
    """Context-word counts for a subset of the vocabulary. A word's counts are never split across shards."""

    def __init__(self, row: pa.RecordBatch, tree: ContextTree):
        self._width = len(tree)
        self._words = KeyIndex(blocks.from_lists(row["words"]))
        offsets = blocks.sizes_to_offsets(blocks.from_lists(row["sizes"]))
        states = blocks.from_lists(row["states"])
        counts = blocks.from_lists(row["counts"])
        self._totals = np.append(blocks.segment_sums(counts, offsets), 0.0)
        codes = blocks.parent_indices(offsets)
        keys = [counts[:0]]
        partial_counts = [counts[:0]]
        # Occurrences are stored under their longest context, so propagate the counts to all of its suffixes.
        while len(non_root := np.flatnonzero(states != ROOT)):
            codes = codes[non_root]
            states = states[non_root]
            counts = counts[non_root]
            keys.append(codes * self._width + states)
            partial_counts.append(counts)
            states = tree.parents[states]
        keys = np.concatenate(keys)
        order, runs = blocks.sorted_runs(keys)
        self._keys = keys[order[runs[:-1]]]
        self._counts = np.append(
            blocks.segment_sums(np.concatenate(partial_counts)[order], runs), 0.0
        )
        self._slots = KeyIndex(self._keys)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word codes, states and counts of all observed word-state pairs."""
        keys = np.append(
            np.arange(len(self._totals) - 1) * self._width + ROOT, self._keys
        )
        return *np.divmod(keys, self._width), np.append(
            self._totals[:-1], self._counts[:-1]
        )

    def codes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Look up the shard-local code of each word hash, returning -1 for unknown words."""
        return self._words.find(word_hashes)

    def totals(self, codes: np.ndarray) -> np.ndarray:
        """Return the total count of each word."""
        return self._totals[codes]

    def counts(self, codes: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return how often each word followed the context of the corresponding non-root state."""
        return self._counts[self._slots.find(codes * self._width + states)]


@dataclass(frozen=True)
class Smoothing:
    """Absolute discounting interpolated with the parent's distribution, with additive smoothing at the root.

    ``totals`` and ``variety`` hold the total and distinct counts of the tokens observed after each state.
    """

    tree: ContextTree
    totals: np.ndarray
    variety: np.ndarray
    discount: float
    prior: float

    def at_root(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for the given counts. Unknown words share one vocabulary entry."""
        return (counts + self.prior) / (
            self.totals[ROOT] + self.prior * (self.variety[ROOT] + 1)
        )

    def probabilities(
        self,
        shard: CountShard,
        codes: np.ndarray,
        states: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return the probability of each word given its state. Set ``left_out=1`` for leave-one-out estimates."""
        result = np.zeros(len(codes))
        weights = np.ones(len(codes))
        active = np.flatnonzero(states != ROOT)
        states = states[active].astype(np.intp)
        while len(active):
            counts = shard.counts(codes[active], states) - left_out
            active_weights = weights[active]
            totals = np.maximum(self.totals[states] - left_out, 1)
            n_distinct = np.maximum(self.variety[states] - left_out * (counts == 0), 1)
            result[active] += (
                active_weights * np.maximum(counts - self.discount, 0) / totals
            )
            weights[active] = active_weights * (self.discount * n_distinct / totals)
            states = self.tree.parents[states]
            non_root = np.flatnonzero(states != ROOT)
            active = active[non_root]
            states = states[non_root]
        return result + weights * self.at_root(shard.totals(codes) - left_out)
