"""Level-wise training of many decision trees at once, from histograms aggregated by Spark.

Each pass over the cached rows adds one level to every tree in every forest, so a whole hyperparameter search takes as
many passes as the maximum tree depth. A row's count in a tree's bootstrap sample is derived from a hash of its key, so
it can be recomputed later for out-of-bag scoring. MLlib's random forests support neither.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.models.sketches import ValueSketch
from fitloom.runtime import batches, noise
from fitloom.runtime.session import get_parallelism_per_job
from fitloom.runtime.shards import Block, Shards

MAX_DEPTH = 16
NO_SPLIT = 255
_TREE_GROUP_PARTS_SCHEMA = "grove int, part int, payload binary"
_HISTOGRAM_INPUT_COLUMNS = ("features", "label", "key")
_EPSILON = 1e-100
_HISTOGRAM_VALUES_PER_TREE_GROUP = 250_000
_COLLECTED_HISTOGRAM_VALUES = 2_000_000
# Binned rows are small, so a task can hold this many shards and emit one set of histograms for all of them.
_SHARDS_PER_TASK = 8
_CACHED_SAMPLES_PER_ROW = 16
_VALUES_PER_BLOCK = 400_000
# Column-wise traversal is faster for this many top levels, if each node has enough rows to amortize the comparison.
_LEVELS_BY_COLUMN, _ROWS_PER_COMPARISON = 4, 1000
_MAX_COLUMN_MAJOR_WIDTH = 64


@dataclass(frozen=True)
class Bins:
    """Candidate thresholds per feature, padded with infinity. A value's bin is the number of thresholds below it."""

    thresholds: np.ndarray
    count: int

    @classmethod
    def fit(cls, sketches: Sequence[ValueSketch], count: int) -> "Bins":
        """Compute thresholds at each feature's approximate quantiles, midway between adjacent values.

        A frequent value that would span several bins, such as a blank pixel, is capped at one so no bins are wasted.
        """
        if not 2 <= count <= NO_SPLIT:
            raise ValueError(f"The number of bins must be from 2 to {NO_SPLIT}.")
        thresholds = np.full((len(sketches), NO_SPLIT + 1), np.inf)
        for row, sketch in zip(thresholds, sketches):
            boundaries = np.arange(len(sketch.counts) - 1)
            if len(boundaries) >= count:
                rows_per_bin = (
                    np.sort(sketch.counts).cumsum()[-count:] / np.arange(1, count + 1)
                ).min()
                cumulative_bins = np.minimum(sketch.counts / rows_per_bin, 1).cumsum()
                boundaries = np.unique(
                    np.minimum(
                        np.searchsorted(cumulative_bins, np.arange(1, count) - 1e-9),
                        boundaries[-1],
                    )
                )
            lower = sketch.highs[boundaries]
            upper = sketch.lows[boundaries + 1]
            row[: len(boundaries)] = np.minimum(
                lower / 2 + upper / 2, np.nextafter(upper, -np.inf)
            )
        return cls(thresholds, count)

    def __call__(self, block: Block) -> Block:
        """Return the block with each feature value replaced by its bin index."""
        binned = np.empty(block["features"].shape, dtype=np.uint8)
        for binned_column, values, thresholds in zip(
            binned.T, block["features"].T, self.thresholds
        ):
            binned_column[:] = np.searchsorted(thresholds[: self.count - 1], values)
        return {**block, "features": binned}


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` at half the usual cost. The indices must be in bounds."""
    return values.take(indices, mode="clip")


def descend(
    values: np.ndarray,
    offsets: np.ndarray,
    feature: np.ndarray,
    limit: np.ndarray,
    depth: int,
    start=1,
) -> np.ndarray:
    """Return each row's node ``depth`` levels below ``start``. ``offsets`` are row offsets into the flat ``values``."""
    nodes = np.full(len(offsets), start, dtype=np.intp)
    for _ in range(depth):
        goes_right = _at(values, offsets + _at(feature, nodes)) > _at(limit, nodes)
        nodes += nodes
        nodes += goes_right
    return nodes


def _descend_by_column(
    columns: np.ndarray, feature: np.ndarray, split_bin: np.ndarray, depth: int
) -> np.ndarray:
    """Like ``descend``, for the top levels, where comparing whole byte columns is faster than per-row lookups."""
    nodes = np.ones(columns.shape[1], np.uint8)
    for level in range(depth):
        goes_right = np.zeros(len(nodes), bool)
        for node in range(1 << level, 2 << level):
            goes_right |= (nodes == node) & (columns[feature[node]] > split_bin[node])
        nodes += nodes
        nodes += goes_right.view(np.uint8)
    return nodes


@dataclass(frozen=True)
class TreeConfig:
    """Tree hyperparameters. ``n_classes`` is 0 for regression, where the statistics are row count and target sum."""

    depth: int
    n_classes: int = 0
    max_features: int | None = None
    min_leaf: float = 1
    criterion: str = "gini"
    bootstrap: bool = False
    sample_share: float = 1.0

    @property
    def n_statistics(self) -> int:
        return self.n_classes or 2

    def size(self, statistics: np.ndarray) -> np.ndarray:
        """Return the number of rows that the statistics cover. Statistics always lie along the first axis."""
        return statistics.sum(axis=0) if self.n_classes else statistics[0]

    def output(self, statistics: np.ndarray) -> np.ndarray:
        """Return the class proportions, or the mean target for regression."""
        return statistics[0 if self.n_classes else 1 :] / np.maximum(
            self.size(statistics), _EPSILON
        )

    def purity(self, statistics: np.ndarray) -> np.ndarray:
        """Return the negative total impurity, up to a term that does not depend on the split."""
        sums = statistics[0 if self.n_classes else 1 :]
        sizes = np.maximum(self.size(statistics), _EPSILON)
        if self.n_classes and self.criterion == "entropy":
            return (sums * np.log(np.maximum(sums / sizes, _EPSILON))).sum(axis=0)
        return (sums * sums).sum(axis=0) / sizes

    def counts(self, keys: np.ndarray, tree_id: int) -> np.ndarray:
        """Return how many times each row occurs in a tree's sample."""
        if self.bootstrap:
            return noise.poisson(keys, tree_id, self.sample_share)
        return (
            noise.uniform(keys, tree_id) < self.sample_share
            if self.sample_share < 1
            else np.ones(len(keys), bool)
        )

    def sample(self, keys: np.ndarray, tree_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the rows in a tree's sample."""
        counts = self.counts(keys, tree_id)
        rows = np.flatnonzero(counts > 0)
        return rows, _at(counts, rows)

    def best_splits(self, histograms: np.ndarray) -> "Splits":
        """Find each node's best split from histograms of shape (statistics, nodes, candidate features, bins).

        This needs several temporary arrays of the same size, so nodes are processed in chunks.
        """
        n_chunks = min(
            histograms.shape[1],
            math.ceil(histograms.size / _HISTOGRAM_VALUES_PER_TREE_GROUP),
        )
        parts = [
            vars(self._best_splits(chunk))
            for chunk in np.array_split(histograms, n_chunks, axis=1)
        ]
        return Splits(
            **{
                name: np.concatenate([part[name] for part in parts], axis=-1)
                for name in parts[0]
            }
        )

    def _best_splits(self, histograms: np.ndarray) -> "Splits":
        _, n_nodes, _, n_bins = histograms.shape
        left = histograms.cumsum(axis=3).reshape(self.n_statistics, n_nodes, -1)
        parent = left[:, :, n_bins - 1]
        right = parent[..., None] - left
        parent_purity = self.purity(parent)
        gains = self.purity(left) + self.purity(right) - parent_purity[:, None]
        gains[np.minimum(self.size(left), self.size(right)) < self.min_leaf] = 0
        nodes = np.arange(n_nodes)
        best = gains.argmax(axis=1)
        gain = np.where(
            gains[nodes, best] > 1e-12 * np.abs(parent_purity), gains[nodes, best], 0.0
        )
        return Splits(
            *np.divmod(best, n_bins), gain, parent.copy(), left[:, nodes, best]
        )


@dataclass(frozen=True)
class _Samples:
    """The per-tree samples of one block, concatenated in tree ID order."""

    rows: np.ndarray
    counts: np.ndarray
    ends: np.ndarray

    def of_tree(self, tree_id: int) -> tuple[np.ndarray, np.ndarray]:
        tree_slice = slice(self.ends[tree_id - 1] if tree_id else 0, self.ends[tree_id])
        return self.rows[tree_slice], self.counts[tree_slice]


def cache_small_samples(block: Block, n_trees: dict[TreeConfig, int]) -> Block:
    """Return the block with small per-tree samples cached. Redrawing them at every level would dominate the runtime."""
    samples = {}
    for config, count in n_trees.items():
        if config.sample_share < min(0.5, _CACHED_SAMPLES_PER_ROW / count):
            rows, counts = zip(
                *(config.sample(block["key"], tree_id) for tree_id in range(count))
            )
            samples[config] = _Samples(
                np.concatenate(rows),
                np.concatenate(counts),
                np.cumsum([*map(len, rows)]),
            )
    return {**block, "samples": samples}


@dataclass(frozen=True)
class Splits:
    """Each node's best split: candidate index, last left bin, gain (0 for a leaf), and parent and left statistics."""

    choice: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    whole: np.ndarray
    left: np.ndarray


@dataclass(frozen=True)
class Trees:
    """Fitted trees of equal depth that score raw features. Every array is indexed by tree, then by node.

    Node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``. A leaf has an infinite threshold, and its
    output is copied to its leftmost descendants, so that all rows traverse the same number of levels.
    """

    feature: np.ndarray
    threshold: np.ndarray
    size: np.ndarray
    output: np.ndarray

    @classmethod
    def join(cls, parts: Sequence[dict], count: int | None = None) -> "Trees":
        """Concatenate ``Trees`` instances, each given as its ``vars`` dict, and keep the first ``count`` trees."""
        return cls(
            **{
                name: np.concatenate([part[name] for part in parts])[:count]
                for name in parts[0]
            }
        )

    def __len__(self) -> int:
        return len(self.feature)

    def predict(self, tree: int, rows: np.ndarray) -> np.ndarray:
        """Return one tree's prediction for each row."""
        if self.feature[tree].max() >= rows.shape[1]:
            raise ValueError(
                f"The trees were grown on more than {rows.shape[1]} features."
            )
        offsets = np.arange(len(rows)) * rows.shape[1]
        depth = self.feature.shape[1].bit_length() - 1
        leaves = descend(
            rows.ravel(), offsets, self.feature[tree], self.threshold[tree], depth
        )
        return self.output[tree].take(leaves, axis=0)

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of all trees' predictions for each row."""
        return sum(self.predict(tree, rows) for tree in range(len(self)))


class Grove:
    """A group of trees trained with the same config, laid out like ``Trees`` but with bins instead of thresholds."""

    def __init__(
        self, config: TreeConfig, n_features: int, numbers: Sequence[int] = (0,)
    ):
        if not 1 <= config.depth <= MAX_DEPTH:
            raise ValueError(f"A tree's depth must be from 1 to {MAX_DEPTH}.")
        self.rules = config
        self.numbers = np.array(numbers)
        self.level = 0
        n_trees = len(numbers)
        self.feature = np.zeros((n_trees, 1 << config.depth), dtype=np.intp)
        self.cut = np.full(self.feature.shape, NO_SPLIT, dtype=np.uint8)
        self.statistics = np.zeros((config.n_statistics, n_trees, 2 << config.depth))
        self.gains = np.zeros((n_trees, n_features))
        self.open_trees = np.arange(n_trees)
        self.open_nodes = np.ones(n_trees, dtype=np.intp)

    @classmethod
    def plant(
        cls, config: TreeConfig, n_features: int, n_bins: int, n_trees: int
    ) -> list["Grove"]:
        """Create ``n_trees`` trees, split into groups to limit the size of each group's histograms."""
        values_per_tree = (
            (
                config.n_statistics
                * n_bins
                * min(config.max_features or n_features, n_features)
            )
            << config.depth
            >> 1
        )
        group_size = max(1, _HISTOGRAM_VALUES_PER_TREE_GROUP // values_per_tree)
        return [
            cls(config, n_features, range(n_trees)[start : start + group_size])
            for start in range(0, n_trees, group_size)
        ]

    def frontier(self, n_bins: int, seed: int) -> "_Frontier":
        """Sample candidate features for the open nodes, i.e. those that may still split."""
        features = np.arange(self.gains.shape[1], dtype=np.int32)
        candidates = np.tile(features, (len(self.open_nodes), 1))
        if self.rules.max_features:
            keys = noise.random_bits(
                noise.random_bits(self.numbers[self.open_trees], seed), self.open_nodes
            )
            candidates = features[
                noise.random_bits(keys[:, None], features).argsort()[
                    :, : self.rules.max_features
                ]
            ]
        existing_splits = (
            self.feature[:, : 1 << self.level],
            self.cut[:, : 1 << self.level],
        )
        return _Frontier(
            self.rules,
            self.numbers,
            *existing_splits,
            self.open_trees,
            self.open_nodes,
            candidates,
            n_bins,
        )

    def extend(self, features: np.ndarray, splits: Splits) -> None:
        """Add a level, given the chosen feature and split of every open node."""
        level_start = 1 << self.level
        is_split = splits.gain > 0
        self.statistics[:, self.open_trees, self.open_nodes] = splits.whole
        self.statistics[:, :, 2 * level_start : 4 * level_start : 2] = self.statistics[
            :, :, level_start : 2 * level_start
        ]
        trees = self.open_trees[is_split]
        nodes = self.open_nodes[is_split]
        self.feature[trees, nodes], self.cut[trees, nodes] = (
            features[is_split],
            splits.cut[is_split],
        )
        self.statistics[:, trees, 2 * nodes] = splits.left[:, is_split]
        self.statistics[:, trees, 2 * nodes + 1] = (splits.whole - splits.left)[
            :, is_split
        ]
        np.add.at(self.gains, (trees, features[is_split]), splits.gain[is_split])
        self.level += 1
        trees = trees.repeat(2)
        children = (2 * nodes[:, None] + [0, 1]).ravel()
        statistics = self.statistics[:, trees, children]
        can_split = (self.rules.size(statistics) >= 2 * self.rules.min_leaf) & (
            self.level < self.rules.depth
        )
        if self.rules.n_classes:
            can_split &= (statistics > 0).sum(axis=0) > 1
        self.open_trees, self.open_nodes = trees[can_split], children[can_split]

    def finish(self, thresholds: np.ndarray | None = None) -> Trees:
        """Return the fitted trees. They score raw features if ``thresholds`` is given, otherwise binned features."""
        for level_start in (
            1 << level for level in range(self.level, self.rules.depth)
        ):
            self.statistics[:, :, 2 * level_start : 4 * level_start : 2] = (
                self.statistics[:, :, level_start : 2 * level_start]
            )
        node_thresholds = (
            self.cut if thresholds is None else thresholds[self.feature, self.cut]
        )
        outputs = np.moveaxis(self.rules.output(self.statistics), 0, -1).copy()
        return Trees(
            self.feature, node_thresholds, self.rules.size(self.statistics), outputs
        )


@dataclass(frozen=True)
class _Frontier:
    """The state a task needs to build histograms for the open nodes of a tree group."""

    rules: TreeConfig
    numbers: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    open_trees: np.ndarray
    open_nodes: np.ndarray
    candidates: np.ndarray
    n_bins: int

    @property
    def shape(self) -> tuple[int, ...]:
        return self.rules.n_statistics, *self.candidates.shape, self.n_bins

    def trees(self) -> Iterator[tuple[int, int, slice]]:
        """For each tree with open nodes, yield its ID, its index in the group and its slice of ``open_nodes``."""
        for tree, start, count in zip(
            *np.unique(self.open_trees, return_index=True, return_counts=True)
        ):
            yield self.numbers[tree], tree, slice(start, start + count)


class _TreeSample:
    """The rows sampled from a block for one tree ID, shared by all forests with the same sampling settings."""

    def __init__(self, block: Block, config: TreeConfig, tree_id: int):
        cached = block.get("samples", {}).get(config)
        self.rows, counts = (
            cached.of_tree(tree_id) if cached else config.sample(block["key"], tree_id)
        )
        self.bins, self.labels = block["features"], _at(block["label"], self.rows)
        self.offsets = self.rows * self.bins.shape[1]
        # For regression, pack the count and target sum into a complex number so that one scatter-add updates both.
        self.amounts = counts.astype(float if config.n_classes else complex)
        if not config.n_classes:
            self.amounts.imag = counts * self.labels


class _HistogramAccumulator:
    """Accumulates the histograms of one tree's open nodes within a task."""

    def __init__(self, frontier: _Frontier, tree: int, own: slice):
        self.n_classes = frontier.rules.n_classes
        self.n_bins = frontier.n_bins
        self.path = (
            frontier.feature[tree],
            frontier.cut[tree],
            frontier.feature.shape[1].bit_length() - 1,
        )
        self.candidates = np.ascontiguousarray(frontier.candidates[own].T, np.intp)
        n_candidates, self.n_nodes = self.candidates.shape
        self.tries_all = not frontier.rules.max_features
        self.slot_of = np.full(2 * frontier.feature.shape[1], -1)
        self.slot_of[frontier.open_nodes[own]] = np.arange(self.n_nodes)
        self.cells = np.zeros(
            (n_candidates, (self.n_classes or 1) * self.n_nodes * self.n_bins),
            float if self.n_classes else complex,
        )

    def _nodes(
        self, sample: _TreeSample, column_major: np.ndarray | None
    ) -> np.ndarray:
        feature, split_bin, depth = self.path
        use_columns = column_major is not None and 2 * len(sample.rows) > len(
            sample.bins
        )
        top_levels = use_columns * min(
            depth,
            _LEVELS_BY_COLUMN,
            (len(sample.rows) // _ROWS_PER_COMPARISON).bit_length(),
        )
        start = (
            _at(
                _descend_by_column(column_major, feature, split_bin, top_levels),
                sample.rows,
            )
            if top_levels
            else 1
        )
        return descend(
            sample.bins.ravel(),
            sample.offsets,
            feature,
            split_bin,
            depth - top_levels,
            start,
        )

    def add(self, sample: _TreeSample, column_major: np.ndarray | None) -> None:
        bins, sample_arrays = sample.bins.ravel(), [
            sample.rows,
            sample.offsets,
            sample.labels,
            sample.amounts,
        ]
        slots = _at(self.slot_of, self._nodes(sample, column_major))
        if slots.min(initial=0) < 0:
            active_indices = np.flatnonzero(slots >= 0)
            slots, *sample_arrays = (
                _at(values, active_indices) for values in (slots, *sample_arrays)
            )
        (rows, offsets, labels, weights), histogram_offsets = (
            sample_arrays,
            slots * self.n_bins,
        )
        if self.n_classes:
            histogram_offsets += labels * (self.n_nodes * self.n_bins)
        if self.tries_all:
            columns = sample.bins.take(rows, axis=0).T
        else:
            columns = (
                _at(bins, offsets + _at(features, slots))
                for features in self.candidates
            )
        for histogram, values in zip(self.cells, columns):
            np.add.at(histogram, histogram_offsets + values, weights)

    def histograms(self) -> np.ndarray:
        cells = self.cells.reshape(
            len(self.cells), -1, self.n_nodes, self.n_bins
        ).transpose(1, 2, 0, 3)
        return cells if self.n_classes else np.concatenate([cells.real, cells.imag])


def _coalesce_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
    """Concatenate blocks of narrow rows to reduce per-call overhead. Blocks with cached samples cannot be merged."""
    for block in blocks:
        n_extra = (
            0 if block.get("samples") else _VALUES_PER_BLOCK // block["features"].size
        )
        if extra_blocks := list(islice(blocks, n_extra)):
            block = {
                name: np.concatenate([part[name] for part in (block, *extra_blocks)])
                for name in _HISTOGRAM_INPUT_COLUMNS
            }
        yield block


def _to_column_major(bins: np.ndarray) -> np.ndarray | None:
    """Return a column-major copy, or None for wide rows, where too few features are read to justify the copy."""
    return (
        np.ascontiguousarray(bins.T)
        if bins.shape[1] <= _MAX_COLUMN_MAJOR_WIDTH
        else None
    )


def _build_histograms(
    frontiers: Sequence[_Frontier], blocks: Sequence[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree group's index and histograms as soon as they are complete.

    Trees with the same ID and sampling settings share their samples.
    """
    trees_by_sample = defaultdict(list)
    pending = Counter()
    results = {}
    for group_index, frontier in enumerate(frontiers):
        config = frontier.rules
        for tree_id, tree, node_slice in frontier.trees():
            trees_by_sample[
                tree_id, config.bootstrap, config.sample_share, config.n_classes
            ].append((group_index, tree, node_slice))
            pending[group_index] += 1
    transposed = [_to_column_major(block["features"]) for block in blocks]
    for (tree_id, *_), trees in sorted(trees_by_sample.items()):
        accumulators = [
            _HistogramAccumulator(frontiers[group_index], tree, node_slice)
            for group_index, tree, node_slice in trees
        ]
        for block, column_major in zip(blocks, transposed):
            sample = _TreeSample(block, frontiers[trees[0][0]].rules, tree_id)
            for accumulator in accumulators:
                accumulator.add(sample, column_major)
        for group_index, _, node_slice in trees:
            if group_index not in results:
                results[group_index] = np.empty(frontiers[group_index].shape)
            results[group_index][:, node_slice] = accumulators.pop(0).histograms()
            pending[group_index] -= 1
            if not pending[group_index]:
                yield group_index, results.pop(group_index)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest dtype that holds them. Deeper levels have more counts, with smaller values."""
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _merge_histograms(
    left: dict[int, np.ndarray], right: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum each tree group's histograms as doubles, because downcast counts would overflow."""
    return {
        group_index: np.add(histograms, right[group_index], dtype=float)
        for group_index, histograms in left.items()
    }


def _sum_by_tree_group(
    parts: DataFrame,
    n_buckets: int,
    tasks: int,
    finish: Callable[[int, np.ndarray], object],
) -> DataFrame:
    """Reduce each tree group's histograms to at most ``n_buckets`` partial sums, and apply ``finish`` to each."""

    def sum_partition(record_batches):
        entries = (
            entry
            for batch in record_batches
            for entry in zip(
                batch["grove"].to_pylist(), batches.unpickle_payloads([batch])
            )
        )
        for group_index, group_entries in groupby(entries, key=lambda entry: entry[0]):
            total = next(group_entries)[1].astype(float)
            for _, histograms in group_entries:
                total += histograms
            yield {
                **batches.to_pickled_row(finish(group_index, total)),
                "grove": [group_index],
            }

    shuffled_df = parts.repartition(
        tasks, "grove", col("part") % n_buckets
    ).sortWithinPartitions("grove", "part")
    return batches.map_partitions(shuffled_df, sum_partition, _TREE_GROUP_PARTS_SCHEMA)


def _choose_splits(
    shards: Shards, frontiers: list[_Frontier], relabel: Callable[[Block], Block]
) -> list[Splits]:
    """Find the best splits for all frontiers in one pass over the data.

    Small histograms are summed and collected to the driver. Large ones are shuffled by tree group and evaluated on
    the executors.
    """

    def compute_histograms(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        for group_index, histograms in _build_histograms(
            frontiers, list(_coalesce_blocks(map(relabel, blocks)))
        ):
            yield group_index, (
                _downcast_counts(histograms)
                if frontiers[group_index].rules.n_classes
                else histograms
            )

    shards = shards.gathered(_SHARDS_PER_TASK)
    configs = [frontier.rules for frontier in frontiers]
    if (
        shards.count * sum(np.prod(frontier.shape) for frontier in frontiers)
        <= _COLLECTED_HISTOGRAM_VALUES
    ):
        totals = shards.sum_shards(
            lambda blocks: dict(compute_histograms(blocks)), merge=_merge_histograms
        )
        return [
            config.best_splits(np.asarray(totals[group_index], float))
            for group_index, config in enumerate(configs)
        ]

    def emit_histograms(blocks: Iterator[Block]):
        for group_index, histograms in compute_histograms(blocks):
            yield {**batches.to_pickled_row(histograms), "grove": [group_index]}

    partials_df = shards.map(emit_histograms, _TREE_GROUP_PARTS_SCHEMA)
    n_buckets = shards.count
    parallelism = get_parallelism_per_job(shards.packed.sparkSession)
    while (n_buckets := math.ceil(n_buckets / batches.MERGE_FAN_IN)) > 1:
        partials_df = _sum_by_tree_group(
            partials_df,
            n_buckets,
            min(len(frontiers) * n_buckets, parallelism),
            lambda _, total: total,
        )
    splits_df = _sum_by_tree_group(
        partials_df,
        1,
        min(len(frontiers), parallelism),
        lambda group_index, total: configs[group_index].best_splits(total),
    )
    return list(batches.unpickle_payloads([splits_df.toArrow().sort_by("grove")]))


def grow_trees(
    shards: Shards,
    tree_groups: Sequence[Grove],
    n_bins: int,
    seed: int,
    relabel=lambda block: block,
) -> None:
    """Grow the tree groups on shards of binned ``features`` and ``label``; ``relabel`` may replace a block's labels."""
    while active_groups := [group for group in tree_groups if len(group.open_nodes)]:
        frontiers = [group.frontier(n_bins, seed) for group in active_groups]
        for group, frontier, splits in zip(
            active_groups,
            frontiers,
            _choose_splits(shards, frontiers, relabel),
            strict=True,
        ):
            group.extend(
                frontier.candidates[np.arange(len(splits.choice)), splits.choice],
                splits,
            )
