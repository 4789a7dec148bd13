"""Gradient-boosted regression trees and AdaBoost."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.models.base import (
    PredictorSettings,
    SupervisedSettings,
    TrainingSet,
    class_at,
)
from fitloom.models.forests import fit_bins
from fitloom.models.trees import Grove, TreeConfig, Trees, grow_trees
from fitloom.runtime.batches import apply_matrix_udf, reduce_batches, to_numpy
from fitloom.runtime.frames import column, create_local_dataframe
from fitloom.runtime.shards import Block, Shards
from fitloom.runtime.stages import Fitted, Learner, StageParam

MAX_GRID_CELLS = 1 << 18
_ROWS_PER_SHARD = 16_000


class BoostedTreesModel(PredictorSettings, Fitted):
    """Predicts the target mean plus ``rate`` times the sum of the tree predictions."""

    trees = StageParam("the arrays that make up the trees")
    rate = StageParam("the weight of each tree")
    start = StageParam("the prediction before the first tree")

    def _transform(self, df):
        s = self.settings
        trees = Trees.join([s.trees])
        rate = s.rate
        baseline = s.start
        prediction = apply_matrix_udf(
            lambda rows: baseline + rate * trees.total(rows)[:, 0], "double", s.features
        )
        return df.withColumn(s.prediction, prediction)

    def staged_errors(self, df: DataFrame, label: str) -> list[float] | None:
        """Compute the mean squared error after each tree in a single pass. Return ``None`` if no rows are labelled."""
        s = self.settings
        trees = Trees.join([s.trees])
        rate = s.rate
        baseline = s.start

        def sum_squared_errors(batch):
            rows = to_numpy(batch[0], float)
            residuals = to_numpy(batch[1], float) - baseline
            squared_errors = []
            for tree_idx in range(len(trees)):
                residuals -= rate * trees.predict(tree_idx, rows)[:, 0]
                squared_errors.append(residuals @ residuals)
            return len(rows), np.array(squared_errors)

        labelled_df = df.filter(column(label).isNotNull()).select(
            column(s.features), column(label)
        )
        summary = reduce_batches(labelled_df, sum_squared_errors)
        return summary and (summary[1] / summary[0]).tolist()

    def truncated(self, n_trees: int) -> "BoostedTreesModel":
        """Return a model containing only the first ``n_trees`` trees."""
        return self.changed(trees=vars(Trees.join([self.settings.trees], n_trees)))


class BoostedTreesRegressor(SupervisedSettings, Learner):
    """Starts from the target mean and fits each tree to the residuals of the current ensemble."""

    n_trees = StageParam("the number of trees", 100)
    rate = StageParam("the weight of each tree", 0.1)
    depth = StageParam("the most splits between a tree's root and a leaf", 2)
    bins = StageParam(
        "thresholds are chosen among the edges of this many bins per feature", 32
    )

    def _fit(self, df):
        s = self.settings
        data = TrainingSet.of(df, s, classify=False)
        bins = fit_bins(data, s.bins)
        use_pairwise = (
            s.depth == 2
            and 0 < data.width * (data.width - 1) // 2 * s.bins**2 <= MAX_GRID_CELLS
        )
        with data.shards(bins, min_rows=_ROWS_PER_SHARD) as shards:
            baseline = float(
                shards.sum(lambda block: block["label"].sum()) / data.n_rows
            )
            stages = (_pairwise_stages if use_pairwise else _levelwise_stages)(
                shards, data.width, baseline, s
            )
            trees = Trees.join([vars(tree.finish(bins.thresholds)) for tree in stages])
        return self._fitted(BoostedTreesModel, trees=vars(trees), start=baseline)


def _levelwise_stages(shards: Shards, width: int, start: float, s) -> Iterator[Grove]:
    """Yield boosted trees of any depth, using one pass over the data per level."""
    fitted_trees = []

    def compute_residuals(block: Block) -> Block:
        tree_sum = sum(tree.total(block["features"])[:, 0] for tree in fitted_trees)
        return {**block, "label": block["label"] - start - s.rate * tree_sum}

    for _ in range(s.n_trees):
        tree = Grove(TreeConfig(s.depth), width)
        grow_trees(shards, [tree], s.bins, s.seed, compute_residuals)
        fitted_trees.append(tree.finish())
        yield tree


def _pairwise_stages(shards: Shards, width: int, start: float, s) -> Iterator[Grove]:
    """Yield boosted depth-2 trees, using one pass per tree at a cost independent of the ensemble size.

    Each leaf depends on two features, so joint histograms over all feature pairs determine the splits at both levels,
    and the whole ensemble reduces to one lookup table per pair.
    """
    pairs = list(combinations(range(width), 2))
    n_bins = s.bins
    config = TreeConfig(depth=2)
    first, second = np.transpose(pairs)
    effects = np.zeros((width, width, n_bins, n_bins))
    bin_ids = np.arange(n_bins)

    def compute_histograms(block: Block, tables: np.ndarray | None) -> np.ndarray:
        features = np.ascontiguousarray(block["features"].T, dtype=np.intp)
        joint_bins = features[first] * n_bins + features[second]
        residuals = (
            None
            if tables is None
            else block["label"] - start - sum(map(np.take, tables, joint_bins))
        )
        return np.array(
            [np.bincount(pair_bins, residuals, n_bins**2) for pair_bins in joint_bins],
            dtype=float,
        )

    def symmetrise(sums: np.ndarray) -> np.ndarray:
        joint_hists = np.zeros_like(effects)
        joint_hists[first, second] = sums.reshape(-1, n_bins, n_bins)
        joint_hists += joint_hists.transpose(1, 0, 3, 2)
        for feature in range(width):
            joint_hists[feature, feature] = np.diag(
                joint_hists[feature, feature - 1].sum(axis=1)
            )
        return joint_hists

    counts = symmetrise(shards.sum(lambda block: compute_histograms(block, None)))
    for _ in range(s.n_trees):
        tables = effects[first, second] + effects[second, first].transpose(0, 2, 1)
        joint_hists = np.stack(
            [counts, symmetrise(shards.sum(partial(compute_histograms, tables=tables)))]
        )
        tree = Grove(config, width)
        root_split = config.best_splits(joint_hists[:, None, :, 0].sum(axis=-1))
        tree.extend(root_split.choice, root_split)
        root_feature, child_masks = tree.feature[0, 1], {
            2: bin_ids <= tree.cut[0, 1],
            3: bin_ids > tree.cut[0, 1],
        }
        if len(tree.open_nodes):
            child_hists = [
                joint_hists[:, root_feature][:, :, child_masks[node]].sum(axis=2)
                for node in tree.open_nodes
            ]
            child_splits = config.best_splits(np.stack(child_hists, axis=1))
            tree.extend(child_splits.choice, child_splits)
        outputs = s.rate * tree.finish().output[0, :, 0]
        for node, mask in child_masks.items():
            child_feature = tree.feature[0, node]
            bin_outputs = outputs[2 * node + (bin_ids > tree.cut[0, node])]
            if child_feature == root_feature:
                effects[root_feature, root_feature - 1, mask] += bin_outputs[mask, None]
            else:
                effects[root_feature, child_feature, mask] += bin_outputs
        yield tree


class AdaBoostModel(PredictorSettings, Fitted):
    """Adds a decision score (weighted votes for the higher class minus the lower) and predicts from its sign."""

    stumps = StageParam(
        "per stage: feature, threshold, weighted error, vote weight, and the left and right votes"
    )
    classes = StageParam("the lower and the higher class")
    decision = StageParam("name of the column of votes", "decision")

    def _transform(self, df):
        s = self.settings
        stumps = s.stumps

        def compute_scores(rows: np.ndarray) -> np.ndarray:
            scores = np.zeros(len(rows))
            for feature, threshold, _, weight, left_vote, right_vote in stumps:
                scores += weight * np.where(
                    rows[:, feature] > threshold, right_vote, left_vote
                )
            return scores

        scored_df = df.withColumn(
            s.decision, apply_matrix_udf(compute_scores, "double", s.features)
        )
        return scored_df.withColumn(
            s.prediction, class_at(s.classes, (column(s.decision) > 0).cast("int"))
        )

    def stage_table(self, spark: SparkSession, names: list[str]) -> DataFrame:
        """Return a DataFrame with each stage's split, weighted error, vote weight and votes."""
        rows = [
            (i, names[feature], *rest)
            for i, (feature, *rest) in enumerate(self.settings.stumps, start=1)
        ]
        fields_ddl = ", ".join(
            f"{name} double"
            for name in "threshold error vote_weight left_vote right_vote".split()
        )
        return create_local_dataframe(
            spark, rows, f"stage_no int, feature string, {fields_ddl}"
        )


class AdaBoostClassifier(SupervisedSettings, Learner):
    """Boosts decision stumps for binary classification by upweighting previously misclassified rows.

    A row's weight depends only on its label and feature bins. With few features, a single pass therefore counts the
    rows in each grid cell, and all stages are fitted on those counts. With many features, each stage takes one pass.
    """

    n_stages = StageParam("the most one-split trees", 50)
    rate = StageParam("shrinks each tree's vote", 1.0)
    real_valued = StageParam(
        "whether trees vote with log odds (SAMME.R) or with their class alone", True
    )
    bins = StageParam(
        "thresholds are chosen among the edges of this many bins per feature", 128
    )
    decision = StageParam("name of the column of votes", "decision")

    def _fit(self, df):
        s = self.settings
        data = TrainingSet.of(df, s, classify=True)
        if len(data.classes) > 2:
            raise ValueError(f"AdaBoost takes two classes, not {len(data.classes)}.")
        bins = fit_bins(data, s.bins)
        votes = np.zeros((data.width, s.bins))
        stumps = []
        config = TreeConfig(depth=1, n_classes=2, min_leaf=1e-12)
        with data.shards(bins, min_rows=_ROWS_PER_SHARD) as shards:
            grid = _grid_counts(shards, data.width, s.bins)
            for _ in range(s.n_stages):
                hists = (
                    _weighted_histograms(grid, votes)
                    if grid
                    else shards.sum(lambda block: _weighted_histograms(block, votes))
                )
                split = config.best_splits(hists[:, None] / hists[:, 0].sum())
                if not split.gain[0]:
                    break
                leaf_stats = np.hstack([split.left, split.whole - split.left])
                error, feature, split_bin = (
                    float(max(leaf_stats.min(axis=0).sum(), 0)),
                    int(split.choice[0]),
                    split.cut[0],
                )
                probs = np.clip(config.output(leaf_stats), 1e-6, None)
                leaf_votes, weight = np.log(probs[1] / probs[0]), s.rate
                if not s.real_valued:
                    leaf_votes, weight = np.sign(leaf_votes), s.rate * float(
                        np.log((1 - error) / max(error, 1e-12))
                    )
                stumps.append(
                    [
                        feature,
                        float(bins.thresholds[feature, split_bin]),
                        error,
                        weight,
                        *leaf_votes.tolist(),
                    ]
                )
                votes[feature] += weight * np.where(
                    np.arange(s.bins) > split_bin, leaf_votes[1], leaf_votes[0]
                )
                if error <= 1e-15:
                    break
        return self._fitted(
            AdaBoostModel, stumps=stumps, classes=[data.classes[0], data.classes[-1]]
        )


def _grid_counts(shards: Shards, width: int, n_bins: int) -> Block | None:
    """Return the non-empty cells of the bin/label grid as a block with ``count``; ``None`` if the grid is too large."""
    shape = (*[n_bins] * width, 2)
    n_cells = 2 * n_bins**width
    if n_cells > MAX_GRID_CELLS:
        return None

    def count_rows_per_cell(block: Block) -> np.ndarray:
        return np.bincount(
            np.ravel_multi_index((*block["features"].T, block["label"]), shape),
            minlength=n_cells,
        )

    counts = shards.sum(count_rows_per_cell)
    *features, labels = np.unravel_index(np.flatnonzero(counts), shape)
    return {
        "features": np.column_stack(features),
        "label": labels,
        "count": counts[counts > 0],
    }


def _weighted_histograms(block: Block, votes: np.ndarray) -> np.ndarray:
    """Sum the rows' boosting weights by label, feature and bin."""
    features = block["features"].T.astype(np.intp)
    labels = block["label"]
    margins = (2 * labels - 1) * sum(map(np.take, votes, features))
    weights = block.get("count", 1) * np.exp(np.clip(-margins / 2, -500, 500))
    n_bins = votes.shape[1]
    return np.stack(
        [
            np.bincount(labels * n_bins + bin_ids, weights, 2 * n_bins).reshape(2, -1)
            for bin_ids in features
        ],
        axis=1,
    )
