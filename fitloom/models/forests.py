"""Decision trees, bagged trees and random forests."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.functions.arrays import argmax
from fitloom.models.base import (
    PredictorSettings,
    SupervisedSettings,
    TrainingSet,
    class_at,
    row_key,
)
from fitloom.models.sketches import ValueSketch
from fitloom.models.trees import (
    Bins,
    Grove,
    TreeConfig,
    Trees,
    grow_trees,
    cache_small_samples,
)
from fitloom.runtime.batches import apply_matrix_udf, reduce_batches, to_numpy
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.stages import Fitted, Learner, StageParam

DEPTH, BINS = 8, 32
_ROWS_PER_SHARD = 6000
# Variants that share these settings use the same binned data, so they can be fitted in the same passes.
_DATA_SETTINGS = {"features", "label", "key", "seed", "bins", "classes"}


def fit_bins(data: TrainingSet, n_bins: int) -> Bins:
    """Compute candidate split thresholds in a single pass over the training data."""

    def build_sketches(batch) -> list[ValueSketch]:
        return [
            ValueSketch.of(values)
            for values in np.ascontiguousarray(to_numpy(batch[0]).T)
        ]

    return reduce_batches(
        data.rows.select("features"),
        build_sketches,
        finish=lambda merged: Bins.fit(merged, n_bins),
    )


class _SamplingSettings:
    bootstrap = StageParam("whether each tree draws its rows with replacement", True)
    sample_share = StageParam(
        "the expected size of a tree's sample, as a share of the rows", 1.0
    )
    probabilities = StageParam(
        "name of a classifier's column of class probabilities", "probabilities"
    )


class ForestModel(_SamplingSettings, PredictorSettings, Fitted):
    """Predicts the mean of its trees' outputs, or the class with the highest mean probability."""

    trees = StageParam("the arrays that make up the trees")
    classes = StageParam("the sorted classes; none for regression", None)
    importances = StageParam(
        "each feature's share of the impurity that the splits removed"
    )
    key = StageParam("the column from which the trees' samples were drawn", None)
    seed = StageParam("the seed with which they were drawn")

    @property
    def grown(self) -> Trees:
        return Trees.join([self.settings.trees])

    def _transform(self, df):
        s, trees = self.settings, self.grown
        mean = apply_matrix_udf(
            lambda rows: trees.total(rows) / len(trees), "array<double>", s.features
        )
        if s.classes is None:
            return df.withColumn(s.prediction, mean[0])
        predicted_class = class_at(s.classes, argmax(s.probabilities))
        return df.withColumn(s.probabilities, mean).withColumn(
            s.prediction, predicted_class
        )

    def out_of_bag(self) -> Column:
        """Return each training row's out-of-bag tree count (``n_trees``) and mean ``output`` (null if no trees)."""
        s = self.settings
        if s.key is None:
            raise ValueError(
                "Out-of-bag scores need a forest that was fitted with a key."
            )
        trees = self.grown
        config = TreeConfig(depth=1, bootstrap=s.bootstrap, sample_share=s.sample_share)

        def score(rows: np.ndarray, keys: np.ndarray) -> dict:
            counts, totals = np.zeros(len(rows), dtype=int), np.zeros(
                (len(rows), trees.output.shape[-1])
            )
            for tree_no in range(len(trees)):
                is_out_of_bag = config.counts(keys, tree_no) == 0
                counts += is_out_of_bag
                totals += trees.predict(tree_no, rows) * is_out_of_bag[:, None]
            return {
                "n_trees": counts,
                "output": [
                    total / n if n else None for total, n in zip(totals, counts)
                ],
            }

        return apply_matrix_udf(
            score,
            "n_trees int, output array<double>",
            s.features,
            row_key(s.key, s.seed),
        )

    def nodes(
        self, spark: SparkSession, feature_names: list[str], tree_no: int = 0
    ) -> DataFrame:
        """Return one tree's nodes as rows of ``node_no``, split ``feature`` and ``threshold``, ``size`` and ``output``.

        Node ``n`` has children ``2n`` and ``2n + 1``. Rows at or below the threshold go to child ``2n``.
        """
        tree = Trees(*(array[tree_no] for array in vars(self.grown).values()))
        rows = []
        queue = [1]
        for node in queue:
            is_split = node < len(tree.threshold) and math.isfinite(
                tree.threshold[node]
            )
            split = (
                (feature_names[tree.feature[node]], tree.threshold[node])
                if is_split
                else (None, None)
            )
            rows.append((node, *split, round(tree.size[node]), tree.output[node]))
            queue += [2 * node, 2 * node + 1] if is_split else []
        return create_local_dataframe(
            spark,
            rows,
            "node_no int, feature string, threshold double, size bigint, output array<double>",
        )

    def importance_table(
        self, spark: SparkSession, feature_names: list[str]
    ) -> DataFrame:
        """Return rows of ``feature``, ``feature_no``, ``importance`` and one-based ``importance_rank``."""
        importances = self.settings.importances
        ranks = np.argsort(np.negative(importances), kind="stable").argsort() + 1
        rows = zip(
            feature_names, range(len(feature_names)), importances, ranks, strict=True
        )
        return create_local_dataframe(
            spark,
            rows,
            "feature string, feature_no int, importance double, importance_rank int",
        )


class _Forest(_SamplingSettings, SupervisedSettings, Learner):
    n_trees = StageParam("the number of trees", 10)
    depth = StageParam("the most splits between the root and a leaf", DEPTH)
    min_leaf = StageParam("the fewest rows in a leaf", 1)
    criterion = StageParam("a classifier's impurity: gini or entropy", "gini")
    bins = StageParam(
        "thresholds are chosen among the edges of this many bins per feature", BINS
    )

    _classify: bool

    def _rules(self, data: TrainingSet) -> TreeConfig:
        s = self.settings
        max_features = (
            math.isqrt(data.width) if s.max_features == "sqrt" else s.max_features
        )
        n_classes = len(data.classes or ())
        return TreeConfig(
            s.depth,
            n_classes,
            max_features,
            s.min_leaf,
            s.criterion,
            s.bootstrap,
            s.sample_share,
        )

    def _fit(self, df):
        return self._fit_together(df, [self])[0]

    def fitMultiple(self, dataset, paramMaps):
        """Fit a model per param map, sharing passes if possible. Used by MLlib's ``CrossValidator`` and ``search``."""
        if any(
            param.name in _DATA_SETTINGS
            for param_map in paramMaps
            for param in param_map
        ):
            return super().fitMultiple(dataset, paramMaps)
        return iter(
            list(
                enumerate(
                    self._fit_together(
                        dataset, [self.copy(param_map) for param_map in paramMaps]
                    )
                )
            )
        )

    def _fit_together(
        self, df: DataFrame, variants: list["_Forest"]
    ) -> list[ForestModel]:
        """Fit variants in shared passes. Those differing only in ``n_trees`` reuse the largest forest's first trees."""
        s = self.settings
        data = TrainingSet.of(df, s, self._classify)
        by_size = sorted(variants, key=lambda variant: variant.settings.n_trees)
        bins = fit_bins(data, s.bins)
        sizes = {variant._rules(data): variant.settings.n_trees for variant in by_size}
        forests = {
            config: Grove.plant(config, data.width, s.bins, n_trees)
            for config, n_trees in sizes.items()
        }
        with data.shards(
            lambda block: cache_small_samples(bins(block), sizes),
            min_rows=_ROWS_PER_SHARD,
        ) as shards:
            grow_trees(
                shards,
                [group for tree_groups in forests.values() for group in tree_groups],
                s.bins,
                s.seed,
            )
        models = []
        for variant in variants:
            tree_groups, n_trees = (
                forests[variant._rules(data)],
                variant.settings.n_trees,
            )
            trees = Trees.join(
                [vars(group.finish(bins.thresholds)) for group in tree_groups], n_trees
            )
            gains = np.concatenate([group.gains for group in tree_groups])[
                :n_trees
            ].sum(axis=0)
            importances = (
                gains / gains.sum()
                if gains.any()
                else np.full(data.width, 1 / data.width)
            )
            models.append(
                variant._fitted(
                    ForestModel,
                    classes=data.classes,
                    trees=vars(trees),
                    importances=importances,
                )
            )
        return models


class ForestRegressor(_Forest):
    """A forest of regression trees, each fitted on its own row sample to minimise squared error."""

    max_features = StageParam(
        "random candidate features per split: a number, sqrt, or None for all", None
    )
    _classify = False


class ForestClassifier(_Forest):
    """A forest of classification trees, each fitted on its own row sample. ``max_features=None`` is plain bagging."""

    max_features = StageParam(
        "random candidate features per split: a number, sqrt, or None for all", "sqrt"
    )
    classes = StageParam("all classes, sorted; by default those that occur", None)
    _classify = True


def single_tree(forest_cls: type[_Forest], **settings) -> _Forest:
    """Create a single-tree ``ForestClassifier`` or ``ForestRegressor`` that uses all rows and all features."""
    return forest_cls(n_trees=1, bootstrap=False, max_features=None, **settings)
