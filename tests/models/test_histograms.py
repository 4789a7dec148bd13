import numpy as np

from fitloom.models import trees
from fitloom.models.trees import Grove, TreeConfig


def test_forests_share_bootstrap_samples_and_count_every_row(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 4, (90, 3), np.uint8)
    labels = rng.normal(size=90)
    keys = np.arange(90)
    blocks = [
        {"features": bins[idx], "label": labels[idx], "key": keys[idx]}
        for idx in np.split(keys, 3)
    ]
    configs = [
        TreeConfig(2, max_features=max_features, bootstrap=True)
        for max_features in (1, 2, None)
    ]
    frontiers = [Grove(config, 3, [0, 1]).frontier(4, 0) for config in configs]
    sampled_trees = []
    original_sample = TreeConfig.sample
    monkeypatch.setattr(
        TreeConfig,
        "sample",
        lambda self, keys, tree: sampled_trees.append(tree)
        or original_sample(self, keys, tree),
    )
    histograms = dict(
        trees._build_histograms(frontiers, list(trees._coalesce_blocks(iter(blocks))))
    )
    assert sampled_trees == [0, 1]
    for forest_idx, frontier in enumerate(frontiers):
        for (tree, candidate_idx), feature in np.ndenumerate(frontier.candidates):
            counts = frontier.rules.counts(keys, tree)
            expected = [
                np.bincount(bins[:, feature], weights, 4)
                for weights in (counts, counts * labels)
            ]
            assert np.allclose(
                histograms[forest_idx][:, tree, candidate_idx],
                expected,
                rtol=0,
                atol=1e-12,
            )
