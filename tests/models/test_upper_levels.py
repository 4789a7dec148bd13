import numpy as np

from fitloom.models import trees


def test_columnwise_traversal_of_upper_levels_matches_rowwise(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 8, (20_000, 5), np.uint8)
    block = {
        "features": bins,
        "label": bins.sum(axis=1) + rng.normal(size=len(bins)),
        "key": np.arange(len(bins)),
    }
    rowwise_levels = []
    original_descend = trees.descend
    monkeypatch.setattr(
        trees,
        "descend",
        lambda *args: rowwise_levels.append(args[4]) or original_descend(*args),
    )

    def grow_tree() -> dict:
        builder = trees.Grove(trees.TreeConfig(7, max_features=2, bootstrap=True), 5)
        while len(builder.open_nodes):
            frontier = builder.frontier(8, 0)
            splits = builder.rules.best_splits(
                dict(trees._build_histograms([frontier], [block]))[0]
            )
            builder.extend(
                frontier.candidates[np.arange(len(splits.choice)), splits.choice],
                splits,
            )
        return vars(builder.finish())

    actual = grow_tree()
    assert rowwise_levels == [0, 0, 0, 0, 0, 1, 2]
    monkeypatch.setattr(trees, "_LEVELS_BY_COLUMN", 0)
    np.testing.assert_equal(actual, grow_tree())
