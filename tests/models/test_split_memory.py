import tracemalloc

import numpy as np

from fitloom.models.trees import TreeConfig


def test_split_selection_uses_less_memory_than_histograms():
    config = TreeConfig(10, n_classes=10)
    histograms = np.random.default_rng(0).poisson(2, (10, 512, 28, 32)) * 1.0
    tracemalloc.start()
    splits = config.best_splits(histograms)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < histograms.nbytes / 2
    for node in (0, 200, 511):
        for name, expected in vars(config.best_splits(histograms[:, [node]])).items():
            assert np.array_equal(getattr(splits, name)[..., [node]], expected)
