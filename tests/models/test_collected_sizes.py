"""Data collected to the driver during a fit is about the size of the model, regardless of the shard count."""

import numpy as np
import pytest

from fitloom.models import trees
from fitloom.models.forests import BINS, ForestClassifier, single_tree
from fitloom.runtime import batches, shards


@pytest.fixture
def examples(frame, monkeypatch):
    """Return a factory for DataFrames with 120 features that span several shards."""
    monkeypatch.setattr(shards, "VALUES_PER_SHARD", 10_000)
    features = np.random.default_rng(0).normal(size=(320, 120))

    def make_examples(n_classes: int):
        labels = features[:, :n_classes].argmax(axis=1)
        return frame(
            zip(range(len(features)), features, labels),
            "id bigint, features array<double>, label int",
        )

    return make_examples


@pytest.mark.parametrize("partitions", [1, 3, 9])
def test_reduce_partitions_applies_finish_once(spark, monkeypatch, partitions):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 4)
    df = spark.range(100, numPartitions=partitions)
    total = batches.reduce_partitions(
        df,
        lambda partition: sum(map(len, partition)),
        partitions=partitions,
        finish=str,
    )
    assert total == "100"


def test_class_counts_are_collected_in_compact_dtype_and_sum_without_overflow(
    frame, collected, monkeypatch
):
    monkeypatch.setattr(shards, "VALUES_PER_SHARD", 20_000)
    features = (np.random.default_rng(0).random((1200, 120)) < 0.1).astype(float)
    df = frame(
        zip(range(1200), features, features[:, 0] > 0),
        "id bigint, features array<double>, label boolean",
    )
    estimator = single_tree(ForestClassifier, key="id", depth=1)
    fitted_tree = estimator.fit(df).grown
    n_counts = shards.choose_shard_count(df, *features.shape) * 2 * 120 * BINS
    assert collected[-1] < 3 * n_counts and fitted_tree.size[0, 1] == 1200
    monkeypatch.setattr(trees, "_COLLECTED_HISTOGRAM_VALUES", 0)
    np.testing.assert_equal(vars(estimator.fit(df).grown), vars(fitted_tree))
