import numpy as np

from fitloom.models import logistic
from fitloom.runtime import shards


def test_wide_rows_are_partitioned_by_size(frame, monkeypatch):
    monkeypatch.setattr(shards, "VALUES_PER_SHARD", 2000)
    features = np.random.default_rng(0).normal(size=(200, 46))
    partition_sizes = []
    original_cached = logistic.cached
    monkeypatch.setattr(
        logistic,
        "cached",
        lambda df: partition_sizes.extend(df.rdd.glom().map(len).collect())
        or original_cached(df),
    )
    train_df = frame(
        zip(range(200), features, features[:, 0] > 0),
        "id bigint, features array<double>, label boolean",
    )
    logistic.LogisticRegression(key="id", cost=0.01, tolerance=0.1).fit(train_df)
    assert (
        sum(partition_sizes) == 200
        and max(partition_sizes) * 46 < 2 * shards.VALUES_PER_SHARD
    )
