import numpy as np
from fitloom.operators.cells import Clusters
from fitloom.runtime.batches import to_numpy


def test_refinement_collects_each_cluster_once_in_compact_dtype(frame, collected):
    points = np.random.default_rng(0).integers(0, 256, (640, 400)).astype(float)
    df = frame(zip(points), "point array<double>").repartition(8)
    initial_clusters = Clusters(points[:20])
    refined_clusters = initial_clusters.refined(df, to_numpy)
    assert np.array_equal(
        refined_clusters.centres, Clusters.fit(points, 20, passes=1).centres
    )
    assert sum(collected) < initial_clusters.centres.nbytes / 2
