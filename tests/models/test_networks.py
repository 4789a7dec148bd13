import numpy as np
import pytest
from pyspark import SparkContext

from fitloom.models import recurrent
from fitloom.models.descent import Optimizer
from fitloom.models.networks import DenseNetwork
from fitloom.models.neural import Architecture, NetworkClassifier, StackedAutoencoder
from fitloom.models.numerics import ACTIVATION_DERIVATIVES
from fitloom.models.sequence_classifier import RecurrentArchitecture
from fitloom.models.training import CheckpointManager, TrainingConfig
from fitloom.sources.synthetic import make_dataset
from tests.comparing import assert_close, rows

XOR_WEIGHTS = {
    "gates/kernel": np.ones((2, 2)),
    "gates/bias": np.array([-1.5, -0.5]),
    "out/kernel": np.array([[-1.0], [1]]),
    "out/bias": np.array([-0.5]),
}


def test_chained_subnetworks_match_full_network(spark):
    network = DenseNetwork.load(XOR_WEIGHTS, {"gates": "step", "out": "step"})
    df = spark.range(4).selectExpr("id", "array(id div 2, id % 2) AS x")
    chained_output = network.part(after="gates").output(
        network.part(through="gates").output("x")
    )
    assert rows(df.select("id", network.output("x"), chained_output)) == [
        (i, [bit], [bit]) for i, bit in enumerate([0, 1, 1, 0])
    ]


def test_load_rejects_mismatched_tensor_shapes():
    with pytest.raises(ValueError, match="out gives 1 values"):
        DenseNetwork.load(XOR_WEIGHTS, {"out": "step", "gates": "step"})
    with pytest.raises(ValueError, match="do not fit"):
        DenseNetwork.load({**XOR_WEIGHTS, "out/bias": np.zeros(2)}, {"out": "step"})


@pytest.mark.parametrize("activation", ACTIVATION_DERIVATIVES)
def test_gradients_match_finite_differences(activation):
    net = Architecture(
        [3, 4, 3, 2], {"a": activation, "b": activation, "c": "identity"}
    )
    inputs = np.random.default_rng(0).normal(size=(5, 3))
    weights = net.initial_weights(0).astype(float) + 0.01
    outputs = net.forward(weights, inputs)
    losses = [
        [
            (net.forward(weights + sign * step, inputs)[-1] ** 2).sum()
            for sign in (-1, 1)
        ]
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert_close(
        net.backward(weights, outputs, 2 * outputs[-1]),
        np.diff(losses)[:, 0] / 2e-6,
        1e-6,
    )


def test_resumed_training_matches_uninterrupted_training(spark, tmp_path, monkeypatch):
    df = make_dataset(spark, "moons", 3000).selectExpr(
        "id", "x AS features", "y AS label", "id % 5 = 0 AS held_out"
    )
    estimator = NetworkClassifier(
        hidden=(4,), key="id", validates="held_out", rule="adam", epochs=5, save_every=2
    )
    resumable = estimator.changed(checkpoint_folder=str(tmp_path))
    original_save = CheckpointManager.save
    saved_epochs = []

    def save_and_crash_once(manager, progress):
        original_save(manager, progress)
        saved_epochs.append(progress.epoch)
        if len(saved_epochs) == 1:
            raise InterruptedError

    monkeypatch.setattr(CheckpointManager, "save", save_and_crash_once)
    with pytest.raises(InterruptedError):
        resumable.fit(df)
    assert not CheckpointManager(spark, str(tmp_path)).is_finished
    resumed = resumable.fit(df.repartition(7)).settings
    uninterrupted = estimator.fit(df).settings
    assert (
        list(resumed.weights) == list(uninterrupted.weights)
        and resumed.log == uninterrupted.log
    )
    assert (
        saved_epochs == [2, 4, 5]
        and CheckpointManager(spark, str(tmp_path)).is_finished
    )
    flipped_holdout_df = df.selectExpr(
        "id", "features", "IF(held_out, 1 - label, label) AS label", "held_out"
    )
    assert list(estimator.fit(flipped_holdout_df).settings.weights) == list(
        uninterrupted.weights
    )


def test_checkpoint_rejects_different_config_or_data(spark, tmp_path):
    df = make_dataset(spark, "moons", 200).selectExpr(
        "id", "x AS features", "y AS label"
    )
    estimator = NetworkClassifier(
        hidden=(), key="id", epochs=2, checkpoint_folder=str(tmp_path)
    )
    assert list(estimator.fit(df).settings.weights) == list(
        estimator.fit(df.repartition(3)).settings.weights
    )
    with pytest.raises(ValueError, match="other epochs"):
        estimator.changed(epochs=3).fit(df)
    with pytest.raises(ValueError, match="other rows"):
        estimator.fit(
            df.selectExpr("id", "features", "IF(id = 7, 1 - label, label) AS label")
        )


@pytest.mark.parametrize("averages", [1, 3])
def test_model_is_independent_of_core_count(spark, monkeypatch, averages):
    df = make_dataset(spark, "moons", 9000).selectExpr(
        "id", "x AS features", "y AS label"
    )
    estimator = NetworkClassifier(hidden=(4,), key="id", epochs=2, averages=averages)
    results = []
    for cores in (2, 32):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        results.append(estimator.fit(df.repartition(cores)).settings)
    assert (
        list(results[0].weights) == list(results[1].weights)
        and results[0].log[-1]["accuracy"] > 0.8
    )


def test_backpropagation_through_time_matches_finite_differences():
    net = RecurrentArchitecture(n_inputs=2, units=4, n_classes=3)
    labels = np.array([0, 2, 1, 2, 0])
    inputs = np.random.default_rng(0).normal(size=(5, 12))
    weights = net.initial_weights(0).astype(float) + 0.01

    def loss(params: np.ndarray) -> float:
        return -np.log(net.predict(params, inputs)[1][np.arange(5), labels]).mean()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert_close(net.gradient(weights, inputs, labels), numerical_gradient, 1e-6)


def test_sparse_denoising_autoencoder_with_tied_weights(spark):
    df = make_dataset(spark, "arc", 900)
    config = TrainingConfig(Optimizer("adam", 0.05), epochs=4, batch_size=20)
    autoencoder = StackedAutoencoder(
        [12],
        config,
        "sigmoid",
        tied=True,
        noise=("gaussian", 0.05),
        sparsity=(0.1, 0.2),
    )
    network, log_df = autoencoder.fit(df, "id", "x")
    encoder, decoder = network.layers
    assert_close(decoder.kernel, encoder.kernel.T)
    assert rows(log_df)[-1][-1] < rows(log_df)[0][-1]
    assert encoder(np.array([row.x for row in df.collect()])).mean() == pytest.approx(
        0.1, abs=0.05
    )


def test_long_memory_cell_is_exact_across_segments(spark, monkeypatch):
    monkeypatch.setattr(recurrent, "STEPS_PER_SEGMENT", 3)
    cell = recurrent.Cell(
        "basic", {"h": (np.ones((1, 1)), np.full((1, 1), 3.0), np.zeros(1))}
    )
    sequence_df = spark.range(13).selectExpr(
        "1 AS key", "id", "array(IF(id = 0, -0.01D, 0D)) AS x"
    )
    state = np.tanh(-0.01)
    for _ in range(12):
        state = np.tanh(3 * state)
    assert rows(
        recurrent.RecurrentRun(sequence_df, "key", "id", "x", [cell]).features()
    ) == [(1, [pytest.approx(state, abs=1e-12)])]
