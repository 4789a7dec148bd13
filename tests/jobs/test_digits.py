import numpy as np
import pandas as pd
import pytest

from fitloom.models.sequence_classifier import (
    RecurrentArchitecture,
    RecurrentClassifierModel,
)
from tests import brute_force
from tests.comparing import assert_close, to_matrix


@pytest.fixture
def images(table):
    return table("digit_images")


@pytest.fixture
def training(images):
    return (
        images[images.usage_set == "train"]
        .dropna(subset="label", ignore_index=True)
        .astype({"label": int})
    )


@pytest.fixture
def held_out(images):
    return images[images.usage_set == "test"].reset_index(drop=True)


@pytest.fixture
def tensors(table):
    return {
        row.tensor_name: row.weights.astype(float).reshape(row.dims)
        for row in table("net_weights").itertuples()
    }


def accuracy(predictions: pd.DataFrame, prediction_col: str = "predicted") -> float:
    labelled = predictions.dropna(subset="label")
    return (labelled.label == labelled[prediction_col]).mean()


def forward(tensors: dict, pixels: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    hidden = to_matrix(pixels) / 255
    for layer in ("dense1", "dense2"):
        kernel, bias, mean, variance, gamma, beta = (
            tensors[f"{layer}/{param}"]
            for param in "kernel bias mean variance gamma beta".split()
        )
        normalised = (
            gamma * (hidden @ kernel + bias - mean) / np.sqrt(variance + 0.001) + beta
        )
        hidden = np.where(
            normalised > 0, normalised, np.exp(np.minimum(normalised, 0)) - 1
        )
    return hidden, brute_force.softmax(
        hidden @ tensors["logits/kernel"] + tensors["logits/bias"]
    )


@pytest.mark.job("digits_corrupt")
def test_noise_has_expected_mean_and_variance(outcome, images):
    noisy = outcome("noise_kind", "image_id")
    pixels = to_matrix(images.pixels)
    dropout, gaussian, integer = to_matrix(noisy.noisy).reshape(3, *pixels.shape)
    assert set(np.unique(integer - pixels)) == set(range(100))
    for noise, mean, variance in (
        (integer - pixels, 49.5, 833.25),
        (gaussian - pixels / 255, 0, 1),
    ):
        assert abs(noise.mean() - mean) < 5 * np.sqrt(variance / noise.size)
        assert abs(noise.var() / variance - 1) < 5 * np.sqrt(2 / noise.size)
        assert len(np.unique(noise.round(6), axis=0)) == len(pixels)
    assert_close(dropout[dropout != 0], pixels[dropout != 0] / 255 / 0.7)
    assert abs((dropout[pixels > 0] == 0).mean() - 0.3) < 5 * np.sqrt(
        0.21 / (pixels > 0).sum()
    )


@pytest.mark.job("digit_contrastive_pairs")
def test_contrastive_pairs_are_balanced_and_cover_most_images(outcome, training):
    pairs = outcome("pair_no")
    labels = training.set_index("image_id").label
    assert (
        pairs.pair_no.tolist() == list(range(len(training) // 2 * 2))
        and pairs.is_same.mean() == 0.5
    )
    assert (pairs.left_id.map(labels) == pairs.left_label).all()
    assert (pairs.right_id.map(labels) == pairs.right_label).all()
    assert (pairs.is_same == (pairs.left_label == pairs.right_label)).all() and (
        pairs.left_id != pairs.right_id
    ).all()
    image_counts = pd.concat([pairs.left_id, pairs.right_id]).value_counts()
    assert len(image_counts) >= 0.75 * len(training) and image_counts.max() <= 25


def principal_axes(pixels: pd.Series) -> tuple[np.ndarray, np.ndarray, int]:
    _, singular_values, axes = np.linalg.svd(
        to_matrix(pixels) - to_matrix(pixels).mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(pixels) - 1)
    return (
        variances,
        brute_force.normalize_signs(axes),
        int((variances.cumsum() < 0.95 * variances.sum()).sum()) + 1,
    )


@pytest.mark.job("digits_pca_compress")
def test_pca_compression_matches_svd(outcome, images):
    train_pixels = images[images.usage_set == "train"].pixels
    _, axes, n_components = principal_axes(train_pixels)
    centred = to_matrix(images.pixels) - to_matrix(train_pixels).mean(axis=0)
    result = outcome("image_id")
    assert (result.n_components == n_components).all()
    assert_close(result[["pc1", "pc2"]], centred @ axes[:2].T, 1e-6)
    assert_close(
        result.squared_error,
        (centred**2).sum(axis=1) - ((centred @ axes[:n_components].T) ** 2).sum(axis=1),
        1e-6,
    )


@pytest.mark.job("digits_pca_classifier")
def test_classifier_remains_accurate_after_pca(outcome, training):
    result = outcome("image_id")
    assert (result.n_components == principal_axes(training.pixels)[2]).all()
    assert (
        accuracy(result, "predicted_raw") >= 0.75
        and accuracy(result, "predicted_reduced") >= 0.75
    )


@pytest.mark.job("digits_randomized_pca")
def test_randomized_pca_explained_variance_is_near_optimal(outcome, images):
    pixels = images[images.usage_set == "train"].pixels
    result = outcome("component")
    loadings = to_matrix(result.loadings)
    exact_variances = principal_axes(pixels)[0]
    assert_close(loadings @ loadings.T, np.eye(154))
    assert_close(loadings, brute_force.normalize_signs(loadings))
    assert_close(result.variance, (to_matrix(pixels) @ loadings.T).var(axis=0, ddof=1))
    assert_close(result.total_variance, exact_variances.sum())
    assert (
        result.variance.is_monotonic_decreasing
        and result.variance.sum() >= 0.99 * exact_variances[:154].sum()
    )


@pytest.mark.job("digits_discriminant_projection")
def test_lda_projection_matches_eigendecomposition(outcome, images):
    labelled = images.dropna(subset="label")
    pixels = pd.DataFrame(to_matrix(labelled.pixels))
    class_means = pixels.groupby(labelled.label.to_numpy()).transform("mean")
    mean = pixels.mean().to_numpy()
    within_cov = np.cov((pixels - class_means).T, ddof=0) + np.eye(784)
    between_cov = np.cov(class_means.T, ddof=0)
    eigenvalues, eigenvectors = np.linalg.eigh(within_cov)
    whitening = eigenvectors / np.sqrt(eigenvalues)
    directions = brute_force.normalize_signs(
        (
            whitening
            @ np.linalg.eigh(whitening.T @ between_cov @ whitening)[1][:, :-3:-1]
        ).T
    )
    result = outcome("image_id")
    assert_close(
        result[["ld1", "ld2"]], (to_matrix(images.pixels) - mean) @ directions.T, 1e-6
    )


@pytest.mark.job("network_batch_inference")
def test_saved_network_scores_every_image(outcome, images, tensors):
    (hidden, probabilities), predictions = forward(tensors, images.pixels), outcome(
        "image_id"
    )
    assert_close(predictions.hidden, hidden)
    assert_close(predictions.probabilities, probabilities)
    assert (predictions.predicted == probabilities.argmax(axis=1)).all()


@pytest.mark.job("network_evaluation")
def test_network_evaluation_reports_per_class_and_average_metrics(
    outcome, images, tensors
):
    labelled = images.dropna(subset="label")
    labels = labelled.label.to_numpy(int)
    probabilities = forward(tensors, labelled.pixels)[1]
    ranking = (-probabilities).argsort(kind="stable")
    losses = -np.log(probabilities[np.arange(len(labels)), labels] + 1e-7)
    is_correct = ranking[:, 0] == labels
    in_top_two = (ranking[:, :2] == labels[:, None]).any(axis=1)
    expected = []
    for digit in range(10):
        class_mask = labels == digit
        n_predicted = (ranking[:, 0] == digit).sum()
        true_positives = is_correct[class_mask].sum()
        expected.append(
            [
                true_positives / max(n_predicted, 1),
                is_correct[class_mask].mean(),
                2 * true_positives / (n_predicted + class_mask.sum()),
                in_top_two[class_mask].mean(),
                losses[class_mask].mean(),
            ]
        )
    expected += [
        np.mean(expected, axis=0),
        [is_correct.mean()] * 3 + [in_top_two.mean(), losses.mean()],
    ]
    report = outcome("scope")
    assert report.support.tolist() == [*np.bincount(labels), len(labels), len(labels)]
    assert_close(report.iloc[:, 2:], expected)


@pytest.mark.job("network_transfer")
def test_transfer_learning_classifies_new_digits_from_few_examples(outcome, training):
    predictions = outcome("image_id")
    assert (
        predictions.n_train == np.minimum(np.bincount(training.label)[5:], 100).sum()
    ).all()
    assert_close(to_matrix(predictions.probabilities).sum(axis=1), 1)
    assert (
        predictions.predicted == 5 + to_matrix(predictions.probabilities).argmax(axis=1)
    ).all() and accuracy(predictions) >= 0.7


@pytest.mark.job("digits_network_training")
def test_trained_network_classifies_digits(outcome, held_out, out):
    predictions = outcome("image_id")
    assert (
        predictions.image_id.equals(held_out.image_id) and accuracy(predictions) >= 0.75
    )
    assert_close(to_matrix(predictions.probabilities).sum(axis=1), 1)
    log = pd.read_parquet(f"{out}/final/validation_log").sort_values(
        "epoch", ignore_index=True
    )
    assert len(log) == min(20, log.loss.idxmin() + 4)


@pytest.mark.job("digits_autoencoder")
def test_autoencoder_outperforms_mean_image_baseline(outcome, images):
    encoded = outcome("image_id")
    pixels = to_matrix(images.pixels) / 255
    assert to_matrix(encoded.coding).shape == (len(images), 150)
    assert_close(
        encoded.mse, ((to_matrix(encoded.reconstruction) - pixels) ** 2).mean(axis=1)
    )
    is_test = (images.usage_set == "test").to_numpy()
    assert (
        encoded.mse[is_test].mean()
        < 0.7 * ((pixels[is_test] - pixels[~is_test].mean(axis=0)) ** 2).mean()
    )


@pytest.mark.job("digits_convolution")
def test_convolution_matches_numpy_reference(outcome, images, tensors):
    padded = np.pad(
        to_matrix(images.pixels).reshape(-1, 28, 28) / 255, ((0, 0), (2, 2), (2, 2))
    )
    patches = (
        padded[:, 4 * r : 4 * r + 8, 4 * c : 4 * c + 8] for r, c in np.ndindex(7, 7)
    )
    preactivations = np.stack(
        [
            np.einsum("nab,abf->nf", patch, tensors["conv/kernel"])
            + tensors["conv/bias"]
            for patch in patches
        ],
        axis=2,
    )
    assert_close(
        outcome("image_id", "filter_no").feature_map,
        np.maximum(preactivations, 0).reshape(-1, 49),
    )


@pytest.mark.job("digits_recurrent_classifier")
def test_recurrent_network_classifies_digits(outcome, held_out, out):
    predictions = outcome("image_id")
    log = pd.read_parquet(f"{out}/accuracy_log").sort_values("epoch")
    weights = np.array(RecurrentClassifierModel.load(f"{out}/model").settings.weights)
    input_weights, recurrent_weights, bias, _, _ = RecurrentArchitecture(
        28, 150, 10
    ).parts(weights)
    states = np.zeros((len(held_out), 150))
    for row in np.hsplit(to_matrix(held_out.pixels) / 255, 28):
        states = np.tanh(row @ input_weights + states @ recurrent_weights + bias)
    assert_close(predictions.final_state, states)
    assert_close(to_matrix(predictions.probabilities).sum(axis=1), 1)
    assert (
        predictions.predicted.tolist()
        == to_matrix(predictions.probabilities).argmax(axis=1).tolist()
    )
    assert accuracy(predictions) >= 0.75 and log.test_accuracy.iloc[
        -1
    ] == pytest.approx(accuracy(predictions))
    assert (
        log.epoch.tolist() == list(range(1, 16))
        and 0.75 <= log.train_accuracy.iloc[-1] <= 1
    )


@pytest.mark.job("digit_ink_profiles")
def test_ink_profiles_match_numpy_reference(outcome, images, training):
    profiles = outcome("image_id")
    pixels = to_matrix(images.pixels).reshape(-1, 28, 28)
    assert_close(
        profiles.profile,
        np.column_stack([np.ones(len(pixels)), pixels.sum(axis=2), pixels.sum(axis=1)]),
    )
    assert_close([np.stack(rows) for rows in profiles.thumbnail], pixels[:, ::2, ::2])
    assert_close(
        profiles.mirror_gap, np.abs(pixels - pixels[:, :, ::-1]).mean(axis=(1, 2))
    )
    assert_close(profiles.transpose_gap, np.abs(pixels - pixels.mT).mean(axis=(1, 2)))
    class_means = {
        label: to_matrix(group.pixels).mean(axis=0)
        for label, group in training.groupby("label")
    }
    residuals = to_matrix(images.pixels) - [
        class_means.get(label, np.full(784, np.nan)) for label in images.label
    ]
    assert_close(profiles.excess_ink, np.maximum(residuals, 0).sum(axis=1))
    assert_close(profiles.lacking_ink, np.maximum(-residuals, 0).sum(axis=1))
