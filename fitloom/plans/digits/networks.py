"""Neural network jobs for digit images: batch inference, transfer learning and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from fitloom.functions.arrays import argmax
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.losses import log_loss
from fitloom.models.base import class_probability
from fitloom.models.descent import Optimizer
from fitloom.models.logistic import LogisticRegression
from fitloom.models.networks import DenseNetwork, convolve
from fitloom.models.neural import NetworkClassifier, StackedAutoencoder
from fitloom.models.sequence_classifier import RecurrentClassifier
from fitloom.models.training import TrainingConfig
from fitloom.operators import metrics
from fitloom.operators.joins import concat
from fitloom.operators.ordering import first_per_group
from fitloom.operators.sampling import contrastive_pairs, split_by_id
from fitloom.plans.catalogue import job
from fitloom.plans.digits.inputs import (
    DIGITS,
    IS_TEST,
    IS_TRAIN,
    KEY,
    LABELLED_TRAIN,
    SHAPE,
    MAX_PIXEL_VALUE,
    read_digits,
)
from fitloom.plans.outputs import Outputs
from fitloom.runtime.storage import pin
from fitloom.sources.tables import read_table
from fitloom.sources.tensors import load_tensors, create_tensor_table

SAVED_LAYERS = {"dense1": "elu", "dense2": "elu", "logits": "softmax"}


def load_saved_network(spark: SparkSession, data_dir: str) -> DenseNetwork:
    """Load the pretrained digit classifier from ``net_weights``. Use its ``part`` method to slice it at any layer."""
    tensors = load_tensors(read_table(spark, data_dir, "net_weights"), *SAVED_LAYERS)
    return DenseNetwork.load(tensors, SAVED_LAYERS, MAX_PIXEL_VALUE)


@job
def network_batch_inference(
    spark: SparkSession, data_dir: str, hidden_layer: str = "dense2"
) -> DataFrame:
    """Score each image with the pretrained network, returning ``hidden_layer`` activations and class probabilities."""
    layer_outputs = load_saved_network(spark, data_dir).outputs(
        "pixels", hidden_layer, "logits"
    )
    scored = (
        read_digits(spark, data_dir, spread=True)
        .select(KEY, layer_outputs.alias("layers"))
        .select(KEY, "layers.*")
    )
    return scored.toDF(KEY, "hidden", "probabilities").withColumn(
        "predicted", argmax("probabilities")
    )


@job
def network_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the pretrained network per digit and overall: precision, recall, F1, top-2 accuracy and log loss."""
    images = read_digits(spark, data_dir, spread=True).dropna(subset="label")
    scored = images.withColumn(
        "chances", load_saved_network(spark, data_dir).output("pixels")
    )
    row_metrics = {
        "top2_rate": metrics.in_top_k("label", "chances", 2),
        "log_loss": log_loss("label", "chances"),
    }
    scored = pin(
        scored.withColumns(row_metrics).select(
            "label", argmax("chances").alias("predicted"), *row_metrics
        )
    )
    confusion = metrics.confusion_matrix(scored, "label", "predicted", DIGITS)
    Outputs(spark, output_dir, "network_evaluation").write(confusion_matrix=confusion)
    return metrics.class_report(
        scored, "label", "predicted", DIGITS, {name: col(name) for name in row_metrics}
    )


@job
def network_transfer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_class: int = 100,
) -> DataFrame:
    """Train a classification head for digits 5 to 9 on frozen pretrained layers, with ``per_class`` examples each."""
    digits = DIGITS[5:]
    images = read_digits(spark, data_dir).filter(col("label").isin(digits))
    selected_images = concat(
        [
            first_per_group(images.filter(IS_TRAIN), "label", KEY, per_class),
            images.filter(IS_TEST),
        ]
    )
    backbone = load_saved_network(spark, data_dir).part(through="dense2")
    encoded = pin(
        selected_images.withColumn("features", backbone.output("pixels")).drop("pixels")
    )
    head = LogisticRegression(key=KEY, tolerance=1e-4).fit(encoded.filter(IS_TRAIN))
    Outputs(spark, output_dir, "network_transfer").write(output_layer=head)
    probabilities = array(*(class_probability(head, digit) for digit in digits))
    n_train = lit(encoded.filter(IS_TRAIN).count())
    return head.transform(encoded.filter(IS_TEST)).select(
        KEY,
        "label",
        n_train.alias("n_train"),
        probabilities.alias("probabilities"),
        (argmax(probabilities) + digits[0]).alias("predicted"),
    )


@job
def digits_network_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 20,
    patience: int = 3,
) -> DataFrame:
    """Train a feed-forward classifier with early stopping, save the best weights, and score the test images with them.

    Rerunning an interrupted job with the same ``output_dir`` resumes from the last checkpoint.
    """
    images = read_digits(spark, data_dir)
    outputs = Outputs(spark, output_dir, "digits_network_training")
    model = NetworkClassifier(
        features="pixels",
        divisor=MAX_PIXEL_VALUE,
        key=KEY,
        classes=DIGITS,
        validates="validates",
        epochs=epochs,
        patience=patience,
        checkpoint_folder=outputs.path("checkpoints"),
    ).fit(split_by_id(images.filter(LABELLED_TRAIN), KEY, name="validates"))
    run_outputs = outputs.for_this_run()
    run_outputs.write(
        weights=create_tensor_table(spark, model.network.tensors()),
        validation_log=model.log_table(spark),
    )
    saved_tensors = load_tensors(spark.read.parquet(run_outputs.path("weights")))
    network = DenseNetwork.load(
        saved_tensors, model.settings.activations, MAX_PIXEL_VALUE
    )
    scored = images.filter(IS_TEST).select(
        KEY, "label", network.output("pixels").alias("probabilities")
    )
    return scored.withColumn("predicted", argmax("probabilities"))


@job
def digits_recurrent_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    units: int = 150,
    epochs: int = 15,
) -> DataFrame:
    """Train an RNN with one pixel row per time step, and classify the test images from its final hidden state."""
    images = read_digits(spark, data_dir).withColumn("is_test", expr(IS_TEST))
    params = {
        "features": "pixels",
        "key": KEY,
        "classes": DIGITS,
        "held_out": "is_test",
        "prediction": "predicted",
    }
    model = RecurrentClassifier(
        step_width=SHAPE[1],
        divisor=MAX_PIXEL_VALUE,
        units=units,
        epochs=epochs,
        **params
    ).fit(images)
    Outputs(spark, output_dir, "digits_recurrent_classifier").write(
        model=model, accuracy_log=model.log_table(spark)
    )
    return model.transform(images.filter("is_test")).select(
        KEY, "label", "final_state", "probabilities", "predicted"
    )


@job
def digits_autoencoder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 6,
    tied: bool = False,
    noise: tuple[str, float] | None = None,
    sparsity: tuple[float, float] | None = None,
) -> DataFrame:
    """Train a stacked autoencoder with 150 latent dimensions layer by layer, and compute the reconstruction error."""
    config = TrainingConfig(Optimizer("adam", 0.002), epochs, batch_size=64)
    autoencoder = StackedAutoencoder(
        (300, 150),
        config,
        "sigmoid" if sparsity else "elu",
        tied,
        noise,
        sparsity,
        MAX_PIXEL_VALUE,
    )
    network, loss_log = autoencoder.fit(
        read_digits(spark, data_dir).filter(IS_TRAIN), KEY, "pixels"
    )
    Outputs(spark, output_dir, "digits_autoencoder").write(
        weights=create_tensor_table(spark, network.tensors()), loss_log=loss_log
    )
    encoded = read_digits(spark, data_dir, spread=True).withColumn(
        "coded", network.reconstruct("pixels", "encoder2")
    )
    return encoded.select(KEY, "usage_set", "coded.*")


@job
def digits_convolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a feature map for each image and pretrained convolution filter."""
    tensors = load_tensors(read_table(spark, data_dir, "net_weights"), "conv")
    images = read_digits(spark, data_dir, spread=True)
    kernel = tensors["conv/kernel"]
    bias = tensors["conv/bias"]
    return convolve(
        images,
        KEY,
        "pixels",
        SHAPE,
        kernel,
        bias,
        stride=4,
        padding=2,
        divisor=MAX_PIXEL_VALUE,
    )


@job
def digit_contrastive_pairs(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample training image pairs for contrastive learning, half positive (same digit) and half negative."""
    return contrastive_pairs(
        read_digits(spark, data_dir).filter(IS_TRAIN), KEY, "label", seed=seed
    )
