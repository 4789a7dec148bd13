"""Training for feed-forward classifiers and stacked autoencoders."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.functions.arrays import argmax
from fitloom.functions.images import add_noise
from fitloom.functions.losses import LOG_EPSILON
from fitloom.models.base import (
    PredictorSettings,
    SupervisedSettings,
    TrainingSet,
    class_at,
    row_key,
    vector_width,
)
from fitloom.models.descent import Optimizer
from fitloom.models.networks import DenseNetwork, Layer
from fitloom.models.numerics import ACTIVATION_DERIVATIVES
from fitloom.models.training import (
    CheckpointManager,
    TrainingConfig,
    choose_shard_count,
)
from fitloom.runtime.frames import column, create_local_dataframe
from fitloom.runtime.shards import Block
from fitloom.runtime.stages import Fitted, Learner, StageParam


@dataclass(frozen=True)
class Architecture:
    """A network layout whose parameters are flattened into one vector for use by optimizers and checkpoints."""

    sizes: Sequence[int]
    activations: dict[str, str]

    def initial_weights(self, seed: int) -> np.ndarray:
        rng, params = np.random.default_rng(seed), []
        for n_in, n_out in pairwise(self.sizes):
            params += [
                rng.normal(0, np.sqrt(2 / (n_in + n_out)), n_in * n_out),
                np.zeros(n_out),
            ]
        return np.concatenate(params, dtype=np.float32)

    def layers(self, weights: np.ndarray) -> list[Layer]:
        layers = []
        for (n_in, n_out), (name, activation) in zip(
            pairwise(self.sizes), self.activations.items(), strict=True
        ):
            kernel, bias, weights = np.split(
                weights, [n_in * n_out, (n_in + 1) * n_out]
            )
            layers.append(Layer(name, kernel.reshape(n_in, n_out), bias, activation))
        return layers

    def forward(self, weights: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the inputs followed by each layer's output."""
        outputs = [inputs.astype(weights.dtype, copy=False)]
        for layer in self.layers(weights):
            outputs.append(layer(outputs[-1]))
        return outputs

    def backward(
        self,
        weights: np.ndarray,
        outputs: list[np.ndarray],
        delta: np.ndarray,
        penalty_grad=0.0,
    ) -> np.ndarray:
        """Backpropagate and return the gradient of the loss with respect to the weights.

        ``delta`` is the gradient with respect to the last layer's pre-activations. ``penalty_grad`` is any
        additional gradient with respect to that layer's inputs, such as from a sparsity penalty.
        """
        gradient = np.empty_like(weights)
        layers = self.layers(weights)
        for depth, layer_grad in reversed(list(enumerate(self.layers(gradient)))):
            np.matmul(outputs[depth].T, delta, out=layer_grad.kernel)
            layer_grad.bias[:] = delta.sum(axis=0)
            if depth:
                derivatives = ACTIVATION_DERIVATIVES[layers[depth - 1].activation](
                    outputs[depth]
                )
                delta = (delta @ layers[depth].kernel.T + penalty_grad) * derivatives
                penalty_grad = 0.0
        return gradient


class _NetworkSettings:
    divisor = StageParam("features are divided by this first", 1.0)
    probabilities = StageParam("name of the column of probabilities", "probabilities")


class NetworkClassifierModel(_NetworkSettings, PredictorSettings, Fitted):
    """Adds an array of class probabilities and predicts the most probable class (the first, if tied)."""

    classes = StageParam("the sorted classes")
    sizes = StageParam("the number of features and of each layer's units")
    activations = StageParam("layer name to activation, in order")
    weights = StageParam("all kernels and biases end to end")
    log = StageParam("the validation loss and accuracy after each epoch")

    @property
    def network(self) -> DenseNetwork:
        s = self.settings
        return DenseNetwork(
            Architecture(s.sizes, s.activations).layers(np.array(s.weights, float)),
            s.divisor,
        )

    def log_table(self, spark: SparkSession) -> DataFrame:
        """Return the training history as a DataFrame with ``epoch``, ``loss`` and ``accuracy`` columns."""
        rows = [
            (epoch, entry["loss"], entry["accuracy"])
            for epoch, entry in enumerate(self.settings.log, start=1)
        ]
        return create_local_dataframe(
            spark, rows, "epoch int, loss double, accuracy double"
        )

    def _transform(self, df):
        s = self.settings
        scored_df = df.withColumn(s.probabilities, self.network.output(s.features))
        return scored_df.withColumn(
            s.prediction, class_at(s.classes, argmax(s.probabilities))
        )


class NetworkClassifier(_NetworkSettings, SupervisedSettings, Learner):
    """A feed-forward network trained on mini-batches to minimise cross-entropy.

    With no hidden layers, this is equivalent to logistic or softmax regression.
    """

    hidden = StageParam("the number of units in each hidden layer", (300, 100))
    activation = StageParam("activation of the hidden layers", "elu")
    classes = StageParam("all classes, sorted; by default those that occur", None)
    validates = StageParam(
        "a boolean column that marks rows to measure on but not to train on", None
    )
    rule = StageParam("the optimizer's update rule", "nesterov")
    rate = StageParam("the learning rate", 0.03)
    batch_size = StageParam("rows per mini-batch", 50)
    epochs = StageParam("the most passes over the rows", 20)
    averages = StageParam(
        "how often per epoch the weights of the shards are averaged", 1
    )
    patience = StageParam(
        "epochs without a lower loss before stopping with the best weights; None keeps the last",
        None,
    )
    checkpoint_folder = StageParam("where progress is saved, and resumed from", None)
    save_every = StageParam("epochs between checkpoints", 1)

    def _fit(self, df):
        s = self.settings
        data = TrainingSet.of(
            df, s, classify=True, validates=column(s.validates or False)
        )
        activations = {
            f"hidden{depth + 1}": s.activation for depth in range(len(s.hidden))
        } | {"logits": "softmax"}
        net = Architecture([data.width, *s.hidden, len(data.classes)], activations)
        divisor = np.float32(s.divisor)

        def compute_gradient(weights: np.ndarray, batch: Block) -> np.ndarray:
            outputs = net.forward(weights, batch["features"] / divisor)
            outputs[-1][np.arange(len(batch["label"])), batch["label"]] -= 1
            return net.backward(weights, outputs, outputs[-1] / len(batch["label"]))

        def evaluate(weights: np.ndarray, block: Block) -> dict:
            probs = net.forward(weights, block["features"] / divisor)[-1].astype(float)
            labels = block["label"]
            label_probs = probs[np.arange(len(labels)), labels]
            return {
                "loss": -np.log(label_probs + LOG_EPSILON).sum(),
                "accuracy": (probs.argmax(axis=1) == labels).sum(),
            }

        optimizer = Optimizer(s.rule, s.rate)
        training = TrainingConfig(
            optimizer,
            s.epochs,
            s.batch_size,
            s.patience,
            s.save_every,
            s.seed,
            s.averages,
        )
        run_params = {
            name: value
            for name, value in vars(s).items()
            if name not in ("checkpoint_folder", "save_every")
        }
        checkpoints = s.checkpoint_folder and CheckpointManager(
            df.sparkSession, s.checkpoint_folder, run_params
        )
        n_shards = choose_shard_count(data.n_rows, data.width)
        progress = training.run(
            data.rows,
            n_shards,
            net.initial_weights(s.seed),
            compute_gradient,
            evaluate,
            checkpoints,
        )
        final_weights = progress.best if s.patience else progress.weights
        model_params = {
            "sizes": net.sizes,
            "activations": activations,
            "weights": final_weights,
            "log": progress.log,
        }
        return self._fitted(
            NetworkClassifierModel, classes=data.classes, **model_params
        )


@dataclass(frozen=True)
class StackedAutoencoder:
    """An autoencoder with greedy layer-wise training: each layer learns to reconstruct the previous layer's output.

    ``tied`` makes each decoder kernel the transpose of its encoder's. ``noise`` is a ``(kind, level)`` pair for
    ``add_noise``, applied to the inputs during training. ``sparsity`` is a ``(target mean activation, penalty weight)``
    pair and requires sigmoid units.
    """

    hidden: Sequence[int]
    training: TrainingConfig
    activation: str = "elu"
    tied: bool = False
    noise: tuple[str, float] | None = None
    sparsity: tuple[float, float] | None = None
    divisor: float = 1.0

    def fit(
        self, df: DataFrame, key: str, features_col: str
    ) -> tuple[DenseNetwork, DataFrame]:
        """Train and return the network (layers ``encoder1`` to ``decoder1``) and its loss per layer and epoch."""
        if self.sparsity and self.activation != "sigmoid":
            raise ValueError("A sparsity penalty needs sigmoid units.")
        train_df = df.select(
            column(features_col).alias("features"),
            row_key(key, self.training.seed).alias("key"),
        )
        if not (n_rows := train_df.count()):
            raise ValueError("There are no rows to learn from.")
        n_features = vector_width(df, features_col)
        train_df = train_df.withColumn("validates", lit(False))
        n_shards = choose_shard_count(n_rows, n_features)
        encoders, decoders, history = [], [], []
        for depth, (n_in, n_out) in enumerate(
            pairwise([n_features, *self.hidden]), start=1
        ):
            net = Architecture(
                [n_in, n_out, n_in],
                {f"encoder{depth}": self.activation, f"decoder{depth}": "identity"},
            )
            progress = self._train_layer(train_df, n_shards, net, tuple(encoders))
            encoder, decoder = net.layers(progress.best.astype(float))
            encoders = [*encoders, encoder]
            decoders = [decoder, *decoders]
            history += [
                (depth, epoch, entry["loss"])
                for epoch, entry in enumerate(progress.log, start=1)
            ]
        network = DenseNetwork(encoders + decoders, self.divisor)
        return network, create_local_dataframe(
            df.sparkSession, history, "layer int, epoch int, loss double"
        )

    def _train_layer(
        self,
        train_df: DataFrame,
        n_shards: int,
        net: Architecture,
        frozen_encoders: Sequence[Layer],
    ):
        def encode(block: Block) -> Block:
            values = block["features"] / self.divisor
            for layer in frozen_encoders:
                values = layer(values)
            return {**block, "features": values.astype(np.float32)}

        def compute_gradient(weights: np.ndarray, batch: Block) -> np.ndarray:
            inputs, penalty_grad = batch["features"], 0.0
            outputs = net.forward(
                weights,
                add_noise(inputs, batch["key"], *self.noise) if self.noise else inputs,
            )
            if self.sparsity:
                (target, weight), mean_activation = self.sparsity, outputs[1].mean(
                    axis=0
                ).clip(1e-6, 1 - 1e-6)
                penalty_grad = (
                    weight
                    * ((1 - target) / (1 - mean_activation) - target / mean_activation)
                    / len(inputs)
                )
            gradient = net.backward(
                weights, outputs, 2 * (outputs[-1] - inputs) / len(inputs), penalty_grad
            )
            if self.tied:
                encoder_grad, decoder_grad = net.layers(gradient)
                encoder_grad.kernel[:] += decoder_grad.kernel.T
                decoder_grad.kernel[:] = encoder_grad.kernel.T
            return gradient

        def evaluate(weights: np.ndarray, block: Block) -> dict:
            errors = net.forward(weights, block["features"])[-1] - block["features"]
            return {"loss": (errors**2).mean(axis=1, dtype=float).sum()}

        initial_weights = net.initial_weights(self.training.seed)
        encoder, decoder = net.layers(initial_weights)
        decoder.kernel[:] = encoder.kernel.T
        return self.training.run(
            train_df,
            n_shards,
            initial_weights,
            compute_gradient,
            evaluate,
            prepare=encode,
        )
