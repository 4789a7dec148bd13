"""A recurrent neural network that classifies short, fixed-length sequences from its final hidden state."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.arrays import argmax
from fitloom.functions.losses import LOG_EPSILON
from fitloom.models.base import (
    PredictorSettings,
    SupervisedSettings,
    TrainingSet,
    class_at,
)
from fitloom.models.descent import Optimizer
from fitloom.models.numerics import softmax
from fitloom.models.training import TrainingConfig, choose_shard_count
from fitloom.runtime.batches import apply_matrix_udf
from fitloom.runtime.frames import column, create_local_dataframe
from fitloom.runtime.shards import Block
from fitloom.runtime.stages import Fitted, Learner, StageParam

# Run all time steps on this many rows at a time, so that their hidden states stay in the CPU cache.
_ROWS_PER_BATCH = 512
_MIN_ROWS_FOR_COPY = 16
_VALUES_PER_REGISTER = 16


def _pad_for_simd(matrix: np.ndarray, n_rows: int) -> np.ndarray:
    """Return a row-major copy zero-padded to a multiple of the SIMD width, which halves the time of a small matmul."""
    if n_rows < _MIN_ROWS_FOR_COPY:
        return matrix
    height, width = matrix.shape
    padded = np.zeros((height, width + -width % _VALUES_PER_REGISTER), matrix.dtype)
    padded[:, :width] = matrix
    return padded


@dataclass(frozen=True)
class RecurrentArchitecture:
    """A tanh RNN cell and a softmax output layer, with all parameters stored in one flat vector."""

    n_inputs: int
    units: int
    n_classes: int

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the cell's input kernel, recurrent kernel and bias, and of the output kernel and bias."""
        units, n_classes = self.units, self.n_classes
        shapes = [
            (self.n_inputs, units),
            (units, units),
            (1, units),
            (units, n_classes),
            (1, n_classes),
        ]
        segments = np.split(weights, np.prod(shapes, axis=1).cumsum()[:-1])
        return [segment.reshape(shape) for segment, shape in zip(segments, shapes)]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize the weights, with an orthogonal recurrent kernel to avoid vanishing or exploding gradients."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            (self.n_inputs + self.units + 1 + self.n_classes) * self.units
            + self.n_classes,
            np.float32,
        )
        input_kernel, recurrent_kernel, _, output_kernel, _ = self.parts(weights)
        for matrix in (input_kernel, output_kernel):
            matrix[:] = rng.normal(0, np.sqrt(2 / sum(matrix.shape)), matrix.shape)
        recurrent_kernel[:] = np.linalg.qr(rng.normal(size=recurrent_kernel.shape)).Q
        return weights

    def _steps(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (
            rows.reshape(len(rows), -1, self.n_inputs)
            .swapaxes(0, 1)
            .astype(weights.dtype, order="C")
        )

    def predict(
        self, weights: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final hidden state and class probabilities per row. Each row is a flattened sequence."""
        input_kernel, recurrent_kernel, bias, output_kernel, output_bias = self.parts(
            weights
        )
        states = np.zeros((len(rows), self.units), weights.dtype)
        n_batches = 1 + len(rows) // _ROWS_PER_BATCH
        for batch, state in zip(
            np.array_split(rows, n_batches), np.array_split(states, n_batches)
        ):
            pre_activation = np.empty_like(state)
            recurrent_term = np.empty_like(state)
            for step, inputs in enumerate(self._steps(weights, batch)):
                np.matmul(inputs, input_kernel, out=pre_activation)
                if step:
                    pre_activation += np.matmul(
                        state, recurrent_kernel, out=recurrent_term
                    )
                pre_activation += bias
                np.tanh(pre_activation, out=state)
        return states, softmax(states @ output_kernel + output_bias)

    def gradient(
        self, weights: np.ndarray, rows: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy by backpropagation through time."""
        (input_kernel, recurrent_kernel, bias, output_kernel, output_bias), steps = (
            self.parts(weights),
            self._steps(weights, rows),
        )
        # Allocate one buffer and update it in place, as allocating for each term costs more than the arithmetic.
        buffer = np.empty((2 * len(steps) + 1, len(rows), self.units), weights.dtype)
        deltas, states = buffer[: len(steps)], buffer[len(steps) :]
        states[0] = 0
        np.matmul(steps, input_kernel, out=states[1:])
        states[1:] += bias
        for step, state in enumerate(states[1:]):
            if step:
                state += states[step] @ recurrent_kernel
            np.tanh(state, out=state)
        errors = softmax(states[-1] @ output_kernel + output_bias)
        errors[np.arange(len(rows)), labels] -= 1
        np.subtract(1, np.square(states[1:], out=deltas), out=deltas)
        deltas[-1] *= errors @ output_kernel.T
        recurrent_kernel_t = _pad_for_simd(recurrent_kernel.T, len(rows))
        for next_delta, delta in pairwise(deltas[::-1]):
            delta *= (next_delta @ recurrent_kernel_t)[:, : self.units]
        deltas = deltas.reshape(-1, self.units)
        cell_grads = [
            inputs.reshape(len(deltas), -1).T @ deltas
            for inputs in (steps, states[:-1])
        ]
        grads = [
            *cell_grads,
            deltas.sum(axis=0),
            states[-1].T @ errors,
            errors.sum(axis=0),
        ]
        return np.concatenate(grads, axis=None) / len(rows)


class _RecurrentSettings:
    step_width = StageParam("how many of the features make up one step")
    units = StageParam("the size of the state", 150)
    divisor = StageParam("features are divided by this first", 1.0)
    state = StageParam("name of the column of final states", "final_state")
    probabilities = StageParam("name of the column of probabilities", "probabilities")


class RecurrentClassifierModel(_RecurrentSettings, PredictorSettings, Fitted):
    """Adds the final hidden state, class probabilities and predicted class. Ties go to the first class."""

    classes = StageParam("the sorted classes")
    weights = StageParam("all parameters end to end")
    log = StageParam(
        "after each epoch: the training loss, the training accuracy and the accuracy on held-out rows"
    )

    def log_table(self, spark: SparkSession) -> DataFrame:
        """Return the training log with columns ``epoch``, ``loss``, ``train_accuracy`` and ``test_accuracy``."""
        rows = [
            (epoch, *entry) for epoch, entry in enumerate(self.settings.log, start=1)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "epoch int, loss double, train_accuracy double, test_accuracy double",
        )

    def _transform(self, df):
        settings = self.settings
        network = RecurrentArchitecture(
            settings.step_width, settings.units, len(settings.classes)
        )
        weights = np.array(settings.weights, float)
        divisor = settings.divisor
        outputs = apply_matrix_udf(
            lambda rows: dict(
                zip(("state", "chances"), network.predict(weights, rows / divisor))
            ),
            "state array<double>, chances array<double>",
            settings.features,
        )
        output_columns = {
            settings.state: column("_outputs")["state"],
            settings.probabilities: column("_outputs")["chances"],
        }
        scored_df = (
            df.withColumn("_outputs", outputs)
            .withColumns(output_columns)
            .drop("_outputs")
        )
        return scored_df.withColumn(
            settings.prediction,
            class_at(settings.classes, argmax(settings.probabilities)),
        )


class RecurrentClassifier(_RecurrentSettings, SupervisedSettings, Learner):
    """Trains the RNN cell and the softmax layer jointly, using Adam on mini-batches."""

    classes = StageParam("all classes, sorted; by default those that occur", None)
    held_out = StageParam(
        "a boolean column that marks rows whose accuracy is logged but which are not learned",
        None,
    )
    rate = StageParam(
        "the first learning rate; it falls to a tenth over the epochs", 0.003
    )
    batch_size = StageParam("rows per mini-batch", 32)
    epochs = StageParam("passes over the rows", 15)

    def _fit(self, df):
        settings = self.settings
        data = TrainingSet.of(
            df, settings, classify=True, validates=column(settings.held_out or False)
        )
        network = RecurrentArchitecture(
            settings.step_width, settings.units, len(data.classes)
        )
        divisor = np.float32(settings.divisor)
        n_held_out = data.rows.filter("validates").count()
        n_train = data.n_rows - n_held_out

        def evaluate(weights: np.ndarray, block: Block) -> dict:
            _, probabilities = network.predict(weights, block["features"] / divisor)
            labels = block["label"]
            is_train = ~block["validates"]
            losses = -np.log(
                probabilities[np.arange(len(labels)), labels] + LOG_EPSILON, dtype=float
            )
            is_correct = probabilities.argmax(axis=1) == labels
            return {
                "loss": losses[is_train].sum(),
                "train": is_correct[is_train].sum(),
                "test": is_correct[~is_train].sum(),
            }

        def compute_gradient(weights: np.ndarray, batch: Block) -> np.ndarray:
            return network.gradient(
                weights, batch["features"] / divisor, batch["label"]
            )

        n_shards = choose_shard_count(n_train, data.width)
        n_steps = max(1, settings.epochs * n_train // (n_shards * settings.batch_size))
        optimizer = Optimizer(
            "adam", settings.rate, decay=0.1, decay_steps=n_steps, clip=1.0
        )
        config = TrainingConfig(
            optimizer,
            settings.epochs,
            settings.batch_size,
            seed=settings.seed,
            measures_all=True,
        )
        result = config.run(
            data.rows,
            n_shards,
            network.initial_weights(settings.seed),
            compute_gradient,
            evaluate,
        )
        row_counts = {"loss": n_train, "train": n_train, "test": n_held_out}
        log = [
            [
                entry[name] * data.n_rows / n if n else None
                for name, n in row_counts.items()
            ]
            for entry in result.log
        ]
        return self._fitted(
            RecurrentClassifierModel,
            classes=data.classes,
            weights=result.weights,
            log=log,
        )
