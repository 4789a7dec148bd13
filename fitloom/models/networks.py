"""Batch inference on DataFrames with pretrained dense and convolutional layers."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fitloom.models.numerics import ACTIVATIONS
from fitloom.runtime.batches import apply_matrix_udf, map_batches, to_numpy
from fitloom.runtime.frames import ColumnOrName, column, quoted

BATCH_NORM_EPSILON = 0.001
_IMAGES_PER_BATCH = 512


@dataclass(frozen=True)
class Layer:
    """A dense layer that computes ``activation(inputs @ kernel + bias)``."""

    name: str
    kernel: np.ndarray
    bias: np.ndarray
    activation: str

    @classmethod
    def load(
        cls, tensors: dict[str, np.ndarray], name: str, activation: str
    ) -> "Layer":
        """Load ``<name>/kernel`` and ``<name>/bias``, folding in batch normalisation parameters if present."""
        params = {
            key.removeprefix(f"{name}/"): value
            for key, value in tensors.items()
            if key.startswith(f"{name}/")
        }
        required = {"kernel", "bias"} | (
            {"mean", "variance", "gamma", "beta"} if len(params) > 2 else set()
        )
        if missing := required - params.keys():
            raise ValueError(f"Layer {name} lacks the tensors {sorted(missing)}.")
        kernel, bias = params.pop("kernel"), params["bias"]
        if kernel.ndim != 2 or any(
            vector.shape != kernel.shape[1:] for vector in params.values()
        ):
            raise ValueError(
                f"The vectors of layer {name} do not fit its kernel of shape {kernel.shape}."
            )
        if "gamma" in params:
            scale = params["gamma"] / np.sqrt(params["variance"] + BATCH_NORM_EPSILON)
            kernel, bias = (
                kernel * scale,
                (bias - params["mean"]) * scale + params["beta"],
            )
        return cls(name, kernel, bias, activation)

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return ACTIVATIONS[self.activation](inputs @ self.kernel + self.bias)


@dataclass(frozen=True)
class DenseNetwork:
    """A sequential stack of dense layers. Inputs are first divided by ``divisor``."""

    layers: Sequence[Layer]
    divisor: float = 1.0

    def __post_init__(self):
        for previous, layer in pairwise(self.layers):
            if previous.kernel.shape[1] != layer.kernel.shape[0]:
                raise ValueError(
                    f"{previous.name} gives {previous.kernel.shape[1]} values; {layer.name} takes {len(layer.kernel)}."
                )

    @classmethod
    def load(
        cls,
        tensors: dict[str, np.ndarray],
        activations: dict[str, str],
        divisor: float = 1.0,
    ) -> "DenseNetwork":
        """Build a network from saved tensors and an ordered mapping of layer name to activation."""
        return cls(
            [
                Layer.load(tensors, name, activation)
                for name, activation in activations.items()
            ],
            divisor,
        )

    def tensors(self) -> dict[str, np.ndarray]:
        """Return the kernels and biases in the format expected by ``load``."""
        return {
            f"{layer.name}/{attr}": getattr(layer, attr)
            for layer in self.layers
            for attr in ("kernel", "bias")
        }

    def activations(self) -> dict[str, str]:
        """Return an ordered mapping of layer name to activation."""
        return {layer.name: layer.activation for layer in self.layers}

    def part(
        self, after: str | None = None, through: str | None = None
    ) -> "DenseNetwork":
        """Return the subnetwork from layer ``after`` (exclusive) to layer ``through`` (inclusive)."""
        names = list(self.activations())
        start = names.index(after) + 1 if after else 0
        stop = names.index(through) + 1 if through else None
        return DenseNetwork(self.layers[start:stop], 1.0 if after else self.divisor)

    def _forward(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        values, outputs = vectors / self.divisor, {}
        for layer in self.layers:
            values = outputs[layer.name] = layer(values)
        return outputs

    def outputs(self, vector: ColumnOrName, *names: str) -> Column:
        """Return a struct column with the output of each named layer, computed in a single forward pass."""
        return apply_matrix_udf(
            self._forward,
            ", ".join(f"{quoted(name)} array<double>" for name in names),
            vector,
        )

    def reconstruct(self, vector: ColumnOrName, coding_layer: str) -> Column:
        """Return a struct column with an autoencoder's ``coding``, ``reconstruction`` and ``mse`` against the input."""

        def reconstruct_batch(vectors: np.ndarray) -> dict:
            outputs = self._forward(vectors)
            reconstruction = outputs[self.layers[-1].name]
            mse = ((reconstruction - vectors / self.divisor) ** 2).mean(axis=1)
            return {
                "coding": outputs[coding_layer],
                "reconstruction": reconstruction,
                "mse": mse,
            }

        return apply_matrix_udf(
            reconstruct_batch,
            "coding array<double>, reconstruction array<double>, mse double",
            vector,
        )

    def output(self, vector: ColumnOrName) -> Column:
        """Return the output of the last layer."""
        return self.outputs(vector, self.layers[-1].name)[self.layers[-1].name]


def convolve(
    df: DataFrame,
    key: str,
    pixels_col: str,
    shape: Sequence[int],
    kernel: np.ndarray,
    bias: np.ndarray,
    stride: int = 1,
    padding: int = 0,
    activation: str = "relu",
    divisor: float = 1.0,
) -> DataFrame:
    """Apply a 2D convolution, returning one row per image and ``filter_no`` with a row-major ``feature_map``.

    ``shape`` is ``(height, width[, channels])``; ``kernel`` has shape ``(rows, columns[, channels], filters)``.
    """
    n_filters = kernel.shape[-1]
    window = kernel.shape[:2]
    weights = (
        kernel.reshape(*window, -1, n_filters)
        .transpose(2, 0, 1, 3)
        .reshape(-1, n_filters)
    )

    def convolve_batch(batch):
        for start in range(0, batch.num_rows, _IMAGES_PER_BATCH):
            chunk = batch[start : start + _IMAGES_PER_BATCH]
            images = (
                to_numpy(chunk[pixels_col], float).reshape(
                    chunk.num_rows, *shape[:2], -1
                )
                / divisor
            )
            padded = np.pad(
                images, ((0, 0), (padding, padding), (padding, padding), (0, 0))
            )
            patches = sliding_window_view(padded, window, axis=(1, 2))[
                :, ::stride, ::stride
            ].reshape(-1, len(weights))
            maps = (
                ACTIVATIONS[activation](patches @ weights + bias)
                .reshape(len(images), -1, n_filters)
                .mT
            )
            image_idx, filter_idx = np.divmod(
                np.arange(len(images) * n_filters), n_filters
            )
            yield {
                key: chunk[key].take(image_idx),
                "filter_no": filter_idx,
                "feature_map": maps.reshape(len(image_idx), -1),
            }

    schema = (
        StructType([df.schema[key]])
        .add("filter_no", "integer")
        .add("feature_map", ArrayType(DoubleType()))
    )
    return map_batches(
        df.select(column(key), column(pixels_col)), convolve_batch, schema
    )
