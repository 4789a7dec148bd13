"""Activation functions and kernels for the NumPy batches inside tasks."""

from dataclasses import dataclass

import numpy as np

from fitloom.functions.activations import SELU_ALPHA, SELU_SCALE
from fitloom.operators.cells import Clusters, squared_distances

N_LANDMARKS = 128


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Each row of scores as probabilities."""
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def elu(x: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """``x`` where positive, otherwise ``alpha * (exp(x) - 1)``."""
    return np.maximum(x, 0) + alpha * np.expm1(np.minimum(x, 0))


ACTIVATIONS = {
    "identity": lambda x: x,
    "step": lambda x: (x >= 0).astype(x.dtype),
    "sigmoid": sigmoid,
    "tanh": np.tanh,
    "relu": lambda x: np.maximum(x, 0),
    "leaky_relu": lambda x: np.maximum(x, 0.01 * x),
    "elu": elu,
    "selu": lambda x: SELU_SCALE * elu(x, SELU_ALPHA),
    "softmax": softmax,
}

# The slope of each activation that can be trained through, in terms of its output.
ACTIVATION_DERIVATIVES = {
    "identity": np.ones_like,
    "sigmoid": lambda y: y * (1 - y),
    "tanh": lambda y: 1 - y * y,
    "relu": lambda y: y > 0,
    "leaky_relu": lambda y: np.where(y > 0, 1, 0.01).astype(y.dtype),
    "elu": lambda y: np.minimum(y + 1, 1),
    "selu": lambda y: np.where(y > 0, SELU_SCALE, y + SELU_SCALE * SELU_ALPHA),
}


def append_bias(rows: np.ndarray) -> np.ndarray:
    """The rows with a 1 appended to each."""
    return np.concatenate([rows, np.ones((*rows.shape[:-1], 1))], axis=-1)


@dataclass(frozen=True)
class Kernel:
    """A ``linear``, ``poly``, ``rbf`` or ``sigmoid`` similarity."""

    kind: str
    gamma: float
    degree: int = 3
    offset: float = 1.0

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self.kind == "rbf":
            return np.exp(-self.gamma * squared_distances(a, b))
        if self.kind == "poly":
            return (self.gamma * (a @ b.T) + self.offset) ** self.degree
        if self.kind == "sigmoid":
            return np.tanh(self.gamma * (a @ b.T) + self.offset)
        if self.kind == "linear":
            return a @ b.T
        raise ValueError(f"Unknown kernel: {self.kind!r}")


@dataclass(frozen=True)
class KernelMap:
    """Features whose dot products approximate a kernel, from similarities to landmarks (Williams and Seeger, 2001).

    A linear model on these features stands in for the kernel model, and no pair of rows is ever compared.
    """

    kernel: Kernel
    landmarks: np.ndarray
    whitening: np.ndarray

    SAMPLES_PER_LANDMARK = 16

    @staticmethod
    def landmarks_of(sample: np.ndarray, count: int) -> np.ndarray:
        """Landmarks that are spread over a sample of the rows."""
        return Clusters.fit(sample, count, passes=3).centres

    @classmethod
    def fit(cls, kernel: Kernel, sample: np.ndarray, n_landmarks: int) -> "KernelMap":
        return cls.on(kernel, cls.landmarks_of(sample, n_landmarks))

    @classmethod
    def on(cls, kernel: Kernel, landmarks: np.ndarray) -> "KernelMap":
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
        kept = values > 1e-9 * np.abs(values).max()
        return cls(kernel, landmarks, vectors[:, kept] / np.sqrt(values[kept]))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (
            self.kernel(rows.astype(float, copy=False), self.landmarks) @ self.whitening
        )
