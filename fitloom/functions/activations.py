"""Neural network activation functions as column expressions. All stay finite for large inputs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    exp,
    expm1,
    greatest,
    lit,
    sqrt,
    tanh,
    transform,
    try_divide,
    when,
)

from fitloom.functions.arrays import bind, total
from fitloom.functions.vectors import scale, squared_norm
from fitloom.runtime.frames import ColumnOrName, column

# The constants that make SELU self-normalising (Klambauer et al., 2017).
SELU_SCALE = 1.0507009873554805
SELU_ALPHA = 1.6732632423543772


def sigmoid(x: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-x))


def step(x: Column) -> Column:
    """Return 1 if ``x >= 0``, otherwise 0."""
    return (x >= 0).cast("double")


def relu(x: Column) -> Column:
    """Return ``x`` if positive, otherwise 0."""
    return when(x < 0, 0.0).otherwise(x)


def leaky_relu(x: Column, slope: float = 0.01) -> Column:
    """Return ``x`` if positive, otherwise ``slope * x``."""
    return greatest(x, x * slope)


def elu(x: Column, alpha: float = 1.0) -> Column:
    """Return ``x`` if positive, otherwise ``alpha * (exp(x) - 1)``."""
    return when(x < 0, expm1(x) * alpha).otherwise(x)


def selu(x: Column) -> Column:
    """Apply the scaled exponential linear unit."""
    return elu(x, SELU_ALPHA) * SELU_SCALE


def softmax(vector: ColumnOrName) -> Column:
    """Convert logits to probabilities, subtracting the maximum first to avoid overflow."""
    vector = column(vector)
    exp_logits = bind(
        array_max(vector),
        lambda max_logit: transform(vector, lambda x: exp(x - max_logit)),
    )
    return bind(
        exp_logits, lambda values: scale(values, try_divide(lit(1.0), total(values)))
    )


def squash(vector: ColumnOrName, epsilon: float = 1e-7) -> Column:
    """Scale the vector to a norm below 1, preserving its direction."""
    return scale(
        vector,
        bind(
            squared_norm(vector),
            lambda sq_norm: sq_norm / (1 + sq_norm) / sqrt(sq_norm + epsilon),
        ),
    )


ELEMENTWISE = {
    "sigmoid": sigmoid,
    "tanh": tanh,
    "step": step,
    "relu": relu,
    "leaky_relu": leaky_relu,
    "elu": elu,
    "selu": selu,
}
VECTORWISE = {"softmax": softmax, "squash": squash}
ACTIVATIONS = (*ELEMENTWISE, *VECTORWISE)


def activate(vector: ColumnOrName, activation: str) -> Column:
    """Apply one of ``ACTIVATIONS`` to a vector."""
    if activation in VECTORWISE:
        return VECTORWISE[activation](vector)
    return transform(column(vector), lambda x: ELEMENTWISE[activation](x))
