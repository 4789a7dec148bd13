"""Geometry and kernel similarities of ``array<double>`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    exp,
    lit,
    sqrt,
    tanh,
    transform,
    try_divide,
    when,
    zip_with,
)

from fitloom.functions.arrays import bind, constant, total
from fitloom.functions.numeric import clip
from fitloom.runtime.frames import ColumnOrName, column


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the dot product, or null if the array lengths differ."""
    return total(zip_with(column(a), column(b), lambda x, y: x * y))


def squared_norm(vector: ColumnOrName) -> Column:
    """Return the squared L2 norm (sum of squares)."""
    return aggregate(column(vector), lit(0.0), lambda acc, x: acc + x * x)


def l2_norm(vector: ColumnOrName) -> Column:
    """Return the L2 (Euclidean) norm."""
    return sqrt(squared_norm(vector))


def l1_norm(vector: ColumnOrName) -> Column:
    """Return the L1 norm (sum of absolute values)."""
    return aggregate(column(vector), lit(0.0), lambda acc, x: acc + F.abs(x))


def squared_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the squared Euclidean distance."""
    return squared_norm(zip_with(column(a), column(b), lambda x, y: x - y))


def scale(vector: ColumnOrName, factor) -> Column:
    """Multiply each element by ``factor``, returning null if ``factor`` is null."""
    return bind(
        column(factor),
        lambda k: when(k.isNotNull(), transform(column(vector), lambda x: x * k)),
    )


def normalise(vector: ColumnOrName) -> Column:
    """Scale the vector to unit length, returning null for a zero vector."""
    return scale(vector, try_divide(lit(1.0), l2_norm(vector)))


def cosine(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the cosine similarity clipped to [-1, 1], or null if either vector is zero."""
    return bind(
        try_divide(dot(a, b), l2_norm(a) * l2_norm(b)),
        lambda value: clip(value, -1.0, 1.0),
    )


def angle(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the angle between two vectors in radians."""
    return acos(cosine(a, b))


def project(vector: ColumnOrName, direction: ColumnOrName) -> Column:
    """Project ``vector`` onto ``direction``, returning null if ``direction`` is a zero vector."""
    return scale(direction, try_divide(dot(vector, direction), squared_norm(direction)))


def lerp(start: ColumnOrName, end: ColumnOrName, fraction) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return zip_with(
        column(start), column(end), lambda x, y: x + (y - x) * column(fraction)
    )


def affine(
    vector: ColumnOrName,
    matrix: Sequence[Sequence[float]],
    offset: Sequence[float] | None = None,
) -> Column:
    """Compute ``matrix @ vector + offset``, e.g. a rotation, scaling, shear, reflection or translation."""
    product = transform(constant(matrix), lambda row: dot(row, vector))
    return (
        product
        if offset is None
        else zip_with(product, constant(offset), lambda x, shift: x + shift)
    )


def polynomial_kernel(
    a: ColumnOrName, b: ColumnOrName, degree: int = 3, gamma=1.0, offset=1.0
) -> Column:
    """Return the polynomial kernel ``(gamma * dot + offset) ** degree``. Use ``dot`` for the linear kernel."""
    return F.pow(dot(a, b) * gamma + offset, degree)


def rbf_kernel(a: ColumnOrName, b: ColumnOrName, gamma: float) -> Column:
    """Return the RBF (Gaussian) kernel ``exp(-gamma * squared_distance)``."""
    return exp(squared_distance(a, b) * -gamma)


def sigmoid_kernel(
    a: ColumnOrName, b: ColumnOrName, gamma: float, offset: float = 1.0
) -> Column:
    """Return the sigmoid kernel ``tanh(gamma * dot + offset)``."""
    return tanh(dot(a, b) * gamma + offset)
