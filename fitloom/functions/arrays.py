"""Indexing, reshaping and element-wise arithmetic on array columns. A tensor is a flat array plus a shape."""

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    concat,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    lit,
    raise_error,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from fitloom.functions.numeric import is_finite
from fitloom.runtime.frames import ColumnOrName, column

_MAX_UNROLLED_ELEMENTS = 16


def constant(values, element_type: str = "double") -> Column:
    """Build an array literal with the same nesting as ``values``. Spark constant-folds it during query planning."""
    values = np.asarray(values, dtype=object if element_type == "string" else None)
    schema = "array<" * values.ndim + element_type + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), schema)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, avoiding per-element re-evaluation in lambdas."""
    return transform(F.array(value), lambda x: func(x))[0]


def is_complete(array: ColumnOrName, width: int) -> Column:
    """Check that the array has exactly ``width`` elements, all finite. Never returns null."""
    array = column(array)
    return (
        (F.size(array) == width) & forall(array, lambda x: is_finite(x))
    ).eqNullSafe(True)


def elementwise(
    a: ColumnOrName, b: ColumnOrName, operation: Callable[[Column, Column], Column]
) -> Column:
    """Combine two arrays element-wise. Length-1 arrays are broadcast; any other length mismatch raises an error."""
    a, b = column(a), column(b)
    return (
        when(
            a.isNull() | b.isNull() | (F.size(a) == F.size(b)),
            zip_with(a, b, lambda x, y: operation(x, y)),
        )
        .when(F.size(b) == 1, transform(a, lambda x: operation(x, b[0])))
        .when(F.size(a) == 1, transform(b, lambda y: operation(a[0], y)))
        .otherwise(
            raise_error(
                format_string(
                    "Cannot combine arrays of %d and %d values", F.size(a), F.size(b)
                )
            )
        )
    )


def take(array: ColumnOrName, indexer: int | slice | Sequence, width: int) -> Column:
    """Index an array of length ``width`` NumPy-style: by integer, slice, index list or boolean mask."""
    indices = np.arange(width)[indexer]
    if indices.ndim == 0:
        return column(array)[int(indices)]
    index_array = constant(indices, "int")
    return bind(
        column(array),
        lambda values: when(
            values.isNotNull(), transform(index_array, lambda i: values[i])
        ),
    )


def put(
    array: ColumnOrName, indexer: int | slice | Sequence, width: int, value
) -> Column:
    """Replace the elements at the selected indices with ``value``."""
    mask = np.zeros(width, dtype=bool)
    mask[indexer] = True
    replacement = column(value)
    return zip_with(
        column(array),
        constant(mask, "boolean"),
        lambda x, is_selected: when(is_selected, replacement).otherwise(x),
    )


def reshape(array: ColumnOrName, shape: Sequence[int]) -> Column:
    """Reshape a flat array into nested arrays in row-major order."""

    def nest(values: Column, dims: Sequence[int]) -> Column:
        if len(dims) == 1:
            return values
        stride = math.prod(dims[1:])
        starts = constant(np.arange(dims[0]) * stride + 1, "int")
        return transform(
            starts, lambda start: nest(F.slice(values, start, stride), dims[1:])
        )

    shape_error = raise_error(lit(f"Array does not fit shape {tuple(shape)}"))
    return bind(
        column(array),
        lambda flat: when(F.size(flat) == math.prod(shape), nest(flat, shape)).when(
            flat.isNotNull(), shape_error
        ),
    )


def ravel(nested: ColumnOrName, depth: int = 2) -> Column:
    """Flatten an array nested ``depth`` levels deep."""
    return column(nested) if depth == 1 else ravel(flatten(column(nested)), depth - 1)


def permute_axes(
    array: ColumnOrName, shape: Sequence[int], axes: Sequence[int] | None = None
) -> Column:
    """Permute the axes of a flat tensor. The default reverses them, which transposes a matrix."""
    width = math.prod(shape)
    return take(array, np.arange(width).reshape(shape).transpose(axes).ravel(), width)


def hstack(*arrays: ColumnOrName) -> Column:
    """Concatenate the arrays."""
    return concat(*map(column, arrays))


def stack_arrays(*arrays: ColumnOrName) -> Column:
    """Stack the arrays as rows of a nested array."""
    return F.array(*map(column, arrays))


def hsplit(array: ColumnOrName, width: int, n_splits: int) -> list[Column]:
    """Split an array of length ``width`` into ``n_splits`` equal-sized arrays."""
    size, remainder = divmod(width, n_splits)
    if remainder:
        raise ValueError(f"{width} values cannot be cut into {n_splits} equal parts.")
    return [F.slice(column(array), i * size + 1, size) for i in range(n_splits)]


def add_bias(array: ColumnOrName) -> Column:
    """Prepend a bias term of 1 to the array."""
    return array_prepend(column(array).cast("array<double>"), 1.0)


def total(array: ColumnOrName) -> Column:
    """Sum the elements in double precision."""
    return aggregate(column(array), lit(0.0), lambda acc, x: acc + x)


def mean(array: ColumnOrName) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(total(array), F.size(column(array)))


def reduce_axis(
    array: ColumnOrName, shape: Sequence[int], axis: int, reducer: Callable = total
) -> Column:
    """Reduce a flat tensor along ``axis`` with ``reducer``, an array function such as ``F.array_max``."""
    other_axes = [i for i in range(len(shape)) if i != axis]
    slices = reshape(
        permute_axes(array, shape, [*other_axes, axis]),
        (math.prod(shape) // shape[axis], shape[axis]),
    )
    return transform(slices, lambda values: reducer(values))


def argmax(array: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum."""
    return (array_position(column(array), array_max(column(array))) - 1).cast("int")


def one_hot_sql(slot: str, width: int, kind: str = "double") -> str:
    """Build SQL for a one-hot array of length ``width`` with a 1 at the zero-based index ``slot``.

    A null or out-of-range index produces all zeros.
    """
    index = f"INT({slot})"
    zero = f"CAST(0 AS {kind})"
    one = f"CAST(1 AS {kind})"
    if 0 < width <= _MAX_UNROLLED_ELEMENTS:
        return f"array({', '.join(f'CAST({slot} <=> {i} AS {kind})' for i in range(width))})"
    array_sql = f"array_repeat({zero}, {index}) || array({one}) || array_repeat({zero}, {width - 1} - {index})"
    return f"IF({index} >= 0 AND {index} < {width}, {array_sql}, array_repeat({zero}, {width}))"


def value_counts(array: ColumnOrName) -> Column:
    """Return each distinct ``value`` in ascending order with its count ``n``. The array must not contain nulls."""

    def run_length_encode(values: Column) -> Column:
        run_ends = F.filter(
            transform(values, lambda _, i: i),
            lambda i: ~values[i].eqNullSafe(get(values, i + 1)),
        )

        def encode_run(end: Column, previous_end: Column) -> Column:
            length = end - coalesce(previous_end, lit(-1))
            return struct(values[end].alias("value"), length.cast("long").alias("n"))

        return bind(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: encode_run(end, get(ends, i - 1))
            ),
        )

    return bind(sort_array(column(array)), run_length_encode)
