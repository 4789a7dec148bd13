"""Helpers for transforming and aggregating Arrow batches with NumPy inside Spark tasks."""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BinaryType, DataType, IntegerType, StructType

from fitloom.runtime.frames import ColumnOrName, column
from fitloom.runtime.session import get_parallelism, ship_package

MERGE_FAN_IN = 32
# Maximum tasks per stage. Above this limit, each task processes several groups sequentially.
MAX_TASKS = 100_000
# Operations on wide vectors allocate many temporary matrices, so batches are sliced to about this many values.
VALUES_PER_MATRIX = 500_000
PICKLED_SCHEMA = StructType().add("part", IntegerType()).add("payload", BinaryType())


def to_numpy(values: pa.Array | pa.ChunkedArray, dtype=None) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. A column of equal-length lists becomes a matrix."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not pa.types.is_list(values.type):
        return np.asarray(values.to_numpy(zero_copy_only=False), dtype=dtype)
    lengths = np.diff(values.offsets.to_numpy())
    width = int(lengths[0]) if len(lengths) else 0
    if values.null_count or (lengths != width).any():
        raise ValueError("Vectors must be present and equally long.")
    flattened = to_numpy(values.flatten(), dtype)
    return flattened.reshape(len(values), width, *flattened.shape[1:])


def to_arrow(values, kind: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array of type ``kind``. Extra NumPy axes become lists and dicts become structs."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values.cast(kind)
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [to_arrow(values[f.name], f.type) for f in kind], fields=list(kind)
        )
    if isinstance(values, np.ndarray) and values.ndim > 1:
        n_rows, width, *inner_dims = values.shape
        offsets = pa.array(np.arange(n_rows + 1) * width, pa.int32())
        return pa.ListArray.from_arrays(
            offsets,
            to_arrow(values.reshape(n_rows * width, *inner_dims), kind.value_type),
            kind,
        )
    return pa.array(values, kind)


def to_record_batch(columns: dict, layout: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with schema ``layout`` from a dict of NumPy or Arrow columns."""
    return pa.RecordBatch.from_arrays(
        [to_arrow(columns[f.name], f.type) for f in layout], schema=layout
    )


_from_ddl = cache(DataType.fromDDL)


def _parse_data_type(kind: str | DataType) -> DataType:
    return _from_ddl(kind) if isinstance(kind, str) else kind


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from the garbage collection that follows every task, making short tasks much cheaper."""
    gc.freeze()


def apply_arrow_udf(
    work: Callable, return_type: str | DataType, *input_cols: ColumnOrName
) -> Column:
    """Apply ``work`` as an Arrow UDF. For each batch it receives one Arrow array per input column."""
    ship_package(SparkSession.active())
    return_type = _parse_data_type(return_type)
    arrow_type = to_arrow_type(return_type)

    def evaluate_batch(*arrays):
        _freeze_worker_gc()
        return to_arrow(work(*arrays), arrow_type)

    return arrow_udf(evaluate_batch, return_type)(*map(column, input_cols))


def apply_matrix_udf(
    work: Callable,
    return_type: str | DataType,
    vector_col: ColumnOrName,
    *other_cols: ColumnOrName,
) -> Column:
    """Apply ``work`` as a UDF over a float64 matrix with one row per vector. Null vectors produce null results."""
    return apply_arrow_udf(
        _wrap_matrix_func(work, to_arrow_type(_parse_data_type(return_type))),
        return_type,
        vector_col,
        *other_cols,
    )


def apply_matrix_iter_udf(
    work: Callable,
    return_type: str | DataType,
    vector_col: ColumnOrName,
    *other_cols: ColumnOrName,
) -> Column:
    """Like ``apply_matrix_udf``, but yield one slice at a time to avoid buffering a full batch of wide results.

    Spark uses a separate Python worker for each such column.
    """
    ship_package(SparkSession.active())
    matrix_func = _wrap_matrix_func(work, to_arrow_type(_parse_data_type(return_type)))

    def evaluate_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        _freeze_worker_gc()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            rows_per_slice = max(
                1,
                len(arrays[0]) * VALUES_PER_MATRIX // max(1, len(arrays[0].flatten())),
            )
            for start in range(0, len(arrays[0]), rows_per_slice):
                yield matrix_func(
                    *(array[start : start + rows_per_slice] for array in arrays)
                )

    return arrow_udf(evaluate_batches, _parse_data_type(return_type))(
        *map(column, (vector_col, *other_cols))
    )


def _wrap_matrix_func(work: Callable, kind: pa.DataType) -> Callable[..., pa.Array]:
    def apply_in_slices(matrix: np.ndarray, *columns: np.ndarray) -> pa.Array:
        n_slices = min(len(matrix), 1 + matrix.size // VALUES_PER_MATRIX)
        slices = zip(
            *(np.array_split(values, n_slices) for values in (matrix, *columns))
        )
        return pa.concat_arrays(
            [
                to_arrow(work(np.asarray(rows, float), *rest), kind)
                for rows, *rest in slices
            ]
        )

    def apply_to_non_null(vectors, *arrays):
        if not vectors.null_count and len(vectors):
            return apply_in_slices(to_numpy(vectors), *map(to_numpy, arrays))
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors), kind)
        valid_mask = vectors.is_valid()
        results = to_arrow(
            apply_to_non_null(
                *(pc.filter(array, valid_mask) for array in (vectors, *arrays))
            ),
            kind,
        )
        return results.take(
            pa.array(np.cumsum(to_numpy(valid_mask)) - 1, mask=~to_numpy(valid_mask))
        )

    return apply_to_non_null


def map_partitions(
    df: DataFrame, work: Callable[[Iterator], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    """Stream each partition's non-empty Arrow batches through ``work``, which yields dicts of columns."""
    ship_package(df.sparkSession)
    schema = _parse_data_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        _freeze_worker_gc()
        for columns in work(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Flat-map each Arrow batch through ``work``, which yields dicts of columns."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in work(batch)),
        schema,
    )


def find_group_starts(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return the index of each group's first row in a table sorted by ``keys``. Null keys compare equal."""
    is_group_start = np.zeros(table.num_rows, dtype=bool)
    is_group_start[:1] = True
    for key in keys:
        values = (
            table[key].combine_chunks() if isinstance(table, pa.Table) else table[key]
        )
        codes = to_numpy(values.dictionary_encode(null_encoding="encode").indices)
        is_group_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_group_start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    work: Callable[[pa.Table, np.ndarray], Iterable[dict]],
    schema: str | StructType,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``work(table, starts)`` on batches of complete, sorted groups; ``starts`` holds each group's row offset.

    The caller must bound the group size. Batching thousands of small groups together avoids one Python call per
    group. Set ``tasks`` to fix the parallelism when the computation is expensive relative to the input size.
    """

    def process_complete_groups(batches):
        buffered = []
        for batch in batches:
            last_start = int(find_group_starts(batch, keys)[-1])
            continues_group = (
                buffered
                and len(
                    find_group_starts(
                        pa.Table.from_batches([buffered[-1][:1], batch[:1]]), keys
                    )
                )
                == 1
            )
            if last_start or (buffered and not continues_group):
                table = pa.Table.from_batches([*buffered, batch[:last_start]])
                yield from work(table, find_group_starts(table, keys))
                buffered = []
            buffered.append(batch[last_start:])
        if buffered:
            yield from work(
                pa.Table.from_batches(buffered), np.zeros(1, dtype=np.int64)
            )

    key_columns = [column(key) for key in keys]
    partitioned_df = (
        df.repartition(min(tasks, MAX_TASKS), *key_columns)
        if tasks
        else df.repartition(*key_columns)
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*key_columns, *map(column, order_by)),
        process_complete_groups,
        schema,
    )


def iter_groups(table: pa.Table, group_starts: np.ndarray) -> Iterator[pa.Table]:
    """Yield each group of a table supplied by ``map_groups``."""
    for start, stop in zip(group_starts, [*group_starts[1:], table.num_rows]):
        yield table[start:stop]


def add(left, right):
    """Add numbers, arrays or objects with ``+``, recursing into tuples, lists and dicts."""
    if isinstance(left, dict):
        return {
            **left,
            **{
                key: add(left[key], value) if key in left else value
                for key, value in right.items()
            },
        }
    if isinstance(left, tuple | list):
        return type(left)(add(a, b) for a, b in zip(left, right, strict=True))
    return left + right


def to_pickled_row(value) -> dict:
    """Pickle ``value`` into a single ``PICKLED_SCHEMA`` row tagged with the current partition ID."""
    return {
        "part": [TaskContext.get().partitionId()],
        "payload": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)],
    }


def unpickle_payloads(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator:
    """Unpickle each value in the ``payload`` column. Use only on rows that this job pickled itself."""
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["payload"]
    )


def fold(values: Iterable, merge: Callable):
    """Reduce ``values`` in order with ``merge``. Return ``None`` for empty input."""
    values = iter(values)
    first = next(values, None)
    return None if first is None else reduce(merge, values, first)


def reduce_partitions(
    df: DataFrame,
    aggregate: Callable,
    merge: Callable = add,
    partitions: int | None = None,
    finish: Callable | None = None,
):
    """Aggregate each partition's batches and tree-reduce the partial results. Return ``None`` for empty input.

    At most ``MERGE_FAN_IN`` partial results are collected, regardless of the partition count. Pass that count as
    ``partitions``, if known, to save a tree level. With ``finish``, the final merge also runs on an executor and only
    ``finish(total)`` is collected. This costs an extra stage, which is worthwhile for large partial results.
    """

    def aggregate_level(
        input_df: DataFrame, work: Callable, is_final: bool
    ) -> DataFrame:
        def aggregate_partition(batches):
            if (partial_result := work(batches)) is None:
                return []
            return [
                to_pickled_row(
                    pickle.loads(broadcast_funcs.value)[1](partial_result)
                    if is_final
                    else partial_result
                )
            ]

        return map_partitions(input_df, aggregate_partition, PICKLED_SCHEMA)

    # The closure captures the current model, which reaches the executors much faster as a broadcast variable.
    broadcast_funcs = df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((aggregate, finish))
    )
    n_partials = partitions or MERGE_FAN_IN * max(
        MERGE_FAN_IN, get_parallelism(df.sparkSession)
    )
    has_finish = finish is not None
    partials_df = aggregate_level(
        df,
        lambda batches: pickle.loads(broadcast_funcs.value)[0](batches),
        has_finish and n_partials == 1,
    )
    while n_partials > (1 if has_finish else MERGE_FAN_IN):
        n_partials = math.ceil(n_partials / MERGE_FAN_IN)
        shuffled_df = partials_df.repartition(
            col("part") % n_partials
        ).sortWithinPartitions("part")
        partials_df = aggregate_level(
            shuffled_df,
            lambda batches: fold(unpickle_payloads(batches), merge),
            has_finish and n_partials == 1,
        )
    try:
        return fold(unpickle_payloads([partials_df.toArrow()]), merge)
    finally:
        broadcast_funcs.destroy()


def reduce_batches(
    df: DataFrame,
    aggregate: Callable[[pa.RecordBatch], object],
    merge: Callable = add,
    finish: Callable | None = None,
):
    """Aggregate each Arrow batch and merge the partial results. Return ``None`` for empty input."""
    return reduce_partitions(
        df, lambda batches: fold(map(aggregate, batches), merge), merge, finish=finish
    )
