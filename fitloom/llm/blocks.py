"""Task-local text processing in blocks of a few megabytes, with bytes and words stored as ragged NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from fitloom.runtime.batches import apply_arrow_udf, map_batches
from fitloom.runtime.frames import ColumnOrName, column

BLOCK_BYTES = 3 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
HASH_SEED = 42
_BYTES_PER_ROW = 128


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment of a ragged array."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged integer array."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 64-bit keys, treated as unsigned, and the run offsets of the sorted keys.

    NumPy's sort is many times faster than its argsort, so each key's index is packed into its low bits.
    """
    keys, index_bits = keys.view(np.uint64), len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_keys = keys.take(order) if dropped_bits else packed >> index_bits
    if dropped_bits and (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order.take(sorted_keys.argsort(kind="stable"))
        sorted_keys = keys.take(order)
    return order, run_offsets(sorted_keys)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged byte array in an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string, using the same seed as Spark's ``xxhash64``."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64, len(values)
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the window up to ``window_size``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


class TokenisedTexts:
    """A batch of texts split into words on ``separators``. ``offsets`` groups the words by text."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, text_offsets = from_strings(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:])
        self.offsets = np.searchsorted(starts, text_offsets)
        self.strings = to_string_array(
            data[in_word], sizes_to_offsets(ends + 1 - starts)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices of similar size. Each may exceed ``limit`` by less than its last row."""
    offsets = sizes_to_offsets(sizes)
    n_slices = max(1, -(-offsets[-1] // limit))
    boundaries = run_offsets(offsets[:-1] * n_slices // max(1, offsets[-1]))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def text_slices(*texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``limit`` bytes of text. With the default limit, each has under 32,768 rows."""
    sizes = sum(
        pc.binary_length(array).fill_null(0).to_numpy().astype(np.int64)
        for array in texts
    )
    return balanced_slices(sizes + _BYTES_PER_ROW, limit)


def map_blocks(
    df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``work`` over blocks of rows, sized by their ``text`` column to bound memory usage."""
    return map_batches(
        df,
        lambda rows: (
            out for span in text_slices(rows["text"]) for out in work(rows[span])
        ),
        schema,
    )


def apply_blocks(
    work: Callable[..., pa.Array],
    kind: str,
    *texts: ColumnOrName,
    limit: int = BLOCK_BYTES
) -> Column:
    """Apply ``work`` to text columns block by block as an Arrow UDF, replacing invalid UTF-8 first."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        spans = list(text_slices(*arrays, limit=limit)) or [slice(0, 0)]
        return pa.concat_arrays(
            [work(*(array[span] for array in arrays)) for span in spans]
        )

    return apply_arrow_udf(
        process_batch,
        kind,
        *(make_valid_utf8(column(text).cast("string")) for text in texts)
    )
