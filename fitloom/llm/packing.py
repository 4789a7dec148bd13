"""Lossless serialisation of token records into compact binary blobs for shuffling.

Hashes do not compress, so common words are dictionary-encoded by frequency rank and only the rest are stored as hashes.
Integers are split into byte planes, which makes their mostly zero high bytes contiguous.
"""

from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from fitloom.llm.hashing import KeyIndex

_WORD_FIELDS = ("word", "older")
_SIZE_BYTES = 4
_RANK = np.dtype("<u4")
_UNCOMMON = 1

# One array per field, with one row per record. ``word`` and ``older`` are stored as columns of the ``ids`` matrix.
Records = dict[str, np.ndarray]


def _split(dtype: np.dtype) -> tuple[int, list[str], list[str]]:
    """Return the number of words per record, the remaining integer field names and the float field names."""
    n_words = sum(
        dtype[name].itemsize // 8 for name in dtype.names if name in _WORD_FIELDS
    )
    float_fields = [name for name in dtype.names if dtype[name].kind == "f"]
    return (
        n_words,
        [name for name in dtype.names if name not in (*_WORD_FIELDS, *float_fields)],
        float_fields,
    )


class RecordPacker:
    """Serialises records with a ``word`` field and an optional ``older`` field of preceding words.

    ``common`` holds word hashes: 0 for no word, then the rest by descending frequency. A common word's id is its rank
    and any other word's id is its hash, so records can be forwarded without a lookup.
    """

    def __init__(self, common: np.ndarray):
        self.common = common

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.insert(self.common, _UNCOMMON, _UNCOMMON).view(np.uint64)

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self._hashes)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to ids."""
        ranks = self._index.find(hashes)
        return np.where(ranks < 0, hashes.view(np.int64), ranks).view(np.uint64)

    def hashes(self, ids: np.ndarray) -> np.ndarray:
        """Map word ids to hashes."""
        return np.where(
            ids < len(self._hashes),
            self._hashes.take(ids.view(np.int64), mode="clip"),
            ids,
        )

    def codes(self, ids: np.ndarray) -> np.ndarray:
        """Map word ids to small integer codes, one per distinct id."""
        codes = ids.astype(np.int64)
        uncommon_indices = np.flatnonzero(ids >= len(self._hashes))
        codes[uncommon_indices] = (
            len(self._hashes) + pd.factorize(codes[uncommon_indices])[0]
        )
        return codes

    def _planes(
        self, ranks: np.ndarray, int_columns: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return byte-plane views of the bytes that ranks can occupy and of every byte of the integer columns."""
        rank_bytes = (len(self._hashes).bit_length() + 7) // 8
        columns = [
            *((col, rank_bytes) for col in ranks),
            *((col, col.itemsize) for col in int_columns),
        ]
        return [
            col.view(np.uint8)[byte :: col.itemsize]
            for col, width in columns
            for byte in range(width)
        ]

    def pack(
        self, records: Records, dtype: np.dtype, order: np.ndarray, offsets: np.ndarray
    ) -> list[bytes]:
        """Serialise the ``dtype`` fields of the records indexed by ``order``, one blob per ``offsets`` range."""
        n_words, int_fields, float_fields = _split(dtype)
        ids = records["ids"].take(order, axis=0)
        uncommon_indices = np.flatnonzero(ids >= len(self._hashes))
        hashes = ids.take(uncommon_indices)
        hash_offsets = np.searchsorted(uncommon_indices, offsets * n_words)
        ids.put(uncommon_indices, _UNCOMMON)
        int_columns = [
            records[name].astype(dtype[name], copy=False).take(order)
            for name in int_fields
        ]
        planes = np.stack(self._planes(ids.T.astype(_RANK, order="C"), int_columns))
        floats = np.column_stack(
            [
                np.empty((len(order), 0)),
                *(records[name].take(order) for name in float_fields),
            ]
        )
        codec, blobs = pa.Codec("zstd"), []
        for (start, stop), (hash_start, hash_stop) in zip(
            pairwise(offsets.tolist()), pairwise(hash_offsets.tolist())
        ):
            data = b"".join(
                [
                    planes[:, start:stop].ravel(),
                    floats[start:stop].ravel(),
                    hashes[hash_start:hash_stop],
                ]
            )
            blobs.append(
                len(data).to_bytes(_SIZE_BYTES) + codec.compress(data, asbytes=True)
            )
        return blobs

    def unpack(self, blobs: list[bytes], sizes: list[int], dtype: np.dtype) -> Records:
        """Deserialise blobs into records. ``sizes`` gives the number of records in each blob."""
        (n_words, int_fields, float_fields), codec, count = (
            _split(dtype),
            pa.Codec("zstd"),
            sum(sizes),
        )
        ranks = np.zeros((n_words, count), _RANK)
        records = {name: np.empty(count, dtype[name]) for name in int_fields}
        targets = self._planes(ranks, list(records.values()))
        planes = np.empty((len(targets), count), np.uint8)
        floats = []
        hashes = []
        for blob, size, end in zip(blobs, sizes, accumulate(sizes)):
            data = np.frombuffer(
                codec.decompress(
                    blob[_SIZE_BYTES:], int.from_bytes(blob[:_SIZE_BYTES])
                ),
                np.uint8,
            )
            start = size * len(planes)
            stop = size * (len(planes) + 8 * len(float_fields))
            planes[:, end - size : end] = data[:start].reshape(len(planes), size)
            floats.append(data[start:stop].tobytes())
            hashes.append(data[stop:].tobytes())
        for target, plane in zip(targets, planes):
            target[:] = plane
        ids = ranks.T.astype(np.uint64, order="C")
        ids.put(
            np.flatnonzero(ranks.T == _UNCOMMON),
            np.frombuffer(b"".join(hashes), np.uint64),
        )
        records |= dict(
            zip(
                float_fields,
                np.frombuffer(b"".join(floats)).reshape(count, len(float_fields)).T,
            )
        )
        return records | {"ids": ids}
