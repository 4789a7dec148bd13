"""Vectorized word hashing and hash lookups for operations that process every token in a corpus."""

import numpy as np
import pandas as pd
import xxhash

from fitloom.llm.blocks import HASH_SEED

# XXH64 primes (Collet, 2014). XXH64 uses a different code path for inputs of one full stripe or more.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32
_MIN_SLOT_BITS = 17
_COLLISION_MARKER = np.int32(-(2**31))


def _rotate_and_multiply(
    values: np.ndarray, bits: int, factor: np.uint64
) -> np.ndarray:
    """Rotate ``values`` left by ``bits`` and multiply by ``factor``, in place."""
    wrapped_bits = values >> (64 - bits)
    values <<= bits
    values |= wrapped_bits
    values *= factor
    return values


def _hash_short(lanes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash equal-length spans shorter than one stripe. ``lanes`` holds the eight bytes starting at each byte offset."""
    state = np.full(len(starts), _P5 + (HASH_SEED + size))
    for offset in range(0, size - 7, 8):
        state = (
            _rotate_and_multiply(
                state ^ _rotate_and_multiply(lanes[offset:][starts] * _P2, 31, _P1),
                27,
                _P1,
            )
            + _P4
        )
    tail = lanes[size - size % 8 :][starts]
    if size & 4:
        state = _rotate_and_multiply(state ^ (tail & 0xFFFFFFFF) * _P1, 23, _P2) + _P3
        tail = tail >> 32
    for _ in range(size % 4):
        state = _rotate_and_multiply(state ^ (tail & 0xFF) * _P5, 11, _P1)
        tail = tail >> 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans of ``data``, matching ``hash_strings``. Only long spans need an individual xxhash call."""
    lanes = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    buckets = np.minimum(sizes, _STRIPE_BYTES).astype(np.uint8)
    hashes = np.empty(len(starts), np.uint64)
    order = buckets.argsort(kind="stable")
    *short, long = np.split(
        order,
        buckets.take(order).searchsorted(
            np.arange(1, _STRIPE_BYTES + 1, dtype=np.uint8)
        ),
    )
    for size, span_indices in enumerate(short):
        if len(span_indices):
            hashes[span_indices] = _hash_short(lanes, starts.take(span_indices), size)
    hashes[long] = [
        xxhash.xxh64_intdigest(data[pos : pos + n], HASH_SEED)
        for pos, n in zip(starts[long], sizes[long])
    ]
    return hashes


class KeyIndex:
    """A hash index from distinct 64-bit keys to positions. Most lookups take two array reads, far faster than probing."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys.view(np.uint64)
        slot_bits = max(len(keys).bit_length() + 2, _MIN_SLOT_BITS)
        self._shift = 64 - slot_bits
        self._places = np.zeros(1 << slot_bits, np.int32)
        slots = self._slots(self._keys)
        positions = np.arange(len(keys), dtype=np.int32)
        self._places[slots[::-1]] = positions[::-1]
        # On a collision the first key keeps the slot, as callers list frequent keys first. The rest use a pandas index.
        displaced = np.flatnonzero(self._places.take(slots) != positions)
        self._places[slots.take(displaced)] |= _COLLISION_MARKER
        self._displaced = pd.Index(self._keys.take(displaced))
        self._displaced_places = np.append(displaced, -1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys * _P1
        slots >>= self._shift
        return slots.view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not in the index."""
        if not len(self._keys):
            return np.full(len(keys), -1)
        keys = keys.view(np.uint64)
        entries = self._places.take(self._slots(keys), mode="wrap")
        positions = (entries & ~_COLLISION_MARKER).astype(np.intp)
        is_miss = self._keys.take(positions, mode="wrap") != keys
        positions |= -is_miss.view(np.int8)
        if len(collisions := np.flatnonzero(is_miss & (entries < 0))):
            positions[collisions] = self._displaced_places.take(
                self._displaced.get_indexer(keys[collisions])
            )
        return positions
