"""Document fingerprints based on closed syncmers (Edgar, 2021), with positional matching.

A k-mer of a text's UTF-8 bytes is an anchor if its smallest s-mer is in the first or last position. Selection depends
only on the k-mer, so a passage has the same anchors regardless of context, and anchors are never more than
``k - s`` bytes apart. A fingerprint is the Base64-encoded sequence of anchors, each stored as a 32-bit hash and the gap
from the previous anchor. All operations are row-wise and require no shuffle.
"""

import base64
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from fitloom.llm import blocks
from fitloom.runtime.frames import ColumnOrName
from fitloom.runtime.noise import random_bits

_RECORD_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
# Odd multiplier for Fibonacci hashing, used to order the s-mers pseudorandomly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class _Anchors:
    """Ordered anchors for a batch of texts. Every text has at least one anchor."""

    hashes: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def decode(cls, fingerprints: pa.Array) -> "_Anchors":
        decoded = [base64.b64decode(value) for value in fingerprints.to_pylist()]
        records = np.frombuffer(b"".join(decoded), _RECORD_DTYPE)
        offsets = blocks.sizes_to_offsets(
            [len(value) // _RECORD_DTYPE.itemsize for value in decoded]
        )
        gap_cumsum = blocks.sizes_to_offsets(records["gap"])
        return cls(
            records["hash"],
            gap_cumsum[1:] - np.repeat(gap_cumsum[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def encode(self) -> pa.Array:
        records = np.empty(len(self.hashes), _RECORD_DTYPE)
        row_starts = self.offsets[:-1]
        records["hash"], records["gap"] = self.hashes, np.diff(
            self.positions, prepend=0
        )
        records["gap"][row_starts] = self.positions[row_starts]
        data = records.tobytes()
        byte_offsets = (self.offsets * _RECORD_DTYPE.itemsize).tolist()
        return pa.array(
            [
                base64.b64encode(data[start:stop])
                for start, stop in pairwise(byte_offsets)
            ],
            pa.string(),
        )

    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        keys = blocks.parent_indices(self.offsets) << 32 | self.hashes
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    def chains(self, other: "_Anchors") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first index, last index and shift of each anchor run that matches ``other`` at a constant shift.

        Within a row, the n-th occurrence of a hash is paired with its n-th occurrence in the other text, so repetitive
        texts add no extra cost. A run may consist of a single anchor, since a short passage has only one.
        """
        (keys, order), (other_keys, other_order) = self._sorted(), other._sorted()
        candidates = np.searchsorted(other_keys, keys) + blocks.local_indices(
            blocks.run_offsets(keys)
        )
        has_match = (
            np.append(other_keys, -1)[np.minimum(candidates, len(other_keys))] == keys
        )
        other_idx = np.full(len(keys), -1)
        other_idx[order[has_match]] = other_order[candidates[has_match]]
        matched = np.flatnonzero(other_idx >= 0)
        shifts = other.positions[other_idx[matched]] - self.positions[matched]
        rows = blocks.parent_indices(self.offsets)[matched]
        is_boundary = np.diff(
            [matched - np.arange(len(matched)), shifts, rows], prepend=0
        ).any(axis=0)
        run_offsets = blocks.run_offsets(np.cumsum(is_boundary))
        first_idx = run_offsets[:-1]
        last_idx = run_offsets[1:] - 1
        return matched[first_idx], matched[last_idx], shifts[first_idx]

    def likeness(self, other: "_Anchors") -> pa.Array:
        first_idx, last_idx, _ = self.chains(other)
        n_matches = blocks.segment_sums(
            last_idx + 1 - first_idx, np.searchsorted(first_idx, self.offsets)
        )
        return pa.array(
            2
            * n_matches
            / np.maximum(np.diff(self.offsets) + np.diff(other.offsets), 1)
        )


@dataclass(frozen=True)
class ClosedSyncmers:
    """A fingerprinting scheme that selects about ``2 / (k - s + 1)`` of all positions as anchors.

    Texts that share a passage of ``2 * k - s - 1`` bytes (33 by default) always match. Sharing ``k`` bytes may suffice.

    Null text is treated as empty. A text too short to contain an anchor is represented by its full-text hash, so it
    matches only exact duplicates. Identical texts have identical fingerprints.
    """

    k: int = 20
    s: int = 6

    def __post_init__(self):
        if not (1 <= self.s <= 8 and self.s < self.k <= 255):
            raise ValueError(
                "s must be 1 to 8 bytes, and k longer than s and at most 255."
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of each full text."""
        return blocks.apply_blocks(
            lambda texts: self._anchors(texts).encode(),
            "string",
            text,
            limit=_BLOCK_BYTES,
        )

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return the fraction (0 to 1) of two fingerprints' anchors that match positionally, or 0 if either is null."""
        return blocks.apply_blocks(
            lambda a, b: _decode_anchors(a).likeness(_decode_anchors(b)),
            "double",
            left,
            right,
        )

    def shared_spans(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return the matching spans of two fingerprints: each chain's start in both texts and its length, in bytes.

        Identical texts too short to contain an anchor produce a single span of ``k`` bytes at offset 0.
        """

        def find_spans(
            left_fingerprints: pa.Array, right_fingerprints: pa.Array
        ) -> pa.Array:
            left_anchors = _decode_anchors(left_fingerprints)
            first_idx, last_idx, shifts = left_anchors.chains(
                _decode_anchors(right_fingerprints)
            )
            starts = left_anchors.positions[first_idx]
            fields = [
                starts,
                starts + shifts,
                left_anchors.positions[last_idx] + self.k - starts,
            ]
            spans = pa.StructArray.from_arrays(
                fields, ["left_start", "right_start", "length"]
            )
            return blocks.to_list_array(
                spans, np.searchsorted(first_idx, left_anchors.offsets)
            )

        return_type = (
            "array<struct<left_start: bigint, right_start: bigint, length: bigint>>"
        )
        return blocks.apply_blocks(find_spans, return_type, left, right)

    def compare(self, text: ColumnOrName, **others: ColumnOrName) -> Column:
        """Fingerprint ``text`` and the other text columns, and compare it with each of them in a single step.

        Returns a struct with ``fingerprint`` and, for each keyword, that column's ``fingerprint`` and ``likeness``.
        """

        def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
            anchors = self._anchors(texts)
            results = [
                pa.StructArray.from_arrays(
                    [other.encode(), anchors.likeness(other)],
                    ["fingerprint", "likeness"],
                )
                for other in map(self._anchors, other_texts)
            ]
            return pa.StructArray.from_arrays([anchors.encode(), *results], field_names)

        field_names = ["fingerprint", *others]
        fields_ddl = "".join(
            f", `{name}`: struct<fingerprint: string, likeness: double>"
            for name in others
        )
        return_type = f"struct<fingerprint: string{fields_ddl}>"
        return blocks.apply_blocks(
            compare_batch, return_type, text, *others.values(), limit=_BLOCK_BYTES
        )

    def _anchors(self, texts: pa.Array) -> _Anchors:
        data, offsets = blocks.from_strings(texts)
        windows = np.ndarray(
            len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )
        smer_hashes = (
            _leading_bytes(windows, self.s) * _HASH_MULTIPLIER >> np.uint64(32)
        ).astype(np.uint32)
        minima = blocks.sliding_minimum(smer_hashes, self.k - self.s + 1)
        starts = np.flatnonzero(
            (smer_hashes[: len(minima)] == minima)
            | (smer_hashes[self.k - self.s :] == minima)
        )
        rows = blocks.parent_indices(np.searchsorted(starts, offsets))
        in_bounds = starts + self.k <= offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        hashes = np.zeros(len(starts), np.uint64)
        for byte_offset in range(0, self.k, 8):
            hashes = random_bits(
                hashes,
                _leading_bytes(windows[starts + byte_offset], self.k - byte_offset),
            )

        counts = np.bincount(rows, minlength=len(texts))
        short_rows = np.flatnonzero(counts == 0)
        insert_at = blocks.sizes_to_offsets(counts)[short_rows]
        hashes = np.insert(
            hashes,
            insert_at,
            blocks.hash_strings(blocks.to_string_array(data, offsets).take(short_rows)),
        )
        positions = np.insert(starts - offsets[rows], insert_at, 0)
        return _Anchors(
            hashes.astype(np.uint32),
            positions,
            blocks.sizes_to_offsets(np.maximum(counts, 1)),
        )


def _leading_bytes(windows: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the first ``n_bytes`` of each little-endian 8-byte window."""
    return windows & np.uint64((1 << 8 * min(n_bytes, 8)) - 1)


def _decode_anchors(fingerprints: pa.Array) -> _Anchors:
    return _Anchors.decode(fingerprints.fill_null(""))
