"""A mergeable sketch of a column's values that is independent of row order and partitioning."""

from dataclasses import dataclass

import numpy as np

MAX_CELLS = 2048


def _to_sortable_bits(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.int64)
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)


@dataclass(frozen=True)
class ValueSketch:
    """The count, minimum and maximum of each non-empty bucket of a logarithmic histogram, in ascending order.

    A bucket holds the doubles that differ only in their lowest ``shift`` bits. The sketch uses the finest resolution
    that needs at most ``MAX_CELLS`` buckets (Epicoco et al., 2020), so a low-cardinality column is represented
    exactly, including its rare values.
    """

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray
    shift: int = 0

    @classmethod
    def of(cls, values: np.ndarray) -> "ValueSketch":
        distinct, counts = np.unique(values, return_counts=True)
        distinct = distinct.astype(float) + 0.0
        return cls(distinct, distinct, counts)._coarsened()

    def __add__(self, other: "ValueSketch") -> "ValueSketch":
        order = np.argsort(np.concatenate([self.lows, other.lows]), kind="stable")
        merged = (
            np.concatenate([getattr(self, name), getattr(other, name)])
            for name in ("lows", "highs", "counts")
        )
        return ValueSketch(
            *(values[order] for values in merged), max(self.shift, other.shift)
        )._coarsened()

    def _coarsened(self) -> "ValueSketch":
        bits = _to_sortable_bits(self.lows)
        shift = self.shift
        differing_bits = (bits[1:] ^ bits[:-1]).view(np.uint64)
        if len(bits) > MAX_CELLS:
            shift = max(
                shift,
                int(np.partition(differing_bits, -MAX_CELLS)[-MAX_CELLS]).bit_length(),
            )
        starts = np.flatnonzero(np.append(True, differing_bits >> np.uint64(shift) > 0))
        highs = np.maximum.reduceat(self.highs, starts)
        counts = np.add.reduceat(self.counts, starts)
        return ValueSketch(self.lows[starts], highs, counts, shift)
