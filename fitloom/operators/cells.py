"""Spatial partitioning of a vector space into cells with roughly equal row counts.

Cells are fitted on a bounded sample collected to the driver. If that sample supports too few cells, they are refined
on the executors using a larger one.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.sampling import sample_rows
from fitloom.runtime.batches import (
    PICKLED_SCHEMA,
    iter_groups,
    map_batches,
    map_groups,
    to_pickled_row,
    to_numpy,
    unpickle_payloads,
)
from fitloom.runtime.frames import column

MAX_SAMPLE_ROWS = 1 << 20
MAX_SAMPLE_VALUES = 1 << 25
MAX_BOXES = 1 << 22
SAMPLES_PER_CELL = 32
FITTING_PASSES = 8
_DISTANCES_PER_BATCH = 4_000_000

Unpack = Callable[[pa.Array], np.ndarray]


def sample_vectors(
    df: DataFrame, key, vector_col: str, size: int, seed=DEFAULT_SEED, n_rows=None
) -> np.ndarray:
    """Collect a random sample of ``size`` vectors as a matrix, or all vectors if there are fewer."""
    sample = (
        sample_rows(df, key, size, seed, n_rows).select(column(vector_col)).toArrow()
    )
    if not sample.num_rows:
        raise ValueError("There are no rows to learn from.")
    return to_numpy(sample[0], float)


def max_cells(n_dims: int) -> int:
    """Return the maximum number of cells that a driver-side sample of ``n_dims``-dimensional vectors supports."""
    return max(
        2, min(MAX_SAMPLE_ROWS, MAX_SAMPLE_VALUES // max(n_dims, 1)) // SAMPLES_PER_CELL
    )


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``a`` and ``b``.

    Results are exact for integer-valued inputs and subject to rounding error otherwise.
    """
    result = a @ (-2 * b.T)
    result += np.einsum("ij,ij->i", a, a)[:, None]
    result += np.einsum("ij,ij->i", b, b)
    return np.maximum(result, 0, out=result)


@dataclass(frozen=True)
class Boxes:
    """K-d tree cells, split recursively on the highest-variance axis. Node ``n`` has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> "Boxes":
        n_leaves = 1 << (n_cells - 1).bit_length()
        axes = np.zeros(n_leaves, dtype=np.int32)
        thresholds = np.full(n_leaves, np.inf)
        points_by_node = {1: sample}
        for node in range(1, n_leaves):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                values = points[:, axes[node]]
                below_max = values[values < values.max()]
                thresholds[node] = (
                    min(np.median(values), below_max.max())
                    if len(below_max)
                    else np.inf
                )
            is_above = points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(axes, thresholds)

    def refined(self, sample: DataFrame, unpack: Unpack, n_cells: int) -> "Boxes":
        """Subdivide each box by fitting a subtree on the executors. ``sample`` must have a single column."""
        depth = (n_cells - 1).bit_length() - (len(self) - 1).bit_length()

        def assign_boxes(batch: pa.RecordBatch):
            yield {"box": self.home(unpack(batch[0])), "point": batch[0]}

        def fit_subtrees(table: pa.Table, starts: np.ndarray):
            for group in iter_groups(table, starts):
                subtree = Boxes.fit(unpack(group["point"]), 1 << depth)
                yield {
                    "box": group["box"][:1],
                    "axes": subtree.axes[None],
                    "thresholds": subtree.thresholds[None],
                }

        assigned = map_batches(
            sample, assign_boxes, f"box int, point {sample.dtypes[0][1]}"
        )
        subtrees = map_groups(
            assigned,
            ["box"],
            [],
            fit_subtrees,
            "box int, axes array<int>, thresholds array<double>",
        ).toArrow()
        padding = (len(self) << depth) - len(self)
        tree = Boxes(
            np.pad(self.axes, (0, padding)),
            np.pad(self.thresholds, (0, padding), constant_values=np.inf),
        )
        roots = to_numpy(subtrees["box"], int)[:, None] + len(self)
        for name, values in vars(tree).items():
            subtree_values = to_numpy(subtrees[name])
            for level_start in (1 << level for level in range(depth)):
                values[roots * level_start + np.arange(level_start)] = subtree_values[
                    :, level_start : 2 * level_start
                ]
        return tree

    def __len__(self) -> int:
        return len(self.axes)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + (
                points[rows, self.axes[nodes]] > self.thresholds[nodes]
            )
        return nodes - len(self)

    def others_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and cell indices for all cells that may lie within each point's radius, excluding its own cell."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(len(self).bit_length() - 1):
            signed_distance = points[rows, self.axes[nodes]] - self.thresholds[nodes]
            children = 2 * nodes + (signed_distance > 0)
            crosses = np.abs(signed_distance) <= radii[rows] * (1 + 1e-12)
            rows = np.concatenate([rows, rows[crosses]])
            nodes = np.concatenate([children, children[crosses] ^ 1])
        return rows[len(points) :], nodes[len(points) :] - len(self)


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to a smaller dtype when it is lossless. For example, small pixel sums need a quarter of the memory."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (
            values.astype(dtype) for dtype in (np.uint16, np.int16, np.float32)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


@dataclass(frozen=True)
class Clusters:
    """Cells defined by k-means centroids, which fit high-dimensional data better than a k-d tree."""

    centres: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, passes: int = FITTING_PASSES
    ) -> "Clusters":
        clusters = cls(sample[:n_cells].copy())
        for _ in range(passes):
            assignments = clusters.home(sample)
            for cell in np.unique(assignments):
                clusters.centres[cell] = sample[assignments == cell].mean(axis=0)
        return clusters

    def refined(self, sample: DataFrame, unpack: Unpack) -> "Clusters":
        """Run one distributed k-means iteration. ``sample`` must have a single column.

        Partial sums are shuffled by cell, so the driver collects one sum per cell regardless of the number of tasks.
        """

        def compute_partial_sums(batch: pa.RecordBatch):
            points = unpack(batch[0])
            assignments = self.home(points)
            cells, counts = np.unique(assignments, return_counts=True)
            totals = np.add.reduceat(
                points[assignments.argsort(kind="stable")], counts.cumsum() - counts
            )
            yield {"cell": cells, "count": counts, "total": totals}

        def merge_sums(table: pa.Table, starts: np.ndarray):
            counts, totals = (
                np.add.reduceat(to_numpy(table[name]), starts)
                for name in ("count", "total")
            )
            yield to_pickled_row(
                (
                    to_numpy(table["cell"])[starts],
                    counts,
                    [*map(_downcast_lossless, totals)],
                )
            )

        partial_sums = map_batches(
            sample, compute_partial_sums, "cell int, count bigint, total array<double>"
        )
        centres = self.centres.copy()
        for cells, counts, totals in unpickle_payloads(
            [
                map_groups(
                    partial_sums, ["cell"], ["total"], merge_sums, PICKLED_SCHEMA
                ).toArrow()
            ]
        ):
            centres[cells] = np.array(totals, float) / counts[:, None]
        return Clusters(centres)

    def __len__(self) -> int:
        return len(self.centres)

    def _distances(self, points: np.ndarray):
        step = max(1, _DISTANCES_PER_BATCH // len(self))
        return (
            squared_distances(points[start : start + step], self.centres)
            for start in range(0, len(points), step)
        )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each point."""
        return np.concatenate(
            [distances.argmin(axis=1) for distances in self._distances(points)]
        )

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the ``k`` nearest centroids for each point, nearest first."""
        return np.vstack(
            [
                distances.argsort(kind="stable")[:, :k].copy()
                for distances in self._distances(points)
            ]
        )
