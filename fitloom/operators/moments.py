"""Count, mean and scatter matrix of a vector column: the sufficient statistics for least squares and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.runtime.batches import add, reduce_batches, to_numpy
from fitloom.runtime.frames import ColumnOrName, SizeLimitError, column

MAX_MOMENT_VALUES = 64_000_000


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (sum of outer products of the centred rows). Merge two instances with ``+``."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        """Compute the moments of ``rows``, shifting by the first row so constant columns have exactly zero scatter."""
        if rows.shape[1] ** 2 > MAX_MOMENT_VALUES:
            raise SizeLimitError(
                f"Vectors of {rows.shape[1]:,} values are too wide for a dense scatter matrix."
            )
        offsets = rows - rows[0]
        mean_offset = offsets.mean(axis=0)
        offsets -= mean_offset
        return cls(len(rows), rows[0] + mean_offset, offsets.T @ offsets)

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * (other.count / count))
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )

    def covariance(self, ddof: int = 1) -> np.ndarray:
        """Return the covariance matrix, ``scatter / (count - ddof)``."""
        return self.scatter / (self.count - ddof)

    def gram(self) -> np.ndarray:
        """Return the Gram matrix, the sum of outer products of the uncentred rows."""
        return self.scatter + self.count * np.outer(self.mean, self.mean)

    def scales(self) -> np.ndarray:
        """Return each column's population standard deviation, or 1 for constant columns."""
        std = np.sqrt(np.diag(self.scatter) / self.count)
        return np.where(std > 0, std, 1.0)

    def of_columns(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at ``indices``."""
        return Moments(
            self.count, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    def rescaled(self, shift: np.ndarray, scale: np.ndarray) -> "Moments":
        """Return the moments of ``(row - shift) / scale``."""
        return Moments(
            self.count,
            (self.mean - shift) / scale,
            self.scatter / np.outer(scale, scale),
        )


def vector_moments(df: DataFrame, vector: ColumnOrName) -> Moments | None:
    """Compute the moments of an array column in one pass without shuffling rows; return ``None`` if ``df`` is empty."""
    return reduce_batches(
        df.select(column(vector)).toDF("vector"),
        lambda batch: Moments.of(to_numpy(batch[0], float)),
    )


def grouped_moments(
    df: DataFrame, vector: ColumnOrName, group: ColumnOrName
) -> dict[object, Moments]:
    """Compute per-group moments in one pass for a low-cardinality ``group`` column, such as a class or fold."""

    def check_size_limit(n_groups: int, n_cols: int) -> None:
        if n_groups * max(n_cols * n_cols, 1000) > MAX_MOMENT_VALUES:
            raise SizeLimitError(
                f"Too many groups for moments of vectors of {n_cols} values."
            )

    def summarise(batch: pa.RecordBatch) -> dict:
        rows = to_numpy(batch[0], float)
        groups = batch[1].dictionary_encode(null_encoding="encode")
        check_size_limit(len(groups.dictionary), rows.shape[1])
        codes = to_numpy(groups.indices)
        return {
            name: Moments.of(rows[codes == code])
            for code, name in enumerate(groups.dictionary.to_pylist())
        }

    def merge(left: dict, right: dict) -> dict:
        check_size_limit(
            len(left.keys() | right.keys()), len(next(iter(left.values())).mean)
        )
        return add(left, right)

    return (
        reduce_batches(
            df.select(column(vector), column(group)).toDF("vector", "group"),
            summarise,
            merge,
        )
        or {}
    )


def moments_by_epoch(
    df: DataFrame, vector: ColumnOrName, batch_ids: ColumnOrName
) -> dict[tuple[int, int], Moments]:
    """Compute moments per (epoch, batch) in one pass; ``batch_ids`` is an array of the row's batch ID in each epoch."""

    def summarise(batch: pa.RecordBatch) -> dict:
        rows = to_numpy(batch[0], float)
        epochs = enumerate(to_numpy(batch[1]).T)
        return {
            (epoch, n): Moments.of(rows[ids == n])
            for epoch, ids in epochs
            for n in set(ids.tolist())
        }

    return (
        reduce_batches(
            df.select(column(vector), column(batch_ids)).toDF("vector", "batches"),
            summarise,
        )
        or {}
    )


def normalise_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip row signs so that the largest-magnitude entry of each row is positive."""
    largest = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return vectors * np.where(largest < 0, -1.0, 1.0)


def eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the corresponding unit eigenvectors as sign-normalised rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1], normalise_signs(eigenvectors.T[::-1])
