"""Linear algebra on DataFrames: sparse matrices in COO format (``i``, ``j``, ``entry``), tall ones as row vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from fitloom.operators.joins import fits_broadcast, lookup
from fitloom.operators.moments import normalise_signs
from fitloom.runtime.batches import apply_matrix_udf, reduce_batches, to_numpy
from fitloom.runtime.frames import ColumnOrName, column
from fitloom.runtime.storage import pin

ENTRIES_PER_TILE = 1000


def from_entries(
    df: DataFrame, row: ColumnOrName, col: ColumnOrName, value: ColumnOrName
) -> DataFrame:
    """Build a sparse matrix, summing values with duplicate coordinates."""
    return df.groupBy(column(row).alias("i"), column(col).alias("j")).agg(
        F.sum(column(value)).alias("entry")
    )


def transpose(matrix: DataFrame) -> DataFrame:
    """Return the transpose of a sparse matrix."""
    return matrix.selectExpr("j AS i", "i AS j", "entry")


def add(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two sparse matrices element-wise."""
    return from_entries(left.unionByName(right), "i", "j", "entry")


def diagonal(matrix: DataFrame) -> DataFrame:
    """Return the entries on the main diagonal."""
    return matrix.filter("i = j")


def trace(matrix: DataFrame) -> float:
    """Return the sum of the diagonal entries."""
    return diagonal(matrix).agg(F.sum("entry")).collect()[0][0] or 0.0


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices, producing an entry wherever row ``i`` and column ``j`` share an inner index.

    An inner index with many entries on both sides yields a large outer product. To limit skew, it is split into
    tiles with separate join keys, so no task computes more than about ``ENTRIES_PER_TILE`` squared of its terms.
    """
    a, b = left.selectExpr("i", "j AS k", "entry AS a"), right.selectExpr(
        "i AS k", "j", "entry AS b"
    )
    inner_indices = a.selectExpr("k", "1 AS in_a", "0 AS in_b").union(
        b.selectExpr("k", "0", "1")
    )
    tile_counts = [
        ceil(F.sum(side) / ENTRIES_PER_TILE).alias(name)
        for side, name in (("in_a", "rows"), ("in_b", "cols"))
    ]
    hot_keys = pin(
        inner_indices.groupBy("k").agg(*tile_counts).filter("rows * cols > 1")
    )
    join_keys = ["k"]
    if not hot_keys.isEmpty():
        can_broadcast = fits_broadcast(hot_keys)
        a, b = (
            lookup(side, hot_keys, "k", small=can_broadcast).fillna(1, ["rows", "cols"])
            for side in (a, b)
        )
        a = a.selectExpr(
            "i",
            "k",
            "a",
            "pmod(xxhash64(i), rows) AS row",
            "explode(sequence(0L, cols - 1)) AS col",
        )
        b = b.selectExpr(
            "j",
            "k",
            "b",
            "pmod(xxhash64(j), cols) AS col",
            "explode(sequence(0L, rows - 1)) AS row",
        )
        join_keys += ["row", "col"]
    return from_entries(
        a.join(b.hint("shuffle_hash"), join_keys), "i", "j", F.col("a") * F.col("b")
    )


@dataclass(frozen=True)
class TallFactors:
    """Driver-side factors of ``X = Q R`` and ``X = U diag(singular_values) right_vectors`` for a tall matrix ``X``."""

    n_rows: int
    r: np.ndarray
    singular_values: np.ndarray
    right_vectors: np.ndarray

    @property
    def has_full_rank(self) -> bool:
        n_rows, n_cols = self.r.shape
        tolerance = (
            self.singular_values[0]
            * np.finfo(float).eps
            * max(n_cols, np.sqrt(self.n_rows))
            * 8
        )
        return n_rows == n_cols and self.singular_values[-1] > tolerance

    def tall_rows(self, vector: ColumnOrName) -> Column:
        """Compute each vector's row of ``q`` and ``u`` and its maximum absolute reconstruction ``error``."""

        def compute_factors(rows: np.ndarray) -> dict:
            q = np.linalg.solve(self.r.T, rows.T).T
            u = rows @ self.right_vectors.T / self.singular_values
            errors = np.maximum(
                np.abs(q @ self.r - rows),
                np.abs(u * self.singular_values @ self.right_vectors - rows),
            )
            return {"q": q, "u": u, "error": errors.max(axis=1)}

        return apply_matrix_udf(
            compute_factors, "q array<double>, u array<double>, error double", vector
        )


def factorise(df: DataFrame, vector: ColumnOrName) -> TallFactors | None:
    """Compute the QR and singular value decompositions in one pass, or return ``None`` if ``df`` is empty.

    Uses tall-skinny QR (TSQR; Demmel et al., 2012): each batch is reduced to its R factor and the factors are merged
    pairwise. Unlike forming the Gram matrix, this avoids squaring the condition number.
    """
    summary = reduce_batches(
        df.select(column(vector)).toDF("vector"),
        lambda batch: (
            batch.num_rows,
            np.linalg.qr(to_numpy(batch[0], float), mode="r"),
        ),
        lambda a, b: (a[0] + b[0], np.linalg.qr(np.vstack([a[1], b[1]]), mode="r")),
    )
    if summary is None:
        return None
    n_rows, r = summary
    r = np.triu(r * np.where(np.diag(r) < 0, -1.0, 1.0)[:, None])
    _, singular_values, right_vectors = np.linalg.svd(r, full_matrices=False)
    return TallFactors(n_rows, r, singular_values, normalise_signs(right_vectors))
