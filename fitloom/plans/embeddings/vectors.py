"""Geometry, activations, losses and factorisations of the vectors in the ``embeddings`` table."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, avg, col, count, exists, transform

from fitloom.functions import activations, losses, vectors
from fitloom.functions.arrays import is_complete, total
from fitloom.operators.columns import explode_cases
from fitloom.operators.joins import lookup
from fitloom.operators.matrices import factorise
from fitloom.operators.moments import vector_moments
from fitloom.operators.neighbours import nearest_neighbours
from fitloom.operators.sequences import blend_with_next
from fitloom.operators.summaries import mean_vectors
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.storage import pin
from fitloom.sources.tables import read_table

KEY = "vec_id"
WIDTH = 64


def read_vectors(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read complete, finite embeddings as ``vec_id``, ``label`` and a double-precision ``vector``."""
    valid_df = read_table(spark, data_dir, "embeddings", spread).filter(
        is_complete("embedding", WIDTH)
    )
    return valid_df.select(
        KEY, "label", col("embedding").cast("array<double>").alias("vector")
    )


@job
def embedding_geometry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each vector's norms, and its angle, projection and kernel similarities relative to its class centroid."""
    lengths = read_table(spark, data_dir, "embeddings").select(
        KEY, array_size("embedding").alias("length")
    )
    wrong_length_df = lengths.filter(~col("length").eqNullSafe(WIDTH))
    Outputs(spark, output_dir, "embedding_geometry").write(wrong_length=wrong_length_df)
    labelled_df = read_vectors(spark, data_dir, spread=True).dropna(subset="label")
    vector_cols = "vector", "mean"
    return lookup(
        labelled_df, pin(mean_vectors(labelled_df, "vector", WIDTH, "label")), "label"
    ).select(
        KEY,
        vectors.l1_norm("vector").alias("l1_norm"),
        vectors.l2_norm("vector").alias("l2_norm"),
        vectors.dot(*vector_cols).alias("dot"),
        vectors.angle(*vector_cols).alias("angle"),
        vectors.project(*vector_cols).alias("projection"),
        vectors.polynomial_kernel(*vector_cols, degree=3).alias("poly_kernel"),
        vectors.rbf_kernel(*vector_cols, gamma=0.3).alias("rbf_kernel"),
        vectors.sigmoid_kernel(*vector_cols, gamma=0.001).alias("sigmoid_kernel"),
    )


@job
def embedding_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the standard activation functions to every vector."""
    cases = {
        name: {"activated": activations.activate("vector", name)}
        for name in activations.ACTIVATIONS
    }
    activations_df = explode_cases(
        read_vectors(spark, data_dir, spread=True), "activation", cases
    )
    return activations_df.select(KEY, "activation", "activated")


@job
def embedding_blends(spark: SparkSession, data_dir: str, steps: int = 4) -> DataFrame:
    """Linearly interpolate between each vector and the next one in its class, in equal steps."""
    return blend_with_next(
        read_vectors(spark, data_dir).dropna(subset="label"),
        KEY,
        "vector",
        steps,
        "label",
    )


@job
def embedding_losses(
    spark: SparkSession, data_dir: str, n_classes: int = 10, activity: float = 0.1
) -> DataFrame:
    """Compute margin, hinge, latent and sparsity losses per class.

    A vector's first ``n_classes`` elements are class scores or latent means; the next ``n_classes`` are log variances.
    """
    scores = F.slice("vector", 1, n_classes)
    log_variances = F.slice("vector", n_classes + 1, n_classes)
    labelled_df = read_vectors(spark, data_dir).filter(
        col("label").between(0, n_classes - 1)
    )
    labelled_df = labelled_df.withColumn(
        "presences", activations.activate(scores, "sigmoid")
    )
    mean_activations = array(
        *(avg(col("presences")[unit]) for unit in range(n_classes))
    )
    return labelled_df.groupBy("label").agg(
        count("*").alias("n"),
        avg(losses.margin_loss("label", "presences")).alias("margin_loss"),
        avg(losses.multiclass_hinge("label", scores)).alias("hinge_loss"),
        avg(losses.gaussian_kl_divergence(scores, log_variances)).alias("latent_loss"),
        total(
            transform(
                mean_activations, lambda q: losses.bernoulli_kl_divergence(activity, q)
            )
        ).alias("sparsity_loss"),
    )


@job
def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 8, recall: float = 1.0
) -> DataFrame:
    """Find each nonzero vector's ``k`` nearest neighbours by cosine similarity.

    The search is exact by default; a ``recall`` below 1 uses a faster, approximate search.
    """
    nonzero_df = read_vectors(spark, data_dir).filter(
        exists("vector", lambda x: x != 0)
    )
    neighbours = nearest_neighbours(
        nonzero_df, None, KEY, "vector", k, "cosine", recall
    )
    return neighbours.selectExpr(
        f"query_id AS {KEY}", "rank_no", "neighbour_id", "1 - distance AS cosine"
    )


@job
def embedding_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram and covariance matrices of the vectors, with one row per pair of dimensions."""
    rows = []
    if moments := vector_moments(read_vectors(spark, data_dir), "vector"):
        n, gram = moments.count, moments.gram()
        rows = [
            (i, j, n, gram[i, j], value / (n - 1) if n > 1 else None)
            for (i, j), value in np.ndenumerate(moments.scatter)
        ]
    return create_local_dataframe(
        spark, rows, "i int, j int, n bigint, gram double, covariance double"
    )


@job
def embedding_factorization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the SVD and QR decompositions of the embedding matrix, returning no rows if it is rank-deficient.

    The tall factors are written as a table keyed by ``vec_id``. The job raises ``ArithmeticError`` if the
    reconstruction error exceeds the tolerance.
    """
    embeddings = read_vectors(spark, data_dir)
    rows = []
    factors = factorise(embeddings, "vector")
    if factors and factors.has_full_rank:
        factors_df = embeddings.select(
            KEY, factors.tall_rows("vector").alias("factors")
        ).select(KEY, "factors.*")
        factors_df = Outputs(spark, output_dir, "embedding_factorization").keep(
            "tall_factors", factors_df
        )
        if (
            error := factors_df.agg(F.max("error")).collect()[0][0]
        ) > 1e-9 * factors.singular_values[0]:
            raise ArithmeticError(
                f"The factors multiply back with an error of {error}."
            )
        rows = zip(
            range(WIDTH), factors.singular_values, factors.right_vectors, factors.r
        )
    return create_local_dataframe(
        spark,
        rows,
        "component int, singular_value double, right_vector array<double>, r_row array<double>",
    )
