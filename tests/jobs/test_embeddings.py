import numpy as np
import pandas as pd
import pytest

from fitloom.plans.embeddings.vectors import embedding_factorization
from tests.comparing import assert_close, to_matrix


@pytest.mark.job("embedding_factorization")
def test_svd_and_qr_factors_match_numpy(outcome, table, out):
    vectors = table("embeddings").dropna(subset="embedding")
    vectors = vectors[
        [
            len(vector) == 64 and np.isfinite(vector).all()
            for vector in vectors.embedding
        ]
    ]
    matrix = to_matrix(vectors.embedding)
    factors = outcome("component")
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    r_factor = np.linalg.qr(matrix, mode="r")
    assert_close(factors.singular_value, singular_values)
    assert_close(
        factors.right_vector,
        [row * np.sign(row[np.abs(row).argmax()]) for row in right_vectors],
    )
    assert_close(factors.r_row, r_factor * np.sign(np.diag(r_factor))[:, None])
    assert not np.tril(to_matrix(factors.r_row), -1).any()

    tall_factors = pd.read_parquet(f"{out}/tall_factors").sort_values("vec_id")
    assert tall_factors.vec_id.tolist() == vectors.vec_id.tolist()
    assert_close(to_matrix(tall_factors.q) @ to_matrix(factors.r_row), matrix)
    assert_close(
        to_matrix(tall_factors.u) * singular_values @ to_matrix(factors.right_vector),
        matrix,
    )
    for basis in (to_matrix(tall_factors.q), to_matrix(tall_factors.u)):
        assert_close(basis.T @ basis, np.eye(64))


@pytest.mark.parametrize("n_rows", [0, 63, 200])
def test_rank_deficient_input_returns_no_factors(spark, frame, tmp_path, n_rows):
    vectors = np.random.default_rng(0).normal(size=(n_rows, 64)).astype(np.float32)
    vectors[:, 63] = 2 * vectors[:, 5]
    df = frame(
        zip(range(n_rows), vectors, [0] * n_rows),
        "vec_id bigint, embedding array<float>, label int",
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_factorization(spark, str(tmp_path)).collect() == []
