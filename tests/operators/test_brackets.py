import numpy as np
import pytest

from fitloom.operators import summaries


@pytest.mark.parametrize(
    ("q", "deviations", "n_rankings"), [(0.5, 5, 1), (0, 5, 1), (1, 5, 1), (0.5, 0, 2)]
)
def test_quantile_is_exact_inside_or_outside_estimated_bounds(
    frame, monkeypatch, q, deviations, n_rankings
):
    values = np.random.default_rng(0).normal(size=(12_000, 4))
    values[:, 0] = values[:, 0].round()
    df = frame(values.tolist(), "a double, b double, c double, d double")
    calls = []
    original_ranked_quantiles = summaries._ranked_quantiles
    monkeypatch.setattr(
        summaries,
        "_ranked_quantiles",
        lambda *args: calls.append(args) or original_ranked_quantiles(*args),
    )
    monkeypatch.setattr(summaries, "_BRACKET_DEVIATIONS", deviations)
    quantiles = summaries.column_quantile(df, df.columns, q)
    assert list(quantiles.values()) == pytest.approx(
        np.quantile(values, q, axis=0), rel=1e-12
    )
    assert len(calls) == n_rankings
