import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import assert_close, to_matrix


@pytest.fixture
def points(table):
    return table("shape_points").replace([np.inf, -np.inf], np.nan)


@pytest.fixture
def moons(points):
    return points[points["shape"] == "moons"].dropna(
        subset=["x1", "x2", "label"], ignore_index=True
    )


@pytest.fixture
def roll(points):
    return points[points["shape"] == "roll"].dropna(
        subset=["x1", "x2", "x3"], ignore_index=True
    )


def to_coordinates(df: pd.DataFrame) -> np.ndarray:
    return df[["x1", "x2", "x3"]].to_numpy()


def held_out_accuracy(scored: pd.DataFrame, prediction_col: str = "predicted") -> float:
    return (scored.label == scored[prediction_col])[scored.is_test].mean()


def assert_moments(values: np.ndarray, mean: float, variance: float) -> None:
    assert abs(values.mean() - mean) <= 5 * np.sqrt(variance / len(values)) + 1e-9
    assert (
        abs(values.var() - variance) <= 5 * variance * np.sqrt(2 / len(values)) + 1e-9
    )


@pytest.mark.job("synthetic_datasets")
def test_synthetic_datasets_match_generating_formulas(outcome):
    datasets = {
        kind: (*to_matrix(group.x).T, group.y.to_numpy())
        for kind, group in outcome("kind", "point_id").groupby("kind")
    }
    x, y = datasets["linear"]
    assert_moments(x, 1, 1 / 3)
    assert_moments(y - 4 - 3 * x, 0, 1)
    x, y = datasets["quadratic"]
    assert_moments(x, 0, 3)
    assert_moments(y - x * x / 2 - x - 2, 0, 1)
    x, y = datasets["signal"]
    assert_moments(x, 15, 75)
    assert_close(y, x * np.sin(x) / 3 + 2 * np.sin(5 * x))
    x1, x2, y = datasets["moons"]
    assert_moments(y, 0.5, 0.25)
    assert_moments(np.where(y, 1 - x1, x1), 0, 0.5 + 0.0225)
    assert_moments(np.where(y, 0.5 - x2, x2), 2 / np.pi, 0.5 - 4 / np.pi**2 + 0.0225)
    x1, x2, x3, y = datasets["roll"]
    assert_moments(y, 3 * np.pi, 0.75 * np.pi**2)
    assert_moments(x2, 10.5, 36.79)
    assert_moments(np.append(x1 - y * np.cos(y), x3 - y * np.sin(y)), 0, 0.04)


@pytest.mark.job("points_split_three_way")
def test_three_way_split_has_exact_sizes(outcome, points):
    split = outcome("shuffle_position")
    n = len(points)
    assert split.shuffle_position.tolist() == list(range(n))
    assert split.set_name.tolist() == ["train"] * (n - n // 5 * 2) + ["validation"] * (
        n // 5
    ) + ["test"] * (n // 5)
    assert abs(split.point_id.rank().corr(split.shuffle_position)) < 5 / np.sqrt(n)


@pytest.mark.job("moons_linear_svm")
def test_linear_svm_cost_is_near_optimal(outcome, moons, out):
    features = brute_force.add_intercept(moons[["x1", "x2"]])
    signs = 2 * moons.label.to_numpy() - 1

    def compute_cost(weights: np.ndarray) -> float:
        return (
            weights[1:] @ weights[1:] / 2
            + 2 * np.maximum(0, 1 - signs * (features @ weights)).sum()
        )

    optimal = np.zeros(3)
    for _ in range(300):
        slack = np.maximum(np.abs(1 - signs * (features @ optimal)), 1e-8)
        optimal = np.linalg.solve(
            np.diag([0, 1, 1]) + features.T / slack @ features,
            features.T @ (signs * (1 + 1 / slack)),
        )
    scored = outcome("point_id")
    fitted = np.linalg.lstsq(features, scored.decision, rcond=None)[0]
    assert compute_cost(fitted) <= 1.02 * compute_cost(optimal) and pd.read_parquet(
        f"{out}/fit"
    ).cost.item() == pytest.approx(compute_cost(fitted))
    assert (scored.violates_margin == (signs * scored.decision < 1)).all()
    assert (scored.predicted == (scored.decision >= 0)).all()


@pytest.mark.job("moons_logistic_resume")
def test_minibatch_logistic_regression_classifies_moons(outcome, run, moons, out):
    scored = outcome("point_id")
    assert (
        scored.is_test.tolist()
        == (scored.index >= len(moons) - len(moons) // 5).tolist()
    )
    assert (
        held_out_accuracy(scored) >= 0.9
        and len(pd.read_parquet(f"{out}/final/loss_log")) == 20
    )
    assert run("moons_logistic_resume", "point_id", output_dir=out).equals(scored)


@pytest.mark.job("moons_kernel_svm_surface")
def test_kernel_svm_decision_surfaces_match_labels(outcome, moons):
    surface = outcome("kernel", "i", "j")
    assert_close(
        surface[["x1", "x2"]],
        np.column_stack([-1.5 + 4 * surface.i / 99, -1 + 2.5 * surface.j / 99]),
    )
    in_bounds = moons[moons.x1.between(-1.5, 2.5) & moons.x2.between(-1, 1.5)]
    i, j = (
        np.rint(scaled * 99).astype(int)
        for scaled in ((in_bounds.x1 + 1.5) / 4, (in_bounds.x2 + 1) / 2.5)
    )
    for predicted in surface.predicted.to_numpy().reshape(2, 100, 100):
        assert (predicted[i, j] == in_bounds.label).mean() >= 0.92


@pytest.mark.job("moons_decision_tree")
def test_tree_node_statistics_match_assigned_points(outcome, moons):
    nodes = outcome("node_no")
    points_by_node = {1: moons}
    n_correct = 0
    assert (
        nodes.node_no.tolist() == list(range(1, 64))
        and (nodes.n_total == len(moons)).all()
    )
    for node in nodes.itertuples():
        node_df = points_by_node.get(node.node_no, moons[:0])
        pos_rate = node_df.label.mean()
        assert_close(
            [node.n_points, node.probability, node.gini],
            [len(node_df), pos_rate, 2 * pos_rate * (1 - pos_rate)],
        )
        if node.feature:
            left_mask = node_df[node.feature] <= node.threshold
            points_by_node |= {
                2 * node.node_no: node_df[left_mask],
                2 * node.node_no + 1: node_df[~left_mask],
            }
        elif len(node_df):
            assert len(node_df) >= 4
            n_correct += len(node_df) * max(pos_rate, 1 - pos_rate)
    assert n_correct >= 0.9 * len(moons)


@pytest.mark.job("moons_bagging_oob")
def test_out_of_bag_scores(outcome):
    scored = outcome("point_id")
    assert (
        175 <= scored.n_oob.mean() <= 193
        and (scored.oob_predicted == scored.label).mean() >= 0.9
    )
    assert (scored.oob_predicted == (scored.oob_probability > 0.5)).all()


@pytest.mark.job("moons_small_trees")
def test_ensemble_outperforms_single_small_tree(outcome):
    accuracy = outcome("model").set_index("model").accuracy
    assert (
        accuracy["small_trees_together"] > accuracy["small_tree"] > 0.75
        and accuracy["full_tree"] > 0.9
    )


@pytest.mark.job("moons_voting")
def test_hard_and_soft_voting(outcome):
    scored = outcome("point_id")
    probabilities = scored[["p_logistic", "p_forest", "p_svm"]]
    assert probabilities.ge(0).all(axis=None) and probabilities.le(1).all(axis=None)
    assert (scored.hard_vote == (probabilities.gt(0.5).sum(axis=1) >= 2)).all()
    assert (scored.soft_vote == (probabilities.mean(axis=1) > 0.5)).all()
    assert (
        held_out_accuracy(scored, "hard_vote") >= 0.9
        and held_out_accuracy(scored, "soft_vote") >= 0.9
    )


@pytest.mark.job("moons_adaboost")
def test_adaboost_score_is_weighted_sum_of_stage_votes(outcome, moons, out):
    scored = outcome("point_id")
    stages = list(pd.read_parquet(f"{out}/stages").itertuples())
    votes = [
        s.vote_weight
        * np.where(moons[s.feature] <= s.threshold, s.left_vote, s.right_vote)
        for s in stages
    ]
    assert len(stages) == 200 and held_out_accuracy(scored) >= 0.92
    assert_close(scored.score, sum(votes))
