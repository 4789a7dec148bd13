import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from fitloom.models.boosting import BoostedTreesModel
from fitloom.plans.districts.explore import districts_at_ranks, top_and_bottom_districts
from fitloom.plans.districts.inputs import INPUTS, MEASURES, RATIOS, TARGET
from tests.brute_force import (
    consecutive_folds,
    is_test_id,
    least_squares,
    rmse,
    add_intercept,
)
from tests.comparing import assert_close


@pytest.fixture
def districts(table):
    df = table("districts").replace([np.inf, -np.inf], np.nan)
    return df.assign(is_test=is_test_id(df.district_id))


@pytest.fixture
def complete(districts):
    return districts.dropna(subset=MEASURES, ignore_index=True)


def prepare_features_and_target(df):
    features = df[INPUTS].to_numpy()
    return (features - features.mean(axis=0)) / features.std(axis=0), df[
        TARGET
    ].to_numpy() / 100_000


@pytest.mark.job("district_split_stratified")
def test_stratified_split_allocates_test_rows_proportionally(outcome, districts, out):
    split = outcome("district_id")
    assert_close(split.income_cat, np.fmin(np.ceil(districts.median_income / 1.5), 5))
    strata = split.groupby("income_cat")
    n_test = math.ceil(len(split) / 5)
    quotas, remainders = divmod(n_test * strata.size(), len(split))
    quotas[
        remainders.sort_values(ascending=False, kind="stable").index[
            : n_test - quotas.sum()
        ]
    ] += 1
    assert (
        strata.is_test.sum().tolist()
        == strata.stratum_test_size.max().tolist()
        == quotas.tolist()
    )
    assert strata.stratum_size.min().tolist() == strata.size().tolist()
    shares = pd.read_parquet(f"{out}/category_shares").sort_values("income_cat")
    assert_close(
        shares.stratified_percent_error,
        100 * (quotas / n_test) / (strata.size() / len(split)) - 100,
    )


@pytest.mark.job("district_resamples")
def test_resamples_have_exact_sizes_and_uniform_draws(outcome, districts):
    n = len(districts)
    draws = outcome("sample_kind", "set_no", "draw_no")
    assert draws.district_id.isin(districts.district_id).all()
    samples = draws.groupby(["sample_kind", "set_no"])
    assert (samples.size() == samples.set_size.max()).all() and (
        samples.draw_no.max() == samples.size() - 1
    ).all()
    distinct_counts = samples.district_id.nunique()
    assert samples.size()["bootstrap"].tolist() == [n] * 15
    assert (abs(distinct_counts["bootstrap"] / n - 0.632) < 2 / math.sqrt(n)).all()
    assert distinct_counts["subset"].tolist() == [100] * 1000
    draw_counts = (
        draws[draws.sample_kind == "subset"]
        .district_id.value_counts()
        .reindex(districts.district_id, fill_value=0)
    )
    assert draw_counts.var() == pytest.approx(1000 * (100 / n) * (1 - 100 / n), rel=0.2)


@pytest.mark.job("epoch_minibatches")
def test_minibatches_reshuffle_every_epoch(outcome, districts):
    n = len(districts)
    batches = outcome("epoch", "district_id")
    permutations = batches.shuffle_position.to_numpy().reshape(3, n)
    assert (np.sort(permutations) == np.arange(n)).all()
    assert np.abs(
        np.corrcoef([*permutations, np.arange(n)]) - np.eye(4)
    ).max() < 5 / math.sqrt(n)
    assert (batches.batch_no == batches.shuffle_position // 20).all() and (
        batches.n_batches == math.ceil(n / 20)
    ).all()
    assert (
        batches.batch_size
        == batches.groupby(["epoch", "batch_no"]).epoch.transform("size")
    ).all()


@pytest.mark.job("keyed_random_draws")
def test_random_draws_match_expected_distributions(outcome):
    draws = outcome("district_id").drop(columns="district_id")
    cdfs = {
        "uniform_draw": lambda x: x,
        "normal_draw": lambda x: (1 + math.erf(x / math.sqrt(2))) / 2,
        "integer_draw": lambda x: x / 199,
        "geometric_draw": lambda x: 1 - 0.5**x,
        "exponential_draw": lambda x: 1 - math.exp(-x),
        "log_uniform_draw": lambda x: math.log(x / 20, 10_000),
    }
    for column, cdf in cdfs.items():
        cdf_errors = draws[column].rank(method="max", pct=True) - draws[column].map(cdf)
        assert cdf_errors.abs().max() < 2.5 / len(draws) ** 0.5
    assert np.abs(draws.corr() - np.eye(6)).max(axis=None) < 5 / len(draws) ** 0.5


@pytest.mark.job("housing_linear_model")
def test_reloaded_linear_model_matches_least_squares(outcome, districts, out):
    is_train = ~districts.is_test & districts[TARGET].notna()
    imputed = districts[INPUTS].fillna(districts[is_train][INPUTS].median())
    ratios = [
        (imputed[num] / imputed[denom]).where(imputed[denom] != 0, 0)
        for num, denom in RATIOS.values()
    ]
    category = districts.ocean_proximity.fillna("none")
    indicators = pd.get_dummies(category)[sorted(set(category[is_train]))[1:]]
    features = np.column_stack([imputed, *ratios, indicators]).astype(float)
    expected = add_intercept(features) @ least_squares(
        features[is_train], districts[TARGET][is_train]
    )
    scored = outcome("district_id")
    assert_close(
        scored.predicted,
        np.where(category.isin(category[is_train]), expected, np.nan),
        1e-6,
    )
    errors = pd.read_parquet(f"{out}/errors").set_index("is_test")
    assert errors.rmse[False] == pytest.approx(
        rmse(expected[is_train], districts[TARGET][is_train])
    )


@pytest.mark.job("housing_penalised_regression")
def test_penalised_coefficients_satisfy_optimality_conditions(outcome, complete):
    features, target = prepare_features_and_target(complete)
    coefficients = (
        outcome("model", "term").pivot(index="model", columns="term").coefficient
    )
    for model, l1, l2 in (
        ("ridge", 0, 1 / len(target)),
        ("lasso", 0.1, 0),
        ("elastic_net", 0.05, 0.05),
    ):
        weights = coefficients.loc[model, INPUTS].to_numpy()
        residuals = target - features @ weights - coefficients.intercept[model]
        neg_gradient = features.T @ residuals / len(target) - l2 * weights
        is_active = weights != 0
        assert_close(
            [residuals.mean(), *(neg_gradient - l1 * np.sign(weights))[is_active]], 0
        )
        assert (np.abs(neg_gradient[~is_active]) <= l1).all()


@pytest.mark.job("housing_gradient_descent")
def test_gradient_descent_loss_curves_match_numpy(outcome, complete):
    features, target = prepare_features_and_target(complete)
    features = add_intercept(features)
    curves = outcome("optimizer", "step_no")
    assert curves.optimizer.nunique() == 6
    for optimizer, curve in curves.groupby("optimizer"):
        w = m = s = np.zeros(9)
        expected_mse = []
        for t in range(1, 1002):
            expected_mse.append(np.mean((features @ w - target) ** 2))
            g = (
                2
                * features.T
                @ (features @ (w + 0.9 * m * (optimizer == "nesterov")) - target)
                / len(target)
            )
            s = {"adagrad": s + g * g, "rmsprop": 0.9 * s + 0.1 * g * g}.get(
                optimizer, 0.999 * s + 0.001 * g * g
            )
            m = 0.9 * m + (0.1 if optimizer == "adam" else -0.01) * g
            adam_update = -0.01 * m / (1 - 0.9**t) / np.sqrt(s / (1 - 0.999**t) + 1e-8)
            w = w + {
                "plain": -0.01 * g,
                "momentum": m,
                "nesterov": m,
                "adam": adam_update,
            }.get(optimizer, -0.01 * g / np.sqrt(s + 1e-10))
        # RMSProp oscillates chaotically near the minimum, which amplifies floating-point rounding differences.
        assert_close(curve.mse[:100], expected_mse[:100])
        assert_close(curve.mse, expected_mse, 1e-3 if optimizer == "rmsprop" else 1e-8)


@pytest.mark.job("housing_learning_curve")
def test_learning_curve_matches_fits_on_training_prefixes(outcome, complete):
    train_df = complete[~complete.is_test]
    validation_df = complete[complete.is_test]
    curve = outcome("tenth")
    assert curve.n_train.tolist() == [
        len(train_df) * tenth // 10 for tenth in range(1, 11)
    ]
    for point in curve.itertuples():
        subset_df = train_df[: point.n_train]
        coefficients = least_squares(subset_df[INPUTS], subset_df[TARGET])
        expected = [
            rmse(df[TARGET], add_intercept(df[INPUTS]) @ coefficients)
            for df in (subset_df, validation_df)
        ]
        assert_close([point.train_rmse, point.validation_rmse], expected)


@pytest.mark.job("housing_polynomial_degrees")
def test_polynomial_fits_match_numpy(outcome, complete):
    train_df = complete[~complete.is_test]
    test_df = complete[complete.is_test]
    polynomials = [
        np.polynomial.Polynomial.fit(train_df.median_income, train_df[TARGET], degree)
        for degree in range(1, 7)
    ]
    expected = [
        [rmse(df[TARGET], poly(df.median_income)) for df in (train_df, test_df)]
        for poly in polynomials
    ]
    assert_close(outcome("degree")[["train_rmse", "test_rmse"]], expected, 1e-6)


@pytest.mark.job("district_ranking")
def test_top_bottom_and_slice_match_full_ranking(spark, outcome, data_dir):
    ranked = outcome("row_position").district_id.tolist()
    top, bottom = (
        [row.district_id for row in df.collect()]
        for df in top_and_bottom_districts(spark, data_dir)
    )
    assert (top, bottom) == (ranked[:5], ranked[-5:])
    assert {
        row.district_id
        for row in districts_at_ranks(spark, data_dir, slice(3, 90, 7)).collect()
    } == set(ranked[3:90:7])


def test_median_imputation_and_transposed_profile(run, districts):
    imputed = run("district_clean_derive", "district_id", fill="median")
    bedrooms = districts.total_bedrooms.fillna(districts.total_bedrooms.median())
    assert_close(
        imputed.bedrooms_per_room, bedrooms / districts.total_rooms.replace(0, np.nan)
    )
    transposed = run("district_profile", "statistic", transposed=True).set_index(
        "statistic"
    )
    assert_close(transposed.loc["median", MEASURES], districts[MEASURES].median())


@pytest.mark.job("housing_preparation_search")
def test_imputation_is_fitted_per_fold(outcome, districts, out):
    labelled = districts.dropna(subset=TARGET)
    folds = consecutive_folds(len(labelled), 5)
    scores = outcome("strategy", "fold")
    assert len(scores) == 15
    for score in scores.itertuples():
        held_out = folds == score.fold
        train_df = labelled[folds != score.fold][INPUTS]
        fill_values = {
            "mean": train_df.mean(),
            "median": train_df.median(),
            "most_frequent": train_df.mode().iloc[0],
        }
        features = labelled[INPUTS].fillna(fill_values[score.strategy])
        target = labelled[TARGET]
        predicted = add_intercept(features[held_out]) @ least_squares(
            features[~held_out], target[~held_out]
        )
        assert (score.n_rows, score.rmse) == (
            held_out.sum(),
            pytest.approx(rmse(target[held_out], predicted), rel=1e-8),
        )
    assert_close(
        scores.cv_rmse,
        np.sqrt((scores.rmse**2).groupby(scores.strategy).transform("mean")),
    )
    assert len(pd.read_parquet(f"{out}/out_of_fold")) == 3 * len(labelled)


@pytest.mark.job("housing_svr")
def test_svr_outperforms_mean_baseline(outcome, complete):
    scored = outcome("kernel", "district_id")
    assert len(scored) == 2 * len(complete)
    assert (scored.outside_tube == (abs(scored.actual - scored.predicted) >= 0.1)).all()
    for _, test_df in scored[scored.is_test].groupby("kernel"):
        assert rmse(test_df.actual, test_df.predicted) < 0.8 * test_df.actual.std()


@pytest.mark.job("housing_forest_model")
def test_forest_outperforms_mean_baseline_and_reports_feature_importances(
    outcome, districts, out
):
    scored = outcome("district_id")
    assert (scored.is_test == districts.is_test).all()
    train_df = scored[~scored.is_test]
    test_df = scored[scored.is_test].dropna()
    assert scored.predicted.between(train_df.actual.min(), train_df.actual.max()).all()
    assert rmse(test_df.actual, test_df.predicted) < 0.7 * test_df.actual.std()
    assert (
        pd.read_parquet(f"{out}/importances")
        .query("importance_rank == 1")
        .feature.item()
        == "median_income"
    )


@pytest.mark.job("housing_feature_selection")
def test_feature_selection_includes_median_income(outcome, districts, out):
    ranking = outcome("feature_no")
    train_df = districts[~districts.is_test].dropna(subset=[TARGET, "ocean_proximity"])
    assert ranking.feature.tolist() == [
        *INPUTS,
        *RATIOS,
        *(f"ocean_proximity={c}" for c in sorted(set(train_df.ocean_proximity))),
    ]
    assert ranking.importance.sum() == pytest.approx(1)
    assert (
        ranking.importance_rank
        == ranking.importance.rank(method="first", ascending=False)
    ).all()
    assert (
        ranking.selected.sum() == 5
        and ranking.set_index("feature").selected["median_income"]
    )
    assert pd.read_parquet(f"{out}/selected_features").features.map(len).tolist() == [
        5
    ] * len(districts)


@pytest.mark.job("housing_model_comparison")
def test_model_comparison_scores_every_fold(outcome, districts):
    scores = outcome("model", "fold")
    target = districts[TARGET].dropna()
    assert (
        scores.n_rows.tolist()
        == np.bincount(consecutive_folds(len(target), 10)).tolist() * 3
    )
    assert_close(
        scores.std_rmse,
        scores.groupby("model").rmse.transform(lambda values: values.std(ddof=0)),
    )
    assert (scores.mean_rmse < 0.8 * target.std()).all()


@pytest.mark.job("housing_grid_search")
def test_grid_search_evaluates_only_best_candidate_on_test_set(outcome, districts, out):
    results = outcome("bootstrap", "n_trees", "max_features")
    (best,) = results[results.is_best].itertuples()
    assert (
        len(results) == 18
        and best.cv_rmse == results.cv_rmse.min()
        and results.test_rmse.count() == 1
    )
    assert best.test_rmse < 0.7 * districts[districts.is_test][TARGET].std()
    assert len(pd.read_parquet(f"{out}/fold_scores")) == 18 * 5
    assert len(PipelineModel.load(f"{out}/model").stages[-1].grown) == best.n_trees


@pytest.mark.job("housing_random_search")
def test_random_search_samples_within_parameter_ranges(outcome, districts):
    results = outcome("trial")
    target = districts[~districts.is_test][TARGET].dropna()
    assert (
        results.n_trees.between(1, 199).all()
        and results.max_features.between(1, 7).all()
    )
    assert results.n_train.tolist() == [len(target)] * 10
    assert (
        results[results.is_best].cv_rmse.item()
        == results.cv_rmse.min()
        < 0.75 * target.std()
    )


@pytest.mark.job("housing_boosting_stages")
def test_boosting_reduces_training_error_at_each_stage(outcome, complete, out):
    stages = outcome("n_trees")
    assert (
        stages.n_trees.tolist() == list(range(1, 121))
        and stages.train_mse.is_monotonic_decreasing
    )
    assert (
        stages.is_best.tolist()
        == (stages.index == stages.validation_mse.idxmin()).tolist()
    )
    assert stages.validation_mse.min() < complete[complete.is_test][TARGET].var() / 2
    assert (
        len(BoostedTreesModel.load(f"{out}/model").settings.trees["feature"])
        == stages.validation_mse.idxmin() + 1
    )


@pytest.mark.job("user_function_stages")
def test_custom_stages_are_tuned_saved_and_reloaded(outcome, table, complete):
    metrics = outcome("stage", "subject").set_index(["stage", "subject"]).value
    assert metrics["reloaded_model_rmse", "test"] < 0.8 * complete[TARGET].std()
    assert (
        metrics["cv_rmse_by_clipping"].nunique() == 2
        and metrics["symmetry_by_digit"].between(0, 1).all()
    )
    readings = (
        table("readings").drop_duplicates("reading_id").dropna(subset="local_time")
    )
    assert (
        metrics["frost_readings_by_station"].sum()
        == readings.temperature.between(-np.inf, 0, "neither").sum()
    )


@pytest.mark.job("housing_minibatch_descent")
def test_batch_and_minibatch_gradient_descent_match_numpy(outcome, complete):
    features, target = prepare_features_and_target(complete)
    features, full_batch, batches = (
        add_intercept(features),
        np.arange(len(complete)),
        [],
    )
    for epoch in range(50):
        digests = [
            hashlib.md5(f"{epoch}:{key}".encode()).hexdigest()
            for key in complete.district_id
        ]
        batches += np.array_split(np.argsort(digests), 5)
    expected = []
    for steps in (
        [(full_batch, 0.1)] * 1000,
        [(batch, 200 / (step + 1001)) for step, batch in enumerate(batches)],
    ):
        expected.append(np.zeros(9))
        for batch, learning_rate in steps:
            errors = features[batch] @ expected[-1] - target[batch]
            expected.append(
                expected[-1] - learning_rate * 2 * errors @ features[batch] / len(batch)
            )
    paths = outcome("method", "step_no")
    assert_close(paths.weights, expected)
    assert_close(
        paths.mse, [rmse(features @ weights, target) ** 2 for weights in expected]
    )


@pytest.mark.job("housing_svr_search")
def test_svr_search_selects_and_saves_best_model(
    spark, outcome, districts, data_dir, out
):
    trials = outcome("trial")
    train_df = districts[~districts.is_test].dropna(subset=TARGET)
    assert (
        trials.trial.tolist() == list(range(50))
        and (trials.n_train == len(train_df)).all()
    )
    assert (
        trials.c.between(20, 200_000).all()
        and trials.gamma.isna().tolist() == (trials.kernel == "linear").tolist()
    )
    assert (
        trials.index[trials.is_best].tolist() == [trials.cv_rmse.idxmin()]
        and 15 < trials.gamma.count() < 35
    )
    assert trials.cv_rmse.min() < 0.75 * train_df[TARGET].std()
    fold_scores = pd.read_parquet(f"{out}/fold_scores").groupby("candidate").score
    assert (fold_scores.size() == 5).all() and np.allclose(
        fold_scores.mean() ** 0.5, trials.cv_rmse
    )
    scored = PipelineModel.load(f"{out}/model").transform(
        spark.read.parquet(f"{data_dir}/districts.parquet")
    )
    predicted = train_df.district_id.map(
        dict(scored.select("district_id", "prediction").collect())
    )
    assert rmse(predicted, train_df[TARGET]) < 1.05 * trials.cv_rmse.min()
