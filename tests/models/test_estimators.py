import numpy as np
import pytest
from pyspark.ml import regression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import expr

from fitloom.functions.arrays import constant
from fitloom.models import boosting, selection
from fitloom.models.descent import Optimizer, linear_descent
from fitloom.models.ensembles import (
    Baseline,
    fit_bagged,
    fit_pairwise,
    hard_vote,
    predict_by_vote,
    soft_vote,
)
from fitloom.models.forests import ForestClassifier, ForestRegressor, single_tree
from fitloom.models.linear import LinearRegression, Ridge
from fitloom.models.logistic import LogisticRegression
from fitloom.operators import metrics
from fitloom.sources.synthetic import make_dataset
from tests.comparing import assert_close, rows


@pytest.fixture(scope="module")
def moons(spark):
    df = make_dataset(spark, "moons", 600)
    return df.selectExpr(
        "id",
        "x AS features",
        "int(y) AS label",
        "3 * x[0] - x[1] + 4 AS height",
        "int(id % 2) AS fold",
    )


def predictions(model, df) -> list:
    return [
        prediction
        for _, prediction in rows(model.transform(df).select("id", "prediction"))
    ]


def height_error(name: str):
    return metrics.rmse("height", name)


def test_tree_is_exact_on_low_cardinality_features(spark):
    df = spark.range(200).selectExpr(
        "id",
        "array(id % 10, id % 7) AS features",
        "IF(id % 10 < 3, 5, IF(id % 7 = 6, 1, 0)) AS label",
    )
    model = single_tree(ForestRegressor, depth=4).fit(df)
    splits = [row[:3] for row in rows(model.nodes(spark, ["a", "b"])) if row[1]]
    assert splits == [(1, "a", 2.5), (3, "b", 5.5)] and predictions(model, df) == [
        row[2] for row in rows(df)
    ]


def test_forest_fit_multiple_matches_individual_fits(moons):
    forest = ForestRegressor(label="height", key="id", depth=2, max_features=1)
    param_maps = [{forest.n_trees: 2}, {forest.n_trees: 5}, {forest.bootstrap: False}]
    for index, model in forest.fitMultiple(moons, param_maps):
        assert predictions(model, moons) == predictions(
            forest.fit(moons, param_maps[index]), moons
        )


@pytest.mark.parametrize(
    "build",
    [
        lambda: boosting.BoostedTreesRegressor(n_trees=4, rate=0.5),
        lambda: boosting.AdaBoostClassifier(n_stages=5),
    ],
)
def test_boosting_fast_path_matches_fallback(moons, monkeypatch, build):
    fast_path_model = build().changed(key="id").fit(moons)
    monkeypatch.setattr(boosting, "MAX_GRID_CELLS", 0)
    assert_close(
        predictions(build().changed(key="id").fit(moons), moons),
        predictions(fast_path_model, moons),
    )


def test_multilevel_histogram_merge_produces_same_forest(moons, monkeypatch):
    forest = ForestClassifier(key="id", depth=3, n_trees=3)
    expected = rows(forest.fit(moons).transform(moons))
    monkeypatch.setattr("fitloom.runtime.shards.VALUES_PER_SHARD", 500)
    monkeypatch.setattr("fitloom.runtime.batches.MERGE_FAN_IN", 2)
    assert rows(forest.fit(moons).transform(moons)) == expected
    monkeypatch.setattr("fitloom.models.trees._COLLECTED_HISTOGRAM_VALUES", 0)
    assert rows(forest.fit(moons).transform(moons)) == expected


@pytest.mark.parametrize("loss", ["squared", "logistic", "hinge"])
def test_gradient_descent_reduces_loss(moons, loss):
    history = linear_descent(
        moons,
        "features",
        "label",
        2,
        loss,
        Optimizer(rate=0.1, decay=0.9, clip=0.3),
        3,
        l1=0.01,
        l2=0.01,
    )
    assert (
        history[0][1] > history[1][1] > history[2][1]
        and np.abs(history[0][0].weights).max() <= 0.03
    )


def test_model_selection_interoperates_with_mllib(moons):
    vectors_df = moons.withColumn("features", array_to_vector("features"))
    candidates = selection.parameter_grid({"regParam": [1.0, 0.0]})
    assert (
        selection.search(
            vectors_df,
            regression.LinearRegression(labelCol="height"),
            candidates,
            height_error,
        ).best
        == 1
    )
    ridge = Ridge(label="height")
    grid = [{ridge.alpha: 0.0}, {ridge.alpha: 99.0}]
    evaluator = RegressionEvaluator(labelCol="height")
    validator = CrossValidator(
        estimator=ridge, estimatorParamMaps=grid, evaluator=evaluator, numFolds=2
    )
    errors = validator.fit(moons).avgMetrics
    assert errors[0] < 1e-9 < errors[1]


def test_ridge_error_decreases_with_training_size(moons):
    train_df = moons.filter("fold = 0")
    validation_df = moons.filter("fold = 1")
    small, large = rows(
        selection.learning_curve(
            Ridge(label="height"), train_df, validation_df, "id", [5, 300], height_error
        )
    )
    assert (small[0], large[0]) == (5, 300) and small[2] > large[2]


def test_early_stopping_patience_resets_on_improvement():
    assert selection.find_early_stopping_index([3, 4, 2, 2, 5, 1], patience=2) == 4
    assert selection.find_early_stopping_index([3, 4, 2], patience=2) is None


def test_voting_and_baseline_predictions(spark, moons):
    soft_vote_col = soft_vote(
        constant([0.6, 0.4]), constant([0.6, 0.4]), constant([0.1, 0.9])
    )
    assert spark.range(1).select(
        hard_vote(3, 1, 3), hard_vote(3, 1), soft_vote_col
    ).first() == (3, 1, 1)
    imbalanced_df = moons.withColumn("label", expr("int(id < 480)"))
    assert set(predictions(Baseline().fit(imbalanced_df), moons)) == {1}
    stratified_predictions = predictions(
        Baseline(strategy="stratified", key="id").fit(imbalanced_df), moons
    )
    assert np.mean(stratified_predictions) == pytest.approx(0.8, abs=0.06)


def test_bagged_and_pairwise_voting_accuracy(moons):
    bagged_models = fit_bagged(
        LogisticRegression(), moons.filter("fold = 0"), "id", n_models=3, size=100
    )
    predictions_df = predict_by_vote(bagged_models, moons.filter("fold = 1"))
    assert predictions_df.agg(metrics.accuracy("label", "prediction")).first()[0] > 0.8
    multiclass_df = moons.withColumn(
        "label", expr("int(features[0] > 0) + int(features[0] > 1)")
    )
    pairwise_models = fit_pairwise(
        boosting.AdaBoostClassifier(n_stages=1), multiclass_df
    )
    assert (
        predict_by_vote(pairwise_models, multiclass_df)
        .agg(metrics.accuracy("label", "prediction"))
        .first()[0]
        > 0.97
    )
