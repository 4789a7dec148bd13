"""Training, comparison, tuning and feature importance jobs for tree-based house value models."""

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from fitloom.features.assembly import TopFeatureSelector, feature_names
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.models import selection
from fitloom.models.boosting import BoostedTreesRegressor
from fitloom.models.forests import DEPTH, ForestRegressor
from fitloom.models.linear import LinearRegression
from fitloom.operators import metrics
from fitloom.operators.columns import explode_cases
from fitloom.operators.sampling import assign_folds
from fitloom.plans.catalogue import job
from fitloom.plans.districts.inputs import (
    INPUTS,
    KEY,
    filter_complete_districts,
    preparation,
    read_districts,
    with_split,
)
from fitloom.plans.outputs import Outputs
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.session import map_concurrently, run_concurrently
from fitloom.runtime.storage import stash

LABELLED_TRAIN = "NOT is_test AND actual IS NOT NULL"
_TREE_SETTINGS = {"label": "actual", "key": KEY, "min_leaf": 3}


@job
def housing_forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "table",
    depth: int = DEPTH,
) -> DataFrame:
    """Preprocess districts, train a random forest on house values, and report metrics and feature importances.

    With ``source`` set to ``csv`` or ``archive``, ``data_dir`` holds plain or archived CSV files with headers. Values
    that do not match the schema are treated as missing and written to ``bad_cells``.
    """
    districts = with_split(read_districts(spark, data_dir, source))
    outputs = Outputs(spark, output_dir, "housing_forest_model")
    if source != "table":
        districts = stash(districts)
        outputs.write(
            bad_cells=districts.select(KEY, "bad_cells").dropna(subset="bad_cells")
        )
    forest = ForestRegressor(
        n_trees=80, max_features=6, bootstrap=False, depth=depth, **_TREE_SETTINGS
    )
    model = Pipeline(stages=[*preparation().getStages(), forest]).fit(
        districts.filter(LABELLED_TRAIN)
    )
    predictions = model.transform(districts)
    names = feature_names(predictions)
    predictions = outputs.keep(
        "predictions",
        predictions.select(
            KEY, "is_test", "actual", col("prediction").alias("predicted")
        ),
    )
    outputs.write(
        model=model,
        shapes=predictions.groupBy("is_test").agg(
            count("*").alias("n_rows"), lit(len(names)).alias("n_features")
        ),
        errors=metrics.regression_report(predictions, "actual", "predicted", "is_test"),
        importances=model.stages[-1].importance_table(spark, names),
    )
    return predictions


@job
def housing_feature_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Rank features by random forest importance and write the top ``k`` features for each district."""
    districts = with_split(read_districts(spark, data_dir))
    features_df = (
        preparation().fit(districts.filter(LABELLED_TRAIN)).transform(districts)
    )
    forest = ForestRegressor(n_trees=30, max_features=8, **_TREE_SETTINGS).fit(
        features_df.filter(LABELLED_TRAIN)
    )
    selected_df = TopFeatureSelector(
        importances=forest.settings.importances, k=k
    ).transform(features_df)
    Outputs(spark, output_dir, "housing_feature_selection").write(
        selected_features=selected_df.select(KEY, "features")
    )
    return forest.importance_table(spark, feature_names(features_df)).withColumn(
        "selected", col("importance_rank") <= k
    )


@job
def housing_model_comparison(
    spark: SparkSession, data_dir: str, folds: int = 10, depth: int = DEPTH
) -> DataFrame:
    """Cross-validate linear regression, a decision tree and a small random forest on house values."""
    labelled_df = (
        with_split(read_districts(spark, data_dir))
        .drop("is_test")
        .dropna(subset="actual")
    )
    tree_params = [
        {"prediction": "tree", "n_trees": 1, "bootstrap": False},
        {"prediction": "forest", "n_trees": 10},
    ]
    models = [
        LinearRegression(label="actual", prediction="linear"),
        selection.EstimatorVariants(
            ForestRegressor(depth=depth, **_TREE_SETTINGS), tree_params
        ),
    ]
    predictions = selection.cross_val_predict(
        stash(assign_folds(labelled_df, KEY, folds)), models, preparation()
    )
    long_df = explode_cases(
        predictions,
        "model",
        {name: {"predicted": col(name)} for name in ("linear", "tree", "forest")},
    )
    model_window = Window.partitionBy("model")
    return metrics.regression_report(
        long_df, "actual", "predicted", ["model", "fold"]
    ).select(
        "model",
        "fold",
        col("n").alias("n_rows"),
        "rmse",
        avg("rmse").over(model_window).alias("mean_rmse"),
        stddev_pop("rmse").over(model_window).alias("std_rmse"),
    )


def _tune_forest(
    districts: DataFrame, candidates: list, folds: int, depth: int
) -> tuple[list, selection.SearchResult]:
    """Cross-validate the candidates and return ``(n_train, cv_rmse, is_best)`` for each, plus the search result."""
    train_df = stash(assign_folds(districts.filter(LABELLED_TRAIN), KEY, folds))
    forest = ForestRegressor(depth=depth, **_TREE_SETTINGS)
    search_result = selection.search(
        train_df,
        forest,
        candidates,
        lambda name: metrics.mse("actual", name),
        preparation(),
    )
    n_train = train_df.count()
    return [
        (n_train, math.sqrt(mse), i == search_result.best)
        for i, mse in enumerate(search_result.means)
    ], search_result


@job
def housing_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    depth: int = DEPTH,
) -> DataFrame:
    """Cross-validate the forest over two parameter grids, refit the best candidate and evaluate it on the test set."""
    districts = with_split(read_districts(spark, data_dir))
    outputs = Outputs(spark, output_dir, "housing_grid_search")
    candidates = selection.parameter_grid(
        {"bootstrap": [True], "n_trees": [3, 10, 30], "max_features": [2, 4, 6, 8]},
        {"bootstrap": [False], "n_trees": [3, 10], "max_features": [2, 3, 4]},
    )
    results, search_result = _tune_forest(districts, candidates, folds, depth)
    best_model = search_result.refit(districts.filter(LABELLED_TRAIN))
    test_rmse, _ = run_concurrently(
        spark,
        lambda: best_model.transform(districts.filter("is_test"))
        .agg(metrics.rmse("actual", "prediction"))
        .collect()[0][0],
        lambda: outputs.write(model=best_model, fold_scores=search_result.table(spark)),
    )
    rows = [
        (*params.values(), *result, test_rmse if result[-1] else None)
        for params, result in zip(candidates, results)
    ]
    score_schema = "n_train bigint, cv_rmse double, is_best boolean, test_rmse double"
    return create_local_dataframe(
        spark, rows, f"bootstrap boolean, n_trees int, max_features int, {score_schema}"
    )


@job
def housing_random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 10,
    folds: int = 5,
    depth: int = DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the forest with a cross-validated random search and refit the best candidate."""
    districts = with_split(read_districts(spark, data_dir))
    candidates = selection.sample_parameters(
        {"n_trees": range(1, 200), "max_features": range(1, 8)}, trials, seed
    )
    results, search_result = _tune_forest(districts, candidates, folds, depth)
    best_model = search_result.refit(districts.filter(LABELLED_TRAIN))
    Outputs(spark, output_dir, "housing_random_search").write(
        model=best_model, fold_scores=search_result.table(spark)
    )
    rows = [
        (trial, *candidates[trial].values(), *result)
        for trial, result in enumerate(results)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "trial int, n_trees int, max_features int, n_train bigint, cv_rmse double, is_best boolean",
    )


@job
def housing_boosting_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = 120,
    patience: int = 5,
) -> DataFrame:
    """Fit shallow boosted trees, report MSE per stage, and save the model truncated at the lowest validation error."""
    districts = with_split(
        filter_complete_districts(read_districts(spark, data_dir))
    ).withColumn("features", array(*INPUTS))
    train_df = districts.filter("NOT is_test")
    val_df = districts.filter("is_test")
    model = BoostedTreesRegressor(
        n_trees=n_trees, depth=2, rate=0.1, label="actual", key=KEY
    ).fit(train_df)
    train_errors, val_errors = map_concurrently(
        spark, lambda df: model.staged_errors(df, "actual"), [train_df, val_df]
    )
    best_idx, stop_idx = (
        (
            int(np.argmin(val_errors)),
            selection.find_early_stopping_index(val_errors, patience),
        )
        if val_errors
        else (n_trees - 1, None)
    )
    Outputs(spark, output_dir, "housing_boosting_stages").write(
        model=model.truncated(best_idx + 1)
    )
    n_train = train_df.count()
    rows = [
        (
            i + 1,
            n_train,
            train_errors[i],
            val_errors and val_errors[i],
            i == best_idx,
            i == stop_idx,
        )
        for i in range(n_trees)
    ]
    schema = "n_trees int, n_train bigint, train_mse double, validation_mse double, is_best boolean, is_stop boolean"
    return create_local_dataframe(spark, rows, schema)
