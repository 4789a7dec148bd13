"""Classification of the two-moons dataset with linear models, kernel methods, trees and ensembles."""

from itertools import combinations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct

from fitloom.features.assembly import Assembler
from fitloom.features.numeric import PolynomialFeatures, StandardScaler
from fitloom.functions.losses import hinge
from fitloom.models.base import class_probability
from fitloom.models.boosting import AdaBoostClassifier
from fitloom.models.descent import Optimizer, linear_descent
from fitloom.models.ensembles import hard_vote, soft_vote
from fitloom.models.forests import DEPTH, ForestClassifier, single_tree
from fitloom.models.logistic import LogisticRegression
from fitloom.models.neural import NetworkClassifier
from fitloom.models.numerics import N_LANDMARKS
from fitloom.models.selection import add_prediction_column
from fitloom.models.svm import SupportVectorClassifier, violates_margin
from fitloom.operators import metrics, sampling
from fitloom.operators.columns import explode_cases
from fitloom.operators.reshape import stack
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.plans.shapes.inputs import KEY, PLANE, read_moons
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.session import map_concurrently
from fitloom.runtime.storage import pin
from fitloom.sources.synthetic import feature_grid


@job
def moons_perceptron(spark: SparkSession, data_dir: str, passes: int = 20) -> DataFrame:
    """Train a batch perceptron and record its weights and misclassification count after each epoch."""
    points = read_moons(spark, data_dir)
    history = linear_descent(
        points,
        "features",
        "label",
        len(PLANE),
        "perceptron",
        Optimizer(rate=1.0),
        passes,
    )
    rows = [
        (epoch, *fit.weights, fit.intercept, int(n_errors))
        for epoch, (fit, n_errors) in enumerate(history, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "pass_no int, w1 double, w2 double, bias double, n_mistakes bigint"
    )


@job
def moons_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, cost: float = 2.0
) -> DataFrame:
    """Fit a soft-margin linear SVM and flag the points that violate its margin."""
    points = read_moons(spark, data_dir)
    model = SupportVectorClassifier(cost=cost, key=KEY).fit(points)
    scored = model.transform(points)
    weights = np.ravel(model.settings.weights)
    report = scored.agg(
        lit(weights.tolist()).alias("weights"),
        lit(model.settings.intercepts[0]).alias("bias"),
        (float(weights @ weights) / 2 + cost * F.sum(hinge("label", "decision"))).alias(
            "cost"
        ),
    )
    Outputs(spark, output_dir, "moons_linear_svm").write(fit=report)
    predicted = (col("decision") >= 0).cast("int")
    is_violation = violates_margin("label", "decision")
    return scored.select(
        KEY,
        "label",
        "decision",
        predicted.alias("predicted"),
        is_violation.alias("violates_margin"),
    )


@job
def moons_logistic_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 20
) -> DataFrame:
    """Train mini-batch logistic regression on polynomial features, with loss logging and checkpoints.

    Rerunning with the same ``output_dir`` resumes training and gives the same result as an uninterrupted run.
    """
    points = read_moons(spark, data_dir)
    outputs = Outputs(spark, output_dir, "moons_logistic_resume")
    split = sampling.split_ordered(
        points.drop("features"),
        KEY,
        sampling.split_sizes(points.count(), {"test": 0.2}),
    )
    poly_expansion = PolynomialFeatures(
        columns=PLANE, degree=3, bias=False, powers_only=True, output="features"
    )
    points = poly_expansion.transform(pin(split)).withColumn(
        "is_test", col("set_name") == "test"
    )
    model = NetworkClassifier(
        hidden=(),
        key=KEY,
        classes=[0, 1],
        validates="is_test",
        rule="adam",
        rate=0.05,
        epochs=epochs,
        save_every=5,
        checkpoint_folder=outputs.path("checkpoints"),
    ).fit(points)
    probability = class_probability(model, 1)
    scored = model.transform(points).withColumns(
        {"probability": probability, "predicted": (probability >= 0.5).cast("int")}
    )
    test_scores = metrics.binary_report(
        scored.filter("is_test"), {"test": ("label", "predicted")}
    )
    outputs.for_this_run().write(
        model=model, loss_log=model.log_table(spark), scores=test_scores
    )
    return scored.select(KEY, "label", "is_test", "probability", "predicted")


@job
def moons_kernel_svm_surface(
    spark: SparkSession, data_dir: str, nodes: int = 100
) -> DataFrame:
    """Fit polynomial and RBF kernel SVMs and evaluate their decision functions over a grid."""
    points = read_moons(spark, data_dir)
    preprocessor = Pipeline(
        stages=[StandardScaler(columns=PLANE), Assembler(columns=PLANE)]
    ).fit(points)
    estimators = [
        SupportVectorClassifier(
            kernel="poly", degree=3, offset=1.0, cost=5.0, key=KEY, decision="poly"
        ),
        SupportVectorClassifier(
            kernel="rbf", gamma=5.0, cost=1000.0, key=KEY, decision="rbf"
        ),
    ]
    models = map_concurrently(
        spark,
        lambda estimator: estimator.fit(preprocessor.transform(points)),
        estimators,
    )
    grid = feature_grid(spark, {"x1": (-1.5, 2.5), "x2": (-1.0, 1.5)}, nodes)
    scored = PipelineModel([preprocessor, *models]).transform(
        grid.withColumn("node", struct(*PLANE))
    )
    decisions = explode_cases(
        scored,
        "kernel",
        {kernel: {"decision": col(kernel)} for kernel in ("poly", "rbf")},
    )
    return decisions.selectExpr(
        "kernel",
        "i0 AS i",
        "i1 AS j",
        "node.*",
        "decision",
        "int(decision > 0) AS predicted",
    )


@job
def moons_decision_tree(
    spark: SparkSession, data_dir: str, depth: int = 5, min_leaf: int = 4
) -> DataFrame:
    """Fit a decision tree classifier and list every possible node with its split, size and Gini impurity."""
    estimator = single_tree(
        ForestClassifier,
        depth=depth,
        min_leaf=min_leaf,
        bins=128,
        classes=[0, 1],
        key=KEY,
    )
    model = estimator.fit(read_moons(spark, data_dir))
    node_ids = create_local_dataframe(spark, zip(range(1, 2 << depth)), "node_no int")
    return node_ids.join(model.nodes(spark, PLANE), "node_no", "left").selectExpr(
        "node_no",
        "feature",
        "threshold",
        "coalesce(size, 0) AS n_points",
        f"{round(model.grown.size[0, 1])}L AS n_total",
        "output[1] AS probability",
        "2 * output[1] * (1 - output[1]) AS gini",
    )


@job
def moons_bagging_oob(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = 500,
) -> DataFrame:
    """Fit a bagged tree ensemble and compute the out-of-bag prediction for each point."""
    bagging = ForestClassifier(
        n_trees=n_trees, depth=6, max_features=None, classes=[0, 1], key=KEY
    )
    model = bagging.fit(read_moons(spark, data_dir))
    scored = read_moons(spark, data_dir, spread=True).withColumn(
        "oob", model.out_of_bag()
    )
    scored = scored.selectExpr(
        KEY, "label", "oob.n_trees AS n_oob", "oob.output[1] AS oob_probability"
    )
    scored = pin(
        scored.withColumn("oob_predicted", (col("oob_probability") > 0.5).cast("int"))
    )
    accuracy = scored.agg(
        metrics.accuracy("label", "oob_predicted").alias("oob_accuracy")
    )
    Outputs(spark, output_dir, "moons_bagging_oob").write(accuracy=accuracy)
    return scored


@job
def moons_small_trees(
    spark: SparkSession, data_dir: str, n_trees: int = 1000, subset_size: int = 100
) -> DataFrame:
    """Compare test accuracy of a tree fit on a subsample, an ensemble of them and a tree fit on all training data."""
    points = sampling.split_by_id(read_moons(spark, data_dir), KEY)
    training = points.filter("NOT is_test")
    test = points.filter("is_test")
    tree = single_tree(ForestClassifier, depth=5, key=KEY)
    fraction = min(1.0, subset_size / max(training.count(), 1))
    param_maps = {
        "small_tree": {tree.sample_share: fraction},
        "small_trees_together": {tree.sample_share: fraction, tree.n_trees: n_trees},
        "full_tree": {},
    }
    for index, model in tree.fitMultiple(training, list(param_maps.values())):
        test = add_prediction_column(model, test, list(param_maps)[index])
    predictions_by_model = stack(
        test, "label", list(param_maps), "model", "guess"
    ).groupBy("model")
    return predictions_by_model.agg(
        count("*").alias("n_test"), metrics.accuracy("label", "guess").alias("accuracy")
    )


@job
def moons_voting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth=DEPTH,
    n_landmarks=N_LANDMARKS,
) -> DataFrame:
    """Combine logistic regression, a random forest and a kernel SVM using hard and soft voting."""
    points = sampling.split_by_id(read_moons(spark, data_dir), KEY)
    estimators = [
        LogisticRegression(key=KEY, probabilities="of_logistic"),
        ForestClassifier(depth=depth, key=KEY, probabilities="of_forest"),
        SupportVectorClassifier(
            kernel="rbf", n_landmarks=n_landmarks, key=KEY, probability="p_svm"
        ),
    ]
    models = map_concurrently(
        spark, lambda estimator: estimator.fit(points.filter("NOT is_test")), estimators
    )
    probabilities = {
        "p_logistic": class_probability(models[0], 1),
        "p_forest": class_probability(models[1], 1),
        "p_svm": col("p_svm"),
    }
    preds = {
        name.removeprefix("p_"): (col(name) > 0.5).cast("int") for name in probabilities
    }
    probability_vectors = [array(1 - col(name), name) for name in probabilities]
    votes = {
        "hard_vote": hard_vote(*preds.values()),
        "soft_vote": soft_vote(*probability_vectors),
    }
    scored = PipelineModel(models).transform(points).withColumns(probabilities)
    scored = pin(
        scored.select(KEY, "label", "is_test", *probabilities).withColumns(votes)
    )
    test = scored.filter("is_test")
    Outputs(spark, output_dir, "moons_voting").write(
        accuracy=test.agg(
            *(
                metrics.accuracy("label", pred).alias(name)
                for name, pred in {**preds, **votes}.items()
            )
        ),
        agreement=test.agg(
            *(
                metrics.accuracy(preds[a], preds[b]).alias(f"{a}_{b}")
                for a, b in combinations(preds, 2)
            )
        ),
    )
    return scored


@job
def moons_adaboost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages=200,
    rate=0.5,
) -> DataFrame:
    """Fit AdaBoost with decision stumps, upweighting the misclassified points at each stage."""
    points = sampling.split_by_id(read_moons(spark, data_dir), KEY)
    model = AdaBoostClassifier(
        n_stages=stages, rate=rate, key=KEY, decision="score"
    ).fit(points.filter("NOT is_test"))
    Outputs(spark, output_dir, "moons_adaboost").write(
        stages=model.stage_table(spark, PLANE)
    )
    return model.transform(points).selectExpr(
        KEY, "label", "is_test", "score", "int(score > 0) AS predicted"
    )
