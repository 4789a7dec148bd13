"""District preprocessing and house value prediction with linear and support vector models."""

import math
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, lit, sqrt, when

from fitloom.features.assembly import Assembler
from fitloom.features.numeric import Imputer, PolynomialFeatures, StandardScaler
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.models.descent import (
    UPDATE_RULES,
    Optimizer,
    batch_descent,
    least_squares_descent,
)
from fitloom.models.linear import (
    ElasticNet,
    Lasso,
    LinearRegression,
    Ridge,
    fit_least_squares,
    append_target,
)
from fitloom.models.numerics import N_LANDMARKS
from fitloom.models.selection import (
    cross_val_predict,
    linear_learning_curve,
    sample_parameters,
    search,
)
from fitloom.models.svm import SupportVectorRegressor, outside_tube
from fitloom.operators import metrics
from fitloom.operators.columns import explode_cases
from fitloom.operators.epochs import assign_epoch_batches
from fitloom.operators.joins import concat
from fitloom.operators.moments import (
    Moments,
    grouped_moments,
    moments_by_epoch,
    vector_moments,
)
from fitloom.operators.sampling import assign_folds
from fitloom.plans.catalogue import job
from fitloom.plans.districts.inputs import (
    INPUTS,
    KEY,
    MEASURES,
    TARGET,
    filter_complete_districts,
    preparation,
    read_districts,
    with_split,
)
from fitloom.plans.outputs import Outputs
from fitloom.runtime.batches import add, fold
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.session import map_concurrently
from fitloom.runtime.storage import pin, stash

VALUE_UNIT = 100_000
TERMS = ["intercept", *INPUTS]


@job
def housing_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: str = "median",
    on_unknown: str = "zeros",
) -> DataFrame:
    """Transform districts into standardised, named feature vectors, fitting on the training set only.

    ``strategy`` may also be ``mean`` or ``most_frequent``, and ``on_unknown="error"`` raises on unseen categories.
    """
    districts = with_split(read_districts(spark, data_dir))
    preprocessor = preparation(strategy, scale=True, on_unknown=on_unknown).fit(
        districts.filter("NOT is_test")
    )
    Outputs(spark, output_dir, "housing_prepare").write(preparation=preprocessor)
    return preprocessor.transform(districts).select(KEY, "is_test", "features")


@job
def housing_linear_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a preprocessing and linear regression pipeline, then reload it and score every district."""
    districts = with_split(read_districts(spark, data_dir))
    outputs = Outputs(spark, output_dir, "housing_linear_model")
    stages = [
        *preparation(on_unknown="null", null_is_category=True).getStages(),
        LinearRegression(label="actual"),
    ]
    outputs.write(
        model=Pipeline(stages=stages).fit(
            districts.filter("NOT is_test AND actual IS NOT NULL")
        )
    )
    predictions = PipelineModel.load(outputs.path("model")).transform(districts)
    predictions = predictions.select(
        KEY, "is_test", "actual", col("prediction").alias("predicted")
    )
    outputs.write(
        errors=metrics.regression_report(predictions, "actual", "predicted", "is_test")
    )
    return predictions


def _standardise_moments(moments: Moments | None, reference: Moments) -> Moments | None:
    """Rescale moments, standardising the features by ``reference`` and dividing the target by ``VALUE_UNIT``."""
    return moments and moments.rescaled(
        np.append(reference.mean[:-1], 0),
        np.append(reference.scales()[:-1], VALUE_UNIT),
    )


def _compute_standardised_moments(spark: SparkSession, data_dir: str) -> Moments | None:
    raw_moments = vector_moments(
        filter_complete_districts(read_districts(spark, data_dir)), array(*MEASURES)
    )
    return _standardise_moments(raw_moments, raw_moments)


@job
def housing_penalised_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge, lasso and elastic net coefficients on the standardised features."""
    models = {
        "ridge": Ridge(alpha=1.0),
        "lasso": Lasso(alpha=0.1),
        "elastic_net": ElasticNet(alpha=0.1, l1_ratio=0.5),
    }
    moments = _compute_standardised_moments(spark, data_dir)
    fits = {name: model.solve(moments) for name, model in models.items() if moments}
    rows = [
        (name, *term)
        for name, fit in fits.items()
        for term in zip(TERMS, [fit.intercept, *fit.weights])
    ]
    return create_local_dataframe(
        spark, rows, "model string, term string, coefficient double"
    )


@job
def housing_gradient_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 1000,
    rate: float = 0.01,
    decay: float = 1.0,
    clip: float | None = None,
) -> DataFrame:
    """Record the linear regression loss curve for each of six gradient descent optimizers.

    The learning rate decays by a factor of ``decay`` over the whole run, and ``clip`` clips gradients by value.
    """
    moments = _compute_standardised_moments(spark, data_dir)
    loss_rows = []
    weight_rows = []
    for rule in UPDATE_RULES if moments else ():
        fits = list(
            least_squares_descent(
                moments, Optimizer(rule, rate, decay, steps, clip), steps
            )
        )
        loss_rows += [(rule, step, fit.mse(moments)) for step, fit in enumerate(fits)]
        weight_rows += [
            (rule, *term)
            for term in zip(TERMS, [fits[-1].intercept, *fits[-1].weights])
        ]
    weights_df = create_local_dataframe(
        spark, weight_rows, "optimizer string, term string, weight double"
    )
    Outputs(spark, output_dir, "housing_gradient_descent").write(weights=weights_df)
    return create_local_dataframe(
        spark, loss_rows, "optimizer string, step_no int, mse double"
    )


@job
def housing_minibatch_descent(
    spark: SparkSession,
    data_dir: str,
    steps: int = 1000,
    rate: float = 0.1,
    epochs: int = 50,
    n_batches: int = 5,
) -> DataFrame:
    """Record linear regression weights at each step of full-batch and mini-batch gradient descent.

    Full-batch descent takes ``steps`` steps at ``rate``. Mini-batch step ``t`` uses learning rate ``200 / (t + 1000)``.
    """
    districts = filter_complete_districts(read_districts(spark, data_dir))
    measures = array(*MEASURES)
    trajectories = {}
    batch_moments = moments_by_epoch(
        districts, measures, assign_epoch_batches(districts, KEY, epochs, n_batches)
    )
    if raw_moments := fold(
        (moments for (epoch, _), moments in batch_moments.items() if epoch == 0), add
    ):
        global_moments = _standardise_moments(raw_moments, raw_moments)
        batches = [
            _standardise_moments(batch_moments.get(key), raw_moments)
            for key in np.ndindex(epochs, n_batches)
        ]
        trajectories["full_batch"] = least_squares_descent(
            global_moments, Optimizer(rate=rate), steps
        )
        trajectories["mini_batch"] = batch_descent(
            batches, len(INPUTS), Optimizer(schedule=lambda step: 200 / (step + 1000))
        )
    rows = [
        (method, step, [fit.intercept, *fit.weights], fit.mse(global_moments))
        for method, fits in trajectories.items()
        for step, fit in enumerate(fits)
    ]
    return create_local_dataframe(
        spark, rows, "method string, step_no int, weights array<double>, mse double"
    )


@job
def housing_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a linear model's training and validation errors at 10% increments of the training set."""
    districts = with_split(filter_complete_districts(read_districts(spark, data_dir)))
    train_df = districts.filter("NOT is_test")
    val_df = districts.filter("is_test")
    curve = linear_learning_curve(train_df, val_df, array(*INPUTS), TARGET, KEY)
    return curve.withColumnRenamed("step", "tenth")


@job
def housing_polynomial_degrees(
    spark: SparkSession, data_dir: str, max_degree: int = 6
) -> DataFrame:
    """Fit polynomial regressions of house value on income and report train and test RMSE for each degree."""
    districts = with_split(filter_complete_districts(read_districts(spark, data_dir)))
    input_cols = ["median_income"]
    stages = [
        StandardScaler(columns=input_cols),
        PolynomialFeatures(columns=input_cols, degree=max_degree, bias=False),
    ]
    features_df = (
        Pipeline(stages=stages)
        .fit(districts.filter("NOT is_test"))
        .transform(districts)
    )
    split_moments = grouped_moments(
        features_df, append_target("polynomial", "actual"), "is_test"
    )
    rows = []
    for degree in range(1, max_degree + 1) if len(split_moments) == 2 else ():
        train_moments, test_moments = (
            split_moments[is_test].of_columns([*range(degree), -1])
            for is_test in (False, True)
        )
        fit = fit_least_squares(train_moments)
        rows.append(
            (degree, fit.mse(train_moments) ** 0.5, fit.mse(test_moments) ** 0.5)
        )
    return create_local_dataframe(
        spark, rows, "degree int, train_rmse double, test_rmse double"
    )


@job
def housing_preparation_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds=5
) -> DataFrame:
    """Select an imputation strategy by cross-validating a linear model, then refit on all labelled districts."""
    outputs = Outputs(spark, output_dir, "housing_preparation_search")
    labelled_df = (
        with_split(read_districts(spark, data_dir))
        .select(KEY, *INPUTS, "actual")
        .dropna(subset="actual")
    )
    districts = stash(assign_folds(labelled_df, KEY, folds))

    def build_pipeline(strategy: str) -> Pipeline:
        imputer = Imputer(columns=INPUTS, strategy=strategy)
        stages = [imputer, Assembler(columns=INPUTS), LinearRegression(label="actual")]
        return Pipeline(stages=stages)

    def predict_out_of_fold(strategy: str) -> DataFrame:
        cv_predictions = cross_val_predict(districts, [build_pipeline(strategy)])
        return cv_predictions.select(
            lit(strategy).alias("strategy"), KEY, "fold", "actual", "prediction"
        )

    strategies = ["mean", "median", "most_frequent"]
    predictions = outputs.keep(
        "out_of_fold", concat(map_concurrently(spark, predict_out_of_fold, strategies))
    )
    report = metrics.regression_report(
        predictions, "actual", "prediction", ["strategy", "fold"]
    )
    cv_rmse = sqrt(avg("mse").over(Window.partitionBy("strategy")))
    scores = pin(
        report.select(
            "strategy",
            "fold",
            col("n").alias("n_rows"),
            "rmse",
            cv_rmse.alias("cv_rmse"),
        )
    )
    outputs.write(
        model=build_pipeline(
            scores.orderBy("cv_rmse", "strategy").first().strategy
        ).fit(districts)
    )
    return scores


@job
def housing_svr(spark: SparkSession, data_dir: str, epsilon: float = 0.1) -> DataFrame:
    """Predict house values with linear and RBF support vector regression, flagging errors outside the epsilon tube."""
    districts = with_split(
        filter_complete_districts(read_districts(spark, data_dir))
    ).withColumn("actual", col(TARGET) / VALUE_UNIT)
    preprocessor = Pipeline(
        stages=[StandardScaler(columns=INPUTS), Assembler(columns=INPUTS)]
    )
    features_df = preprocessor.fit(districts.filter("NOT is_test")).transform(districts)

    def fit_svr(kernel: str):
        params = {
            "label": "actual",
            "key": KEY,
            "prediction": kernel,
            "gamma": 0.125,
            "epsilon": epsilon,
        }
        return SupportVectorRegressor(kernel=kernel, **params).fit(
            features_df.filter("NOT is_test")
        )

    kernels = ["linear", "rbf"]
    predictions = PipelineModel(map_concurrently(spark, fit_svr, kernels)).transform(
        features_df
    )
    long_df = explode_cases(
        predictions,
        "kernel",
        {kernel: {"predicted": col(kernel)} for kernel in kernels},
    )
    is_outside_tube = outside_tube("actual", "predicted", epsilon).alias("outside_tube")
    return long_df.select(
        KEY, "kernel", "is_test", "actual", "predicted", is_outside_tube
    )


@job
def housing_svr_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 50,
    folds: int = 5,
    n_landmarks: int = N_LANDMARKS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the kernel, cost and gamma of support vector regression by random search, and refit the best candidate."""
    districts = with_split(read_districts(spark, data_dir)).filter(
        "NOT is_test AND actual IS NOT NULL"
    )
    search_space = {
        "kernel": ["linear", "rbf"],
        "cost": lambda rng: math.exp(rng.uniform(math.log(20), math.log(200_000))),
        "gamma": lambda rng: rng.exponential(),
    }
    train_df = stash(assign_folds(districts, KEY, folds))
    candidates = sample_parameters(search_space, trials, seed)
    regressor = SupportVectorRegressor(label="actual", key=KEY, n_landmarks=n_landmarks)
    search_result = search(
        train_df,
        regressor,
        candidates,
        partial(metrics.mse, "actual"),
        preparation(scale=True),
    )
    Outputs(spark, output_dir, "housing_svr_search").write(
        model=search_result.refit(train_df), fold_scores=search_result.table(spark)
    )
    n_train = train_df.count()
    rows = [
        (i, *candidates[i].values(), n_train, mse**0.5, i == search_result.best)
        for i, mse in enumerate(search_result.means)
    ]
    schema = "trial int, kernel string, c double, gamma double, n_train bigint, cv_rmse double, is_best boolean"
    return create_local_dataframe(spark, rows, schema).withColumn(
        "gamma", when(col("kernel") == "rbf", col("gamma"))
    )
