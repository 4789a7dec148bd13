"""Passenger preprocessing and survival classification."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.features.assembly import Assembler, feature_union
from fitloom.features.categorical import OneHotEncoder
from fitloom.features.numeric import Imputer, StandardScaler
from fitloom.models.forests import DEPTH, ForestClassifier
from fitloom.models.numerics import N_LANDMARKS
from fitloom.models.selection import cross_val_predict
from fitloom.models.svm import SupportVectorClassifier
from fitloom.operators.joins import concat
from fitloom.operators.metrics import accuracy
from fitloom.operators.reshape import stack
from fitloom.operators.sampling import assign_folds
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.plans.passengers.tables import KEY
from fitloom.runtime.session import run_concurrently
from fitloom.runtime.storage import stash
from fitloom.sources.delimited import write_csv
from fitloom.sources.tables import read_table

NUMERIC_COLUMNS = ["age", "sibsp", "parch", "fare"]
CATEGORICAL_COLUMNS = ["pclass", "sex", "embarked"]


def preparation(scale: bool) -> Pipeline:
    """Build a pipeline combining median-imputed numeric features with mode-imputed, one-hot encoded categories."""
    scaler_stages = [StandardScaler(columns=NUMERIC_COLUMNS)] if scale else []
    numeric_stages = [
        Imputer(columns=NUMERIC_COLUMNS),
        *scaler_stages,
        Assembler(columns=NUMERIC_COLUMNS, output="numbers"),
    ]
    encoder = OneHotEncoder(
        columns=CATEGORICAL_COLUMNS, on_unknown="zeros", unknown_flag="has_unseen"
    )
    return feature_union(
        [
            numeric_stages,
            [Imputer(columns=CATEGORICAL_COLUMNS, strategy="most_frequent"), encoder],
        ]
    )


@job
def passenger_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform passengers into named feature vectors, fitting the imputers and encoder on labelled rows only."""
    passengers = read_table(spark, data_dir, "passengers").withColumn(
        "is_train", col("survived").isNotNull()
    )
    preprocessor = preparation(scale=False).fit(passengers.filter("is_train"))
    Outputs(spark, output_dir, "passenger_prepare").write(preparation=preprocessor)
    return preprocessor.transform(passengers).select(
        KEY, "is_train", "features", "has_unseen"
    )


@job
def passenger_survival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds=10,
    depth=DEPTH,
    n_landmarks=N_LANDMARKS,
) -> DataFrame:
    """Cross-validate an SVM and a random forest, and predict survival for unlabelled passengers."""
    passengers = read_table(spark, data_dir, "passengers").select(
        KEY, "survived", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
    )
    if invalid_row := passengers.filter("survived NOT IN (0, 1)").first():
        raise ValueError(
            f"Passenger {invalid_row[KEY]} has the label {invalid_row.survived}, which is neither 0 nor 1."
        )
    shared_params = {"label": "survived", "key": KEY}
    models = [
        SupportVectorClassifier(
            kernel="rbf",
            n_landmarks=n_landmarks,
            prediction="svm_predicted",
            **shared_params,
        ),
        ForestClassifier(
            depth=depth, min_leaf=3, prediction="forest_predicted", **shared_params
        ),
    ]
    labelled_df = stash(
        assign_folds(passengers.filter("survived IS NOT NULL"), KEY, folds, "survived")
    )
    cv_predictions, final_model = run_concurrently(
        spark,
        lambda: cross_val_predict(labelled_df, models, preparation(scale=True)),
        lambda: Pipeline(stages=[preparation(scale=True), *models]).fit(labelled_df),
    )
    outputs = Outputs(spark, output_dir, "passenger_survival")
    prediction_cols = ["svm_predicted", "forest_predicted"]
    predictions = concat(
        [cv_predictions, final_model.transform(passengers.filter("survived IS NULL"))]
    )
    predictions = outputs.keep(
        "predictions", predictions.select(KEY, "survived", *prediction_cols, "fold")
    )
    long_df = stack(
        predictions.dropna(subset="fold"),
        ["fold", "survived"],
        prediction_cols,
        "model",
        "guess",
    )
    scores = long_df.groupBy("model", "fold").agg(
        accuracy("survived", "guess").alias("accuracy")
    )
    unlabelled_df = predictions.filter("survived IS NULL").select(KEY, *prediction_cols)
    run_concurrently(
        spark,
        lambda: outputs.write(accuracy=scores),
        lambda: write_csv(unlabelled_df, outputs.path("unlabelled_csv")),
    )
    return predictions.drop("fold")
