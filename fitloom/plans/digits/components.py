"""Dimensionality reduction jobs for digit images."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, size, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.models.decomposition import (
    FisherDiscriminant,
    PrincipalComponents,
    RandomizedComponents,
)
from fitloom.models.logistic import LogisticRegression
from fitloom.operators.metrics import accuracy
from fitloom.plans.catalogue import job
from fitloom.plans.digits.inputs import (
    IS_TEST,
    IS_TRAIN,
    KEY,
    LABELLED_TRAIN,
    read_digits,
)
from fitloom.plans.outputs import Outputs
from fitloom.runtime.session import map_concurrently
from fitloom.runtime.storage import pin


@job
def digits_pca_compress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, variance=0.95
) -> DataFrame:
    """Compress images to the fewest principal components that explain ``variance`` and report reconstruction error."""
    images = read_digits(spark, data_dir, spread=True)
    outputs = Outputs(spark, output_dir, "digits_pca_compress")
    moments = PrincipalComponents(features="pixels").moments(images.filter(IS_TRAIN))
    model = PrincipalComponents(features="pixels", keep=variance).solve(moments)
    model_2d = PrincipalComponents(features="pixels", keep=2, output="plane").solve(
        moments
    )
    reduced = model_2d.transform(model.transform(images)).withColumn(
        "squared_error", model.squared_error()
    )
    reduced = outputs.keep(
        "reduced",
        reduced.selectExpr(
            KEY, "coordinates", "plane[0] AS pc1", "plane[1] AS pc2", "squared_error"
        ),
    )
    outputs.write(
        model=model,
        components=model.table(spark),
        error=reduced.agg(avg("squared_error").alias("mean_error")),
    )
    return reduced.select(
        KEY,
        lit(model.n_components).alias("n_components"),
        "pc1",
        "pc2",
        "squared_error",
    )


@job
def digits_pca_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, variance=0.95
) -> DataFrame:
    """Compare the accuracy of softmax regression on raw pixels and on principal components."""
    images = read_digits(spark, data_dir, spread=True)
    softmax = LogisticRegression(key=KEY, cost=0.02, standardise=True, tolerance=1e-4)
    raw_classifier = softmax.changed(features="pixels", prediction="predicted_raw")
    pca_classifier = softmax.changed(
        features="coordinates", prediction="predicted_reduced"
    )
    pca_pipeline = Pipeline(
        stages=[PrincipalComponents(features="pixels", keep=variance), pca_classifier]
    )
    raw_model, pca_model = map_concurrently(
        spark,
        lambda estimator: estimator.fit(images.filter(LABELLED_TRAIN)),
        [raw_classifier, pca_pipeline],
    )
    prediction_cols = ["predicted_raw", "predicted_reduced"]
    n_components = lit(pca_model.stages[0].n_components).alias("n_components")
    scored = pin(
        PipelineModel([raw_model, pca_model])
        .transform(images.filter(IS_TEST))
        .select(KEY, "label", n_components, *prediction_cols)
    )
    report = scored.agg(
        *(accuracy("label", name).alias(name) for name in prediction_cols)
    )
    Outputs(spark, output_dir, "digits_pca_classifier").write(accuracy=report)
    return scored


@job
def digits_randomized_pca(
    spark: SparkSession, data_dir: str, components: int = 154, seed=DEFAULT_SEED
) -> DataFrame:
    """Find the leading principal components of the training images without computing their covariance matrix."""
    estimator = RandomizedComponents(features="pixels", keep=components, seed=seed)
    model = estimator.fit(read_digits(spark, data_dir).filter(IS_TRAIN))
    total_variance = lit(model.settings.total_variance).alias("total_variance")
    return model.table(spark).select(
        "component", "loadings", "variance", total_variance
    )


@job
def digits_discriminant_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each image onto the first two linear discriminants; both are null with fewer than three classes."""
    images = read_digits(spark, data_dir, spread=True)
    projected = FisherDiscriminant(features="pixels").fit(images).transform(images)
    coords_2d = when(size("coordinates") == 2, col("coordinates"))
    return projected.select(
        KEY, "label", coords_2d[0].alias("ld1"), coords_2d[1].alias("ld2")
    )
