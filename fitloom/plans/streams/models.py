"""Models fit incrementally on a stream, always equivalent to a batch fit on all data received so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from fitloom.models.decomposition import PrincipalComponents
from fitloom.models.linear import fit_least_squares
from fitloom.plans.catalogue import job
from fitloom.plans.digits.inputs import IS_TRAIN
from fitloom.plans.districts.inputs import MEASURES, filter_complete_districts
from fitloom.plans.districts.regression import TERMS
from fitloom.plans.outputs import Outputs
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.storage import exists
from fitloom.sources.tables import stream_table
from fitloom.streaming.fits import accumulate_moments

_RELATIVE_TOLERANCE = 1e-9


def fit_streaming_house_values(
    districts: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Return least-squares house value coefficients for a stream of districts, or no rows if the fit is not unique."""
    spark, rows = districts.sparkSession, []
    folder = Outputs(spark, output_dir, "house_value_fit").folder
    moments = accumulate_moments(
        filter_complete_districts(districts),
        array(*MEASURES),
        folder,
        lambda accumulated: vars(fit_least_squares(accumulated)),
    )
    if moments and (fit := fit_least_squares(moments)).is_unique:
        rows = [
            (*term, moments.count, fit.mse(moments) ** 0.5)
            for term in zip(TERMS, [fit.intercept, *fit.weights])
        ]
    return create_local_dataframe(
        spark, rows, "term string, coefficient double, n_rows bigint, rmse double"
    )


def fit_streaming_pca(
    images: DataFrame, output_dir: str | None = None, components: int = 154
) -> DataFrame:
    """Fit PCA on streamed training digits, save it as ``model-<number of images>`` and return explained variances."""
    spark = images.sparkSession
    outputs = Outputs(spark, output_dir, "digit_components")
    moments = accumulate_moments(images.filter(IS_TRAIN), "pixels", outputs.folder)
    if moments is None:
        return create_local_dataframe(
            spark,
            [],
            "component int, n_images bigint, variance double, variance_share double, cumulative_share double",
        )
    model = PrincipalComponents(features="pixels", keep=components).solve(moments)
    name = f"model-{moments.count}"
    if not exists(spark, outputs.path(name)):
        outputs.write(**{name: model})
    n_images = lit(moments.count).cast("long").alias("n_images")
    nonzero_components = model.table(spark).filter(
        col("variance_share") > _RELATIVE_TOLERANCE
    )
    return nonzero_components.select(
        "component", n_images, "variance", "variance_share", "cumulative_share"
    )


@job
def update_house_value_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the linear house value model from new files in the districts table."""
    return fit_streaming_house_values(
        stream_table(spark, data_dir, "districts"), output_dir
    )


@job
def update_digit_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the digit PCA model from new files in the images table."""
    return fit_streaming_pca(stream_table(spark, data_dir, "digit_images"), output_dir)
