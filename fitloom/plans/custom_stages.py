"""Example job using user-defined functions and custom pipeline stages."""

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from fitloom.features.assembly import Assembler
from fitloom.features.numeric import RatioFeatures
from fitloom.functions.numeric import clip
from fitloom.models.linear import LinearRegression
from fitloom.models.selection import search
from fitloom.operators import metrics
from fitloom.operators.joins import concat
from fitloom.operators.sampling import assign_folds
from fitloom.operators.summaries import column_statistics
from fitloom.operators.user_functions import apply_groups, apply_values, apply_vectors
from fitloom.plans.catalogue import job
from fitloom.plans.digits.inputs import SHAPE, read_digits
from fitloom.plans.districts.inputs import (
    INPUTS,
    KEY,
    RATIOS,
    filter_complete_districts,
    read_districts,
    with_split,
)
from fitloom.plans.outputs import Outputs
from fitloom.plans.readings.series import STATION, read_series
from fitloom.runtime.frames import column, create_local_dataframe
from fitloom.runtime.session import run_concurrently
from fitloom.runtime.stages import Fitted, Learner, StageParam, Step
from fitloom.runtime.storage import stash


class TailCompressor(Step):
    """Compresses long-tailed columns by applying ``asinh`` as a Python UDF."""

    columns = StageParam("the columns to compress")

    def _transform(self, df):
        return df.withColumns(
            {
                name: apply_values(name, math.asinh, "double")
                for name in self.settings.columns
            }
        )


class OutlierClipperModel(Fitted):
    """Clips columns to the ranges fitted by an ``OutlierClipper``."""

    ranges = StageParam("column name to its lowest and highest value")

    def _transform(self, df):
        return df.withColumns(
            {name: clip(name, *bounds) for name, bounds in self.settings.ranges.items()}
        )


class OutlierClipper(Learner):
    """Fits per-column clipping bounds at a given number of standard deviations from the mean."""

    columns = StageParam("the columns to limit")
    deviations = StageParam("how many standard deviations to allow", 3.0)

    def _fit(self, df):
        params = self.settings
        stats = column_statistics(df, params.columns, ["mean", "std"])
        ranges = {
            name: [mean - params.deviations * std, mean + params.deviations * std]
            for name, (mean, std) in stats.items()
        }
        return OutlierClipperModel(ranges=ranges)


def mirror_symmetry(pixels: np.ndarray, shape: tuple[int, int]) -> float | None:
    """Return the fraction of an image's intensity that overlaps its horizontal flip, or ``None`` if it is blank."""
    image = pixels.reshape(shape)
    return (
        np.minimum(image, image[:, ::-1]).sum() / image.sum() if image.any() else None
    )


def _to_report_rows(
    df: DataFrame, stage: str, group_col: str, agg_expr: Column
) -> DataFrame:
    aggregated = df.groupBy(column(group_col).cast("string").alias("subject")).agg(
        agg_expr.alias("value")
    )
    return aggregated.select(lit(stage).alias("stage"), "subject", "value")


def _report_tuned_model(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    districts = with_split(filter_complete_districts(read_districts(spark, data_dir)))
    train_df = stash(assign_folds(districts.filter("NOT is_test"), KEY, 3))
    preprocessing = Pipeline(
        stages=[
            RatioFeatures(ratios=RATIOS),
            TailCompressor(columns=["population_per_household"]),
        ]
    )
    clipper = OutlierClipper(columns=list(RATIOS))
    thresholds = [1.0, 3.0]
    pipeline = Pipeline(
        stages=[
            clipper,
            Assembler(columns=[*INPUTS, *RATIOS]),
            LinearRegression(label="actual"),
        ]
    )
    param_grid = [{clipper.deviations: threshold} for threshold in thresholds]
    cv_result = search(
        train_df,
        pipeline,
        param_grid,
        lambda predicted: metrics.mse("actual", predicted),
        preprocessing,
    )
    outputs.write(model=cv_result.refit(train_df))
    scored = PipelineModel.load(outputs.path("model")).transform(districts)
    scored = scored.withColumn("set_name", expr("IF(is_test, 'test', 'train')"))
    cv_rows = [
        ("cv_rmse_by_clipping", str(threshold), math.sqrt(mse))
        for threshold, mse in zip(thresholds, cv_result.means)
    ]
    rmse_by_split = _to_report_rows(
        scored, "reloaded_model_rmse", "set_name", metrics.rmse("actual", "prediction")
    )
    return rmse_by_split.union(
        create_local_dataframe(
            spark, cv_rows, "stage string, subject string, value double"
        )
    )


@job
def user_function_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run scalar, vector and grouped UDFs, and tune, save and reload a model with custom stages.

    Returns one row per metric: the ``stage`` that produced it, its ``subject`` and its ``value``.
    """
    digits = read_digits(spark, data_dir, spread=True).dropna(subset="label")
    digits = digits.withColumn(
        "symmetry", apply_vectors("pixels", mirror_symmetry, "double", shape=SHAPE)
    )
    tuning_report, frost_counts = run_concurrently(
        spark,
        lambda: _report_tuned_model(
            spark, data_dir, Outputs(spark, output_dir, "user_function_stages")
        ),
        lambda: apply_groups(
            read_series(spark, data_dir),
            STATION,
            "temperature",
            lambda t: (t < 0).sum(),
            "long",
            np.sum,
        ),
    )
    return concat(
        [
            tuning_report,
            _to_report_rows(digits, "symmetry_by_digit", "label", avg("symmetry")),
            _to_report_rows(
                frost_counts,
                "frost_readings_by_station",
                STATION,
                F.sum("temperature").cast("double"),
            ),
        ]
    )
