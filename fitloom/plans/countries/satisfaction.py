"""Does money make people happier? Life satisfaction against GDP per capita."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from fitloom.functions.arrays import mean
from fitloom.models.nearest import in_rank_order, with_targets
from fitloom.operators.neighbours import nearest_neighbours
from fitloom.operators.ordering import with_position
from fitloom.operators.reshape import unique_cells
from fitloom.plans.catalogue import job
from fitloom.plans.countries.wellbeing import read_observations
from fitloom.plans.outputs import Outputs
from fitloom.runtime.session import run_concurrently
from fitloom.runtime.storage import pin
from fitloom.sources.delimited import write_csv
from fitloom.sources.gdp import check_headers, get_latest_gdp, parse_gdp
from fitloom.sources.tables import read_table

# Positions, in GDP order, of the countries held out to evaluate the regression on unseen data.
HELD_OUT_POSITIONS = (0, 1, 6, 8, 33, 34, 35)


def _read_life_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = read_observations(spark, data_dir).filter(
        "inequality_code = 'TOT' AND indicator_name = 'Life satisfaction'"
    )
    return unique_cells(observations, ["country"], "obs_value").withColumnRenamed(
        "obs_value", "life_satisfaction"
    )


@job
def gdp_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw GDP lines into a typed table, quarantining malformed lines with their original bytes.

    Writes a header validation result for each file. With ``strict``, an invalid header fails the job.
    """
    lines = read_table(spark, data_dir, "gdp_lines")
    outputs = Outputs(spark, output_dir, "gdp_ingest")
    header_checks = check_headers(lines)
    parsed = parse_gdp(lines)
    if strict and (invalid_header := header_checks.filter("NOT header_ok").first()):
        raise ValueError(
            f"The header of {invalid_header.file_name} lacks the Country or 2015 column."
        )
    outputs.write(
        header_checks=header_checks,
        gdp=parsed.filter("status != 'malformed'").drop("raw_line"),
        malformed_lines=parsed.filter("status = 'malformed'").select(
            "file_name", "line_no", "raw_line"
        ),
    )
    return parsed.drop("raw_line")


@job
def life_satisfaction_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_gdp: float = 22587,
    held_out: Sequence[int] = HELD_OUT_POSITIONS,
) -> DataFrame:
    """Fit a linear regression of life satisfaction on GDP per capita and predict the value at ``new_gdp``."""
    satisfaction = _read_life_satisfaction(spark, data_dir)
    outputs = Outputs(spark, output_dir, "life_satisfaction_fit")
    labelled = satisfaction.filter("life_satisfaction IS NOT NULL").drop("is_conflict")
    joined = pin(
        get_latest_gdp(read_table(spark, data_dir, "gdp_lines")).join(
            labelled, "country"
        )
    )
    ranked = with_position(joined, ["gdp_per_capita", "country"], name="gdp_position")
    countries, *_ = run_concurrently(
        spark,
        lambda: pin(
            ranked.withColumn("in_sample", ~col("gdp_position").isin(list(held_out)))
        ),
        lambda: write_csv(joined, outputs.path("countries_csv"), key="country"),
        lambda: outputs.write(
            conflicting_countries=satisfaction.filter("is_conflict").select("country")
        ),
    )
    y = col("life_satisfaction")
    x = col("gdp_per_capita")
    coef_exprs = (
        when(F.min(x) < F.max(x), regr_func(y, x))
        for regr_func in (regr_slope, regr_intercept)
    )
    slope, intercept = (
        lit(value).cast("double")
        for value in countries.filter("in_sample").agg(*coef_exprs).collect()[0]
    )
    return countries.withColumns(
        {
            "predicted": intercept + slope * x,
            "predicted_new": intercept + slope * new_gdp,
        }
    )


@job
def life_satisfaction_neighbours(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Impute missing life satisfaction as the mean of the ``k`` nearest neighbours by GDP per capita."""
    gdp = get_latest_gdp(read_table(spark, data_dir, "gdp_lines"))
    countries = pin(
        gdp.join(
            _read_life_satisfaction(spark, data_dir).drop("is_conflict"),
            "country",
            "left",
        )
    )
    countries = pin(with_position(countries, "country", name="id")).withColumn(
        "point", array("gdp_per_capita")
    )
    labelled, unlabelled = (
        countries.filter(f"life_satisfaction IS {null_check}")
        for null_check in ("NOT NULL", "NULL")
    )
    nearest = nearest_neighbours(unlabelled, labelled, "id", "point", k)
    nearest = with_targets(nearest, labelled, "id", "country", "life_satisfaction")
    predictions = in_rank_order(nearest, "country", "life_satisfaction").select(
        col("query_id").alias("id"),
        col("country").alias("neighbours"),
        mean("life_satisfaction").alias("predicted"),
    )
    neighbours = coalesce("neighbours", array()).alias("neighbours")
    return unlabelled.join(predictions, "id", "left").select(
        "country", "gdp_per_capita", neighbours, "predicted"
    )
