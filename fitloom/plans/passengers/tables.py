"""Export, pivot and encoding jobs for the passengers table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from fitloom.functions.numeric import finite, floor_bucket
from fitloom.operators.categories import Categories
from fitloom.operators.joins import concat
from fitloom.operators.metrics import threshold_curves
from fitloom.operators.reshape import unstack, with_margins
from fitloom.operators.sequences import encode_sequences
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.runtime.session import map_concurrently
from fitloom.sources import delimited
from fitloom.sources.tables import read_table

KEY = "passenger_id"


@job
def passenger_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the passengers as CSV and JSON, then read both back and return their union."""
    passengers = read_table(spark, data_dir, "passengers")
    outputs = Outputs(spark, output_dir, "passenger_export")
    formats = {
        "csv": (delimited.write_csv, delimited.read_written_csv),
        "json": (delimited.write_json, delimited.read_json),
    }

    def round_trip(file_format: str) -> DataFrame:
        write, read = formats[file_format]
        write(passengers, outputs.path(file_format), KEY)
        return read(spark, outputs.path(file_format), passengers.schema).select(
            lit(file_format).alias("file_format"), "*"
        )

    return concat(map_concurrently(spark, round_trip, formats))


@job
def passenger_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each categorical column's values, frequencies and codes, and write the encoded passengers."""
    passengers = read_table(spark, data_dir, "passengers")
    categories = Categories.fit(
        passengers, ["pclass", "sibsp", "sex", "embarked", "cabin", "ticket"], KEY
    )
    Outputs(spark, output_dir, "passenger_categories").write(
        coded_passengers=categories.encode(passengers)
    )
    return categories.table


@job
def survival_pivot_margins(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Aggregate survival by age bucket and relatives aboard, with totals; ``wide`` pivots on family size."""
    keys = {
        "age_bucket": floor_bucket("age", 15).try_cast("decimal(38)"),
        "relatives": expr("sibsp + 0L + parch"),
    }
    labelled = (
        read_table(spark, data_dir, "passengers")
        .dropna(subset="survived")
        .withColumns(keys)
    )
    aggregates = {
        "n": count("*"),
        "survival_rate": avg("survived"),
        "max_fare": F.max(finite("fare")),
    }
    summary = with_margins(labelled, list(keys), aggregates)
    return (
        unstack(summary, "age_bucket", "relatives", "survival_rate")
        if wide
        else summary
    )


@job
def fare_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact precision-recall and ROC curves for fare as a predictor of survival."""
    return threshold_curves(
        read_table(spark, data_dir, "passengers"), "survived", "fare"
    )


@job
def ticket_sequences_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ticket as a zero-padded sequence of one-hot symbols, for sequence models."""
    encoded = encode_sequences(
        read_table(spark, data_dir, "passengers", spread=True), "ticket"
    )
    return encoded.select(KEY, "seq_length", "n_steps", "encoded")
