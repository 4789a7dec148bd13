"""District loading, train/test splitting and preprocessing shared by the house value models."""

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.features.assembly import Assembler
from fitloom.features.categorical import OneHotEncoder
from fitloom.features.numeric import Imputer, RatioFeatures, StandardScaler
from fitloom.functions.numeric import all_finite, ceiling_bucket, finite
from fitloom.operators.sampling import split_by_id
from fitloom.sources.delimited import read_archived_csv, read_csv
from fitloom.sources.tables import read_table

KEY = "district_id"
TARGET = "median_house_value"
CATEGORY = "ocean_proximity"
INPUTS = "longitude latitude housing_median_age total_rooms total_bedrooms population households median_income".split()
MEASURES = [*INPUTS, TARGET]
SCHEMA = ", ".join(
    [f"{KEY} bigint", *(f"{name} double" for name in MEASURES), f"{CATEGORY} string"]
)
RATIOS = {
    "rooms_per_household": ["total_rooms", "households"],
    "population_per_household": ["population", "households"],
    "bedrooms_per_room": ["total_bedrooms", "total_rooms"],
}


def read_districts(spark: SparkSession, path: str, source: str = "table") -> DataFrame:
    """Read districts from a table directory, ``csv`` files with headers, or an ``archive`` of such files.

    CSV sources add a ``bad_cells`` column holding the raw text of values that do not match the schema.
    """
    if source == "table":
        return read_table(spark, path, "districts")
    if source == "csv":
        return read_csv(spark, path, SCHEMA, bad_cells="bad_cells")
    if source == "archive":
        return read_archived_csv(spark, path, SCHEMA, bad_cells="bad_cells")
    raise ValueError(f"Unknown source of districts: {source!r}")


def with_split(districts: DataFrame) -> DataFrame:
    """Add ``is_test`` (from a hash of the id) and ``actual`` (the house value, or null if not finite)."""
    return split_by_id(districts, KEY).withColumn("actual", finite(TARGET))


def filter_complete_districts(districts: DataFrame) -> DataFrame:
    """Return the districts whose numeric features and target are all finite."""
    return districts.filter(all_finite(*MEASURES))


def income_category() -> Column:
    """Bin median income into buckets of width 1.5, capped at bucket 5. Missing incomes also map to 5."""
    return ceiling_bucket("median_income", 1.5, cap=5)


def preparation(
    strategy: str = "median",
    scale: bool = False,
    on_unknown: str = "zeros",
    null_is_category=False,
) -> Pipeline:
    """Build a pipeline to impute, add ratios, optionally scale, one-hot encode and assemble named ``features``."""
    numeric_cols = [*INPUTS, *RATIOS]
    return Pipeline(
        stages=[
            Imputer(columns=INPUTS, strategy=strategy),
            RatioFeatures(ratios=RATIOS),
            *([StandardScaler(columns=numeric_cols)] if scale else []),
            OneHotEncoder(
                columns=[CATEGORY],
                on_unknown=on_unknown,
                null_is_category=null_is_category,
            ),
            Assembler(columns=[*numeric_cols, "indicators"]),
        ]
    )
