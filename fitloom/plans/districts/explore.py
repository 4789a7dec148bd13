"""Exploratory analysis of the districts: profiling, correlations, maps, rankings and cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    lit,
    min_by,
    struct,
    when,
)

from fitloom.features.numeric import Imputer
from fitloom.functions.numeric import finite, safe_divide
from fitloom.models.splits import best_class_splits, best_regression_splits
from fitloom.operators import columns, ordering, summaries
from fitloom.operators.reshape import stack, transpose
from fitloom.plans.catalogue import job
from fitloom.plans.districts.inputs import (
    CATEGORY,
    INPUTS,
    KEY,
    MEASURES,
    RATIOS,
    TARGET,
    income_category,
    read_districts,
)
from fitloom.plans.outputs import Outputs
from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.session import run_concurrently

VALUE_DESC_ORDER = [ordering.desc(TARGET), KEY]


@job
def district_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, transposed=False
) -> DataFrame:
    """Compute counts, mean, dispersion and exact quartiles per measure; ``transposed`` returns a row per statistic."""
    districts = read_districts(spark, data_dir)
    outputs = Outputs(spark, output_dir, "district_profile")
    profile, _ = run_concurrently(
        spark,
        lambda: summaries.describe(districts, MEASURES),
        lambda: outputs.write(columns=summaries.info(districts)),
    )
    return transpose(profile, "column_name", "statistic") if transposed else profile


@job
def district_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all measures and three derived ratios, ranked per column."""
    ratios = {
        name: safe_divide(finite(numerator), finite(denominator))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return summaries.correlations(
        read_districts(spark, data_dir).withColumns(ratios), [*MEASURES, *RATIOS]
    )


@job
def district_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a histogram with equal-width bins for each measure."""
    return summaries.histograms(read_districts(spark, data_dir), MEASURES, bins)


@job
def district_density_map(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 4
) -> DataFrame:
    """Aggregate total population and mean house value on a geographic grid for plotting as a map."""
    valid_districts = read_districts(spark, data_dir).filter(
        "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
    )
    house_value = finite(TARGET)
    aggregates = {
        "n_districts": count("*"),
        "population": coalesce(F.sum(finite("population")), lit(0.0)),
        "mean_value": avg(house_value),
        "dearest_district_id": min_by(
            KEY, when(house_value.isNotNull(), struct(-house_value, KEY))
        ),
    }
    return summaries.density_grid(
        valid_districts, "longitude", "latitude", cells_per_degree, aggregates
    )


def _read_with_clean_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.missing_as_null(read_districts(spark, data_dir), [TARGET])


def top_and_bottom_districts(
    spark: SparkSession, data_dir: str, k: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return the top and bottom ``k`` districts by house value without computing the full ranking."""
    districts = _read_with_clean_target(spark, data_dir)
    return ordering.head(districts, VALUE_DESC_ORDER, k), ordering.tail(
        districts, VALUE_DESC_ORDER, k
    )


def districts_at_ranks(
    spark: SparkSession, data_dir: str, positions: slice | Sequence[int]
) -> DataFrame:
    """Return the districts at the given slice or sequence of positions in the house value ranking."""
    return ordering.take(
        _read_with_clean_target(spark, data_dir),
        VALUE_DESC_ORDER,
        positions,
        "row_position",
    )


@job
def district_ranking(
    spark: SparkSession, data_dir: str, chunks: int = 100
) -> DataFrame:
    """Rank districts by descending house value, with running aggregates and consecutive equal-sized chunks."""
    income = finite("median_income")
    running_aggs = {
        "row_position": ordering.position(),
        "running_population": ordering.running_sum(finite("population")),
        "incomes": ordering.running_sum(income),
        "n_incomes": ordering.running_count(income),
    }
    districts = _read_with_clean_target(spark, data_dir)
    n_rows = districts.count()
    return ordering.scan(
        districts, running_aggs, VALUE_DESC_ORDER, n_rows=n_rows
    ).select(
        KEY,
        "row_position",
        "running_population",
        safe_divide("incomes", "n_incomes").alias("running_mean_income"),
        ordering.chunk_number("row_position", n_rows, chunks).alias("chunk_no"),
    )


@job
def district_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the measures to one row per finite value and mean-centre each measure; ``unstack`` pivots them back."""
    districts = read_districts(spark, data_dir)
    means = summaries.column_statistics(districts, MEASURES, ["mean"])
    mean_map = create_map(
        *(
            lit(entry)
            for name, (mean,) in means.items()
            for entry in (name, mean or 0.0)
        )
    )
    unpivoted = stack(
        columns.missing_as_null(districts), KEY, MEASURES, "attribute", "amount"
    )
    return unpivoted.withColumn("centred", col("amount") - mean_map[col("attribute")])


@job
def district_clean_derive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fill: float | str | None = None,
) -> DataFrame:
    """Drop districts without a bedroom count, and add the income category and per-household ratios.

    Set ``fill`` to a number or ``median`` to impute the missing counts instead. Columns with no values are dropped
    from the written table, and the dropped column names and rows are written alongside it.
    """
    districts = read_districts(spark, data_dir)
    if isinstance(fill, str):
        districts = (
            Imputer(columns=["total_bedrooms"], strategy=fill)
            .fit(districts)
            .transform(districts)
        )
    elif fill is not None:
        districts = columns.fill_missing(districts, {"total_bedrooms": fill})
    derived_cols = {
        "income_cat": income_category(),
        "rooms_per_household": safe_divide("total_rooms", "households"),
        "bedrooms_per_household": safe_divide("total_bedrooms", "households"),
        "population_per_household": safe_divide("population", "households"),
        "bedrooms_per_room": safe_divide("total_bedrooms", "total_rooms"),
        "is_incomplete": columns.is_incomplete([*MEASURES, CATEGORY]),
    }
    cleaned = columns.drop_incomplete_rows(districts, ["total_bedrooms"]).withColumns(
        derived_cols
    )
    empty_cols = columns.empty_columns(districts)
    Outputs(spark, output_dir, "district_clean_derive").write(
        cleaned=cleaned.drop(*empty_cols),
        dropped_rows=columns.incomplete_rows(districts, ["total_bedrooms"]),
        dropped_columns=create_local_dataframe(
            spark, zip(empty_cols), "column_name string"
        ),
    )
    return cleaned.select(KEY, *derived_cols)


@job
def district_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's exact best split for house value (squared error) and ocean proximity (Gini, entropy)."""
    districts = read_districts(spark, data_dir)
    regression_splits, class_splits = run_concurrently(
        spark,
        lambda: best_regression_splits(districts, INPUTS, TARGET),
        lambda: best_class_splits(districts, INPUTS, CATEGORY),
    )
    return regression_splits.unionByName(class_splits)


@job
def district_proximity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise house values by ocean proximity: statistics, quartiles, modal age and count of top-valued districts."""
    districts = (
        read_districts(spark, data_dir)
        .dropna(subset=CATEGORY)
        .withColumnRenamed(TARGET, "value")
    )
    stats = summaries.aggregate(
        districts, "value", ["count", "mean", "std", "max"], CATEGORY
    )
    quartiles = summaries.quantiles(
        districts, "value", [0.25, 0.5, 0.75], CATEGORY
    ).toDF(CATEGORY, "value_quartiles")
    age_mode = summaries.mode(districts, "housing_median_age", CATEGORY).toDF(
        CATEGORY, "commonest_age", "n_commonest_age"
    )
    max_value_counts = (
        summaries.extreme_rows(districts, "value", CATEGORY)
        .groupBy(CATEGORY)
        .count()
        .toDF(CATEGORY, "n_dearest")
    )
    return (
        stats.join(quartiles, CATEGORY, "left")
        .join(age_mode, CATEGORY, "left")
        .join(max_value_counts, CATEGORY, "left")
    )
