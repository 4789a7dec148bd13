"""Pivot report on district data exported as delimited files by an external tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import DoubleType

from fitloom.functions.numeric import ceiling, floor
from fitloom.operators import columns, ordering
from fitloom.operators.reshape import pivot_table
from fitloom.operators.summaries import info
from fitloom.plans.catalogue import job
from fitloom.plans.districts.inputs import CATEGORY, TARGET
from fitloom.plans.outputs import Outputs
from fitloom.runtime.session import run_concurrently
from fitloom.runtime.storage import pin
from fitloom.sources.delimited import read_csv, write_csv

SHORT_NAMES = {
    "housing_median_age": "age",
    "median_income": "income",
    TARGET: "value",
    "population": "population",
}
INCOME_STEP, TOP_CATEGORY, UNIT = 1.5, 5, 1000


def _clean_districts(raw_df: DataFrame) -> DataFrame:
    selected_df = columns.select_columns(
        raw_df, [CATEGORY, *SHORT_NAMES]
    ).withColumnsRenamed(SHORT_NAMES)
    typed_df = columns.cast_columns(
        selected_df,
        {CATEGORY: "string"} | dict.fromkeys(SHORT_NAMES.values(), "double"),
    )
    positive_income_df = columns.keep_where(
        typed_df, lambda income: income > 0, columns=["income"]
    )
    valid_df = columns.drop_incomplete_rows(
        positive_income_df, [CATEGORY, "age", "income"]
    ).withColumn("age", floor("age"))
    binned_df = columns.insert_column(
        valid_df, 2, "category", ceiling(col("income") / INCOME_STEP)
    ).drop("income")
    capped_df = columns.mask(
        binned_df, lambda category: category > TOP_CATEGORY, TOP_CATEGORY, ["category"]
    )
    return columns.cast_columns(
        capped_df, {"age": "bigint", "category": "int"}, strict=False
    )


def income_pivot(raw_df: DataFrame) -> DataFrame:
    """Pivot mean house value and population, in thousands, by income category.

    Return one row per ocean proximity and age, with the district count in ``n``.
    """
    labels = [str(category) for category in range(1, TOP_CATEGORY + 1)]
    aggregates = {"category": count, "value": avg, "population": avg}
    pivot_df = pivot_table(
        _clean_districts(raw_df),
        [CATEGORY, "age"],
        "category",
        aggregates,
        labels=labels,
    )
    count_cols = [f"category_{label}" for label in labels]
    pivot_df = columns.insert_column(
        pivot_df.fillna(0, count_cols), 2, "n", sum(map(col, count_cols))
    ).drop(*count_cols)
    return columns.map_columns(
        pivot_df,
        lambda mean: mean / UNIT,
        columns.select_columns(pivot_df, of_type=DoubleType).columns,
    )


@job
def pivot_district_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read district TSV files with schema inference, and pivot house value and population by income category.

    The files in ``data_dir`` use commas as thousands separators and ``n/a`` for missing values. The report is sorted by
    descending house value in the top income category and written as CSV, alongside the inferred column types.
    """
    raw_df = read_csv(
        spark, data_dir, sep="\t", thousands=",", na_values=["n/a"], multi_line=True
    )
    outputs = Outputs(spark, output_dir, "district_pivot")
    sort_keys = [ordering.desc("_top"), CATEGORY, "age"]
    report, _ = run_concurrently(
        spark,
        lambda: pin(income_pivot(raw_df)),
        lambda: outputs.write(columns=info(raw_df)),
    )
    report = report.withColumn("_top", F.round(f"value_{TOP_CATEGORY}", 6))
    report = ordering.with_sorted_position(report, sort_keys, "row_position")
    write_csv(ordering.sort(report, sort_keys).drop("_top"), outputs.path("report_csv"))
    return report.drop("_top")
