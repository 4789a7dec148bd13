"""Jobs that pivot and compare long-format well-being observations."""

from collections.abc import Sequence
from operator import sub

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from fitloom.functions.numeric import finite
from fitloom.operators.columns import filter_by_labels
from fitloom.operators.joins import (
    combine_aligned,
    semi_join,
    cartesian_grid,
    reindex,
    side_by_side,
)
from fitloom.operators.reshape import unique_cells, unstack
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.runtime.storage import pin
from fitloom.sources.tables import read_table

INDICATORS = (
    "life_sat commute green noise savings wages rent sleep clinics books trust theft clubs heating training overtime "
    "transit sport holidays outages recycling floor_area broadband childcare"
).split()
CELL_KEY = ["country", "indicator_code"]


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long-format well-being table, replacing non-finite observations with null."""
    return read_table(spark, data_dir, "wellbeing").withColumn(
        "obs_value", finite("obs_value")
    )


@job
def wellbeing_pivot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot the total-population observations to one row per country and one column per indicator.

    Cells with conflicting values are left null and counted, and their source rows are quarantined. If
    ``countries`` is given, only those are returned, and the job fails if any of them is missing.
    """
    codes = [name.upper() for name in INDICATORS]
    totals = read_observations(spark, data_dir).filter("inequality_code = 'TOT'")
    conflicts = unique_cells(
        totals.filter(col("indicator_code").isin(codes)), CELL_KEY, "obs_value"
    ).filter("is_conflict")
    Outputs(spark, output_dir, "wellbeing_pivot").write(
        conflicting_rows=semi_join(totals, conflicts, CELL_KEY)
    )
    pivoted = unstack(
        totals, "country", "indicator_code", "obs_value", codes, conflicts="n_conflicts"
    )
    pivoted = pivoted.toDF("country", *INDICATORS, "n_conflicts")
    return (
        pivoted
        if countries is None
        else filter_by_labels(pivoted, "country", countries)
    )


@job
def wellbeing_aligned_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender gap (women minus men) across all countries and indicators present for either group."""
    group_names = {"MN": "men", "WMN": "women", "TOT": "everyone"}
    observations = read_observations(spark, data_dir).filter(
        col("inequality_code").isin(*group_names)
    )
    by_sex = observations.filter("inequality_code != 'TOT'")
    pivoted = unstack(
        observations,
        CELL_KEY,
        "inequality_code",
        "obs_value",
        list(group_names),
        conflicts="n_conflicts",
    )
    key_grid = cartesian_grid(by_sex.select("country"), by_sex.select("indicator_code"))
    return reindex(pivoted.withColumnsRenamed(group_names), key_grid).selectExpr(
        *CELL_KEY,
        "men",
        "women",
        "women - men AS gap",
        "coalesce(women, 0) - coalesce(men, 0) AS gap_filled",
        "everyone"
    )


def pivot_by_population_group(
    spark: SparkSession, data_dir: str, group_codes: dict[str, str]
) -> dict[str, DataFrame]:
    """Return a pivot table per population group, with one row per country and one column per available indicator.

    ``group_codes`` maps each name in the result to its ``inequality_code``.
    """
    observations = read_observations(spark, data_dir).withColumn(
        "indicator_code", lower("indicator_code")
    )
    observations = observations.filter(
        col("indicator_code").isin(INDICATORS)
        & col("inequality_code").isin(*group_codes.values())
    )
    deduplicated = pin(
        unique_cells(observations, ["inequality_code", *CELL_KEY], "obs_value")
    )
    return {
        name: unstack(
            deduplicated.filter(col("inequality_code") == code),
            "country",
            "indicator_code",
            "obs_value",
        )
        for name, code in group_codes.items()
    }


def read_indicators_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country with its indicators in the struct columns ``men`` and ``women``.

    The result can be passed to ``select_struct_fields`` and ``flatten_structs``.
    """
    return side_by_side(
        pivot_by_population_group(spark, data_dir, {"men": "MN", "women": "WMN"}),
        "country",
    )


@job
def wellbeing_income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between income groups (high minus low) per country, with one column per indicator."""
    tables = pivot_by_population_group(spark, data_dir, {"high": "HGH", "low": "LW"})
    gaps = combine_aligned(tables["high"], tables["low"], "country", sub)
    null_col = lit(None).cast("double")
    return gaps.select(
        "country",
        *(name if name in gaps.columns else null_col.alias(name) for name in INDICATORS)
    )
