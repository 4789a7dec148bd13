"""Temperature readings as time series: resampling, interpolation, time zones, windows and forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, posexplode

from fitloom.functions.calendar import timestamp_ntz_literal
from fitloom.functions.numeric import finite, is_finite
from fitloom.models.forecasting import forecast
from fitloom.operators import columns, sequences, time_zones, timeseries
from fitloom.operators.ordering import desc, first_per_group
from fitloom.operators.summaries import approximate_quantiles
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.runtime.storage import stash
from fitloom.sources.tables import read_table
from fitloom.sources.versioned import UpsertTable

KEY, STATION = "reading_id", "station_id"
TIME_ORDER = ["local_time", KEY]
# Spark's floor and ceil return 64-bit integers, which overflow for very large values; rint returns a double.
ARITHMETIC_EXPRESSIONS = {
    "t_squared": "t * t",
    "t_root": "IF(t >= 0, sqrt(t), NULL)",
    "t_log": "ln(t)",
    "t_sign": "signum(t)",
    "t_ceiling": "rint(t) + IF(rint(t) < t, 1, 0)",
    "t_fraction": "t % 1",
    "t_quotient": "rint(t / :divisor) - IF(rint(t / :divisor) > t / :divisor, 1, 0)",
    "t_remainder": "t - :divisor * t_quotient",
    "t_clipped": "greatest(t, 0D)",
}


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null local time and a finite temperature, without deduplicating."""
    valid_readings = readings.filter(
        col("local_time").isNotNull() & is_finite("temperature")
    )
    return valid_readings.select(KEY, STATION, "local_time", "temperature")


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the valid readings."""
    return filter_valid_readings(read_table(spark, data_dir, "readings")).distinct()


def bin_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions computed for each time bin."""
    return {
        "n": count("*"),
        "mean_temperature": avg("temperature"),
        "min_temperature": F.min("temperature"),
    }


@job
def reading_resample(spark: SparkSession, data_dir: str, hours: float = 2) -> DataFrame:
    """Downsample each station's readings to bins of width ``hours``, keeping empty bins."""
    series = read_series(spark, data_dir)
    bins = timeseries.resample(
        series, "local_time", timedelta(hours=hours), bin_aggregates(), STATION
    )
    return bins.fillna(0, "n")


@job
def reading_interpolate(
    spark: SparkSession, data_dir: str, minutes: float = 15
) -> DataFrame:
    """Upsample each station's readings and fill gaps with both linear and cubic spline interpolation."""
    series = read_series(spark, data_dir)
    step = timedelta(minutes=minutes)
    return timeseries.interpolate(
        series, "local_time", "temperature", step, STATION, cubic=True
    )


@job
def daily_profile_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an array of 24 hourly means per station and day, and interpolate the missing hours."""
    day = col("local_time").cast("date").alias("local_date")
    hour = F.hour("local_time").alias("hour")
    hourly_means = (
        read_series(spark, data_dir)
        .groupBy(STATION, day, hour)
        .agg(avg("temperature").alias("mean"))
    )
    pivot_sql = ", ".join(f"max(IF(hour = {hour}, mean, NULL))" for hour in range(24))
    daily_profiles = hourly_means.groupBy(STATION, "local_date").agg(
        expr("int(count(*)) AS n_observed"), expr(f"array({pivot_sql}) AS hourly")
    )
    return columns.interpolate_across(daily_profiles, "hourly")


@job
def reading_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's running mean temperature at every reading."""
    means = sequences.running_mean(
        stash(read_series(spark, data_dir)), "temperature", TIME_ORDER, STATION
    )
    return means.select(KEY, STATION, "n_so_far", "running_mean")


@job
def reading_windows(spark: SparkSession, data_dir: str, n_steps: int = 20) -> DataFrame:
    """Build sliding-window training examples per station, with targets shifted one step ahead of the inputs."""
    series = stash(read_series(spark, data_dir))
    windows = sequences.sliding_windows(
        series, "temperature", n_steps, TIME_ORDER, STATION
    )
    return windows.select(KEY, STATION, "inputs", "targets")


@job
def temperature_forecast(
    spark: SparkSession, data_dir: str, n_lags: int = 20, horizon: int = 300
) -> DataFrame:
    """Fit one hourly autoregressive model on all stations and forecast each station recursively."""
    hour = timedelta(hours=1)
    aggregates = {"temperature": avg("temperature")}
    hourly = stash(
        timeseries.resample_non_empty(
            read_series(spark, data_dir), "local_time", hour, aggregates, STATION
        )
    )
    return forecast(hourly, "bin_start", "temperature", hour, n_lags, horizon, STATION)


@job
def reading_time_zones(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert station local times to UTC and Paris time, resolving ambiguous DST times by reading order.

    With ``strict``, any ambiguous time fails the job.
    """
    readings = (
        read_table(spark, data_dir, "readings")
        .select(KEY, STATION, "time_zone", "local_time")
        .distinct()
    )
    localized = time_zones.localize(
        stash(readings), "local_time", "time_zone", None if strict else KEY, STATION
    )
    paris_time = time_zones.convert_time_zone("utc_time", "UTC", "Europe/Paris").alias(
        "paris_time"
    )
    return localized.select(KEY, STATION, "status", "utc_time", paris_time)


@job
def reading_expressions(
    spark: SparkSession,
    data_dir: str,
    condition: str = "t < :limit",
    derived: dict[str, str] | None = None,
    variables: dict | None = None,
) -> DataFrame:
    """Filter readings and derive columns using Spark SQL expressions over the temperature ``t``.

    The default arithmetic expressions handle negative values. ``:name`` parameters are bound from ``variables``.
    """
    variables = {"limit": 10, "divisor": 4, **(variables or {})}
    readings = read_table(spark, data_dir, "readings").select(
        KEY, col("temperature").alias("t")
    )
    filtered = columns.query(
        readings.filter(is_finite("t")), condition, variables
    ).distinct()
    return columns.assign(filtered, derived or ARITHMETIC_EXPRESSIONS, variables).drop(
        "t"
    )


@job
def temperature_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 2e-4
) -> DataFrame:
    """Estimate the temperature quartiles of each time zone with a mergeable sketch."""
    readings = (
        read_table(spark, data_dir, "readings")
        .select(KEY, "time_zone", "temperature")
        .dropna()
        .distinct()
    )
    zone_quantiles = approximate_quantiles(
        readings, "temperature", [0.25, 0.5, 0.75], "time_zone", rank_error
    )
    quartiles = zone_quantiles.select(
        "time_zone", "n", posexplode("quantiles").alias("at", "estimate")
    )
    return quartiles.selectExpr(
        "time_zone", "25 * (at + 1) AS percent", "n", "estimate"
    )


@job
def station_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff="2024-10-20",
) -> DataFrame:
    """Load each station's latest reading received before ``cutoff``, upsert later ones and return the table."""
    table = UpsertTable(
        spark,
        Outputs(spark, output_dir, "station_latest").path("latest_readings"),
        STATION,
    )
    readings = read_table(spark, data_dir, "readings").withColumn(
        "temperature", finite("temperature")
    )
    readings = readings.select(STATION, KEY, "local_time", "temperature", "received_at")
    is_before_cutoff = col("received_at") < timestamp_ntz_literal(
        datetime.fromisoformat(cutoff)
    )
    initial_load, changes = (
        first_per_group(
            readings.filter(predicate), STATION, [desc("received_at"), desc(KEY)], 1
        )
        for predicate in (is_before_cutoff, ~is_before_cutoff)
    )
    table.upsert(0, initial_load.withColumn("change_kind", lit("kept")))
    existing_stations = table.read().select(
        STATION, lit("updated").alias("change_kind")
    )
    table.upsert(
        1,
        changes.join(existing_stations, STATION, "left").fillna(
            "inserted", "change_kind"
        ),
    )
    return table.read()
