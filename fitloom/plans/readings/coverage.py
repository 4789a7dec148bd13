"""Coverage and data quality reports for weather stations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, stack

from fitloom.functions.calendar import ORIGIN, period_start, shift_period
from fitloom.functions.numeric import copysign, is_close, maximum, safe_divide
from fitloom.operators import ordering
from fitloom.operators.joins import concat
from fitloom.operators.timeseries import time_range
from fitloom.plans.catalogue import job
from fitloom.plans.readings.series import KEY, STATION, filter_valid_readings
from fitloom.runtime.storage import pin
from fitloom.sources.tables import read_table


@job
def station_coverage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and reporting and non-reporting in-service stations per hour, including empty hours.

    A station is in service from the hour of its first reading to that of its last. The in-service count is a running
    sum of +1/-1 events at those boundaries, which avoids exploding each station into one row per hour.
    """
    hour = period_start("received_at", "hour").alias("hour_start")
    readings = (
        read_table(spark, data_dir, "readings").select(KEY, STATION, hour).distinct()
    )
    reading_counts = pin(
        readings.groupBy(STATION, "hour_start").agg(count("*").alias("n_readings"))
    )
    intervals = reading_counts.groupBy(STATION).agg(
        F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
    )
    deltas = intervals.select(
        stack(lit(2), "first", lit(1), shift_period("last", "hour", 1), lit(-1))
    )
    events = concat(
        [
            reading_counts.withColumn("n_reporting", lit(1)),
            deltas.toDF("hour_start", "change"),
        ]
    )
    sums = [F.sum(name).alias(name) for name in ("n_readings", "n_reporting", "change")]
    hourly = events.groupBy("hour_start").agg(*sums)

    first, last = reading_counts.agg(F.min("hour_start"), F.max("hour_start")).first()
    n_hours = (last - first) // timedelta(hours=1) + 1 if first else 0
    calendar = pin(
        time_range(spark, first or ORIGIN, n_hours, "hour", "hour_start").join(
            hourly, "hour_start", "left"
        )
    )
    scan_columns = {
        "hour_no": ordering.position(),
        "n_in_service": ordering.running_sum("change"),
    }
    return ordering.scan(
        calendar.fillna(0), scan_columns, "hour_start", n_rows=n_hours
    ).select(
        "hour_start",
        "hour_no",
        "n_readings",
        "n_reporting",
        "n_in_service",
        (col("n_in_service") - col("n_reporting")).alias("n_silent"),
        safe_divide("n_reporting", "n_in_service").alias("coverage"),
    )


@job
def reading_corrections(
    spark: SparkSession, data_dir: str, tolerance: float = 0.25
) -> DataFrame:
    """Compare the first and last temperature for each station and local time with multiple readings.

    A last value within ``tolerance`` degrees of the first confirms it; ``excess_change`` is the signed change beyond
    the tolerance. Local times repeated by a daylight saving transition are also included.
    """
    grouped = filter_valid_readings(read_table(spark, data_dir, "readings")).groupBy(
        STATION, "local_time"
    )
    versions = grouped.agg(
        min_by("temperature", KEY).alias("original"),
        max_by("temperature", KEY).alias("corrected"),
        (F.min(KEY) < F.max(KEY)).alias("has_several"),
    )
    change = col("corrected") - col("original")
    comparison_columns = {
        "is_confirmed": is_close(
            "corrected", "original", relative=0.0, absolute=tolerance
        ),
        "excess_change": copysign(maximum(F.abs(change) - tolerance, 0.0), change),
    }
    return (
        versions.filter("has_several")
        .drop("has_several")
        .withColumns(comparison_columns)
    )
