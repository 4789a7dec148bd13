"""Conversion of local timestamps to UTC, including nonexistent and ambiguous times at DST transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    date_add,
    date_sub,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from fitloom.operators import ordering
from fitloom.operators.joins import lookup
from fitloom.runtime.frames import ColumnOrName, column, names
from fitloom.runtime.storage import pin

# IANA names that Spark accepts although Java does not list them.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def zone_names(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names supported by this Spark session."""
    java_zones = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    return sorted(
        {name for name in java_zones if not name.startswith("SystemV/")}.union(
            _UNLISTED_ZONES
        )
    )


def convert_time_zone(
    time: ColumnOrName, source: Column | str, target: Column | str
) -> Column:
    """Convert ``time`` from the ``source`` time zone to ``target``. Each zone is an IANA name or a Column."""
    return convert_timezone(lit(source), lit(target), column(time))


def _utc_offset(utc_time: Column, zone: Column) -> Column:
    return convert_time_zone(utc_time, "UTC", zone) - utc_time


def _with_utc_candidates(df: DataFrame, time: str, zone: str) -> DataFrame:
    """Add UTC candidates for ``time`` using the offsets before and after its day; null where an offset does not apply.

    Offsets are computed once per zone and day. Per-row conversion only runs on the few days where they differ.
    """
    local_ts, zone_name = column(time), col("_zone")
    valid_zones_sql = ", ".join(f"'{name}'" for name in zone_names(df.sparkSession))
    keyed_df = df.withColumns({"_zone": column(zone), "_day": local_ts.cast("date")})
    zone_days = (
        keyed_df.filter(f"_zone IN ({valid_zones_sql})")
        .select("_zone", "_day")
        .distinct()
    )
    before, after = (
        _utc_offset(date_add("_day", shift).cast("timestamp_ntz"), zone_name)
        for shift in (-1, 2)
    )
    keyed_df = lookup(
        keyed_df,
        pin(zone_days.withColumns({"_before": before, "_after": after})),
        ["_zone", "_day"],
    )

    def to_utc(offset: Column) -> Column:
        return when(
            expr("_before = _after")
            | (_utc_offset(local_ts - offset, zone_name) == offset),
            local_ts - offset,
        )

    return keyed_df.withColumns(
        {"_earlier": to_utc(col("_before")), "_later": to_utc(col("_after"))}
    )


def _resolve_ambiguous_times(
    df: DataFrame, time: str, order_by: str, by: list[str]
) -> DataFrame:
    """Resolve ambiguous local times by finding the single row where the clock falls back in each transition."""
    local_ts, zone_name = column(time), col("_zone")
    midnight = col("_later").cast("date").cast("timestamp_ntz")
    is_before_transition = _utc_offset(midnight, zone_name) == col("_before")
    transition_day = date_sub(
        midnight.cast("date"), (~is_before_transition).cast("int")
    )
    df = pin(
        df.withColumn(
            "_change", struct(*map(column, by), zone_name, transition_day.alias("_day"))
        )
    )
    lagged_df = ordering.scan(
        df, {"_previous": ordering.previous_value(local_ts)}, order_by, "_change"
    )
    clock_rollbacks = lagged_df.filter(local_ts <= col("_previous")).groupBy("_change")
    transitions = clock_rollbacks.agg(
        when(count("*") == 1, F.min(column(order_by))).alias("_turn")
    )
    transition = col("_turn")
    position = column(order_by)
    return lookup(df, pin(transitions), "_change").withColumns(
        {
            "status": when(transition.isNull(), "ambiguous").otherwise("inferred"),
            "utc_time": when(position < transition, col("_earlier")).when(
                position >= transition, col("_later")
            ),
        }
    )


def localize(
    df: DataFrame,
    time: str,
    zone: str,
    order_by: str | None = None,
    by: str | Sequence[str] = (),
):
    """Add ``utc_time`` and a ``status`` column recording how it was resolved or why it is null.

    The status is ``ok``, ``invalid`` (null time or unknown zone) or ``nonexistent`` (the zone skips the time).
    Without ``order_by``, the conversion is strict and fails on an ambiguous time. With it, the rows of a ``by`` series
    within a repeated hour are ``inferred`` if their clock falls back exactly once, and ``ambiguous`` otherwise.
    """
    candidates_df = _with_utc_candidates(df, time, zone)
    is_ambiguous = expr("coalesce(_before > _after AND _earlier != _later, false)")
    utc_time = coalesce("_earlier", "_later")
    if order_by is None:
        ambiguity_error = raise_error(
            concat(column(time).cast("string"), lit(" occurs twice in "), "_zone")
        )
        utc_time = when(is_ambiguous, ambiguity_error).otherwise(utc_time)
    status = (
        when(col("_before").isNull(), "invalid")
        .when(utc_time.isNull(), "nonexistent")
        .otherwise("ok")
    )
    output_columns = [*map(column, df.columns), "status", "utc_time"]
    converted_df = candidates_df.withColumns({"status": status, "utc_time": utc_time})
    if order_by is None:
        return converted_df.select(*output_columns)
    inferred_df = _resolve_ambiguous_times(
        candidates_df.filter(is_ambiguous), time, order_by, names(by)
    )
    return (
        converted_df.filter(~is_ambiguous)
        .select(*output_columns)
        .unionByName(inferred_df.select(*output_columns))
    )
