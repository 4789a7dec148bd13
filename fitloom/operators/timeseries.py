"""Regular time grids for grouped time series: calendars, downsampling, upsampling and interpolation."""

from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    least,
    lit,
    month,
    sequence,
    when,
    year,
)
from pyspark.sql.types import StructType

from fitloom.functions import calendar
from fitloom.operators import ordering
from fitloom.runtime.batches import map_groups, to_numpy
from fitloom.runtime.frames import ColumnOrName, column, names
from fitloom.runtime.storage import stash

KNOTS_PER_CHUNK = 4096
# A knot's influence on a cubic spline at least halves with every knot, so after 64 it is below double precision.
_SPLINE_OVERLAP = 64
_SLOTS_PER_ARRAY = 65_536

Names = str | Sequence[str]


def time_range(
    spark: SparkSession,
    start: datetime,
    periods: int,
    step: timedelta | str,
    name="time",
) -> DataFrame:
    """Generate ``periods`` timestamps from ``start``, at a fixed step or at period starts (e.g. ``quarter``)."""
    first = calendar.timestamp_ntz_literal(start)
    time = (
        calendar.shift_period(first, step, "id")
        if isinstance(step, str)
        else first + calendar.duration("id", step)
    )
    return spark.range(periods).select(time.alias(name))


def expand_range(
    df: DataFrame, first: ColumnOrName, last: ColumnOrName, name: str
) -> DataFrame:
    """Explode to one row per integer from ``first`` to ``last`` inclusive, in two stages to limit array size."""
    chunks = df.withColumn(
        "_from", explode(sequence(column(first), column(last), lit(_SLOTS_PER_ARRAY)))
    )
    chunk_range = sequence(
        "_from", least(column(last), col("_from") + (_SLOTS_PER_ARRAY - 1))
    )
    return chunks.withColumn(name, explode(chunk_range)).drop("_from")


def _slots(time: str, interval: timedelta | str) -> tuple[Column, Column]:
    """Return expressions for the bin index of ``time`` and the start time of the bin with index ``_slot``."""
    if interval not in calendar.MONTHS_PER_PERIOD:
        interval = calendar.FIXED_PERIODS.get(interval, interval)
        return calendar.time_bucket_index(time, interval), calendar.slot_start(
            "_slot", interval
        )
    day = column(time).cast("date")
    bin_index = ordering.integer_divide(
        (year(day) - 1) * 12 + month(day) - 1, calendar.MONTHS_PER_PERIOD[interval]
    )
    return bin_index, calendar.shift_period(
        calendar.timestamp_ntz_literal(calendar.ORIGIN), interval, "_slot"
    )


def _aggregate_bins(
    df: DataFrame,
    time: str,
    interval: timedelta | str,
    aggregates: dict[str, Column],
    by: Names,
) -> DataFrame:
    bin_index, _ = _slots(time, interval)
    grouped = df.where(column(time).isNotNull()).groupBy(
        *map(column, names(by)), bin_index.alias("_slot")
    )
    return grouped.agg(*(value.alias(name) for name, value in aggregates.items()))


def resample_non_empty(
    df: DataFrame,
    time: str,
    interval: timedelta | str,
    aggregates: dict[str, Column],
    by: Names = (),
    name="bin_start",
) -> DataFrame:
    """Aggregate like ``resample`` but omit empty bins, so that streaming DataFrames are also supported."""
    _, bin_start = _slots(time, interval)
    bins = _aggregate_bins(df, time, interval, aggregates, by)
    return bins.select(
        *map(column, names(by)), bin_start.alias(name), *map(column, aggregates)
    )


def resample(
    df: DataFrame,
    time: str,
    interval: timedelta | str,
    aggregates: dict[str, Column],
    by: Names = (),
    name="bin_start",
) -> DataFrame:
    """Aggregate each series into fixed-width or calendar-period bins, labelled by their start time.

    Every bin from a series' first to its last gets a row, with null aggregates for empty bins. An interval finer than
    the data therefore upsamples it.
    """
    _, bin_start = _slots(time, interval)
    bins = stash(
        _aggregate_bins(df, time, interval, aggregates, by).withColumnRenamed(
            "_slot", "_own"
        )
    )
    bins = ordering.scan(bins, {"_next": ordering.next_value("_own")}, "_own", by)
    grid = expand_range(bins, "_own", expr("coalesce(_next - 1, _own)"), "_slot")
    values = [
        when(expr("_slot = _own"), column(agg_name)).alias(agg_name)
        for agg_name in aggregates
    ]
    return grid.select(*map(column, names(by)), bin_start.alias(name), *values)


def interpolate(
    df: DataFrame,
    time: str,
    value: str,
    interval: timedelta,
    by: Names = (),
    cubic=False,
) -> DataFrame:
    """Resample each series to a regular grid and fill gaps by interpolation.

    Returns ``slot_start``, the bin's mean as ``observed``, and ``linear_fill``. With ``cubic`` it adds
    ``cubic_fill``, the not-a-knot spline through the observed bins, null for series with fewer than four.
    """
    knots = stash(
        _aggregate_bins(df, time, interval, {"y": avg(column(value))}, by).where(
            "y IS NOT NULL"
        )
    )
    knots = knots.withColumnRenamed("_slot", "x")
    if cubic:
        segments = _spline_pieces(knots, names(by))
    else:
        lead_scans = {
            "next_x": ordering.next_value("x"),
            "next_y": ordering.next_value("y"),
        }
        segments = ordering.scan(knots, lead_scans, "x", by)
    grid = expand_range(segments, "x", expr("coalesce(next_x - 1, x)"), "_slot")
    grid = grid.withColumn("t", expr("(_slot - x) / (next_x - x)"))
    linear = "IF(_slot = x, y, y + (next_y - y) * t)"
    correction = "IF(_slot = x, 0 * bend, t * (1 - t) * pow(next_x - x, 2) * ((2 - t) * bend + (1 + t) * next_bend) / 6)"
    exprs = [
        "IF(_slot = x, y, NULL) AS observed",
        f"{linear} AS linear_fill",
        f"{linear} - {correction} AS cubic_fill",
    ]
    bin_start = calendar.slot_start("_slot", interval).alias("slot_start")
    return grid.select(
        *map(column, names(by)), bin_start, *map(expr, exprs if cubic else exprs[:2])
    )


def _spline_pieces(knots: DataFrame, by: list[str]) -> DataFrame:
    """Pair each knot with the next and add the spline's second derivative at both.

    Long series are solved in overlapping chunks, so no task holds a whole series.
    """
    indexed_knots = ordering.with_position(knots, "x", by, "_place")
    first_chunk = f"greatest(_place - {_SPLINE_OVERLAP}, 0) div {KNOTS_PER_CHUNK}"
    last_chunk = f"(_place + {_SPLINE_OVERLAP}) div {KNOTS_PER_CHUNK}"
    chunks = indexed_knots.withColumn(
        "_chunk", expr(f"explode(sequence({first_chunk}, {last_chunk}))")
    )
    chunks = chunks.withColumn(
        "_is_own", expr(f"_chunk = _place div {KNOTS_PER_CHUNK}")
    ).drop("_place")

    def fit_splines(table: pa.Table, starts: np.ndarray):
        x = to_numpy(table["x"])
        y = to_numpy(table["y"])
        is_owned = to_numpy(table["_is_own"])
        d2y = _second_derivatives(x, y, starts)
        is_last = np.isin(np.arange(len(x)), (starts - 1) % len(x))
        columns = {
            "x": pa.array(x),
            "y": pa.array(y),
            "bend": pa.array(d2y, from_pandas=True),
        }
        for name, values in (("next_x", x), ("next_y", y), ("next_bend", d2y)):
            columns[name] = pa.array(np.roll(values, -1), mask=is_last)
        yield {
            name: values.filter(is_owned)
            for name, values in {**{key: table[key] for key in by}, **columns}.items()
        }

    spline_schema = StructType.fromDDL(
        "bend double, next_x bigint, next_y double, next_bend double"
    )
    return map_groups(
        chunks,
        [*by, "_chunk"],
        ["x"],
        fit_splines,
        StructType(knots.schema.fields + spline_schema.fields),
    )


def _second_derivatives(x: np.ndarray, y: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute not-a-knot spline second derivatives for concatenated series; NaN for fewer than four knots."""
    sizes = np.diff([*starts, len(x)])
    step = np.diff(x, append=x[-1]).astype(float)
    step[starts - 1] = 1.0
    slope = np.diff(y, append=y[-1]) / step
    lower, upper = np.roll(step, 1), step.copy()
    diagonal = 2 * (lower + upper)
    target = 6 * (slope - np.roll(slope, 1))

    # The boundary conditions express each endpoint's derivative via the adjacent two, eliminating it from the system.
    first = starts[sizes >= 4]
    last = (starts + sizes - 1)[sizes >= 4]
    first_ratio = step[first] / step[first + 1]
    last_ratio = step[last - 1] / step[last - 2]
    diagonal[first + 1] += step[first] * (1 + first_ratio)
    upper[first + 1] -= step[first] * first_ratio
    diagonal[last - 1] += step[last - 1] * (1 + last_ratio)
    lower[last - 1] -= step[last - 1] * last_ratio
    too_short = np.repeat(sizes < 4, sizes)
    for decoupled_rows in (first, last, too_short):
        lower[decoupled_rows] = upper[decoupled_rows] = target[decoupled_rows] = 0.0
    lower[first + 1] = upper[last - 1] = 0.0

    d2y = _solve_dominant_tridiagonal(lower, diagonal, upper, target)
    d2y[first] = d2y[first + 1] + first_ratio * (d2y[first + 1] - d2y[first + 2])
    d2y[last] = d2y[last - 1] + last_ratio * (d2y[last - 1] - d2y[last - 2])
    return np.where(too_short, np.nan, d2y)


def _solve_dominant_tridiagonal(lower, diagonal, upper, target) -> np.ndarray:
    """Solve by cyclic reduction, doubling the stride between coupled rows until the coupling is negligible."""
    for stride in (1, 2, 4, 8, 16, 32, 64):
        lower_factor = -lower / np.roll(diagonal, stride)
        upper_factor = -upper / np.roll(diagonal, -stride)
        diagonal = (
            diagonal
            + lower_factor * np.roll(upper, stride)
            + upper_factor * np.roll(lower, -stride)
        )
        target = (
            target
            + lower_factor * np.roll(target, stride)
            + upper_factor * np.roll(target, -stride)
        )
        lower = lower_factor * np.roll(lower, stride)
        upper = upper_factor * np.roll(upper, -stride)
    return target / diagonal
