"""Slots, periods and business days on wall-clock timestamps. The session's time zone never matters."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    expr,
    floor,
    last_day,
    least,
    lit,
    make_ym_interval,
    pmod,
    quarter,
    trunc,
    year,
)

from fitloom.runtime.frames import ColumnOrName, column

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
FIXED_PERIODS = {
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}
# A Monday at midnight before any real timestamp, so slot numbers are never negative and weeks start on Monday.
ORIGIN = datetime(1, 1, 1)
SECONDS_BEFORE_1970 = int((datetime(1970, 1, 1) - ORIGIN).total_seconds())


def timestamp_ntz_literal(moment: datetime) -> Column:
    """A literal timestamp without a zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _whole_seconds(width: timedelta) -> int:
    seconds, left_over = divmod(width, timedelta(seconds=1))
    if seconds < 1 or left_over:
        raise ValueError(
            f"A slot must be a positive whole number of seconds, not {width}."
        )
    return seconds


def time_bucket_index(time: ColumnOrName, width: timedelta) -> Column:
    """The number of the slot that holds ``time``. A slot includes its start and excludes its end."""
    seconds = (column(time).cast("timestamp_ntz") - timestamp_ntz_literal(ORIGIN)).cast(
        "long"
    )
    return call_function("div", seconds, lit(_whole_seconds(width)))


def duration(count, width: timedelta) -> Column:
    """``count`` times ``width``, as an interval."""
    return expr(f"INTERVAL {_whole_seconds(width)} SECONDS") * column(count)


def slot_start(number: ColumnOrName, width: timedelta) -> Column:
    """The time at which a numbered slot starts."""
    return timestamp_ntz_literal(ORIGIN) + duration(number, width)


def period_start(time: ColumnOrName, period: str) -> Column:
    """The start of the second, minute, hour, day, week, month, quarter or year; it stands for that period."""
    if period in MONTHS_PER_PERIOD:
        return trunc(column(time).cast("date"), period).cast("timestamp_ntz")
    return slot_start(
        time_bucket_index(time, FIXED_PERIODS[period]), FIXED_PERIODS[period]
    )


def shift_period(time: ColumnOrName, period: str, count) -> Column:
    """The start of the period ``count`` periods after the one that holds ``time``."""
    if period in MONTHS_PER_PERIOD:
        return period_start(time, period) + make_ym_interval(
            months=(column(count) * MONTHS_PER_PERIOD[period]).cast("int")
        )
    return period_start(time, period) + duration(count, FIXED_PERIODS[period])


def period_end(time: ColumnOrName, period: str) -> Column:
    """The last microsecond of the period that holds ``time``."""
    return shift_period(time, period, 1) - expr("INTERVAL 1 MICROSECOND")


def convert_period(
    time: ColumnOrName, period: str, to: str, at_end: bool = True
) -> Column:
    """The ``to`` period at the end, or the start, of the ``period`` that holds ``time``: a quarter's last hour."""
    return period_start(
        period_end(time, period) if at_end else period_start(time, period), to
    )


def quarter_label(time: ColumnOrName) -> Column:
    """The calendar quarter, written as in ``1997Q2``."""
    day = column(time).cast("date")
    return concat(year(day).cast("string"), lit("Q"), quarter(day).cast("string"))


def add_business_days(time: ColumnOrName, count: int) -> Column:
    """The date ``count`` weekdays later, or earlier if negative; holidays are ignored.

    From a weekend, the first step leads to the nearest weekday in that direction, and 0 leads to Monday.
    """
    day = column(time).cast("date")
    weekday = F.weekday(day)
    target = least(weekday, lit(4 if count > 0 else 5)) + count
    return date_add(
        day, (floor(target / 5) * 7 + pmod(target, 5) - weekday).cast("int")
    )


def last_business_day(time: ColumnOrName) -> Column:
    """The last day of the month that falls Monday to Friday."""
    return add_business_days(date_add(last_day(column(time).cast("date")), 1), -1)
