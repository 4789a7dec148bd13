"""Null-safe arithmetic: missing or undefined values produce null instead of raising an error."""

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, least, lit, sqrt, try_divide, when

from fitloom.runtime.frames import ColumnOrName, column, double, quoted

_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_finite(x: ColumnOrName) -> Column:
    """Check whether ``x`` is finite, preserving nulls.

    Spark orders NaN above infinity, so a single comparison rejects both.
    """
    return F.abs(column(x)) < math.inf


def finite(x: ColumnOrName) -> Column:
    """Cast ``x`` to double, replacing NaN and infinity with null."""
    if isinstance(x, str):
        return expr(finite_sql(x))
    return when(is_finite(x), x.cast("double"))


def finite_sql(name: str) -> str:
    """Return ``finite`` as a SQL expression, which is much faster to pass to Spark when there are many columns."""
    return f"IF(abs(DOUBLE({quoted(name)})) < {double(math.inf)}, DOUBLE({quoted(name)}), NULL)"


def row_all(*conditions: ColumnOrName) -> Column:
    """Check whether all conditions are true for each row, treating null as false."""
    return reduce(and_, map(column, conditions)).eqNullSafe(True)


def row_any(*conditions: ColumnOrName) -> Column:
    """Check whether any condition is true for each row, treating null as false."""
    return reduce(or_, map(column, conditions)).eqNullSafe(True)


def all_finite(*cols: ColumnOrName) -> Column:
    """Build a filter for rows where all given columns are non-null and finite."""
    return reduce(and_, map(is_finite, cols))


def safe_divide(
    numerator: ColumnOrName, divisor: ColumnOrName, on_zero: float | None = None
) -> Column:
    """Divide ``numerator`` by ``divisor``, returning ``on_zero`` where the divisor is 0."""
    quotient = try_divide(column(numerator), column(divisor))
    return (
        quotient
        if on_zero is None
        else when(column(divisor) == 0, on_zero).otherwise(quotient)
    )


def floor(x: ColumnOrName) -> Column:
    """Return the floor of ``x`` as a double, so that large values do not overflow."""
    x = column(x)
    return when(
        F.abs(x) < _DOUBLE_INTEGER_THRESHOLD, F.floor(x).cast("double")
    ).otherwise(x)


def ceiling(x: ColumnOrName) -> Column:
    """Return the ceiling of ``x`` as a double."""
    x = column(x)
    return when(F.abs(x) < _DOUBLE_INTEGER_THRESHOLD, ceil(x).cast("double")).otherwise(
        x
    )


def floor_divide(x: ColumnOrName, divisor) -> Column:
    """Divide and round towards negative infinity, like Python's ``//``."""
    return floor(safe_divide(x, divisor))


def remainder(x: ColumnOrName, divisor) -> Column:
    """Return the remainder of ``floor_divide``. It has the divisor's sign, like Python's ``%``."""
    return column(x) - column(divisor) * floor_divide(x, divisor)


def fractional_part(x: ColumnOrName) -> Column:
    """Return the fractional part of ``x``, preserving its sign."""
    return column(x) % 1.0


def integer_part(x: ColumnOrName) -> Column:
    """Truncate ``x`` towards zero."""
    return column(x) - fractional_part(x)


def truncate_to_long(x: ColumnOrName) -> Column:
    """Truncate ``x`` to a 64-bit integer, returning null on overflow."""
    x = column(x)
    return when((x >= -(2.0**63)) & (x < 2.0**63), x.try_cast("long"))


def root(x: ColumnOrName) -> Column:
    """Return the square root, or null for negative values."""
    return when(column(x) >= 0, sqrt(column(x)))


def maximum(a, b) -> Column:
    """Return the larger value, or null if either is null (unlike ``greatest``, which skips nulls)."""
    a, b = column(a), column(b)
    return when(a >= b, a).when(a < b, b)


def copysign(magnitude, sign) -> Column:
    """Return ``magnitude`` with the sign of ``sign``."""
    abs_value = F.abs(column(magnitude))
    sign = column(sign)
    return when(sign < 0, -abs_value).when(sign >= 0, abs_value)


def is_close(a, b, relative: float = 1e-5, absolute: float = 1e-8) -> Column:
    """Check whether ``a`` is within the given tolerance of ``b``."""
    return F.abs(column(a) - column(b)) <= absolute + relative * F.abs(column(b))


def clip(x: ColumnOrName, lower: float, upper: float) -> Column:
    """Clip ``x`` to ``[lower, upper]``, preserving nulls."""
    x = column(x)
    return when(x < lower, lower).when(x > upper, upper).otherwise(x)


def min_max_scale(
    x: ColumnOrName, min_value: float | None, max_value: float | None
) -> Column:
    """Rescale ``x`` from ``[min_value, max_value]`` to [0, 1]. A zero-width range maps to 0."""
    if min_value is None:
        return column(x)
    return (column(x) - min_value) / ((max_value - min_value) or 1.0)


def ceiling_bucket(x: ColumnOrName, width: float, cap: float) -> Column:
    """Return ``ceiling(x / width)``, capped at ``cap``. Missing values also map to ``cap``."""
    return least(ceiling(finite(x) / width), lit(float(cap)))


def floor_bucket(x: ColumnOrName, width: float) -> Column:
    """Return the lower bound of the fixed-width bucket containing ``x``."""
    return floor(finite(x) / width) * width
