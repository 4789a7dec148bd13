"""Distributed window operations that scale to arbitrarily large groups.

A standard window sends a whole group, or the whole table, to one task. Here the rows are first split into range
partitions of about equal size, so a skewed group is spread over many of them. Windows run within each range.
Cross-range state, such as a prefix sum, comes from a summary table with at most two rows per range, because only
a group that contains a range boundary can span ranges.

The sort key must be unique within a group. The input is read more than once, so ``stash`` it if it is expensive.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from fitloom.functions import draws
from fitloom.functions.numeric import finite
from fitloom.runtime.frames import ColumnOrName, column, names, quoted
from fitloom.runtime.session import get_parallelism

ROWS_PER_RANGE = 500_000
MAX_RANGES = 32_768
_MIN_ROWS_PER_RANGE = 256
_SAMPLES_PER_RANGE = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Null sorts as the smallest value."""

    name: str
    descending: bool = False

    def reversed(self) -> "SortKey":
        return SortKey(self.name, not self.descending)

    def ordering(self) -> Column:
        return column(self.name).desc() if self.descending else column(self.name)


Order = str | SortKey | Sequence[str | SortKey]


def desc(name: str) -> SortKey:
    """Return a descending sort key for a column."""
    return SortKey(name, descending=True)


def sort_keys(order_by: Order) -> list[SortKey]:
    """Normalise a sort specification to a list of sort keys."""
    keys = [order_by] if isinstance(order_by, str | SortKey) else order_by
    return [SortKey(key) if isinstance(key, str) else key for key in keys]


def reverse_order(order_by: Order) -> list[SortKey]:
    """Reverse the direction of every sort key."""
    return [key.reversed() for key in sort_keys(order_by)]


class WindowFrames:
    """Window specifications for a given partitioning and sort order."""

    def __init__(self, partition_by: Sequence[str], order_by: Order):
        self.whole = Window.partitionBy(*map(column, partition_by))
        self.order = sort_keys(order_by)
        self.ordered = self.whole.orderBy(*(key.ordering() for key in self.order))

    @property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def earlier(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def later(self) -> WindowSpec:
        """The following rows, in reverse order because Spark recomputes an unbounded following frame for every row."""
        reversed_window = self.whole.orderBy(
            *(key.ordering() for key in reverse_order(self.order))
        )
        return reversed_window.rowsBetween(Window.unboundedPreceding, -1)

    def place_of(self, value: Column) -> Column:
        """Return the row's sort key, or null if ``value`` is null. Sort keys must be ascending and non-null."""
        if any(key.descending for key in self.order):
            raise ValueError("Neighbouring values need an ascending order.")
        first, *others = (column(key.name) for key in self.order)
        return when(value.isNotNull(), struct(first, *others) if others else first)


@dataclass(frozen=True)
class Scan:
    """The stages of a distributed scan: per-range window, per-range aggregate, cross-range carry and final merge."""

    within: Callable[[WindowFrames], Column]
    summary: Callable[[WindowFrames], Column]
    carry: Callable[[Column, WindowFrames], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> Scan:
    """Sum the non-null values up to and including the current row; 0 if there are none."""
    value, zero = column(value), lit(0)
    return Scan(
        lambda frames: F.sum(value).over(frames.so_far),
        lambda frames: F.sum(value),
        lambda sums, frames: F.sum(sums).over(frames.earlier),
        lambda partial, carry: coalesce(partial, zero) + coalesce(carry, zero),
    )


def running_count(value: ColumnOrName) -> Scan:
    """Count the non-null values up to and including the current row."""
    return running_sum(column(value).isNotNull().cast("long"))


def position() -> Scan:
    """Compute each row's zero-based position in its group, without gaps."""
    return Scan(
        lambda frames: row_number().over(frames.ordered),
        lambda frames: F.count("*"),
        lambda counts, frames: F.sum(counts).over(frames.earlier),
        lambda partial, carry: coalesce(carry, lit(0)) + partial - 1,
    )


def group_sum(value: ColumnOrName) -> Scan:
    """Sum ``value`` over the current row's entire group."""
    value = column(value)
    return Scan(
        lambda frames: F.sum(value).over(frames.whole),
        lambda frames: F.sum(value),
        lambda sums, frames: F.sum(sums).over(frames.whole),
        lambda partial, carry: coalesce(carry, partial),
    )


def group_size() -> Scan:
    """Count the rows in the current row's group."""
    return group_sum(lit(1))


def preceding_min(value: ColumnOrName) -> Scan:
    """Compute the minimum over the preceding rows; null for the first row."""
    value = column(value)
    return Scan(
        lambda frames: F.min(value).over(frames.earlier),
        lambda frames: F.min(value),
        lambda minima, frames: F.min(minima).over(frames.earlier),
        least,
    )


def previous_value(value: ColumnOrName) -> Scan:
    """Find the last non-null value before the current row."""
    value = column(value)
    return Scan(
        lambda frames: last(value, ignorenulls=True).over(frames.earlier),
        lambda frames: max_by(value, frames.place_of(value)),
        lambda last_values, frames: last(last_values, ignorenulls=True).over(
            frames.earlier
        ),
        coalesce,
    )


def next_value(value: ColumnOrName) -> Scan:
    """Find the first non-null value after the current row."""
    value = column(value)
    return Scan(
        lambda frames: last(value, ignorenulls=True).over(frames.later),
        lambda frames: min_by(value, frames.place_of(value)),
        lambda first_values, frames: last(first_values, ignorenulls=True).over(
            frames.later
        ),
        coalesce,
    )


class RangePartitions:
    """A DataFrame range-partitioned on ``(by, order_by)``, with range IDs in the ``_range`` column of ``rows``.

    The boundaries come from a bounded sample and are embedded in the plan, so they are identical on every pass.
    Use a lower ``rows_per_range`` than the default for wide rows.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Order,
        by: str | Sequence[str] = (),
        n_rows: int | None = None,
        rows_per_range: int | None = None,
    ):
        self.by = names(by)
        self.frames = WindowFrames(["_range", *self.by], order_by)
        self.across = WindowFrames(self.by, "_range")
        keys = sort_keys(self.by) + self.frames.order
        n_rows = df.count() if n_rows is None else n_rows
        min_ranges = min(
            4 * get_parallelism(df.sparkSession), n_rows / _MIN_ROWS_PER_RANGE
        )
        depth = math.ceil(
            math.log2(
                min(
                    MAX_RANGES,
                    max(2, min_ranges, n_rows / (rows_per_range or ROWS_PER_RANGE)),
                )
            )
        )
        group_hash = f"xxhash64({', '.join(map(quoted, self.by)) or 0})"
        sample = self._sorted_sample(
            df, keys, group_hash, _SAMPLES_PER_RANGE << depth, n_rows
        )
        bounds = [sample[len(sample) * i >> depth] for i in range(1 << depth)]
        self.rows = self._search(df, keys, [key for key, _ in bounds], depth)
        boundary_hashes = ", ".join(
            f"{group}L" for group in sorted({group for _, group in bounds[1:]})
        )
        self.may_span = expr(f"{group_hash} IN ({boundary_hashes})")

    @staticmethod
    def _sorted_sample(
        df: DataFrame, keys: list[SortKey], group_hash: str, size: int, n_rows: int
    ) -> list:
        key_json = to_json(
            struct(*(column(key.name) for key in keys)), _LOSSLESS_JSON_OPTIONS
        )
        sampled = df.filter(
            draws.uniform([key.name for key in keys], "range cuts")
            < size / max(n_rows, 1)
        )
        ordered = sampled.orderBy(*(key.ordering() for key in keys)).select(
            key_json, expr(group_hash)
        )
        return ordered.limit(2 * size).collect() or [("{}", 0)]

    @staticmethod
    def _search(
        df: DataFrame, keys: list[SortKey], bounds: list[str], depth: int
    ) -> DataFrame:
        """Assign range IDs by binary search over the boundaries, unrolled into one comparison per level."""
        schema = ArrayType(
            StructType(
                [StructField(key.name, df.schema[key.name].dataType) for key in keys]
            )
        )
        pairs = [
            (quoted(key.name), f"_cut.{quoted(key.name)}")[
                :: -1 if key.descending else 1
            ]
            for key in keys
        ]
        left, right = (
            ", ".join(f"{name} AS k{i}" for i, name in enumerate(side))
            for side in zip(*pairs)
        )
        child_index = expr(f"2 * _range + IF(struct({left}) >= struct({right}), 1, 0)")
        df = df.withColumn("_range", lit(0))
        for level in range(depth):
            stride = len(bounds) >> level
            pivots = from_json(
                lit(f"[{','.join(bounds[stride // 2 :: stride])}]"),
                schema,
                _LOSSLESS_JSON_OPTIONS,
            )
            df = df.withColumn("_cut", get(pivots, "_range")).withColumn(
                "_range", child_index
            )
        return df.drop("_cut")

    def attach(self, rows: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast-join cross-range values onto ``rows``. ``carry_df`` has at most ``2 * MAX_RANGES`` rows."""
        aliases = {
            name: f"_carried_key{i}" for i, name in enumerate(["_range", *self.by])
        }
        condition = expr(
            " AND ".join(
                f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
            )
        )
        return rows.join(
            broadcast(carry_df.withColumnsRenamed(aliases)), condition, "left"
        ).drop(*aliases.values())


def scan(
    df: DataFrame,
    columns: dict[str, Scan],
    order_by: Order,
    by: str | Sequence[str] = (),
    n_rows: int | None = None,
    max_group_rows: float = math.inf,
) -> DataFrame:
    """Add order-dependent ``columns`` within each ``by`` group, with one shuffle of the rows.

    Passing ``n_rows`` avoids a count; it only controls the number of ranges, so an estimate is enough. If
    ``max_group_rows``, a guaranteed upper bound on group size, fits in one range, standard windows are used instead.
    """
    if max_group_rows <= ROWS_PER_RANGE:
        frames = WindowFrames(names(by), order_by)
        null_carry = lit(None)
        return df.withColumns(
            {
                name: op.combine(op.within(frames), null_carry)
                for name, op in columns.items()
            }
        )
    ranges = RangePartitions(df, order_by, by, n_rows)
    carry_ops = {f"_carried{i}": op for i, op in enumerate(columns.values())}
    summaries = (
        ranges.rows.filter(ranges.may_span)
        .groupBy("_range", *map(column, ranges.by))
        .agg(*(op.summary(ranges.frames).alias(name) for name, op in carry_ops.items()))
    )
    carry_df = summaries.withColumns(
        {name: op.carry(col(name), ranges.across) for name, op in carry_ops.items()}
    )
    partial_df = ranges.rows.withColumns(
        {name: op.within(ranges.frames) for name, op in columns.items()}
    )
    combined = {
        name: op.combine(column(name), col(carry))
        for name, (carry, op) in zip(columns, carry_ops.items())
    }
    return (
        ranges.attach(partial_df, carry_df)
        .withColumns(combined)
        .drop("_range", *carry_ops)
    )


def with_position(
    df: DataFrame,
    order_by: Order,
    by: str | Sequence[str] = (),
    name: str = "position",
    n_rows: int | None = None,
) -> DataFrame:
    """Add each row's zero-based position in its group."""
    return scan(df, {name: position()}, order_by, by, n_rows)


def with_next_values(
    df: DataFrame,
    value: ColumnOrName,
    count: int,
    order_by: Order,
    by: str | Sequence[str] = (),
    name="upcoming",
) -> DataFrame:
    """Add an array of the next ``count`` rows' values, shorter at the end of a group. ``value`` must not be null."""
    ranges = RangePartitions(df, order_by, by)
    lookahead = ranges.frames.ordered.rowsBetween(1, count)
    numbered = ranges.rows.filter(ranges.may_span).withColumn(
        "_place", row_number().over(ranges.frames.ordered)
    )
    range_heads = (
        numbered.filter(col("_place") <= count)
        .groupBy("_range", *map(column, ranges.by))
        .agg(
            array_sort(collect_list(struct("_place", column(value).alias("value"))))[
                "value"
            ].alias("_heads")
        )
    )
    following_values = flatten(
        collect_list("_heads").over(ranges.across.ordered.rowsBetween(1, count))
    )
    carry_df = range_heads.withColumn("_heads", F.slice(following_values, 1, count))
    joined = ranges.attach(
        ranges.rows.withColumn(name, collect_list(column(value)).over(lookahead)),
        carry_df,
    )
    needs_carry = (F.size(column(name)) < count) & col("_heads").isNotNull()
    extended = F.slice(concat(column(name), "_heads"), 1, count)
    return joined.withColumn(
        name, when(needs_carry, extended).otherwise(column(name))
    ).drop("_heads")


def integer_divide(dividend, divisor) -> Column:
    """Perform integer division without losing precision on 64-bit values."""
    return call_function("div", column(dividend), column(divisor))


def chunk_number(place: ColumnOrName, size, n_chunks: int) -> Column:
    """Map a position among ``size`` rows to one of ``n_chunks`` consecutive chunks; the first ones take extra rows."""
    place, size = column(place), column(size)
    base_size = integer_divide(size, n_chunks)
    remainder = size % n_chunks
    in_large_chunk = place < remainder * (base_size + 1)
    small_chunk_index = integer_divide(place - remainder, greatest(base_size, lit(1)))
    return (
        when(in_large_chunk, integer_divide(place, base_size + 1))
        .otherwise(small_chunk_index)
        .cast("int")
    )


def _null_if_missing(df: DataFrame, key: SortKey) -> Column:
    return (
        finite(key.name)
        if isinstance(df.schema[key.name].dataType, DoubleType | FloatType)
        else column(key.name)
    )


def _sorted(df: DataFrame, order_by: Order, backwards: bool = False) -> DataFrame:
    asc_, desc_ = (
        (desc_nulls_first, asc_nulls_first)
        if backwards
        else (asc_nulls_last, desc_nulls_last)
    )
    return df.orderBy(
        *(
            (desc_ if key.descending else asc_)(_null_if_missing(df, key))
            for key in sort_keys(order_by)
        )
    )


def sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the rows. Null, NaN and infinity are treated as missing and sort last in either direction."""
    return _sorted(df, order_by)


def with_sorted_position(
    df: DataFrame, order_by: Order, name: str = "position", n_rows: int | None = None
):
    """Add each row's zero-based position in ``sort`` order."""
    sort_columns, keys = {}, []
    for i, key in enumerate(sort_keys(order_by)):
        sort_columns |= {
            f"_missing{i}": _null_if_missing(df, key).isNull(),
            f"_value{i}": _null_if_missing(df, key),
        }
        keys += [f"_missing{i}", SortKey(f"_value{i}", key.descending)]
    return with_position(
        df.withColumns(sort_columns), keys, name=name, n_rows=n_rows
    ).drop(*sort_columns)


def head(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ``sort`` order, without a full sort."""
    return _sorted(df, order_by).limit(n)


def tail(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows in ``sort`` order."""
    return head(_sorted(df, order_by, backwards=True).limit(n), order_by, n)


def top_k(df: DataFrame, score: str, k: int, ties: Order) -> DataFrame:
    """Return the ``k`` highest-scoring rows, with missing scores last and ``ties`` as the tiebreaker."""
    return head(df, [desc(score), *sort_keys(ties)], k)


def take(
    df: DataFrame,
    order_by: Order,
    positions: slice | Sequence[int],
    name: str = "position",
) -> DataFrame:
    """Select rows by a slice or list of zero-based positions in ``sort`` order. Negative ones count from the end."""
    n_rows = df.count()
    numbered = with_sorted_position(df, order_by, name, n_rows)
    row_index = column(name)
    if not isinstance(positions, slice):
        return numbered.filter(
            row_index.isin([range(n_rows)[index] for index in positions])
        )
    indices = range(n_rows)[positions]
    if not indices:
        return numbered.limit(0)
    min_index, max_index = sorted((indices[0], indices[-1]))
    return numbered.filter(
        row_index.between(min_index, max_index)
        & ((row_index - min_index) % abs(indices.step) == 0)
    )


def first_per_group(
    df: DataFrame,
    by: str | Sequence[str],
    order_by: Order,
    n: int,
    rank: str | None = None,
):
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank`` if provided.

    Up to its window group limit, Spark keeps only ``n`` rows per group in each partition before it shuffles, so a
    skewed group stays small. Above that limit the rows are numbered using range partitions.
    """
    name = rank or "_rank"
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            name, row_number().over(WindowFrames(names(by), order_by).ordered)
        )
    else:
        ranked = with_position(df, order_by, by, name).withColumn(
            name, column(name) + 1
        )
    return ranked.filter(column(name) <= n).drop("_rank")
