"""Data profiling: counts, exact and approximate quantiles, histograms, density grids and correlations.

Null, NaN and infinity all count as missing, and missing values are skipped.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    floor,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    product,
    rand,
    row_number,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from fitloom.functions.numeric import finite, finite_sql
from fitloom.operators import ordering
from fitloom.operators.columns import missing_as_null
from fitloom.operators.joins import lookup
from fitloom.runtime.batches import reduce_batches, to_numpy
from fitloom.runtime.frames import column, create_local_dataframe, names, quoted
from fitloom.runtime.storage import pin, stash

REDUCERS = {
    "count": F.count,
    "n_distinct": count_distinct,
    "sum": F.sum,
    "product": product,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "std": stddev_pop,
    "var": var_pop,
    "std_sample": stddev_samp,
    "var_sample": var_samp,
    "all": bool_and,
    "any": bool_or,
}
_BRACKET_ACCURACY = 1000
_MIN_ROWS_FOR_BRACKETING = 10_000
_BRACKET_WIDTHS, _BRACKET_DEVIATIONS = 7, 5
_SKETCH_SAMPLE_FRACTION = 1 / 16

Names = str | Sequence[str]


def aggregate(
    df: DataFrame, columns: Names, reducers: Names, by: Names = (), keep_null_keys=False
) -> DataFrame:
    """Apply each of the named ``REDUCERS`` to each column, per group, producing columns such as ``age_mean``."""
    cleaned_df = missing_as_null(df)
    if names(by) and not keep_null_keys:
        cleaned_df = cleaned_df.dropna(subset=[quoted(key) for key in names(by)])
    agg_exprs = [
        REDUCERS[reducer](column(name)).alias(f"{name}_{reducer}")
        for name in names(columns)
        for reducer in names(reducers)
    ]
    return cleaned_df.groupBy(*map(column, names(by))).agg(*agg_exprs)


def column_statistics(
    df: DataFrame, columns: Sequence[str], reducers: Sequence[str]
) -> dict[str, tuple]:
    """Compute the named ``REDUCERS`` for each numeric column in a single pass."""
    agg_exprs = [
        REDUCERS[reducer](column(name)) for name in columns for reducer in reducers
    ]
    values = iter(_finite_columns(df, columns).agg(*agg_exprs).collect()[0])
    return {name: tuple(next(values) for _ in reducers) for name in columns}


def _finite_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*(f"{finite_sql(name)} AS {quoted(name)}" for name in columns))


def _unpivot_by_position(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    return df.select(posexplode(array(*values)).alias("column_no", "value")).filter(
        "value IS NOT NULL"
    )


def centre(
    df: DataFrame, columns: Sequence[str], on_grand_mean: bool = False
) -> DataFrame:
    """Centre each column on its own mean, or on the mean across all ``columns`` if ``on_grand_mean`` is set."""
    statistics = column_statistics(df, columns, ["mean", "count"])
    means = {name: mean or 0.0 for name, (mean, _) in statistics.items()}
    if on_grand_mean:
        counts = [count for _, count in statistics.values()]
        means = dict.fromkeys(
            columns, float(np.dot(list(means.values()), counts)) / max(sum(counts), 1)
        )
    return df.withColumns({name: finite(name) - mean for name, mean in means.items()})


def info(df: DataFrame) -> DataFrame:
    """Return each column's data type and count of non-missing values."""
    entries = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("type"),
            F.count(column(name)).alias("n_present"),
        )
        for name, dtype in df.dtypes
    ]
    return (
        missing_as_null(df)
        .agg(array(*entries).alias("entries"))
        .select(inline("entries"))
    )


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Return each distinct value with its count ``n`` and relative frequency ``share``, most frequent first."""
    values = missing_as_null(df.select(column(name))).dropna()
    counts = values.groupBy(column(name)).agg(F.count("*").alias("n"))
    frequencies = counts.withColumn(
        "share", col("n") / values.agg(F.count("*")).scalar()
    )
    return frequencies.orderBy(desc("n"), column(name))


def mode(df: DataFrame, name: str, by: Names = ()) -> DataFrame:
    """Return the most frequent value per group and its count ``n``, breaking ties by lowest value."""
    by, value = [column(key) for key in names(by)], column(name)
    counts = (
        missing_as_null(df)
        .filter(value.isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias("n"))
    )
    return counts.groupBy(*by).agg(
        min_by(value, struct(-col("n"), value)).alias(name), F.max("n").alias("n")
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Compute the mode of each column, of any type, in a single pass, breaking ties by lowest value."""
    values = [column(name) for name in columns]
    cleaned_df = missing_as_null(df.select(*values))
    counts = cleaned_df.groupingSets([[value] for value in values], *values).agg(
        (-F.count("*")).alias("_rarity")
    )
    modes = [
        min_by(value, when(value.isNotNull(), struct("_rarity", value)))
        for value in values
    ]
    return dict(zip(columns, counts.agg(*modes).collect()[0]))


def extreme_rows(
    df: DataFrame, name: str, by: Names = (), highest: bool = True
) -> DataFrame:
    """Return all rows with their group's maximum value, or its minimum if ``highest`` is false."""
    keyed_df = df.withColumn(
        "_group", struct(lit(0).alias("_all"), *map(column, names(by)))
    )
    extremes = pin(
        keyed_df.groupBy("_group").agg(
            (F.max if highest else F.min)(finite(name)).alias("_extreme")
        )
    )
    return (
        lookup(keyed_df, extremes, "_group")
        .filter(finite(name) == col("_extreme"))
        .drop("_group", "_extreme")
    )


def _cumulative_count_scans() -> dict[str, ordering.Scan]:
    return {"_through": ordering.running_sum("n"), "_total": ordering.group_sum("n")}


def _quantile(q: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile from distinct values and their cumulative counts."""
    rank = (col("_total") - 1) * q
    lower, upper = (
        F.min(when(col("_through") > round_fn(rank), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(rank % 1.0)


def quantiles(
    df: DataFrame, name: str, qs: Sequence[float], by: Names = ()
) -> DataFrame:
    """Compute exact, interpolated quantiles per group as the array column ``quantiles``.

    Spark's ``percentile`` gathers all of a group's values in one task. This ranks the distinct values across tasks.
    """
    by = names(by)
    values = df.select(*map(column, by), finite(name).alias("value")).filter(
        "value IS NOT NULL"
    )
    counts = stash(
        values.groupBy(*map(column, by), "value").agg(F.count("*").alias("n"))
    )
    ranked_df = ordering.scan(counts, _cumulative_count_scans(), "value", by)
    return ranked_df.groupBy(*map(column, by)).agg(
        array(*map(_quantile, qs)).alias("quantiles")
    )


def approximate_quantiles(
    df: DataFrame, name: str, qs: Sequence[float], by: Names = (), rank_error=1e-4
) -> DataFrame:
    """Compute each group's exact count ``n`` and ``quantiles`` with a rank error of at most ``rank_error * n``."""
    value = finite(name)
    sketch = percentile_approx(value, list(qs), math.ceil(1 / rank_error))
    grouped = df.filter(value.isNotNull()).groupBy(*map(column, names(by)))
    return grouped.agg(F.count("*").alias("n"), sketch.alias("quantiles"))


def _estimate_quantile_brackets(
    values: DataFrame, q: float
) -> list[tuple[int, float, list[float] | None]]:
    """Return (count, relative rank margin, bounds) for each column.

    The bounds are estimated from a sample and contain the quantile with high probability. They are ``None`` if the
    column has too few values.
    """
    margins = [
        3 * 2**exponent / _BRACKET_ACCURACY for exponent in range(_BRACKET_WIDTHS)
    ]
    percentiles_sql = ", ".join(
        f"{max(q - margin, 0)}D, {min(q + margin, 1)}D" for margin in margins
    )
    renamed_df = values.toDF(*(f"value{index}" for index in range(len(values.columns))))
    sample_sql = "IF(is_drawn, {0}, NULL)"
    sketch_sql = f"(count({{0}}), count({sample_sql}), percentile_approx({sample_sql}, array({percentiles_sql}), {_BRACKET_ACCURACY}))"
    flagged_df = renamed_df.withColumn("is_drawn", rand(0) < _SKETCH_SAMPLE_FRACTION)
    brackets = []
    for count, n_sampled, edges in flagged_df.selectExpr(
        *map(sketch_sql.format, renamed_df.columns)
    ).collect()[0]:
        min_margin = 1 / _BRACKET_ACCURACY + _BRACKET_DEVIATIONS * math.sqrt(
            0.25 / max(n_sampled, 1)
        )
        margin_index = bisect_left(margins, min_margin)
        if count < _MIN_ROWS_FOR_BRACKETING or margin_index == len(margins):
            brackets.append((count, 1.0, None))
        else:
            low, high = edges[2 * margin_index : 2 * margin_index + 2]
            bounds = [
                low if q > margins[margin_index] else -math.inf,
                high if q < 1 - margins[margin_index] else math.inf,
            ]
            brackets.append((count, margins[margin_index], bounds))
    return brackets


def _ranked_quantiles(
    df: DataFrame, values: Sequence[Column], q: float, most_distinct: int
) -> list[float | None]:
    counts = (
        _unpivot_by_position(df, values)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n"))
    )
    if most_distinct > ordering.ROWS_PER_RANGE:
        counts = stash(counts)
    ranked_df = ordering.scan(
        counts,
        _cumulative_count_scans(),
        "value",
        "column_no",
        max_group_rows=most_distinct,
    )
    results = dict(ranked_df.groupBy("column_no").agg(_quantile(q)).collect())
    return [results.get(index) for index in range(len(values))]


def column_quantile(
    df: DataFrame, columns: Sequence[str], q: float = 0.5
) -> dict[str, float | None]:
    """Compute one exact quantile (the median by default) of each column with minimal shuffling.

    The first pass estimates bounds on the quantile from a sketch of sampled rows. The second pass counts all rows,
    mapping values outside the bounds to negative or positive infinity. This preserves the target ranks while leaving
    few distinct values to rank. If the quantile is outside its bounds, all values of that column are ranked instead.
    """
    values = _finite_columns(df, columns)
    clamped = []
    most_distinct = 0
    brackets = _estimate_quantile_brackets(values, q)
    for value, (count, margin, bounds) in zip(map(column, columns), brackets):
        if bounds:
            value = (
                when(value < bounds[0], -math.inf)
                .when(value > bounds[1], math.inf)
                .otherwise(value)
            )
        clamped.append(value)
        most_distinct = max(most_distinct, min(count, math.ceil(4 * margin * count)))
    results = dict(zip(columns, _ranked_quantiles(values, clamped, q, most_distinct)))
    if retry_columns := [
        name
        for name, value in results.items()
        if value is not None and not math.isfinite(value)
    ]:
        max_count = max(count for count, *_ in brackets)
        results |= zip(
            retry_columns,
            _ranked_quantiles(values, [*map(column, retry_columns)], q, max_count),
        )
    return results


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise each numeric column in one row: counts, sum, mean, stddev, variance, min, max and exact quartiles."""
    unpivoted_df = df.select(
        posexplode(array(*map(finite, columns))).alias("column_no", "value")
    )
    counts = stash(
        unpivoted_df.groupBy("column_no", "value").agg(F.count("*").alias("n"))
    )
    value, n = col("value"), col("n")
    scans = {**_cumulative_count_scans(), "_sum": ordering.group_sum(value * n)}
    ranked_df = ordering.scan(
        counts.filter(value.isNotNull()), scans, "value", "column_no"
    )
    sum_of_squares = F.sum(n * F.pow(value - col("_sum") / col("_total"), 2))
    statistics = ranked_df.groupBy("column_no").agg(
        F.sum(n).alias("n"),
        F.count("*").alias("n_distinct"),
        F.max("_sum").alias("total"),
        (F.max("_sum") / F.sum(n)).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std_sample"),
        (sum_of_squares / F.sum(n)).alias("var_population"),
        F.min(value).alias("minimum"),
        _quantile(0.25).alias("q25"),
        _quantile(0.5).alias("median"),
        _quantile(0.75).alias("q75"),
        F.max(value).alias("maximum"),
    )
    missing_counts = counts.filter(value.isNull()).select(
        "column_no", n.alias("n_missing")
    )
    names_df = create_local_dataframe(
        df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    summary_df = names_df.join(missing_counts, "column_no", "left").join(
        statistics, "column_no", "left"
    )
    count_columns = ["n", "n_missing", "n_distinct"]
    return summary_df.fillna(0, count_columns).select(
        "column_name", *count_columns, *statistics.columns[3:]
    )


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int | Sequence[float] = 10
) -> DataFrame:
    """Compute counts and densities per column and bin, including empty bins. The last bin includes its upper edge.

    ``bins`` is either the number of equal-width bins over each column's range or a sequence of bin edges. Values
    outside the edges are ignored.
    """
    bin_exprs, bin_rows = [], []
    for name, (low, high) in column_statistics(df, columns, ["min", "max"]).items():
        if low is None:
            continue
        if isinstance(bins, int):
            low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
            edges = [low + i * (high - low) / bins for i in range(bins + 1)]
            bin_expr = floor(try_divide(bins * (finite(name) - low), lit(high - low)))
        else:
            edges = [float(edge) for edge in bins]
            bin_index = sum((finite(name) >= edge).cast("long") for edge in edges[1:])
            bin_expr = when(finite(name).between(edges[0], edges[-1]), bin_index)
        bin_rows += [
            (len(bin_exprs), name, i, *edges[i : i + 2]) for i in range(len(edges) - 1)
        ]
        bin_exprs.append(bin_expr)
    last_bin = (bins if isinstance(bins, int) else len(bins) - 1) - 1
    unpivoted_df = _unpivot_by_position(df, bin_exprs or [lit(None).cast("long")])
    counts = unpivoted_df.groupBy(
        "column_no", least("value", lit(last_bin)).cast("int").alias("bin_no")
    ).count()
    schema = "column_no int, column_name string, bin_no int, lower_edge double, upper_edge double"
    bins_df = create_local_dataframe(df.sparkSession, bin_rows, schema).join(
        counts, ["column_no", "bin_no"], "left"
    )
    n = coalesce("count", lit(0))
    area = (col("upper_edge") - col("lower_edge")) * F.sum(n).over(
        Window.partitionBy("column_no")
    )
    density = try_divide(n, area)
    return bins_df.select(
        "column_name",
        "bin_no",
        "lower_edge",
        "upper_edge",
        n.alias("n"),
        density.alias("density"),
    )


def density_grid(
    df: DataFrame, x: str, y: str, cells_per_unit: float, aggregates: dict[str, Column]
) -> DataFrame:
    """Bin points into a square grid and aggregate each non-empty cell, for use in a scatter map."""
    cell_x, cell_y = (
        floor(finite(axis) * cells_per_unit).try_cast("int") for axis in (x, y)
    )
    binned_df = df.withColumns({"cell_x": cell_x, "cell_y": cell_y}).dropna(
        subset=["cell_x", "cell_y"]
    )
    return binned_df.groupBy("cell_x", "cell_y").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


@dataclass(frozen=True)
class _PairSums:
    """Pairwise statistics. Entry ``[a, b]`` describes column ``a`` over rows where ``a`` and ``b`` are non-missing."""

    count: np.ndarray
    total: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_PairSums":
        is_valid = ~np.isnan(values)
        weights = is_valid.astype(float)
        filled = np.where(is_valid, values, 0.0)
        minima = np.column_stack(
            [np.fmin.reduce(values[mask], initial=np.inf) for mask in is_valid.T]
        )
        maxima = np.column_stack(
            [np.fmax.reduce(values[mask], initial=-np.inf) for mask in is_valid.T]
        )
        return cls(
            weights.T @ weights,
            filled.T @ weights,
            (filled**2).T @ weights,
            filled.T @ filled,
            minima,
            maxima,
        )

    def __add__(self, other: "_PairSums") -> "_PairSums":
        return _PairSums(
            self.count + other.count,
            self.total + other.total,
            self.squares + other.squares,
            self.products + other.products,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    def correlation(self, a: int, b: int) -> float | None:
        a, b = sorted((a, b))
        if not (
            self.lowest[a, b] < self.highest[a, b]
            and self.lowest[b, a] < self.highest[b, a]
        ):
            return None
        n = self.count[a, b]
        sums_of_squares = [
            self.squares[i, j] - self.total[i, j] ** 2 / n for i, j in ((a, b), (b, a))
        ]
        comoment = self.products[a, b] - self.total[a, b] * self.total[b, a] / n
        return (
            1.0
            if a == b
            else float(np.clip(comoment / np.sqrt(sums_of_squares).prod(), -1, 1))
        )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using pairwise-complete rows.

    ``rank_no`` ranks the pairs for each ``variable_a`` by descending correlation.
    """
    means = np.array(
        [mean or 0.0 for (mean,) in column_statistics(df, columns, ["mean"]).values()]
    )
    sums = reduce_batches(
        _finite_columns(df, columns),
        lambda batch: _PairSums.of(
            np.column_stack([to_numpy(values) for values in batch.columns]) - means
        ),
    ) or _PairSums.of(np.empty((0, len(columns))))
    pairs = [
        (name_a, name_b, int(sums.count[a, b]), sums.correlation(a, b))
        for a, name_a in enumerate(columns)
        for b, name_b in enumerate(columns)
    ]
    pairs_df = create_local_dataframe(
        df.sparkSession,
        pairs,
        "variable_a string, variable_b string, n bigint, correlation double",
    )
    rank_window = Window.partitionBy("variable_a").orderBy(
        desc("correlation"), "variable_b"
    )
    return pairs_df.withColumn("rank_no", row_number().over(rank_window))


def mean_vectors(
    df: DataFrame, vector: str, width: int, by: Names = (), name: str = "mean"
) -> DataFrame:
    """Compute the element-wise mean of an array column per group, along with the group's row count ``n``."""
    means_sql = ", ".join(f"avg({quoted(vector)}[{index}])" for index in range(width))
    return df.groupBy(*map(column, names(by))).agg(
        F.count("*").alias("n"), F.expr(f"array({means_sql})").alias(name)
    )
