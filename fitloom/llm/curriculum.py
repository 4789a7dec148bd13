"""Mix data sources using weights that vary over training, implemented with DataFrame operations only.

A schedule lists a source's weights at evenly spaced knots from the start of training (0) to the end (1), with linear
interpolation between knots. Its integral determines the source's total token budget, and its cumulative integral the
token demand at each point in training. Each source's documents follow a seeded order that repeats every epoch, and
each document is assigned the position where cumulative demand reaches its midpoint. Sorting all documents by position
interleaves the sources according to their schedules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat,
    count,
    element_at,
    first,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fitloom.functions.arrays import bind
from fitloom.operators.joins import lookup
from fitloom.operators.ordering import running_sum, scan
from fitloom.runtime.frames import ColumnOrName, column
from fitloom.runtime.storage import pin

_OUTPUT_COLUMNS = ("size", "source_size", "target", "positions")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct so it can be used as a null-safe join and grouping key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``schedule``, cumulative integral at each knot (``areas``) and mean ``weight``."""
    raw_schedule = col("schedule").cast("array<double>")
    is_valid = (F.size(raw_schedule) > 0) & forall(
        raw_schedule, lambda w: (w >= 0) & (w < float("inf"))
    )
    knots = when(
        F.size(raw_schedule) == 1, concat(raw_schedule, raw_schedule)
    ).otherwise(raw_schedule)
    validated_schedule = when(is_valid & (col("count") == 1), knots).otherwise(
        raise_error(
            "Each source needs exactly one schedule, of finite weights that are not negative."
        )
    )
    deduped = schedules.select(_null_safe_source_key(), "schedule").distinct()
    per_source = deduped.groupBy("source").agg(
        first("schedule").alias("schedule"), count("*").alias("count")
    )
    per_source = per_source.select("source", validated_schedule.alias("schedule"))
    n_steps = F.size("schedule") - 1
    trapezoids = zip_with(
        F.slice("schedule", 1, n_steps),
        F.slice("schedule", 2, n_steps),
        lambda a, b: (a + b) / 2,
    )
    areas = aggregate(
        trapezoids,
        array(lit(0.0)).cast("array<double>"),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )
    return per_source.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1) / n_steps
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Allocate ``volume`` times the total token count by weight, capping each source and redistributing the excess.

    Uses water-filling: all uncapped sources receive the same number of tokens per unit of weight. Sources saturate in
    order of their cap-to-weight ratio, so that rate is the maximum obtained by capping each prefix of this order.
    """
    cap = col("source_size") * float(max_epochs)
    total_size, n_sources = sources.agg(F.sum("source_size"), count("*")).first()
    active_sources = sources.filter("weight > 0").withColumns(
        {"cap": cap, "full_at": cap / col("weight")}
    )
    running_sums = {"caps": running_sum("cap"), "weights": running_sum("weight")}
    active_sources = active_sources.withColumn("name", col("source.name"))
    active_sources = scan(
        active_sources, running_sums, ["full_at", "name"], max_group_rows=n_sources
    )
    # Summing the weights in a fixed order keeps the floating-point total deterministic across runs.
    total_weight = active_sources.agg(F.max("weights")).first()[0]
    remaining_tokens = volume * (total_size or 0) - (col("caps") - col("cap"))
    remaining_weight = greatest(
        (total_weight or 0) - (col("weights") - col("weight")), "weight"
    )
    tokens_per_weight = (
        active_sources.agg(F.max(remaining_tokens / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", least(cap, tokens_per_weight * col("weight")))


def _inverse_cumulative_demand(target_fraction: Column) -> Column:
    """Return the training position at which the source's cumulative demand reaches this fraction of its target."""

    def solve_segment(segment: Column, area: Column) -> Column:
        w0 = get("schedule", segment)
        w1 = get("schedule", segment + 1)
        residual = area - get("areas", segment)
        # Solve w0 * t + (w1 - w0) * t^2 / 2 = residual, using the form that stays valid when w0 == w1.
        root = (
            2
            * residual
            / (w0 + sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * residual, lit(0.0))))
        )
        return (segment + least(root, lit(1.0))) / (F.size("schedule") - 1)

    def solve(area: Column) -> Column:
        return bind(
            F.size(F.filter("areas", lambda x: x < area)) - 1,
            lambda segment: solve_segment(segment, area),
        )

    return bind(target_fraction * element_at("areas", -1), solve)


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    size: ColumnOrName = "size",
    volume: float = 1.0,
    max_epochs: int = 1,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and ``positions`` (one per epoch that samples the row).

    ``schedules`` maps each ``source`` to a ``schedule``, an array of weights. The mixture contains ``volume`` times the
    corpus token count, or less if every source reaches ``max_epochs``. Documents are never split, so each source's
    total is within half a document of its target. ``key`` and ``seed`` determine the order within a source; a source
    of any size is distributed across many tasks. The input is scanned several times, so materialize ``size`` first if
    it is expensive to compute.

    A null source is treated as a regular source, and sources without a schedule are not sampled. Null or negative sizes
    are treated as 0, and those rows are never sampled. Duplicate rows and rows with equal keys are ordered
    consecutively. Existing columns with the same names as the output columns are overwritten; all others are preserved.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs must be at least 1."
        )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    rows = docs.select(
        struct(*map(column, passthrough_cols)).alias("row"),
        col("source").cast("string").alias("source"),
        greatest(column(size).cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), *map(column, key)).alias("draw"),
    )
    source_sizes = rows.groupBy(_null_safe_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    sources = pin(
        source_sizes.join(_integrate_schedules(schedules), "source", "left").fillna(
            0.0, "weight"
        )
    )
    ordered = scan(
        rows, {"reached": running_sum("size")}, "draw", by="source"
    ).withColumn("source", _null_safe_source_key())
    ordered = lookup(ordered, _with_targets(sources, volume, max_epochs), "source")

    midpoint = col("reached") - col("size") / 2
    offsets = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda n: n * col("source_size") + midpoint,
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets,
        lambda offset: _inverse_cumulative_demand(offset / col("target")),
    )
    return ordered.withColumn("positions", positions).select("row.*", *_OUTPUT_COLUMNS)


def training_order(positioned_docs: DataFrame) -> DataFrame:
    """Explode the output of ``assign_positions`` into ``epoch`` and ``position`` rows, globally sorted by position.

    If the result is written without repartitioning, reading the files in name order yields the training sequence.
    Existing ``epoch`` and ``position`` columns are overwritten.
    """
    samples = positioned_docs.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return samples.drop("positions", "source_size", "target").orderBy(
        "position", "source"
    )
