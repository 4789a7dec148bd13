"""Training data from ordered rows: sliding windows, frame stacking, interpolation, padding and early stopping."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    min_by,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from fitloom.functions import arrays, vectors
from fitloom.functions.text import find_all_matches
from fitloom.operators import ordering
from fitloom.operators.joins import lookup
from fitloom.runtime.frames import collect_bounded, column, names
from fitloom.runtime.storage import pin

Names = str | Sequence[str]


def running_mean(
    df: DataFrame, value: str, order_by: ordering.Order, by: Names = ()
) -> DataFrame:
    """Add ``n_so_far`` and ``running_mean``: the count and mean of the values up to and including each row."""
    scans = {
        "n_so_far": ordering.running_count(value),
        "running_mean": ordering.running_sum(value),
    }
    return ordering.scan(df, scans, order_by, by).withColumn(
        "running_mean", try_divide("running_mean", "n_so_far")
    )


def sliding_windows(
    df: DataFrame, value: str, n_steps: int, order_by: ordering.Order, by: Names = ()
) -> DataFrame:
    """Build complete windows of length ``n_steps``: ``inputs`` starts at the row and ``targets`` one step later."""
    rows = ordering.with_next_values(
        df, value, n_steps, order_by, by, "targets"
    ).filter(size("targets") == n_steps)
    inputs = concat(array(column(value)), F.slice("targets", 1, n_steps - 1))
    return rows.select(*map(column, df.columns), inputs.alias("inputs"), "targets")


def stack_recent(
    df: DataFrame,
    value: str,
    n: int,
    order_by: ordering.Order,
    by: Names = (),
    name="recent",
):
    """Add an array of the current and ``n - 1`` preceding values, oldest first; shorter at the start of a group."""
    rows = ordering.with_next_values(
        df, value, max(n - 1, 1), ordering.reverse_order(order_by), by, name
    )
    return rows.withColumn(
        name, reverse(F.slice(array_prepend(column(name), column(value)), 1, n))
    )


def blend_with_next(
    df: DataFrame, key: str, vector: str, n_steps: int, by: Names = ()
) -> DataFrame:
    """Linearly interpolate ``n_steps`` points from each vector to the next in its group by key, wrapping around."""
    rows = df.withColumn(
        "_group", struct(lit(0).alias("_all"), *map(column, names(by)))
    )
    entry = struct(column(key).alias("key"), column(vector).alias("vector"))
    first_entries = pin(
        rows.groupBy("_group").agg(min_by(entry, column(key)).alias("_first"))
    )
    with_next = lookup(
        ordering.scan(rows, {"_next": ordering.next_value(entry)}, key, by),
        first_entries,
        "_group",
    )
    with_next = with_next.withColumn("_next", coalesce("_next", "_first"))
    exploded = with_next.withColumn(
        "step_no", explode(sequence(lit(0), lit(n_steps - 1)))
    )
    blended = vectors.lerp(
        vector, col("_next.vector"), col("step_no") / max(n_steps - 1, 1)
    )
    return exploded.select(
        column(key),
        "step_no",
        col("_next.key").alias(f"next_{key}"),
        blended.alias("blended"),
    )


def early_stopping_points(
    df: DataFrame, run: str, loss: str, order_by: ordering.Order, patience: int
) -> DataFrame:
    """Compute ``n_checks``, ``stop_step``, ``best_step`` and ``best_loss`` per run of a loss log; steps start at 0.

    A run stops as soon as more than ``patience`` consecutive evaluations pass without a strictly lower loss.
    """
    scans = {
        "step": ordering.position(),
        "n_checks": ordering.group_size(),
        "_best": ordering.preceding_min(loss),
    }
    evaluations = ordering.scan(df, scans, order_by, run)
    improvements = evaluations.filter(
        col("_best").isNull() | (column(loss) < col("_best"))
    )
    improvements = pin(
        improvements.select(column(run), "step", "n_checks", column(loss).alias("loss"))
    )
    intervals = ordering.scan(
        improvements, {"_next": ordering.next_value("step")}, "step", run
    )
    stop_step = col("step") + (patience + 1)
    intervals = intervals.withColumn(
        "_stop", when(stop_step < coalesce("_next", "n_checks"), stop_step)
    )
    return (
        intervals.filter("_stop IS NOT NULL OR _next IS NULL")
        .groupBy(column(run), "n_checks")
        .agg(
            F.min("_stop").alias("stop_step"),
            F.min("step").alias("best_step"),
            F.max("loss").alias("best_loss"),
        )
    )


def encode_sequences(
    df: DataFrame, text: str, alphabet: Sequence[str] | None = None, n_steps: int = 0
) -> DataFrame:
    """One-hot encode each text's symbols as ``encoded``, zero-padded to ``n_steps``, and add its ``seq_length``.

    The alphabet defaults to all observed symbols, in code-point order; out-of-vocabulary symbols encode as all zeros.
    ``n_steps`` grows to fit the longest text, so nothing is truncated. Null texts are dropped.
    """
    rows = df.filter(column(text).isNotNull()).withColumn(
        "seq_length", length(column(text))
    )
    symbols = find_all_matches(text, "(?s).")
    max_lengths_df = (
        rows.select(explode(symbols).alias("symbol"), "seq_length")
        .groupBy("symbol")
        .max("seq_length")
    )
    max_lengths = dict(collect_bounded(max_lengths_df, sys.maxunicode + 1, "symbols"))
    alphabet = sorted(max_lengths) if alphabet is None else list(alphabet)
    n_steps = max([n_steps, *max_lengths.values()])
    alphabet_array = arrays.constant(alphabet, "string")
    indices = transform(
        symbols, lambda symbol: array_position(alphabet_array, symbol) - 1
    )
    padded = rows.withColumn(
        "encoded", concat(indices, array_repeat(lit(-1), n_steps - col("seq_length")))
    )
    one_hot = expr(
        f"transform(encoded, slot -> {arrays.one_hot_sql('slot', len(alphabet), 'tinyint')})"
    )
    return padded.withColumns({"n_steps": lit(n_steps), "encoded": one_hot})
