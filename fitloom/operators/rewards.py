"""Analyse a reinforcement learning agent's experience log.

A log has one row per transition: ``episode_id``, ``step_no``, ``state_id``, ``action_code``, ``reward``,
``next_state_id`` and ``continues``, which is 0 for a terminal transition.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from fitloom.functions import draws
from fitloom.functions.arrays import is_complete
from fitloom.functions.losses import clipped_quadratic
from fitloom.functions.numeric import finite
from fitloom.operators import ordering
from fitloom.operators.joins import fits_broadcast, lookup
from fitloom.runtime.batches import map_partitions, find_group_starts, to_numpy
from fitloom.runtime.frames import (
    ColumnOrName,
    collect_bounded,
    column,
    create_local_dataframe,
    names,
)
from fitloom.runtime.storage import pin, stash

STEP_KEY = ["episode_id", "step_no"]


def clean_steps(log: DataFrame, *columns: str) -> DataFrame:
    """Select the step key and ``columns``, filling missing rewards with 0 and dropping duplicate rows."""
    transitions = log.withColumn("reward", coalesce(finite("reward"), lit(0.0)))
    return transitions.select(*STEP_KEY, *columns).distinct()


def _discounted_sums(
    rewards: np.ndarray, run_lengths: np.ndarray, discount: float
) -> np.ndarray:
    """Compute discounted prefix sums of the rewards within each run, doubling the stride on each pass."""
    sums, stride = rewards.copy(), 1
    while stride < run_lengths.max():
        sums += np.where(
            run_lengths > stride, discount**stride * np.roll(sums, stride), 0.0
        )
        stride *= 2
    return sums


def discounted_returns(
    df: DataFrame, discount: float, name: str = "discounted_return"
) -> DataFrame:
    """Add each transition's return: its reward plus ``discount`` times the return of the episode's next logged step.

    An episode may span many range partitions. Returns are first computed as if the episode ended with the range,
    then corrected by adding the discounted return of the first transition after that range.
    """
    ranges = ordering.RangePartitions(df, "step_no", "episode_id")
    segment_keys = ["_range", "episode_id"]

    def compute_partial_returns(batches: Iterator[pa.RecordBatch]):
        """Scan in reverse step order, carrying only the last return and its remaining step count between batches."""
        last_key = None
        last_return = 0.0
        last_remaining = 0
        for batch in batches:
            starts = find_group_starts(batch, segment_keys)
            keys = batch.select(segment_keys)
            lengths = np.diff(starts, append=batch.num_rows)
            remaining = np.arange(batch.num_rows) - np.repeat(starts, lengths) + 1
            returns = _discounted_sums(
                to_numpy(batch["reward"], float), remaining, discount
            )
            if keys[:1].to_pylist() == last_key:
                returns[: lengths[0]] += (
                    discount ** remaining[: lengths[0]] * last_return
                )
                remaining[: lengths[0]] += last_remaining
            last_key = keys[-1:].to_pylist()
            last_return = returns[-1]
            last_remaining = remaining[-1]
            yield {
                **dict(zip(batch.schema.names, batch.columns)),
                name: returns,
                "_left": remaining,
            }

    reversed_df = ranges.rows.repartition(*segment_keys).sortWithinPartitions(
        *segment_keys, desc("step_no")
    )
    schema = (
        StructType(list(reversed_df.schema)).add(name, "double").add("_left", "long")
    )
    partial_df = stash(map_partitions(reversed_df, compute_partial_returns, schema))
    first_step_aggs = max_by(column(name), "_left").alias(name), F.max("_left").alias(
        "_left"
    )
    summaries = (
        partial_df.filter(ranges.may_span).groupBy(*segment_keys).agg(*first_step_aggs)
    )
    next_returns, carries = {}, []
    reversed_summaries = sorted(
        collect_bounded(summaries, 2 * ordering.MAX_RANGES, "ranges"), reverse=True
    )
    for range_id, episode, partial_return, length in reversed_summaries:
        carries.append((range_id, episode, next_returns.get(episode, 0.0)))
        next_returns[episode] = partial_return + discount**length * next_returns.get(
            episode, 0.0
        )
    carries = create_local_dataframe(
        df.sparkSession,
        carries,
        summaries.drop("_left").withColumnRenamed(name, "_beyond").schema,
    )
    total_return = column(name) + coalesce(
        F.pow(lit(discount), "_left") * col("_beyond"), lit(0.0)
    )
    return ranges.attach(partial_df, carries).select(
        *map(column, df.columns), total_return.alias(name)
    )


def normalise(
    df: DataFrame, value: str, name: str, by: str | Sequence[str] = ()
) -> DataFrame:
    """Add the value's z-score within its group, using the population standard deviation; null for constant groups."""
    by, x = names(by), column(value)
    stddev = when(F.min(x) < F.max(x), stddev_pop(x))
    moments = df.groupBy(*by).agg(
        struct(avg(x).alias("mean"), stddev.alias("spread")).alias("_moments")
    )
    joined = (
        lookup(df, pin(moments), by)
        if by
        else df.withColumn("_moments", moments.scalar())
    )
    return joined.withColumn(
        name, try_divide(x - col("_moments.mean"), "_moments.spread")
    ).drop("_moments")


def episode_summary(df: DataFrame, policy: str) -> DataFrame:
    """Summarise episode counts, lengths and total rewards by the policy that started each episode."""
    episodes = df.groupBy("episode_id").agg(
        min_by(column(policy), "step_no").alias(policy),
        count("*").alias("length"),
        F.sum("reward").alias("total"),
        bool_or(col("continues") == 0).alias("finished"),
    )
    return (
        episodes.filter(column(policy).isNotNull())
        .groupBy(column(policy))
        .agg(
            count("*").alias("n_episodes"),
            count_if("finished").alias("n_finished"),
            avg("length").alias("mean_length"),
            avg("total").alias("mean_total"),
            stddev_pop("total").alias("std_total"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
    )


def policy_gradient(
    df: DataFrame, policy: str, gradient: str, width: int, discount: float
) -> DataFrame:
    """Average the logged gradients, weighted by their normalised returns, per policy and ``component``."""
    returns = discounted_returns(df, discount).filter(column(policy).isNotNull())
    valid_df = normalise(returns, "discounted_return", "_weight", policy).filter(
        is_complete(gradient, width)
    )
    terms = valid_df.select(
        column(policy),
        "_weight",
        posexplode(column(gradient)).alias("component", "_value"),
    )
    mean = expr("avg(coalesce(_weight, 0D) * _value)").alias("mean_gradient")
    return terms.groupBy(column(policy), "component").agg(
        count("*").alias("n_moves"), mean
    )


def mean_rewards(df: DataFrame) -> DataFrame:
    """Build a baseline Q-table with the mean reward of each state-action pair as ``q_value``."""
    return df.groupBy("state_id", "action_code").agg(avg("reward").alias("q_value"))


def best_actions(q: DataFrame) -> DataFrame:
    """Return each state's ``state_value``, ``greedy_action`` (ties broken by lowest code) and available ``actions``."""
    return q.groupBy("state_id").agg(
        F.max("q_value").alias("state_value"),
        min_by("action_code", struct(-col("q_value"), "action_code")).alias(
            "greedy_action"
        ),
        sort_array(collect_set("action_code")).alias("actions"),
    )


def td_targets(df: DataFrame, q: DataFrame, discount: float) -> DataFrame:
    """Add each transition's ``q_value``, temporal-difference ``target`` and the clipped ``loss`` between the two."""
    q = pin(q)
    broadcast = fits_broadcast(q)
    next_q = q.groupBy(col("state_id").alias("next_state_id")).agg(
        F.max("q_value").alias("_ahead")
    )
    joined = lookup(
        lookup(df, q, ["state_id", "action_code"], small=broadcast),
        next_q,
        "next_state_id",
        small=broadcast,
    )
    target = col("reward") + discount * col("continues") * coalesce("_ahead", lit(0.0))
    return joined.withColumns(
        {"target": target, "loss": clipped_quadratic(target - col("q_value"))}
    ).drop("_ahead")


def linear_epsilon_decay(
    step: ColumnOrName, steps: int = 2_000_000, start: float = 1.0, end: float = 0.1
) -> Column:
    """Return an exploration rate that decays linearly over ``steps`` and then stays at ``end``."""
    return greatest(lit(end), start - (start - end) * column(step) / steps)


def choose_actions(
    df: DataFrame, q: DataFrame, epsilon, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Add ``greedy_action``, ``explored`` (true with probability ``epsilon``) and epsilon-greedy ``chosen_action``."""
    candidates = lookup(df, pin(best_actions(q).drop("state_value")), "state_id")
    candidates = candidates.withColumn(
        "explored", draws.uniform(STEP_KEY, "explore", seed) < column(epsilon)
    )
    random_action = col("actions")[
        draws.integer(STEP_KEY, "action", 0, size("actions"), seed)
    ]
    chosen_action = when(col("explored"), random_action).otherwise(col("greedy_action"))
    return candidates.withColumn("chosen_action", chosen_action).drop("actions")
