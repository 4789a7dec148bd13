"""Markov chains and decision processes estimated from an experience log and solved with iterative joins.

The log is first aggregated to one row per distinct transition. That table stays cached and partitioned, and only the
per-state values are shuffled in each sweep, so the number of states can scale with the data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    when,
)

from fitloom.operators.joins import lookup
from fitloom.runtime.frames import cached, collect_bounded, double
from fitloom.runtime.session import get_parallelism, create_isolated_session
from fitloom.runtime.storage import pin, stash

EDGES_PER_TASK = 1_000_000
MAX_HUBS = 4096
MAX_ACTIONS = 1000
ITERATIONS_PER_CHECKPOINT = 5
_MIN_EDGES_PER_TASK = 20_000


def _propagate_values(
    edges: DataFrame,
    values: DataFrame,
    update: Callable[[DataFrame], DataFrame],
    sweeps: int,
) -> DataFrame:
    """Iteratively join ``values`` to ``edges`` and aggregate the result into new values with ``update``.

    Both DataFrames are keyed by ``source``, and ``edges`` must come directly from ``stash``. The edges of hubs
    (high-degree sources) are salted across partitions, and each hub's value is replicated for every salt.
    """
    spark, n_edges = edges.sparkSession, edges.count()
    is_hub = col("count") > max(EDGES_PER_TASK, n_edges / MAX_HUBS)
    hubs = [
        row.source
        for row in collect_bounded(
            edges.groupBy("source").count().filter(is_hub), MAX_HUBS, "hubs"
        )
    ]
    n_tasks = max(
        2,
        min(get_parallelism(spark), n_edges // _MIN_EDGES_PER_TASK),
        n_edges // EDGES_PER_TASK,
    )
    keys = ["source", "_salt"] if hubs else ["source"]
    n_salts = when(col("source").isin(hubs), n_tasks).otherwise(1)
    # Disable AQE: partition sizing and skew are handled above, so replanning each small shuffle only adds overhead.
    isolated_spark = create_isolated_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(n_tasks),
        },
    )
    edges, values = isolated_spark.read.schema(edges.schema).parquet(
        *edges.inputFiles()
    ), stash(values, isolated_spark)
    if hubs:
        edges = edges.withColumn("_salt", pmod(F.hash("target"), n_salts))
    with cached(edges.repartition(*keys)) as edges:
        for iteration in range(sweeps):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                values = pin(values)
            if hubs:
                values = values.withColumn(
                    "_salt", explode(sequence(lit(0), n_salts - 1))
                )
            values = update(
                edges.join(values.hint("shuffle_hash"), keys)
            ).withColumnRenamed("target", "source")
        return stash(values, spark)


def transition_table(experience: DataFrame) -> DataFrame:
    """Compute count ``n``, ``probability`` and mean ``reward`` and ``continues`` per state, action and next state."""
    outcomes = experience.groupBy("state_id", "action_code", "next_state_id")
    means = [avg(name).alias(name) for name in ("reward", "continues")]
    outcomes = stash(outcomes.agg(count("*").alias("n"), *means))
    totals = pin(
        outcomes.groupBy("state_id", "action_code").agg(F.sum("n").alias("n_moves"))
    )
    return lookup(outcomes, totals, ["state_id", "action_code"]).withColumn(
        "probability", expr("n / n_moves")
    )


def markov_chain(experience: DataFrame) -> DataFrame:
    """Estimate each state transition's ``probability``; states with no outgoing transitions become absorbing."""
    counts = stash(experience.groupBy("state_id", "next_state_id").count())
    totals = pin(counts.groupBy("state_id").agg(F.sum("count").alias("total")))
    observed = lookup(counts, totals, "state_id").selectExpr(
        "state_id", "next_state_id", "count / total AS probability"
    )
    absorbing_states = (
        counts.selectExpr("next_state_id AS state_id")
        .distinct()
        .join(totals, "state_id", "left_anti")
    )
    return observed.union(absorbing_states.selectExpr("state_id", "state_id", "1D"))


def start_distribution(experience: DataFrame) -> DataFrame:
    """Estimate each state's initial ``probability`` from the first logged step of every episode."""
    initial_states = experience.groupBy("episode_id").agg(
        min_by("state_id", "step_no").alias("state_id")
    )
    counts = pin(initial_states.groupBy("state_id").count())
    return counts.select(
        "state_id",
        (col("count") / counts.agg(F.sum("count")).scalar()).alias("probability"),
    )


def state_distribution(chain: DataFrame, start: DataFrame, steps: int) -> DataFrame:
    """Compute the exact ``probability`` of each state after ``steps`` transitions from the ``start`` distribution."""
    edges = stash(
        chain.selectExpr("state_id AS source", "next_state_id AS target", "probability")
    )
    incoming_mass = expr("sum(mass * probability) AS mass")
    masses = start.selectExpr("state_id AS source", "probability AS mass")
    masses = _propagate_values(
        edges, masses, lambda joined: joined.groupBy("target").agg(incoming_mass), steps
    )
    all_states = edges.select("source").distinct().join(masses, "source", "left")
    return all_states.selectExpr(
        "source AS state_id", "coalesce(mass, 0D) AS probability"
    )


def _backup_edges(transitions: DataFrame) -> DataFrame:
    """Build Bellman backup edges from each next state (``source``) to the preceding state (``target``) and action.

    Each state-action pair also gets a self-loop, which carries its mean reward and previous value. This keeps the
    pair in every sweep even if none of its next states has a value.
    """
    pair_cols = ["state_id AS target", "action_code", "n_moves"]
    successor_edges = transitions.filter("continues != 0").selectExpr(
        "next_state_id AS source",
        *pair_cols,
        "probability * continues AS weight",
        "0D AS reward",
        "false AS is_own",
    )
    rewards = transitions.groupBy("state_id", "action_code", "n_moves").agg(
        expr("sum(probability * reward) AS mean")
    )
    return stash(
        successor_edges.union(
            rewards.selectExpr("state_id", *pair_cols, "0D", "mean", "true")
        )
    )


def _learn_values(
    transitions: DataFrame, rate: float, discount: float, sweeps: int, with_td: bool
) -> DataFrame:
    """Estimate action values iteratively, pivoting actions into columns so that each sweep needs only one shuffle."""
    edges = _backup_edges(transitions)
    codes = [
        row[0]
        for row in collect_bounded(
            edges.select("action_code").distinct(), MAX_ACTIONS, "actions"
        )
    ]
    actions = {f"q{index}": code for index, code in enumerate(codes or [0])}

    def build_update(current_value: str, next_value: str) -> str:
        decayed_value = f"IF(is_own, {double(1 - rate)} * {current_value}, 0D)"
        return f"{decayed_value} + {double(rate)} * (reward + {double(discount)} * weight * {next_value})"

    max_q = f"greatest(NULL, {', '.join(actions)})"
    q_aggs = {
        q: f"sum(IF(action_code = {code}, {build_update(q, max_q)}, NULL))"
        for q, code in actions.items()
    }
    td_update = f"sum(n_moves * ({build_update('td_value', 'td_value')})) / sum(IF(is_own, n_moves, 0))"
    td_aggs = {"td_value": td_update} if with_td else {}
    updates = [expr(value).alias(name) for name, value in (q_aggs | td_aggs).items()]
    initial_values = edges.selectExpr(
        "target AS source", *(f"0D AS {name}" for name in q_aggs | td_aggs)
    ).distinct()
    values = _propagate_values(
        edges,
        initial_values,
        lambda joined: joined.groupBy("target").agg(*updates),
        sweeps,
    )
    unpivot = f"stack({len(actions)}, {', '.join(f'{code}, {q}' for q, code in actions.items())})"
    pairs = values.selectExpr(
        "source",
        f"{unpivot} AS (action_code, q_value)",
        f"{max_q} AS state_value",
        *td_aggs,
    )
    result = (
        edges.filter("is_own")
        .select("source", "action_code", "n_moves")
        .join(pairs, ["source", "action_code"])
    )
    return result.withColumnRenamed("source", "state_id")


def q_learning(
    transitions: DataFrame, rate: float, discount: float, sweeps: int
) -> DataFrame:
    """Return ``n_moves``, ``q_value``, ``state_value`` (maximum Q-value) and ``td_value`` per state and action.

    Values start at zero. Each sweep updates them synchronously towards their mean target over the log, with learning
    rate ``rate``. The ``q_value`` target uses the greedy next action; the ``td_value`` target uses the logged policy.
    """
    return _learn_values(transitions, rate, discount, sweeps, with_td=True)


def value_iteration(transitions: DataFrame, discount: float, sweeps: int) -> DataFrame:
    """Run value iteration and return ``n_moves``, ``q_value`` and ``state_value`` per state and action."""
    return _learn_values(transitions, 1.0, discount, sweeps, with_td=False)
