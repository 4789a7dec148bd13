"""Reinforcement learning jobs that compute returns, values and policies from an agent's logged moves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from fitloom.functions.arrays import is_complete
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import is_finite
from fitloom.models.recurrent import GATES, Cell, RecurrentRun
from fitloom.operators import markov, rewards
from fitloom.operators.ordering import with_position
from fitloom.operators.rewards import STEP_KEY
from fitloom.operators.sequences import early_stopping_points
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.runtime.session import run_concurrently
from fitloom.runtime.storage import pin, stash
from fitloom.sources.tables import read_table
from fitloom.sources.tensors import load_tensors

GRADIENT_WIDTH = 4
TRANSITION_COLUMNS = ["state_id", "action_code", "reward", "next_state_id", "continues"]


def _read_steps(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return rewards.clean_steps(read_table(spark, data_dir, "agent_moves"), *columns)


@job
def discounted_returns(
    spark: SparkSession, data_dir: str, discount: float = 0.95
) -> DataFrame:
    """Compute each move's discounted return, both raw and normalised across all episodes."""
    returns = rewards.discounted_returns(
        stash(_read_steps(spark, data_dir, "reward")), discount
    )
    return rewards.normalise(returns, "discounted_return", "normalised_return").drop(
        "reward"
    )


@job
def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare policies by the total rewards of their episodes."""
    return rewards.episode_summary(
        _read_steps(spark, data_dir, "policy_name", "reward", "continues"),
        "policy_name",
    )


@job
def policy_gradient_estimate(
    spark: SparkSession, data_dir: str, discount: float = 0.95
) -> DataFrame:
    """Estimate each policy's gradient update from its logged gradients and normalised returns."""
    moves = stash(_read_steps(spark, data_dir, "policy_name", "reward", "gradient"))
    return rewards.policy_gradient(
        moves, "policy_name", "gradient", GRADIENT_WIDTH, discount
    )


@job
def state_distribution(
    spark: SparkSession, data_dir: str, steps: int = 50
) -> DataFrame:
    """Estimate a Markov chain from the moves and compute the state distribution after ``steps`` transitions."""
    moves = stash(_read_steps(spark, data_dir, "state_id", "next_state_id"))
    chain, start_df = run_concurrently(
        spark,
        lambda: markov.markov_chain(moves),
        lambda: markov.start_distribution(moves),
    )
    final_df = markov.state_distribution(chain, start_df, steps)
    joined_df = final_df.join(
        start_df.withColumnRenamed("probability", "start_probability"),
        "state_id",
        "left",
    )
    return joined_df.select("state_id", "start_probability", "probability").fillna(0.0)


@job
def value_iteration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount=0.99,
    sweeps=20,
) -> DataFrame:
    """Estimate a Markov decision process from the moves and compute state and action values by value iteration."""
    outputs = Outputs(spark, output_dir, "value_iteration")
    transitions = outputs.keep(
        "transitions",
        markov.transition_table(_read_steps(spark, data_dir, *TRANSITION_COLUMNS)),
    )
    q_values = pin(markov.value_iteration(transitions, discount, sweeps))
    outputs.write(best_actions=rewards.best_actions(q_values).drop("actions"))
    return q_values


@job
def batch_q_learning(
    spark: SparkSession, data_dir: str, rate=0.01, discount=0.99, sweeps: int = 20
) -> DataFrame:
    """Learn action and state values from the moves using batch Q-learning and temporal-difference updates."""
    q_values = markov.q_learning(
        markov.transition_table(_read_steps(spark, data_dir, *TRANSITION_COLUMNS)),
        rate,
        discount,
        sweeps,
    )
    return q_values.select("state_id", "action_code", "q_value", "td_value")


@job
def td_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount: float = 0.99,
) -> DataFrame:
    """Compute each move's TD target and clipped loss, using the mean reward per state-action pair as the Q-value."""
    moves = stash(_read_steps(spark, data_dir, *TRANSITION_COLUMNS))
    targets = rewards.td_targets(moves, rewards.mean_rewards(moves), discount)
    Outputs(spark, output_dir, "td_targets").write(
        loss=targets.agg(avg("loss").alias("mean_loss"))
    )
    return targets.select(*STEP_KEY, "q_value", "target", "loss")


@job
def epsilon_greedy_actions(
    spark: SparkSession, data_dir: str, decay_steps=2_000_000, seed=DEFAULT_SEED
) -> DataFrame:
    """Choose an action for every logged state using an epsilon-greedy policy with linear epsilon decay."""
    moves = stash(
        _read_steps(spark, data_dir, "logged_at", "state_id", "action_code", "reward")
    )
    indexed_moves = with_position(moves, ["logged_at", *STEP_KEY], name="global_step")
    indexed_moves = indexed_moves.withColumn(
        "epsilon", rewards.linear_epsilon_decay("global_step", decay_steps)
    )
    actions = rewards.choose_actions(
        indexed_moves, rewards.mean_rewards(moves), "epsilon", seed
    )
    return actions.select(
        *STEP_KEY,
        "global_step",
        "epsilon",
        "greedy_action",
        "explored",
        "chosen_action",
    )


@job
def recurrent_inference(
    spark: SparkSession, data_dir: str, result: str = "summary"
) -> DataFrame:
    """Run the saved basic RNN, LSTM and GRU cells over each episode's gradients and return their final states.

    ``result`` may also be ``every_step``, or ``features`` for one vector of final states per episode.
    """
    tensors = load_tensors(read_table(spark, data_dir, "net_weights"), *GATES)
    steps = stash(
        _read_steps(spark, data_dir, "gradient").filter(
            is_complete("gradient", GRADIENT_WIDTH)
        )
    )
    run = RecurrentRun(
        steps,
        "episode_id",
        "step_no",
        "gradient",
        [Cell.load(tensors, kind) for kind in GATES],
    )
    return {
        "summary": run.summary,
        "every_step": run.every_step,
        "features": run.features,
    }[result]()


@job
def early_stopping_report(
    spark: SparkSession, data_dir: str, patience: int = 20
) -> DataFrame:
    """Find each training run's early stopping point and best evaluation, treating ``events`` as a loss log."""
    events = read_table(spark, data_dir, "events").selectExpr(
        "user_id AS run_id", "ts", "event_id", "value AS loss"
    )
    evaluations = stash(events.dropna().filter(is_finite("loss")).distinct())
    return early_stopping_points(
        evaluations, "run_id", "loss", ["ts", "event_id", "loss"], patience
    )
