"""Operators return exact results when a hot key is split to handle skew. Size limits are lowered to force splits."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fitloom.operators import (
    cells,
    joins,
    markov,
    matrices,
    rewards,
    timeseries,
    user_functions,
)
from fitloom.runtime.batches import apply_arrow_udf, to_numpy
from fitloom.runtime.session import temporary_settings
from tests import brute_force
from tests.comparing import assert_close, rows


def test_long_spline_is_solved_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(timeseries, "KNOTS_PER_CHUNK", 100)
    monkeypatch.setattr(timeseries, "_SLOTS_PER_ARRAY", 7)
    hours_expr = "IF(id < 333, 3 * id, 3 * id + 40) - id % 3"
    series_df = spark.range(501).selectExpr(
        f"timestamp_ntz'1969-12-01' + INTERVAL 1 HOUR * ({hours_expr}) AS at",
        "sin(id * id) AS y",
    )
    interpolated = np.array(
        [
            row[1:]
            for row in rows(
                timeseries.interpolate(
                    series_df, "at", "y", timedelta(hours=1), cubic=True
                )
            )
        ],
        float,
    )
    grid = np.arange(len(interpolated), dtype=float)
    x = grid[~np.isnan(interpolated[:, 0])]
    y = np.sin(np.arange(501) ** 2)
    assert_close(interpolated[:, 2], brute_force.not_a_knot_spline(x, y, grid), 1e-11)
    assert_close(
        [
            row[2]
            for row in rows(
                timeseries.interpolate(series_df, "at", "y", timedelta(hours=1))
            )
        ],
        np.interp(grid, x, y),
    )


@pytest.mark.parametrize("discount", [0.0, 0.8, 1.0])
def test_discounted_returns_for_long_episode(spark, discount):
    steps_df = spark.range(20_000).selectExpr(
        "1L AS episode_id", "2 * id AS step_no", "cos(id) AS reward"
    )
    expected = [0.0]
    for reward in np.cos(np.arange(20_000))[::-1]:
        expected.append(reward + discount * expected[-1])
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        returns = rows(rewards.discounted_returns(steps_df, discount))
    assert_close([row[-1] for row in returns], expected[:0:-1])


def test_high_degree_state_is_salted(spark, monkeypatch):
    monkeypatch.setattr(markov, "EDGES_PER_TASK", 20)
    edges_df = spark.range(1, 41).selectExpr("0L AS state_id", "id AS next_state_id")
    chain = markov.markov_chain(
        edges_df.union(
            edges_df.filter("next_state_id <= 20").select("next_state_id", "state_id")
        )
    )
    distribution_df = markov.state_distribution(
        chain, spark.sql("SELECT 0L AS state_id, 1D AS probability"), steps=4
    )
    assert_close(
        [probability for _, probability in rows(distribution_df)],
        [0.25] + [0] * 20 + [1.5 / 40] * 20,
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_matrix_multiply_tiles_dense_inner_index(frame, monkeypatch):
    monkeypatch.setattr(matrices, "ENTRIES_PER_TILE", 4)
    a = np.arange(39.0).reshape(13, 3)
    b = np.arange(30.0).reshape(3, 10) - 9
    left_df, right_df = (
        frame(
            [(*idx, value) for idx, value in np.ndenumerate(m)],
            "i bigint, j bigint, entry double",
        )
        for m in (a, b)
    )
    product_df = matrices.multiply(left_df, right_df)
    assert [entry for *_, entry in rows(product_df)] == (a @ b).ravel().tolist()
    assert (
        matrices.trace(matrices.add(product_df, matrices.transpose(product_df)))
        == 2 * (a @ b).trace()
    )


def test_salted_lookups_evaluate_fact_table_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def compute_join_key(ids):
        rows_evaluated.add(len(ids))
        return np.minimum(to_numpy(ids), 5)

    facts_df = spark.range(300).withColumn(
        "key", apply_arrow_udf(compute_join_key, "bigint", "id")
    )
    for name in ("first", "second"):
        facts_df = joins.lookup(
            facts_df, spark.range(6).selectExpr("id AS key", f"2 * id AS {name}"), "key"
        )
    assert (
        rows(facts_df.select("first", "second"))
        == [(2 * min(n, 5),) * 2 for n in range(300)]
        and rows_evaluated.value == 300
    )


def test_markov_iterations_do_not_modify_session_config(spark, monkeypatch):
    observed_configs, original_pin = set(), markov.pin

    def record_config_and_pin(df):
        observed_configs.add(
            (
                spark.conf.get("spark.sql.adaptive.enabled"),
                spark.conf.get("spark.sql.shuffle.partitions"),
            )
        )
        return original_pin(df)

    monkeypatch.setattr(markov, "pin", record_config_and_pin)
    cycle_df = spark.range(3).selectExpr(
        "id AS state_id", "(id + 1) % 3 AS next_state_id", "1D AS probability"
    )
    distribution_df = markov.state_distribution(
        cycle_df, spark.sql("SELECT 0L AS state_id, 1D AS probability"), steps=7
    )
    assert rows(distribution_df) == [(0, 0), (1, 1), (2, 0)] and observed_configs == {
        ("true", "8")
    }


def test_apply_groups_uses_partial_aggregation_with_combiner(spark):
    df = spark.range(0, 90, numPartitions=3).withColumn("kind", lit(1))
    assert rows(
        user_functions.apply_groups(df, "kind", "id", len, "long", combine=max)
    ) == [(1, 30)]
