"""Test jobs on small inputs against hand-computed results."""

import math
from datetime import datetime

import numpy as np
import pytest

from fitloom.plans.agents.moves import (
    batch_q_learning,
    early_stopping_report,
    value_iteration,
)
from fitloom.plans.districts.explore import district_best_splits
from fitloom.plans.districts.inputs import SCHEMA
from fitloom.plans.districts.regression import housing_prepare
from fitloom.plans.districts.reports import pivot_district_files
from fitloom.plans.readings.coverage import station_coverage_calendar
from fitloom.plans.texts.mail import load_mail_folders
from tests.brute_force import is_test_id
from tests.comparing import assert_close, rows

MOVES_SCHEMA = "episode_id bigint, step_no bigint, state_id bigint, action_code int, reward double, next_state_id bigint"
# In state 1, action 0 is equally likely to reach state 2 (reward 1) or terminate (reward 3). State 2 leads to a terminal state (reward 10).
MOVE_ROWS = [
    (1, 0, 1, 0, 1.0, 2, 1.0),
    (1, 1, 2, 0, 10.0, 3, 1.0),
    (2, 0, 1, 1, None, 1, 1.0),
    (2, 1, 1, 0, 3.0, 2, 0.0),
]


@pytest.fixture
def given(frame, tmp_path):
    """Return a function that writes one input table as Parquet and returns the input directory."""

    def write_table(name: str, values, schema: str) -> str:
        frame(values, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_table


def test_value_iteration(spark, given):
    input_dir = given(
        "agent_moves", MOVE_ROWS + MOVE_ROWS[:1], f"{MOVES_SCHEMA}, continues double"
    )
    max_q = (1 + 0.99 * 10 + 3) / 2
    expected = [
        (1, 0, 2, max_q, max_q),
        (1, 1, 1, 0.99 * max_q, max_q),
        (2, 0, 1, 10, 10),
    ]
    assert_close(rows(value_iteration(spark, input_dir)), expected)


def test_q_learning_after_two_sweeps(spark, given):
    input_dir = given("agent_moves", MOVE_ROWS, f"{MOVES_SCHEMA}, continues double")
    # After the first sweep, the Q-values are 1, 0 and 5, and the state values are 2/3 and 5.
    state_1_value = (2 / 3 + (1 + 5 + 2 / 3 + 3) / 3) / 2
    expected = [
        (1, 0, (1 + (1 + 5 + 3) / 2) / 2, state_1_value),
        (1, 1, 0.5, state_1_value),
        (2, 0, 7.5, 7.5),
    ]
    assert_close(
        rows(batch_q_learning(spark, input_dir, rate=0.5, discount=1.0, sweeps=2)),
        expected,
    )


def test_early_stopping(spark, given):
    losses_by_run = {
        1: [5.0, 4.0] + [4.0] * 21 + [1.0],
        2: [5.0] + [6.0] * 20 + [math.nan, 3.0],
    }
    events = [
        (run, datetime(2024, 1, 1), n, loss)
        for run, losses in losses_by_run.items()
        for n, loss in enumerate(losses)
    ]
    input_dir = given(
        "events",
        events + events[-1:],
        "user_id bigint, ts timestamp_ntz, event_id bigint, value double",
    )
    assert rows(early_stopping_report(spark, input_dir)) == [
        (1, 24, 22, 1, 4.0),
        (2, 22, None, 21, 3.0),
    ]


def make_district_row(district_id: int, income, value=1.0, category="A") -> tuple:
    return district_id, *[1.0] * 7, income, value, category


def test_best_splits(spark, given):
    values = [
        (1.0, 0.0, "A"),
        (2.0, 2.0, "A"),
        (4.0, 10.0, "A"),
        (8.0, 12.0, "B"),
        (None, 99.0, "C"),
    ]
    input_dir = given(
        "districts",
        [make_district_row(key, *fields) for key, fields in enumerate(values)],
        SCHEMA,
    )
    splits = rows(district_best_splits(spark, input_dir))
    assert [row[:2] for row in splits] == [
        (criterion, "median_income") for criterion in ("entropy", "gini", "mse")
    ]
    assert_close(
        [row[2:] for row in splits], [(6, 0, 3, 1), (6, 0, 3, 1), (3, 1, 2, 2)]
    )


def test_housing_prepare_imputes_scales_and_encodes(spark, given):
    train_ids, test_ids = (
        np.flatnonzero(is_test_id(range(30)) == is_test).tolist()
        for is_test in (False, True)
    )
    values = [
        (1.0, 1.0, "b"),
        (5.0, None, "Z"),
        (None, 1.0, None),
        (9.0, 1.0, "unseen"),
    ]
    keys = [*train_ids[:3], test_ids[0]]
    input_dir = given(
        "districts",
        [make_district_row(key, *fields) for key, fields in zip(keys, values)],
        SCHEMA,
    )
    features_by_id = {
        row.district_id: row.features
        for row in housing_prepare(spark, input_dir).collect()
    }
    stddev = math.sqrt(8 / 3)
    expected = [(-2 / stddev, 0, 1), (2 / stddev, 1, 0), (0, 0, 0), (6 / stddev, 0, 0)]
    assert_close(
        [features_by_id[key] for key in keys],
        [[0] * 7 + [income, 0, 0, 0, *one_hot] for income, *one_hot in expected],
    )


@pytest.mark.parametrize("n_readings", [0, 5])
def test_station_coverage_calendar(spark, given, n_readings):
    values = [(1, 7, 0, 0), (1, 7, 0, 0), (2, 7, 0, 59), (3, 7, 2, 0), (4, 8, 4, 30)][
        :n_readings
    ]
    readings = [
        (key, station, datetime(2024, 3, 10, hour, minute))
        for key, station, hour, minute in values
    ]
    input_dir = given(
        "readings",
        readings,
        "reading_id bigint, station_id bigint, received_at timestamp_ntz",
    )
    hourly_stats = [
        (2, 1, 1, 0, 1.0),
        (0, 0, 1, 1, 0.0),
        (1, 1, 1, 0, 1.0),
        (0, 0, 0, 0, None),
        (1, 1, 1, 0, 1.0),
    ]
    expected = [
        (datetime(2024, 3, 10, hour), hour, *stats)
        for hour, stats in enumerate(hourly_stats)
        if n_readings
    ]
    assert rows(station_coverage_calendar(spark, input_dir)) == expected


def test_pivots_external_tsv_files(spark, tmp_path):
    lines = [
        "population|median_income|ocean_proximity|housing_median_age|median_house_value",
        "1,000|1.5|BAY|7.9|100,000.5",
        "3,000|0.1|BAY|7|n/a",
        "500|99|INLAND|7|400,000",
        "1|0|BAY|7|1",
        "1|1|n/a|7|1",
        "1|1|BAY||1",
    ]
    (tmp_path / "districts.tsv").write_text("\n".join(lines).replace("|", "\t"))
    report = rows(
        pivot_district_files(
            spark, str(tmp_path / "districts.tsv"), str(tmp_path / "out")
        )
    )
    nulls = [None] * 4
    assert report == [
        ("BAY", 7, 2, 100.0005, *nulls, 2.0, *nulls, 1),
        ("INLAND", 7, 1, *nulls, 400.0, *nulls, 0.5, 0),
    ]
    part_files = sorted((tmp_path / "out/report_csv").glob("*.csv"))
    csv_lines = [
        line for part_file in part_files for line in part_file.read_text().split()[1:]
    ]
    assert [line.partition(",")[0] for line in csv_lines] == ["INLAND", "BAY"]


def test_load_mail_folders(spark, tmp_path):
    corpus = {
        "spam/" + "B" * 21: b"a",
        "ham/" + "a" * 21: b"",
        "ham/." + "a" * 20: b"a",
        "ham/index": b"",
    }
    for name, content in corpus.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    messages_df = load_mail_folders(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [(row[1][0], *row[2:5], row[5][:4]) for row in rows(messages_df)] == [
        (".", 0, 0, 1, "0cc1"),
        ("a", 0, 1, 0, "d41d"),
        ("B", 1, 2, 1, "0cc1"),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "out/shapes"))) == [
        ("all_files", 4, 3),
        ("messages", 3, 3),
    ]
