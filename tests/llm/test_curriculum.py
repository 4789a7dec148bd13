import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from fitloom.llm.curriculum import assign_positions, training_order
from fitloom.llm.jobs import build_source_schedules
from fitloom.operators import joins, ordering
from tests.llm.corpora import to_multiset

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, tokens bigint"
SCHEDULES_SCHEMA = "source string, schedule array<double>"
SOURCE_SCHEDULES = {
    "hot": [1.0, 5.0],
    "tiny": [3.0],
    "late": [0.0, 0.0, 2.0, 1.0],
    None: [2.0, 0.0],
    "off": [0.0],
    "blank": [1.0],
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = (
        ["hot"] * 1500
        + ["tiny"] * 5
        + ["late"] * 600
        + [None] * 400
        + ["off"] * 20
        + ["unplanned"] * 20
    )
    rows = [
        (doc_id, source, rng.randrange(1, 40)) for doc_id, source in enumerate(sources)
    ]
    return rows + [
        rows[0],
        (None, "hot", 9),
        (1, "late", 3000),
        (-1, "hot", None),
        (-2, "hot", -4),
        (-3, "blank", 0),
    ]


def reference_targets(sizes, weights, token_budget, max_epochs):
    targets, remaining = {}, {source for source in sizes if weights.get(source)}
    while remaining:
        scale = (token_budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= {s: max_epochs * sizes[s] for s in capped} or {
            s: scale * weights[s] for s in remaining
        }
        remaining -= targets.keys()
    return targets


def cumulative_share(schedule, position):
    """Return the fraction of the schedule's integral between 0 and ``position``."""

    def integrate(upper_bound):
        grid = np.linspace(0, upper_bound, 2001)
        return np.trapezoid(
            np.interp(grid, np.linspace(0, 1, len(schedule)), schedule), grid
        )

    return integrate(position) / integrate(1)


@pytest.mark.parametrize(
    "volume, few_resources", [(1.5, False), (0.4, True), (9.0, False)]
)
def test_sources_match_token_targets_and_schedules(
    documents, frame, rows, monkeypatch, volume, few_resources
):
    if few_resources:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 5)
    actual = assign_positions(
        documents(rows, TOKEN_COUNTS_SCHEMA),
        frame(SOURCE_SCHEDULES.items(), SCHEDULES_SCHEMA),
        "tokens",
        volume,
        2,
    ).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(rows) and {
        (row.key, row["a.b"]) for row in actual
    } == {("key", "a.b")}
    sizes = Counter()
    for _, source, tokens in rows:
        sizes[source] += max(tokens or 0, 0)
    weights = {
        s: np.trapezoid(knots) / (len(knots) - 1) if knots[1:] else knots[0]
        for s, knots in SOURCE_SCHEDULES.items()
    }
    targets = reference_targets(sizes, weights, volume * sizes.total(), 2)
    for source, size in sizes.items():
        source_rows, target = [
            row for row in actual if row.source == source
        ], targets.get(source, 0)
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert all(len(row.positions) <= (2 if row.size else 0) for row in source_rows)
        occurrences = sorted(
            (position, row.size) for row in source_rows for position in row.positions
        )
        assert (
            abs(sum(tokens for _, tokens in occurrences) - target)
            <= max(row.size for row in source_rows) / 2
        )
        cumulative_tokens = np.cumsum([tokens for _, tokens in occurrences])
        for (position, tokens), total in list(zip(occurrences, cumulative_tokens))[
            ::20
        ]:
            assert cumulative_share(
                SOURCE_SCHEDULES[source], position
            ) == pytest.approx((total - tokens / 2) / target, abs=1e-5)


def test_training_order_is_sorted_and_independent_of_input_order_and_partitioning(
    documents, frame, rows
):
    def collect_training_order(docs):
        ordered_df = training_order(
            assign_positions(
                docs,
                frame(SOURCE_SCHEDULES.items(), SCHEDULES_SCHEMA),
                "tokens",
                1.5,
                2,
            )
        )
        return ordered_df.select("position", "doc_id", "source", "epoch").collect()

    ordered_rows = collect_training_order(documents(rows, TOKEN_COUNTS_SCHEMA))
    assert ordered_rows == collect_training_order(
        documents(rows[::-1], TOKEN_COUNTS_SCHEMA).repartition(3)
    )
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert min(row.position for row in ordered_rows if row.source == "late") > 1 / 3


def test_weights_are_assigned_in_code_point_order_with_nulls_last(documents):
    docs = documents(
        [(1, source, 1) for source in ["é", None, "b", "Z", "b", "src10", "src2"]],
        TOKEN_COUNTS_SCHEMA,
    )
    mean_weights = {
        row.source: sum(row.schedule) / 2
        for row in build_source_schedules(docs).collect()
    }
    assert mean_weights == {"Z": 3, "b": 1, "src10": 2, "src2": 3, "é": 1, None: 2}


@pytest.mark.parametrize(
    "schedules",
    [[("a", [-1.0])], [("a", [])], [("a", [None])], [("a", [1.0]), ("a", [2.0])]],
)
def test_rejects_invalid_schedules(documents, frame, schedules):
    with pytest.raises(PySparkException, match="exactly one schedule"):
        assign_positions(
            documents([(1, "a", 5)], TOKEN_COUNTS_SCHEMA),
            frame(schedules, SCHEDULES_SCHEMA),
            "tokens",
        )


def test_empty_table(documents):
    docs = documents([], TOKEN_COUNTS_SCHEMA)
    assert (
        training_order(
            assign_positions(docs, build_source_schedules(docs), "tokens")
        ).collect()
        == []
    )
