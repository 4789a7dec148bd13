"""Tests for streaming queries that restart between input batches and replay an uncommitted micro-batch."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import count

from fitloom.sources.versioned import UpsertTable
from fitloom.streaming.fits import accumulate_moments
from fitloom.streaming.recent import ReplayBuffer, maintain_latest_per_key
from fitloom.streaming.records import MinibatchQueue, ingest_records
from fitloom.streaming.upserts import maintain_window_aggregates
from tests.comparing import assert_close, rows

LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, frame, tmp_path, folder):
    """Run ``consume(stream)`` after each input batch, deleting the first run's commit to simulate a crash."""

    def run(consume, schema: str, *batches):
        for batch_index, batch in enumerate(batches):
            frame(batch, schema).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "input")
            )
            result = consume(
                spark.readStream.schema(schema).parquet(str(tmp_path / "input"))
            )
            for commit_file in (
                Path(folder, "progress", "commits").iterdir()
                if batch_index == 0
                else ()
            ):
                commit_file.unlink()
        return result

    return run


def make_lines(*line_numbers: int) -> list[tuple]:
    return [
        ("a.csv", line_no, "junk" if line_no == 4 else f"{line_no},,1")
        for line_no in line_numbers
    ]


def test_each_line_is_ingested_exactly_once(deliver, folder):
    ingested_df = deliver(
        lambda stream: ingest_records(stream, folder),
        LINES_SCHEMA,
        make_lines(1, 3, 4),
        make_lines(2, 3),
    )
    expected = [
        (2, True, [2, -1], None),
        (3, True, [3, -1], None),
        (4, False, None, "junk"),
    ]
    assert (
        rows(ingested_df.select("line_no", "is_valid", "features", "raw_line"))
        == expected
    )


def test_uses_rocksdb_state_store_on_cluster(spark, deliver, folder, monkeypatch):
    monkeypatch.setattr("fitloom.streaming.runner.is_local", lambda _: False)
    assert (
        deliver(
            lambda stream: ingest_records(stream, folder),
            LINES_SCHEMA,
            make_lines(2, 3),
            make_lines(3, 5),
        ).count()
        == 3
    )
    assert "RocksDB" in Path(folder, "progress", "offsets", "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_minibatch_queue_buffers_partial_batches_and_preserves_written_batches(
    spark, deliver, folder
):
    snapshots = []

    def consume(stream):
        queue = MinibatchQueue(spark, folder, size=3)
        queue.feed(stream)
        snapshots.append(rows(queue.batches().select("batch_no", "slot", "line_no")))
        return queue

    queue = deliver(
        consume, LINES_SCHEMA, make_lines(2, 3, 4, 5, 6), make_lines(2, 7, 8, 9, 10)
    )
    queue.close()
    queue.close()
    result = rows(queue.batches().select("batch_no", "slot", "line_no"))
    assert snapshots == [result[:3], result[:6]] and [row[:2] for row in result] == [
        divmod(i, 3) for i in range(8)
    ]
    assert sorted(row[2] for row in result) == [2, 3, 5, 6, 7, 8, 9, 10]


def test_streaming_moments_match_batch_computation(deliver, folder):
    points = np.random.default_rng(0).normal(1e6, 1, (30, 3))
    moments = deliver(
        lambda stream: accumulate_moments(stream, "x", folder),
        "x array<double>",
        zip(points[:4]),
        [],
        zip(points[4:]),
    )
    assert moments.count == 30
    assert_close(moments.covariance(), np.cov(points.T))


def test_latest_per_key_handles_out_of_order_records(deliver, folder):
    def make_frame_rows(*frame_numbers: int) -> list[tuple]:
        return [
            (frame_no // 10, frame_no, bytes([frame_no])) for frame_no in frame_numbers
        ]

    schema = "game bigint, number bigint, content binary"
    latest_df = deliver(
        lambda stream: maintain_latest_per_key(
            stream, "game", "number", "content", 2, folder
        ),
        schema,
        make_frame_rows(1, 2, 5, 11),
        make_frame_rows(3, 5, 0),
    )
    assert rows(latest_df) == [(0, [3, 5], [b"\x03", b"\x05"]), (1, [11], [b"\x0b"])]


def test_late_rows_do_not_evict_newer_rows_from_replay_buffer(spark, deliver, folder):
    buffer_df = deliver(
        lambda stream: ReplayBuffer(spark, folder, ["at"], 3).feed(stream),
        "at int",
        zip([4, 9, 7, 5]),
        zip([1, 9, 6]),
    )
    assert rows(buffer_df) == [(6, 2), (7, 1), (9, 0)]


@pytest.mark.parametrize("lateness", [None, timedelta(days=9)])
def test_window_aggregates_handle_late_and_duplicate_events(
    spark, frame, deliver, folder, tmp_path, lateness
):
    def consume(stream):
        return maintain_window_aggregates(
            stream,
            "id",
            "at",
            timedelta(days=1),
            {"n": count("*")},
            [],
            folder,
            lateness,
        )

    initial_events = [(1, datetime(2024, 1, 1, 5)), (2, datetime(2024, 1, 8))]
    late_events = [(3, datetime(2024, 1, 1, 23))]
    windows_df = deliver(
        consume,
        "id int, at timestamp_ntz",
        initial_events,
        initial_events + late_events,
    )
    assert rows(windows_df) == [(datetime(2024, 1, 1), 2), (datetime(2024, 1, 8), 1)]


def test_upserts_are_idempotent_across_compactions(spark, frame, folder):
    table = UpsertTable(spark, folder, "key", rewrite_every=2)
    schema = "key int, value string"
    for batch_index, changes in enumerate(
        [[(1, "a"), (None, "b")], [(1, None)], [(None, "c")], [(3, "d")]]
    ):
        assert table.upsert(10 * batch_index, frame(changes, schema))
    assert not table.upsert(10, frame([(1, "again")], schema))
    assert rows(table.read()) == [(None, "c"), (1, None), (3, "d")]
