from pathlib import Path

import pandas as pd
import pytest

from fitloom.__main__ import main
from fitloom.runtime import batches
from fitloom.runtime.frames import SizeLimitError, collect_bounded
from fitloom.runtime.session import temporary_settings, run_concurrently
from fitloom.runtime.shards import cached_shards
from fitloom.runtime.storage import (
    exists,
    new_scratch_path,
    pin,
    scratch_scope,
    get_checkpoint_folder,
    stash,
    ensure_materialized,
)
from tests.comparing import rows


def test_checkpoints_and_scratch_paths_use_shared_directory(spark):
    shared_dir = get_checkpoint_folder(spark).removeprefix("file:")
    checkpoint_path = (
        pin(spark.range(3))
        ._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert shared_dir in checkpoint_path and shared_dir in new_scratch_path(
        spark, "test"
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    (existing_file,) = stash(spark.range(0, 1, numPartitions=1)).inputFiles()
    with scratch_scope(spark):
        scoped_dfs = [
            stash(spark.range(2)),
            *run_concurrently(spark, lambda: stash(spark.range(3))),
        ]
        scoped_files = [file for df in scoped_dfs for file in df.inputFiles()]
        assert all(exists(spark, file) for file in scoped_files)
    assert exists(spark, existing_file) and not any(
        exists(spark, file) for file in scoped_files
    )


def test_only_expensive_plans_are_materialized(spark):
    df = stash(spark.range(5))
    cheap_df = df.where("id > 1").selectExpr("id + 1")
    expensive_df = df.distinct()
    assert (
        ensure_materialized(cheap_df) is cheap_df
        and ensure_materialized(expensive_df) is not expensive_df
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitError, match="More than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_map_groups_handles_groups_spanning_arrow_batches(spark):
    def count_group_rows(table, group_starts):
        for group in batches.iter_groups(table, group_starts):
            yield {"key": group["key"][:1], "n": [group.num_rows]}

    df = spark.range(400).selectExpr("nullif(int(sqrt(id)), 3) AS key")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert rows(
            batches.map_groups(df, ["key"], [], count_group_rows, "key int, n bigint")
        ) == rows(df.groupBy("key").count())


def test_unpersisted_shards_are_recomputed_deterministically(spark):
    with cached_shards(spark.range(500), count=3) as shards:
        expected = shards.sum(
            lambda block: {
                int(key): int(row_id) for key, row_id in zip(block["key"], block["id"])
            }
        )
        shards.packed.unpersist(blocking=True)
        assert (
            shards.sum(
                lambda block: {
                    int(key): int(row_id)
                    for key, row_id in zip(block["key"], block["id"])
                }
            )
            == expected
        )
    assert sorted(expected.values()) == list(range(500))


def test_cli_writes_result_and_reports(spark, test_data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("fitloom.__main__.build_session", lambda: spark)
    main(
        [
            "life_satisfaction_fit",
            f"{test_data_dir}/sf0.001",
            str(tmp_path),
            "--set",
            "held_out=[0]",
        ]
    )
    result, (csv_path,) = pd.read_parquet(tmp_path / "result"), Path(
        tmp_path, "countries_csv"
    ).glob("*.csv")
    assert result.in_sample.sum() == len(
        result
    ) - 1 and csv_path.read_text().startswith("country,")
