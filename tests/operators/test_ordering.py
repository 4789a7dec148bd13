from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.operators import ordering
from fitloom.operators.ordering import desc
from tests.comparing import assert_close, rows


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng, n = np.random.default_rng(1), 6000
    return pd.DataFrame(
        {
            "odd name.": rng.choice(
                ["hot", None, "é", *"abcdefg"], n, p=[0.6, 0.2, *[0.025] * 8]
            ),
            "at": [
                datetime(2024, 11, 3, 1) + timedelta(microseconds=7 * step)
                for step in range(n)
            ],
            "value": np.where(rng.random(n) < 0.995, np.nan, rng.normal(size=n)),
            "id": np.arange(n),
        }
    )


@pytest.fixture(scope="module")
def df(frame, skewed):
    shuffled = (
        skewed.sample(frac=1, random_state=0)
        .replace({np.nan: None})
        .itertuples(index=False)
    )
    return frame(
        shuffled, "`odd name.` string, at timestamp_ntz, value double, id bigint"
    ).repartition(5)


def test_scan_propagates_values_across_range_partitions_of_skewed_key(df, skewed):
    scans = {
        "place": ordering.position(),
        "size": ordering.group_size(),
        "total": ordering.running_sum("value"),
        "lowest": ordering.preceding_min("value"),
        "before": ordering.previous_value("value"),
        "after": ordering.next_value("value"),
    }
    result = (
        ordering.scan(df, scans, "at", "odd name.")
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    groups = skewed.groupby("odd name.", dropna=False).value
    assert_close(result.place, groups.cumcount())
    assert_close(result["size"], groups.transform("size"))
    assert_close(
        result.total, groups.transform(lambda values: values.fillna(0).cumsum())
    )
    assert_close(
        result.lowest, groups.transform(lambda values: values.cummin().ffill().shift())
    )
    assert_close(result.before, groups.transform(lambda values: values.ffill().shift()))
    assert_close(
        result.after, groups.transform(lambda values: values.bfill().shift(-1))
    )


def test_skewed_key_is_split_across_range_partitions(df):
    partition_sizes = (
        ordering.RangePartitions(df, "at", "odd name.").rows.groupBy("_range").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 6000 / 4


def test_mixed_sort_directions_treat_null_as_lowest(df, skewed):
    ranked_df = ordering.with_position(
        df, [desc("odd name."), "value", desc("id")]
    ).orderBy("position")
    expected = skewed.fillna({"odd name.": "", "value": -9}).sort_values(
        ["odd name.", "value", "id"], ascending=[False, True, False]
    )
    assert [row.id for row in ranked_df.collect()] == expected.id.tolist()


def test_with_next_values_spans_multiple_range_partitions(df, skewed):
    actual = dict(
        ordering.with_next_values(df, "id", 450, "id", "odd name.")
        .where("id % 97 = 0")
        .select("id", "upcoming")
        .collect()
    )
    for _, group in skewed.groupby("odd name.", dropna=False).id:
        assert all(
            actual[row_id] == group[group > row_id].tolist()[:450]
            for row_id in group[group % 97 == 0]
        )


def test_with_position_handles_empty_input(df):
    assert ordering.with_position(df.limit(0), "id").count() == 0


@pytest.mark.parametrize(
    "places", [slice(2, 9, 3), slice(None, None, -4), slice(5, 5), [0, -1, 4]]
)
def test_take_follows_python_indexing(spark, places):
    assert [
        row[0] for row in rows(ordering.take(spark.range(10), "id", places))
    ] == sorted(np.arange(10)[places])


def test_sort_top_k_head_and_tail(frame):
    scores_df = frame([(1, 5.0), (2, None), (3, 9.0), (4, 5.0)], "id int, score double")

    def collect_ids(df):
        return [row.id for row in df.collect()]

    assert collect_ids(ordering.sort(scores_df, ["score", desc("id")])) == [4, 1, 3, 2]
    assert collect_ids(ordering.top_k(scores_df, "score", 2, ties="id")) == [3, 1]
    assert (
        collect_ids(ordering.head(scores_df, "id", 2)),
        collect_ids(ordering.tail(scores_df, "id", 2)),
    ) == ([1, 2], [3, 4])


@pytest.mark.parametrize(
    "key, expected", [("score", [1, 3, 2, 4, 5]), (desc("score"), [3, 1, 2, 4, 5])]
)
def test_ordering_operators_sort_missing_values_last(frame, key, expected):
    scores_df = frame(
        enumerate([5.0, None, 9.0, np.nan, -np.inf], start=1), "id int, score double"
    )
    sort_keys = [key, "id"]
    assert [row.id for row in ordering.sort(scores_df, sort_keys).collect()] == expected
    assert [
        row.id for row in ordering.head(scores_df, sort_keys, 1).collect()
    ] == expected[:1]
    assert [
        row.id for row in ordering.tail(scores_df, sort_keys, 4).collect()
    ] == expected[1:]
    assert rows(
        ordering.take(scores_df, sort_keys, slice(None)).select("position", "id")
    ) == list(enumerate(expected))
    assert ordering.top_k(scores_df, "score", 1, ties="id").first().id == 3


@pytest.mark.parametrize("n", [2, 1100])
def test_first_rows_per_group(df, skewed, n):
    result_df = ordering.first_per_group(df, "odd name.", "id", n).select("id")
    assert rows(result_df) == list(
        zip(skewed.groupby("odd name.", dropna=False).head(n).id)
    )


def test_chunk_number_with_fewer_rows_than_chunks(spark):
    assert rows(spark.range(3).select(ordering.chunk_number("id", 3, 5))) == [
        (0,),
        (1,),
        (2,),
    ]
