from operator import add

import pytest

from fitloom.operators import joins
from tests.comparing import rows


@pytest.fixture(scope="module")
def places(frame):
    return frame(
        [("a", "x"), ("b", "y"), ("b", "z"), (None, "n")], "city string, state string"
    )


@pytest.fixture(scope="module")
def people(frame):
    return frame(
        [("b", "Y", 5), ("c", "W", 7), (None, "N", 9)],
        "city string, state string, n int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_merge_matches_pandas(places, people, how):
    expected = (
        places.toArrow()
        .to_pandas()
        .merge(people.toArrow().to_pandas(), on="city", how=how, indicator="side")
    )
    merged_df = joins.merge(places, people, "city", how=how, indicator="side")
    assert merged_df.columns == list(expected.columns)
    assert set(rows(merged_df)) == set(
        expected.astype(object)
        .where(expected.notna(), None)
        .itertuples(index=False, name=None)
    )


def test_merge_excludes_null_keys_when_match_nulls_is_false(places, people):
    assert joins.merge(places, people, "city", match_nulls=False).count() == 2


def test_lookup_uses_salted_join_above_broadcast_threshold(spark, monkeypatch):
    facts_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1500 THEN 7 WHEN id > 1510 THEN int(id) END AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "array(id) AS payload")
    assert joins.fits_broadcast(lookup_df)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joined_df = joins.lookup(facts_df, lookup_df, "key")
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))


def test_semi_join_anti_join_key_difference_and_upsert(places, people):
    assert rows(joins.semi_join(places, people, "city")) == [("b", "y"), ("b", "z")]
    assert rows(joins.anti_join(places, people, "city")) == [(None, "n"), ("a", "x")]
    assert rows(joins.key_difference(places, people, "city")) == [("a",)]
    assert rows(joins.upsert(places.dropna(), people.dropna().drop("n"), "city")) == [
        ("a", "x"),
        ("b", "Y"),
        ("c", "W"),
    ]


def test_alignment_covers_union_of_keys_and_columns(frame):
    grades_df = frame(
        [("ann", 8.0, 9.0), ("bo", 4.0, None)], "name string, sep double, oct double"
    )
    bonus_df = frame(
        [("bo", 1.0, 2.0), ("cy", 3.0, 0.0)], "name string, oct double, nov double"
    )
    assert rows(joins.combine_aligned(grades_df, bonus_df, "name", add)) == [
        (name, None, None, None) for name in ("ann", "bo", "cy")
    ]
    assert rows(joins.combine_aligned(grades_df, bonus_df, "name", add, fill=0)) == [
        ("ann", 8, 9, 0),
        ("bo", 4, 1, 2),
        ("cy", 0, 3, 0),
    ]
    assert rows(joins.reindex(grades_df, bonus_df.select("name"), ["sep", "dec"])) == [
        ("bo", 4, None),
        ("cy", None, None),
    ]


def test_cartesian_grid_returns_all_distinct_combinations(spark, places):
    grid_df = joins.cartesian_grid(places.select("city"), spark.range(2))
    assert rows(grid_df) == [
        (city, number) for city in (None, "a", "b") for number in (0, 1)
    ]
    assert joins.cartesian_grid(places.select("city"), spark.range(0)).count() == 0


def test_concat_over_all_or_shared_columns(places, people):
    assert joins.concat([places, people]).where("n IS NULL").count() == 4
    assert joins.concat([people, places], shared_only=True).columns == ["city", "state"]
