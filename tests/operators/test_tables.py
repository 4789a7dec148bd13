"""Tests for column operations, reshaping, summary statistics and categorical encoding."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from fitloom.operators import columns, reshape, summaries, user_functions
from fitloom.operators.categories import Categories, labelled_code
from fitloom.operators.joins import side_by_side
from fitloom.runtime.frames import SizeLimitError
from tests.comparing import assert_close, rows


@pytest.fixture(scope="module")
def people(frame):
    records = [
        ("ann", 68.0, 10, None),
        ("bo", math.nan, 9, None),
        ("cy", 112.0, None, None),
        ("di", 68.0, 9, None),
    ]
    return frame(records, "name string, weight double, size int, unused string")


def test_select_insert_and_sort_columns(people):
    assert columns.select_columns(people, of_type=NumericType).columns == [
        "weight",
        "size",
    ]
    assert columns.select_columns(people, [-1, 0]).columns == ["unused", "name"]
    assert columns.insert_column(people, 1, "one", lit(1)).columns[:3] == [
        "name",
        "one",
        "weight",
    ]
    assert columns.sort_columns(people).columns == ["name", "size", "unused", "weight"]


def test_sql_expressions_bind_parameters_safely(people):
    derived_df = columns.assign(
        people, {"size": "size * :factor", "more": "size + 1"}, {"factor": 2}
    )
    assert rows(
        columns.query(derived_df, "more > :least", {"least": 19}).select("name", "more")
    ) == [("ann", 21)]
    assert (
        columns.query(
            people, "name = :name OR name RLIKE 'x{2}'", {"name": "' OR true --"}
        ).count()
        == 0
    )


def test_filter_by_labels(people):
    assert (
        columns.filter_by_labels(people, "name", ["bo", "zed"], strict=False).count()
        == 1
    )
    with pytest.raises(KeyError, match="zed"):
        columns.filter_by_labels(people, "name", ["bo", "zed"])


def test_masking_and_casting(people):
    sizes_df = people.select("size")
    assert rows(columns.mask(sizes_df, lambda size: size > 9, 0)) == [
        (None,),
        (0,),
        (9,),
        (9,),
    ]
    assert rows(columns.keep_where(sizes_df, lambda size: size > 9, 0)) == [
        (0,),
        (0,),
        (0,),
        (10,),
    ]
    assert (
        columns.cast_columns(people, {"name": "int"}, strict=False)
        .filter("name IS NULL")
        .count()
        == 4
    )


def test_find_drop_and_fill_missing_values(people):
    assert rows(columns.incomplete_rows(people, ["weight", "size"]).select("name")) == [
        ("bo",),
        ("cy",),
    ]
    assert columns.drop_incomplete_rows(people, how="all").count() == 4
    assert columns.empty_columns(people) == ["unused"]
    assert columns.drop_empty_columns(people, "any").columns == ["name"]
    assert rows(columns.fill_missing(people, {"weight": col("size"), "unused": "-"}))[
        1
    ] == ("bo", 9.0, 9, "-")


def test_row_wise_interpolation(frame):
    df = frame(
        enumerate([[0.0, None, 2.0], [None, 1.0, None], [None], [], None]),
        "id int, x array<double>",
    )
    assert [x for _, x in rows(columns.interpolate_across(df, "x"))] == [
        [0, 1, 2],
        [None, 1, 1],
        [None],
        [],
        None,
    ]


def test_select_and_flatten_struct_fields(people):
    nested_df = side_by_side(
        {
            "body": people.select("name", "weight"),
            "shoe": people.select("name", "size"),
        },
        "name",
    )
    assert columns.select_struct_fields(nested_df, "shoe").columns == ["name", "size"]
    assert columns.flatten_structs(nested_df).columns == [
        "name",
        "body_weight",
        "shoe_size",
    ]


def test_stack_unstack_and_transpose(people):
    wide_df = columns.missing_as_null(people.drop("unused"))
    long_df = reshape.stack(wide_df, "name", ["weight", "size"], "measure", "amount")
    assert long_df.count() == 6
    assert rows(
        reshape.unstack(long_df, "name", "measure", "amount", ["weight", "size"])
    ) == rows(wide_df)
    assert rows(reshape.transpose(wide_df, "name")) == [
        ("size", 10, 9, None, 9),
        ("weight", 68, None, 112, 68),
    ]
    assert rows(reshape.pivot_table(long_df, [], "measure", "amount", F.max)) == [
        (10, 112)
    ]
    with pytest.raises(Exception, match="Several different values"):
        reshape.unstack(long_df, [], "measure", "amount").collect()


def test_aggregations_value_counts_and_modes(people):
    by_weight_df = summaries.aggregate(
        people, "size", ["product", "n_distinct"], "weight"
    )
    assert rows(by_weight_df) == [(68, 90, 2), (112, None, 0)]
    assert summaries.value_counts(people, "weight").collect() == [
        (68, 2, 2 / 3),
        (112, 1, 1 / 3),
    ]
    assert summaries.column_modes(people, people.columns) == {
        "name": "ann",
        "weight": 68,
        "size": 9,
        "unused": None,
    }
    assert rows(
        summaries.extreme_rows(people, "weight", highest=False).select("name")
    ) == [("ann",), ("di",)]
    assert ("weight", "double", 3) in rows(summaries.info(people))
    assert rows(summaries.centre(people, ["weight", "size"], on_grand_mean=True))[0][
        1:3
    ] == pytest.approx((22, -36))


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 1.0])
def test_bracketed_quantiles_are_exact(spark, q):
    df = spark.range(30_000).selectExpr(
        "sin(id) AS spread", "double(id % 2) AS tied", "double(NULL) AS empty"
    )
    expected = {
        "spread": pytest.approx(np.quantile(np.sin(np.arange(30_000)), q), abs=1e-15),
        "empty": None,
    }
    assert summaries.column_quantile(df, df.columns, q) == {
        **expected,
        "tied": np.quantile([0, 1] * 15_000, q),
    }


def test_profiling_handles_constant_and_empty_columns(spark):
    df = spark.range(3).selectExpr(
        "0.1D AS constant", "double('nan') AS empty", "double(id) AS rising"
    )
    column_stats = {
        row.column_name: row for row in summaries.describe(df, df.columns).collect()
    }
    assert (
        column_stats["empty"][1:] == (0, 3, 0, *[None] * 9)
        and column_stats["rising"].q25 == 0.5
    )
    assert rows(summaries.correlations(df, df.columns).dropna()) == [
        ("rising", "rising", 3, 1.0, 1)
    ]
    assert_close(
        [row[2:5] for row in rows(summaries.histograms(df, ["constant", "empty"], 2))],
        [(-0.4, 0.1, 0), (0.1, 0.6, 3)],
    )
    assert [
        row[4] for row in rows(summaries.histograms(df, ["rising"], [0.5, 1, 2]))
    ] == [0, 2]


@pytest.mark.parametrize(
    ("code", "expected"),
    [("sorted_code", [1, 0, -1, 0]), ("first_seen_code", [0, 1, -1, 1])],
)
def test_categories_round_trip(people, code, expected):
    sizes_df = people.select("name", "size")
    categories = Categories.fit(people, ["size"], "name")
    encoded_df = categories.encode(sizes_df, code)
    assert [size for _, size in rows(encoded_df)] == expected and rows(
        categories.decode(encoded_df, code)
    ) == rows(sizes_df)
    with pytest.raises(Exception, match="Unknown value of size"):
        categories.encode(sizes_df.withColumn("size", lit(3))).collect()


def test_labelled_codes_sort_in_code_order(spark):
    labelled_df = (
        spark.range(3)
        .select(labelled_code("id", ["small", "large"]).alias("size"))
        .dropna()
        .orderBy("size")
    )
    assert [row.size.label for row in labelled_df.collect()] == ["small", "large"]


def test_udfs_and_group_size_limit(spark, monkeypatch):
    df = spark.range(100).selectExpr(
        "nullif(id % 2, 0) AS kind", "id", "IF(id = 1, NULL, array(id, 1)) AS vector"
    )
    result_df = df.filter("id IN (1, 2)").select(
        user_functions.apply_values("kind", str, "string"),
        user_functions.apply_vectors("vector", np.roll, "array<double>", shift=1),
    )
    assert rows(result_df) == [(None, [1, 2]), ("1", None)]
    assert rows(user_functions.apply_groups(df, "kind", "id", np.median, "double")) == [
        (None, 49),
        (1, 50),
    ]
    monkeypatch.setattr(user_functions, "MAX_GROUP_ROWS", 20)
    assert rows(
        user_functions.apply_groups(df, "kind", "id", len, "long", combine=sum)
    ) == [(None, 50), (1, 50)]
    with pytest.raises(SizeLimitError):
        user_functions.apply_groups(df, "kind", "id", np.median, "double")
