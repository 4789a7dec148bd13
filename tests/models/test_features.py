import pytest
from pyspark.ml import Pipeline, PipelineModel

from fitloom.features.assembly import (
    Assembler,
    ColumnDeriver,
    ShapeObserver,
    ColumnSelector,
    TopFeatureSelector,
    feature_names,
)
from fitloom.features.categorical import OneHotEncoder, OrdinalEncoder
from fitloom.features.numeric import (
    Imputer,
    MinMaxScaler,
    PolynomialFeatures,
    StandardScaler,
)
from tests.comparing import assert_close, rows


@pytest.fixture(scope="module")
def df(frame):
    data = [
        (1, 1.0, 8, "b"),
        (2, 2.0, 10, "a"),
        (3, 2.0, 8, None),
        (4, 7.0, 9, "b"),
        (5, float("inf"), 8, "a"),
    ]
    return frame(data, "id int, x double, size int, kind string").selectExpr(
        "*", "0.1D AS flat", "double(NULL) AS empty"
    )


@pytest.mark.parametrize(
    ("strategy", "value"), [("mean", 3), ("median", 2), ("most_frequent", 2)]
)
def test_imputer_computes_fill_values(df, strategy, value):
    assert Imputer(columns=["x", "empty"], strategy=strategy).fit(
        df
    ).settings.values == {"x": value, "empty": 0}


@pytest.mark.parametrize("kind", [StandardScaler, MinMaxScaler])
def test_scalers_map_constant_columns_to_zero_and_round_trip(df, kind):
    model = kind(columns=["size", "flat"]).fit(df)
    assert {row.flat for row in model.transform(df).collect()} == {0}
    assert_close(
        rows(model.inverse_transform(model.transform(df)).select("size", "flat")),
        rows(df.select("size", "flat")),
    )


def test_ordinal_encoder_sorts_numeric_categories_numerically(df):
    model = OrdinalEncoder(columns=["size", "kind"]).fit(df)
    assert [row[2:4] for row in rows(model.transform(df))] == [
        (0, 1),
        (2, 0),
        (0, None),
        (1, 1),
        (0, 0),
    ]
    assert rows(model.inverse_transform(model.transform(df))) == rows(df)


def test_one_hot_encoder_handles_unknown_categories(df):
    encoder = OneHotEncoder(
        columns=["size", "kind"], categories={"size": [9, 8], "kind": ["a", "b"]}
    )

    def encoded(**settings) -> list:
        return [
            row.indicators
            for row in encoder.changed(**settings)
            .fit(df)
            .transform(df.filter("id < 4"))
            .collect()
        ]

    expected = [[1, 0, 0, 1], [0, 0, 1, 0], [1, 0, 0, 0]]
    assert encoded(on_unknown="zeros") == expected
    assert [
        list(vector) for vector in encoded(on_unknown="zeros", sparse=True)
    ] == expected
    assert encoded(on_unknown="null") == [expected[0], None, expected[2]]
    with pytest.raises(Exception, match="Unknown value of size: 10"):
        encoded()


def test_reloaded_pipeline_preserves_feature_names_and_values(df, tmp_path):
    stages = [
        Imputer(columns=["x"]),
        ColumnDeriver(expressions={"is_large": "size > 8"}),
        PolynomialFeatures(columns=["x", "size"], bias=False),
        OneHotEncoder(columns=["kind"], null_is_category=True),
        Assembler(columns=["polynomial", "is_large", "indicators"]),
        TopFeatureSelector(importances=[0, 0, 1, 3, 0, 1, 0, 0, 2], k=4),
        ColumnSelector(columns=["id", "features"]),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "model"))
    features_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert feature_names(features_df) == ["x^2", "x size", "is_large", "kind=None"]
    assert rows(features_df) == rows(model.transform(df)) and rows(features_df)[2] == (
        3,
        [4, 16, 0, 1],
    )


def test_shape_observer_records_row_and_column_counts(df):
    observer = ShapeObserver()
    observer.transform(df).collect()
    assert observer.shape() == (5, 6)
