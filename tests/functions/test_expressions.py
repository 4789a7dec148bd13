import math
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_max, count, lit

from fitloom.functions import arrays, calendar, draws, losses, numeric, vectors
from fitloom.operators.timeseries import resample, time_range
from tests.comparing import assert_close, rows

TENSOR = np.arange(24.0)


@pytest.fixture(scope="module")
def evaluate(frame):
    tensor_df = frame([(TENSOR,)], "x array<double>")
    return lambda *expressions: list(tensor_df.select(*expressions).first())


def test_division_and_signs_match_python(frame):
    pairs = list(product([-7.5, 0.0, 7.0, 1e300], [-2.0, 4.0]))
    functions = (
        numeric.floor_divide,
        numeric.remainder,
        numeric.maximum,
        numeric.copysign,
    )
    results = frame(pairs, "a double, b double").select(
        *(f("a", "b") for f in functions),
        numeric.fractional_part("a"),
        numeric.integer_part("a")
    )
    assert results.collect() == [
        (a // b, a % b, max(a, b), math.copysign(a, b), *math.modf(a)) for a, b in pairs
    ]


def test_undefined_results_are_null(evaluate):
    undefined = [
        numeric.safe_divide(1, 0),
        numeric.root(-1),
        numeric.maximum(1, None),
        numeric.truncate_to_long(2.0**63),
    ]
    assert evaluate(*undefined, numeric.finite(lit(math.nan))) == [None] * 5
    conditions = (
        numeric.is_close(1.0, 1 + 1e-6),
        numeric.row_any(None, False),
        numeric.row_all(True, True),
    )
    assert evaluate(*conditions) == [True, False, True]


@pytest.mark.parametrize(
    "selection",
    [-2, slice(3, 20, 4), slice(None, None, -1), [5, 0, 5], TENSOR % 5 == 0],
)
def test_indexing_matches_numpy(evaluate, selection):
    updated = TENSOR.copy()
    updated[selection] = -1
    assert evaluate(
        arrays.take("x", selection, 24), arrays.put("x", selection, 24, -1)
    ) == [TENSOR[selection].tolist(), updated.tolist()]


def test_shape_operations_and_reductions_match_numpy(evaluate):
    shape = (2, 3, 4)
    tensor_3d = TENSOR.reshape(shape)
    halves = arrays.hsplit("x", 24, 2)
    cases = [
        (arrays.reshape("x", shape), tensor_3d),
        (arrays.ravel(arrays.reshape("x", shape), 3), TENSOR),
        (
            arrays.permute_axes("x", shape, (1, 2, 0)),
            tensor_3d.transpose(1, 2, 0).ravel(),
        ),
        (arrays.reduce_axis("x", shape, 1), tensor_3d.sum(axis=1).ravel()),
        (arrays.reduce_axis("x", shape, 0, array_max), tensor_3d.max(axis=0).ravel()),
        (arrays.stack_arrays(*halves), TENSOR.reshape(2, 12)),
        (arrays.add_bias(arrays.hstack(*halves)), np.append(1, TENSOR)),
        (arrays.elementwise("x", arrays.constant([2]), lambda a, b: a * b), 2 * TENSOR),
    ]
    assert evaluate(*(expression for expression, _ in cases)) == [
        expected.tolist() for _, expected in cases
    ]


def test_mismatched_shapes_raise(evaluate):
    with pytest.raises(Exception, match="arrays of 24 and 2 values"):
        evaluate(arrays.elementwise("x", arrays.constant([1, 2]), lambda a, b: a + b))
    with pytest.raises(Exception, match="does not fit"):
        evaluate(arrays.reshape("x", (5, 5)))


def test_vector_transforms_and_log_loss(evaluate):
    point = arrays.constant([3, 4])
    transformed, unit_vector, normalised_zero = evaluate(
        vectors.affine(point, [[0, -1], [1, 0]], [10, 0]),
        *map(vectors.normalise, (point, arrays.constant([0])))
    )
    assert (
        transformed == [6, 3]
        and unit_vector == pytest.approx([0.6, 0.8])
        and normalised_zero is None
    )
    assert_close(
        evaluate(losses.binary_log_loss(0, 0.25), losses.binary_log_loss(1, 0.0)),
        -np.log([0.75 + 1e-7, 1e-7]),
    )


def test_id_buckets_match_known_values(frame):
    ids = frame(zip([0, 1, 2, 3, 4, 5, 255, 256, -122192, None]), "id bigint")
    assert [row[0] for row in ids.select(draws.id_bucket("id")).collect()] == [
        116,
        203,
        100,
        244,
        18,
        16,
        213,
        118,
        229,
        None,
    ]


def test_business_days_match_pandas(spark):
    days = time_range(spark, datetime(2024, 2, 26), 7, timedelta(days=1))
    offsets = (-6, -5, -1, 0, 1, 5, 7)
    for day, *shifted in days.select(
        "time", *(calendar.add_business_days("time", offset) for offset in offsets)
    ).collect():
        assert shifted == [(day + pd.offsets.BDay(offset)).date() for offset in offsets]


def test_period_conversion(spark):
    quarters = time_range(spark, datetime(2016, 11, 20), 2, "quarter")
    boundaries = calendar.convert_period(
        "time", "quarter", "week"
    ), calendar.convert_period("time", "year", "day", at_end=False)
    assert rows(quarters.select("time", *boundaries)) == [
        (datetime(2016, 10, 1), datetime(2016, 12, 26), datetime(2016, 1, 1)),
        (datetime(2017, 1, 1), datetime(2017, 3, 27), datetime(2017, 1, 1)),
    ]


def test_two_hour_bins_align_to_even_hours(spark):
    hourly = time_range(spark, datetime(2016, 10, 29, 17, 30), 4, timedelta(hours=1))
    bins = rows(resample(hourly, "time", timedelta(hours=2), {"n": count("*")}))
    assert [(start.hour, n) for start, n in bins] == [(16, 1), (18, 2), (20, 1)]
