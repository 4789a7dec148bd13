"""Recursive multi-step forecasting with one linear autoregressive model shared across time series."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, posexplode, struct, try_element_at

from fitloom.functions.calendar import duration
from fitloom.models.linear import LinearFit, fit_least_squares
from fitloom.operators.moments import vector_moments
from fitloom.operators.sequences import stack_recent
from fitloom.runtime.batches import apply_matrix_udf
from fitloom.runtime.frames import column, names
from fitloom.runtime.storage import pin


def recursive_forecast(fit: LinearFit, lags: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast ``horizon`` values for each row of ``lags``, feeding each prediction back as the latest input."""
    n_lags = lags.shape[1]
    series = np.vstack([lags.T, np.empty((horizon, len(lags)))])
    for step in range(horizon):
        series[n_lags + step] = (
            fit.weights @ series[step : n_lags + step] + fit.intercept
        )
    return series[n_lags:].T


def forecast(
    df: DataFrame,
    time: str,
    value: str,
    step: timedelta,
    n_lags: int,
    horizon: int,
    by: str | Sequence[str] = (),
) -> DataFrame:
    """Return ``horizon``, ``forecast_time`` and ``forecast`` per series, or no rows if the fit is not unique.

    ``df`` must have at most one row per key and time, at intervals of ``step`` with gaps allowed. Each contiguous
    window of ``n_lags + 1`` values is a training example. Each series is forecast from its latest contiguous window of
    ``n_lags`` values.
    """
    entries_df = df.withColumn(
        "_entry", struct(column(time).alias("time"), column(value).alias("value"))
    )
    lagged_df, by = stack_recent(entries_df, "_entry", n_lags + 1, time, by), [
        column(key) for key in names(by)
    ]

    def is_contiguous(length: int):
        return try_element_at("recent", lit(-length))["time"] == column(
            time
        ) - duration(length - 1, step)

    windows_df = lagged_df.filter(is_contiguous(n_lags))
    is_training = is_contiguous(n_lags + 1).alias("trains")
    windows_df = pin(
        windows_df.select(
            *by, column(time), col("recent.value").alias("run"), is_training
        )
    )
    moments = vector_moments(windows_df.filter("trains"), "run")
    fit = (
        fit_least_squares(moments)
        if moments
        else LinearFit(np.zeros(n_lags), 0.0, is_unique=False)
    )
    latest = max_by(F.slice("run", -n_lags, n_lags), column(time)).alias("run")
    latest_df = (
        windows_df.groupBy(*by)
        .agg(F.max(column(time)).alias("_last"), latest)
        .filter(lit(bool(fit.is_unique)))
    )
    predictions = apply_matrix_udf(
        lambda lags: recursive_forecast(fit, lags, horizon), "array<double>", "run"
    )
    forecast_df = latest_df.select(
        *by, "_last", posexplode(predictions).alias("_at", "forecast")
    )
    step_no = col("_at") + 1
    return forecast_df.select(
        *by,
        step_no.alias("horizon"),
        (col("_last") + duration(step_no, step)).alias("forecast_time"),
        "forecast"
    )
