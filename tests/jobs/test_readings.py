from datetime import UTC, datetime
from zoneinfo import ZoneInfo, available_timezones

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests import brute_force
from tests.comparing import assert_close


@pytest.fixture
def readings(table):
    return table("readings").drop_duplicates("reading_id", ignore_index=True)


def resample_by_station(readings: pd.DataFrame, freq: str) -> dict[int, pd.Series]:
    valid_df = (
        readings[np.isfinite(readings.temperature)]
        .dropna(subset="local_time")
        .set_index("local_time")
    )
    return {
        station: group.temperature.resample(freq).mean()
        for station, group in valid_df.groupby("station_id")
    }


@pytest.mark.job("reading_interpolate")
def test_linear_and_cubic_spline_interpolation_match_reference(outcome, readings):
    interpolated = outcome("station_id", "slot_start")
    resampled = resample_by_station(readings, "15min")
    assert set(interpolated.station_id) == set(resampled)
    for station, group in interpolated.groupby("station_id"):
        series = resampled[station]
        slots = np.arange(len(group), dtype=float)
        assert group.slot_start.tolist() == series.index.tolist()
        x = slots[series.notna()]
        y = series.dropna().to_numpy()
        spline = (
            brute_force.not_a_knot_spline(x, y, slots)
            if len(x) >= 4
            else np.nan * slots
        )
        assert_close(
            group[["observed", "linear_fill", "cubic_fill"]],
            np.column_stack([series, np.interp(slots, x, y), spline]),
        )


@pytest.mark.job("temperature_forecast")
def test_recursive_forecast_matches_reference_autoregression(outcome, readings):
    resampled = {
        station: series
        for station, series in resample_by_station(readings, "h").items()
        if (series.rolling(20).count() == 20).any()
    }
    windows = np.vstack(
        [
            sliding_window_view(series, 21)
            for series in resampled.values()
            if len(series) > 20
        ]
    )
    windows = windows[~np.isnan(windows).any(axis=1)]
    intercept, *weights = brute_force.least_squares(windows[:, :20], windows[:, 20])
    forecasts = outcome("station_id", "horizon")
    assert set(forecasts.station_id) == set(resampled)
    for station, group in forecasts.groupby("station_id"):
        forecast_origin = resampled[station].rolling(20).sum().last_valid_index()
        history = resampled[station][:forecast_origin].tolist()
        for _ in range(300):
            history.append(intercept + np.dot(weights, history[-20:]))
        assert_close(group.forecast, history[-300:], 1e-7)
        assert (
            group.forecast_time.tolist()
            == pd.date_range(forecast_origin, periods=301, freq="h")[1:].tolist()
        )


def local_time_to_instants(local_time: datetime, zone: ZoneInfo) -> list[datetime]:
    candidates = {
        local_time.replace(tzinfo=zone, fold=fold).astimezone(UTC) for fold in (0, 1)
    }
    return sorted(
        instant
        for instant in candidates
        if instant.astimezone(zone).replace(tzinfo=None) == local_time
    )


@pytest.mark.job("reading_time_zones")
def test_time_zone_conversion_matches_zoneinfo(outcome, readings):
    zones = available_timezones()
    expected = {}
    ambiguous_readings = {}
    for row in readings.itertuples():
        if pd.isna(row.local_time) or row.time_zone not in zones:
            expected[row.reading_id] = "invalid", None
        elif (
            len(
                instants := local_time_to_instants(
                    row.local_time.to_pydatetime(), ZoneInfo(row.time_zone)
                )
            )
            < 2
        ):
            expected[row.reading_id] = (
                ("ok", instants[0]) if instants else ("nonexistent", None)
            )
        else:
            ambiguous_readings.setdefault(
                (row.station_id, row.time_zone, row.local_time.date()), []
            ).append((row.reading_id, instants))
    for rows in ambiguous_readings.values():
        transitions = [i for i in range(1, len(rows)) if rows[i][1] <= rows[i - 1][1]]
        for i, (reading_id, instants) in enumerate(rows):
            expected[reading_id] = (
                ("inferred", instants[i >= transitions[0]])
                if len(transitions) == 1
                else ("ambiguous", None)
            )
    statuses, times = zip(*(expected[reading_id] for reading_id in readings.reading_id))
    result = outcome("reading_id")
    times = pd.to_datetime(list(times), utc=True)
    assert result.status.tolist() == list(statuses)
    assert result.utc_time.tolist() == times.tz_localize(None).tolist()
    assert (
        result.paris_time.tolist()
        == times.tz_convert("Europe/Paris").tz_localize(None).tolist()
    )


def test_strict_conversion_rejects_ambiguous_local_time(run):
    with pytest.raises(Exception, match="occurs twice"):
        run("reading_time_zones", "reading_id", strict=True)


@pytest.mark.job("temperature_quantiles_approx")
def test_approximate_quartiles_are_within_rank_error_bound(outcome, readings):
    temperatures_by_zone = (
        readings[np.isfinite(readings.temperature)].groupby("time_zone").temperature
    )
    estimates = outcome("time_zone", "percent")
    assert len(estimates) == 3 * temperatures_by_zone.ngroups
    for row in estimates.itertuples():
        values = temperatures_by_zone.get_group(row.time_zone)
        quantile = row.percent / 100
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (quantile + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.001) * row.n - 1
