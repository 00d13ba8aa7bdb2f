"""Tests for fits, estimates and maps, checked against NumPy or synthetic fields with known results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from aneroid.analytics import (
    episodes,
    homogenise,
    isotherms,
    neighbours,
    rollups,
    sketches,
    statistics,
    timeseries,
)
from aneroid.sources.datasets import load
from tests.builders import (
    at,
    make_df,
    reading,
    collect_sorted,
    station,
    make_station_df,
)
from tests.comparison import connect_duckdb


def _to_float32(value: float) -> float:
    return float(np.float32(value))


def _sigma_clip(values: list[float]) -> tuple:
    inliers, n_passes = np.array(values), 0
    while not (
        in_bounds := np.abs(inliers - inliers.mean()) <= 3 * inliers.std() * (1 + 1e-12)
    ).all():
        inliers = inliers[in_bounds]
        n_passes = n_passes + 1
    return len(values), len(inliers), n_passes, inliers.mean(), inliers.std()


@pytest.mark.parametrize("n_bins", [16, 8192])
def test_sigma_clipping_is_exact_regardless_of_bin_count(spark, n_bins):
    rng = random.Random(1)
    series = [
        [rng.gauss(10, 2) for _ in range(2000)] + [-273.0, 3e38],
        [0.0] * 60 + [4.0**power for power in range(6)],
        [0.0] * 9 + [1.0],
        [0.1] * 30,
        [5.0],
    ]
    series = [list(map(_to_float32, values)) for values in series]
    series_with_nan = [[*values, math.nan] for values in series]
    rows = [
        reading(s, at(i), v)
        for s, values in enumerate(series_with_nan)
        for i, v in enumerate(values)
    ]
    actual = collect_sorted(
        statistics.compute_sigma_clipped_means(make_df(spark, rows), n_bins=n_bins)
    )
    assert actual == [
        pytest.approx((station_id, *_sigma_clip(values)))
        for station_id, values in enumerate(series)
    ]


def test_median_slope_matches_between_enumeration_and_bisection(spark):
    rng = random.Random(2)
    days = {
        1: rng.sample(range(900), 130),
        2: rng.sample(range(30), 6),
        3: [0, 9],
        4: [5],
    }
    rows = [
        reading(s, at(days=d), round(0.02 * d + rng.gauss(0, 3)))
        for s in days
        for d in days[s]
    ]
    rows += [reading(5, at(days=d), 7.0) for d in range(9)]
    enumerated, bisected = (
        collect_sorted(
            statistics.compute_trend(make_df(spark, rows), limit),
            "id",
            "celsius_per_day",
        )
        for limit in (10**6, 0)
    )
    assert bisected == [pytest.approx(row, abs=1e-12) for row in enumerated]
    assert enumerated[0][1] == pytest.approx(0.02, abs=0.005) and enumerated[3:] == [
        (4, None),
        (5, 0.0),
    ]


def test_ewma_matches_its_recurrence_across_long_gaps(spark):
    rng = random.Random(3)
    second, rows, expected = 0, [], []
    for _ in range(400):
        gap, value = rng.choice([1, 3600, 50_000, 50_000, 20_000_000]), _to_float32(
            rng.uniform(-80, 55)
        )
        second += gap
        decay = 0.5 ** (gap / 10800) if expected else 0
        expected.append(decay * (expected or [0])[-1] + (1 - decay) * value)
        rows += [reading(1, at(second), value), reading(2, at(second), 0.1)]
    actual = collect_sorted(
        timeseries.compute_ewma(make_df(spark, rows)),
        "id",
        "observed_at",
        "smoothed_celsius",
    )
    assert [value for _, _, value in actual] == pytest.approx(
        expected + [_to_float32(0.1)] * 400, abs=1e-11
    )


def test_daily_cycle_matches_least_squares_fit(spark, awkward_dir):
    series = connect_duckdb(awkward_dir).sql(
        "SELECT id, epoch(try_strptime(dt, '%Y-%m-%d %H:%M:%S')) AS second, temp_celsius::DOUBLE AS t"
        " FROM observations WHERE isfinite(t) AND t BETWEEN -90 AND 60 AND dt >= '0001'"
        " AND strftime(try_strptime(dt, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = dt"
    )
    expected = []
    for station_id, rows in series.df().groupby("id"):
        angle = (rows["second"] % 86400 / 86400 * 2 * math.pi).to_numpy()
        if len(rows) >= 24 and (rows["second"] % 86400 // 3600).nunique() >= 6:
            design = np.column_stack(
                [np.ones_like(angle), np.cos(angle), np.sin(angle)]
            )
            intercept, b, c = coefficients = np.linalg.lstsq(
                design, rows["t"], rcond=None
            )[0]
            peak_hour = (
                math.atan2(c, b) * 12 / math.pi % 24
                if math.hypot(b, c) > 1e-6
                else None
            )
            rmse = math.sqrt(((design @ coefficients - rows["t"]) ** 2).mean())
            fit = (station_id, len(rows), intercept, math.hypot(b, c), peak_hour, rmse)
            expected.append(pytest.approx(fit, abs=1e-7))
    assert (
        collect_sorted(
            statistics.fit_daily_cycles(load(spark, awkward_dir, "observations"))
        )
        == expected
    )


def test_estimated_quantiles_have_rank_error_within_one_percent(spark):
    rng = random.Random(4)
    groups = {"XA": [_to_float32(rng.gauss(10, 5)) for _ in range(30_000)], None: [3.0]}
    rows = [
        reading(i, at(), v, sys_country=c)
        for c, values in groups.items()
        for i, v in enumerate(values)
    ]
    observations = make_df(spark, [*rows, reading(-1, at(), math.nan)]).repartition(5)
    for country, _, n, *estimates in collect_sorted(
        sketches.estimate_temperature_quantiles(observations)
    ):
        values = np.array(groups[country])
        assert n == len(values)
        for q, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert (values < estimate).sum() <= (q + 0.01) * n + 1
            assert (values <= estimate).sum() >= (q - 0.01) * n - 1


def test_weekly_distinct_count_includes_each_station_once(spark):
    ids_by_day = {0: range(20_000), 3: range(10_000, 30_000), 7: range(5), 20: range(1)}
    rows = [
        reading(i, at(days=day), weather_id=500)
        for day, ids in ids_by_day.items()
        for i in ids
    ]
    actual = collect_sorted(
        sketches.estimate_stations_per_condition(
            make_df(spark, [*rows, reading(-1, at())])
        )
    )
    expected = [(20_000, 20_000), (20_000, 30_000), (5, 20_005), (1, 1)]
    assert [row[3:] for row in actual] == [
        pytest.approx(pair, rel=0.05) for pair in expected
    ]


def _make_temperature_grid(spark, centre_lon: float, temperature_fn) -> tuple:
    """Return one day of readings from ``temperature_fn`` and their station grid, centred on the equator."""
    offsets = [
        (0.2 * i + 0.01, 0.2 * j + 0.01) for i in range(-5, 6) for j in range(-5, 6)
    ]
    stations = [
        station(n, y, (centre_lon + x + 180) % 360 - 180)
        for n, (y, x) in enumerate(offsets)
    ]
    rows = [reading(n, at(), temperature_fn(y, x)) for n, (y, x) in enumerate(offsets)]
    edge_case_stations = [station(-1, None, None), station(-2, 90.0, 0.0)]
    rows += [reading(-1, at(), 50.0), reading(-2, at(), -30.5)]
    return make_df(spark, rows), make_station_df(spark, stations + edge_case_stations)


def test_isotherms_of_northward_gradient_run_east_with_warm_side_on_the_left(spark):
    lines = isotherms.compute_isotherms(
        *_make_temperature_grid(spark, 30, lambda north, east: 10 + 5 * north)
    ).toPandas()
    interior = lines[lines["level_celsius"].between(7, 13)]
    assert set(interior["level_celsius"]) == set(range(7, 14))
    assert (interior["line_no"] == 1).all() and not interior["is_closed"].any()
    assert (
        np.abs(10 + 5 * interior["start_lat"] - interior["level_celsius"]).max() < 0.6
    )
    assert (interior["end_lon"] >= interior["start_lon"]).all()


def test_isotherms_close_around_a_warm_spot_on_the_antimeridian(spark):
    grid = _make_temperature_grid(
        spark, 180, lambda north, east: 20 - 10 * math.hypot(north, east)
    )
    ring = isotherms.compute_isotherms(*grid).where("level_celsius = 15").toPandas()
    assert ring["is_closed"].all() and set(ring["line_no"]) == {1}
    assert (ring["start_lon"] - ring["end_lon"]).abs().max() < 0.2
    starts, ends = (
        sorted(
            zip(
                ring[f"{endpoint}_lat"].round(9),
                (ring[f"{endpoint}_lon"] % 360).round(9),
            )
        )
        for endpoint in ("start", "end")
    )
    assert starts == ends


def test_corrects_level_shifts_but_not_single_day_outliers_or_constant_bias(spark):
    rng = random.Random(5)
    moved_at, replaced_at = 7 * 24 + 5, 14 * 24 + 20
    faults = {
        0: lambda hour: 2.0 * (hour >= moved_at) - 3.5 * (hour >= replaced_at),
        1: lambda hour: 9.0 * (hour // 24 == 10),
        2: lambda hour: 6.0,
        9: lambda hour: 3.0 * (hour >= moved_at),
    }
    weather = np.cumsum([rng.gauss(0, 0.3) for _ in range(21 * 24)])
    rows = [
        reading(
            s,
            at(hours=h),
            10 + w + rng.gauss(0, 0.2) + faults.get(s, lambda hour: 0)(h),
        )
        for s in range(10)
        for h, w in enumerate(weather)
    ]
    observations = make_df(spark, [*rows, reading(0, at(1), math.nan)])
    stations = make_station_df(
        spark, [station(s, 0.02 * s + 40 * (s == 9), 0.0) for s in range(10)]
    )

    departures = homogenise.compute_departures(observations, stations)
    shifts = homogenise.detect_level_shifts(departures).cache()
    assert collect_sorted(shifts, "id", "shifted_at", "shift_celsius") == [
        (0, at(hours=moved_at), pytest.approx(2.0, abs=0.2)),
        (0, at(hours=replaced_at), pytest.approx(-3.5, abs=0.2)),
    ]
    unmatched_df = make_df(spark, [reading(99, at(), 1.0)])
    series = homogenise.apply_shift_adjustments(
        observations.union(unmatched_df),
        shifts,
        homogenise.get_testable_stations(departures),
    ).cache()
    assert {(0, True), (1, True), (99, False)} <= set(
        collect_sorted(series.select("id", "judged").distinct())
    )
    adjusted = collect_sorted(
        series.where("id != 99"), "id", "observed_at", "adjusted_celsius"
    )
    assert len(adjusted) == len(rows)
    residuals = (
        np.array([value for station_id, _, value in adjusted if station_id == 0])
        - weather
    )
    assert (
        residuals.mean() == pytest.approx(10 - 1.5, abs=0.2) and residuals.std() < 0.3
    )


def test_imputed_hours_are_close_to_held_out_values(spark):
    rng = random.Random(8)
    weather = np.cumsum([rng.gauss(0, 1) for _ in range(400)])
    bias = (0.0, 3.0, -2.0, 1.0, 0.0)
    noise_std = (0.1, 0.1, 0.1, 5.0, 0.1)
    truth = {
        (s, h): w + bias[s] + rng.gauss(0, noise_std[s])
        for s in range(5)
        for h, w in enumerate(weather)
    }
    short_gap = range(20, 50)
    long_gap = range(100, 300)
    held_out = {(s, hour) for s in (0, 4) for hour in (*short_gap, *long_gap)}
    rows = [
        reading(s, at(hours=h), value)
        for (s, h), value in truth.items()
        if (s, h) not in held_out
    ]
    stations = make_station_df(
        spark, [station(s, 0.1 * s + 30 * (s == 4), 0.0) for s in range(5)]
    )

    nan_row = reading(0, at(hours=30), math.nan)
    clock_reset_row = reading(0, at(days=-23 * 365), 1.0)
    imputed_df = neighbours.impute_missing_hours(
        make_df(spark, [*rows, nan_row, clock_reset_row]), stations
    )
    assert collect_sorted(imputed_df) == [
        (0, at(hours=hour), 3, pytest.approx(truth[0, hour], abs=0.5))
        for hour in (*short_gap, *long_gap)
    ]


def test_detects_record_temperature_on_the_second_day(spark):
    rows = [
        reading(1, at(days=day), celsius)
        for day, celsius in enumerate([10.0, 12.0, 12.0, 9.0])
    ]
    records = episodes.find_record_temperatures(make_df(spark, rows))
    assert collect_sorted(
        records, "n_earlier_days", "kind", "celsius", "previous_celsius"
    ) == [
        (1, "high", 12.0, 10.0),
        (3, "low", 9.0, 10.0),
    ]


def test_winds_are_averaged_as_vectors(spark):
    directions = {1: (350, 10), 2: (90, 270), 3: (225, 225)}
    rows = [
        reading(station_id, at(i), wind_speed=4.0, wind_deg=degrees)
        for station_id, pair in directions.items()
        for i, degrees in enumerate(pair)
    ]
    assert collect_sorted(
        rollups.compute_daily_winds(make_df(spark, rows)),
        "id",
        "net_wind_deg",
        "steadiness",
    ) == [
        (1, 0.0, pytest.approx(math.cos(math.radians(10)))),
        (2, None, pytest.approx(0, abs=1e-9)),
        (3, 225.0, pytest.approx(1)),
    ]
