"""Tests that jitter and sampling are uniform, bounded and independent of partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest

from aneroid.analytics.sketches import sample_per_station
from aneroid.operators import perturb
from aneroid.operators.readings import valid_readings
from aneroid.plans import stages
from aneroid.sources.datasets import load
from tests.builders import at, make_df, reading, collect_sorted

N_READINGS = 2000


@pytest.fixture(scope="module")
def table(spark):
    """Return two long series, a single-reading station, and rows with a bad timestamp or non-finite values."""
    measures = {
        "temp": 280.0,
        "wind_speed": 0.25,
        "humidity": 50,
        "pressure": -7,
        "wind_deg": 0,
    }
    rows = [
        reading(s, at(900 * i), 1.0, **measures)
        for s in (1, 2)
        for i in range(N_READINGS)
    ]
    rows += [reading(3, at(), **measures), reading(1, "not a time", **measures)]
    rows += [reading(1, at(1), temp=math.nan, wind_speed=math.inf)]
    return make_df(spark, rows)


def _to_sorted_pandas(df):
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(["id", "observed_at"])
        .reset_index(drop=True)
    )


def _assert_uniform(noise: np.ndarray, amplitude: float) -> None:
    assert np.abs(noise).max() <= amplitude
    bin_fractions = np.histogram(noise, bins=4, range=(-amplitude, amplitude))[0] / len(
        noise
    )
    assert np.abs(bin_fractions - 0.25).max() <= 2.5 / math.sqrt(len(noise))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seed: perturb.cumulative_drift(valid_readings(df), seed=seed),
        lambda df, seed: perturb.add_float_noise(valid_readings(df), seed=seed),
        lambda df, seed: perturb.add_integer_noise(valid_readings(df), seed=seed),
        lambda df, seed: sample_per_station(df, seed=seed),
    ],
    ids=["drift", "float", "integer", "sample"],
)
def test_result_depends_on_seed_but_not_partitioning(table, operator):
    baseline = _to_sorted_pandas(operator(table, 42))
    assert baseline.equals(_to_sorted_pandas(operator(table.repartition(7), 42)))
    assert not baseline.equals(_to_sorted_pandas(operator(table, 43)))


def test_drift_is_random_walk_from_first_value(table):
    walks = _to_sorted_pandas(perturb.cumulative_drift(valid_readings(table))).groupby(
        "id"
    )["drifted_temp"]
    assert walks.first().tolist() == [280.0] * 3
    assert walks.size().tolist() == [N_READINGS, N_READINGS, 1]
    steps_a, steps_b = (np.diff(walks.get_group(station_id)) for station_id in (1, 2))
    _assert_uniform(np.concatenate([steps_a, steps_b]), 0.5)
    assert (
        abs(np.corrcoef(steps_a, steps_b)[0, 1]) < 0.1
        and abs(np.corrcoef(steps_a[1:], steps_a[:-1])[0, 1]) < 0.1
    )


def test_wind_noise_skips_first_readings_and_is_not_clamped(table):
    noisy = _to_sorted_pandas(perturb.add_float_noise(valid_readings(table)))
    is_first = ~noisy["id"].duplicated()
    assert (noisy.loc[is_first, "noisy_wind_speed"] == 0.25).all()
    assert (
        noisy["noisy_wind_speed"].isna().sum() == 1
        and noisy["noisy_wind_speed"].min() < 0
    )
    _assert_uniform(
        noisy.loc[~is_first, "noisy_wind_speed"].dropna().to_numpy() - 0.25, 0.5
    )


def test_integer_noise_moves_values_toward_zero_by_at_most_one(table):
    noisy = _to_sorted_pandas(perturb.add_integer_noise(valid_readings(table))).dropna(
        subset=["humidity"]
    )
    assert noisy.groupby("id")["humidity"].first().tolist() == [50] * 3
    assert [set(noisy[name]) for name in ("humidity", "pressure", "wind_deg")] == [
        {49, 50},
        {-7, -6},
        {0},
    ]
    assert noisy["visibility"].isna().all()
    joint_change_rate = ((noisy["humidity"] == 49) & (noisy["pressure"] == -6)).mean()
    assert joint_change_rate == pytest.approx(0.25, abs=2.5 / math.sqrt(len(noisy)))


def test_sample_size_is_capped_per_station(spark):
    rows = [reading(s, at(60 * i)) for s in range(40) for i in range(200)] + [
        reading(99, at(), math.nan)
    ]
    sample = _to_sorted_pandas(sample_per_station(make_df(spark, rows)))
    by_station = sample.groupby("id")
    assert by_station["weight"].sum().tolist() == pytest.approx([200] * 40 + [1])
    assert sample["draw_no"].tolist() == list(range(1, 51)) * 40 + [1]
    assert not sample.duplicated(["id", "observed_at"]).any()
    assert (sample["observed_at"] < at(6000)).mean() == pytest.approx(0.5, abs=0.05)


def test_jitter_stages_preserve_row_count_and_stay_within_bounds(spark, awkward_dir):
    n_rows = load(spark, awkward_dir, "observations").count()
    float_df = stages.perturb_float(spark, awkward_dir)
    integer_df = stages.perturb_int(spark, awkward_dir)
    assert float_df.count() == integer_df.count() == n_rows
    assert float_df.where("abs(noisy_wind_speed - wind_speed) > 0.5").isEmpty()
    deltas_df = integer_df.selectExpr("abs(humidity) - abs(noisy_humidity)").distinct()
    assert collect_sorted(deltas_df) == [(None,), (0,), (1,)]
    drift = _to_sorted_pandas(stages.cumulative_drift(spark, awkward_dir)).groupby("id")
    assert drift["drifted_temp_celsius"].diff().abs().max() <= 0.5
    assert (
        drift["drifted_temp_celsius"].first() == drift["temp_celsius"].first()
    ).all()
