"""Tests for the ML models: holdout accuracy, absence of data leakage, and reproducibility."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aneroid.models import climates, faults, forecast, humidity, precipitation
from aneroid.plans.learning import TRAIN_BEFORE
from aneroid.sources.datasets import load
from tests.builders import (
    at,
    make_df,
    reading,
    collect_sorted,
    station,
    make_station_df,
)

LATER = "2024-04-07 00:00:00"


@pytest.fixture(scope="module")
def observations(spark, sample_dir):
    return load(spark, sample_dir, "observations")


def _override_values_from(observations, cutoff: str, **values):
    should_override = F.col("dt") >= cutoff
    overrides = {
        name: F.when(should_override, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return observations.withColumns(overrides).repartition(3)


def test_forecast_beats_persistence_baseline_without_leakage(observations):
    predictions_df = forecast.forecast(observations, TRAIN_BEFORE)
    errors = forecast.forecast_errors(predictions_df)
    assert (
        errors["n_hours"] > 300 and errors["error"] < 0.5 * errors["error_of_no_change"]
    )

    altered_df = forecast.forecast(
        _override_values_from(observations, LATER, temp_celsius=55.0), TRAIN_BEFORE
    )
    before, after = (
        collect_sorted(
            df.where(F.col("hour_start") < at(days=6, hours=3)),
            "id",
            "hour_start",
            "predicted_celsius",
        )
        for df in (predictions_df, altered_df)
    )
    assert set(before) <= set(after)


def test_precipitation_model_meets_quality_thresholds_without_leakage(observations):
    predictions_df = precipitation.predict(observations, TRAIN_BEFORE)
    metrics = precipitation.prediction_quality(predictions_df)
    assert metrics["roc_area"] > 0.9
    assert metrics["squared_error"] < 0.6 * metrics["squared_error_of_constant"]

    altered_df = precipitation.predict(
        _override_values_from(observations, LATER, weather_id=500), TRAIN_BEFORE
    )
    before, after = (
        collect_sorted(
            df.where(F.col("observed_at") < at(days=6)),
            "id",
            "observed_at",
            "probability",
        )
        for df in (predictions_df, altered_df)
    )
    assert set(before) <= set(after)


def test_wet_soon_label_uses_three_hour_lookahead(spark):
    codes = {0: 800, 1: 800, 4: 500, 5: None, 7: 800, 10.5: 699}
    rows = [
        reading(1, at(days=6, hours=hour), weather_id=code)
        for hour, code in codes.items()
    ]
    predictions_df = precipitation.predict(make_df(spark, rows), TRAIN_BEFORE)
    assert collect_sorted(predictions_df, "observed_at", "wet_soon", "probability") == [
        (at(days=6, hours=hour), wet, 0.5)
        for hour, wet in [(0, False), (1, True), (4, False)]
    ]


def test_humidity_model_beats_mean_baseline_without_leakage(observations):
    estimates_df = humidity.estimate(observations, TRAIN_BEFORE)
    holdout = np.array(
        [v for (v,) in collect_sorted(estimates_df.dropna(), "known_humidity")]
    )
    assert (
        humidity.estimate_errors(estimates_df)["error"]
        < 0.5 * np.abs(holdout - holdout.mean()).mean()
    )

    altered_df = humidity.estimate(
        _override_values_from(observations, TRAIN_BEFORE, humidity=1), TRAIN_BEFORE
    )
    columns = ("id", "observed_at", "estimated_humidity")
    assert collect_sorted(estimates_df, *columns) == collect_sorted(
        altered_df, *columns
    )


@pytest.mark.parametrize(
    ("model", "column", "low", "high"),
    [
        (forecast.forecast, "predicted_celsius", -150, 150),
        (precipitation.predict, "probability", 0, 1),
        (humidity.estimate, "estimated_humidity", 0, 100),
    ],
)
def test_predictions_stay_in_range_on_edge_case_rows(
    spark, awkward_dir, model, column, low, high
):
    predictions = collect_sorted(
        model(load(spark, awkward_dir, "observations"), TRAIN_BEFORE), column
    )
    assert predictions and all(low <= value <= high for (value,) in predictions)


def test_climate_clusters_are_compact_deterministic_and_numbered_by_lowest_id(
    spark, larger_sample_dir
):
    df = load(spark, larger_sample_dir, "observations")
    rows = collect_sorted(climates.cluster(df))
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3, 4]

    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1).sum() < 0.5 * (points**2).sum()
    assert [
        row[4] for row in collect_sorted(climates.cluster(df.repartition(5)))
    ] == labels.tolist()


def test_cluster_count_is_limited_by_distinct_climates(spark):
    rows = [
        reading(s, at(i), 10.0 * (s % 2), humidity=50)
        for s in range(6)
        for i in range(24)
    ]
    rows += [reading(9, at(i), 1.0, humidity=50 + 60 * (i == 0)) for i in range(24)]
    clusters_df = climates.cluster(make_df(spark, rows))
    assert collect_sorted(clusters_df, "id", "cluster_no") == [
        (s, s % 2) for s in range(6)
    ]


def test_empty_climate_cluster_is_reseeded(spark):
    columns = ["id", *(f"{feature}_score" for feature in climates.CLIMATE_FEATURES)]
    points_df = spark.createDataFrame(
        [(n, x, 0.0, 0.0) for n, x in enumerate([0.0, 1.0, 8.0, 9.0])], columns
    )
    clusters_df = climates._assign_clusters(
        points_df, [[4.0, 0.0, 0.0], [99.0, 0.0, 0.0]], n_groups=2
    )
    assert collect_sorted(clusters_df, "id", "group") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_injected_faults_rank_highest_with_expected_symptoms(spark):
    rng = random.Random(1)
    rows = []
    for hour in range(24 * 8):
        base_celsius = 12 + 5 * math.sin(hour / 3.82)
        base_humidity = 60 + 25 * math.sin(hour / 17)
        for station_id in range(8):
            celsius = base_celsius + rng.gauss(0, 0.3)
            humidity_pct = base_humidity + rng.gauss(0, 2)
            station_day = (station_id, hour // 24)
            celsius = {(0, 2): celsius + 6, (1, 3): 12.0}.get(station_day, celsius)
            values = {
                "feels_like": celsius
                + 273.15
                + 0.08 * (humidity_pct - 50)
                + rng.gauss(0, 0.1),
                "humidity": {(2, 4): 5}.get(station_day, round(humidity_pct)),
                "wind_speed": {(3, 5): -4.0}.get(station_day, rng.uniform(1, 6)),
                "pressure": round(1030 - 0.3 * base_humidity + rng.gauss(0, 1)),
                "clouds_all": round(base_humidity),
            }
            rows.append(reading(station_id, at(hours=hour), celsius, **values))
    stations_df = make_station_df(
        spark, [station(station_id, 0.03 * station_id, 0.0) for station_id in range(7)]
    )
    ranked = faults.rank_station_days(
        make_df(spark, [*rows, reading(50, at())]), stations_df
    ).toPandas()

    assert len(ranked) == 8 * 8 + 1
    top_faults = ranked[ranked["fault_rank"] <= 4].sort_values("id")
    days = [day.day - 1 for day in top_faults["obs_date"]]
    assert list(zip(top_faults["id"], days)) == [(0, 2), (1, 3), (2, 4), (3, 5)]
    symptoms = top_faults["symptom"].iloc[[0, 1, 3]].tolist()
    assert symptoms == ["thermometer_biased", "thermometer_stuck", "impossible_values"]
    assert (
        ranked.loc[ranked["fault_rank"] > 4, "fault_score"].max()
        < 3
        < top_faults["fault_score"].min()
    )
