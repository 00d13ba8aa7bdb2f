"""Point-in-time weather lookups, by station or by coordinates."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.geo import EARTH_RADIUS_KM, arc_to_chord, has_position, to_point
from aneroid.functions.times import DAY, HOUR, period_number
from aneroid.operators.joins import as_of_join
from aneroid.operators.readings import valid_readings, temperature_series
from aneroid.operators.series import overlapping_days
from aneroid.operators.spatial import (
    chord_distances,
    cogroup_within_radius,
    geolocated_stations,
    points_to_numpy,
)

MAX_AGE = 3 * HOUR

_MIN_WEIGHT_DISTANCE_KM = 1.0
_RESULT_COLUMNS = (
    "observed_at",
    "temp_celsius",
    "humidity",
    "wind_speed",
    "weather_main",
)


def inverse_square_weight(distance_km: Column) -> Column:
    """Return a station's inverse-square distance weight, clamping the distance to at least 1 km."""
    return F.pow(F.greatest(distance_km, F.lit(_MIN_WEIGHT_DISTANCE_KM)), -2)


def lookup_station_readings(
    lookups: DataFrame, observations: DataFrame, max_age: int = MAX_AGE
) -> DataFrame:
    """Return the station's latest reading as of each requested time, or nulls if none is within ``max_age``."""
    requests = lookups.select("lookup_id", "station_id", "wanted_at")
    return as_of_join(
        requests, valid_readings(observations).select("id", *_RESULT_COLUMNS), max_age
    )


def _compute_weighted_estimates(
    requests: pa.Table, series: pa.Table, reach: float, max_age: int
) -> pa.Table:
    """Compute each request's weighted mean of as-of station readings within chord distance ``reach``."""
    points = points_to_numpy(requests)
    request_micros = requests["micros"].to_numpy()
    counts, total_weight, weighted_sum = np.zeros(
        len(request_micros), np.int64
    ), *np.zeros((2, len(request_micros)))
    for station_point, readings in zip(points_to_numpy(series), series["readings"]):
        reading_micros, celsius = (
            field.to_numpy() for field in readings.values.flatten()
        )
        chord = chord_distances(points, station_point[None]).ravel()
        request_idx = np.flatnonzero(chord <= reach)
        latest_idx = (
            np.searchsorted(reading_micros, request_micros[request_idx], side="right")
            - 1
        )
        is_fresh = (latest_idx >= 0) & (
            request_micros[request_idx] - reading_micros[latest_idx]
            <= max_age * 1_000_000
        )
        request_idx = request_idx[is_fresh]
        latest_idx = latest_idx[is_fresh]
        distance_km = (
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.minimum(chord[request_idx] / (2 * EARTH_RADIUS_KM), 1))
        )
        weight = np.maximum(distance_km, _MIN_WEIGHT_DISTANCE_KM) ** -2
        counts[request_idx] += 1
        total_weight[request_idx] += weight
        weighted_sum[request_idx] += weight * celsius[latest_idx]
    weighted_mean = np.divide(
        weighted_sum, total_weight, out=weighted_sum, where=counts > 0
    )
    estimates = {
        "n_stations": counts,
        "celsius": pa.array(weighted_mean, mask=counts == 0),
    }
    return pa.table({"lookup_id": requests["lookup_id"], **estimates})


def estimate_point_temperatures(
    lookups: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    radius_km: float = 50,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Estimate each request's temperature from readings within ``radius_km``, as of the requested time.

    Requests and per-station reading arrays are cogrouped by grid cell and day to avoid a pairwise join.
    """
    requests = lookups.where(has_position() & F.col("wanted_at").isNotNull()).select(
        "lookup_id",
        to_point().alias("point"),
        F.unix_micros("wanted_at").alias("micros"),
        period_number("wanted_at", DAY).alias("block"),
    )
    reading = F.struct(F.unix_micros("observed_at").alias("micros"), "celsius")
    series = (
        temperature_series(observations)
        .withColumn(
            "block",
            F.explode(overlapping_days(F.unix_seconds("observed_at"), back=max_age)),
        )
        .groupBy("id", "block")
        .agg(F.sort_array(F.collect_list(reading)).alias("readings"))
    )
    estimate_fn = partial(
        _compute_weighted_estimates, reach=arc_to_chord(radius_km), max_age=max_age
    )
    schema = "lookup_id BIGINT, n_stations BIGINT, celsius DOUBLE"
    estimates = cogroup_within_radius(
        requests,
        series,
        radius_km,
        F.col("lookup_id"),
        estimate_fn,
        schema,
        geolocated_stations(stations),
    )
    results = lookups.select("lookup_id").join(estimates, "lookup_id", "left")
    return results.fillna({"n_stations": 0})
