"""Geospatial queries on stations: neighbours, networks, maps and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aneroid.analytics import homogenise, isotherms, lookups, neighbours, rollups
from aneroid.session import new_scratch_path
from aneroid.sources.datasets import load
from aneroid.sources.snapshots import store


def _load_observations_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "observations"), load(spark, data_dir, "stations")


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours of each station."""
    return neighbours.find_nearest_stations(load(spark, data_dir, "stations"))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations that can substitute for each other into networks, and identify isolated stations."""
    return neighbours.cluster_stations(load(spark, data_dir, "stations"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a station's temperature is an outlier relative to its neighbours."""
    return neighbours.find_spatial_outliers(
        *_load_observations_and_stations(spark, data_dir)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature correlation between nearby stations."""
    return neighbours.compute_correlations(
        *_load_observations_and_stations(spark, data_dir)
    )


def fill_missed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing hourly temperatures from its nearest neighbours."""
    return neighbours.impute_missing_hours(
        *_load_observations_and_stations(spark, data_dir)
    )


def precipitation_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain and snow systems across space and time, and report their duration and extent."""
    return neighbours.track_precipitation_systems(
        *_load_observations_and_stations(spark, data_dir)
    )


def homogenise_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts relative to neighbouring stations; write the shifts and adjusted temperatures."""
    workspace = new_scratch_path(spark, "homogenised")
    observations, stations = _load_observations_and_stations(spark, data_dir)
    hourly_departures = homogenise.compute_departures(observations, stations)
    shifts = store(
        homogenise.detect_level_shifts(hourly_departures), f"{workspace}/shifts"
    )
    adjusted = homogenise.apply_shift_adjustments(
        observations, shifts, homogenise.get_testable_stations(hourly_departures)
    )
    return store(adjusted, f"{workspace}/series")


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by day and one-degree grid cell."""
    return rollups.aggregate_by_grid_cell(load(spark, data_dir, "observations"))


def isotherm_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily isotherms as line segments for plotting."""
    return isotherms.compute_isotherms(
        *_load_observations_and_stations(spark, data_dir)
    )


def weather_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the station's reading as of the requested time."""
    requests = load(spark, data_dir, "weather_lookups")
    return lookups.lookup_station_readings(
        requests, load(spark, data_dir, "observations")
    )


def temperature_at_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperature at each request's coordinates from nearby stations."""
    return lookups.estimate_point_temperatures(
        load(spark, data_dir, "weather_lookups"),
        *_load_observations_and_stations(spark, data_dir),
    )
