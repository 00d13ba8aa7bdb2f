"""Rollups, time series and statistics over the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aneroid.analytics import (
    episodes,
    precipitation,
    rollups,
    sketches,
    statistics,
    timeseries,
)
from aneroid.functions.noise import DEFAULT_SEED
from aneroid.session import new_scratch_path
from aneroid.sources.datasets import load
from aneroid.sources.snapshots import store


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "observations")


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings to one row per station and hour, and write the result."""
    return store(
        rollups.hourly(_load_observations(spark, data_dir)),
        new_scratch_path(spark, "hourly"),
    )


def daily_local_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extremes and degree days per station and local date."""
    return rollups.summarise_local_days(_load_observations(spark, data_dir))


def local_sun_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sunrise, sunset and day length in each station's local time."""
    return rollups.get_sun_times(_load_observations(spark, data_dir))


def country_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature per country and day, with country subtotals and a grand total."""
    return rollups.rollup_by_country(_load_observations(spark, data_dir))


def warmest_stations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three warmest stations per country and day."""
    return rollups.rank_warmest_by_country(
        _load_observations(spark, data_dir), load(spark, data_dir, "stations")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed by direction."""
    return rollups.compute_wind_frequencies(_load_observations(spark, data_dir))


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rain and snow per station from topic messages, since stored readings lack the amounts."""
    return precipitation.compute_daily_totals(load(spark, data_dir, "topic_messages"))


def daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resultant wind speed, direction and steadiness per station and day."""
    return rollups.compute_daily_winds(_load_observations(spark, data_dir))


def day_night_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean daytime and night-time temperatures."""
    return rollups.compute_day_night_means(_load_observations(spark, data_dir))


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point and wind chill for each reading."""
    return timeseries.compute_comfort_measures(_load_observations(spark, data_dir))


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a time-weighted mean per station, independent of polling frequency."""
    return timeseries.compute_time_weighted_means(_load_observations(spark, data_dir))


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum over a trailing 24-hour window for each reading."""
    return timeseries.compute_rolling_statistics(_load_observations(spark, data_dir))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperatures to hourly intervals."""
    return timeseries.resample(_load_observations(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most 400 points per station, preserving endpoints, peaks and troughs."""
    return timeseries.downsample(_load_observations(spark, data_dir))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-hour change in air pressure for each reading."""
    return timeseries.compute_pressure_changes(_load_observations(spark, data_dir))


def smooth_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average of temperature with a three-hour half-life."""
    return timeseries.compute_ewma(_load_observations(spark, data_dir))


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods with the same weather condition, such as rain."""
    return episodes.find_weather_episodes(_load_observations(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly transition probabilities between weather conditions."""
    return episodes.count_hourly_transitions(_load_observations(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days that reach 30 degrees Celsius."""
    return episodes.find_heat_waves(_load_observations(spark, data_dir))


def temperature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a station set a record high or low, with its previous record."""
    return episodes.find_record_temperatures(_load_observations(spark, data_dir))


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact temperature percentiles per station."""
    return statistics.compute_percentiles(_load_observations(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature trend in degrees per day, robust to outlier days."""
    return statistics.compute_trend(_load_observations(spark, data_dir))


def clipped_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sigma-clipped mean per station, robust to spikes and unit errors."""
    return statistics.compute_sigma_clipped_means(_load_observations(spark, data_dir))


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline, amplitude and peak time of each station's daily temperature cycle."""
    return statistics.fit_daily_cycles(_load_observations(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles per country and day."""
    return sketches.estimate_temperature_quantiles(_load_observations(spark, data_dir))


def approx_stations_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station counts per condition for each day and its trailing week."""
    return sketches.estimate_stations_per_condition(_load_observations(spark, data_dir))


def sample_readings_per_station(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample 50 readings per station for inspection."""
    return sketches.sample_per_station(_load_observations(spark, data_dir), seed=seed)
