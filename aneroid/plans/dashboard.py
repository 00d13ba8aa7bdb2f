"""Dashboard queries, and perturbed copies of the observations table for display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aneroid.functions.noise import DEFAULT_SEED
from aneroid.operators import perturb, summary
from aneroid.operators.history import merge_polls
from aneroid.operators.readings import valid_readings
from aneroid.sources.datasets import load, table_path
from aneroid.sources.observations import scan_table


def _scan_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(scan_table(spark, table_path(data_dir, "observations")))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest temperature, average temperature and time range."""
    return summary.labelled_summary(_scan_stored_readings(spark, data_dir))


def dashboard_cards(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return each station's current conditions as labelled cards."""
    return summary.build_cards(_scan_stored_readings(spark, data_dir), zone=zone)


def dashboard_temperature_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperatures in chronological order, with its average line."""
    return summary.temperature_chart(_scan_stored_readings(spark, data_dir))


def history_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge polls into the stored history, keeping the first-seen version of each reading."""
    return merge_polls(
        load(spark, data_dir, "observations"), load(spark, data_dir, "table_polls")
    )


def drift_temperature(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replace each station's temperatures with a seeded random walk starting from its first value."""
    return perturb.cumulative_drift(_scan_stored_readings(spark, data_dir), seed=seed)


def perturb_wind_speed(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add deterministic noise to the wind speeds."""
    return perturb.add_float_noise(_scan_stored_readings(spark, data_dir), seed=seed)


def perturb_integer_measures(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add deterministic noise to humidity, pressure, wind direction, cloud cover and visibility."""
    return perturb.add_integer_noise(_scan_stored_readings(spark, data_dir), seed=seed)
