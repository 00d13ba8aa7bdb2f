"""Data quality audits for the feed, the observations table and the sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.analytics import changes, feed, quality, repair
from aneroid.session import new_scratch_path
from aneroid.sources.datasets import load
from aneroid.sources.snapshots import store


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise weather API call outcomes per station and day."""
    return feed.call_outcomes(load(spark, data_dir, "api_responses"))


def distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather API's measurements, deduplicated across repeated fetches."""
    return feed.measurements(load(spark, data_dir, "api_responses"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that would not reach the dashboard, each with its rejection reason."""
    messages = load(spark, data_dir, "topic_messages")
    rejected = feed.quarantine(messages, new_scratch_path(spark, "quarantine"))
    value_bytes = F.octet_length("value").alias("value_bytes")
    return rejected.select(
        "seq", "topic_partition", "topic_offset", "reason", value_bytes
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message fields that the schema ignores or parses as null."""
    return feed.schema_drift(load(spark, data_dir, "topic_messages"))


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic."""
    return feed.missing_offsets(load(spark, data_dir, "topic_messages"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, rejects and bytes per topic partition and hour, for sizing the consumer."""
    return feed.throughput(load(spark, data_dir, "topic_messages"))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message latency and the frequency of out-of-order arrivals per station."""
    return feed.arrival_delays(load(spark, data_dir, "topic_messages"))


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten stations by message count."""
    return feed.busiest_stations(load(spark, data_dir, "topic_messages"))


def overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored readings were overwritten and whether their values changed."""
    return changes.find_overwritten_readings(load(spark, data_dir, "sink_writes"))


def poll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted, updated and deleted between consecutive polls of the table."""
    return changes.build_change_feed(load(spark, data_dir, "table_polls"))


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each station's name, position and UTC offset."""
    return changes.build_attribute_history(load(spark, data_dir, "observations"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 30 stored columns for missing values, distinct values and ranges."""
    return quality.profile_columns(load(spark, data_dir, "observations"))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with physically impossible values set to null, then write and return the violations."""
    output_dir = new_scratch_path(spark, "range_check")
    observations = load(spark, data_dir, "observations")
    store(quality.nullify_out_of_range_values(observations), f"{output_dir}/cleaned")
    return store(quality.impossible_values(observations), f"{output_dir}/violations")


def repair_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with malformed timestamps and unit errors repaired, and return the changed rows."""
    repaired = repair.repair_temperature_units(
        repair.repair_timestamps(load(spark, data_dir, "observations"))
    )
    changed = store(repaired, new_scratch_path(spark, "repaired")).dropna(
        "all", subset=["stored_dt", "stored_temp"]
    )
    return changed.select(
        "id", "dt", "stored_dt", "temp", "temp_celsius", "stored_temp"
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than four hours in each station's time series."""
    return quality.find_reporting_gaps(load(spark, data_dir, "observations"))


def station_health(
    spark: SparkSession, data_dir: str, report_time: str = "2024-04-08 00:00:00"
) -> DataFrame:
    """Classify stations as active, silent, never reported or unlisted."""
    observations = load(spark, data_dir, "observations")
    stations = load(spark, data_dir, "stations")
    return quality.get_station_status(observations, stations, report_time)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of identical temperature readings."""
    return quality.find_stuck_sensor_runs(load(spark, data_dir, "observations"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that differ sharply from both the previous and the next reading."""
    return quality.detect_spikes(load(spark, data_dir, "observations"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their station and time of day."""
    return quality.detect_anomalies(load(spark, data_dir, "observations"))
