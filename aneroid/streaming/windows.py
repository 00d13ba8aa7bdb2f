"""Streaming aggregations over time windows. There is no watermark, so late rows are always included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.documents import has_condition
from aneroid.functions.measures import (
    is_plausible,
    kelvin_to_celsius,
    plausible_or_null,
)
from aneroid.functions.times import hour_start
from aneroid.operators.ingest import flatten_observation, parse_messages
from aneroid.operators.readings import valid_readings
from aneroid.schema import DOUBLE, FLOAT, LONG, TIMESTAMP, build_struct
from aneroid.session import cached
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.runner import Job, for_each_batch

_TEMPERATURE_SCHEMA = build_struct(
    id=LONG, observed_at=TIMESTAMP, seq=LONG, celsius=DOUBLE
)
_HOURLY_SCHEMA = build_struct(
    id=LONG,
    hour_start=TIMESTAMP,
    n_readings=LONG,
    avg_celsius=DOUBLE,
    min_celsius=DOUBLE,
    max_celsius=DOUBLE,
    batch_id=LONG,
)
_PEAK_WIND_SCHEMA = build_struct(
    id=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    peak_wind_speed=FLOAT,
    peak_at=TIMESTAMP,
)


def hourly_table(folder: str) -> KeyedTable:
    """Return the table of temperature statistics per station and hour."""
    key = ["id", "hour_start"]
    return KeyedTable(
        f"{folder}/hours",
        _HOURLY_SCHEMA,
        key,
        version="batch_id",
        time="hour_start",
        hourly=True,
    )


def peak_wind_table(folder: str) -> KeyedTable:
    """Return the table that keeps the peak wind speed per station and window, with ties going to the earliest."""
    key = ["id", "window_start"]
    ordering = {"version": "peak_wind_speed", "tiebreak": "peak_at"}
    return KeyedTable(
        f"{folder}/peaks",
        _PEAK_WIND_SCHEMA,
        key,
        **ordering,
        time="window_start",
        hourly=True,
    )


def _message_temperatures(messages: DataFrame) -> DataFrame:
    parsed = parse_messages(messages, "id", "dt", "weather", "main")
    valid_messages = parsed.where(
        has_condition("document") & F.col("document.id").isNotNull()
    )
    return (
        valid_readings(flatten_observation(valid_messages))
        .withColumn("temp_celsius", kelvin_to_celsius("temp"))
        .select(
            "id",
            "observed_at",
            "seq",
            plausible_or_null("temp_celsius").alias("celsius"),
        )
    )


def start_hourly_temperatures(
    messages: DataFrame, folder: str, every: float | None = None
) -> Job:
    """Start a job that updates the hourly table directly from topic messages.

    A correction can lower a maximum, which a running aggregate cannot retract. The job therefore
    stores each reading's latest version and recomputes the hours affected by a batch. Readings are
    compacted by hour, so a batch reads only the files for those hours plus the few newest files.
    """
    key = ["id", "observed_at"]
    latest_readings = KeyedTable(
        f"{folder}/readings",
        _TEMPERATURE_SCHEMA,
        key,
        "seq",
        time="observed_at",
        hourly=True,
    )
    hourly_stats = hourly_table(folder)
    station_hour_key = ["id", "hour_start"]

    def with_hour(df: DataFrame) -> DataFrame:
        return df.withColumn("hour_start", hour_start("observed_at"))

    def upsert_hourly_stats(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as new_readings:
            latest_readings.upsert(new_readings, batch_id)
            affected_hours = (
                with_hour(new_readings).select(*station_hour_key).distinct()
            )
            stored_readings = with_hour(
                latest_readings.read_near(new_readings, "observed_at")
            )
            updated_stats = (
                stored_readings.join(affected_hours, station_hour_key, "left_semi")
                .groupBy(*station_hour_key)
                .agg(
                    F.count("*").alias("n_readings"),
                    F.avg("celsius").alias("avg_celsius"),
                    F.min("celsius").alias("min_celsius"),
                    F.max("celsius").alias("max_celsius"),
                )
            )
            hourly_stats.upsert(
                updated_stats.withColumn("batch_id", F.lit(batch_id)), batch_id
            )

    temperatures = _message_temperatures(messages)
    checkpoint_path = f"{folder}/progress"
    return for_each_batch(
        temperatures,
        upsert_hourly_stats,
        checkpoint_path,
        every,
        compacts=[latest_readings, hourly_stats],
    )


def start_peak_wind(
    writes: DataFrame,
    folder: str,
    every: float | None = None,
    length: str = "3 hours",
    slide: str = "1 hour",
) -> Job:
    """Track each station's peak wind speed, and when it first occurred, over sliding windows.

    Every version of a reading is included. Each batch upserts only its own peaks and the table keeps
    the maximum, so the job is stateless.
    """
    table = peak_wind_table(folder)
    wind_readings = valid_readings(
        writes.where(F.col("id").isNotNull() & is_plausible("wind_speed"))
    )
    windowed = wind_readings.select(
        "id", "observed_at", "wind_speed", F.window("observed_at", length, slide)
    )
    peak_sort_key = F.struct((-F.col("wind_speed")).alias("negated"), "observed_at")

    def upsert_peaks(batch: DataFrame, batch_id: int) -> None:
        peaks = batch.groupBy("id", "window").agg(F.min(peak_sort_key).alias("peak"))
        table.upsert(
            peaks.select(
                "id",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                (-F.col("peak.negated")).alias("peak_wind_speed"),
                F.col("peak.observed_at").alias("peak_at"),
            ),
            batch_id,
        )

    return for_each_batch(
        windowed, upsert_peaks, f"{folder}/progress", every, compacts=[table]
    )
