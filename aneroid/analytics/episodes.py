"""Weather episodes, transitions between conditions, heat waves and record temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.analytics.rollups import local_date
from aneroid.functions.times import HOUR, calendar_date, period_number, seconds_between
from aneroid.operators.readings import valid_readings, temperature_readings
from aneroid.operators.series import find_runs, with_bounded_window


def find_weather_episodes(
    observations: DataFrame, max_gap: int = 4 * HOUR
) -> DataFrame:
    """Sessionise readings into runs of one weather group, splitting on gaps over ``max_gap`` seconds."""
    normalised = observations.withColumn(
        "weather_group", F.lower(F.trim("weather_main"))
    )
    runs = find_runs(
        valid_readings(normalised.where(F.col("weather_group") != "")),
        ["weather_group"],
        max_gap,
    )
    return runs.select(
        "id",
        F.col("first_at").alias("spell_start"),
        F.col("last_at").alias("spell_end"),
        "weather_group",
        "n_readings",
        seconds_between("first_at", "last_at").alias("duration_seconds"),
    )


def count_hourly_transitions(observations: DataFrame) -> DataFrame:
    """Return the count, station count and probability of each hour-to-hour condition transition."""
    hourly_conditions = (
        valid_readings(observations.dropna(subset=["weather_id"]))
        .groupBy("id", period_number("observed_at", HOUR).alias("hour"))
        .agg(F.max_by("weather_id", "observed_at").alias("from_weather_id"))
        .withColumn("hour_start", F.timestamp_seconds(F.col("hour") * HOUR))
    )
    next_row = F.lead(F.struct("hour", "from_weather_id"))
    total_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_weather_id"))
    return (
        with_bounded_window(
            hourly_conditions,
            lambda w: {"next": next_row.over(w)},
            ahead=HOUR,
            time="hour_start",
        )
        .where(F.col("next.hour") == F.col("hour") + 1)
        .groupBy(
            "id",
            "from_weather_id",
            F.col("next.from_weather_id").alias("to_weather_id"),
        )
        .count()
        .groupBy("from_weather_id", "to_weather_id")
        .agg(F.sum("count").alias("n_transitions"), F.count("*").alias("n_stations"))
        .withColumn("probability", F.col("n_transitions") / total_outgoing)
    )


def find_heat_waves(
    observations: DataFrame, threshold_celsius: float = 30, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive local dates that reach ``threshold_celsius``."""
    hot_observations = observations.dropna(subset=["timezone"]).where(
        F.col("temp_celsius") >= threshold_celsius
    )
    hot_days = (
        temperature_readings(hot_observations)
        .groupBy("id", local_date())
        .agg(F.max("celsius").alias("high"))
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    wave_id = F.unix_date("local_date") - F.row_number().over(
        Window.partitionBy("id").orderBy("local_date")
    )
    return (
        hot_days.withColumn("wave", wave_id)
        .groupBy("id", "wave")
        .agg(
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            F.max("high").alias("peak_celsius"),
            F.min_by("local_date", F.struct(-F.col("high"), "local_date")).alias(
                "peak_date"
            ),
        )
        .where(F.col("n_days") >= min_days)
        .drop("wave")
    )


def find_record_temperatures(observations: DataFrame) -> DataFrame:
    """Find the UTC dates on which a station set a new record high or low temperature.

    ``kind`` is ``high`` or ``low``. Ties do not count as new records. ``n_earlier_days`` is the
    number of earlier dates with data, included because records are easily broken in a short series.
    """
    daily_extremes = (
        temperature_readings(observations)
        .groupBy("id", calendar_date("observed_at").alias("obs_date"))
        .agg(F.max("celsius").alias("high"), F.min("celsius").alias("low"))
        .unpivot(["id", "obs_date"], ["high", "low"], "kind", "celsius")
    )
    sort_key = F.when(F.col("kind") == "high", -F.col("celsius")).otherwise(
        F.col("celsius")
    )
    date_window = Window.partitionBy("id", "kind").orderBy("obs_date")
    previous_record = F.min(F.struct(sort_key.alias("mildness"), "obs_date", "celsius"))
    return (
        daily_extremes.withColumn(
            "n_earlier_days", F.row_number().over(date_window).cast("long") - 1
        )
        .withColumn(
            "record",
            previous_record.over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(sort_key < F.col("record.mildness"))
        .select(
            *daily_extremes.columns,
            F.col("record.celsius").alias("previous_celsius"),
            F.col("record.obs_date").alias("previous_date"),
            "n_earlier_days",
        )
    )
