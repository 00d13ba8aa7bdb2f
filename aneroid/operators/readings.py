"""Filter and aggregate stored readings for use in reports.

The table has at most one row per station and second, or 86,400 readings per station and day.
The operators rely on this bound to partition a high-volume station's series across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.columns import evaluate_once
from aneroid.functions.measures import is_plausible
from aneroid.functions.times import calendar_date, hour_start, parse_time


def valid_readings(df: DataFrame) -> DataFrame:
    """Parse ``dt`` into ``observed_at`` and drop rows without a valid timestamp."""
    parsed_df = df.withColumn("observed_at", evaluate_once(parse_time("dt")))
    return parsed_df.where(F.col("observed_at").isNotNull())


def temperature_readings(df: DataFrame) -> DataFrame:
    """Keep valid readings with a plausible temperature, added as the double column ``celsius``."""
    plausible_df = valid_readings(df.where(is_plausible("temp_celsius")))
    return plausible_df.withColumn("celsius", F.col("temp_celsius").cast("double"))


def temperature_series(df: DataFrame) -> DataFrame:
    """Select ``(id, observed_at, celsius)`` from the temperature readings."""
    return temperature_readings(df).select("id", "observed_at", "celsius")


def hourly_temperatures(df: DataFrame) -> DataFrame:
    """Return the mean temperature per station and hour as ``(id, hour_start, celsius)``."""
    return (
        temperature_readings(df)
        .groupBy("id", hour_start("observed_at").alias("hour_start"))
        .agg(F.avg("celsius").alias("celsius"))
    )


def daily_temperatures(df: DataFrame) -> DataFrame:
    """Return the mean temperature per station and UTC date as ``(id, obs_date, celsius)``."""
    return (
        temperature_readings(df)
        .groupBy("id", calendar_date("observed_at").alias("obs_date"))
        .agg(F.avg("celsius").alias("celsius"))
    )
