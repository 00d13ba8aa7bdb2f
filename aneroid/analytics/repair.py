"""Repairs for stored rows that reports would skip, where the intended value is unambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.measures import PHYSICAL_LIMITS, ZERO_CELSIUS_IN_KELVIN
from aneroid.functions.times import parse_time, format_timestamp
from aneroid.operators.history import first_per_key

# Regex replacements for alternative timestamp formats: ISO 8601 in UTC, and day-first.
_TIMESTAMP_REWRITES = {
    r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z?\z": "$1 $2",
    r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z": "$3-$2-$1 $4",
}
_EPOCH_SECONDS_PATTERN = r"^\d{9,10}\z"
# Maximum difference between a repaired temperature and the reading's feels-like temperature.
_TOLERANCE_KELVIN = 15


def _normalise_timestamp(dt: Column) -> Column:
    normalised = F.when(
        dt.rlike(_EPOCH_SECONDS_PATTERN),
        format_timestamp(F.timestamp_seconds(dt.try_cast("long"))),
    )
    for pattern, replacement in _TIMESTAMP_REWRITES.items():
        normalised = normalised.when(
            dt.rlike(pattern), F.regexp_replace(dt, pattern, replacement)
        )
    return F.when(parse_time(normalised).isNotNull(), normalised)


def repair_timestamps(observations: DataFrame) -> DataFrame:
    """Normalise timestamp formats, keeping all rows and saving replaced values in ``stored_dt``.

    A row is left unchanged if its repaired timestamp would create a duplicate key.
    Only the unparseable rows and the table's keys are shuffled.
    """
    is_parseable = parse_time("dt").isNotNull()
    unparseable = observations.where(~is_parseable)
    candidates = unparseable.select(
        "id", "dt", _normalise_timestamp(F.col("dt")).alias("new_dt")
    ).dropna()
    existing_keys = observations.selectExpr("id", "dt new_dt")
    updates = first_per_key(candidates, ["id", "new_dt"], ["dt"]).join(
        existing_keys, ["id", "new_dt"], "left_anti"
    )
    repaired = unparseable.join(updates, ["id", "dt"], "left").withColumns(
        {
            "stored_dt": F.when(F.col("new_dt").isNotNull(), F.col("dt")),
            "dt": F.coalesce("new_dt", "dt"),
        }
    )
    return observations.where(is_parseable).unionByName(
        repaired.drop("new_dt"), allowMissingColumns=True
    )


def repair_temperature_units(observations: DataFrame) -> DataFrame:
    """Correct Celsius reported as kelvin, keeping all rows and saving replaced values in ``stored_temp``."""
    raw_temp = F.col("temp")
    kelvin = raw_temp.cast("double") + ZERO_CELSIUS_IN_KELVIN
    is_celsius = raw_temp.between(*PHYSICAL_LIMITS["temp_celsius"]) & (
        F.abs(kelvin - F.col("feels_like")) <= _TOLERANCE_KELVIN
    )
    return observations.withColumns(
        {
            "stored_temp": F.when(is_celsius, raw_temp),
            "temp": F.when(is_celsius, kelvin.cast("float")).otherwise(raw_temp),
            "temp_celsius": F.when(is_celsius, raw_temp).otherwise(
                F.col("temp_celsius")
            ),
        }
    )
