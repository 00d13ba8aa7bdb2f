"""Skew-resistant joins for data where one station has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from aneroid.functions.times import DAY
from aneroid.operators.series import overlapping_days
from aneroid.session import materialize

MAX_BROADCAST_VALUES = 3_000_000
# Number of salt values used to spread rows with the same join key across tasks.
SALT_BUCKETS = 256
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def _is_broadcastable(df: DataFrame, max_values: int) -> bool:
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema
    )
    return is_fixed_width and df.count() * len(df.columns) <= max_values


def skew_safe_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    lane: Column,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Inner-join ``skewed_df``, which may have hot keys, to a ``lookup_df`` with one row per key.

    The lookup table is counted, and broadcast if it is small and fixed-width. Otherwise the join
    is salted with ``lane`` (for example, the day), and each lookup row is replicated for every
    salt value that occurs with its key.
    """
    join_keys = list(join_keys)
    lookup_df = materialize(lookup_df)
    if _is_broadcastable(lookup_df, max_broadcast_values):
        return skewed_df.join(F.broadcast(lookup_df), join_keys)
    salted_df = skewed_df.withColumn("_lane", lane)
    replicated_df = (
        salted_df.select(*join_keys, "_lane").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_lane"]).drop("_lane")


def as_of_join(
    requests: DataFrame,
    readings: DataFrame,
    tolerance: int,
    *,
    forward: bool = False,
    station_col: str = "station_id",
    time_col: str = "wanted_at",
) -> DataFrame:
    """Left-join each request to its station's latest reading at or before ``time_col``.

    With ``forward``, match the earliest reading at or after it instead. Requests with no reading
    within ``tolerance`` seconds get nulls.

    To avoid a range join, the distinct requested seconds are unioned with the readings, sorted
    per station and day, and filled from the last reading in sort order. Requests are salted to
    avoid skew, so a frequently requested second is resolved once per salt value.
    """
    floor_seconds = F.unix_seconds(time_col)
    ceil_seconds = floor_seconds + (
        F.pmod(F.unix_micros(time_col), F.lit(1_000_000)) > 0
    ).cast("int")
    probe_second, tolerance_origin = (
        (ceil_seconds, floor_seconds) if forward else (floor_seconds, ceil_seconds)
    )
    epoch_second = F.col("_second")

    salt = F.pmod(F.xxhash64(*requests.columns), F.lit(SALT_BUCKETS))
    request_keys = requests.select(
        F.col(station_col).alias("_station"),
        probe_second.alias("_second"),
        salt.alias("_lane"),
    )
    probes = (
        request_keys.dropna().distinct().withColumn("_day", F.floor(epoch_second / DAY))
    )
    window_bounds = {"ahead" if forward else "back": tolerance}
    reading_cols = [name for name in readings.columns if name != "id"]
    candidates = readings.select(
        F.col("id").alias("_station"),
        F.unix_seconds("observed_at").alias("_second"),
        F.struct(*reading_cols).alias("_reading"),
    ).withColumn("_day", F.explode(overlapping_days(epoch_second, **window_bounds)))

    is_probe = F.col("_reading").isNull()
    fill_window = (
        Window.partitionBy("_station", "_day")
        .orderBy(epoch_second.desc() if forward else epoch_second, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        candidates.unionByName(probes, allowMissingColumns=True)
        .withColumn("_answer", F.last("_reading", ignorenulls=True).over(fill_window))
        .where(is_probe & F.col("_answer").isNotNull())
        .select("_station", "_second", "_lane", "_answer")
    )
    within_tolerance = (
        F.abs(F.unix_seconds("_answer.observed_at") - tolerance_origin) <= tolerance
    )
    keys_match = (
        (F.col(station_col) == F.col("_station"))
        & (probe_second == epoch_second)
        & (salt == F.col("_lane"))
    )
    return requests.join(matches, keys_match & within_tolerance, "left").select(
        *requests.columns, "_answer.*"
    )
