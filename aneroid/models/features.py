"""Per-reading features shared by several models. Each is null where its input measure is invalid."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aneroid.functions.measures import finite_or_null, plausible_or_null
from aneroid.functions.times import DAY, second_of_day

_MAX_OFFSET_KELVIN = 15
_CLEAR_VISIBILITY_METRES = 10_000


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def feels_like_offset() -> Column:
    """Return the feels-like minus the actual temperature, a proxy for humidity and wind."""
    offset = finite_or_null("feels_like") - finite_or_null("temp")
    return F.when(F.abs(offset) <= _MAX_OFFSET_KELVIN, offset)


def haze() -> Column:
    """Return a haze index from 0 (clear) to 1 (zero visibility)."""
    return 1 - clip(plausible_or_null("visibility") / _CLEAR_VISIBILITY_METRES, 0, 1)


def longitude() -> Column:
    """Return the reading's longitude, falling back to the central meridian of its time zone."""
    reported_lon = F.when(
        F.col("coord_lon").between(-180, 180), F.col("coord_lon").cast("double")
    )
    return F.coalesce(reported_lon, F.col("timezone") * (360 / DAY))


def solar_angle(time_col: str, degrees_east: Column) -> Column:
    """Return the local solar time, in radians from midnight."""
    return second_of_day(time_col) * (2 * math.pi / DAY) + F.radians(degrees_east)
