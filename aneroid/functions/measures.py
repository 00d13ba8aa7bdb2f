"""Unit conversion, rounding, range checks and derived measures for readings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aneroid.functions.columns import as_column

ZERO_CELSIUS_IN_KELVIN = 273.15

# Inclusive range of physically plausible values for each measure.
PHYSICAL_LIMITS = {
    "temp_celsius": (-90, 60),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "wind_speed": (0, 120),
    "wind_deg": (0, 360),
    "clouds_all": (0, 100),
    "visibility": (0, 100_000),
}

# The service's condition codes for thunderstorm, drizzle, rain and snow.
PRECIPITATION_CODES = (200, 699)

# Magnus coefficients for saturation over water.
_MAGNUS_SLOPE = 17.62
_MAGNUS_CELSIUS = 243.12


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    """Convert Kelvin to Celsius in double precision, then cast to float to match the table schema."""
    return (as_column(kelvin).cast("double") - ZERO_CELSIUS_IN_KELVIN).cast("float")


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast ``value`` to double, returning null if it is NaN or infinite."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def to_hundredths(value: Column | str) -> Column:
    """Scale ``value`` by 100 and round half to even.

    Whole numbers sum exactly, so their mean does not depend on row order.
    """
    return F.rint(finite_or_null(value) * 100)


def round_measures(value: Column | str) -> Column:
    """Round to two decimals for display, mapping ``-0.0`` to ``0.0`` and non-finite values to null."""
    return to_hundredths(value) / 100 + 0.0


def is_plausible(measure: str) -> Column:
    """Check whether the measure is within its physical limits. NaN returns false."""
    return F.col(measure).between(*PHYSICAL_LIMITS[measure])


def plausible_or_null(measure: str) -> Column:
    """Cast the measure to double, returning null if it is outside its physical limits."""
    return F.when(is_plausible(measure), F.col(measure).cast("double"))


def is_precipitation(weather_id: Column | str) -> Column:
    """Check whether the condition code indicates precipitation."""
    return as_column(weather_id).between(*PRECIPITATION_CODES)


def dew_point(celsius: Column, humidity: Column) -> Column:
    """Compute the dew point in Celsius, returning null unless the humidity is from 1 to 100%."""
    gamma = F.log(humidity / 100) + _MAGNUS_SLOPE * celsius / (
        _MAGNUS_CELSIUS + celsius
    )
    return F.when(
        humidity.between(1, 100), _MAGNUS_CELSIUS * gamma / (_MAGNUS_SLOPE - gamma)
    )


def wind_chill(celsius: Column, speed_mps: Column) -> Column:
    """Compute the North American wind chill index, or null in warm or calm air, where it is undefined."""
    speed_kmh = speed_mps.cast("double") * 3.6
    wind_factor = F.pow(speed_kmh, 0.16)
    chill_index = (
        13.12 + 0.6215 * celsius - 11.37 * wind_factor + 0.3965 * celsius * wind_factor
    )
    return F.when((celsius <= 10) & (speed_kmh > 4.8), chill_index)
