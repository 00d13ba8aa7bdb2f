"""Label formatting for dashboard values. A null value produces a null label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aneroid.functions.columns import as_column
from aneroid.functions.measures import round_measures
from aneroid.schema import FLOAT, OBSERVATION_SCHEMA

# Unit suffix for each measure on its dashboard card.
UNITS = {
    "temp_celsius": "°C",
    "humidity": " %",
    "pressure": " hPa",
    "wind_speed": " m/s",
    "wind_deg": "°",
    "clouds_all": " %",
    "visibility": " meters",
}


def _format_number(value: Column, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))


def format_with_unit(measure: str) -> Column:
    """Format the measure with its unit suffix. Floats get one decimal place, or two if needed."""
    if OBSERVATION_SCHEMA[measure].dataType == FLOAT:
        formatted = _format_number(round_measures(measure), "0.0#")
    else:
        formatted = F.col(measure).cast("string")
    return F.concat(formatted, F.lit(UNITS[measure]))


def format_average_label(mean_celsius: Column | str) -> Column:
    """Format the label of the chart's average line, such as ``Avg Temp: 21.50°C``."""
    formatted = _format_number(as_column(mean_celsius), "0.00")
    return F.concat(F.lit("Avg Temp: "), formatted, F.lit(UNITS["temp_celsius"]))
