"""Dashboard aggregations: averages, time ranges, latest values, cards and chart data.

``history`` is a DataFrame of readings with at most one row per ``by`` group and timestamp.
``by=()`` treats the whole DataFrame as a single city's time series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.labels import UNITS, format_average_label, format_with_unit
from aneroid.functions.measures import to_hundredths, round_measures
from aneroid.functions.times import format_local_time
from aneroid.operators.series import MergeableAggregate, running_totals

BY_STATION = ("id",)

# Columns of the latest reading that are displayed on the cards.
CARD_COLUMNS = ("weather_icon", "sys_sunrise", "sys_sunset", *UNITS)
_MEASURE_LABELS = {
    "humidity_label": "humidity",
    "pressure_label": "pressure",
    "wind_speed_label": "wind_speed",
    "wind_deg_label": "wind_deg",
    "clouds_label": "clouds_all",
    "visibility_label": "visibility",
}
CARD_LABELS = (
    "icon_url",
    "temp_label",
    "sunrise_label",
    "sunset_label",
    *_MEASURE_LABELS,
)


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Return the mean in degrees from a sum of hundredths, or null if ``count`` is zero."""
    return F.try_divide(total, count * 100) + 0.0


def _average_temperature_column() -> Column:
    hundredths = to_hundredths("temp_celsius")
    return mean_of_hundredths(F.sum(hundredths), F.count(hundredths)).alias(
        "avg_temp_celsius"
    )


def _time_extent_columns() -> list[Column]:
    return [
        F.min("observed_at").alias("first_dt"),
        F.max("observed_at").alias("last_dt"),
    ]


def _aggregate(history: DataFrame, by: Sequence[str], *agg_exprs: Column) -> DataFrame:
    grouped = history.groupBy(*by).agg(F.count("*").alias("n_obs"), *agg_exprs)
    return grouped.where(F.col("n_obs") > 0)


def average_temperature(
    history: DataFrame, by: Sequence[str] = BY_STATION
) -> DataFrame:
    """Return the unweighted mean of the temperatures, each rounded to two decimals as displayed."""
    return _aggregate(history, by, _average_temperature_column()).drop("n_obs")


def time_extent(history: DataFrame, by: Sequence[str] = BY_STATION) -> DataFrame:
    """Return the earliest and latest timestamp of each series."""
    return _aggregate(history, by, *_time_extent_columns()).drop("n_obs")


def latest_observation(
    history: DataFrame,
    by: Sequence[str] = BY_STATION,
    columns: Sequence[str] = CARD_COLUMNS,
) -> DataFrame:
    """Return ``columns`` from the latest reading of each series. Nulls are not forward-filled."""
    latest = F.max_by(F.struct("observed_at", *columns), "observed_at").alias("latest")
    return _aggregate(history, by, latest).select(*by, "latest.*")


def summarise(
    history: DataFrame,
    by: Sequence[str] = BY_STATION,
    latest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the count, time range, and latest and mean temperature per series in one aggregation.

    ``latest`` maps additional output columns to their source columns in the latest reading.
    """
    latest_temp = round_measures(F.max_by("temp_celsius", "observed_at"))
    extras = [
        F.max_by(source, "observed_at").alias(name)
        for name, source in (latest or {}).items()
    ]
    return _aggregate(
        history,
        by,
        *_time_extent_columns(),
        latest_temp.alias("latest_temp_celsius"),
        _average_temperature_column(),
        *extras,
    )


def labelled_summary(history: DataFrame, by: Sequence[str] = BY_STATION) -> DataFrame:
    """Return the summary with a label for the chart's average line."""
    return summarise(history, by).withColumn(
        "avg_label", format_average_label("avg_temp_celsius")
    )


def build_cards(
    history: DataFrame, by: Sequence[str] = BY_STATION, zone: str = "UTC"
) -> DataFrame:
    """Build the current-conditions cards per series, with sunrise and sunset in time zone ``zone``."""
    return latest_observation(history, by).select(
        *by, "observed_at", *card_labels(zone)
    )


def card_labels(zone: str = "UTC") -> list[Column]:
    """Return column expressions that format a series' latest reading as card labels."""
    return [
        F.col("weather_icon").alias("icon_url"),
        format_with_unit("temp_celsius").alias("temp_label"),
        format_local_time("sys_sunrise", zone).alias("sunrise_label"),
        format_local_time("sys_sunset", zone).alias("sunset_label"),
        *[
            format_with_unit(measure).alias(label)
            for label, measure in _MEASURE_LABELS.items()
        ],
    ]


def series_with_average(
    history: DataFrame,
    by: Sequence[str] = BY_STATION,
    in_order: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each reading's row number within its series, its temperature and the series mean."""
    hundredths = to_hundredths("temp_celsius")
    points = running_totals(
        history.select(*by, "observed_at", *extra_columns, "temp_celsius"),
        earlier={"n_earlier": MergeableAggregate(F.sum, F.lit(1))},
        overall={
            "total": MergeableAggregate(F.sum, hundredths),
            "n": MergeableAggregate(F.sum, hundredths.isNotNull().cast("int")),
        },
        by=by,
        in_order=in_order,
    )
    return points.select(
        *by,
        "observed_at",
        *extra_columns,
        (F.coalesce("n_earlier", F.lit(0)) + 1).alias("point_no"),
        round_measures("temp_celsius").alias("temp_celsius"),
        mean_of_hundredths(F.col("total"), F.col("n")).alias("avg_temp_celsius"),
    )


def temperature_chart(history: DataFrame, by: Sequence[str] = BY_STATION) -> DataFrame:
    """Return the data points for the dashboard chart, sorted for plotting."""
    return series_with_average(history, by, in_order=True)
