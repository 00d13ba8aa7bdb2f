"""Forecast each station's hourly temperature a few hours ahead.

A single linear model for all stations predicts the change since the last known hour, using local
solar time, the change at the same time on recent days, the latest trend and the cloud cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aneroid.functions.measures import (
    ZERO_CELSIUS_IN_KELVIN,
    finite_or_null,
    plausible_or_null,
)
from aneroid.functions.times import DAY, HOUR, hour_start, second_of_day, utc_time
from aneroid.models import linear
from aneroid.models.features import clip, longitude, solar_angle
from aneroid.operators.readings import temperature_readings
from aneroid.operators.series import with_bounded_window
from aneroid.session import materialize

_RECENT_DAYS = 10
_MAX_CHANGE = 10
# A temperature further than this from the midpoint of the reading's min and max is treated as a glitch.
_GLITCH_CELSIUS = 6


def _aggregate_station_hours(observations: DataFrame) -> DataFrame:
    celsius = F.col("celsius")
    midrange = (
        finite_or_null("temp_min") + finite_or_null("temp_max")
    ) / 2 - ZERO_CELSIUS_IN_KELVIN
    is_glitch = (F.abs(celsius - midrange) > _GLITCH_CELSIUS) & midrange.between(
        -90, 60
    )
    return (
        temperature_readings(observations)
        .groupBy("id", hour_start("observed_at").alias("hour_start"))
        .agg(
            F.avg(celsius).alias("celsius"),
            F.avg(F.when(is_glitch, midrange).otherwise(celsius)).alias("clean"),
            F.avg(plausible_or_null("clouds_all") / 100).alias("clouds"),
            F.avg(plausible_or_null("pressure")).alias("pressure"),
            F.max_by(longitude(), "observed_at").alias("longitude"),
        )
    )


def _build_examples(observations: DataFrame, lead: int) -> tuple[DataFrame, list[str]]:
    """Return one example per station-hour with a value ``lead`` seconds earlier, and the feature names."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        hourly_values = F.struct("celsius", "clean", "clouds", "pressure", "longitude")
        return {
            name: F.last(hourly_values).over(window.rangeBetween(-lag, -lag))
            for name, lag in {"known": lead, "before": 2 * lead}.items()
        }

    lagged = with_bounded_window(
        _aggregate_station_hours(observations),
        build_lag_columns,
        back=2 * lead,
        time="hour_start",
    )
    latest, previous = F.col("known"), F.col("before")
    change = clip(F.col("clean") - latest.clean, -_MAX_CHANGE, _MAX_CHANGE)
    recent_window = (
        Window.partitionBy("id", second_of_day("hour_start"))
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-_RECENT_DAYS * DAY - lead, -max(DAY, lead))
    )
    trend = clip(latest.clean - previous.clean, -_MAX_CHANGE, _MAX_CHANGE)
    history_weight = F.count("change").over(recent_window) / (
        F.count("change").over(recent_window) + 2
    )
    with_rolling_stats = (
        lagged.where(latest.isNotNull())
        .withColumns({"change": change, "trend": trend})
        .withColumns(
            {
                "trust": history_weight,
                "usual_change": F.avg("change").over(recent_window),
                "usual_trend": F.avg("trend").over(recent_window),
                "usual_level": F.avg(latest.clean).over(recent_window),
            }
        )
    )
    angle = solar_angle("hour_start", latest.longitude)
    features = {
        "habit": F.col("trust") * F.coalesce("usual_change", F.lit(0.0)),
        "unusual_trend": F.col("trend") - F.col("usual_trend"),
        "unusual_level": clip(
            latest.clean - F.col("usual_level"), -_MAX_CHANGE, _MAX_CHANGE
        ),
        "pressure_change": clip(latest.pressure - previous.pressure, -10, 10),
        "pressure_level": clip(latest.pressure, 980, 1040),
    }
    for name, harmonic in {"sin": F.sin(angle), "cos": F.cos(angle)}.items():
        features[f"sun_{name}"] = harmonic
        features[f"sun_{name}_untrusted"] = harmonic * (1 - F.col("trust"))
        features[f"sun_{name}_clouded"] = harmonic * (latest.clouds - 0.5)
    examples = with_rolling_stats.select(
        "id",
        "hour_start",
        F.col("celsius").alias("actual_celsius"),
        latest.celsius.alias("earlier_celsius"),
        latest.clean.alias("base"),
        "change",
        *[value.alias(name) for name, value in features.items()],
    )
    return examples, list(features)


def forecast(
    observations: DataFrame, train_before: str, lead_hours: int = 3
) -> DataFrame:
    """Train on the hours before ``train_before``, and predict every hour from then on."""
    examples, features = _build_examples(observations, lead_hours * HOUR)
    examples = materialize(examples)
    is_training = F.col("hour_start") < hour_start(utc_time(train_before))
    model = linear.fit(examples.where(is_training), features, "change")
    predicted = F.round(F.col("base") + model.predict(), 4).alias("predicted_celsius")
    return examples.where(F.col("hour_start") >= utc_time(train_before)).select(
        "id", "hour_start", "actual_celsius", "earlier_celsius", predicted
    )


def forecast_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the forecast and of the persistence (no-change) baseline."""
    actual = F.col("actual_celsius")
    errors = predictions.agg(
        F.count("*").alias("n_hours"),
        F.avg(F.abs(F.col("predicted_celsius") - actual)).alias("error"),
        F.avg(F.abs(F.col("earlier_celsius") - actual)).alias("error_of_no_change"),
    )
    return errors.first().asDict()
