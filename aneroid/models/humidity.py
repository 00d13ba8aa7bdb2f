"""Impute missing or implausible humidity from a reading's other measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.measures import is_plausible, is_precipitation, plausible_or_null
from aneroid.functions.times import utc_time
from aneroid.models import linear
from aneroid.models.features import (
    clip,
    feels_like_offset,
    haze,
    longitude,
    solar_angle,
)
from aneroid.operators.readings import valid_readings
from aneroid.session import materialize

_DEFAULT_HUMIDITY = 50.0


def _features() -> dict[str, Column]:
    clouds = plausible_or_null("clouds_all") / 100
    weather_code = F.col("weather_id")
    celsius = plausible_or_null("temp_celsius")
    wind = clip(plausible_or_null("wind_speed"), 0, 30)
    offset = feels_like_offset()
    angle = solar_angle("observed_at", longitude())
    return {
        "clouds": clouds,
        "no_clouds": (1 - clouds) ** 4,
        "wet": is_precipitation(weather_code).cast("double"),
        "misty": weather_code.between(700, 799).cast("double"),
        "clear": (weather_code == 800).cast("double"),
        "haze": haze(),
        "air_pressure": clip(plausible_or_null("pressure"), 980, 1040),
        "celsius": celsius,
        "wind": wind,
        "offset": offset,
        "offset_when_warm": offset * clip(celsius / 30, 0, 1.5),
        "sun_sin": F.sin(angle),
        "sun_cos": F.cos(angle),
    }


def estimate(observations: DataFrame, train_before: str) -> DataFrame:
    """Estimate humidity for readings that lack a plausible value or are at or after ``train_before``.

    Readings from ``train_before`` onward are held out of training, so their ``known_humidity``
    can be used to evaluate the estimates.
    """
    features = _features()
    known_humidity = F.when(is_plausible("humidity"), F.col("humidity")).alias(
        "known_humidity"
    )
    examples = materialize(
        valid_readings(observations).select(
            "id",
            "observed_at",
            known_humidity,
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    is_training = F.col("known_humidity").isNotNull() & (
        F.col("observed_at") < utc_time(train_before)
    )
    model = linear.fit(
        examples.where(is_training),
        list(features),
        "known_humidity",
        untrained=_DEFAULT_HUMIDITY,
    )
    estimated_humidity = F.round(clip(model.predict(), 0.0, 100.0), 3).alias(
        "estimated_humidity"
    )
    return examples.where(~is_training).select(
        "id", "observed_at", "known_humidity", estimated_humidity
    )


def estimate_errors(estimates: DataFrame) -> dict[str, float | None]:
    """Return the imputed and holdout row counts and the mean absolute error on the holdout set."""
    metrics = estimates.agg(
        F.count_if(F.col("known_humidity").isNull()).alias("n_filled"),
        F.count("known_humidity").alias("n_held_back"),
        F.avg(F.abs(F.col("estimated_humidity") - F.col("known_humidity"))).alias(
            "error"
        ),
    )
    return metrics.first().asDict()
