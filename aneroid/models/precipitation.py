"""Logistic regression model for the short-term probability of precipitation at a station."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aneroid.functions.measures import is_precipitation, plausible_or_null
from aneroid.functions.times import HOUR, seconds_between, add_seconds, utc_time
from aneroid.models import linear
from aneroid.models.features import clip, haze
from aneroid.operators.readings import valid_readings
from aneroid.operators.series import with_bounded_window
from aneroid.session import materialize

_TENDENCY_MIN_AGE = 2 * HOUR
_LOOKBACK_SECONDS = 4 * HOUR
_TENDENCY_COLUMNS = ("humidity", "clouds", "pressure")


def _window_columns(series: WindowSpec) -> dict[str, Column]:
    wet_at = F.when(F.col("wet"), F.col("observed_at"))
    history_window = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    future_window = series.orderBy(F.desc("observed_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tendency_window = series.rangeBetween(Window.unboundedPreceding, -_TENDENCY_MIN_AGE)
    return {
        "last_wet_at": F.max(wet_at).over(history_window),
        "past": F.last(F.struct("observed_at", *_TENDENCY_COLUMNS)).over(
            tendency_window
        ),
        "next_at": F.lead("observed_at").over(series),
        "next_wet_at": F.min(wet_at).over(future_window),
    }


def _features() -> dict[str, Column]:
    """Build feature expressions using only data available at the time of each reading."""
    wet = F.col("wet").cast("double")
    seconds_since_wet = seconds_between("last_wet_at", "observed_at")
    has_past_reading = (
        seconds_between("past.observed_at", "observed_at") <= _LOOKBACK_SECONDS
    )
    tendencies = {
        f"{name}_tendency": F.when(
            has_past_reading, clip(F.col(name) - F.col(f"past.{name}"), -1, 1)
        )
        for name in _TENDENCY_COLUMNS
    }
    return {
        "wet_now": wet,
        "wet_lately": F.when(
            seconds_since_wet <= _LOOKBACK_SECONDS,
            1 - seconds_since_wet / _LOOKBACK_SECONDS,
        ).otherwise(0.0),
        **{f"{name}_now": F.col(name) for name in (*_TENDENCY_COLUMNS, "haze")},
        "overcast": F.col("clouds") ** 3,
        "humid_while_wet": wet * F.col("humidity"),
        **tendencies,
    }


def predict(
    observations: DataFrame, train_before: str, horizon: int = 3 * HOUR
) -> DataFrame:
    """Train on readings before ``train_before`` and predict precipitation probability for the rest.

    ``wet_soon`` is the ground-truth label: whether precipitation was observed within the next
    ``horizon`` seconds. Readings with no subsequent reading in that interval are excluded because
    their label is unknown.
    """
    readings = valid_readings(observations.dropna(subset=["weather_id"])).select(
        "id",
        "observed_at",
        is_precipitation("weather_id").alias("wet"),
        (plausible_or_null("humidity") / 100).alias("humidity"),
        (plausible_or_null("clouds_all") / 100).alias("clouds"),
        (clip(plausible_or_null("pressure") - 1013, -40, 40) / 10).alias("pressure"),
        haze().alias("haze"),
    )
    features = _features()
    wet_soon = F.coalesce(
        seconds_between("observed_at", "next_wet_at") <= horizon, F.lit(False)
    )
    examples = materialize(
        with_bounded_window(
            readings, _window_columns, back=_LOOKBACK_SECONDS, ahead=horizon
        )
        .where(seconds_between("observed_at", "next_at") <= horizon)
        .select(
            "id",
            "observed_at",
            wet_soon.cast("int").alias("outcome"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    cutoff = utc_time(train_before)
    training = examples.where(add_seconds("observed_at", horizon) < cutoff)
    model = linear.fit(training, list(features), "outcome", logistic=True)
    return examples.where(F.col("observed_at") >= cutoff).select(
        "id",
        "observed_at",
        (F.col("outcome") == 1).alias("wet_soon"),
        F.round(model.probability(), 6).alias("probability"),
    )


def prediction_quality(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and the mean squared error of the model and of the best constant baseline."""
    scored = predictions.select(
        "probability", F.col("wet_soon").cast("double").alias("label")
    )
    metrics = scored.agg(
        F.count("*").alias("n_readings"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("squared_error"),
        F.var_pop("label").alias("squared_error_of_constant"),
    ).first()
    has_both_labels = bool(metrics["squared_error_of_constant"])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(scored) if has_both_labels else None,
    }
