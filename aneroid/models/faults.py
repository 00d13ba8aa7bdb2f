"""Unsupervised anomaly detection that ranks station-days by the likelihood of a sensor fault.

Faults are unlabelled, so the model learns a healthy baseline: the covariance of a reading's
measures, and the typical daily value of each fault indicator (symptom). A day's score is the
largest robust z-score among its symptoms.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.analytics.neighbours import compute_hourly_departures
from aneroid.functions.measures import (
    PHYSICAL_LIMITS,
    ZERO_CELSIUS_IN_KELVIN,
    finite_or_null,
    is_plausible,
    plausible_or_null,
)
from aneroid.functions.times import calendar_date
from aneroid.models.linear import steady
from aneroid.operators.quantiles import exact_quantiles
from aneroid.operators.readings import valid_readings
from aneroid.operators.series import MergeableAggregate, running_totals
from aneroid.session import materialize

_SENSORS = ("temp_celsius", "humidity", "pressure", "wind_speed")
_MEASURES = (*_SENSORS, "clouds_all", "feels_like")
# Readings with a residual above this many standard deviations are excluded from the second fit.
_HEALTHY_RESIDUAL = 4
_STATION_DAY_KEY = ["id", "obs_date"]

# Minimum z-score scale per symptom, needed because some symptoms are always zero on healthy days.
_SYMPTOMS = {
    "thermometer_biased": 0.25,
    "thermometer_erratic": 0.25,
    "thermometer_stuck": 0.04,
    "impossible_values": 0.02,
    **{f"{sensor}_inconsistent": 0.25 for sensor in _SENSORS},
}


@dataclass(frozen=True)
class HealthyBaseline:
    """The means and precision (inverse covariance) matrix of the measures."""

    means: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, readings: DataFrame) -> HealthyBaseline:
        """Estimate the baseline in a single aggregation over the rows with no missing measures."""
        pairs = list(combinations_with_replacement(range(len(_MEASURES)), 2))
        means, pair_covariances = (
            readings.dropna(subset=list(_MEASURES))
            .agg(
                F.array(*map(F.avg, _MEASURES)),
                F.array(*[F.covar_pop(_MEASURES[i], _MEASURES[j]) for i, j in pairs]),
            )
            .first()
        )
        covariance = np.zeros((len(_MEASURES), len(_MEASURES)))
        for (i, j), value in zip(pairs, pair_covariances):
            covariance[i, j] = covariance[j, i] = steady(value)
        # Regularise to allow for measurement noise and keep the matrix invertible when a measure is constant.
        covariance += 0.01 * np.eye(len(_MEASURES))
        return cls(
            np.array([steady(mean) for mean in means]), np.linalg.inv(covariance)
        )

    def residual(self, measure: str) -> Column:
        """Return the measure's residual from the value predicted by the others, in standard deviations."""
        index = _MEASURES.index(measure)
        weights = self.precision[index] / np.sqrt(self.precision[index, index])
        terms = zip(_MEASURES, self.means.tolist(), weights.tolist())
        return F.expr(
            " + ".join(f"{w!r}D * ({name} - {mean!r}D)" for name, mean, w in terms)
        )


def _select_measures(observations: DataFrame) -> DataFrame:
    feels_like = finite_or_null("feels_like") - ZERO_CELSIUS_IN_KELVIN
    is_out_of_range = F.greatest(
        *[~is_plausible(measure) for measure in PHYSICAL_LIMITS]
    )
    return valid_readings(observations).select(
        "id",
        calendar_date("observed_at").alias("obs_date"),
        *[
            plausible_or_null(name).alias(name)
            for name in _MEASURES
            if name in PHYSICAL_LIMITS
        ],
        F.when(feels_like.between(-120, 90), feels_like).alias("feels_like"),
        F.coalesce(is_out_of_range, F.lit(False)).alias("impossible"),
    )


def _single_station_symptoms(readings: DataFrame) -> DataFrame:
    initial_baseline = HealthyBaseline.fit(readings)
    max_residual = F.greatest(
        *[F.abs(initial_baseline.residual(measure)) for measure in _MEASURES]
    )
    baseline = HealthyBaseline.fit(readings.where(max_residual <= _HEALTHY_RESIDUAL))
    by_temperature = readings.groupBy(*_STATION_DAY_KEY, "temp_celsius").agg(
        F.count("*").alias("n"),
        F.count_if("impossible").alias("n_impossible"),
        F.count(baseline.residual(_SENSORS[0])).alias("n_complete"),
        *[
            F.sum(baseline.residual(sensor) ** 2).alias(f"{sensor}_squares")
            for sensor in _SENSORS
        ],
    )
    n_temperature = F.when(F.col("temp_celsius").isNotNull(), F.col("n"))
    # Fraction of the day's readings at its most frequent temperature, allowing for one chance repeat.
    stuck_ratio = F.try_divide(
        F.greatest(F.max(n_temperature) - 2, F.lit(0)), F.sum(n_temperature)
    )
    return by_temperature.groupBy(*_STATION_DAY_KEY).agg(
        F.sum("n").alias("n_readings"),
        stuck_ratio.alias("thermometer_stuck"),
        (F.sum("n_impossible") / F.sum("n")).alias("impossible_values"),
        *[
            F.sqrt(F.try_divide(F.sum(f"{sensor}_squares"), F.sum("n_complete"))).alias(
                f"{sensor}_inconsistent"
            )
            for sensor in _SENSORS
        ],
    )


def daily_symptoms(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each symptom per station and day; null where there is insufficient data."""
    neighbour_symptoms = (
        compute_hourly_departures(observations, stations)
        .groupBy("id", calendar_date("hour_start").alias("obs_date"))
        .agg(
            F.abs(F.median("departure")).alias("thermometer_biased"),
            F.stddev_samp("departure").alias("thermometer_erratic"),
        )
    )
    station_symptoms = _single_station_symptoms(
        materialize(_select_measures(observations))
    )
    station_days = station_symptoms.join(neighbour_symptoms, _STATION_DAY_KEY, "left")
    return station_days.withColumns({name: F.round(name, 6) for name in _SYMPTOMS})


def rank_station_days(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every station-day with its ``fault_score``, highest-scoring ``symptom`` and ``fault_rank``.

    Normal days score below about 3. Rank 1 is the most anomalous day.
    """
    station_days = materialize(daily_symptoms(observations, stations))
    symptom_values = station_days.unpivot([], list(_SYMPTOMS), "symptom", "size")
    # Robust location and scale: the 84th percentile is about one standard deviation above the median.
    quantiles = exact_quantiles(
        symptom_values, ["symptom"], "size", {"typical": 0.5, "high": 0.84}
    ).collect()
    scores = [F.struct(F.lit(0.0).alias("score"), F.lit("none").alias("symptom"))]
    for row in quantiles:
        scale = max(row.high - row.typical, _SYMPTOMS[row.symptom])
        score = F.round((F.col(row.symptom) - row.typical) / scale, 4)
        score_struct = F.struct(
            score.alias("score"), F.lit(row.symptom).alias("symptom")
        )
        scores.append(F.when(score > 0, score_struct))

    scored = station_days.select(
        *_STATION_DAY_KEY, "n_readings", F.array_max(F.array(*scores)).alias("worst")
    )
    score = F.col("worst.score")
    # Tied days share a rank, so ranks only need to be computed over the distinct scores.
    ranks = running_totals(
        scored.groupBy(score.alias("fault_score")).count(),
        later={"n_worse": MergeableAggregate(F.sum, F.col("count"))},
        by=[],
        order="fault_score",
        block=F.floor("fault_score"),
    )
    return scored.join(ranks, score == F.col("fault_score")).select(
        *_STATION_DAY_KEY,
        "n_readings",
        "fault_score",
        (F.coalesce("n_worse", F.lit(0)) + 1).alias("fault_rank"),
        "worst.symptom",
    )
