"""Per-station temperature statistics that are robust to outlying readings and days."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.measures import is_finite
from aneroid.functions.times import DAY, HOUR, second_of_day
from aneroid.operators.joins import skew_safe_join
from aneroid.operators.quantiles import exact_quantiles
from aneroid.operators.readings import (
    daily_temperatures,
    valid_readings,
    temperature_series,
)
from aneroid.session import materialize

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_CLIP_BINS = 8192
_CLIP_BUCKETS = 1024
_CLIP_STATE_SCHEMA = (
    "id BIGINT, n_readings BIGINT, n_kept BIGINT, n_rounds INT, mean_celsius DOUBLE,"
    " stddev_celsius DOUBLE, low DOUBLE, high DOUBLE, done BOOLEAN"
)


def compute_percentiles(observations: DataFrame) -> DataFrame:
    """Compute exact temperature percentiles per station."""
    percentiles = exact_quantiles(
        temperature_series(observations), ["id"], "celsius", PERCENTILES
    )
    return percentiles.withColumnRenamed("n_values", "n_readings")


def _make_median_slope_estimator(
    max_enumerated_slopes: int,
) -> Callable[[Column, Column], Column]:
    """Build a pandas UDF for the Theil-Sen estimator: the median of a series' pairwise slopes."""

    def count_inversions(ranks: np.ndarray) -> int:
        size = 1 << (len(ranks) - 1).bit_length()
        padded = np.concatenate([ranks, np.arange(len(ranks), size)])
        inversions, half = 0, 1
        while half < size:
            # Merging two sorted halves shifts each right-half element left by its inversion count.
            order = np.argsort(padded.reshape(-1, 2 * half), axis=1)
            merged_positions = np.nonzero(order >= half)[1].reshape(-1, half)
            inversions += int((half + np.arange(half) - merged_positions).sum())
            half *= 2
        return inversions

    def find_slope_at_rank(rank: int, days: np.ndarray, values: np.ndarray) -> float:
        # A pair's slope is below s if and only if the pair is inverted after subtracting s * day.
        high = np.abs(np.diff(values) / np.diff(days)).max()
        low = -high
        for _ in range(64):
            middle = (low + high) / 2
            order = np.argsort(values - middle * (days - days.mean()), kind="stable")
            low, high = (
                (middle, high) if count_inversions(order) <= rank else (low, middle)
            )
        # The target pair swaps order at this slope, so its points are adjacent in the sort order.
        slopes = np.diff(values[order]) / np.diff(days[order])
        return slopes[np.argmin(np.abs(slopes - low))]

    def theil_sen_slope(days: np.ndarray, values: np.ndarray) -> float | None:
        n_pairs = len(days) * (len(days) - 1) // 2
        if n_pairs == 0:
            return None
        if n_pairs <= max_enumerated_slopes:
            i, j = np.triu_indices(len(days), 1)
            return np.median((values[j] - values[i]) / (days[j] - days[i]))
        return np.mean(
            [
                find_slope_at_rank(k, days, values)
                for k in {(n_pairs - 1) // 2, n_pairs // 2}
            ]
        )

    @F.pandas_udf("double")
    def median_slope(days: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(list(map(theil_sen_slope, days, values)), dtype="float64")

    return median_slope


def compute_trend(
    observations: DataFrame, max_enumerated_slopes: int = 250_000
) -> DataFrame:
    """Compute each station's trend in degrees per day as the Theil-Sen slope of its daily means.

    Tasks receive one value per station and day. Above ``max_enumerated_slopes`` pairwise slopes,
    the same median is found by bisection without enumerating them.
    """
    daily_point = F.struct(F.unix_date("obs_date").alias("day"), "celsius")
    slope = _make_median_slope_estimator(max_enumerated_slopes)(
        F.col("series.day"), F.col("series.celsius")
    )
    return (
        daily_temperatures(observations)
        .groupBy("id")
        .agg(
            F.count("*").alias("n_days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.sort_array(F.collect_list(daily_point)).alias("series"),
        )
        .withColumn("celsius_per_day", slope)
        .drop("series")
    )


def _make_bin_clipper(n_sigma: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that sigma-clips a station's bins until it converges or a bound splits a bin."""

    def clip(bins: pd.DataFrame) -> pd.DataFrame:
        station = bins.iloc[:1]
        n, mean, variance, low, high = (
            bins[name].to_numpy() for name in ("n", "mean", "variance", "low", "high")
        )
        n_iterations = 0
        while True:
            overall_mean = mean[0] + np.average(mean - mean[0], weights=n)
            stddev = math.sqrt(
                np.average(variance + (mean - overall_mean) ** 2, weights=n)
            )
            # Allow for floating-point error so that a value exactly on a bound is kept.
            threshold = n_sigma * stddev * (1 + 1e-12)
            lower_bound = max(overall_mean - threshold, low.min())
            upper_bound = min(overall_mean + threshold, high.max())
            inside = (low >= lower_bound) & (high <= upper_bound)
            outside = (high < lower_bound) | (low > upper_bound)
            n_iterations += not inside.all()
            if inside.all() or not (inside | outside).all():
                break
            n, mean, variance, low, high = (
                v[inside] for v in (n, mean, variance, low, high)
            )
        return pd.DataFrame(
            {
                "id": station["id"],
                "n_readings": station["n_readings"],
                "n_kept": n.sum(),
                "n_rounds": station["n_rounds"] + n_iterations,
                "mean_celsius": overall_mean,
                "stddev_celsius": stddev,
                "low": lower_bound,
                "high": upper_bound,
                "done": inside.all(),
            }
        )

    return clip


def compute_sigma_clipped_means(
    observations: DataFrame, n_sigma: float = 3, n_bins: int = _CLIP_BINS
) -> DataFrame:
    """Compute each station's mean temperature after iteratively removing outliers until none remain.

    The retained values always form a single range. Each pass over the data aggregates a station's
    range into at most ``n_bins`` bins, then clips those bins for as long as the bounds fall between
    them. Most stations converge in one pass; the rest continue with finer bins.
    """
    celsius = F.col("celsius")
    low = F.col("low")
    high = F.col("high")
    finite_readings = valid_readings(observations.where(is_finite("temp_celsius")))
    values = materialize(
        finite_readings.selectExpr("id", "double(temp_celsius) celsius")
    )
    pending_ranges = values.groupBy("id").agg(
        F.count("*").alias("n_readings"),
        F.lit(0).alias("n_rounds"),
        F.min(celsius).alias("low"),
        F.max(celsius).alias("high"),
    )
    salt = F.pmod(F.hash(celsius), F.lit(_CLIP_BUCKETS))
    bin_number = F.floor(F.try_divide(celsius - low, high - low) * n_bins).alias("bin")

    converged = []
    while True:
        bins = (
            skew_safe_join(values, pending_ranges, ["id"], salt)
            .where(celsius.between(low, high))
            .groupBy("id", "n_readings", "n_rounds", bin_number)
            .agg(
                F.count("*").alias("n"),
                F.avg(celsius).alias("mean"),
                F.var_pop(celsius).alias("variance"),
                F.min(celsius).alias("low"),
                F.max(celsius).alias("high"),
            )
        )
        state = materialize(
            bins.groupBy("id").applyInPandas(
                _make_bin_clipper(n_sigma), _CLIP_STATE_SCHEMA
            )
        )
        converged.append(state.where("done").drop("low", "high", "done"))
        pending_ranges = state.where("NOT done").select(
            "id", "n_readings", "n_rounds", "low", "high"
        )
        if pending_ranges.isEmpty():
            return reduce(DataFrame.unionByName, converged)


def fit_daily_cycles(
    observations: DataFrame, min_readings: int = 24, min_hours: int = 6
) -> DataFrame:
    """Fit ``level + amplitude * cos(time of day - peak)`` to each station by least squares.

    One aggregation computes the covariances, and the two normal equations are solved in closed form.
    """
    angle = second_of_day("observed_at") * (2 * math.pi / DAY)
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), (second_of_day("observed_at") / HOUR).cast("int")
    )
    series = temperature_series(observations).select(
        "id",
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
        F.col("celsius").alias("t"),
        hour_bit.alias("hour"),
    )
    covariance_pairs = ("cc", "cs", "ss", "ct", "st", "tt")
    moments = (
        series.groupBy("id")
        .agg(
            F.count("*").alias("n_readings"),
            F.bit_count(F.bit_or("hour")).alias("n_hours"),
            *[F.avg(name).alias(name) for name in "cst"],
            *[F.covar_pop(*pair).alias(pair) for pair in covariance_pairs],
        )
        .where((F.col("n_readings") >= min_readings) & (F.col("n_hours") >= min_hours))
    )
    cc, cs, ss, ct, st, tt = map(F.col, covariance_pairs)
    determinant = cc * ss - cs * cs
    cos_coef = F.try_divide(ct * ss - st * cs, determinant)
    sin_coef = F.try_divide(st * cc - ct * cs, determinant)
    amplitude = F.hypot(cos_coef, sin_coef)
    peak_hour = (F.atan2(sin_coef, cos_coef) * (12 / math.pi) + 24) % 24
    return moments.select(
        "id",
        "n_readings",
        (F.col("t") - cos_coef * F.col("c") - sin_coef * F.col("s")).alias(
            "level_celsius"
        ),
        amplitude.alias("amplitude_celsius"),
        F.when(amplitude >= 1e-6, peak_hour).alias("peak_hour"),
        F.sqrt(F.greatest(tt - cos_coef * ct - sin_coef * st, F.lit(0.0))).alias(
            "rmse_celsius"
        ),
    )
