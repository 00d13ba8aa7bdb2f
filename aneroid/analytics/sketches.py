"""Approximate summaries of the table using fixed-size sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions.noise import DEFAULT_SEED, row_hash
from aneroid.functions.times import calendar_date
from aneroid.operators.readings import valid_readings, temperature_readings

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2**14 registers give a standard error of 0.8 %, and small sets are counted almost exactly.
_HLL_LG_CONFIG_K = 14


def estimate_temperature_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate temperature quantiles per country and day."""
    estimates = F.percentile_approx(
        "celsius", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        temperature_readings(observations)
        .groupBy(
            F.col("sys_country").alias("country"),
            calendar_date("observed_at").alias("obs_date"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def estimate_stations_per_condition(
    observations: DataFrame, n_days: int = 7
) -> DataFrame:
    """Estimate the distinct station count per weather condition, daily and over the trailing ``n_days``.

    HyperLogLog sketches are built once per day, then merged over the trailing window.
    """
    daily_sketches = (
        valid_readings(observations.dropna(subset=["weather_id"]))
        .groupBy("weather_id", calendar_date("observed_at").alias("obs_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("ids"),
        )
    )
    trailing_window = (
        Window.partitionBy("weather_id")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(1 - n_days, 0)
    )
    return daily_sketches.select(
        "weather_id",
        "obs_date",
        "n_readings",
        F.hll_sketch_estimate("ids").alias("stations_day"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(trailing_window)).alias(
            "stations_week"
        ),
    )


def sample_per_station(
    observations: DataFrame, size: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` readings per station reproducibly, with weights summing to its reading count.

    The readings with the lowest hashes are selected. Each task shuffles only its local bottom-k rows.
    """
    series = valid_readings(observations).select("id", "observed_at", "temp_celsius")
    station_window = Window.partitionBy("id")
    hash_rank = F.row_number().over(station_window.orderBy("ticket", "observed_at"))
    sampled = (
        series.withColumn("ticket", row_hash("sample", seed))
        .withColumn("luck", hash_rank)
        .where(F.col("luck") <= size)
    )
    return sampled.join(series.groupBy("id").count(), "id").select(
        "id",
        F.row_number().over(station_window.orderBy("observed_at")).alias("draw_no"),
        "observed_at",
        "temp_celsius",
        (F.col("count") / F.least("count", F.lit(size))).alias("weight"),
    )
