"""Models trained on the stored readings. Those with a test period log their evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aneroid.models import climates, faults, forecast, humidity, precipitation
from aneroid.sources.datasets import load

logger = logging.getLogger(__name__)

TRAIN_BEFORE = "2024-04-06 00:00:00"


def forecast_temperature(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each station's temperature three hours ahead over the test period."""
    predictions = forecast.forecast(load(spark, data_dir, "observations"), train_before)
    logger.info(
        "forecast from %s on: %s", train_before, forecast.forecast_errors(predictions)
    )
    return predictions


def predict_precipitation(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of rain or snow within three hours over the test period."""
    predictions = precipitation.predict(
        load(spark, data_dir, "observations"), train_before
    )
    metrics = precipitation.prediction_quality(predictions)
    logger.info("precipitation from %s on: %s", train_before, metrics)
    return predictions


def impute_humidity(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Impute missing or invalid humidity values, and predict humidity over the test period."""
    estimates = humidity.estimate(load(spark, data_dir, "observations"), train_before)
    logger.info(
        "humidity from %s on: %s", train_before, humidity.estimate_errors(estimates)
    )
    return estimates


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into five clusters by climate similarity."""
    return climates.cluster(load(spark, data_dir, "observations"))


def detect_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all station-days by likelihood of a sensor fault and label the symptom."""
    observations = load(spark, data_dir, "observations")
    stations = load(spark, data_dir, "stations")
    return faults.rank_station_days(observations, stations)
