"""Add seeded noise to stored readings, for demos and for testing downstream consumers.

Not used during ingestion. A station's first reading is never perturbed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.measures import finite_or_null, is_finite
from aneroid.functions.noise import (
    DEFAULT_SEED,
    perturb_float,
    perturb_int,
    uniform_noise,
)
from aneroid.functions.times import DAY, period_number
from aneroid.operators.joins import skew_safe_join
from aneroid.operators.series import MergeableAggregate, running_totals

# Noise amplitude for each measure, in that measure's unit.
TEMPERATURE_STEP = 0.5
WIND_SPEED_NOISE = 0.5
INTEGER_NOISE = {
    "humidity": 0.5,
    "pressure": 0.5,
    "wind_deg": 0.5,
    "clouds_all": 0.2,
    "visibility": 0.2,
}


def _mark_first(readings: DataFrame) -> DataFrame:
    """Add an ``is_first`` flag marking each station's earliest reading."""
    first_timestamps = readings.groupBy("id").agg(
        F.min("observed_at").alias("first_at")
    )
    joined_df = skew_safe_join(
        readings, first_timestamps, ["id"], lane=period_number("observed_at", DAY)
    )
    return joined_df.withColumn("is_first", F.col("observed_at") == F.col("first_at"))


def cumulative_drift(
    readings: DataFrame,
    column: str = "temp",
    amplitude: float = TEMPERATURE_STEP,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``drifted_<column>``, a random walk starting from each station's first finite value.

    Each later value is the previous one plus a uniform random step, regardless of the measurement.
    """
    cumulative_df = running_totals(
        readings.where(is_finite(column)).select("id", "observed_at", column),
        earlier={
            "origin": MergeableAggregate(
                F.min, F.struct("observed_at", F.col(column).alias("value"))
            ),
            "steps": MergeableAggregate(
                F.sum, uniform_noise(f"drift of {column}", 1.0, seed)
            ),
        },
    )
    drifted_value = F.col("origin.value").cast("double") + F.col("steps") * amplitude
    return cumulative_df.select(
        "id",
        "observed_at",
        column,
        F.coalesce(drifted_value, finite_or_null(column)).alias(f"drifted_{column}"),
    )


def add_float_noise(
    readings: DataFrame,
    column: str = "wind_speed",
    amplitude: float = WIND_SPEED_NOISE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``noisy_<column>``, the column plus uniform noise. The result may be negative."""
    noisy_value = F.when(F.col("is_first"), finite_or_null(column)).otherwise(
        perturb_float(column, amplitude, seed)
    )
    return _mark_first(readings).select(
        "id", "observed_at", column, noisy_value.alias(f"noisy_{column}")
    )


def add_integer_noise(
    readings: DataFrame,
    amplitudes: Mapping[str, float] = INTEGER_NOISE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add uniform noise to the integer measures and truncate the results toward zero."""
    noisy_cols = [
        F.when(F.col("is_first"), F.col(name))
        .otherwise(perturb_int(name, amplitude, seed))
        .alias(name)
        for name, amplitude in amplitudes.items()
    ]
    return _mark_first(readings).select("id", "observed_at", *noisy_cols)
