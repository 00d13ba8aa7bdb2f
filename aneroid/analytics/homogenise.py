"""Detect and correct persistent level shifts, such as those caused by moving or replacing a sensor.

Weather affects a station and its neighbours alike, so a step change in their difference is
attributed to the sensor. Earlier readings are adjusted to the level of the current sensor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.analytics.neighbours import compute_hourly_departures
from aneroid.functions.times import HOUR, calendar_date, period_number
from aneroid.operators.joins import skew_safe_join
from aneroid.operators.readings import temperature_series
from aneroid.operators.series import MergeableAggregate, running_totals
from aneroid.schema import DOUBLE, LONG, build_struct
from aneroid.session import materialize

_SHIFT_SCHEMA = build_struct(
    id=LONG,
    old_day=LONG,
    new_day=LONG,
    old_level=DOUBLE,
    shift_celsius=DOUBLE,
    score=DOUBLE,
)


@dataclass(frozen=True)
class ShiftCriteria:
    """Detection thresholds: minimum shift size, days on each side, and score in standard errors."""

    min_celsius: float = 1.0
    min_days: int = 3
    min_score: float = 5.0


def _make_shift_detector(
    criteria: ShiftCriteria,
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    min_celsius = criteria.min_celsius
    min_days = criteria.min_days
    min_score = criteria.min_score

    def find_best_split(values: np.ndarray, margin: int) -> int:
        """Return the split index where two segment means fit best, at least ``margin`` from either end."""
        n_left = np.arange(margin, len(values) - margin + 1)
        cusum = np.cumsum(values - values.mean())[n_left - 1]
        return int(n_left[np.argmax(cusum**2 / (n_left * (len(values) - n_left)))])

    def measure_shift(
        levels: np.ndarray, start: int, split: int, end: int, noise: float
    ) -> tuple[float, float]:
        shift = np.median(levels[split:end]) - np.median(levels[start:split])
        return shift, abs(shift) / (
            noise * np.sqrt(1 / (split - start) + 1 / (end - split))
        )

    def find_change_points(levels: np.ndarray, noise: float) -> list[int]:
        """Find change points by binary segmentation, splitting while the best split is significant."""
        # A three-point rolling median removes single-day outliers without moving step changes.
        padded = np.concatenate([levels[1:2], levels, levels[-2:-1]])
        smoothed = np.median([padded[:-2], padded[1:-1], padded[2:]], axis=0)
        splits, segments = [], [(0, len(levels))]
        while segments:
            start, end = segments.pop()
            if end - start < 2 * min_days:
                continue
            split = start + find_best_split(smoothed[start:end], min_days)
            shift, score = measure_shift(levels, start, split, end, noise)
            if abs(shift) >= min_celsius / 2 and score >= min_score:
                splits.append(split)
                segments += [(start, split), (split, end)]
        return sorted(splits)

    def detect_shifts(daily: pd.DataFrame) -> pd.DataFrame:
        daily = daily.sort_values("day")
        days = daily["day"].to_numpy()
        levels = daily["level"].to_numpy()
        shifts = []
        if len(levels) >= 2 * min_days:
            # The median day-to-day change is robust to shifts; 1.05 scales it to a standard deviation.
            noise = max(1.05 * np.median(np.abs(np.diff(levels))), 0.05)
            bounds = [0, *find_change_points(levels, noise), len(levels)]
            for start, split, end in zip(bounds, bounds[1:], bounds[2:]):
                shift, score = measure_shift(levels, start, split, end, noise)
                if abs(shift) >= min_celsius and score >= min_score:
                    old_level = np.median(levels[start:split])
                    shifts.append(
                        (
                            daily["id"].iloc[0],
                            days[split - 1],
                            days[split],
                            old_level,
                            shift,
                            score,
                        )
                    )
        return pd.DataFrame(shifts, columns=_SHIFT_SCHEMA.names)

    return detect_shifts


def compute_departures(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``(id, hour, departure)`` for station-hours with at least three neighbours.

    With fewer, a neighbour's shift could be misattributed to the station.
    """
    hour = period_number("hour_start", HOUR).alias("hour")
    return materialize(
        compute_hourly_departures(observations, stations).select(
            "id", hour, "departure"
        )
    )


def get_testable_stations(
    departures: DataFrame, criteria: ShiftCriteria = ShiftCriteria()
) -> DataFrame:
    """Return the ids of stations with enough days of departures for shift detection."""
    day_counts = departures.groupBy("id").agg(
        F.count_distinct(F.floor(F.col("hour") / 24)).alias("n_days")
    )
    return day_counts.where(F.col("n_days") >= 2 * criteria.min_days).select("id")


def detect_level_shifts(
    departures: DataFrame, criteria: ShiftCriteria = ShiftCriteria()
) -> DataFrame:
    """Return ``(id, shifted_at, shift_celsius, score)`` for each persistent shift in ``departures``.

    Detection runs on daily medians, so a task receives one value per station and day. Each shift's
    start time is then refined using hourly data from the two days around the change point.
    """
    hourly = departures.withColumn("day", F.floor(F.col("hour") / 24))
    daily = hourly.groupBy("id", "day").agg(F.median("departure").alias("level"))
    shifts = daily.groupBy("id").applyInPandas(
        _make_shift_detector(criteria), _SHIFT_SCHEMA
    )
    candidate_hours = shifts.withColumn(
        "day", F.explode(F.array("old_day", "new_day"))
    ).join(hourly, ["id", "day"])

    # Penalise a candidate start hour by how far each earlier hour is past the shift's midpoint.
    midpoint_offset = (F.col("departure") - F.col("old_level")) / F.col(
        "shift_celsius"
    ) - 0.5
    preceding_window = (
        Window.partitionBy("id", "new_day")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cost = F.sum(F.least(F.greatest(midpoint_offset, F.lit(-1)), F.lit(1))).over(
        preceding_window
    )
    refined_shifts = (
        candidate_hours.withColumn("misfit", F.coalesce(cost, F.lit(0.0)))
        .groupBy(*_SHIFT_SCHEMA.names)
        .agg(F.min(F.struct("misfit", "hour"))["hour"].alias("hour"))
    )
    shifted_at = F.timestamp_seconds(F.col("hour") * HOUR).alias("shifted_at")
    return refined_shifts.select(
        "id", shifted_at, F.round("shift_celsius", 3).alias("shift_celsius"), "score"
    )


def apply_shift_adjustments(
    observations: DataFrame, shifts: DataFrame, tested_ids: DataFrame
) -> DataFrame:
    """Adjust each temperature reading by adding the sum of its station's later shifts.

    ``tested_ids`` sets the ``judged`` flag, which separates shift-free stations from untestable ones.
    """
    before_shift = F.timestamp_micros(F.unix_micros("shifted_at") - 1).alias(
        "observed_at"
    )
    timeline = temperature_series(observations).unionByName(
        shifts.select("id", before_shift, "shift_celsius"), allowMissingColumns=True
    )
    with_shift_totals = running_totals(
        timeline, later={"ahead": MergeableAggregate(F.sum, F.col("shift_celsius"))}
    )
    adjustment = F.round(F.coalesce("ahead", F.lit(0.0)), 3)
    ids = temperature_series(observations).select("id").distinct()
    tested_flags = ids.join(
        tested_ids.withColumn("judged", F.lit(True)), "id", "left"
    ).fillna({"judged": False})
    readings = with_shift_totals.where(F.col("celsius").isNotNull())
    return skew_safe_join(
        readings, tested_flags, ["id"], calendar_date("observed_at")
    ).select(
        "id",
        "observed_at",
        "celsius",
        adjustment.alias("adjustment_celsius"),
        (F.col("celsius") + adjustment).alias("adjusted_celsius"),
        "judged",
    )
