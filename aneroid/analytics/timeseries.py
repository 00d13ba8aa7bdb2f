"""Per-station time series operations: rolling windows, resampling, smoothing and downsampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aneroid.functions.measures import (
    dew_point,
    is_plausible,
    plausible_or_null,
    wind_chill,
)
from aneroid.functions.times import (
    DAY,
    HOUR,
    period_number,
    seconds_between,
    add_seconds,
)
from aneroid.operators.joins import skew_safe_join
from aneroid.operators.readings import (
    valid_readings,
    temperature_readings,
    temperature_series,
)
from aneroid.operators.series import with_bounded_window

# After this many half-lives, a weight underflows to zero in double precision.
_UNDERFLOW_HALF_LIVES = 1100


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _next_reading(series: WindowSpec) -> dict[str, Column]:
    return {"next": F.lead(F.struct("observed_at", "celsius")).over(series)}


def compute_comfort_measures(observations: DataFrame) -> DataFrame:
    """Compute the dew point and wind chill for each reading."""
    celsius = F.col("celsius")
    return temperature_readings(observations).select(
        "id",
        "observed_at",
        "celsius",
        dew_point(celsius, F.col("humidity")).alias("dew_point_celsius"),
        wind_chill(celsius, plausible_or_null("wind_speed")).alias(
            "wind_chill_celsius"
        ),
    )


def compute_time_weighted_means(
    observations: DataFrame, max_hold: int = 3 * HOUR
) -> DataFrame:
    """Compute each station's time-weighted and unweighted mean temperatures.

    A reading's weight is the time until the next, capped at ``max_hold`` seconds. The last has zero weight.
    """
    duration = F.least(
        seconds_between("observed_at", "next.observed_at"), F.lit(max_hold)
    )
    totals = (
        with_bounded_window(
            temperature_series(observations), _next_reading, ahead=max_hold
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("celsius").alias("plain_celsius"),
            # The bounded window treats the last reading as preceding a long gap, so subtract its weight.
            (F.sum(duration) - max_hold).alias("covered_seconds"),
            (
                F.sum(duration * F.col("celsius"))
                - max_hold * F.max_by("celsius", "observed_at")
            ).alias("degree_seconds"),
        )
    )
    weighted_mean = F.try_divide("degree_seconds", "covered_seconds").alias(
        "weighted_celsius"
    )
    return totals.select(
        "id", "n_readings", "covered_seconds", weighted_mean, "plain_celsius"
    )


def compute_rolling_statistics(
    observations: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Compute the count, mean, minimum and maximum over the trailing ``window_seconds`` for each reading.

    A sliding frame would recompute the whole window for each reading. Instead, time is split into
    periods of the window's length. Each window combines a prefix of the current period and a suffix
    of the previous one, both running aggregates. Each reading is duplicated at its expiry time.
    """
    events = (
        temperature_series(observations)
        .withColumn("expiry", F.explode(F.lit([False, True])))
        .withColumn(
            "at",
            F.unix_seconds("observed_at")
            + F.when(F.col("expiry"), window_seconds).otherwise(0),
        )
        .withColumn("period", F.floor(F.col("at") / window_seconds))
    )
    period_window = Window.partitionBy("id", "period")
    prefix_window = _cumulative_window(period_window.orderBy("at"))
    suffix_window = _cumulative_window(period_window.orderBy(F.desc("at"), "expiry"))
    prefix_value, suffix_value = (
        F.when(condition, F.col("celsius"))
        for condition in (~F.col("expiry"), F.col("expiry"))
    )

    def partial_aggregates(agg_func) -> tuple[Column, Column]:
        return agg_func(prefix_value).over(prefix_window), agg_func(suffix_value).over(
            suffix_window
        )

    (n_prefix, n_suffix), (prefix_sum, suffix_sum) = partial_aggregates(
        F.count
    ), partial_aggregates(F.sum)
    metrics = {
        "n_readings": n_prefix + n_suffix,
        "avg_celsius": F.try_divide(
            prefix_sum + F.coalesce(suffix_sum, F.lit(0.0)), n_prefix + n_suffix
        ),
        "min_celsius": F.least(*partial_aggregates(F.min)),
        "max_celsius": F.greatest(*partial_aggregates(F.max)),
    }
    return (
        events.withColumns(metrics)
        .where(~F.col("expiry"))
        .select("id", "observed_at", "celsius", *metrics)
    )


def resample(
    observations: DataFrame, step: int = HOUR, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Resample temperatures to a regular grid, interpolating linearly over gaps of up to ``max_gap`` seconds."""
    epoch_seconds = F.unix_seconds("observed_at")
    grid_seconds = F.col("grid_index") * step
    gap = seconds_between("observed_at", "next.observed_at")
    first_index = F.ceil(epoch_seconds / step)
    last_index = F.floor(
        F.when(gap <= max_gap, epoch_seconds + gap - 1).otherwise(epoch_seconds) / step
    )
    slope = (F.col("next.celsius") - F.col("celsius")) / gap
    interpolated = F.col("celsius") + slope * (grid_seconds - epoch_seconds)
    return (
        with_bounded_window(
            temperature_series(observations), _next_reading, ahead=max_gap
        )
        .withColumn(
            "grid_index",
            F.explode(
                F.when(first_index <= last_index, F.sequence(first_index, last_index))
            ),
        )
        .select(
            "id",
            F.timestamp_seconds(grid_seconds).alias("grid_time"),
            F.when(grid_seconds == epoch_seconds, F.col("celsius"))
            .otherwise(interpolated)
            .alias("celsius"),
            F.when(grid_seconds == epoch_seconds, 0)
            .otherwise(gap)
            .alias("span_seconds"),
        )
    )


def downsample(observations: DataFrame, n_buckets: int = 100) -> DataFrame:
    """Downsample each series for plotting, keeping the first, last, min and max points per bucket (M4)."""
    series = temperature_series(observations)
    time_ranges = series.groupBy("id").agg(
        F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at")
    )
    elapsed, duration = (
        seconds_between("first_at", end) for end in ("observed_at", "last_at")
    )
    bucket = F.call_function("div", elapsed * n_buckets, duration + 1).cast("int")
    point = F.struct("observed_at", "celsius")
    min_key, max_key = (
        F.struct(v, "observed_at") for v in (F.col("celsius"), -F.col("celsius"))
    )
    selected_points = F.array(
        F.min(point), F.max(point), F.min_by(point, min_key), F.min_by(point, max_key)
    )
    return (
        skew_safe_join(
            series, time_ranges, ["id"], lane=period_number("observed_at", DAY)
        )
        .groupBy("id", bucket.alias("bucket"))
        .agg(F.array_distinct(selected_points).alias("kept"))
        .select("id", "bucket", F.inline("kept"))
        .select("id", "observed_at", "bucket", "celsius")
    )


def compute_pressure_changes(
    observations: DataFrame, min_age: int = 3 * HOUR, max_age: int = 4 * HOUR
) -> DataFrame:
    """Compute the pressure change since the latest reading taken ``min_age`` to ``max_age`` seconds earlier."""

    def baseline_reading(series: WindowSpec) -> dict[str, Column]:
        lookback_window = series.rangeBetween(Window.unboundedPreceding, -min_age)
        return {
            "baseline_at": F.last("observed_at").over(lookback_window),
            "baseline": F.last("pressure").over(lookback_window),
        }

    series = valid_readings(observations.where(is_plausible("pressure"))).select(
        "id", "observed_at", "pressure"
    )
    is_recent = F.col("baseline_at") >= add_seconds("observed_at", -max_age)
    return with_bounded_window(series, baseline_reading, back=max_age).select(
        *series.columns,
        F.when(is_recent, F.col("baseline_at")).alias("baseline_at"),
        F.when(is_recent, F.col("pressure") - F.col("baseline")).alias("change_hpa"),
    )


def compute_ewma(observations: DataFrame, half_life: int = 3 * HOUR) -> DataFrame:
    """Compute an exponentially weighted moving average whose weights halve every ``half_life`` seconds.

    The recurrence is linear, so it does not need a sequential pass over the whole series. Each block
    of eight half-lives is smoothed independently. The resulting initialisation error decays at a
    known rate and is corrected using one summary row per earlier block.
    """
    epoch_seconds = F.col("second")
    celsius = F.col("celsius")
    block_seconds = 8 * half_life

    def decay_factor(start: Column, end: Column) -> Column:
        return F.pow(0.5, (end - start) / half_life)

    block_window = Window.partitionBy("id", "block").orderBy("second")
    block_start = F.col("block") * block_seconds
    # Each temperature change makes the average lag by that amount, decaying from the previous reading's time.
    scaled_delta = (celsius - F.lag("celsius").over(block_window)) / decay_factor(
        block_start, F.lag("second").over(block_window)
    )
    cumulative_delta = F.coalesce(
        F.sum("lag").over(_cumulative_window(block_window)), F.lit(0.0)
    )
    block_ewma = (
        temperature_series(observations)
        .withColumn("second", F.unix_seconds("observed_at"))
        .withColumn("block", F.floor(epoch_seconds / block_seconds))
        .withColumn("lag", scaled_delta)
        .withColumn(
            "local",
            celsius - cumulative_delta * decay_factor(block_start, epoch_seconds),
        )
    )

    station_window = Window.partitionBy("id").orderBy("block")
    lookback_window = station_window.rangeBetween(
        -math.ceil(_UNDERFLOW_HALF_LIVES / 8), -1
    )
    summaries = (
        block_ewma.groupBy("id", "block")
        .agg(
            F.min_by("celsius", "second").alias("opening"),
            F.max_by("local", "second").alias("closing"),
            F.max("second").alias("end"),
        )
        .withColumn("previous_end", F.lag("end").over(station_window))
        .withColumn("kept", decay_factor(F.col("previous_end"), F.col("end")))
        .withColumn(
            "past",
            F.collect_list(F.struct("opening", "closing", "kept")).over(
                lookback_window
            ),
        )
    )

    def merge_block(acc: Column, block: Column) -> Column:
        return block.closing + F.coalesce(
            block.kept * (acc - block.opening), F.lit(0.0)
        )

    previous_ewma = F.aggregate("past", F.lit(None).cast("double"), merge_block)
    errors = summaries.select(
        "id", "block", "previous_end", (previous_ewma - F.col("opening")).alias("error")
    )
    correction = F.coalesce(
        F.col("error") * decay_factor(F.col("previous_end"), epoch_seconds), F.lit(0.0)
    )
    return block_ewma.join(errors, ["id", "block"]).select(
        "id",
        "observed_at",
        "celsius",
        (F.col("local") + correction).alias("smoothed_celsius"),
    )
