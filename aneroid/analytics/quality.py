"""Data quality checks: missing and out-of-range values, reporting gaps and temperature anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from aneroid.functions.measures import (
    PHYSICAL_LIMITS,
    finite_or_null,
    is_finite,
    is_plausible,
)
from aneroid.functions.times import (
    DAY,
    HOUR,
    period_number,
    second_of_day,
    seconds_between,
    add_seconds,
    utc_time,
)
from aneroid.operators.joins import skew_safe_join
from aneroid.operators.quantiles import exact_quantiles
from aneroid.operators.readings import valid_readings, temperature_series
from aneroid.operators.series import find_runs, with_bounded_window
from aneroid.session import materialize


def _to_profile_struct(field: StructField) -> Column:
    """Wrap a value in a struct schema shared by all columns, keeping integers exact for distinct counts."""
    slot_types = {"whole": "long", "fraction": "double", "text": "string"}
    if isinstance(field.dataType, IntegralType):
        target_slot = "whole"
    else:
        target_slot = (
            "fraction" if isinstance(field.dataType, FractionalType) else "text"
        )
    values = [
        (F.col(field.name) if slot == target_slot else F.lit(None))
        .cast(data_type)
        .alias(slot)
        for slot, data_type in slot_types.items()
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *values)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null and non-finite counts, and the distinct count and range of the rest.

    Distinct counts are exact. Text columns report the range of their lengths. The input is scanned once.
    """
    unpivoted = df.select(
        F.inline(F.array(*[_to_profile_struct(field) for field in df.schema]))
    )
    frequencies = unpivoted.groupBy(*unpivoted.columns).count()
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value_or_length = F.coalesce(
        F.col("whole").cast("double"), "fraction", F.length("text").cast("double")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(value_or_length.isNull()).alias("n_null"),
            count_rows_where(~is_finite(value_or_length)).alias("n_not_finite"),
            F.count(finite_or_null(value_or_length)).alias("n_distinct"),
            F.min(finite_or_null(value_or_length)).alias("min_value"),
            F.max(finite_or_null(value_or_length)).alias("max_value"),
        )
    )


def impossible_values(observations: DataFrame) -> DataFrame:
    """Return one row per stored value that is outside its measure's physical limits."""

    def check_range(measure: str) -> Column:
        problem = (
            F.when(~is_finite(measure), "not_finite")
            .when(F.col(measure) < PHYSICAL_LIMITS[measure][0], "too_low")
            .when(~is_plausible(measure), "too_high")
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            problem.alias("problem"),
            finite_or_null(measure).alias("bad_value"),
        )

    has_violation = F.lit(False)
    for measure in PHYSICAL_LIMITS:
        has_violation |= ~is_plausible(measure)
    checks = F.inline(F.array(*[check_range(measure) for measure in PHYSICAL_LIMITS]))
    return (
        observations.where(has_violation)
        .select("id", "dt", checks)
        .dropna(subset=["problem"])
    )


def nullify_out_of_range_values(observations: DataFrame) -> DataFrame:
    """Set values outside their physical limits to null, keeping all rows."""
    return observations.withColumns(
        {
            measure: F.when(is_plausible(measure), F.col(measure))
            for measure in PHYSICAL_LIMITS
        }
    )


def find_reporting_gaps(
    observations: DataFrame, gap_threshold: int = 4 * HOUR
) -> DataFrame:
    """Find gaps of more than ``gap_threshold`` seconds between a station's consecutive readings.

    Such a gap cannot fit in a period of that length, so only each period's first and last readings are compared.
    """
    periods = (
        valid_readings(observations)
        .groupBy("id", period_number("observed_at", gap_threshold).alias("period"))
        .agg(
            F.min("observed_at").alias("gap_end"), F.max("observed_at").alias("last_at")
        )
    )
    previous_end = F.lag("last_at").over(Window.partitionBy("id").orderBy("period"))
    return (
        periods.select("id", previous_end.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(F.col("gap_seconds") > gap_threshold)
    )


def get_station_status(
    observations: DataFrame, stations: DataFrame, report_time: str
) -> DataFrame:
    """Classify each station as active, silent, never reported or unlisted as of ``report_time``.

    ``coverage`` is the ratio of actual to expected readings over the preceding 24 hours.
    """
    as_of = utc_time(report_time)
    activity = (
        valid_readings(observations)
        .where(F.col("observed_at") < as_of)
        .groupBy("id")
        .agg(
            F.max("observed_at").alias("last_seen"),
            F.count_if(F.col("observed_at") >= add_seconds(as_of, -DAY)).alias(
                "n_last_day"
            ),
        )
    )
    n_last_day = F.coalesce("n_last_day", F.lit(0))
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("last_seen").isNull(), "never_reported")
        .when(n_last_day == 0, "silent")
        .otherwise("active")
    )
    coverage = F.when(
        F.col("poll_seconds") > 0, n_last_day * F.col("poll_seconds") / DAY
    )
    return (
        stations.withColumn("listed", F.lit(True))
        .join(activity, "id", "full")
        .select(
            "id",
            "name",
            status.alias("status"),
            "last_seen",
            n_last_day.alias("n_last_day"),
            coverage.alias("coverage"),
        )
    )


def find_stuck_sensor_runs(
    observations: DataFrame, min_readings: int = 4, min_seconds: int = 3 * HOUR
) -> DataFrame:
    """Find long runs of identical temperatures, which indicate a stuck sensor."""
    is_long_run = (F.col("n_readings") >= min_readings) & (
        seconds_between("first_at", "last_at") >= min_seconds
    )
    return find_runs(
        temperature_series(observations), ["celsius"], keep=is_long_run
    ).selectExpr(
        "id",
        "first_at run_start",
        "last_at run_end",
        "n_readings",
        "celsius stuck_celsius",
    )


def detect_spikes(
    observations: DataFrame, threshold_celsius: float = 8, max_gap: int = 4 * HOUR
) -> DataFrame:
    """Find readings more than ``threshold_celsius`` above both adjacent readings, or below both."""

    def adjacent_readings(window: WindowSpec) -> dict[str, Column]:
        reading = F.struct("observed_at", "celsius")
        return {
            "previous": F.lag(reading).over(window),
            "next": F.lead(reading).over(window),
        }

    deltas = [
        F.col("celsius") - F.col(f"{neighbour}.celsius")
        for neighbour in ("previous", "next")
    ]
    return (
        with_bounded_window(
            temperature_series(observations),
            adjacent_readings,
            back=max_gap,
            ahead=max_gap,
        )
        .where(seconds_between("previous.observed_at", "observed_at") <= max_gap)
        .where(seconds_between("observed_at", "next.observed_at") <= max_gap)
        .where(
            (F.least(*deltas) > threshold_celsius)
            | (F.greatest(*deltas) < -threshold_celsius)
        )
        .selectExpr(
            "id",
            "observed_at",
            "celsius",
            "previous.celsius previous_celsius",
            "next.celsius next_celsius",
        )
    )


def detect_anomalies(
    observations: DataFrame,
    max_score: float = 5,
    min_readings: int = 8,
    slot_seconds: int = 3 * HOUR,
) -> DataFrame:
    """Find readings far from their station's median temperature for that time of day.

    The score is the deviation from the median divided by the median absolute deviation (MAD), so
    the outliers themselves do not inflate the scale.
    """
    group_keys = ["id", "slot"]
    day = period_number("observed_at", DAY)
    slot = F.floor(second_of_day("observed_at") / slot_seconds)
    series = materialize(temperature_series(observations).withColumn("slot", slot))

    medians = exact_quantiles(series, group_keys, "celsius", {"usual_celsius": 0.5})
    baselines = medians.where(F.col("n_values") >= min_readings).drop("n_values")
    deviation = F.col("celsius") - F.col("usual_celsius")
    abs_deviations = skew_safe_join(series, baselines, group_keys, day).withColumn(
        "distance", F.abs(deviation)
    )
    mad_by_slot = exact_quantiles(
        abs_deviations, [*group_keys, "usual_celsius"], "distance", {"spread": 0.5}
    )
    return (
        skew_safe_join(series, mad_by_slot.where(F.col("spread") > 0), group_keys, day)
        .withColumn("score", F.try_divide(deviation, F.col("spread")))
        .where(F.abs("score") > max_score)
        .select("id", "observed_at", "celsius", "usual_celsius", "spread", "score")
    )
