"""The live temperature chart, updated incrementally so that a batch's cost scales with its size.

Each point shows its index in the series and the series mean. If these were stored with the point,
one late reading would change them throughout the series. Instead, points are written once to the
history table, and a batch upserts one row of counts per affected station-day. A point's index is
computed at read time from the prefix sum of those counts and its row number within the day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aneroid.functions.measures import to_hundredths
from aneroid.functions.times import calendar_date
from aneroid.operators.summary import BY_STATION, mean_of_hundredths
from aneroid.schema import DATE, DOUBLE, LONG, select_fields, build_struct
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.history import HISTORY_SCHEMA, history_table, start_history
from aneroid.streaming.runner import Job

_COUNTS_SCHEMA = build_struct(n_points=LONG, n_temperatures=LONG, sum_hundredths=DOUBLE)


def daily_counts_table(folder: str, by: Sequence[str] = BY_STATION) -> KeyedTable:
    """Return the table of counts per station-day, each as of the last batch that updated it."""
    schema = build_struct(
        select_fields(HISTORY_SCHEMA, *by),
        build_struct(obs_date=DATE),
        _COUNTS_SCHEMA,
        batch_id=LONG,
    )
    return KeyedTable(
        f"{folder}/chart_days", schema, [*by, "obs_date"], "batch_id", time="obs_date"
    )


def _update_daily_counts(
    counts_table: KeyedTable, new_readings: DataFrame
) -> DataFrame:
    """Return updated counts for the station-days that have new readings."""
    temp_hundredths = to_hundredths("temp_celsius")
    increments = new_readings.withColumn(
        "obs_date", calendar_date("observed_at")
    ).select(
        *counts_table.key,
        F.lit(1).alias("n_points"),
        temp_hundredths.isNotNull().cast("int").alias("n_temperatures"),
        temp_hundredths.alias("sum_hundredths"),
        F.lit(True).alias("is_touched"),
    )
    combined_df = increments.unionByName(
        counts_table.read_near(new_readings, "observed_at"), allowMissingColumns=True
    )
    totals = [F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names]
    return (
        combined_df.groupBy(*counts_table.key)
        .agg(*totals, F.max("is_touched").alias("is_touched"))
        .where("is_touched")
    )


def stream_chart(
    polls: DataFrame,
    folder: str,
    every: float | None = None,
    by: Sequence[str] = BY_STATION,
    horizon: int | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> Job:
    """Maintain the history table, and publish the chart after each batch by upserting the daily counts."""
    counts_table = daily_counts_table(folder, by)

    def upsert_daily_counts(new_readings: DataFrame, batch_id: int) -> None:
        counts_table.upsert(
            _update_daily_counts(counts_table, new_readings).withColumn(
                "batch_id", F.lit(batch_id)
            ),
            batch_id,
        )
        after_batch()

    return start_history(
        polls, folder, every, by, horizon, upsert_daily_counts, [counts_table]
    )


def read_chart(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = BY_STATION,
    since: str | None = None,
) -> DataFrame:
    """Read the latest published chart, optionally from the UTC date ``since`` onward.

    Point indexes and means always cover the whole series, without scanning earlier days' points.
    """
    series_window = Window.partitionBy(*by).orderBy("obs_date")
    station_day_key = [*by, "obs_date"]
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean = mean_of_hundredths(
        F.sum("sum_hundredths").over(unbounded_window),
        F.sum("n_temperatures").over(unbounded_window),
    )
    prefix_sums = (
        daily_counts_table(folder, by)
        .read(spark)
        .select(
            *station_day_key,
            F.col("batch_id").alias("counted_through"),
            (F.sum("n_points").over(series_window) - F.col("n_points")).alias(
                "n_earlier"
            ),
            mean.alias("avg_temp_celsius"),
        )
    )
    points = history_table(folder, by).read_between(spark, since, None)
    # Points are written before the daily counts, so exclude any that have not been counted yet.
    published_points = points.join(prefix_sums, station_day_key).where(
        F.col("batch_id") <= F.col("counted_through")
    )
    daily_row_number = F.row_number().over(
        Window.partitionBy(*station_day_key).orderBy("observed_at")
    )
    return published_points.select(
        *(*by, "observed_at", "first_poll", "seq"),
        (F.col("n_earlier") + daily_row_number).alias("point_no"),
        "temp_celsius",
        "avg_temp_celsius",
    )
