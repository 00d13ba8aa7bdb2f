"""A live board of the current temperatures in each country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.measures import plausible_or_null
from aneroid.operators.readings import valid_readings
from aneroid.schema import DOUBLE, LONG, TEXT, TIMESTAMP, build_struct
from aneroid.sources.snapshots import SnapshotTable
from aneroid.streaming.runner import RETAINED_VERSIONS, Job, for_each_batch

_BOARD_SCHEMA = build_struct(
    country=TEXT,
    n_stations=LONG,
    latest_at=TIMESTAMP,
    avg_celsius=DOUBLE,
    max_celsius=DOUBLE,
    warmest_id=LONG,
)


def board_table(folder: str) -> SnapshotTable:
    """Return the board table, with one row per country.

    Unknown stations and stations without a country are grouped under a null country.
    """
    return SnapshotTable(f"{folder}/board", _BOARD_SCHEMA, keep=RETAINED_VERSIONS)


def _aggregate_by_country(latest_readings: DataFrame, stations: DataFrame) -> DataFrame:
    celsius = F.col("celsius")
    warmest_sort_key = F.when(celsius.isNotNull(), F.struct(-celsius, "id"))
    return (
        latest_readings.join(stations.select("id", "country"), "id", "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("n_stations"),
            F.max("observed_at").alias("latest_at"),
            F.avg(celsius).alias("avg_celsius"),
            F.max(celsius).alias("max_celsius"),
            F.min(warmest_sort_key).id.alias("warmest_id"),
        )
    )


def start_country_board(
    observations: DataFrame,
    stations: DataFrame,
    folder: str,
    every: float | None = None,
) -> Job:
    """Start a job that publishes the board after each batch, keeping one state row per station.

    Each station's current reading is chosen by latest event time, then highest ``seq``, then lowest ``pos``.
    """
    celsius = plausible_or_null("temp_celsius").alias("celsius")
    recency_sort_key = F.struct("observed_at", "seq", -F.col("pos"), celsius)
    latest_readings = (
        valid_readings(observations.where(F.col("id").isNotNull()))
        .groupBy("id")
        .agg(F.max(recency_sort_key).alias("row"))
        .select("id", "row.observed_at", "row.celsius")
    )
    table = board_table(folder)

    def publish_board(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only when its rows are consumed, so a replay must consume them too.
        if batch_id in table.versions(batch_df.sparkSession):
            batch_df.count()
        else:
            table.publish(_aggregate_by_country(batch_df, stations), version=batch_id)

    return for_each_batch(
        latest_readings, publish_board, f"{folder}/progress", every, mode="complete"
    )
