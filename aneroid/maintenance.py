"""Idempotent batch jobs for table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions.times import calendar_date, parse_time, utc_time
from aneroid.operators.history import dedup_last_write
from aneroid.operators.ingest import parse_flat_conditions, filter_storable
from aneroid.operators.readings import valid_readings, temperature_readings
from aneroid.schema import (
    DATE,
    DOUBLE,
    FLAT_COLUMNS,
    LONG,
    OBSERVATION_SCHEMA,
    build_struct,
)
from aneroid.session import materialize
from aneroid.sources.dated import DatePartitionedTable, distinct_dates, filter_by_dates
from aneroid.sources.snapshots import SnapshotTable, store
from aneroid.sources.tables import KeyedTable

_STATION_DAY_KEY = ["id", "obs_date"]
_DAILY_ROLLUP_SCHEMA = build_struct(
    id=LONG,
    obs_date=DATE,
    n_readings=LONG,
    min_celsius=DOUBLE,
    max_celsius=DOUBLE,
    avg_celsius=DOUBLE,
    last_seq=LONG,
)


def seed_table(table: KeyedTable, observations: DataFrame) -> None:
    """Load exported rows, one per key. Their ``seq`` is null, so any message overwrites them."""
    table.load(observations.withColumn("seq", F.lit(None)))


def backfill(table: KeyedTable, messages: DataFrame) -> DataFrame:
    """Upsert messages into the table in one batch and return the ``merge_action`` for each key.

    The action is ``inserted``, ``updated`` or ``unchanged``, or ``kept`` where the table already
    holds a later message. Only the dates affected by the messages are read.
    """
    key = list(table.key)
    incoming = materialize(
        dedup_last_write(filter_storable(parse_flat_conditions(messages), key), key)
    )
    row = F.struct(*FLAT_COLUMNS)
    stored = table.read(messages.sparkSession, table.slots_in(incoming)).select(
        *key, row.alias("stored_row"), F.col("seq").alias("stored_seq")
    )
    action = (
        F.when(F.col("stored_row").isNull(), "inserted")
        .when(F.col("stored_seq") > F.col("seq"), "kept")
        .when(row.eqNullSafe(F.col("stored_row")), "unchanged")
        .otherwise("updated")
    )
    classified = materialize(
        incoming.join(stored, key, "left")
        .withColumn("merge_action", action)
        .drop("stored_row")
    )
    table.upsert(
        classified.where(
            F.col("stored_seq").isNull() | (F.col("stored_seq") < F.col("seq"))
        )
    )
    return classified.select(*key, "merge_action")


def compact_writes(writes: DataFrame, path: str) -> DataFrame:
    """Deduplicate a write log by key (last write wins), write it to ``path`` and read it back."""
    return store(dedup_last_write(writes).select(*FLAT_COLUMNS, "seq"), path)


def archive_table(folder: str) -> DatePartitionedTable:
    """Return the table of archived readings, partitioned by date."""
    return DatePartitionedTable(f"{folder}/archive", OBSERVATION_SCHEMA)


def live_table(folder: str) -> SnapshotTable:
    """Return the snapshot left by the last archive run: recent readings and rows without a parseable timestamp."""
    return SnapshotTable(f"{folder}/live", OBSERVATION_SCHEMA)


def archive_before(observations: DataFrame, cutoff: str, folder: str) -> None:
    """Append the readings before ``cutoff`` to the archive, and publish the rest as the live table.

    Rows already in the archive are skipped. The input is not modified.
    """
    archive = archive_table(folder)
    is_before_cutoff = F.coalesce(parse_time("dt") < utc_time(cutoff), F.lit(False))
    to_archive = observations.where(is_before_cutoff)
    archived = archive.scan_dates_of(to_archive).select(
        "id", "dt", F.struct(*FLAT_COLUMNS).alias("archived_row")
    )
    is_archived = (
        (to_archive.id == archived.id)
        & (to_archive.dt == archived.dt)
        & F.struct(*[to_archive[name] for name in FLAT_COLUMNS]).eqNullSafe(
            archived.archived_row
        )
    )
    archive.append(to_archive.join(archived, is_archived, "left_anti"))
    live_table(folder).publish(observations.where(~is_before_cutoff))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count, station count and time range per area and date from the written files."""
    archived = archive_table(folder).scan(spark).withColumn("area", F.lit("archive"))
    live = live_table(folder).read(spark).withColumn("area", F.lit("live"))
    return (
        archived.unionByName(live)
        .withColumn("observed_at", parse_time("dt"))
        .groupBy("area", calendar_date("observed_at").alias("obs_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_stations"),
            F.min("observed_at").alias("first_dt"),
            F.max("observed_at").alias("last_dt"),
        )
    )


def _rollup_table(path: str) -> KeyedTable:
    """Return the rollup table, versioned by each day's last write. Days with no readings are soft-deleted."""
    return KeyedTable(
        path,
        _DAILY_ROLLUP_SCHEMA,
        _STATION_DAY_KEY,
        version="last_seq",
        time="obs_date",
    )


def _with_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("obs_date", calendar_date("observed_at"))


def _daily_statistics(observations: DataFrame) -> DataFrame:
    return (
        _with_date(temperature_readings(observations))
        .groupBy(*_STATION_DAY_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.min("celsius").alias("min_celsius"),
            F.max("celsius").alias("max_celsius"),
            F.avg("celsius").alias("avg_celsius"),
        )
    )


def build_daily_rollup(observations: DataFrame, path: str) -> None:
    """Write the initial daily temperature rollup of a table."""
    _rollup_table(path).upsert(
        _daily_statistics(observations).withColumn("last_seq", F.lit(None))
    )


def refresh_daily_rollup(observations: DataFrame, writes: DataFrame, path: str) -> None:
    """Recompute the station-days affected by ``writes`` and upsert them into the rollup.

    ``observations`` must include all earlier writes and may already include ``writes``.
    """
    incoming = _with_date(valid_readings(writes.dropna(subset=["id"])))
    affected_days = incoming.groupBy(*_STATION_DAY_KEY).agg(
        F.max("seq").alias("last_seq")
    )
    stored = _with_date(
        valid_readings(
            filter_by_dates(observations, distinct_dates(incoming, F.col("obs_date")))
        )
    )
    columns = ["id", "dt", "temp_celsius"]
    versions = (
        stored.join(affected_days, _STATION_DAY_KEY, "left_semi")
        .select(*columns)
        .unionByName(incoming.select(*columns, "seq", "pos"), allowMissingColumns=True)
    )
    daily_stats = affected_days.join(
        _daily_statistics(dedup_last_write(versions)), _STATION_DAY_KEY, "left"
    )
    _rollup_table(path).upsert(daily_stats.fillna({"n_readings": 0}))


def read_daily_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored rollup. ``refreshed`` flags the days recomputed since the initial build."""
    daily_stats = _rollup_table(path).read(spark).where(F.col("n_readings") > 0)
    return daily_stats.withColumn("refreshed", F.col("last_seq").isNotNull()).drop(
        "last_seq"
    )
