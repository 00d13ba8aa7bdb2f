"""Incrementally sessionize each station's readings into periods of continuous reporting.

Spark's ``session_window`` either drops late rows or rewrites every session in every batch. This job
instead deduplicates readings in the state store, then merges the new ones into nearby sessions and
upserts only those. Sessions are partitioned by end date, so open ones are in the latest partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aneroid.functions.times import HOUR, calendar_date, period_number, seconds_between
from aneroid.operators.readings import valid_readings
from aneroid.operators.series import merge_spans
from aneroid.schema import BOOLEAN, DATE, LONG, TIMESTAMP, build_struct
from aneroid.session import cached
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.arrivals import deduplicate_stream
from aneroid.streaming.history import make_late_row_recorder
from aneroid.streaming.runner import Job, for_each_batch

_SESSION_SCHEMA = build_struct(
    id=LONG, first_at=TIMESTAMP, last_at=TIMESTAMP, n_readings=LONG
)


def _session_table(folder: str) -> KeyedTable:
    """Return the session table. When a session's key changes, the old row becomes a ``merged`` tombstone."""
    schema = build_struct(
        _SESSION_SCHEMA, last_date=DATE, merged=BOOLEAN, batch_id=LONG
    )
    key = ["id", "last_date", "first_at"]
    return KeyedTable(
        f"{folder}/sessions",
        schema,
        key,
        "batch_id",
        time="last_date",
        tiebreak="merged",
    )


def read_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sessions so far, including open ones."""
    sessions = (
        _session_table(folder)
        .read(spark)
        .where("NOT merged")
        .select(*_SESSION_SCHEMA.names)
    )
    return sessions.withColumnsRenamed(
        {"first_at": "session_start", "last_at": "session_end"}
    )


def _find_extendable_sessions(
    stored_sessions: DataFrame, new_readings: DataFrame, max_gap: int
) -> DataFrame:
    """Return the stored sessions that the new readings could extend."""
    spans = new_readings.groupBy("id").agg(
        F.min("observed_at").alias("low"), F.max("observed_at").alias("high")
    )
    min_epoch_day = spans.agg(
        F.unix_date(F.min(calendar_date("low", -max_gap)))
    ).first()[0]
    recent_sessions = stored_sessions.where(
        F.col("last_date") >= F.date_from_unix_date(F.lit(min_epoch_day).cast("int"))
    )
    gap = F.greatest(
        seconds_between("last_at", "low"), seconds_between("high", "first_at")
    )
    return (
        recent_sessions.where("NOT merged")
        .join(spans, "id")
        .where(gap <= max_gap)
        .select(*_SESSION_SCHEMA.names)
    )


def _merge_into_sessions(
    sessions: DataFrame, new_readings: DataFrame, max_gap: int
) -> DataFrame:
    """Merge readings into sessions, pre-aggregating by ``max_gap`` bucket to a few rows per station and day."""
    new_spans = new_readings.groupBy("id", period_number("observed_at", max_gap)).agg(
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.count("*").alias("n_readings"),
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("first_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = sessions.unionByName(new_spans.select(*_SESSION_SCHEMA.names))
    with_previous_end = spans.withColumn(
        "reached", F.max("last_at").over(preceding_window)
    )
    return merge_spans(
        with_previous_end, ["id"], seconds_between("reached", "first_at") <= max_gap
    )


def start_sessions(
    writes: DataFrame,
    folder: str,
    every: float | None = None,
    max_gap: int = 2 * HOUR,
    horizon: int | None = None,
) -> Job:
    """Start the sessionization job; a gap of more than ``max_gap`` seconds starts a new session.

    A late reading may merge two sessions. With a ``horizon``, state covers only readings within that
    many seconds of the latest; older ones are dropped and counted in the job's ``batch_log_table``.
    The horizon does not limit session length.
    """
    table = _session_table(folder)
    reading_keys = valid_readings(writes.where(F.col("id").isNotNull())).select(
        "id", "observed_at"
    )

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        stored_sessions = table.read(batch.sparkSession)
        with cached(batch) as new_readings:
            old_sessions = _find_extendable_sessions(
                stored_sessions, new_readings, max_gap
            )
            new_sessions = _merge_into_sessions(
                old_sessions, new_readings, max_gap
            ).withColumn("merged", F.lit(False))
            updates = new_sessions.unionByName(
                old_sessions.withColumn("merged", F.lit(True))
            )
            metadata_cols = {
                "last_date": calendar_date("last_at"),
                "batch_id": F.lit(batch_id),
            }
            table.upsert(updates.withColumns(metadata_cols), batch_id)

    deduplicated = deduplicate_stream(
        reading_keys, reading_keys.columns, horizon=horizon
    )
    # This coalesce moves no rows but hides the hash partitioning. Otherwise a plan that uses a batch
    # twice misses the cache, updating the state again and double-counting late keys.
    deduplicated = deduplicated.coalesce(
        int(writes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    recorder = make_late_row_recorder(writes.sparkSession, folder, horizon)
    return for_each_batch(
        deduplicated,
        upsert_sessions,
        f"{folder}/progress",
        every,
        "update",
        [table],
        recorder=recorder,
    )
