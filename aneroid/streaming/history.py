"""Dashboard history: deduplicate overlapping table polls, keeping the first version of each reading.

Polls must arrive in ascending order; a batch may contain any number of polls, or part of one. By
default the state store retains every reading, so late readings are always accepted. With a ``horizon``
it retains only those within that many seconds of the latest event time. Older readings are then
dropped, whether or not they are duplicates, and counted in the job's ``batch_log_table``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions.measures import round_measures
from aneroid.operators.readings import valid_readings
from aneroid.operators.summary import BY_STATION
from aneroid.schema import (
    DOUBLE,
    LONG,
    OBSERVATION_SCHEMA,
    TIMESTAMP,
    select_fields,
    build_struct,
)
from aneroid.session import cached
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.arrivals import deduplicate_stream
from aneroid.streaming.progress import ProgressRecorder, progress_table
from aneroid.streaming.runner import Job, for_each_batch

_PASSTHROUGH_COLUMNS = "weather_icon humidity pressure wind_speed wind_deg clouds_all visibility sys_sunrise sys_sunset"
DISPLAY_SCHEMA = build_struct(
    build_struct(temp_celsius=DOUBLE),
    select_fields(OBSERVATION_SCHEMA, *_PASSTHROUGH_COLUMNS.split()),
)
HISTORY_SCHEMA = build_struct(
    build_struct(id=LONG, observed_at=TIMESTAMP, first_poll=LONG, seq=LONG),
    DISPLAY_SCHEMA,
)


def history_table(folder: str, by: Sequence[str] = BY_STATION) -> KeyedTable:
    """Return the history table, with the first version of each reading and the batch that added it."""
    schema = build_struct(HISTORY_SCHEMA, batch_id=LONG)
    return KeyedTable(
        f"{folder}/history",
        schema,
        [*by, "observed_at"],
        "batch_id",
        time="observed_at",
    )


def batch_log_table(folder: str) -> KeyedTable:
    """Return the table of each batch's watermark, late reading count and state size, for jobs with a horizon."""
    return progress_table(f"{folder}/batches")


def make_late_row_recorder(
    spark: SparkSession, folder: str, horizon: int | None
) -> ProgressRecorder | None:
    """Create the recorder for ``batch_log_table``. Without a horizon no rows are late, so return None."""
    return (
        None
        if horizon is None
        else ProgressRecorder(spark, batch_log_table(folder).path)
    )


def deduplicate_polls(
    polls: DataFrame, by: Sequence[str] = BY_STATION, horizon: int | None = None
) -> DataFrame:
    """Emit each reading once, in the first batch that contains it. Requires ``update`` output mode.

    Duplicates within that batch are resolved by lowest ``poll``, then highest ``seq``. Both columns
    are optional.
    """
    poll, seq = (
        F.col(name) if name in polls.columns else F.lit(None)
        for name in ("poll", "seq")
    )
    readings = valid_readings(polls).withColumns(
        {
            "first_poll": poll.cast("long"),
            "seq": seq.cast("long"),
            "temp_celsius": round_measures("temp_celsius"),
        }
    )
    readings = readings.select(*HISTORY_SCHEMA.names)
    key = [*by, "observed_at"]
    values = F.struct(*[name for name in HISTORY_SCHEMA.names if name not in key])
    precedence = F.struct("first_poll", F.col("seq").isNull(), F.bitwise_not("seq"))
    first_version = F.min_by(values, precedence).alias("first")
    return deduplicate_stream(readings, key, first_version, horizon=horizon).select(
        *key, "first.*"
    )


def start_history(
    polls: DataFrame,
    folder: str,
    every: float | None,
    by: Sequence[str],
    horizon: int | None,
    on_new_readings: Callable[[DataFrame, int], None],
    tables_to_compact: Sequence[KeyedTable] = (),
) -> Job:
    """Write each batch's new readings to the history table, then pass them to ``on_new_readings``."""
    history = history_table(folder, by)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "first_poll": F.nvl("first_poll", F.lit(batch_id)),
            "batch_id": F.lit(batch_id),
        }
        with cached(
            batch_df.withColumns(metadata_columns).hint("rebalance")
        ) as new_readings:
            history.upsert(new_readings, batch_id)
            on_new_readings(new_readings, batch_id)

    recorder = make_late_row_recorder(polls.sparkSession, folder, horizon)
    deduplicated_df = deduplicate_polls(polls, by, horizon)
    checkpoint_path = f"{folder}/progress"
    return for_each_batch(
        deduplicated_df,
        upsert_batch,
        checkpoint_path,
        every,
        "update",
        [history, *tables_to_compact],
        recorder=recorder,
    )


def stream_history(
    polls: DataFrame,
    folder: str,
    every: float | None = None,
    by: Sequence[str] = BY_STATION,
    horizon: int | None = None,
) -> Job:
    """Append the first occurrence of each reading to the history table."""
    return start_history(polls, folder, every, by, horizon, lambda *_: None)
