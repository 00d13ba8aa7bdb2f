"""The dashboard refresh loop, which updates each station's summary and cards from table polls.

Each station's running statistics are keyed state in a streaming aggregation in ``update`` mode, so
a batch reads and writes only the stations that have new readings.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from contextlib import ExitStack, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions.measures import to_hundredths
from aneroid.operators.summary import (
    BY_STATION,
    CARD_LABELS,
    card_labels,
    mean_of_hundredths,
)
from aneroid.schema import DOUBLE, LONG, TEXT, TIMESTAMP, select_fields, build_struct
from aneroid.session import cached
from aneroid.sources.observations import ObservationTable
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.arrivals import drop_future_rows
from aneroid.streaming.chart import stream_chart
from aneroid.streaming.history import (
    HISTORY_SCHEMA,
    DISPLAY_SCHEMA,
    deduplicate_polls,
    history_table,
    make_late_row_recorder,
)
from aneroid.streaming.polling import Poller
from aneroid.streaming.runner import FAST_TRIGGER_SECONDS, Job, for_each_batch

REFRESH_SECONDS = 2.0

# Spark rejects chained aggregations in update mode, because the second would count a key again on
# every update. That cannot happen here, as ``deduplicate_polls`` emits each key only once.
_CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
_SUMMARY_SCHEMA = build_struct(
    n_obs=LONG,
    first_dt=TIMESTAMP,
    last_dt=TIMESTAMP,
    avg_temp_celsius=DOUBLE,
    last_poll=LONG,
    latest=DISPLAY_SCHEMA,
    card=build_struct(**dict.fromkeys(CARD_LABELS, TEXT)),
)


def summary_table(folder: str, by: Sequence[str] = BY_STATION) -> KeyedTable:
    """Return the summary table, with one row per series.

    Each row holds the ``latest`` values, their ``card`` and the poll that last updated the row.
    """
    return KeyedTable(
        f"{folder}/summary",
        build_struct(select_fields(HISTORY_SCHEMA, *by), _SUMMARY_SCHEMA),
        by,
        version="n_obs",
    )


def change_feed_table(folder: str, by: Sequence[str] = BY_STATION) -> KeyedTable:
    """Return the summary's change feed, which holds every row version when ``keep_updates`` is enabled."""
    schema = summary_table(folder, by).schema
    return KeyedTable(
        f"{folder}/updates", schema, [*by, "n_obs"], version="n_obs", time="last_dt"
    )


def read_cards(
    spark: SparkSession, folder: str, by: Sequence[str] = BY_STATION
) -> DataFrame:
    """Read the latest published current-conditions cards for each series."""
    return (
        summary_table(folder, by)
        .read(spark)
        .select(*by, F.col("last_dt").alias("observed_at"), "card.*")
    )


def running_summary(
    history: DataFrame, by: Sequence[str] = BY_STATION, zone: str = "UTC"
) -> DataFrame:
    """Aggregate a deduplicated table or stream of readings into ``summary_table`` rows."""
    temp_hundredths = to_hundredths("temp_celsius")
    stats_df = history.groupBy(*by).agg(
        F.count("*").alias("n_obs"),
        F.min("observed_at").alias("first_dt"),
        F.max("observed_at").alias("last_dt"),
        mean_of_hundredths(F.sum(temp_hundredths), F.count(temp_hundredths)).alias(
            "avg_temp_celsius"
        ),
        F.max("first_poll").alias("last_poll"),
        F.max_by(F.struct(*DISPLAY_SCHEMA.names), "observed_at").alias("latest"),
    )
    labelled_df = stats_df.select("*", "latest.*").withColumn(
        "card", F.struct(*card_labels(zone))
    )
    return labelled_df.where(F.col("n_obs") > 0).select(*by, *_SUMMARY_SCHEMA.names)


def _start_summary_sink(
    summary_updates: DataFrame,
    tables: Sequence[KeyedTable],
    progress: str,
    every: float | None,
    **options,
) -> Job:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(batch_df.hint("rebalance"))
            if len(tables) > 1
            else nullcontext(batch_df)
        ) as summaries:
            for table in tables:
                table.upsert(summaries, batch_id)

    return for_each_batch(
        summary_updates, upsert_batch, progress, every, "update", tables, **options
    )


def stream_summary(
    polls: DataFrame,
    folder: str,
    every: float | None = REFRESH_SECONDS,
    by: Sequence[str] = BY_STATION,
    zone: str = "UTC",
    horizon: int | None = None,
    keep_updates: bool = False,
) -> Job:
    """Maintain only the summary and cards, in a single stateful query that stores no history."""
    summary_updates = running_summary(deduplicate_polls(polls, by, horizon), by, zone)
    options = {
        "settings": _CHAINED_AGGREGATION_SETTINGS,
        "recorder": make_late_row_recorder(polls.sparkSession, folder, horizon),
    }
    tables = [
        summary_table(folder, by),
        *([change_feed_table(folder, by)] if keep_updates else []),
    ]
    return _start_summary_sink(
        summary_updates, tables, f"{folder}/progress", every, **options
    )


def start_dashboard(
    polls: DataFrame,
    folder: str,
    every: float | None = REFRESH_SECONDS,
    by: Sequence[str] = BY_STATION,
    zone: str = "UTC",
    horizon: int | None = None,
) -> Job:
    """Maintain the history, chart, summary and cards, reading the polls only once.

    A second query aggregates new history batches. Each batch blocks until that query catches up, so
    history is never compacted before it is read, and a failure in either query stops both.
    """
    new_readings = history_table(folder, by).writes.follow(polls.sparkSession)
    summary_updates = running_summary(new_readings, by, zone)
    table = summary_table(folder, by)
    with ExitStack() as stack:
        summary_job = stack.enter_context(
            _start_summary_sink(
                summary_updates,
                [table],
                f"{folder}/summary_progress",
                FAST_TRIGGER_SECONDS,
            )
        )
        job = stream_chart(
            polls,
            folder,
            every,
            by,
            horizon,
            after_batch=summary_job.processAllAvailable,
        )
        job.helpers.enter_context(stack.pop_all())
    return job


def poll_table(
    spark: SparkSession,
    table: ObservationTable,
    folder: str,
    every: float | None = REFRESH_SECONDS,
    by: Sequence[str] = BY_STATION,
    zone: str = "UTC",
    horizon: int | None = None,
    max_lead: int | None = None,
) -> None:
    """Run the full dashboard, polling the table at intervals of ``every`` seconds, or once if None."""
    poller = Poller(spark, table, folder)
    polls = drop_future_rows(poller.polls(), max_lead)
    with start_dashboard(polls, folder, FAST_TRIGGER_SECONDS, by, zone, horizon) as job:
        while True:
            start_time = time.monotonic()
            poller.poll(job)
            if every is None or not job.isActive:
                return
            time.sleep(max(start_time + every - time.monotonic(), 0))
