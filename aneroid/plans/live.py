"""Streaming jobs, each run over a stored table until all available data is processed.

When the result is independent of batch boundaries, all of a table's files are read in one micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions.times import HOUR
from aneroid.session import new_scratch_path
from aneroid.sources.batches import BatchLog
from aneroid.sources.datasets import load, stream_table
from aneroid.sources.observations import observation_table
from aneroid.streaming import (
    alerts,
    board,
    chart,
    consumer,
    dashboard,
    history,
    lookups,
    sessions,
    settling,
    windows,
)
from aneroid.streaming.polling import Poller
from aneroid.streaming.runner import (
    FAST_TRIGGER_SECONDS,
    Job,
    feed,
    iter_ordered_batches,
)


def dashboard_live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's average, time range and latest values as polls arrive."""
    work_dir = new_scratch_path(spark, "live_summary")
    dashboard.stream_summary(
        stream_table(spark, data_dir, "table_polls"), work_dir, every=None
    ).awaitTermination()
    return (
        dashboard.summary_table(work_dir)
        .read(spark)
        .selectExpr(
            "id",
            "n_obs",
            "first_dt",
            "last_dt",
            "avg_temp_celsius",
            "latest.temp_celsius AS latest_temp_celsius",
            "latest.humidity AS latest_humidity",
            "latest.pressure AS latest_pressure",
            "latest.weather_icon AS latest_icon",
        )
    )


def live_dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's labelled current-conditions cards as polls arrive."""
    work_dir = new_scratch_path(spark, "live_cards")
    polls = stream_table(spark, data_dir, "table_polls")
    dashboard.stream_summary(polls, work_dir, every=None).awaitTermination()
    return dashboard.read_cards(spark, work_dir)


def live_summary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live summary's change feed: updated aggregates for the stations each poll changed."""
    work_dir = new_scratch_path(spark, "summary_updates")
    start_job = partial(
        dashboard.stream_summary,
        folder=work_dir,
        every=FAST_TRIGGER_SECONDS,
        keep_updates=True,
    )
    feed(load(spark, data_dir, "table_polls"), F.col("poll"), work_dir, start_job)
    updates = (
        dashboard.change_feed_table(work_dir)
        .read(spark)
        .withColumn("poll", F.col("last_poll").cast("int"))
    )
    return updates.select(
        "id", "poll", "n_obs", "first_dt", "last_dt", "avg_temp_celsius"
    )


def live_table_chart(
    spark: SparkSession, data_dir: str, batches_per_poll: int = 12
) -> DataFrame:
    """Poll the keyed table between the consumer's upserts and update each station's chart."""
    work_dir = new_scratch_path(spark, "live_chart")
    writes = load(spark, data_dir, "sink_writes")
    table = observation_table(f"{work_dir}/observations")
    input_log = BatchLog(f"{work_dir}/arrived", writes.schema)
    poller = Poller(spark, table, work_dir)
    with (
        consumer.upsert_sink(
            input_log.follow(spark), table, f"{work_dir}/consumer", FAST_TRIGGER_SECONDS
        ) as upsert_job,
        chart.stream_chart(poller.polls(), work_dir, FAST_TRIGGER_SECONDS) as chart_job,
    ):
        for poll_id, batch in iter_ordered_batches(
            writes, F.floor(F.col("batch") / batches_per_poll), f"{work_dir}/turns"
        ):
            input_log.append(batch)
            upsert_job.processAllAvailable()
            if not poller.poll(chart_job, poll_id):
                raise RuntimeError(f"poll {poll_id} of {table.path} failed")
    return chart.read_chart(spark, work_dir).withColumn(
        "first_poll", F.col("first_poll").cast("int")
    )


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polled readings, emitting each when it is first seen."""
    work_dir = new_scratch_path(spark, "history")
    history.stream_history(
        stream_table(spark, data_dir, "table_polls"), work_dir
    ).awaitTermination()
    emitted = history.history_table(work_dir).read(spark).drop("batch_id", "seq")
    return emitted.withColumn("first_poll", emitted.first_poll.cast("int"))


def bounded_history_report(
    spark: SparkSession, data_dir: str, horizon: int = 6 * HOUR
) -> DataFrame:
    """Report input, new, late and state row counts per poll for a history stream bounded by ``horizon``."""
    work_dir = new_scratch_path(spark, "bounded_history")

    def start_job(polls: DataFrame) -> Job:
        observed_polls = polls.observe("polled", F.max("poll").alias("poll"))
        return history.stream_history(
            observed_polls, work_dir, FAST_TRIGGER_SECONDS, horizon=horizon
        )

    feed(load(spark, data_dir, "table_polls"), F.col("poll"), work_dir, start_job)
    new_counts = history.history_table(work_dir).read(spark).groupBy("batch_id").count()
    return (
        history.batch_log_table(work_dir)
        .read(spark)
        .where("n_rows > 0")
        .join(new_counts, "batch_id", "left")
        .select(
            F.col("observed.poll").cast("int").alias("poll"),
            "watermark",
            "n_rows",
            F.nvl("count", F.lit(0)).alias("n_new"),
            "n_late",
            F.col("n_state_rows").alias("n_remembered"),
        )
    )


def stream_settled_readings(
    spark: SparkSession, data_dir: str, batches_per_round: int = 12
) -> DataFrame:
    """Finalize each reading after a two-hour correction window and route late writes to a separate table."""
    work_dir = new_scratch_path(spark, "settling")
    round_no = F.floor(F.col("batch") / batches_per_round)
    writes = load(spark, data_dir, "sink_writes").withColumn("round_no", round_no)
    feed(
        writes,
        F.col("round_no"),
        work_dir,
        partial(settling.start_settling, folder=work_dir, every=FAST_TRIGGER_SECONDS),
    )
    finalized = (
        settling.finalized_table(work_dir)
        .read(spark)
        .withColumn("status", F.lit("settled"))
    )
    late = (
        settling.late_writes_table(work_dir)
        .read(spark)
        .withColumn("status", F.lit("late"))
    )
    pending = settling.read_pending_readings(spark, work_dir).withColumn(
        "status", F.lit("open")
    )
    return finalized.unionByName(
        late.unionByName(pending), allowMissingColumns=True
    ).select(
        "seq",
        "id",
        "observed_at",
        "round_no",
        "temp_celsius",
        "status",
        "settled_round",
    )


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly temperature statistics directly from the topic, applying corrections."""
    work_dir = new_scratch_path(spark, "hourly_windows")
    messages = stream_table(spark, data_dir, "topic_messages")
    windows.start_hourly_temperatures(messages, work_dir).awaitTermination()
    return windows.hourly_table(work_dir).read(spark).drop("batch_id")


def stream_sliding_peak_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's peak wind speed over three-hour windows that slide by one hour."""
    work_dir = new_scratch_path(spark, "peak_wind")
    windows.start_peak_wind(
        stream_table(spark, data_dir, "sink_writes"), work_dir
    ).awaitTermination()
    return windows.peak_wind_table(work_dir).read(spark)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's readings into sessions of continuous reporting."""
    work_dir = new_scratch_path(spark, "sessions")
    sessions.start_sessions(
        stream_table(spark, data_dir, "sink_writes"), work_dir
    ).awaitTermination()
    return sessions.read_reporting_sessions(spark, work_dir)


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a station reports freezing temperatures and clear it after a confirmed thaw."""
    work_dir = new_scratch_path(spark, "frost_alerts")
    alerts.start_frost_alerts(
        stream_table(spark, data_dir, "sink_writes"), work_dir
    ).awaitTermination()
    return alerts.alert_table(work_dir).read(spark).drop("batch_id")


def stream_country_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a summary of current temperatures per country."""
    work_dir = new_scratch_path(spark, "country_board")
    writes = stream_table(spark, data_dir, "sink_writes")
    stations = load(spark, data_dir, "stations")
    board.start_country_board(writes, stations, work_dir).awaitTermination()
    return board.board_table(work_dir).read(spark)


def stream_answer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending lookup request to its station's next reading."""
    work_dir = new_scratch_path(spark, "answers")
    requests = stream_table(spark, data_dir, "weather_lookups")
    observations = stream_table(spark, data_dir, "observations")
    lookups.start_lookup_answers(requests, observations, work_dir).awaitTermination()
    return lookups.answer_table(work_dir).read(spark).drop("batch_id")
