"""End-to-end runs of the publisher, the consumer and table maintenance."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid import maintenance
from aneroid.functions.times import calendar_date
from aneroid.operators.ingest import flatten_observation, parse_messages
from aneroid.operators.readings import valid_readings
from aneroid.operators.summary import summarise
from aneroid.schema import FLAT_COLUMNS, SINGLE_CITY_KEY, STATION_KEY
from aneroid.session import new_scratch_path
from aneroid.sources.datasets import load, stream_table, table_path
from aneroid.sources.folders import stream_files
from aneroid.sources.observations import observation_table, scan_table
from aneroid.sources.responses import stream_responses
from aneroid.sources.tables import KeyedTable
from aneroid.sources.topics import FolderTopic
from aneroid.streaming.consumer import (
    publish_and_ingest,
    read_condition_log,
    start_condition_log,
    start_consumer,
    upsert_sink,
)
from aneroid.streaming.dead_letters import (
    dead_letter_table,
    redrive,
    read_pending_dead_letters,
)
from aneroid.streaming.ingest_log import COUNT_COLUMNS
from aneroid.streaming.publisher import start_publisher
from aneroid.streaming.recovery import logged_restart, stop_and_resume


def _named_table(workspace: str, key: tuple[str, ...] = STATION_KEY) -> KeyedTable:
    """Return a table in a per-workspace namespace, to avoid catalog name collisions between runs."""
    table_name = f"{posixpath.basename(workspace)}.observations"
    return observation_table(f"{workspace}/observations", key, table_name)


def _ingest(spark: SparkSession, data_dir: str, key: tuple[str, ...]) -> DataFrame:
    workspace = new_scratch_path(spark, "ingest")
    table = _named_table(workspace, key)
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    start_consumer(spark, topic, table, f"{workspace}/progress").awaitTermination()
    return table.read(spark)


def _ingest_with_dead_letters(
    spark: SparkSession, data_dir: str
) -> tuple[KeyedTable, str]:
    workspace = new_scratch_path(spark, "dead_letters")
    table = observation_table(f"{workspace}/observations")
    dead_letter_path = f"{workspace}/letters"
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    start_consumer(
        spark, topic, table, f"{workspace}/progress", dead_letters=dead_letter_path
    ).awaitTermination()
    return table, dead_letter_path


def _load_and_upsert(spark: SparkSession, data_dir: str, table: KeyedTable) -> None:
    table.ensure_table(spark)
    maintenance.seed_table(table, load(spark, data_dir, "observations"))
    upsert_sink(
        stream_table(spark, data_dir, "sink_writes"), table, f"{table.path}_progress"
    ).awaitTermination()


def publish_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete responses to a topic and return the messages read back from it."""
    workspace = new_scratch_path(spark, "publish")
    topic = FolderTopic(f"{workspace}/topic")
    responses = stream_responses(spark, table_path(data_dir, "api_responses"))
    start_publisher(responses, topic, f"{workspace}/publisher").awaitTermination()
    return flatten_observation(parse_messages(topic.scan_messages(spark))).select(
        "seq",
        "id",
        "name",
        "dt",
        F.size("weather").alias("n_conditions"),
        F.get("weather", 0).icon.alias("first_icon"),
        F.get("weather", 1).icon.alias("second_icon"),
        "temp",
        "humidity",
        "pressure",
        "wind_speed",
        "wind_deg",
        "clouds_all",
        "visibility",
    )


def ingest_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty keyed table, and return that table."""
    return _ingest(spark, data_dir, STATION_KEY).select(*FLAT_COLUMNS)


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer and return its dead letters, each with its rejection reason and payload hash."""
    dead_letters = read_pending_dead_letters(
        spark, _ingest_with_dead_letters(spark, data_dir)[1]
    )
    digest = F.sha2("value", 256).alias("value_sha256")
    return dead_letters.select(
        "seq", "topic_partition", "topic_offset", "reason", digest
    )


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, redrive dead letters that have no weather condition, and return the table."""
    table, dead_letter_path = _ingest_with_dead_letters(spark, data_dir)
    redrive(spark, dead_letter_path, table, conditionless=True)
    recovered = (
        dead_letter_table(dead_letter_path)
        .read(spark)
        .where("recovered")
        .select("seq", "recovered")
        .distinct()
    )
    observations = (
        table.read(spark).join(recovered, "seq", "left").fillna({"recovered": False})
    )
    return observations.select(
        "id", "dt", "seq", "weather_id", "temp", "humidity", "pressure", "recovered"
    )


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-04-08 06:00:00"
) -> DataFrame:
    """Stop and restart the consumer mid-topic; return each stored row with the run that first ingested it."""
    messages = load(spark, data_dir, "topic_messages")
    observations = stop_and_resume(
        messages, stop_at, new_scratch_path(spark, "recovery")
    )
    return observations.select(
        "id", "dt", "seq", "run_no", "weather_id", "humidity", "temp_celsius"
    )


def ingest_progress_log(
    spark: SparkSession, data_dir: str, restart_on: str = "2024-04-09"
) -> DataFrame:
    """Consume daily batches across a restart; return each batch's counts, replay status and offset lag."""
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    progress_log = logged_restart(
        spark, topic, restart_on, new_scratch_path(spark, "logged_ingest")
    )
    batch_date = calendar_date("first_received_at").alias("batch_date")
    return progress_log.where(F.col("n_messages") > 0).select(
        "run_no", batch_date, "replayed", *COUNT_COLUMNS, "offset_lag"
    )


def backfill_table_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of the stored table and return each row with its merge action."""
    table = observation_table(f"{new_scratch_path(spark, 'backfill')}/observations")
    maintenance.seed_table(table, load(spark, data_dir, "observations"))
    merge_actions = maintenance.backfill(table, load(spark, data_dir, "topic_messages"))
    merged = table.read(spark)
    # Only rows from the topic have a seq, so most of the table can skip the join.
    unchanged = merged.where(F.col("seq").isNull()).withColumn(
        "merge_action", F.lit("kept")
    )
    upserted = merged.where(F.col("seq").isNotNull()).join(
        merge_actions, list(STATION_KEY)
    )
    return unchanged.unionByName(upserted).select(*FLAT_COLUMNS, "merge_action")


def single_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the whole topic as one city: key the table by timestamp only and summarise it."""
    readings = valid_readings(_ingest(spark, data_dir, SINGLE_CITY_KEY))
    return summarise(readings, by=(), latest={"latest_id": "id"}).select(
        "n_obs",
        "first_dt",
        "last_dt",
        "avg_temp_celsius",
        "latest_id",
        "latest_temp_celsius",
    )


def responses_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed responses, ingest them and summarise the table per station."""
    workspace = new_scratch_path(spark, "end_to_end")
    table = _named_table(workspace)
    responses = stream_responses(spark, table_path(data_dir, "api_responses"))
    publish_and_ingest(responses, FolderTopic(f"{workspace}/topic"), table, workspace)
    return summarise(
        valid_readings(table.read(spark)), latest={"latest_icon": "weather_icon"}
    ).select(
        "id",
        "n_obs",
        "first_dt",
        "last_dt",
        "avg_temp_celsius",
        "latest_temp_celsius",
        "latest_icon",
    )


def stream_flat_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic into one row per weather condition, including secondary conditions."""
    workspace = new_scratch_path(spark, "conditions")
    start_condition_log(
        stream_table(spark, data_dir, "topic_messages"), workspace
    ).awaitTermination()
    return read_condition_log(spark, workspace)


def compact_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log into a stored table with one row per key."""
    writes = load(spark, data_dir, "sink_writes")
    return maintenance.compact_writes(writes, new_scratch_path(spark, "compacted"))


def compact_table_in_place(
    spark: SparkSession, data_dir: str, pause_at: int = 48
) -> DataFrame:
    """Stream the write log into a seeded table in two runs, compacting the table after each."""
    workspace = new_scratch_path(spark, "in_place")
    writes = load(spark, data_dir, "sink_writes")
    table = observation_table(f"{workspace}/observations")
    maintenance.seed_table(table, load(spark, data_dir, "observations"))
    for batch_filter in (F.col("batch") < pause_at, F.col("batch") >= pause_at):
        writes.where(batch_filter).write.mode("append").parquet(f"{workspace}/inbox")
        input_stream = stream_files(spark, f"{workspace}/inbox", writes.schema)
        upsert_sink(input_stream, table, f"{workspace}/progress").awaitTermination()
        table.compact(spark)
        table.drop_replaced(spark)
    return table.read(spark)


def scan_recent_readings(
    spark: SparkSession, data_dir: str, since: str = "2024-04-01"
) -> DataFrame:
    """Seed the keyed table, apply the upserts, then scan from ``since`` using date partition pruning."""
    table = observation_table(f"{new_scratch_path(spark, 'recent')}/observations")
    _load_and_upsert(spark, data_dir, table)
    return scan_table(spark, table.path, since=since)


def stations_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and days per station in SQL. The compacted table's bucketing avoids a shuffle."""
    table = _named_table(new_scratch_path(spark, "bucketed"))
    _load_and_upsert(spark, data_dir, table)
    table.compact(spark)
    return spark.sql(
        f"""SELECT id, count(*) AS n_rows, count(seq) AS n_written, count(DISTINCT obs_date) AS n_days,
            min(obs_date) AS first_date, max(obs_date) AS last_date
        FROM {table.name} GROUP BY id"""
    )


def archive_old_observations(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-06 00:00:00"
) -> DataFrame:
    """Archive rows before ``cutoff`` by date and return a manifest covering all archived and live rows."""
    workspace = new_scratch_path(spark, "archive")
    maintenance.archive_before(load(spark, data_dir, "observations"), cutoff, workspace)
    return maintenance.archive_manifest(spark, workspace)


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup, then refresh it from the write log."""
    rollup_path = new_scratch_path(spark, "daily_rollup")
    observations = load(spark, data_dir, "observations")
    maintenance.build_daily_rollup(observations, rollup_path)
    maintenance.refresh_daily_rollup(
        observations, load(spark, data_dir, "sink_writes"), rollup_path
    )
    return maintenance.read_daily_rollup(spark, rollup_path)
