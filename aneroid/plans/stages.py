"""Run each pipeline stage in isolation to inspect its output."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid import maintenance
from aneroid.functions import documents, labels, measures, noise, times
from aneroid.operators import history, ingest, perturb, summary
from aneroid.operators.readings import valid_readings
from aneroid.schema import FLAT_COLUMNS, MESSAGE_SCHEMA, STATION_KEY
from aneroid.session import new_scratch_path
from aneroid.sources import observations, responses
from aneroid.sources.datasets import load, stream_table, table_path
from aneroid.sources.topics import FolderTopic
from aneroid.streaming import consumer, dashboard
from aneroid.streaming.runner import Job, append_to_folder, for_each_batch, replay


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_responses(
        responses.scan_responses(spark, table_path(data_dir, "api_responses"))
    )


def _topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "topic_messages"))


def _load_flattened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.flatten_observation(
        ingest.parse_messages(_topic(data_dir).scan_messages(spark))
    )


def _load_observation_columns(
    spark: SparkSession, data_dir: str, *values: Column | str
) -> DataFrame:
    return load(spark, data_dir, "observations").select(*STATION_KEY, *values)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(load(spark, data_dir, "observations"))


def _count_conditions(flattened: DataFrame) -> DataFrame:
    return flattened.withColumn("n_conditions", F.array_size("weather")).drop("weather")


# Sources and sinks


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed responses with their main document fields, which are null if parsing fails."""
    flattened = ingest.flatten_observation(
        _load_parsed_responses(spark, data_dir), ["seq", "station_id", "fetched_at"]
    )
    return _count_conditions(flattened).select(
        "seq",
        "station_id",
        "fetched_at",
        "id",
        "name",
        "dt",
        "temp",
        "humidity",
        "cod",
        "n_conditions",
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete responses in one batch and return the flattened rows a consumer would read."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    topic.publish_messages(
        ingest.to_messages(_load_parsed_responses(spark, data_dir)).dropDuplicates(
            ["seq"]
        )
    )
    return ingest.parse_flat_conditions(topic.scan_messages(spark))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the beginning and return each message with a checksum of its payload."""
    workspace = new_scratch_path(spark, "messages")
    messages = _topic(data_dir).read_messages(spark)
    append_to_folder(
        messages, f"{workspace}/messages", f"{workspace}/progress"
    ).awaitTermination()
    received = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{workspace}/messages")
    return received.withColumn("value_md5", F.md5("value")).drop("value")


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed the table, rerun the idempotent create, and read the rows through the catalog."""
    workspace = new_scratch_path(spark, "namespace")
    table_name = f"{posixpath.basename(workspace)}.observations"
    table = observations.observation_table(f"{workspace}/observations", name=table_name)
    table.ensure_table(spark)
    maintenance.seed_table(table, load(spark, data_dir, "observations"))
    table.ensure_table(spark)
    return spark.table(table_name).select(*FLAT_COLUMNS)


def upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the write log into an empty keyed table, and return that table."""
    workspace = new_scratch_path(spark, "upserts")
    table = observations.observation_table(f"{workspace}/observations")
    writes = stream_table(spark, data_dir, "sink_writes")
    consumer.upsert_sink(writes, table, f"{workspace}/progress").awaitTermination()
    return table.read(spark)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observation table the way the dashboard does."""
    return observations.scan_table(spark, table_path(data_dir, "observations"))


# From responses to messages


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API calls whose responses are complete and can be published."""
    complete = ingest.filter_complete(_load_parsed_responses(spark, data_dir))
    return complete.select("seq", "station_id", "attempt", "fetched_at")


def stamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response's fetch time as its message timestamp."""
    return load(spark, data_dir, "api_responses").select(
        "seq", times.format_timestamp("fetched_at").alias("dt")
    )


def expand_icon_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every condition's icon, with the first icon of each response expanded to a URL."""
    conditions = F.posexplode(documents.expand_icon_url("document.weather")).alias(
        "pos", "condition"
    )
    return (
        _load_parsed_responses(spark, data_dir)
        .select("seq", conditions)
        .select("seq", "pos", "condition.icon")
    )


def encode_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode each parseable message's document, then parse and flatten the result."""
    parsed = ingest.parse_messages(_topic(data_dir).scan_messages(spark)).dropna(
        subset=["document"]
    )
    encoded = parsed.select(
        "seq", documents.encode_observation("document").alias("value")
    )
    return _count_conditions(ingest.flatten_observation(ingest.parse_messages(encoded)))


# From messages to flat rows


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's payload to text, returning null for invalid UTF-8."""
    return (
        _topic(data_dir)
        .scan_messages(spark)
        .select("seq", ingest.decode_value().alias("text"))
    )


def parse_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message is a single JSON object, and extract its key and temperature."""
    parsed = ingest.parse_messages(
        _topic(data_dir).scan_messages(spark), "id", "dt", "main"
    )
    well_formed = F.col("document").isNotNull().alias("well_formed")
    return parsed.select(
        "seq", well_formed, "document.id", "document.dt", "document.main.temp"
    )


def flatten_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's fields into columns and count its weather conditions."""
    return _count_conditions(_load_flattened_messages(spark, data_dir))


def explode_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into one row per weather condition."""
    return ingest.explode_conditions(_load_flattened_messages(spark, data_dir)).select(
        "seq", "pos", "condition.*"
    )


def project_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 30 flat columns for each message and condition."""
    return ingest.project_flat(
        ingest.explode_conditions(_load_flattened_messages(spark, data_dir))
    )


def kelvin_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored temperature from kelvin to Celsius."""
    return _load_observation_columns(
        spark, data_dir, "temp", measures.kelvin_to_celsius("temp").alias("celsius")
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the consumer streams to the table, before they are merged by key."""
    workspace = new_scratch_path(spark, "ingested")
    storable = ingest.filter_storable(
        ingest.parse_flat_conditions(_topic(data_dir).read_messages(spark)), STATION_KEY
    )
    append_to_folder(
        storable, f"{workspace}/rows", f"{workspace}/progress"
    ).awaitTermination()
    return spark.read.schema(storable.schema).parquet(f"{workspace}/rows")


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in several runs that share a checkpoint; return all written rows, uncompacted."""
    workspace = new_scratch_path(spark, "resumed")
    table = observations.observation_table(f"{workspace}/observations")

    def start_ingest(messages: DataFrame) -> Job:
        storable = ingest.filter_storable(
            ingest.parse_flat_conditions(messages), table.key
        )
        return for_each_batch(storable, table.upsert, f"{workspace}/progress")

    replay(
        _topic(data_dir).scan_messages(spark), "seq", f"{workspace}/topic", start_ingest
    )
    return table.writes.scan(spark).select("seq", "id", "dt", "temp_celsius")


# Deduplication and snapshots


def dedup_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the write log, keeping the last write for each key."""
    latest_writes = history.dedup_last_write(load(spark, data_dir, "sink_writes"))
    return latest_writes.select(
        *STATION_KEY, "seq", "pos", "weather_id", "temp_celsius"
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored history with all polled snapshots."""
    stored = load(spark, data_dir, "observations")
    polls = load(spark, data_dir, "table_polls")
    return history.union_snapshots(stored, polls)


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the polled rows, keeping each row's version from the earliest poll that contains it."""
    return history.dedup_first_seen(load(spark, data_dir, "table_polls"))


# Dashboard metrics and formatting


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored row's ``dt`` as a timestamp, returning null if it is invalid."""
    return _load_observation_columns(
        spark, data_dir, times.parse_time("dt").alias("observed_at")
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each stored temperature and wind speed to two decimal places."""
    rounded_columns = [
        measures.round_measures(name).alias(name)
        for name in ("temp_celsius", "wind_speed")
    ]
    return _load_observation_columns(spark, data_dir, *rounded_columns)


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperatures in chronological order."""
    return history.order_by_time(
        _load_readings(spark, data_dir).select("id", "observed_at", "temp_celsius")
    )


def average_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean temperature."""
    return summary.average_temperature(_load_readings(spark, data_dir))


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first and last observation time."""
    return summary.time_extent(_load_readings(spark, data_dir))


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of each station's latest reading."""
    return summary.latest_observation(_load_readings(spark, data_dir))


def series_with_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's chart series and its average from the polled snapshots only."""
    deduplicated = history.dedup_first_seen(load(spark, data_dir, "table_polls"))
    return summary.series_with_average(valid_readings(deduplicated))


def sun_clock_times(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Format each stored sunrise and sunset as a local time in ``zone``."""
    local_times = [
        times.format_local_time(f"sys_{name}", zone).alias(name)
        for name in ("sunrise", "sunset")
    ]
    return _load_observation_columns(spark, data_dir, *local_times)


def unit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored measure with its unit."""
    return _load_observation_columns(
        spark,
        data_dir,
        *[labels.format_with_unit(name).alias(name) for name in labels.UNITS],
    )


def average_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the chart label for each station's average temperature line."""
    averages = summary.average_temperature(_load_readings(spark, data_dir))
    return averages.select(
        "id", labels.format_average_label("avg_temp_celsius").alias("avg_label")
    )


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls over several runs and return the live summary's average and latest values."""
    workspace = new_scratch_path(spark, "summary")
    start_summary = partial(dashboard.stream_summary, folder=workspace, every=None)
    replay(
        load(spark, data_dir, "table_polls"),
        "poll",
        f"{workspace}/inbox",
        start_summary,
    )
    summaries = dashboard.summary_table(workspace).read(spark)
    return summaries.select("id", "n_obs", "last_dt", "avg_temp_celsius", "latest.*")


# Jitter


def cumulative_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random walk starting from each station's first Celsius temperature."""
    return perturb.cumulative_drift(_load_readings(spark, data_dir), "temp_celsius")


def perturb_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add noise to every stored wind speed, including each station's first reading."""
    noisy_wind_speed = noise.perturb_float(
        "wind_speed", perturb.WIND_SPEED_NOISE, identity=STATION_KEY
    )
    return _load_observation_columns(
        spark, data_dir, "wind_speed", noisy_wind_speed.alias("noisy_wind_speed")
    )


def perturb_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add noise to every stored humidity, including each station's first reading."""
    noisy_humidity = noise.perturb_int(
        "humidity", perturb.INTEGER_NOISE["humidity"], identity=STATION_KEY
    )
    return _load_observation_columns(
        spark, data_dir, "humidity", noisy_humidity.alias("noisy_humidity")
    )
