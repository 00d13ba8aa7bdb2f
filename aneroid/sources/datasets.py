"""Read tables from a data directory, where each is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aneroid import schema
from aneroid.sources.folders import stream_files

TABLES = {
    "stations": schema.STATION_SCHEMA,
    "api_responses": schema.RESPONSE_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "sink_writes": schema.WRITE_SCHEMA,
    "observations": schema.OBSERVATION_SCHEMA,
    "table_polls": schema.POLL_SCHEMA,
    "weather_lookups": schema.LOOKUP_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a stream, without copying its files."""
    return stream_files(spark, table_path(data_dir, table_name), TABLES[table_name])
