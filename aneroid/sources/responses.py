"""Readers for weather API responses landed as files by a poller.

Each row is one API call: ``seq``, ``station_id``, ``attempt``, ``fetched_at`` and the raw ``body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aneroid.schema import RESPONSE_SCHEMA
from aneroid.sources.folders import stream_files


def scan_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all responses landed so far from Parquet or JSON Lines files."""
    return spark.read.schema(RESPONSE_SCHEMA).format(file_format).load(path)


def stream_responses(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream responses as their files land."""
    return stream_files(spark, path, RESPONSE_SCHEMA, file_format, max_files_per_batch)
