"""The observation table, written by the consumer and read by the dashboard."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions.times import calendar_date, parse_time
from aneroid.schema import (
    FLAT_COLUMNS,
    LONG,
    OBSERVATION_SCHEMA,
    STATION_KEY,
    build_struct,
)
from aneroid.sources import folders
from aneroid.sources.cassandra import CassandraTable
from aneroid.sources.tables import KeyedTable

logger = logging.getLogger(__name__)

ObservationTable = KeyedTable | CassandraTable

STORED_OBSERVATION_SCHEMA = build_struct(OBSERVATION_SCHEMA, seq=LONG)
# Sized for about 1 GB per day. SQL queries that group by station run one task per bucket.
DEFAULT_BUCKETS = 8
_CASSANDRA_SCHEME = "cassandra://"


class TableReadError(RuntimeError):
    """Raised when data exists at a location but cannot be read as observations."""


def observation_table(
    path: str,
    key: Sequence[str] = STATION_KEY,
    name: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> KeyedTable:
    """Return the keyed Parquet table at ``path``, deduplicated by highest ``seq``, then lowest ``pos``."""
    return KeyedTable(
        path,
        STORED_OBSERVATION_SCHEMA,
        key,
        "seq",
        time="dt",
        tiebreak="pos",
        buckets=buckets,
        name=name,
    )


def open_table(
    location: str,
    key: Sequence[str] = STATION_KEY,
    name: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> ObservationTable:
    """Open a table from a ``cassandra://catalog.keyspace.table`` URI or a directory path."""
    if location.startswith(_CASSANDRA_SCHEME):
        return CassandraTable(location.removeprefix(_CASSANDRA_SCHEME), key)
    return observation_table(location, key, name, buckets)


def _read_parquet_export(spark: SparkSession, location: str) -> DataFrame:
    if not (
        folders.is_file(spark, location) or folders.exists(spark, f"{location}/[^_.]*")
    ):
        logger.warning("nothing is stored at %s yet", location)
        return folders.empty_df(spark, OBSERVATION_SCHEMA)
    if missing_columns := set(FLAT_COLUMNS) - set(spark.read.parquet(location).columns):
        raise TableReadError(
            f"the table at {location} lacks {', '.join(sorted(missing_columns))}"
        )
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(location)


def scan_table(
    spark: SparkSession,
    location: str,
    key: Sequence[str] = STATION_KEY,
    *,
    since: str | None = None,
    until: str | None = None,
    stations: Collection[int] | None = None,
    with_date: bool = False,
) -> DataFrame:
    """Read the 30 flattened columns from a consumer-written table or a plain Parquet export.

    ``since`` (inclusive) and ``until`` (exclusive) are UTC dates, or timestamps in the format of
    ``dt``. A keyed table's partitions outside that range are not listed. The ``stations`` filter,
    like any downstream filter on ``id`` or ``dt``, is pushed down to Parquet statistics and bloom
    filters. ``with_date`` adds ``obs_date`` (the UTC date of ``dt``, or null), and downstream
    filters on that column prune a keyed table's partitions.

    Returns an empty DataFrame if no data has been written yet. Raises ``TableReadError`` if the
    table is unreadable, so an outage is never mistaken for an empty table.
    """
    table = open_table(location, key)
    try:
        if isinstance(table, CassandraTable):
            df = table.read(spark)
        elif folders.exists(spark, f"{location}/{{writes,compacted_*}}"):
            df = table.read_between(spark, since and since[:10], until and until[:10])
        else:
            df = _read_parquet_export(spark, location)
    except (PySparkException, Py4JJavaError) as error:
        raise TableReadError(f"cannot read the table at {location}") from error
    if since or until:
        df = df.where(parse_time("dt").isNotNull())
    if since:
        df = df.where(F.col("dt") >= since)
    if until:
        df = df.where(F.col("dt") < until)
    if stations is not None:
        df = df.where(F.col("id").isin(*stations))
    if not with_date:
        return df.select(*FLAT_COLUMNS)
    date_col = (
        F.col("obs_date")
        if "obs_date" in df.columns
        else calendar_date(parse_time("dt"))
    )
    return df.select(*FLAT_COLUMNS, date_col.alias("obs_date"))
