"""Deduplicate readings: last write wins in the table, first seen wins in a history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.operators.readings import valid_readings
from aneroid.schema import FLAT_COLUMNS, STATION_KEY


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key
    regardless of how many duplicates it reads.
    """
    rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dedup_last_write(
    writes: DataFrame, key_cols: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Deduplicate by highest ``seq``, then lowest ``pos``. Rows with a null key column are dropped."""
    order_by = [F.desc_nulls_last("seq"), *({"pos"} & set(writes.columns))]
    return first_per_key(writes.dropna(subset=list(key_cols)), key_cols, order_by)


def dedup_first_seen(
    polls: DataFrame, key_cols: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Keep the row with the lowest ``poll`` for each key. A null ``poll`` sorts first."""
    return first_per_key(polls, key_cols, [F.asc_nulls_first("poll")])


def union_snapshots(history: DataFrame, polls: DataFrame) -> DataFrame:
    """Union both inputs by column name. Rows from ``history`` get a null ``poll``."""
    return history.unionByName(polls, allowMissingColumns=True)


def merge_polls(history: DataFrame, polls: DataFrame) -> DataFrame:
    """Merge polls into the history, keeping each reading as first seen, with its ``first_poll``.

    The history is already unique by key, so only its key columns are shuffled.
    """
    new_readings = dedup_first_seen(polls).join(history, list(STATION_KEY), "left_anti")
    merged_df = valid_readings(union_snapshots(history, new_readings))
    return merged_df.select(*FLAT_COLUMNS, F.col("poll").alias("first_poll"))


def order_by_time(history: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Sort each series chronologically. Range partitioning spreads a long series across tasks."""
    return history.orderBy(*by, "observed_at")
