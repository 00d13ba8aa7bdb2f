"""Match a stream of lookup requests to each station's next reading with a forward as-of join.

A stream-stream join would pair every request with every reading in the following hour and keep
both sides in memory indefinitely. Instead, both sides are stored and compacted in hourly partitions,
and each batch processes only its own requests and those that its readings could match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.times import HOUR, period_number
from aneroid.operators.joins import as_of_join
from aneroid.operators.readings import valid_readings
from aneroid.schema import (
    FLOAT,
    LONG,
    LOOKUP_SCHEMA,
    TEXT,
    TIMESTAMP,
    select_fields,
    build_struct,
)
from aneroid.session import cached
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.runner import Job, for_each_batch

_REQUEST_SCHEMA = select_fields(LOOKUP_SCHEMA, "lookup_id", "station_id", "wanted_at")
_ANSWER_SCHEMA = build_struct(
    observed_at=TIMESTAMP, temp_celsius=FLOAT, weather_main=TEXT
)
_READING_SCHEMA = build_struct(build_struct(id=LONG), _ANSWER_SCHEMA)


def answer_table(folder: str) -> KeyedTable:
    """Return the table of requests and their best matches so far. Unmatched requests have null answers."""
    schema = build_struct(_REQUEST_SCHEMA, _ANSWER_SCHEMA, batch_id=LONG)
    return KeyedTable(
        f"{folder}/answers",
        schema,
        ["lookup_id"],
        "batch_id",
        time="wanted_at",
        hourly=True,
    )


def _find_candidate_requests(
    requests: DataFrame, new_readings: DataFrame, wait: int
) -> DataFrame:
    """Return requests in the same ``wait`` period as a new reading from their station, or in the preceding one."""
    period = period_number("observed_at", wait)
    periods = new_readings.select(
        F.col("id").alias("station_id"),
        F.explode(F.array(period - 1, period)).alias("period"),
    )
    return (
        requests.withColumn("period", period_number("wanted_at", wait))
        .join(periods.distinct(), ["station_id", "period"], "left_semi")
        .select(*_REQUEST_SCHEMA.names)
    )


def start_lookup_answers(
    lookups: DataFrame,
    observations: DataFrame,
    folder: str,
    every: float | None = None,
    wait: int = HOUR,
) -> Job:
    """Match each request to the first reading at most ``wait`` seconds after its ``wanted_at``.

    Either side may arrive first or late; a closer match replaces the stored answer.
    """
    answers = answer_table(folder)
    schema = build_struct(_READING_SCHEMA, batch_id=LONG)
    key = ["id", "observed_at"]
    readings_table = KeyedTable(
        f"{folder}/readings", schema, key, "batch_id", time="observed_at", hourly=True
    )
    combined_df = lookups.select(*_REQUEST_SCHEMA.names).unionByName(
        valid_readings(observations).select(*_READING_SCHEMA.names),
        allowMissingColumns=True,
    )

    def update_answers(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("batch_id", F.lit(batch_id))) as cached_df:
            new_readings = cached_df.where(F.col("observed_at").isNotNull())
            readings_table.upsert(new_readings, batch_id)
            candidate_requests = _find_candidate_requests(
                answers.read_near(new_readings, "observed_at", back=wait),
                new_readings,
                wait,
            )
            new_requests = cached_df.where(F.col("observed_at").isNull()).select(
                *_REQUEST_SCHEMA.names
            )
            with cached(new_requests.unionByName(candidate_requests)) as requests:
                candidate_readings = readings_table.read_near(
                    requests, "wanted_at", ahead=wait + 1
                ).drop("batch_id")
                joined_df = as_of_join(requests, candidate_readings, wait, forward=True)
                answers.upsert(
                    joined_df.withColumn("batch_id", F.lit(batch_id)), batch_id
                )

    return for_each_batch(
        combined_df,
        update_answers,
        f"{folder}/progress",
        every,
        compacts=[readings_table, answers],
    )
