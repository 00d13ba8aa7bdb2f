"""Publish landed API responses as topic messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.operators.ingest import call_outcome, message_value, parse_responses
from aneroid.schema import RESPONSE_SCHEMA, TEXT, build_struct
from aneroid.session import cached
from aneroid.sources.batches import drain
from aneroid.sources.tables import KeyedTable
from aneroid.sources.topics import Topic
from aneroid.streaming.runner import Job, for_each_batch

logger = logging.getLogger(__name__)


def call_log_table(folder: str) -> KeyedTable:
    """Return the table of processed API calls and their outcomes. Skipped calls retain their body."""
    return KeyedTable(
        f"{folder}/calls",
        build_struct(RESPONSE_SCHEMA, outcome=TEXT),
        ["seq"],
        "seq",
        time="fetched_at",
    )


def _with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and, for complete responses, replace the body with the message ``value``."""
    is_complete = F.col("outcome") == "complete"
    return (
        parse_responses(responses)
        .withColumn("outcome", call_outcome())
        .withColumn("value", F.when(is_complete, message_value()))
        .withColumn("body", F.when(~is_complete, F.col("body")))
        .drop("document")
    )


def start_publisher(
    responses: DataFrame, topic: Topic, folder: str, every: float | None = None
) -> Job:
    """Start a job that publishes each complete response with its fetch time and icon link.

    Other responses never fail the job: they are counted and recorded in the call log. Responses are
    deduplicated in the state store with no time limit. Calls are logged after publishing, so
    delivery is at-least-once: a failure in between duplicates a message rather than losing it.
    """
    topic.ensure_topic(responses.sparkSession)
    call_log = call_log_table(folder)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if call_log.holds(batch.sparkSession, batch_id):
            drain(batch)
            return
        with cached(_with_outcome(batch)) as calls:
            topic.publish_messages(calls.where(F.col("outcome") == "complete"))
            outcome_counts = dict(calls.groupBy("outcome").count().collect())
            call_log.upsert(calls.drop("value").hint("rebalance"), batch_id)
        n_published = outcome_counts.pop("complete", 0)
        logger.info(
            "batch %d: published %d, skipped %s",
            batch_id,
            n_published,
            outcome_counts or 0,
        )

    return for_each_batch(
        responses.dropDuplicates(["seq"]),
        publish_batch,
        f"{folder}/progress",
        every,
        compacts=[call_log],
    )
