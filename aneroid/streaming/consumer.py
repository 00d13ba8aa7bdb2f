"""Consume topic messages and upsert them into the keyed observation table."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aneroid.operators.ingest import (
    flatten_parsed_conditions,
    parse_flat_conditions,
    message_error_reason,
    parse_messages,
    filter_storable,
)
from aneroid.schema import INT, LONG, OBSERVATION_SCHEMA, build_struct
from aneroid.session import cached
from aneroid.sources.observations import ObservationTable
from aneroid.sources.tables import KeyedTable
from aneroid.sources.topics import Topic
from aneroid.streaming.dead_letters import (
    is_dropped,
    dead_letter_table,
    to_dead_letters,
)
from aneroid.streaming.ingest_log import LoggedRun, message_counts
from aneroid.streaming.publisher import start_publisher
from aneroid.streaming.runner import Job, append_to_folder, for_each_batch


def _compactable_tables(*tables: ObservationTable | None) -> list[KeyedTable]:
    return [table for table in tables if isinstance(table, KeyedTable)]


def upsert_sink(
    conditions: DataFrame,
    table: ObservationTable,
    progress: str,
    every: float | None = None,
    compact_after: int | None = None,
) -> Job:
    """Upsert a stream of flattened rows into the table, creating it if it does not exist.

    The table exposes each message's first condition, and rows with a null key are skipped. Replaying
    a batch after a failure is idempotent. A Parquet table is compacted in place whenever
    ``compact_after`` uncompacted batches have accumulated, counted across runs.
    """
    table.ensure_table(conditions.sparkSession)
    has_pos_tiebreak = isinstance(table, KeyedTable) and table.tiebreak == "pos"
    valid_df = (
        conditions.dropna(subset=list(table.key))
        if has_pos_tiebreak
        else filter_storable(conditions, table.key)
    )
    return for_each_batch(
        valid_df,
        table.upsert,
        progress,
        every,
        "append",
        _compactable_tables(table),
        compact_after,
    )


def consume(
    messages: DataFrame,
    table: ObservationTable,
    progress: str,
    every: float | None = None,
    compact_after: int | None = None,
    run: LoggedRun | None = None,
    dlq_table: KeyedTable | None = None,
) -> Job:
    """Upsert a stream of messages, counting each batch's dropped messages in the same pass.

    Counts are written to the ingest log of ``run`` if given, and otherwise reported in the query progress
    as the observed metrics ``messages``. Dropped messages are written to the dead-letter table
    ``dlq_table``, if given.
    """
    validated_df = parse_messages(messages).withColumn(
        "fault", message_error_reason(table.key)
    )
    if dlq_table is None:
        validated_df = validated_df.drop("value")
    else:
        validated_df = validated_df.withColumn(
            "value", F.when(is_dropped(), F.col("value"))
        )
    if run is None:
        validated_df = validated_df.observe("messages", *message_counts())
    if run is None and dlq_table is None:
        return upsert_sink(
            flatten_parsed_conditions(validated_df).where("pos = 0"),
            table,
            progress,
            every,
            compact_after,
        )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            nullcontext(batch_df) if dlq_table is None else cached(batch_df)
        ) as parsed_df:
            if dlq_table is not None:
                dlq_table.upsert(to_dead_letters(parsed_df), batch_id)
            if run is None:
                table.upsert(
                    filter_storable(flatten_parsed_conditions(parsed_df), table.key),
                    batch_id,
                )
            else:
                run.ingest(parsed_df, table, batch_id)

    table.ensure_table(messages.sparkSession)
    tables_to_compact = _compactable_tables(table, dlq_table, run and run.table)
    return for_each_batch(
        validated_df,
        ingest_batch,
        progress,
        every,
        "append",
        tables_to_compact,
        compact_after,
        run and run.recorder,
    )


def start_consumer(
    spark: SparkSession,
    topic: Topic,
    table: ObservationTable,
    progress: str,
    every: float | None = None,
    compact_after: int | None = None,
    log: str | None = None,
    dead_letters: str | None = None,
) -> Job:
    """Ingest the topic from the earliest offset, or resume from the checkpoint in ``progress``.

    The job is stateless and has no watermark, so late messages are always stored. If a ``log`` folder
    is given, each batch's drop counts, replay status and offset lag are recorded there. If a
    ``dead_letters`` folder is given, dropped messages are stored there.
    """
    run = None if log is None else LoggedRun(spark, topic, log)
    dlq_table = None if dead_letters is None else dead_letter_table(dead_letters)
    return consume(
        topic.read_messages(spark),
        table,
        progress,
        every,
        compact_after,
        run,
        dlq_table,
    )


def start_condition_log(
    messages: DataFrame, folder: str, every: float | None = None
) -> StreamingQuery:
    """Append one flattened row per message and condition to ``<folder>/conditions``, without deduplication."""
    conditions = parse_flat_conditions(messages)
    return append_to_folder(
        conditions, f"{folder}/conditions", f"{folder}/progress", every
    )


def read_condition_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows that ``start_condition_log`` has appended so far."""
    schema = build_struct(build_struct(seq=LONG, pos=INT), OBSERVATION_SCHEMA)
    return spark.read.schema(schema).parquet(f"{folder}/conditions")


def publish_and_ingest(
    responses: DataFrame, topic: Topic, table: ObservationTable, folder: str
) -> None:
    """Publish the available responses, then ingest them. Reruns process only new data."""
    start_publisher(responses, topic, f"{folder}/publisher").awaitTermination()
    start_consumer(
        responses.sparkSession, topic, table, f"{folder}/consumer"
    ).awaitTermination()
