"""Recovery scenarios: fail the consumer between write and commit, restart it and return the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions.times import DAY, HOUR, period_number, add_seconds, utc_time
from aneroid.operators.ingest import parse_flat_conditions
from aneroid.schema import INT, MESSAGE_SCHEMA, STATION_KEY, build_struct
from aneroid.sources.batches import BatchLog
from aneroid.sources.observations import (
    STORED_OBSERVATION_SCHEMA,
    ObservationTable,
    observation_table,
)
from aneroid.sources.tables import KeyedTable
from aneroid.sources.topics import FolderTopic
from aneroid.streaming.consumer import consume, upsert_sink
from aneroid.streaming.ingest_log import LoggedRun, read_log
from aneroid.streaming.runner import FAST_TRIGGER_SECONDS, Job, iter_ordered_batches

_INJECTED_FAILURE_MESSAGE = (
    "planned stop between writing a batch and saving its progress"
)


@dataclass(frozen=True)
class _FailAfterWriteTable(KeyedTable):
    def upsert(
        self, df: DataFrame, batch_id: int | None = None, writer: str | None = None
    ) -> None:
        super().upsert(df, batch_id, writer)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


class _FaultInjectingRun(LoggedRun):
    stops_after_next_batch = False

    def ingest(
        self, messages: DataFrame, table: ObservationTable, batch_id: int
    ) -> None:
        super().ingest(messages, table, batch_id)
        if self.stops_after_next_batch:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


@contextmanager
def _suppress_injected_failure() -> Iterator[None]:
    try:
        yield
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise


def stop_and_resume(messages: DataFrame, stop_at: str, folder: str) -> DataFrame:
    """Ingest ``messages`` in two runs, and return the table with the ``run_no`` of each row.

    Run 1 processes the messages received before ``stop_at``. Its last batch, the final hour, is
    written but not committed to the checkpoint. Run 2 therefore replays that batch and then
    processes the remaining messages, without rereading the earlier ones.
    """
    spark = messages.sparkSession
    topic = FolderTopic(f"{folder}/topic")
    topic.ensure_topic(spark)
    flattened = parse_flat_conditions(topic.read_messages(spark))

    def build_table(table_factory: Callable[..., KeyedTable]) -> KeyedTable:
        schema = build_struct(STORED_OBSERVATION_SCHEMA, run_no=INT)
        return table_factory(
            f"{folder}/table",
            schema,
            STATION_KEY,
            version="seq",
            time="dt",
            tiebreak="run_no",
        )

    def start_run(run_no: int, new_messages: DataFrame, table: KeyedTable) -> Job:
        new_messages.write.mode("append").parquet(topic.path)
        return upsert_sink(
            flattened.withColumn("run_no", F.lit(run_no)), table, f"{folder}/progress"
        )

    before_stop = F.col("received_at") < utc_time(stop_at)
    before_final_hour = F.col("received_at") < add_seconds(utc_time(stop_at), -HOUR)
    table = build_table(KeyedTable)
    start_run(1, messages.where(before_final_hour), table).awaitTermination()
    with _suppress_injected_failure():
        start_run(
            1,
            messages.where(before_stop & ~before_final_hour),
            build_table(_FailAfterWriteTable),
        ).awaitTermination()
    start_run(2, messages.where(~before_stop), table).awaitTermination()
    return table.read(spark)


def logged_restart(
    spark: SparkSession,
    topic: FolderTopic,
    restart_date: str,
    folder: str,
    compact_after: int = 3,
) -> DataFrame:
    """Ingest a stored topic in daily batches across two runs, and return the ingest log.

    Run 1 processes the messages received before ``restart_date``, and fails after writing and
    logging its last batch. Run 2 replays that batch and then processes the remaining days. The runs
    share only ``<folder>/table``, the checkpoint and the log.
    """
    input_log = BatchLog(f"{folder}/inbox", MESSAGE_SCHEMA)
    batches_by_day = dict(
        iter_ordered_batches(
            topic.scan_messages(spark),
            period_number("received_at", DAY),
            f"{folder}/days",
        )
    )
    restart_day = (date.fromisoformat(restart_date) - date(1970, 1, 1)).days
    for run_no in (1, 2):
        run_days = [
            day for day in batches_by_day if (day < restart_day) == (run_no == 1)
        ]
        run = _FaultInjectingRun(spark, topic, f"{folder}/log", run_no)
        table = observation_table(f"{folder}/table")
        job = consume(
            input_log.follow(spark),
            table,
            f"{folder}/progress",
            FAST_TRIGGER_SECONDS,
            compact_after,
            run,
        )
        with _suppress_injected_failure(), job:
            job.processAllAvailable()
            for day in run_days:
                run.stops_after_next_batch = run_no == 1 and day == run_days[-1]
                input_log.append(batches_by_day[day])
                job.processAllAvailable()
    return read_log(spark, f"{folder}/log")
