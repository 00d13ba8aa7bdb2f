"""The consumer's ingest log: drop counts, replay status and offset lag for each batch.

Counts are collected with ``DataFrame.observe`` while the batch is written, which avoids a second
pass. The log row is written before the batch is committed to the checkpoint. If a run fails in
between, the batch is already logged, and the next run logs it again as ``replayed``.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from aneroid.operators.ingest import (
    DROP_REASONS,
    flatten_parsed_conditions,
    filter_storable,
)
from aneroid.schema import BOOLEAN, INT, LONG, TEXT, TIMESTAMP, build_struct
from aneroid.sources.folders import single_row_df
from aneroid.sources.observations import ObservationTable
from aneroid.sources.tables import KeyedTable
from aneroid.sources.topics import Topic
from aneroid.streaming.progress import ProgressRecorder, progress_table

logger = logging.getLogger(__name__)

COUNT_COLUMNS = (
    "n_messages",
    *(f"n_{reason}" for reason in DROP_REASONS),
    "n_accepted",
    "n_bad_time",
)
_OFFSETS_TYPE = MapType(INT, LONG)
_BATCH_SCHEMA = build_struct(
    build_struct(
        run_no=INT, run_id=TEXT, batch_id=LONG, logged_at=TIMESTAMP, replayed=BOOLEAN
    ),
    build_struct(first_received_at=TIMESTAMP, last_received_at=TIMESTAMP),
    build_struct(**dict.fromkeys(COUNT_COLUMNS, LONG)),
    offset_lag=LONG,
    read_offsets=_OFFSETS_TYPE,
    end_offsets=_OFFSETS_TYPE,
)
# Maximum expected delay between a topic file being written and becoming visible.
_LANDING_GRACE_PERIOD = timedelta(minutes=10)


def message_counts() -> list[Column]:
    """Return the ``COUNT_COLUMNS`` aggregates for messages with a ``fault`` column.

    Messages with an invalid timestamp also count as accepted.
    """
    error_reason = F.nvl("fault", F.lit(""))
    predicates = [
        F.lit(True),
        *(error_reason == name for name in DROP_REASONS),
        ~error_reason.isin(*DROP_REASONS),
        error_reason == "bad_time",
    ]
    return [
        F.count_if(predicate).alias(name)
        for predicate, name in zip(predicates, COUNT_COLUMNS)
    ]


def _batch_table(path: str) -> KeyedTable:
    return KeyedTable(
        f"{path}/batches",
        _BATCH_SCHEMA,
        ["run_id", "batch_id"],
        "batch_id",
        time="logged_at",
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the ingest log, one row per run and batch. ``seconds`` is null if the batch's progress was never saved."""
    progress_df = progress_table(f"{path}/progress").read(spark)
    progress_metrics = progress_df.select(
        "run_id", "batch_id", "seconds", F.col("offset_lag").alias("broker_lag")
    )
    batches = (
        _batch_table(path)
        .read(spark)
        .join(progress_metrics, ["run_id", "batch_id"], "left")
    )
    return batches.select(
        *(
            "run_no",
            "batch_id",
            "replayed",
            "first_received_at",
            "last_received_at",
            *COUNT_COLUMNS,
        ),
        F.nvl("broker_lag", "offset_lag").alias("offset_lag"),
        "seconds",
    )


class LoggedRun:
    """A single consumer run that appends to the ingest log at ``path``.

    Runs are numbered from 1 unless a scheduler supplies ``run_no``. Each log is tied to one checkpoint folder.
    """

    def __init__(
        self, spark: SparkSession, topic: Topic, path: str, run_no: int | None = None
    ) -> None:
        self.table = _batch_table(path)
        self.recorder = ProgressRecorder(spark, f"{path}/progress")
        self._topic = topic
        log_df = self.table.read(spark).withColumn(
            "logged_at", F.unix_seconds("logged_at")
        )
        fields = ("run_no", "batch_id", "logged_at", "read_offsets", "end_offsets")
        last_entry = (
            log_df.orderBy(F.desc("run_no"), F.desc("batch_id")).select(*fields).first()
        )
        self._run_no = run_no or (last_entry.run_no + 1 if last_entry else 1)
        self._last_logged = last_entry and last_entry.batch_id
        self._looked_at = last_entry and datetime.fromtimestamp(
            last_entry.logged_at, timezone.utc
        )
        self._read, self._ends = (
            (last_entry.read_offsets, last_entry.end_offsets)
            if last_entry
            else ({}, {})
        )

    def ingest(
        self, messages: DataFrame, table: ObservationTable, batch_id: int
    ) -> None:
        """Upsert a batch of parsed messages with a ``fault`` column, and write the batch's log row."""
        spark = messages.sparkSession
        observation = Observation()
        already_stored = isinstance(table, KeyedTable) and table.holds(spark, batch_id)
        self._look_at_topic(spark)
        received_micros = F.unix_micros("received_at")
        max_offsets = {
            f"offset_{partition}": F.max(
                F.when(F.col("topic_partition") == partition, F.col("topic_offset"))
            )
            for partition in self._ends
        }
        metric_exprs = {
            "first_received_at": F.min(received_micros),
            "last_received_at": F.max(received_micros),
            **max_offsets,
        }
        observed_df = messages.observe(
            observation,
            *message_counts(),
            *(v.alias(k) for k, v in metric_exprs.items()),
        )
        table.upsert(
            filter_storable(flatten_parsed_conditions(observed_df), table.key), batch_id
        )

        metrics = observation.get
        for partition in self._ends:
            if (offset := metrics.pop(f"offset_{partition}")) is not None:
                self._read[partition] = max(offset, self._read.get(partition, offset))
        row = {
            **metrics,
            "run_no": self._run_no,
            "run_id": self.recorder.run_id,
            "batch_id": batch_id,
            "logged_at": datetime.now(timezone.utc),
            "replayed": already_stored or batch_id == self._last_logged,
            "offset_lag": (
                sum(max(self._ends[p] - n, 0) for p, n in self._read.items())
                if self._read
                else None
            ),
            "read_offsets": list(self._read.items()),
            "end_offsets": list(self._ends.items()),
        }
        self.table.upsert(
            single_row_df(spark, row, _BATCH_SCHEMA), batch_id, self.recorder.run_id
        )
        logger.info(
            "batch %d: %s",
            batch_id,
            {name: row[name] for name in ("replayed", *COUNT_COLUMNS, "offset_lag")},
        )

    def _look_at_topic(self, spark: SparkSession) -> None:
        """Refresh the topic's end offsets, scanning only the files written since the last refresh."""
        since, self._looked_at = self._looked_at, datetime.now(timezone.utc)
        for partition, offset in self._topic.end_offsets(
            spark, since and since - _LANDING_GRACE_PERIOD
        ).items():
            self._ends[partition] = max(offset, self._ends.get(partition, offset))
