"""Record Spark's streaming progress metrics for each completed batch in a queryable table."""

from __future__ import annotations

import json
import logging
import threading
import uuid
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import MapType
from pyspark.sql.streaming import StreamingQueryListener, listener

from aneroid.schema import BOOLEAN, DOUBLE, LONG, TEXT, TIMESTAMP, build_struct
from aneroid.sources.folders import single_row_df
from aneroid.sources.tables import KeyedTable

logger = logging.getLogger(__name__)

_LAST_EVENT_TIMEOUT_SECONDS = 120
_PROGRESS_SCHEMA = build_struct(
    run_id=TEXT,
    batch_id=LONG,
    started_at=TIMESTAMP,
    seconds=DOUBLE,
    replayed=BOOLEAN,
    n_rows=LONG,
    offset_lag=LONG,
    watermark=TIMESTAMP,
    n_late=LONG,
    n_state_rows=LONG,
    observed=MapType(TEXT, LONG),
)


def progress_table(path: str) -> KeyedTable:
    """Return the progress table, with one row per run and completed batch.

    ``replayed`` marks a batch that an earlier run started. ``offset_lag`` is the number of unread
    Kafka offsets, ``n_late`` is the number of keys dropped by the watermark, and
    ``observed`` holds the counts that the job collects with ``DataFrame.observe``.
    """
    return KeyedTable(
        path,
        _PROGRESS_SCHEMA,
        ["run_id", "batch_id"],
        version="batch_id",
        time="started_at",
    )


def offset_lag(latest_json: str | None, consumed_json: str | None) -> int | None:
    """Return the total lag between two sets of Kafka offsets, each as JSON ``{topic: {partition: offset}}``.

    Return None if ``latest_json`` contains no Kafka offsets.
    """

    def parse_offsets(text: str | None) -> dict[tuple[str, str], int]:
        topics = json.loads(text) if text and text.startswith("{") else {}
        return {
            (t, p): n
            for t, offsets in topics.items()
            if isinstance(offsets, dict)
            for p, n in offsets.items()
        }

    latest = parse_offsets(latest_json)
    consumed = parse_offsets(consumed_json)
    return (
        sum(
            max(latest[partition] - consumed[partition], 0)
            for partition in latest.keys() & consumed.keys()
        )
        if latest
        else None
    )


def _parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None


def _progress_to_row(progress: listener.StreamingQueryProgress) -> dict[str, object]:
    lags = [
        offset_lag(source.latestOffset, source.endOffset) for source in progress.sources
    ]
    observed_metrics = (
        pair
        for row in progress.observedMetrics.values()
        for pair in row.asDict().items()
    )
    return {
        "run_id": str(progress.runId),
        "batch_id": progress.batchId,
        "started_at": _parse_timestamp(progress.timestamp),
        "seconds": progress.batchDuration / 1000,
        # Spark skips the WAL commit if the batch's offsets are already in the offset log.
        "replayed": "walCommit" not in progress.durationMs,
        "n_rows": progress.numInputRows,
        "offset_lag": None if None in lags else sum(lags),
        "watermark": _parse_timestamp(progress.eventTime.get("watermark")),
        "n_late": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
        "n_state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
        "observed": [
            (name, value) for name, value in observed_metrics if isinstance(value, int)
        ],
    }


class ProgressRecorder(StreamingQueryListener):
    """Records the progress of the single query run started with this listener's ``query_name``.

    It runs asynchronously and never fails the job: write errors are only logged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.query_name = f"aneroid-{uuid.uuid4().hex}"
        self.run_id: str | None = None
        self._spark = spark
        self._table = progress_table(path)
        self._ended = threading.Event()

    def __enter__(self) -> ProgressRecorder:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        """Wait for the termination event before removing the listener, as events arrive asynchronously."""
        if self.run_id is not None and not self._ended.wait(
            _LAST_EVENT_TIMEOUT_SECONDS
        ):
            logger.warning(
                "the last batches of run %s may be missing from its progress",
                self.run_id,
            )
        self._spark.streams.removeListener(self)

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        """Capture the run ID of the query to record."""
        if event.name == self.query_name:
            self.run_id = str(event.runId)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        """Write a completed batch's metrics to the progress table."""
        progress = event.progress
        if str(progress.runId) != self.run_id or "addBatch" not in progress.durationMs:
            return
        try:
            self._table.upsert(
                single_row_df(
                    self._spark, _progress_to_row(progress), _PROGRESS_SCHEMA
                ),
                progress.batchId,
                self.run_id,
            )
            self._table.compact_if_due(self._spark)
        except (PySparkException, Py4JJavaError):
            logger.exception("cannot store the progress of batch %d", progress.batchId)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        """Signal that the run has terminated and no more events will arrive."""
        if str(event.runId) == self.run_id:
            self._ended.set()
