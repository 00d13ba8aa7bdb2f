"""Poll the consumer's table, regardless of storage backend, to feed the streaming jobs."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aneroid.schema import (
    LONG,
    OBSERVATION_SCHEMA,
    STATION_KEY,
    TEXT,
    select_fields,
    build_struct,
)
from aneroid.sources.batches import BatchLog
from aneroid.sources.folders import single_row_df
from aneroid.sources.observations import ObservationTable
from aneroid.sources.snapshots import SnapshotTable
from aneroid.sources.tables import KeyedTable, TablePosition
from aneroid.streaming.history import DISPLAY_SCHEMA
from aneroid.streaming.runner import Job

logger = logging.getLogger(__name__)

_POLLED_ROW_SCHEMA = build_struct(
    select_fields(OBSERVATION_SCHEMA, *STATION_KEY, *DISPLAY_SCHEMA.names),
    poll=LONG,
    seq=LONG,
)
_BOOKMARK_SCHEMA = build_struct(poll=LONG, generation=LONG, batches=ArrayType(TEXT))


class Poller:
    """Polls a table and stages each numbered poll for a streaming job in an inbox under ``folder``.

    A Parquet table is read in full only once. Later polls are incremental, even after a restart: they
    read only newly upserted keys, so compaction produces no rows. Other tables are read in full each time.
    """

    def __init__(
        self, spark: SparkSession, table: ObservationTable, folder: str
    ) -> None:
        self._spark, self._table = spark, table
        self._inbox = BatchLog(f"{folder}/inbox", _POLLED_ROW_SCHEMA)
        self._bookmarks = SnapshotTable(f"{folder}/bookmark", _BOOKMARK_SCHEMA, keep=2)
        self._last_poll, self._position = -1, None
        if bookmark := self._bookmarks.read(spark).first():
            self._last_poll = bookmark.poll
            self._position = TablePosition(bookmark.generation).after(bookmark.batches)

    def polls(self) -> DataFrame:
        """Return the stream of polled rows, each with its ``poll`` number."""
        return self._inbox.follow(self._spark)

    def poll(self, job: Job, poll_number: int | None = None) -> bool:
        """Poll the table once, and block until ``job``, which reads ``polls``, has processed the rows.

        A failed read returns False and leaves the state unchanged, so the next poll catches up.
        """
        try:
            self._land(self._last_poll + 1 if poll_number is None else poll_number)
        except (PySparkException, Py4JJavaError) as error:
            logger.warning(
                "the poll failed, and the dashboard stays as it is: %s", error
            )
            return False
        job.processAllAvailable()
        if job.isActive:
            self._inbox.drop_own(self._spark)
        return True

    def _land(self, poll_number: int) -> None:
        if isinstance(self._table, KeyedTable):
            polled_df, position = self._table.changes(self._spark, self._position)
            if (
                self._position is not None
                and position.batches == self._position.batches
            ):
                return
        else:
            polled_df = self._table.read(self._spark).withColumn("seq", F.lit(None))
            position = TablePosition()
        self._inbox.append(polled_df.withColumn("poll", F.lit(poll_number)))
        bookmark = {
            "poll": poll_number,
            "generation": position.generation,
            "batches": [*position.batches.values()],
        }
        self._bookmarks.publish(single_row_df(self._spark, bookmark, _BOOKMARK_SCHEMA))
        self._last_poll, self._position = poll_number, position
