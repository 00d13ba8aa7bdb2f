"""Utilities for starting streaming jobs and replaying stored tables through them.

Every job takes ``every``: the trigger interval in seconds, or None to process the available data
and then stop. In both cases a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aneroid.session import setting
from aneroid.sources.batches import BatchLog
from aneroid.sources.folders import LISTING_THRESHOLD, stream_files
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.progress import ProgressRecorder

# Number of versions of a live table to retain for readers still using an older one.
RETAINED_VERSIONS = 100
# Trigger interval (``every``) for jobs whose producer blocks until each batch is processed.
FAST_TRIGGER_SECONDS = 0.05

_AQE_SETTING = "spark.sql.adaptive.enabled"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_SETTINGS = {
    # Keep state on the executors' disks, and checkpoint only the keys that each batch changed.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Filter late rows by the watermark from all previous batches, not the one that lags by a batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


class Job:
    """A ``StreamingQuery`` wrapper that closes its helpers on termination and stops on context exit."""

    def __init__(self, query: StreamingQuery, helpers: ExitStack) -> None:
        self._query = query
        self.helpers = helpers

    def __getattr__(self, name: str) -> Any:
        return getattr(self._query, name)

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        """Wait for the query to terminate, as ``StreamingQuery.awaitTermination`` does."""
        try:
            return self._query.awaitTermination(timeout)
        finally:
            if not self._query.isActive:
                self.helpers.close()

    def stop(self) -> None:
        """Stop the query, then close its helpers."""
        with self.helpers:
            self._query.stop()


def _build_stream_writer(
    stream: DataFrame, progress: str, every: float | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", progress)
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{round(every * 1000)} milliseconds")


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    progress: str,
    every: float | None = None,
    mode: str = "append",
    compacts: Sequence[KeyedTable] = (),
    compact_after: int | None = None,
    recorder: ProgressRecorder | None = None,
    settings: Mapping[str, str] | None = None,
) -> Job:
    """Call ``process_batch(batch, batch_id)`` for each micro-batch; a failed one is replayed on restart.

    Each table in ``compacts`` is compacted after a batch that brings its backlog to ``compact_after``
    batches. ``settings`` apply to this job only.
    """
    spark = stream.sparkSession
    aqe_enabled = spark.conf.get(_AQE_SETTING)

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE, but small batches need it to avoid writing many small files.
        with setting(batch.sparkSession, _AQE_SETTING, aqe_enabled):
            process_batch(batch, batch_id)
            for table in compacts:
                table.compact_if_due(batch.sparkSession, compact_after)

    writer = (
        _build_stream_writer(stream, progress, every)
        .outputMode(mode)
        .foreachBatch(process_and_compact)
    )
    with ExitStack() as helpers, ExitStack() as startup_settings:
        if recorder is not None:
            writer = writer.queryName(helpers.enter_context(recorder).query_name)
        for name, value in [
            *_SETTINGS.items(),
            LISTING_THRESHOLD,
            *(settings or {}).items(),
        ]:
            startup_settings.enter_context(setting(spark, name, value))
        return Job(writer.start(), helpers.pop_all())


def append_to_folder(
    stream: DataFrame, path: str, progress: str, every: float | None = None
) -> StreamingQuery:
    """Append each row to a Parquet folder exactly once."""
    return _build_stream_writer(stream, progress, every).format("parquet").start(path)


def replay(
    df: DataFrame,
    order_col: str,
    landing_path: str,
    start_job: Callable[[DataFrame], Job],
    n_batches: int = 2,
) -> None:
    """Replay ``df`` through an order-sensitive job, batched by the integer column ``order_col``.

    A table's files are unordered, so equal ranges of ``order_col`` are appended to ``landing_path``
    in sequence, and the job is resumed after each. The job must terminate once it has caught up.
    """
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return
    step = (max_value - min_value) // n_batches + 1
    for range_start in range(min_value, max_value + 1, step):
        in_range = F.col(order_col).between(
            range_start, min(range_start + step - 1, max_value)
        )
        df.where(in_range).write.mode("append").parquet(landing_path)
        start_job(
            stream_files(df.sparkSession, landing_path, df.schema)
        ).awaitTermination()


def iter_ordered_batches(
    df: DataFrame, batch_key: Column, folder: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each value of the integer ``batch_key`` with its rows, in ascending order.

    The rows are partitioned into ``folder`` in one pass, so each batch reads only its own partition.
    """
    spark = df.sparkSession
    keyed_df = df.withColumn("turn", batch_key.cast("long")).dropna(subset=["turn"])
    keyed_df.write.partitionBy("turn").parquet(folder)
    distinct_keys = (
        spark.read.schema(keyed_df.schema).parquet(folder).select("turn").distinct()
    )
    for (key,) in distinct_keys.orderBy("turn").toLocalIterator():
        yield key, spark.read.schema(df.schema).parquet(f"{folder}/turn={key}")


def feed(
    df: DataFrame, batch_key: Column, folder: str, start_job: Callable[[DataFrame], Job]
) -> None:
    """Feed ``df`` to a running job, one micro-batch per value of ``batch_key``, then stop the job."""
    input_log = BatchLog(f"{folder}/inbox", df.schema)
    with start_job(input_log.follow(df.sparkSession)) as job:
        for _, batch in iter_ordered_batches(df, batch_key, f"{folder}/turns"):
            input_log.append(batch)
            job.processAllAvailable()
