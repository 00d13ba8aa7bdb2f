"""Tests for the consumer's per-batch metrics: row counts, replays and offset lag."""

from __future__ import annotations

from aneroid import schema
from aneroid.sources.observations import observation_table
from aneroid.sources.topics import FolderTopic
from aneroid.streaming import progress, recovery
from aneroid.streaming.consumer import start_consumer
from aneroid.streaming.ingest_log import read_log
from tests.builders import (
    at,
    document,
    delete_last_commit,
    land_parquet,
    message,
    collect_sorted,
)


def test_log_persists_across_restart_and_records_replays_and_lag(spark, tmp_path):
    # The first message is deliberately malformed, so its batch writes no rows to the table.
    for i, value in enumerate([b"{", document(1, at(1)), document(1, at(2))]):
        land_parquet(
            tmp_path / "topic", [message(10 * i, value)], schema.MESSAGE_SCHEMA
        )
        if i != 1:
            topic = FolderTopic(str(tmp_path / "topic"))
            table = observation_table(str(tmp_path / "table"))
            start_consumer(
                spark, topic, table, f"{tmp_path}/progress", log=f"{tmp_path}/log"
            ).awaitTermination()
            delete_last_commit(tmp_path / "progress")
    log_df = read_log(spark, str(tmp_path / "log"))
    assert collect_sorted(
        log_df,
        "run_no",
        "batch_id",
        "replayed",
        "n_malformed",
        "n_accepted",
        "offset_lag",
    ) == [
        (1, 0, False, 1, 0, 0),
        (2, 0, True, 1, 0, 20),
        (2, 1, False, 0, 2, 0),
    ]
    progress_df = progress.progress_table(str(tmp_path / "log" / "progress")).read(
        spark
    )
    assert collect_sorted(progress_df, "batch_id", "replayed", "n_rows") == [
        (0, False, 1),
        (0, True, 1),
        (1, False, 2),
    ]


def test_restart_writes_no_duplicates_and_compacts_automatically(spark, tmp_path):
    messages = [
        message(day, document(1, at(days=day)), at(days=day)) for day in range(3)
    ]
    topic = FolderTopic(
        land_parquet(tmp_path / "topic", messages, schema.MESSAGE_SCHEMA)
    )
    log_df = recovery.logged_restart(spark, topic, "2024-04-03", str(tmp_path))
    flagged_df = log_df.withColumn("unsaved", log_df.seconds.isNull())
    assert collect_sorted(flagged_df, "run_no", "batch_id", "replayed", "unsaved") == [
        (1, 0, False, False),
        (1, 1, False, True),
        (2, 1, True, False),
        (2, 2, False, False),
    ]
    table = observation_table(str(tmp_path / "table"))
    assert (
        table.writes.scan(spark).count() == table.read(spark).count() == 3
        and table.backlog(spark) == []
    )


def test_lag_is_computed_only_from_kafka_offsets():
    assert (
        progress.offset_lag(
            '{"weather":{"0":12,"1":7,"2":3}}', '{"weather":{"0":10,"1":4}}'
        )
        == 5
    )
    assert progress.offset_lag(None, '{"logOffset":3}') is None
    assert progress.offset_lag('{"logOffset":4}', '{"logOffset":3}') is None
