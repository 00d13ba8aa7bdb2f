"""Tests for the streaming jobs across multiple micro-batches, with restarts and batch replays."""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest

from aneroid import schema
from aneroid.plans.catalog import expected_sql
from aneroid.sources import folders, tables
from aneroid.sources.datasets import TABLES, load
from aneroid.sources.folders import stream_files
from aneroid.sources.observations import observation_table
from aneroid.sources.responses import stream_responses
from aneroid.sources.topics import FolderTopic
from aneroid.streaming import (
    alerts,
    board,
    consumer,
    dashboard,
    lookups,
    publisher,
    sessions,
    windows,
)
from tests import awkward_data
from tests.builders import (
    at,
    document,
    dt,
    delete_last_commit,
    land_parquet,
    message,
    reading,
    response,
    collect_sorted,
)
from tests.comparison import assert_matches_sql

SQL = expected_sql()
ROWS = awkward_data.generate_tables()


def _feed_in_batches(
    spark,
    folder: Path,
    start: Callable,
    *,
    order: str | None = None,
    **inputs: list[dict],
):
    """Stream each table in three batches, sorted by ``order`` or randomly, and replay the second batch."""
    rng = random.Random(1)
    for name, rows in inputs.items():
        inputs[name] = sorted(
            rows, key=lambda row: row[order] if order else rng.random()
        )
    for batch_index in range(3):
        streams = []
        for name, rows in inputs.items():
            batch = rows[
                len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3
            ]
            streams.append(
                stream_files(
                    spark,
                    land_parquet(folder / name, batch, TABLES[name]),
                    TABLES[name],
                )
            )
        start(*streams, str(folder)).awaitTermination()
        if batch_index == 1:
            delete_last_commit(folder / "progress")


def test_consumer(spark, tmp_path, awkward_dir):
    table = observation_table(str(tmp_path / "table"))
    topic = FolderTopic(str(tmp_path / "topic_messages"))

    def start(_, folder):
        return consumer.start_consumer(spark, topic, table, f"{folder}/progress")

    _feed_in_batches(spark, tmp_path, start, topic_messages=ROWS["topic_messages"])
    assert_matches_sql(
        table.read(spark).drop("seq"), SQL["ingest_topic_to_table"], awkward_dir
    )

    files = sorted((tmp_path / "table").rglob("*"))
    start(None, tmp_path).awaitTermination()
    assert sorted((tmp_path / "table").rglob("*")) == files


def test_hourly_windows(spark, tmp_path, awkward_dir):
    _feed_in_batches(
        spark,
        tmp_path,
        windows.start_hourly_temperatures,
        topic_messages=ROWS["topic_messages"],
    )
    hourly_df = windows.hourly_table(str(tmp_path)).read(spark).drop("batch_id")
    assert_matches_sql(hourly_df, SQL["stream_hourly_windows"], awkward_dir)


def test_peak_wind(spark, tmp_path, awkward_dir):
    _feed_in_batches(
        spark, tmp_path, windows.start_peak_wind, sink_writes=ROWS["sink_writes"]
    )
    peaks_df = windows.peak_wind_table(str(tmp_path)).read(spark)
    assert_matches_sql(peaks_df, SQL["stream_sliding_peak_wind"], awkward_dir)


def test_sessions(spark, tmp_path, awkward_dir):
    _feed_in_batches(
        spark, tmp_path, sessions.start_sessions, sink_writes=ROWS["sink_writes"]
    )
    sessions_df = sessions.read_reporting_sessions(spark, str(tmp_path))
    assert_matches_sql(sessions_df, SQL["stream_reporting_sessions"], awkward_dir)


def test_frost_alerts(spark, tmp_path, awkward_dir):
    _feed_in_batches(
        spark,
        tmp_path,
        alerts.start_frost_alerts,
        order="seq",
        sink_writes=ROWS["sink_writes"],
    )
    alerts_df = alerts.alert_table(str(tmp_path)).read(spark).drop("batch_id")
    assert_matches_sql(alerts_df, SQL["stream_frost_alerts"], awkward_dir)


def test_alert_stays_open_across_restarts_until_clear_threshold_is_reached(
    spark, tmp_path
):
    batches = [
        [(0, 1.0), (1, 0.0)],
        [(3, 1.9), (2, 5.0), (3, 5.0)],
        [(4, 2.0), (5, -4.0)],
    ]
    snapshots = []
    for batch_index, batch in enumerate(batches):
        rows = [
            reading(1, at(hours=h), t, seq=10 * batch_index + i, pos=0)
            for i, (h, t) in enumerate(batch)
        ]
        writes = stream_files(
            spark,
            land_parquet(tmp_path / "in", rows, schema.WRITE_SCHEMA),
            schema.WRITE_SCHEMA,
        )
        alerts.start_frost_alerts(writes, str(tmp_path)).awaitTermination()
        alerts_df = alerts.alert_table(str(tmp_path)).read(spark)
        snapshots.append(
            collect_sorted(
                alerts_df, "opened_at", "cleared_at", "n_readings", "min_celsius"
            )
        )
    assert snapshots == [
        [(at(hours=1), None, 1, 0.0)],
        [(at(hours=1), None, 2, 0.0)],
        [(at(hours=1), at(hours=4), 2, 0.0), (at(hours=5), None, 1, -4.0)],
    ]


def test_country_board(spark, tmp_path, awkward_dir):
    def start(writes, folder):
        return board.start_country_board(
            writes, load(spark, awkward_dir, "stations"), folder
        )

    _feed_in_batches(spark, tmp_path, start, sink_writes=ROWS["sink_writes"])
    table = board.board_table(str(tmp_path))
    assert list(table.versions(spark)) == [0, 1, 2]
    assert_matches_sql(table.read(spark), SQL["stream_country_board"], awkward_dir)


def test_lookup_answers(spark, tmp_path, awkward_dir):
    inputs = {name: ROWS[name] for name in ("weather_lookups", "observations")}
    _feed_in_batches(spark, tmp_path, lookups.start_lookup_answers, **inputs)
    answers_df = lookups.answer_table(str(tmp_path)).read(spark).drop("batch_id")
    assert_matches_sql(answers_df, SQL["stream_answer_lookups"], awkward_dir)


def test_jobs_handle_min_and_max_timestamps(spark, tmp_path):
    boundary_timestamps = {1: "0001-01-01 00:00:00", 2: "9999-12-31 23:59:59"}
    requests = [
        {
            "lookup_id": lookup_id,
            "station_id": 1,
            "wanted_at": datetime.fromisoformat(f"{timestamp}+00:00"),
        }
        for lookup_id, timestamp in boundary_timestamps.items()
    ]
    rows = [
        reading(1, timestamp, float(lookup_id), poll=1)
        for lookup_id, timestamp in boundary_timestamps.items()
    ]
    for _ in range(2):
        poll_stream = stream_files(
            spark,
            land_parquet(tmp_path / "polls", rows, schema.POLL_SCHEMA),
            schema.POLL_SCHEMA,
        )
        request_stream = stream_files(
            spark,
            land_parquet(tmp_path / "asked", requests, schema.LOOKUP_SCHEMA),
            schema.LOOKUP_SCHEMA,
        )
        dashboard.stream_summary(
            poll_stream, str(tmp_path / "live"), every=None
        ).awaitTermination()
        lookups.start_lookup_answers(
            request_stream, poll_stream, str(tmp_path / "answers")
        ).awaitTermination()
    assert collect_sorted(
        dashboard.summary_table(str(tmp_path / "live")).read(spark), "n_obs"
    ) == [(2,)]
    answers_df = lookups.answer_table(str(tmp_path / "answers")).read(spark)
    assert collect_sorted(answers_df, "lookup_id", "temp_celsius") == [
        (1, 1.0),
        (2, 2.0),
    ]


def test_publisher_deduplicates_responses_and_logs_malformed_ones(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    valid = response(1, document())
    malformed = response(2, "made-up junk")
    latest = response(4, document(), at(days=90))
    late_arrival = response(3, document(), at(5))
    for batch_index, batch in enumerate(
        [[valid, valid, malformed], [latest], [valid, malformed, late_arrival]]
    ):
        responses = stream_responses(
            spark, land_parquet(tmp_path / "in", batch, schema.RESPONSE_SCHEMA)
        )
        publisher.start_publisher(responses, topic, str(tmp_path)).awaitTermination()
        if batch_index == 1:
            delete_last_commit(tmp_path / "progress")
    assert collect_sorted(topic.scan_messages(spark), "seq") == [(1,), (3,), (4,)]
    call_log_df = publisher.call_log_table(str(tmp_path)).read(spark)
    assert collect_sorted(call_log_df, "seq") == [(1,), (2,), (3,), (4,)]
    assert collect_sorted(call_log_df.dropna(subset=["body"]), "body", "outcome") == [
        ("made-up junk", "malformed")
    ]


def test_ingests_responses_from_json_lines(spark, tmp_path):
    record = {**response(1, document()), "fetched_at": "2024-04-01T00:00:07.5Z"}
    (tmp_path / "calls.json").write_text(json.dumps(record) + "\n")
    table = observation_table(str(tmp_path / "table"))
    topic = FolderTopic(str(tmp_path / "topic"))
    responses = stream_responses(spark, str(tmp_path / "calls.json"), "json")
    consumer.publish_and_ingest(responses, topic, table, str(tmp_path / "state"))
    assert collect_sorted(table.read(spark), "id", "dt") == [(1, dt(at(7)))]


def _publish(responses, folder: str, every: float):
    return publisher.start_publisher(
        responses, FolderTopic(f"{folder}/topic"), folder, every
    )


@pytest.mark.parametrize(
    ("start", "table", "row", "most_files"),
    [
        (
            dashboard.stream_summary,
            "table_polls",
            lambda n, t: reading(1, t, 1.0, poll=n),
            0,
        ),
        (_publish, "api_responses", lambda n, t: response(n, document(), t), 0),
        (
            windows.start_hourly_temperatures,
            "topic_messages",
            lambda n, t: message(n, document(1, t)),
            6,
        ),
        (sessions.start_sessions, "sink_writes", lambda n, t: reading(1, t), 6),
    ],
    ids=["summary", "publisher", "hourly", "sessions"],
)
def test_files_scanned_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, start, table, row, most_files
):
    file_counts = []
    original_scan = folders.read_partitions
    original_compact = tables.KeyedTable.compact

    def scan_and_count_files(*args):
        df = original_scan(*args)
        file_counts.append(len(df.inputFiles()))
        return df

    def compact_and_check_file_count(*args):
        n_prior_scans = len(file_counts)
        original_compact(*args)
        assert max(file_counts[n_prior_scans:]) <= 6
        del file_counts[n_prior_scans:]

    monkeypatch.setattr(folders, "read_partitions", scan_and_count_files)
    monkeypatch.setattr(tables.KeyedTable, "compact", compact_and_check_file_count)
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    input_path = land_parquet(tmp_path / "in", [], TABLES[table])
    query = start(stream_files(spark, input_path, TABLES[table]), str(tmp_path), 0.01)
    try:
        for batch_index, second in enumerate([10, 20, 30, 40, 50, 60, 70, 0]):
            land_parquet(tmp_path / "in", [row(batch_index, at(second))], TABLES[table])
            query.processAllAvailable()
    finally:
        query.stop()
    assert max(file_counts, default=0) <= most_files
    if start is sessions.start_sessions:
        assert collect_sorted(
            sessions.read_reporting_sessions(spark, str(tmp_path))
        ) == [(1, at(), at(70), 8)]
    if start is windows.start_hourly_temperatures:
        assert collect_sorted(
            windows.hourly_table(str(tmp_path)).read(spark), "n_readings"
        ) == [(8,)]
