"""Tests that rejected messages are dead-lettered once and can be redriven. All corruption is synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from aneroid import cli, schema
from aneroid.sources.observations import observation_table
from aneroid.sources.tables import KeyedTable
from aneroid.sources.topics import FolderTopic
from aneroid.streaming import dead_letters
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

DECODE_LATIN1_SQL = "decode(value, 'ISO-8859-1')"


def _latin1_payload(station_id: int, temp: float) -> bytes:
    return json.dumps(
        document(station_id, temp=temp, name="Évora"), ensure_ascii=False
    ).encode("latin-1")


def _ingest(spark, folder, messages, **options):
    topic = FolderTopic(land_parquet(folder / "topic", messages, schema.MESSAGE_SCHEMA))
    table = observation_table(str(folder / "table"))
    dlq_path = str(folder / "letters")
    query = start_consumer(
        spark, topic, table, str(folder / "progress"), dead_letters=dlq_path, **options
    )
    query.awaitTermination()
    return table, dlq_path, query.lastProgress


def test_rejected_messages_are_stored_unchanged_in_one_pass_and_not_duplicated_on_replay(
    spark, tmp_path
):
    values = [
        None,
        b"\xff{",
        document(weather=[]),
        document(None),
        document(time="no time"),
        document(),
    ]
    messages = [message(seq, value) for seq, value in enumerate(values)]
    *_, progress = _ingest(spark, tmp_path, messages)
    assert progress.numInputRows == progress.observedMetrics["messages"].n_messages == 6
    delete_last_commit(tmp_path / "progress")
    table, dlq_path, _ = _ingest(
        spark, tmp_path, [message(6, b"", None)], log=str(tmp_path / "log")
    )

    reasons = ["malformed", "malformed", "no_condition", "no_key"]
    expected = [
        (seq, messages[seq]["value"], reason) for seq, reason in enumerate(reasons)
    ] + [(6, b"", "malformed")]
    assert (
        collect_sorted(
            dead_letters.dead_letter_table(dlq_path).writes.scan(spark),
            "seq",
            "value",
            "reason",
        )
        == expected
    )
    assert collect_sorted(table.writes.scan(spark), "seq") == [(4,), (5,)]
    assert collect_sorted(
        read_log(spark, str(tmp_path / "log")), "replayed", "n_malformed"
    ) == [(False, 1), (True, 2)]


def test_repaired_message_overwrites_earlier_readings_but_not_later_ones(
    spark, tmp_path
):
    values = [
        document(1, temp=280.0),
        _latin1_payload(1, 281.0),
        _latin1_payload(2, 282.0),
        document(2, temp=283.0),
        b"{",
    ]
    table, dlq_path, _ = _ingest(
        spark, tmp_path, [message(seq, value) for seq, value in enumerate(values)]
    )

    assert collect_sorted(
        dead_letters.redrive(spark, dlq_path, table, F.expr(DECODE_LATIN1_SQL))
    ) == [("malformed", 3, 2)]
    assert collect_sorted(table.read(spark), "id", "temp", "name") == [
        (1, 281.0, "Évora"),
        (2, 283.0, "Testville"),
    ]
    dlq_table = dead_letters.dead_letter_table(dlq_path)
    dlq_table.compact(spark)
    assert collect_sorted(dlq_table.read(spark).where("recovered"), "seq", "value") == [
        (1, values[1]),
        (2, values[2]),
    ]
    assert collect_sorted(
        dead_letters.redrive(spark, dlq_path, table, F.expr(DECODE_LATIN1_SQL))
    ) == [("malformed", 1, 0)]


def test_interrupted_redrive_can_be_retried(spark, tmp_path, monkeypatch):
    table, dlq_path, _ = _ingest(spark, tmp_path, [message(1, document(weather=None))])
    original_upsert = KeyedTable.upsert

    def fail_dlq_upsert(target, rows):
        if target.path == dlq_path:
            raise OSError("made-up outage")
        original_upsert(target, rows)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "upsert", fail_dlq_upsert)
        dead_letters.redrive(spark, dlq_path, table, conditionless=True)
    assert collect_sorted(
        dead_letters.redrive(spark, dlq_path, table, conditionless=True)
    ) == [("no_condition", 1, 1)]
    assert collect_sorted(table.read(spark), "seq", "weather_id", "humidity") == [
        (1, None, 35)
    ]
    assert dead_letters.read_pending_dead_letters(spark, dlq_path).isEmpty()


def test_cli_stores_lists_and_redrives_dead_letters_since_date(spark, tmp_path, capsys):
    messages = [
        message(day, _latin1_payload(day, 280.0), at(days=day)) for day in (0, 1)
    ]
    topic = land_parquet(tmp_path / "topic", messages, schema.MESSAGE_SCHEMA)
    dlq_path = str(tmp_path / "letters")
    common_args = ["--table", str(tmp_path / "table"), "--dead-letters", dlq_path]
    assert (
        cli.main(
            [
                "ingest",
                "--topic",
                topic,
                "--progress",
                str(tmp_path / "progress"),
                *common_args,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "redrive",
                *common_args,
                "--mend",
                DECODE_LATIN1_SQL,
                "--since",
                "2024-04-02",
            ]
        )
        == 0
    )
    assert collect_sorted(observation_table(common_args[1]).read(spark), "id") == [(1,)]
    capsys.readouterr()
    assert cli.main(["dead-letters", *common_args[2:]]) == 0
    assert capsys.readouterr().out.count("open sky") == 1
