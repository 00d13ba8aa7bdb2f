"""Tests that the live summary, history and chart update incrementally and are correct after each batch."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

from aneroid import schema
from aneroid.functions.times import HOUR
from aneroid.operators import summary as views
from aneroid.operators.readings import valid_readings
from aneroid.sources.folders import stream_files
from aneroid.sources.observations import STORED_OBSERVATION_SCHEMA, observation_table
from aneroid.sources.topics import FolderTopic
from aneroid.streaming import chart, consumer, dashboard, history
from aneroid.streaming.polling import Poller
from aneroid.streaming.runner import FAST_TRIGGER_SECONDS
from tests.builders import (
    at,
    document,
    delete_last_commit,
    make_df,
    land_parquet,
    message,
    reading,
    collect_sorted,
)


def _run(spark, folder: Path, start_query, rows: list[dict], **options):
    """Write one poll to the source directory and resume the query until all available input is processed."""
    polls_df = stream_files(
        spark,
        land_parquet(folder / "polls", rows, schema.POLL_SCHEMA),
        schema.POLL_SCHEMA,
    )
    query = start_query(polls_df, str(folder), None, **options)
    query.awaitTermination()
    return query


def _read_last_batch(spark, table):
    return table.writes.scan(spark, table.backlog(spark)[-1:])


def test_batch_reads_source_once_and_updates_only_changed_stations(spark, tmp_path):
    _run(
        spark,
        tmp_path,
        dashboard.stream_summary,
        [reading(n, at(), 1.0, poll=1) for n in range(50)],
    )
    second_batch = [
        reading(3, at(), 99.0, poll=2),
        reading(7, at(9), 5.0, poll=3),
        reading(7, at(9), 3.0, poll=2),
    ]
    progress = _run(
        spark, tmp_path, dashboard.stream_summary, second_batch
    ).lastProgress
    assert progress.numInputRows == 3
    assert [
        (state.numRowsUpdated, state.numRowsTotal) for state in progress.stateOperators
    ] == [(1, 50), (2, 51)]
    table = dashboard.summary_table(str(tmp_path))
    assert collect_sorted(
        _read_last_batch(spark, table), "id", "n_obs", "avg_temp_celsius"
    ) == [(7, 2, 2.0)]
    assert table.read(spark).count() == 50


def test_watermark_bounds_state_and_late_rows_are_counted(spark, tmp_path):
    polls = [[0, 1, 2], [2, 10, 11], [0, 3, 9, 9.5, 12]]
    for poll_no, hours in enumerate(polls):
        rows = [reading(1, at(hours=hour), poll=poll_no) for hour in hours]
        _run(spark, tmp_path, history.stream_history, rows, horizon=2 * HOUR)
        if poll_no == 0:
            delete_last_commit(tmp_path / "progress")
    history_df = history.history_table(str(tmp_path)).writes.scan(spark)
    assert collect_sorted(history_df, "observed_at") == [
        (at(hours=hour),) for hour in (0, 1, 2, 9.5, 10, 11, 12)
    ]
    log_df = history.batch_log_table(str(tmp_path)).read(spark)
    assert [
        n for _, n in collect_sorted(log_df.where("n_rows > 0"), "batch_id", "n_late")
    ] == [0, 0, 3]
    assert collect_sorted(log_df, "batch_id", "watermark", "n_state_rows")[-1][1:] == (
        at(hours=10),
        2,
    )
    assert collect_sorted(log_df.where("replayed"), "batch_id") == [(1,)]


def test_late_reading_renumbers_chart_by_rewriting_one_daily_count(spark, tmp_path):
    initial_rows = [
        reading(n, at(10, days=day), float(day), poll=1)
        for n in (1, 2)
        for day in range(3)
    ]
    late_rows = [reading(1, at(5, days=1), 9.0, poll=2)]
    for rows in (initial_rows, late_rows):
        _run(spark, tmp_path, chart.stream_chart, rows)
    delete_last_commit(tmp_path / "progress")
    _run(spark, tmp_path, chart.stream_chart, initial_rows)

    folder = str(tmp_path)
    updated_counts_df = _read_last_batch(spark, chart.daily_counts_table(folder))
    assert collect_sorted(updated_counts_df, "id", "obs_date", "n_points") == [
        (1, date(2024, 4, 2), 2)
    ]
    assert _read_last_batch(spark, history.history_table(folder)).count() == 1
    expected = collect_sorted(
        views.temperature_chart(
            valid_readings(make_df(spark, initial_rows + late_rows))
        )
    )
    assert (
        collect_sorted(chart.read_chart(spark, folder).drop("first_poll", "seq"))
        == expected
    )

    history.history_table(folder).compact(spark)
    last_day_df = chart.read_chart(spark, folder, since="2024-04-03")
    assert collect_sorted(last_day_df, "id", "point_no", "avg_temp_celsius") == [
        (1, 4, 3.0),
        (2, 3, 1.0),
    ]
    assert {
        Path(path).parts[-3] for path in last_day_df.inputFiles() if "/history/" in path
    } == {"obs_date=2024-04-03"}


def test_chart_excludes_points_not_yet_in_daily_counts(spark, tmp_path):
    _run(spark, tmp_path, chart.stream_chart, [reading(1, at(5), 1.0, poll=1)])
    table = history.history_table(str(tmp_path))
    uncounted_rows = [
        {"id": 1, "observed_at": timestamp, "batch_id": 1}
        for timestamp in (at(), at(days=1))
    ]
    table.upsert(make_df(spark, uncounted_rows, table.schema))
    assert collect_sorted(
        chart.read_chart(spark, str(tmp_path)), "observed_at", "point_no"
    ) == [(at(5), 1)]


def test_dashboard_tracks_running_consumer_without_reprocessing_compacted_rows(
    spark, tmp_path
):
    table = observation_table(str(tmp_path / "table"))
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.ensure_topic(spark)
    folder = str(tmp_path / "live")
    poller = Poller(spark, observation_table(table.path), folder)
    with (
        consumer.start_consumer(
            spark, topic, table, str(tmp_path / "progress"), 0.1, compact_after=1
        ) as consumer_query,
        dashboard.start_dashboard(
            poller.polls(), folder, FAST_TRIGGER_SECONDS
        ) as dashboard_query,
    ):
        for seq, (second, kelvin) in enumerate(
            [(10, 283.15), (10, 999.0), (0, 293.15)]
        ):
            land_parquet(
                tmp_path / "topic",
                [message(seq, document(1, at(second), kelvin))],
                schema.MESSAGE_SCHEMA,
            )
            consumer_query.processAllAvailable()
            assert poller.poll(dashboard_query) and poller.poll(dashboard_query)
    summary_df = dashboard.summary_table(folder).read(spark)
    assert collect_sorted(
        summary_df, "n_obs", "avg_temp_celsius", "latest.temp_celsius"
    ) == [(2, 15.0, 10.0)]
    assert [
        batch.numInputRows
        for batch in dashboard_query.recentProgress
        if batch.numInputRows
    ] == [1, 1, 1]
    assert table.backlog(spark) == [] and len(table.writes.batches(spark)) == 1
    assert (
        not list((tmp_path / "live" / "inbox").iterdir()) and not spark.streams.active
    )


def test_live_views_match_batch_views_on_static_table(spark, tmp_path):
    table = observation_table(str(tmp_path / "table"))
    folder = str(tmp_path / "live")

    def upsert_and_refresh(*rows: dict) -> None:
        for row in rows:
            table.upsert(make_df(spark, [row], STORED_OBSERVATION_SCHEMA))
        dashboard.poll_table(spark, table, folder, every=None)

    upsert_and_refresh(
        reading(1, at(), 1.0, seq=1),
        reading(1, at(), 3.0, seq=3),
        reading(1, at(9), 5.0, seq=2),
    )
    stored_df = valid_readings(table.read(spark))
    cards = collect_sorted(views.build_cards(stored_df))
    points = collect_sorted(views.temperature_chart(stored_df))
    assert collect_sorted(
        dashboard.summary_table(folder).read(spark), "avg_temp_celsius"
    ) == [(4.0,)]
    assert collect_sorted(dashboard.read_cards(spark, folder)) == cards

    table.compact(spark)
    upsert_and_refresh(reading(1, at(9), 50.0, seq=4))
    assert collect_sorted(dashboard.read_cards(spark, folder)) == cards
    assert (
        collect_sorted(chart.read_chart(spark, folder).drop("first_poll", "seq"))
        == points
    )


def test_ungrouped_polling_accepts_any_table_and_skips_failed_polls(spark, tmp_path):
    polls = [
        [reading(1, at(), 1.0)],
        None,
        [],
        [reading(2, at(), 9.0), reading(3, at(days=-9000), 2.0)],
    ]

    def read(session):
        rows = polls.pop(0)
        return (
            session.read.parquet(str(tmp_path / "gone"))
            if rows is None
            else make_df(session, rows)
        )

    for _ in range(4):
        dashboard.poll_table(
            spark, SimpleNamespace(read=read), str(tmp_path), every=None, by=()
        )
    summary_df = dashboard.summary_table(str(tmp_path), by=()).read(spark)
    assert collect_sorted(
        summary_df, "n_obs", "avg_temp_celsius", "latest.temp_celsius"
    ) == [(2, 1.5, 1.0)]
    assert collect_sorted(
        chart.read_chart(spark, str(tmp_path), by=()), "point_no", "temp_celsius"
    ) == [(1, 2.0), (2, 1.0)]


def test_small_batch_writes_one_history_file(spark, tmp_path):
    _run(
        spark,
        tmp_path,
        history.stream_history,
        [reading(n, at(n), 1.0, poll=1) for n in range(50)],
    )
    assert len(history.history_table(str(tmp_path)).read(spark).inputFiles()) == 1


def test_chart_plan_avoids_coalesce_to_preserve_state_store_locality(
    spark, tmp_path, capsys
):
    _run(spark, tmp_path, chart.stream_chart, [reading(1, at(), 1.0, poll=1)]).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Coalesce" not in plan


def test_chart_handles_invalid_and_duplicate_rows_with_one_stateful_operator(
    spark, tmp_path
):
    rows = [
        reading(1, at(), 1.0, poll=1),
        reading(1, at(), 9.0, poll=2),
        reading(1, at(5), poll=1),
    ]
    rows += [
        reading(station_id, dt, 3.0, poll=1)
        for station_id, dt in [(None, at()), (1, None), (1, "")]
    ]
    [state] = _run(
        spark, tmp_path, chart.stream_chart, rows * 2
    ).lastProgress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (3, 3)
    assert collect_sorted(
        history.history_table(str(tmp_path)).writes.scan(spark), "id"
    ) == [(None,), (1,), (1,)]
    chart_df = chart.read_chart(spark, str(tmp_path))
    assert collect_sorted(chart_df, "point_no", "temp_celsius", "avg_temp_celsius") == [
        (1, 1.0, 1.0),
        (2, None, 1.0),
    ]
