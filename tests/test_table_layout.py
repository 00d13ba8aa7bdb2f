"""Tests for the file layout, compaction and pruning that keep keyed table I/O low as it grows."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from aneroid import maintenance, schema
from aneroid.sources import tables
from aneroid.sources.folders import stream_files
from aneroid.sources.observations import (
    STORED_OBSERVATION_SCHEMA,
    observation_table,
    scan_table,
)
from aneroid.sources.topics import FolderTopic
from aneroid.streaming.consumer import start_consumer, upsert_sink
from tests.builders import (
    at,
    document,
    dt,
    delete_last_commit,
    make_df,
    land_parquet,
    message,
    reading,
    collect_sorted,
)


def _upsert(spark, table, *rows: dict) -> None:
    table.upsert(make_df(spark, rows, STORED_OBSERVATION_SCHEMA))


def _load(spark, table, n_days: int, n_stations: int = 2) -> None:
    rows = [
        reading(station_id, at(days=day), 1.0)
        for day in range(n_days)
        for station_id in range(n_stations)
    ]
    maintenance.seed_table(table, make_df(spark, rows))


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _corrupt_files(folders) -> None:
    """Corrupt the Parquet files under ``folders`` so that any query that reads one fails."""
    files = [
        file
        for folder in folders
        for file in Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    ]
    assert files
    for file in files:
        file.write_text("made up for the test, and not Parquet")


def _run_consumer(
    spark, folder: Path, seq: int | None, progress: str = "progress", **options
):
    """Run the consumer once with new table and topic instances, first adding a message if ``seq`` is given."""
    if seq is not None:
        land_parquet(
            folder / "topic",
            [message(seq, document(1, at(seq)))],
            schema.MESSAGE_SCHEMA,
        )
    table = observation_table(str(folder / "table"))
    topic = FolderTopic(str(folder / "topic"))
    start_consumer(
        spark, topic, table, str(folder / progress), **options
    ).awaitTermination()
    return table


def test_replayed_batch_writes_no_files_even_after_compaction(spark, tmp_path):
    table = _run_consumer(spark, tmp_path, 1)
    for _ in range(2):
        mtimes = {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "table").rglob("*.parquet")
        }
        delete_last_commit(tmp_path / "progress")
        _run_consumer(spark, tmp_path, None)
        assert {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "table").rglob("*.parquet")
        } == mtimes
        table.compact(spark)
        table.drop_replaced(spark)
    assert table.writes.batches(spark) == []

    _run_consumer(spark, tmp_path, 2, progress="fresh_progress")
    assert collect_sorted(table.read(spark), "seq") == [(1,), (2,)]


def test_upsert_keeps_lowest_condition_position_regardless_of_arrival_order(
    spark, tmp_path
):
    table = observation_table(str(tmp_path / "table"))
    for positions in ([2], [1, 3]):
        rows = [reading(1, at(), seq=5, pos=pos, weather_id=pos) for pos in positions]
        writes = stream_files(
            spark,
            land_parquet(tmp_path / "in", rows, schema.WRITE_SCHEMA),
            schema.WRITE_SCHEMA,
        )
        upsert_sink(
            writes, table, str(tmp_path / "progress"), compact_after=1
        ).awaitTermination()
        assert collect_sorted(table.read(spark), "weather_id") == [(min(positions),)]


def test_catch_up_runs_trigger_compaction_from_persisted_backlog(
    spark, tmp_path, monkeypatch
):
    backlog_sizes = [
        len(_run_consumer(spark, tmp_path, seq, compact_after=3).backlog(spark))
        for seq in range(4)
    ]
    assert backlog_sizes == [1, 2, 0, 1]
    monkeypatch.setattr(tables, "COMPACT_AFTER_BYTES", 1000)
    table = _run_consumer(spark, tmp_path, 4)
    assert table.backlog(spark) == [] and table.read(spark).count() == 5
    assert len(table.writes.batches(spark)) == 5


def test_compaction_rewrites_only_the_updated_date_partition(spark, tmp_path):
    table = observation_table(str(tmp_path))
    _load(spark, table, n_days=5)
    initial_paths = set(tmp_path.glob("compacted_*/*/*"))
    _upsert(spark, table, reading(1, at(days=2), 9.0, seq=1))
    table.compact(spark)
    table.drop_replaced(spark)
    assert {
        path.parent.name
        for path in initial_paths ^ set(tmp_path.glob("compacted_*/*/*"))
    } == {"obs_date=2024-04-03"}
    assert table.read(spark).count() == 10 and table.replaced_folders(spark) == []


def test_compaction_preserves_concurrent_upsert(spark, tmp_path, monkeypatch):
    table = observation_table(str(tmp_path))
    other_writer = observation_table(str(tmp_path))
    original_write = tables.TableLayout.write

    def write_with_concurrent_upsert(layout, df):
        other_writer.upsert(
            make_df(spark, [reading(1, at(), 2.0, seq=2)], STORED_OBSERVATION_SCHEMA),
            1,
            "consumer",
        )
        original_write(layout, df)

    other_writer.upsert(
        make_df(spark, [reading(1, at(), 1.0, seq=1)], STORED_OBSERVATION_SCHEMA),
        0,
        "consumer",
    )
    monkeypatch.setattr(tables.TableLayout, "write", write_with_concurrent_upsert)
    table.compact(spark)
    assert len(table.backlog(spark)) == 1 and collect_sorted(
        table.read(spark), "temp_celsius"
    ) == [(2.0,)]


def test_stale_compaction_does_not_overwrite_a_newer_one(spark, tmp_path, monkeypatch):
    slow = observation_table(str(tmp_path))
    fast = observation_table(str(tmp_path))
    original_write = tables.TableLayout.write

    def write_after_concurrent_compaction(layout, df):
        monkeypatch.setattr(tables.TableLayout, "write", original_write)
        _upsert(spark, fast, reading(2, at(), seq=2))
        fast.compact(spark)
        original_write(layout, df)

    _upsert(spark, slow, reading(1, at(), seq=1))
    monkeypatch.setattr(tables.TableLayout, "write", write_after_concurrent_compaction)
    slow.compact(spark)
    for table in (slow, fast):
        table.drop_replaced(spark)
        assert table.backlog(spark) == [] and collect_sorted(
            table.read(spark), "seq"
        ) == [(1,), (2,)]
    assert (
        len(list(tmp_path.glob("compacted_*/*/*")))
        == len(list(tmp_path.glob("markers/*")))
        == 1
    )


def test_scan_is_lazy_and_its_plan_does_not_grow_with_history(spark, tmp_path):
    sc, normalized_plans = spark.sparkContext, []
    for n_days in (2, 40):
        table = observation_table(str(tmp_path / f"{n_days:02d}"))
        _load(spark, table, n_days, n_stations=1)
        _upsert(spark, table, reading(0, at(), 2.0, seq=1))
        sc.setJobGroup(f"building {n_days}", "")
        df = scan_table(spark, table.path)
        sc.setJobGroup("", "")
        assert df.count() == n_days
        assert sc.statusTracker().getJobIdsForGroup(f"building {n_days}") == []
        normalized_plans.append(
            re.sub(r"#\d+", "", df._jdf.queryExecution().optimizedPlan().toString())
        )
    assert normalized_plans[0] == normalized_plans[1]


def test_time_filters_prune_partitions_and_station_filters_are_pushed_down(
    spark, tmp_path, capsys
):
    table = observation_table(str(tmp_path))
    _load(spark, table, n_days=4)
    _upsert(
        spark,
        table,
        reading(1, at(days=2), 9.0, seq=1),
        reading(1, "2024-04-03 99:00:00", seq=2),
    )
    _corrupt_files(tmp_path.glob("compacted_*/obs_date=2024-04-01"))
    df = scan_table(
        spark, table.path, since="2024-04-02", until=dt(at(days=3)), stations=[1]
    )
    assert collect_sorted(df, "id", "dt", "temp_celsius") == [
        (1, dt(at(days=1)), 1.0),
        (1, dt(at(days=2)), 9.0),
    ]
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*obs_date#\d+ >= 2024-04-02", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(id,1\)", plan)

    filtered_df = table.read_between(spark, None, None).where(
        "obs_date > '2024-04-02' AND id = 0"
    )
    assert collect_sorted(filtered_df, "dt") == [(dt(at(days=2)),), (dt(at(days=3)),)]

    wednesdays_df = scan_table(spark, table.path, with_date=True).where(
        "dayofweek(obs_date) = 4"
    )
    assert collect_sorted(wednesdays_df, "id", "temp_celsius") == [(0, 1.0), (1, 9.0)]
    wednesdays_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*dayofweek\(obs_date#\d+\) = 4", capsys.readouterr().out
    )


def test_export_supports_the_same_filters_as_a_keyed_table(spark, tmp_path):
    rows = [reading(1, at(days=day)) for day in range(3)] + [
        reading(1, "2024-04-02 x"),
        reading(2, at(days=1)),
    ]
    filtered_df = scan_table(
        spark,
        land_parquet(tmp_path, rows, schema.OBSERVATION_SCHEMA),
        since="2024-04-02",
        stations=[1],
    )
    assert collect_sorted(filtered_df, "dt") == [(dt(at(days=1)),), (dt(at(days=2)),)]
    single_date_df = scan_table(spark, str(tmp_path), with_date=True).where(
        "obs_date = '2024-04-02'"
    )
    assert collect_sorted(single_date_df, "id", "dt") == [
        (1, dt(at(days=1))),
        (2, dt(at(days=1))),
    ]


def test_files_with_many_stations_have_a_bloom_filter(spark, tmp_path):
    table = observation_table(str(tmp_path), buckets=2)
    _upsert(spark, table, *[reading(7 * i, at(), seq=i) for i in range(4000)])
    table.compact(spark)
    for file_glob in ("writes/*/*.parquet", "compacted_2/*/*/*.parquet"):
        probe_sql = f"SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe('{tmp_path}/{file_glob}', 'id', ?)"
        assert [
            duckdb.execute(probe_sql, [station_id]).fetchone()[0]
            for station_id in (7000, 7001)
        ] == [False, True]


@pytest.mark.parametrize("compactor_name", ["bucketed.readings", None])
def test_sql_on_compacted_table_avoids_shuffle_and_skips_replaced_files(
    spark, tmp_path, compactor_name
):
    table_name = compactor_name or "caught_up.readings"
    table = observation_table(str(tmp_path), name=table_name, buckets=4)
    table.ensure_table(spark)
    _load(spark, table, n_days=2, n_stations=6)
    _upsert(
        spark, table, reading(1, at(), 5.0, seq=1), reading(1, "not a time", 6.0, seq=2)
    )
    query = f"SELECT id, count(*), sum(temp_celsius) FROM {table_name} GROUP BY id"
    expected = [
        (station_id, 3, 12.0) if station_id == 1 else (station_id, 2, 2.0)
        for station_id in range(6)
    ]
    assert collect_sorted(spark.sql(query)) == expected

    observation_table(str(tmp_path), name=compactor_name, buckets=99).compact(spark)
    if compactor_name is None:
        table.ensure_table(spark)
    _corrupt_files(table.replaced_folders(spark))
    assert collect_sorted(spark.sql(query)) == expected
    assert "Exchange" not in _executed_plan(spark.sql(query)) + _executed_plan(
        spark.table(table_name)
    )
    station_df = spark.sql(query).where(F.col("id") == 3)
    assert "SelectedBucketsCount: 1 out of 4" in _executed_plan(
        station_df
    ) and collect_sorted(station_df) == [expected[3]]


def test_change_feed_has_no_duplicates_or_gaps_across_compactions(spark, tmp_path):
    table, cursor = observation_table(str(tmp_path)), None

    def read_changes() -> list[tuple]:
        nonlocal cursor
        changes_df, cursor = table.changes(spark, cursor)
        return collect_sorted(changes_df, "id", "seq")

    def upsert_batch(batch_id: int, station_id: int) -> None:
        table.upsert(
            make_df(
                spark,
                [reading(station_id, at(), seq=batch_id)],
                STORED_OBSERVATION_SCHEMA,
            ),
            batch_id,
            "consumer",
        )

    assert read_changes() == []
    _load(spark, table, n_days=1)
    upsert_batch(0, 5)
    assert read_changes() == [(0, None), (1, None), (5, 0)]
    table.compact(spark)
    assert read_changes() == []
    for batch_id, station_id in [(1, 6), (2, 7)]:
        upsert_batch(batch_id, station_id)
        table.compact(spark)
        table.drop_replaced(spark)
    upsert_batch(3, 7)
    assert read_changes() == [(6, 1), (7, 3)] and read_changes() == []
