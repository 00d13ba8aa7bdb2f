"""Tests for keyed tables, snapshots, topics and table maintenance jobs."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from aneroid import maintenance, session
from aneroid.analytics import quality, repair
from aneroid.schema import (
    LONG,
    MESSAGE_SCHEMA,
    OBSERVATION_SCHEMA,
    STATION_SCHEMA,
    WRITE_SCHEMA,
    build_struct,
)
from aneroid.sources import folders
from aneroid.sources.cassandra import CassandraTable
from aneroid.sources.dated import filter_by_dates
from aneroid.sources.observations import (
    STORED_OBSERVATION_SCHEMA,
    TableReadError,
    observation_table,
    open_table,
    scan_table,
)
from aneroid.sources.snapshots import SnapshotTable
from aneroid.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.builders import (
    at,
    document,
    dt,
    make_df,
    land_parquet,
    message,
    reading,
    collect_sorted,
    station,
)


def _upsert(spark, table, *rows: dict) -> None:
    table.upsert(make_df(spark, rows, STORED_OBSERVATION_SCHEMA))


def _files(folder: Path) -> list[Path]:
    return sorted(
        path for path in folder.rglob("*.parquet") if "markers" not in path.parts
    )


def _read_all_files(spark, folder: Path):
    return spark.read.schema(STORED_OBSERVATION_SCHEMA).parquet(
        *map(str, _files(folder))
    )


def test_upsert_keeps_highest_seq_row_regardless_of_write_order(spark, tmp_path):
    table = observation_table(str(tmp_path))
    _upsert(spark, table, reading(1, at(), None, seq=9), reading(2, at(), 2.0, seq=1))
    _upsert(
        spark, table, reading(1, at(), 1.0, seq=3), reading(1, "not a time", 4.0, seq=4)
    )
    _upsert(spark, table, reading(1, at(), None, seq=9))
    expected = [(1, dt(at()), None), (1, "not a time", 4.0), (2, dt(at()), 2.0)]
    assert collect_sorted(table.read(spark), "id", "dt", "temp_celsius") == expected
    assert collect_sorted(
        observation_table(str(tmp_path), ["dt"]).read(spark), "seq"
    ) == [(4,), (9,)]

    table.compact(spark)
    table.drop_replaced(spark)
    assert (
        collect_sorted(_read_all_files(spark, tmp_path), "id", "dt", "temp_celsius")
        == expected
    )


def test_compaction_preserves_unchanged_partitions_and_files_from_other_runs(
    spark, tmp_path
):
    previous_run_table = observation_table(str(tmp_path))
    table = observation_table(str(tmp_path))
    _upsert(
        spark,
        previous_run_table,
        reading(1, at(), 1.0, seq=5),
        reading(1, at(days=1), 2.0, seq=6),
    )
    previous_run_files = _files(tmp_path)
    table.compact(spark)
    first_compaction_files = set(_files(tmp_path)) - set(previous_run_files)
    assert (
        "Exchange"
        not in table.read(spark)._jdf.queryExecution().executedPlan().toString()
    )

    _upsert(spark, table, reading(1, at(), 9.0, seq=4), reading(2, at(), 3.0, seq=7))
    table.compact(spark)
    table.drop_replaced(spark)
    assert collect_sorted(table.read(spark), "seq", "temp_celsius") == [
        (5, 1.0),
        (6, 2.0),
        (7, 3.0),
    ]
    assert (
        len(first_compaction_files) == 2
        and len(first_compaction_files & set(_files(tmp_path))) == 1
    )
    assert {Path(path).name for path in table.replaced_folders(spark)} == {
        f.parent.name for f in previous_run_files
    }
    assert all(file.exists() for file in previous_run_files)


def test_interrupted_compaction_does_not_affect_reads(spark, tmp_path, monkeypatch):
    table = observation_table(str(tmp_path))
    maintenance.seed_table(
        table, make_df(spark, [reading(1, at(), 1.0), reading(2, at(), 2.0)])
    )
    _upsert(spark, table, reading(1, at(), 3.0, seq=1))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(folders, "write_partitions", lambda *_: 1 / 0)
        table.compact(spark)
    assert len(
        list(tmp_path.glob("compacted_*/*/generation=*"))
    ) == 2 and table.backlog(spark)
    for _ in range(2):
        assert collect_sorted(table.read(spark), "id", "temp_celsius") == [
            (1, 3.0),
            (2, 2.0),
        ]
        table.compact(spark)


def test_seeded_table_shuffles_only_partitions_with_new_upserts(spark, tmp_path):
    table = observation_table(str(tmp_path))
    times = [at(), at(days=1), at(days=40), "not a time"]
    seed_df = make_df(
        spark, [reading(1, time, float(n)) for n, time in enumerate(times)]
    )
    maintenance.seed_table(table, seed_df)
    assert (
        "Exchange"
        not in table.read(spark)._jdf.queryExecution().executedPlan().toString()
    )

    _upsert(spark, table, reading(1, at(days=1), 11.0, seq=1))
    assert collect_sorted(table.read(spark), "temp_celsius") == [
        (0.0,),
        (2.0,),
        (3.0,),
        (11.0,),
    ]
    _upsert(spark, table, reading(1, "not a time", 13.0, seq=2))
    expected = [(0.0,), (2.0,), (11.0,), (13.0,)]
    assert collect_sorted(table.read(spark), "temp_celsius") == expected
    assert collect_sorted(table.read(spark, {"2024-04-01", None}), "temp_celsius") == [
        (0.0,),
        (13.0,),
    ]

    maintenance.seed_table(table, seed_df)
    assert collect_sorted(table.read(spark), "temp_celsius") == expected
    table.compact(spark)
    table.drop_replaced(spark)
    assert collect_sorted(table.read(spark), "temp_celsius") == expected
    assert collect_sorted(_read_all_files(spark, tmp_path), "temp_celsius") == expected


def test_read_with_date_filter_prunes_partitions(spark, tmp_path):
    table = observation_table(str(tmp_path))
    times = [at(), at(days=1), at(days=40), "not a time"]
    _upsert(
        spark, table, *[reading(1, time, seq=seq) for seq, time in enumerate(times)]
    )
    _upsert(spark, table, reading(1, "1582-10-10 12:00:00", seq=4))
    for _ in range(2):
        first_day_df = table.read(spark, {"2024-04-01"})
        assert collect_sorted(first_day_df, "seq") == [(0,)]
        assert collect_sorted(table.read(spark, {None, "2024-05-11"}), "seq") == [
            (2,),
            (3,),
        ]
        assert collect_sorted(table.read(spark, {"1582-10-10"}), "seq") == [(4,)]
        assert (
            table.read(spark, {"1999-01-01"}).isEmpty()
            and table.read(spark, set()).isEmpty()
        )
        table.compact(spark)
    assert [Path(path).parts[-3] for path in first_day_df.inputFiles()] == [
        "obs_date=2024-04-01"
    ]


def test_ensure_table_preserves_rows_in_existing_and_new_catalogs(spark, tmp_path):
    table = observation_table(str(tmp_path / "table"), name="first_catalog.readings")
    table.ensure_table(spark)
    assert spark.table(table.name).isEmpty()
    _upsert(spark, table, reading(1, at(), 1.0, seq=1), reading(1, at(), 2.0, seq=2))
    for name in (table.name, "second_catalog.readings"):
        observation_table(table.path, name=name).ensure_table(spark)
        assert collect_sorted(spark.table(name), "id", "temp_celsius") == [(1, 2.0)]


def test_dropping_namespace_preserves_stored_rows(spark, tmp_path):
    table = observation_table(str(tmp_path / "table"), name="dropped.readings")
    table.ensure_table(spark)
    for seq in (1, 2):
        _upsert(spark, table, reading(seq, at(), seq=seq))
        assert spark.table(table.name).count() == seq
    spark.sql("DROP DATABASE dropped CASCADE")
    assert collect_sorted(scan_table(spark, table.path), "id") == [(1,), (2,)]


def test_ensure_table_rejects_name_registered_to_another_path(spark, tmp_path):
    observation_table(str(tmp_path / "a"), name="taken.readings").ensure_table(spark)
    with pytest.raises(ValueError, match="taken.readings"):
        observation_table(str(tmp_path / "b"), name="taken.readings").ensure_table(
            spark
        )


def test_scan_table_returns_empty_without_data_and_raises_on_read_failure(
    spark, tmp_path
):
    for location in (tmp_path, tmp_path / "missing"):
        empty_df = scan_table(spark, str(location))
        assert empty_df.schema == OBSERVATION_SCHEMA and empty_df.isEmpty()

    (tmp_path / "damaged.parquet").write_text("made up for the test, and not Parquet")
    with pytest.raises(TableReadError, match="cannot read"):
        scan_table(spark, str(tmp_path / "damaged.parquet"))
    with pytest.raises(TableReadError, match="lacks"):
        scan_table(
            spark,
            land_parquet(tmp_path / "stations", [station(1, 0.0, 0.0)], STATION_SCHEMA),
        )


def test_snapshots_ignore_failed_attempts_and_remove_only_their_own_versions(
    spark, tmp_path
):
    schema = build_struct(id=LONG)
    SnapshotTable(str(tmp_path), schema).publish(spark.range(1))
    land_parquet(tmp_path / "v0000000007_unfinished", [{"id": 99}], schema)

    table = SnapshotTable(str(tmp_path), schema, keep=2)
    for row_count in (2, 3, 4):
        table.publish(spark.range(row_count))
    table.publish(spark.range(50), version=3)
    assert list(table.versions(spark)) == [0, 2, 3]
    assert [
        table.read(spark, before_version).count() for before_version in (None, 3, 2, 0)
    ] == [4, 3, 1, 0]


def test_backfill_reports_merge_actions_and_rerun_writes_nothing(spark, tmp_path):
    table = observation_table(str(tmp_path))
    maintenance.seed_table(
        table, make_df(spark, [reading(1, at(), 1.0), reading(9, at(), 9.0)])
    )
    _upsert(spark, table, reading(3, at(), 3.0, seq=100))
    messages_df = make_df(
        spark, [message(n, document(n, at())) for n in (1, 2, 3)], MESSAGE_SCHEMA
    )

    actions_df = maintenance.backfill(table, messages_df)
    assert collect_sorted(actions_df, "id", "merge_action") == [
        (1, "updated"),
        (2, "inserted"),
        (3, "kept"),
    ]
    files = _files(tmp_path)
    rerun_actions_df = maintenance.backfill(table, messages_df)
    assert collect_sorted(rerun_actions_df, "id", "merge_action") == [
        (1, "unchanged"),
        (2, "unchanged"),
        (3, "kept"),
    ]
    assert _files(tmp_path) == files
    assert collect_sorted(table.read(spark), "id", "seq") == [
        (1, 1),
        (2, 2),
        (3, 100),
        (9, None),
    ]


def test_archiving_is_idempotent_and_incremental(spark, tmp_path):
    rows = [reading(1, at(days=day), float("nan")) for day in range(4)] + [
        reading(1, "not a time")
    ]
    folder = str(tmp_path)

    def count_archived_and_live_rows() -> list[int]:
        dfs = maintenance.archive_table(folder).scan(spark), maintenance.live_table(
            folder
        ).read(spark)
        return [df.count() for df in dfs]

    for _ in range(2):
        maintenance.archive_before(make_df(spark, rows), dt(at(days=2)), folder)
        assert count_archived_and_live_rows() == [2, 3]
    maintenance.archive_before(
        maintenance.live_table(folder).read(spark), dt(at(days=3)), folder
    )
    assert count_archived_and_live_rows() == [3, 2]
    assert (
        len(maintenance.archive_table(folder).scan(spark, {"2024-04-02"}).inputFiles())
        == 1
    )


def test_rollup_refresh_updates_aggregates_and_drops_empty_days(spark, tmp_path):
    stored_df = make_df(spark, [reading(1, at(days=day), 10.0) for day in range(3)])
    writes = [
        reading(1, at(days=0), 20.0, seq=1, pos=0),
        reading(1, at(60), 30.0, seq=2, pos=0),
        reading(1, at(days=1), None, seq=3, pos=0),
    ]
    maintenance.build_daily_rollup(stored_df, str(tmp_path))
    for _ in range(2):
        maintenance.refresh_daily_rollup(
            stored_df, make_df(spark, writes, WRITE_SCHEMA), str(tmp_path)
        )
        assert collect_sorted(maintenance.read_daily_rollup(spark, str(tmp_path))) == [
            (1, date(2024, 4, 1), 2, 20.0, 30.0, 25.0, True),
            (1, date(2024, 4, 3), 1, 10.0, 10.0, 10.0, False),
        ]


def test_compact_writes_is_idempotent(spark, tmp_path):
    writes = [
        reading(1, at(), float(seq + pos), seq=seq, pos=pos)
        for seq in (2, 4)
        for pos in (1, 0)
    ]
    compacted_df = maintenance.compact_writes(
        make_df(spark, writes * 2, WRITE_SCHEMA), str(tmp_path)
    )
    assert collect_sorted(compacted_df, "seq", "temp_celsius") == [(4, 4.0)]
    assert collect_sorted(
        maintenance.compact_writes(compacted_df, str(tmp_path))
    ) == collect_sorted(compacted_df)


def test_nullifies_only_out_of_range_values(spark):
    rows = [
        reading(1, "any", 60.0, humidity=101, wind_speed=float("inf"), pressure=850)
    ]
    cleaned_df = quality.nullify_out_of_range_values(make_df(spark, rows))
    assert cleaned_df.schema == OBSERVATION_SCHEMA
    assert collect_sorted(
        cleaned_df, "temp_celsius", "humidity", "wind_speed", "pressure"
    ) == [(60.0, None, None, 850)]


def test_repair_timestamps_preserves_all_rows_and_key_uniqueness(spark):
    # Synthetic misformatted timestamps: two map to the same unused key, one collides with an
    # existing key and one is an invalid date.
    raw_timestamps = [
        "1711929605",
        "01/04/2024 00:00:05",
        "2024-04-01T00:00:00Z",
        "31/02/2024 00:00:00",
        dt(at()),
    ]
    repaired_df = repair.repair_timestamps(
        make_df(spark, [reading(1, timestamp) for timestamp in raw_timestamps])
    )
    assert collect_sorted(repaired_df, "dt", "stored_dt") == [
        ("1711929605", None),
        ("2024-04-01 00:00:00", None),
        ("2024-04-01 00:00:05", "01/04/2024 00:00:05"),
        ("2024-04-01T00:00:00Z", None),
        ("31/02/2024 00:00:00", None),
    ]


def test_repairs_celsius_sent_as_kelvin_only_if_consistent_with_feels_like(spark):
    temperature_pairs = [(21.5, 294.0), (0.0, 305.0), (21.5, None), (294.5, 294.0)]
    rows = [
        reading(n, at(), -1.0, temp=temp, feels_like=feels_like)
        for n, (temp, feels_like) in enumerate(temperature_pairs)
    ]
    assert collect_sorted(
        repair.repair_temperature_units(make_df(spark, rows)),
        "id",
        "temp",
        "temp_celsius",
        "stored_temp",
    ) == [
        (0, pytest.approx(294.65), 21.5, 21.5),
        (1, 0.0, -1.0, None),
        (2, 21.5, -1.0, None),
        (3, 294.5, -1.0, None),
    ]


def test_reading_missing_topic_raises_without_creating_files(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "mistyped"))
    for read in (topic.read_messages, topic.scan_messages):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read(spark)
    assert not list(tmp_path.iterdir())


def test_connector_is_selected_by_uri_scheme():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    topic = open_topic("kafka://a.example:9092,b.example:9092/weather")
    assert topic == KafkaTopic("a.example:9092,b.example:9092", "weather")
    assert topic.read_options["startingOffsets"] == "earliest"
    assert topic.read_options["failOnDataLoss"] == "false"
    with pytest.raises(ValueError):
        open_topic("kafka://a.example:9092")
    assert open_table("cassandra://ring.weather.readings") == CassandraTable(
        "ring.weather.readings"
    )


def test_cassandra_ddl_is_valid_spark_sql(spark):
    for statement in CassandraTable("ring.weather.readings").definitions:
        assert "IF NOT EXISTS" in statement
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)


def test_kafka_records_are_ordered_across_partitions(spark):
    records = [
        (0, 900, at(1), b"a"),
        (1, 5, at(2), b"b"),
        (1, 6, at(2), b"c"),
        (0, 901, at(3), b"d"),
    ]
    kafka_df = spark.createDataFrame(
        records, "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    )
    messages_df = from_kafka(
        kafka_df.selectExpr(
            "*", "CAST(NULL AS ARRAY<STRUCT<key STRING, value BINARY>>) headers"
        )
    )
    assert messages_df.columns == MESSAGE_SCHEMA.names
    assert [value for _, value in collect_sorted(messages_df, "seq", "value")] == [
        b"a",
        b"b",
        b"c",
        b"d",
    ]


def test_seq_round_trips_through_kafka_and_breaks_timestamp_ties(spark, tmp_path):
    sent_df = make_df(
        spark,
        [message(seq, document(temp=280.0 + seq)) for seq in (7, 8)],
        MESSAGE_SCHEMA,
    )
    # Give the later message the lower offset, as can happen when tasks write in parallel.
    metadata_exprs = (
        "0 partition",
        "if(CAST(headers[0].value AS STRING) = '8', 0L, 1L) offset",
        "now() timestamp",
    )
    received_df = from_kafka(to_kafka(sent_df).selectExpr("*", *metadata_exprs))
    assert collect_sorted(received_df, "seq", "topic_offset") == [(7, 1), (8, 0)]
    table = observation_table(str(tmp_path))
    maintenance.backfill(table, received_df)
    assert collect_sorted(table.read(spark), "seq", "temp") == [(8, 288.0)]


def test_date_filter_is_pushed_down_to_scan(spark, tmp_path):
    stored_df = spark.read.parquet(
        land_parquet(
            tmp_path, [reading(1, at(days=day)) for day in range(4)], OBSERVATION_SCHEMA
        )
    )
    filtered_df = filter_by_dates(stored_df, {"2024-04-02", "2024-04-04", None})
    assert collect_sorted(filtered_df, "dt") == [(dt(at(days=1)),), (dt(at(days=3)),)]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(StringStartsWith(dt,2024-04-02" in plan


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)
