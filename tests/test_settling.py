"""Tests for finalizing readings: the cutoff, late writes and state across restarts and replays."""

from __future__ import annotations

import os

from aneroid import schema
from aneroid.sources.folders import stream_files
from aneroid.streaming import settling
from tests.builders import (
    at,
    delete_last_commit,
    make_df,
    land_parquet,
    reading,
    collect_sorted,
)


def _make_write(seq: int, station_id: int, observed_at) -> dict:
    return reading(station_id, observed_at, float(seq), seq=seq, pos=0)


def _run(spark, folder, rows: list[dict], **options):
    writes = stream_files(
        spark,
        land_parquet(folder / "in", rows, schema.WRITE_SCHEMA),
        schema.WRITE_SCHEMA,
        **options,
    )
    query = settling.start_settling(writes, str(folder))
    query.awaitTermination()
    return query


def test_readings_are_finalized_once_and_only_pending_ones_stay_in_state(
    spark, tmp_path
):
    batches = [
        [
            _make_write(1, 1, at()),
            _make_write(2, 1, at()),
            _make_write(3, 1, at(1)),
            _make_write(4, 2, at(hours=2)),
        ],
        [
            _make_write(5, 1, at()),
            _make_write(5, 1, at()),
            _make_write(6, 9, at()),
            _make_write(7, 1, at(1)),
        ],
        [_make_write(0, 2, at(hours=2)), _make_write(8, 2, at(hours=9))],
    ]
    batches[0].append(_make_write(10, 3, "0001-01-01 00:00:00"))
    folder, pending_seqs = str(tmp_path), []
    for batch_index, rows in enumerate(batches):
        query = _run(spark, tmp_path, rows)
        assert [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ][-1] == len(rows)
        pending_seqs.append(
            [
                seq
                for (seq,) in collect_sorted(
                    settling.read_pending_readings(spark, folder), "seq"
                )
            ]
        )
        if batch_index < 2:
            delete_last_commit(tmp_path / "progress")
    assert pending_seqs == [[3, 4], [4, 7], [8]]
    finalized_df = settling.finalized_table(folder).writes.scan(spark)
    assert collect_sorted(finalized_df, "seq", "settled_round") == [
        (2, 0),
        (4, 2),
        (7, 2),
        (10, 0),
    ]
    assert collect_sorted(
        settling.late_writes_table(folder).writes.scan(spark), "seq"
    ) == [(5,), (6,)]
    assert collect_sorted(
        settling.round_table(folder).read(spark),
        "round_no",
        "cutoff",
        "n_writes",
        "n_late",
    ) == [
        (0, at(), 5, 0),
        (1, at(), 3, 2),
        (2, at(hours=7), 2, 0),
    ]


def test_late_correction_is_rejected_even_in_the_next_batch(spark, tmp_path):
    land_parquet(
        tmp_path / "in",
        [_make_write(1, 1, at()), _make_write(2, 1, at(hours=3))],
        schema.WRITE_SCHEMA,
    )
    for file in (tmp_path / "in").iterdir():
        os.utime(file, (file.stat().st_mtime - 60,) * 2)
    _run(spark, tmp_path, [_make_write(3, 1, at())], max_files_per_batch=1)
    assert collect_sorted(
        settling.finalized_table(str(tmp_path)).read(spark), "seq", "settled_round"
    ) == [(1, 0)]
    assert collect_sorted(
        settling.late_writes_table(str(tmp_path)).read(spark), "seq"
    ) == [(3,)]


def test_deduplicates_without_an_aggregate_per_column(spark, tmp_path, monkeypatch):
    plans, original_cached = [], settling.cached

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_cached(df)

    monkeypatch.setattr(settling, "cached", capture_plan)
    _run(spark, tmp_path, [_make_write(1, 1, at())])
    assert 0 < max(plan.count("first(") for plan in plans) <= 5


def test_drops_invalid_and_duplicate_writes_and_preserves_all_columns(spark, tmp_path):
    def make_full_write(seq: int, station_id: int, observed_at) -> dict:
        values = {
            field.name: field.name if field.dataType == schema.TEXT else seq
            for field in schema.OBSERVATION_SCHEMA
        }
        return values | _make_write(seq, station_id, observed_at)

    finalized = make_full_write(1, 1, at())
    sparse = reading(2, at(), seq=2, pos=0)
    pending = make_full_write(3, 1, at(hours=3))
    late = make_full_write(4, 1, at())
    future = make_full_write(5, 1, "2999-01-01 00:00:00")
    skipped = [
        _make_write(6, None, at()),
        _make_write(7, 1, None),
        _make_write(8, 1, ""),
        reading(1, at(), seq=9, pos=1),
    ]
    folder = str(tmp_path)
    for rows in (
        [finalized, sparse, pending, *skipped],
        [late, future, pending, *skipped],
    ):
        writes = stream_files(
            spark,
            land_parquet(tmp_path / "in", rows * 2, schema.WRITE_SCHEMA),
            schema.WRITE_SCHEMA,
        )
        settling.start_settling(writes, folder, max_lead=600).awaitTermination()

    columns = ("seq", *schema.FLAT_COLUMNS)
    for stored_df, expected in [
        (settling.finalized_table(folder).writes.scan(spark), [finalized, sparse]),
        (settling.late_writes_table(folder).writes.scan(spark), [late]),
        (settling.future_writes_table(folder).writes.scan(spark), [future]),
        (settling.read_pending_readings(spark, folder), [pending]),
    ]:
        assert collect_sorted(stored_df, *columns) == collect_sorted(
            make_df(spark, expected, schema.WRITE_SCHEMA), *columns
        )
    counts = collect_sorted(
        settling.round_table(folder).read(spark),
        "round_no",
        "n_writes",
        "n_late",
        "n_ahead",
    )
    assert counts == [(0, 3, 0, 0), (1, 3, 1, 1)]
