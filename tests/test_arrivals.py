"""Tests for lateness horizons with bursts of duplicates, late readings and future timestamps."""

from __future__ import annotations

from aneroid import cli, schema
from aneroid.functions.times import HOUR
from aneroid.sources.folders import stream_files
from aneroid.streaming import history, sessions, settling
from tests.builders import at, delete_last_commit, land_parquet, reading, collect_sorted

FAR_FUTURE = "2999-01-01 00:00:00"
LIMIT_ARGS = ["--horizon", str(2 * HOUR), "--max-lead", "600"]


def test_sessions_extend_after_horizon_evicts_their_readings_from_state(
    spark, tmp_path
):
    state_dir = str(tmp_path)
    for hours in ([0, 1, *[3] * 3000], [0, 0.5, 2, 3, 5, 9]):
        rows = [reading(1, at(hours=hour)) for hour in hours]
        writes = stream_files(
            spark,
            land_parquet(tmp_path / "in", rows, schema.WRITE_SCHEMA),
            schema.WRITE_SCHEMA,
        )
        sessions.start_sessions(writes, state_dir, horizon=2 * HOUR).awaitTermination()
    assert collect_sorted(sessions.read_reporting_sessions(spark, state_dir)) == [
        (1, at(), at(hours=5), 5),
        (1, at(hours=9), at(hours=9), 1),
    ]
    log = collect_sorted(
        history.batch_log_table(state_dir).read(spark),
        "batch_id",
        "n_late",
        "n_state_rows",
    )
    assert sum(n_late for _, n_late, _ in log) == 2 and log[-1][2] == 1


def test_far_future_timestamp_does_not_make_polled_readings_late(spark, tmp_path):
    state_dir = str(tmp_path)
    for poll, times in enumerate([[at(), FAR_FUTURE, "no time", None], [at(60)]]):
        polls_dir = land_parquet(
            tmp_path / "polls",
            [reading(1, time, poll=poll) for time in times],
            schema.POLL_SCHEMA,
        )
        assert (
            cli.main(
                ["history", "--polls", polls_dir, "--state", state_dir, *LIMIT_ARGS]
            )
            == 0
        )
    assert collect_sorted(
        history.history_table(state_dir).read(spark), "observed_at"
    ) == [(at(),), (at(60),)]
    log = (
        history.batch_log_table(state_dir)
        .read(spark)
        .where("n_rows > 0")
        .orderBy("batch_id")
    )
    assert [(batch.observed["n_ahead"], batch.n_late) for batch in log.collect()] == [
        (1, 0),
        (0, 0),
    ]
    assert (
        cli.main(
            ["history", "--polls", polls_dir, "--state", state_dir, "--max-lead", "600"]
        )
        == 1
    )


def test_far_future_write_is_quarantined_and_does_not_advance_cutoff(spark, tmp_path):
    state_dir = str(tmp_path)
    for times in ({1: at(), 2: FAR_FUTURE}, {3: at(), 4: at(hours=3)}):
        writes_dir = land_parquet(
            tmp_path / "in",
            [reading(1, time, seq=seq, pos=0) for seq, time in times.items()],
            schema.WRITE_SCHEMA,
        )
        assert (
            cli.main(
                ["settle", "--writes", writes_dir, "--state", state_dir, *LIMIT_ARGS]
            )
            == 0
        )
        if 1 in times:
            delete_last_commit(tmp_path / "progress")
    assert collect_sorted(
        settling.finalized_table(state_dir).writes.scan(spark), "seq"
    ) == [(3,)]
    assert collect_sorted(
        settling.future_writes_table(state_dir).writes.scan(spark), "seq"
    ) == [(2,)]
    assert collect_sorted(settling.read_pending_readings(spark, state_dir), "seq") == [
        (4,)
    ]
    rounds = collect_sorted(
        settling.round_table(state_dir).read(spark),
        "round_no",
        "cutoff",
        "n_late",
        "n_ahead",
    )
    assert rounds == [(0, at(hours=-2), 0, 1), (1, at(hours=1), 0, 0)]
