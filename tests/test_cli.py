"""End-to-end CLI tests, from landed responses to the dashboard."""

from __future__ import annotations

import pytest

from aneroid import schema
from aneroid.cli import main
from aneroid.streaming import board, dashboard, settling
from tests.builders import at, document, land_parquet, response, collect_sorted, station


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""
    bodies = [
        document(1, temp=283.15),
        document(2, temp=303.15),
        document(1, temp=294.15),
        None,
    ]
    responses = [response(seq, body, at(seq // 2)) for seq, body in enumerate(bodies)]
    land_parquet(tmp_path / "in", responses, schema.RESPONSE_SCHEMA)

    def run_command(command: str, status: int = 0) -> str:
        assert main(command.replace("@", f"{tmp_path}/").split()) == status
        return capsys.readouterr().out

    return run_command


def test_publish_ingest_and_dashboard_end_to_end(spark, run, tmp_path):
    assert "Avg Temp" not in run("dashboard --table @table")
    run("publish --responses @in --topic @topic --state @publisher")
    run("ingest --topic @topic --table @table --progress @progress --log @log")
    assert "n_no_condition" in run("ingest-log --log @log")
    assert "Avg Temp: 15.50°C" in run("dashboard --table @table")
    assert "15.50" not in run("dashboard --table @table --since 2024-04-01 --station 2")
    assert "12:01" in run("dashboard --table @table --view cards --zone Asia/Kolkata")

    run("live --table @table --state @live --once")
    summary = dashboard.summary_table(str(tmp_path / "live")).read(spark)
    assert collect_sorted(summary, "id", "n_obs") == [(1, 2), (2, 1)]
    assert "21.0°C" in run("show cards --state @live") and "15.5" in run(
        "show chart --state @live"
    )

    assert "writes/batch_name=" in run("compact --table @table")
    run("dashboard --table @table --view chart --output @chart")
    assert spark.read.parquet(f"{tmp_path}/chart/*").count() == 3


def test_run_all_is_idempotent_and_supports_single_city(run):
    command = "run-all --responses @in --topic @topic --table @table --state @state --single-city"
    output = run(command)
    assert "Avg Temp: 25.50°C" in output and run(command) == output


def test_condition_log_feeds_streaming_jobs(spark, run, tmp_path):
    land_parquet(
        tmp_path / "stations",
        [station(2, 0.0, 0.0, country="XB")],
        schema.STATION_SCHEMA,
    )
    run("publish --responses @in --topic @topic --state @publisher")
    run("conditions --topic @topic --state @log")
    run("board --writes @log/conditions --stations @stations --state @board")
    board_df = board.board_table(str(tmp_path / "board")).read(spark)
    assert collect_sorted(board_df, "country", "warmest_id") == [(None, 1), ("XB", 2)]
    run("settle --writes @log/conditions --state @settling --horizon 1")
    assert collect_sorted(
        settling.finalized_table(str(tmp_path / "settling")).read(spark), "seq"
    ) == [(0,), (1,)]


def test_failed_read_returns_nonzero_exit_code(run):
    run("dashboard --table @in", status=1)
    run("ingest --topic @mistyped --table @table --progress @progress", status=1)


def test_maintenance_commands_reject_cassandra_table(run, caplog):
    run("compact --table cassandra://ring.weather.readings", status=1)
    run("backfill --topic @topic --table cassandra://ring.weather.readings", status=1)
    assert caplog.text.count("works on a Parquet table's folder") == 2


def test_named_queries_can_be_listed_and_run(run, sample_dir):
    assert "wind_rose" in run("list")
    assert "first_missing" in run(f"query lost_offsets --data {sample_dir}")
