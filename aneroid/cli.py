"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid import maintenance, schema
from aneroid.operators import summary
from aneroid.operators.readings import valid_readings
from aneroid.plans.catalog import named_queries
from aneroid.session import build_session
from aneroid.sources.folders import stream_files
from aneroid.sources.observations import (
    DEFAULT_BUCKETS,
    TableReadError,
    open_table,
    scan_table,
)
from aneroid.sources.responses import stream_responses
from aneroid.sources.snapshots import store
from aneroid.sources.tables import COMPACT_AFTER, KeyedTable
from aneroid.sources.topics import open_topic
from aneroid.streaming import (
    alerts,
    board,
    chart,
    consumer,
    dashboard,
    history,
    lookups,
    sessions,
    settling,
    windows,
)
from aneroid.streaming.arrivals import drop_future_rows
from aneroid.streaming.dead_letters import redrive, read_pending_dead_letters
from aneroid.streaming.ingest_log import read_log
from aneroid.streaming.publisher import start_publisher

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

_OPTIONS = {
    "responses": {"required": True, "help": "folder of landed responses"},
    "format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of the responses",
    },
    "topic": {"required": True, "help": "a folder, or kafka://host:port/name"},
    "table": {
        "required": True,
        "help": "a folder, or cassandra://catalog.keyspace.table",
    },
    "name": {
        "help": "also register a Parquet table in the catalog, as namespace.table"
    },
    "writes": {"required": True, "help": "folder of flat rows with seq and pos"},
    "stations": {"required": True, "help": "the list of stations, as Parquet"},
    "state": {
        "required": True,
        "help": "the job's own folder, for its progress and results",
    },
    "progress": {
        "required": True,
        "help": "folder in which the consumer saves its progress",
    },
    "dead-letters": {
        "required": True,
        "help": "folder of the messages that the consumer dropped",
    },
    "since": {"help": "first UTC date to read"},
    "every": {
        "type": float,
        "help": "seconds between batches; without it, catch up and stop",
    },
    "single-city": {
        "action": "store_true",
        "help": "key the table by time alone, as one series",
    },
    "compact-after": {
        "type": int,
        "help": f"compact once this many batches wait; by default {COMPACT_AFTER}",
    },
    "buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "how many buckets of stations a new Parquet table has",
    },
    "polls": {"required": True, "help": "folder of numbered reads of any table"},
    "horizon": {
        "type": int,
        "help": "forget readings this many seconds old, and count older ones as late",
    },
    "max-lead": {
        "type": int,
        "help": "under a horizon, keep out readings dated over this many seconds ahead",
    },
    "zone": {"default": "UTC", "help": "time zone of the sun times on the cards"},
    "into": {"required": True, "help": "folder to write to"},
    "output": {
        "help": "store the result in this folder instead of printing its first rows"
    },
}
_LIVE_VIEWS = {
    "summary": lambda spark, path, group_cols: dashboard.summary_table(path, group_cols)
    .read(spark)
    .drop("card"),
    "cards": dashboard.read_cards,
    "chart": chart.read_chart,
    "batches": lambda spark, path, group_cols: history.batch_log_table(path).read(
        spark
    ),
}


class UsageError(ValueError):
    """Raised when a command is given arguments it does not support."""


def _get_key_columns(args: Arguments) -> tuple[str, ...]:
    return schema.SINGLE_CITY_KEY if args.single_city else schema.STATION_KEY


def _get_group_columns(args: Arguments) -> tuple[str, ...]:
    return () if args.single_city else summary.BY_STATION


def _open_parquet_table(spark: SparkSession, args: Arguments) -> KeyedTable:
    table = open_table(args.table, _get_key_columns(args), args.name)
    if not isinstance(table, KeyedTable):
        raise UsageError(
            f"{args.command} works on a Parquet table's folder, not on {args.table}"
        )
    if args.name:
        table.ensure_table(spark)
    return table


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        store(df, args.output)
    else:
        df.show(truncate=False)


def _read_writes_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_files(spark, args.writes, schema.WRITE_SCHEMA)


def _get_max_lead(args: Arguments) -> int | None:
    if args.max_lead is not None and args.horizon is None:
        raise UsageError(
            "--max-lead needs a --horizon; without one, every reading counts"
        )
    return args.max_lead


def _read_polls_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return drop_future_rows(
        stream_files(spark, args.polls, schema.POLL_SCHEMA), _get_max_lead(args)
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish landed API responses to the topic."""
    responses = stream_responses(spark, args.responses, args.format)
    start_publisher(
        responses, open_topic(args.topic), args.state, args.every
    ).awaitTermination()


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the keyed table."""
    topic = open_topic(args.topic)
    table = open_table(args.table, _get_key_columns(args), args.name, args.buckets)
    settings = (
        args.progress,
        args.every,
        args.compact_after,
        args.log,
        args.dead_letters,
    )
    consumer.start_consumer(spark, topic, table, *settings).awaitTermination()


def _show_dead_letters(spark: SparkSession, args: Arguments) -> None:
    """Show pending dead letters with their payloads decoded as UTF-8."""
    dead_letters = read_pending_dead_letters(spark, args.dead_letters, args.since)
    _write_or_show(
        dead_letters.withColumn(
            "value", F.make_valid_utf8(F.col("value").cast("string"))
        ),
        args,
    )


def _redrive(spark: SparkSession, args: Arguments) -> None:
    """Reprocess dead letters with an optional repair expression and upsert those that are now valid."""
    table = open_table(args.table, _get_key_columns(args), args.name)
    repair_expr = F.expr(args.mend) if args.mend else None
    _write_or_show(
        redrive(
            spark, args.dead_letters, table, repair_expr, args.conditionless, args.since
        ),
        args,
    )


def _show_ingest_log(spark: SparkSession, args: Arguments) -> None:
    """Show the dropped count, replayed count and consumer lag of each batch, latest first."""
    _write_or_show(
        read_log(spark, args.log).orderBy("run_no", "batch_id", ascending=False), args
    )


def _build_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the summary, cards or chart view from the table."""
    filters = {"since": args.since, "until": args.until, "stations": args.station}
    readings = valid_readings(
        scan_table(spark, args.table, _get_key_columns(args), **filters)
    )
    group_cols = _get_group_columns(args)
    if args.view == "cards":
        _write_or_show(summary.build_cards(readings, group_cols, args.zone), args)
    elif args.view == "chart":
        _write_or_show(summary.temperature_chart(readings, group_cols), args)
    else:
        _write_or_show(summary.labelled_summary(readings, group_cols), args)


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Publish and ingest the landed responses, then summarise the table."""
    responses = stream_responses(spark, args.responses, args.format)
    table = open_table(args.table, _get_key_columns(args), args.name)
    consumer.publish_and_ingest(responses, open_topic(args.topic), table, args.state)
    _write_or_show(
        summary.labelled_summary(
            valid_readings(table.read(spark)), _get_group_columns(args)
        ),
        args,
    )


def _stream_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Continuously update the history, summary, cards and chart from a table or from polls."""
    settings = (
        args.state,
        args.every,
        _get_group_columns(args),
        args.zone,
        args.horizon,
    )
    if args.table:
        dashboard.poll_table(
            spark,
            open_table(args.table, _get_key_columns(args)),
            *settings,
            _get_max_lead(args),
        )
    else:
        dashboard.start_dashboard(
            _read_polls_stream(spark, args), *settings
        ).awaitTermination()


def _stream_summary(spark: SparkSession, args: Arguments) -> None:
    """Continuously update only the summary and cards from polls, without storing the history."""
    polls = _read_polls_stream(spark, args)
    dashboard.stream_summary(
        polls, args.state, args.every, _get_group_columns(args), args.zone, args.horizon
    ).awaitTermination()


def _stream_history(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate polled readings and store the first occurrence of each."""
    history.stream_history(
        _read_polls_stream(spark, args),
        args.state,
        args.every,
        _get_group_columns(args),
        args.horizon,
    ).awaitTermination()


def _show_live_view(spark: SparkSession, args: Arguments) -> None:
    """Show a live dashboard view, or each batch's late readings when a horizon is set."""
    _write_or_show(
        _LIVE_VIEWS[args.view](spark, args.state, _get_group_columns(args)), args
    )


def _finalise_readings(spark: SparkSession, args: Arguments) -> None:
    """Emit each reading once its correction window closes, and record late writes separately."""
    writes = _read_writes_stream(spark, args)
    settling.start_settling(
        writes, args.state, args.every, args.horizon, args.max_lead
    ).awaitTermination()


def _stream_conditions(spark: SparkSession, args: Arguments) -> None:
    """Append one flattened row per message and condition, as input for jobs that take --writes."""
    messages = open_topic(args.topic).read_messages(spark)
    consumer.start_condition_log(messages, args.state, args.every).awaitTermination()


def _stream_hourly_stats(spark: SparkSession, args: Arguments) -> None:
    """Continuously update hourly temperature statistics from the topic."""
    messages = open_topic(args.topic).read_messages(spark)
    windows.start_hourly_temperatures(
        messages, args.state, args.every
    ).awaitTermination()


def _stream_peak_wind(spark: SparkSession, args: Arguments) -> None:
    """Track each station's peak wind speed over sliding windows."""
    windows.start_peak_wind(
        _read_writes_stream(spark, args), args.state, args.every
    ).awaitTermination()


def _stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Group each station's readings into sessions of continuous reporting."""
    writes = drop_future_rows(_read_writes_stream(spark, args), _get_max_lead(args))
    sessions.start_sessions(
        writes, args.state, args.every, horizon=args.horizon
    ).awaitTermination()


def _stream_frost_alerts(spark: SparkSession, args: Arguments) -> None:
    """Open and clear frost alerts."""
    alerts.start_frost_alerts(
        _read_writes_stream(spark, args), args.state, args.every
    ).awaitTermination()


def _stream_country_temperatures(spark: SparkSession, args: Arguments) -> None:
    """Publish the current temperatures of each country."""
    writes = _read_writes_stream(spark, args)
    stations = spark.read.schema(schema.STATION_SCHEMA).parquet(args.stations)
    board.start_country_board(
        writes, stations, args.state, args.every
    ).awaitTermination()


def _answer_requests(spark: SparkSession, args: Arguments) -> None:
    """Answer each pending lookup request with its station's next reading."""
    requests = stream_files(spark, args.lookups, schema.LOOKUP_SCHEMA)
    observations = stream_files(spark, args.observations, schema.OBSERVATION_SCHEMA)
    lookups.start_lookup_answers(
        requests, observations, args.state, args.every
    ).awaitTermination()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Merge the whole topic into a Parquet table in one batch."""
    table = _open_parquet_table(spark, args)
    _write_or_show(
        maintenance.backfill(table, open_topic(args.topic).scan_messages(spark)), args
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a Parquet table in place and print the folders that can now be deleted."""
    table = _open_parquet_table(spark, args)
    table.compact(spark)
    for path in table.replaced_folders(spark):
        print(path)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Split the table at a cutoff time into a dated archive and the remaining live rows."""
    maintenance.archive_before(scan_table(spark, args.table), args.before, args.into)
    _write_or_show(maintenance.archive_manifest(spark, args.into), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data folder."""
    _write_or_show(named_queries()[args.query](spark, args.data), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aneroid", description="Weather readings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in options.split():
            command_parser.add_argument(f"--{option}", **_OPTIONS[option])
        return command_parser

    add_command("publish", _publish, "responses format topic state every")
    ingest_parser = add_command(
        "ingest",
        _ingest,
        "topic table progress name single-city every compact-after buckets",
    )
    ingest_parser.add_argument(
        "--log", help="folder in which to log each batch's counts and lag"
    )
    ingest_parser.add_argument(
        "--dead-letters", help="folder in which to keep the messages that are dropped"
    )
    add_command("dead-letters", _show_dead_letters, "dead-letters since output")
    redrive_parser = add_command(
        "redrive", _redrive, "dead-letters table name single-city since output"
    )
    redrive_parser.add_argument(
        "--mend",
        help="SQL expression that makes a message's new text from its bytes, value",
    )
    redrive_parser.add_argument(
        "--conditionless",
        action="store_true",
        help="also store readings that name no weather",
    )
    add_command("ingest-log", _show_ingest_log, "output").add_argument(
        "--log", required=True, help="the folder of that log"
    )
    dashboard_parser = add_command(
        "dashboard", _build_dashboard, "table single-city zone output"
    )
    dashboard_parser.add_argument(
        "--view", choices=["summary", "cards", "chart"], default="summary"
    )
    dashboard_parser.add_argument("--since", help="first UTC date or time to read")
    dashboard_parser.add_argument(
        "--until", help="UTC date or time at which to stop reading"
    )
    dashboard_parser.add_argument(
        "--station", type=int, nargs="+", help="read only these stations"
    )
    add_command(
        "run-all",
        _run_all,
        "responses format topic table state name single-city output",
    )

    live_parser = add_command(
        "live", _stream_dashboard, "state single-city zone horizon max-lead"
    )
    source_group = live_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", help=_OPTIONS["table"]["help"])
    source_group.add_argument("--polls", help=_OPTIONS["polls"]["help"])
    for job_parser in (
        live_parser,
        add_command(
            "live-summary",
            _stream_summary,
            "polls state single-city zone horizon max-lead",
        ),
    ):
        job_parser.add_argument(
            "--every", type=float, default=dashboard.REFRESH_SECONDS, help="seconds"
        )
        job_parser.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=None,
            help="catch up and stop",
        )
    add_command(
        "history", _stream_history, "polls state every single-city horizon max-lead"
    )
    add_command("show", _show_live_view, "state single-city output").add_argument(
        "view", choices=_LIVE_VIEWS
    )
    settle_parser = add_command(
        "settle", _finalise_readings, "writes state every max-lead"
    )
    settle_parser.add_argument(
        "--horizon",
        type=int,
        default=settling.HORIZON,
        help="seconds allowed for corrections",
    )

    add_command("conditions", _stream_conditions, "topic state every")
    add_command("hourly", _stream_hourly_stats, "topic state every")
    add_command("peak-wind", _stream_peak_wind, "writes state every")
    add_command("sessions", _stream_sessions, "writes state every horizon max-lead")
    add_command("frost", _stream_frost_alerts, "writes state every")
    add_command("board", _stream_country_temperatures, "writes stations state every")
    answer_parser = add_command("answer", _answer_requests, "state every")
    answer_parser.add_argument("--lookups", required=True, help="folder of requests")
    answer_parser.add_argument(
        "--observations", required=True, help="folder of readings"
    )

    backfill_parser = add_command(
        "backfill", _backfill, "topic name single-city output"
    )
    for maintenance_parser in (
        backfill_parser,
        add_command("compact", _compact, "name single-city"),
    ):
        maintenance_parser.add_argument(
            "--table", required=True, help="the folder of a Parquet table"
        )
    archive_parser = add_command("archive", _archive, "table into output")
    archive_parser.add_argument(
        "--before", required=True, help="UTC time, as yyyy-MM-dd HH:mm:ss"
    )

    query_parser = add_command("query", _query, "output")
    query_parser.add_argument(
        "query", choices=named_queries(), metavar="name", help="see: aneroid list"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or build_session(f"aneroid {args.command}"),
            args,
        )
    except (
        UsageError,
        TableReadError,
        AnalysisException,
        StreamingQueryException,
    ) as error:
        logger.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
