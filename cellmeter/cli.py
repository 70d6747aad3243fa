"""The command line. Arguments are checked before Spark starts, so a bad one writes nothing."""

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs import daily as daily_jobs
from cellmeter.jobs import events as event_jobs
from cellmeter.jobs import metrics as metric_jobs
from cellmeter.jobs.preflight import validate_column_widths
from cellmeter.operators import daily, feed, metrics, quality
from cellmeter.plans.catalog import QUERIES, Query
from cellmeter.session import build_session
from cellmeter.sources.database import Database
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.files import Files
from cellmeter.sources.jdbc_store import JdbcStore
from cellmeter.sources.monthly import MonthlyStore
from cellmeter.sources.parquet_store import ParquetStore
from cellmeter.sources.store import Source, Store, StoreError
from cellmeter.sources.topics import (
    LATEST,
    STARTING_POSITIONS,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from cellmeter.streaming import ingest, subscribers, totals, windows
from cellmeter.streaming.runner import StreamRun, await_all
from cellmeter.streaming.sinks import read_current_rows, compact_revisions
from cellmeter.vocabulary import DEFAULT_TOPIC

Command = Callable[[SparkSession, Namespace], None]

STREAM_JOBS = {
    "metering": ingest.start_metering,
    "metering-one-pass": ingest.start_metering_in_one_pass,
    "archive": ingest.start_archiving,
    "progress": ingest.start_progress_log,
    "running-metrics": windows.start_running_metrics,
    "closed-windows": windows.start_closed_windows,
    "region-load": windows.start_region_load,
    "feed-health": windows.start_feed_health,
    "unique-counts": windows.start_unique_counts,
    "metric-totals": totals.start_metric_totals,
    "subscriber-state": subscribers.start_subscriber_state,
    "sessions": subscribers.start_sessions,
    "recharge-followups": subscribers.start_recharge_followups,
}

REPORT_QUERIES: dict[str, Callable[[Source], DataFrame]] = {
    "latest-metrics": lambda store: metrics.get_latest_metrics(
        store.read(tables.METRICS)
    ),
    "metric-count": lambda store: metrics.row_count(store.read(tables.METRICS)),
    "anomalies": lambda store: quality.sample(store.read(tables.ANOMALIES)),
    "daily-report": lambda store: daily.report(store.read(tables.DAILY_STATS)),
    "running-metrics": lambda store: read_current_rows(store, tables.RUNNING_METRICS),
    "region-load": lambda store: read_current_rows(store, tables.REGION_LOAD),
    "feed-health": lambda store: read_current_rows(store, tables.FEED_HEALTH),
    "subscriber-state": lambda store: read_current_rows(store, tables.SUBSCRIBER_STATE),
    "unique-counts": windows.unique_counts,
    "sessions": subscribers.current_sessions,
    "progress": lambda store: feed.aggregate_progress(
        store.read(tables.PARTITION_PROGRESS)
    ),
    "closed-windows": lambda store: store.read(tables.CLOSED_WINDOWS),
    "metric-totals": lambda store: store.read(tables.METRIC_TOTALS),
    "recharge-followups": subscribers.current_followups,
}

IMPORTABLE_TABLES = {table.name: table for table in tables.CORE_TABLES}
REPACKABLE_TABLES = {table.name: table for table in tables.APPEND_TABLES}
VERSIONED_TABLES = {table.name: table for table in tables.UPSERT_TABLES}

_STARTING_POSITION_HELP = (
    "where to begin if there is no checkpoint yet; default: %(default)s"
)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a topic until it is stopped or one of its outputs fails."""
    topic = _build_topic(spark, args)
    store = _store(spark, args)
    if args.database and args.job.startswith("metering") and not args.skip_width_check:
        validate_column_widths(topic.read(), store)
    messages = topic.stream(args.checkpoint, args.starting)
    await_all(STREAM_JOBS[args.job](messages, store, _build_stream_run(args)))


def _stream_daily(spark: SparkSession, args: Namespace) -> None:
    """Keep daily statistics current from the metrics that a streaming job appends to a folder."""
    rows = ParquetStore(spark, args.metrics_store).stream(tables.METRICS)
    await_all(
        totals.start_daily_stats(rows, _store(spark, args), _build_stream_run(args))
    )


def _seed_totals(spark: SparkSession, args: Namespace) -> None:
    """Start metric_totals from the stored metrics, before its streaming job first runs."""
    totals.seed_metric_totals(
        _build_source(spark, args).read_input(tables.METRICS), _store(spark, args)
    )


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Roll one day's region metrics up and replace that day's statistics."""
    daily_jobs.roll_up_day(_build_source(spark, args), _store(spark, args), args.day)


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Roll the previous UTC day up. Schedule this shortly after midnight UTC."""
    daily_jobs.roll_up_day(
        _build_source(spark, args), _store(spark, args), daily_jobs.previous_day()
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Roll a range of days up, both ends included."""
    daily_jobs.backfill(
        _build_source(spark, args), _store(spark, args), args.first, args.last
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Roll up the days that got new or late metrics since the last refresh."""
    daily_jobs.refresh(_build_source(spark, args), _store(spark, args), args.since)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write the daily statistics without repeated rows to repaired_daily_stats."""
    daily_jobs.repair(_build_source(spark, args), _store(spark, args))


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replace the metrics with a recount of archived events."""
    events = _build_source(spark, args).read(tables.EVENTS, args.days)
    if events.isEmpty():
        raise SystemExit(
            "no archived events to rebuild from; name the archive with --data"
        )
    metric_jobs.rebuild(events, _store(spark, args), args.days)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the per-batch metric rows into one per window and key."""
    metric_jobs.compact(_store(spark, args), args.days)


def _coarsen(spark: SparkSession, args: Namespace) -> None:
    """Shrink the metrics of the days before a cutoff to hourly windows."""
    metric_jobs.downsample_before(_store(spark, args), args.cutoff)


def _repack(spark: SparkSession, args: Namespace) -> None:
    """Merge the many small files that a stream has appended to a Parquet table."""
    ParquetStore(spark, args.store).repack(REPACKABLE_TABLES[args.table], args.days)


def _tidy(spark: SparkSession, args: Namespace) -> None:
    """Drop the superseded revisions that a stream has left in a table of current rows."""
    compact_revisions(_store(spark, args), VERSIONED_TABLES[args.table])


def _replay_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Move quarantined events whose type was only miswritten into the metrics."""
    metric_jobs.replay_anomalies(_store(spark, args), args.days)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split usage_events into valid_events and rejected_events."""
    event_jobs.split(
        _build_source(spark, args).read_input(tables.EVENTS), _store(spark, args)
    )


def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Write one current row per event id of usage_events to unique_events."""
    event_jobs.dedupe(
        _build_source(spark, args).read_input(tables.EVENTS), _store(spark, args)
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a topic's new and corrected events into usage_events."""
    event_jobs.merge_messages(_build_topic(spark, args).read(), _store(spark, args))


def _correct_metrics(spark: SparkSession, args: Namespace) -> None:
    """Merge a topic that the stream does not meter, and carry the changes into the metrics."""
    event_jobs.correct_metrics(_build_topic(spark, args).read(), _store(spark, args))


def _fill_regions(spark: SparkSession, args: Namespace) -> None:
    """Give the events of usage_events that lack a region the usual one of their tower."""
    event_jobs.fill_regions(_store(spark, args))


def _sketch(spark: SparkSession, args: Namespace) -> None:
    """Store mergeable sketches of each day's subscribers per region."""
    event_jobs.write_subscriber_sketches(
        _build_source(spark, args), _store(spark, args), args.days
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Send usage_events to a topic as JSON messages."""
    event_jobs.publish(
        Dataset(spark, args.data).read(tables.EVENTS), _build_topic(spark, args)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append an exported table to the store."""
    table = IMPORTABLE_TABLES[args.table]
    _store(spark, args).append(table, Dataset(spark, args.data).read(table))


def _show(spark: SparkSession, args: Namespace) -> None:
    """Look at what the jobs have stored."""
    _write_or_show(REPORT_QUERIES[args.report](_store(spark, args)), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a Parquet store or a folder of exported tables."""
    _write_or_show(QUERIES[args.name](spark, args.data, **args.parameters), args)


def _store(spark: SparkSession, args: Namespace) -> Store:
    if args.store:
        store = ParquetStore(spark, args.store)
        monthly = MonthlyStore(store, tables.DAILY_STATS)
        if args.monthly and store.has(tables.DAILY_STATS):
            raise SystemExit("--monthly needs a store that has no daily_stats yet")
        return monthly if args.monthly or monthly.months() else store
    database = Database.configured(spark)
    if database is None:
        raise SystemExit(
            "--database needs CELLMETER_JDBC_URL or spark.cellmeter.jdbc.url"
        )
    return JdbcStore(spark, database)


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.data:
        return Dataset(spark, args.data)
    # A mistyped folder would otherwise read as empty tables, and the job would seem to succeed.
    if args.store and not Files(spark, args.store).exists(args.store):
        raise SystemExit(f"there is no store at {args.store}")
    return _store(spark, args)


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, dict(args.option))
    return FolderTopic(spark, args.topic_folder, dict(args.option))


def _build_stream_run(args: Namespace) -> StreamRun:
    every = None if args.every is None else timedelta(seconds=args.every)
    return StreamRun(args.checkpoint, args.drain, every)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _day(text: str) -> date:
    try:
        return daily_jobs.parse_day(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_query_parameters(
    query: Query, given: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Values for a query's optional parameters, read by the types that it declares."""
    readers = {date: daily_jobs.parse_day, datetime: _instant, int: int}
    known = {
        name: readers[kind]
        for name, kind in get_type_hints(query).items()
        if kind in readers
    }
    for name, _ in given:
        if name not in known:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes {list(known)}"
            )
    return {name: known[name](text) for name, text in given}


def _store_arguments(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument(
        "--store", metavar="FOLDER", help="keep the tables as Parquet here"
    )
    where.add_argument(
        "--database", action="store_true", help="use the configured database"
    )
    parser.add_argument(
        "--monthly",
        action="store_true",
        help="from now on, keep a folder of daily_stats per month",
    )


def _source_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", metavar="FOLDER", help="read from here, not from the store"
    )


def _data_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", metavar="FOLDER", required=True, help="exports, or a store"
    )


def _days_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days", type=_day, nargs="+", help="only these days instead of all"
    )


def _topic_arguments(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    where.add_argument(
        "--topic-folder", metavar="FOLDER", help="a folder standing in for Kafka"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    parser.add_argument(
        "--option",
        type=_setting,
        action="append",
        default=[],
        help="NAME=VALUE for the connector",
    )


def _run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a durable folder for progress"
    )
    timing = parser.add_mutually_exclusive_group()
    timing.add_argument(
        "--drain", action="store_true", help="handle what has arrived, then stop"
    )
    timing.add_argument(
        "--every", type=float, metavar="SECONDS", help="override the job's timers"
    )


def _result_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print; default: %(default)s"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new folder"
    )


def _add_choices_epilog(
    parser: ArgumentParser, title: str, choices: Mapping[str, Callable]
) -> None:
    """End a command's help with the first line of each choice's docstring."""
    summaries = {
        name: inspect.getdoc(choice).splitlines()[0] for name, choice in choices.items()
    }
    entries = [f"  {name}\n      {summary}" for name, summary in summaries.items()]
    parser.epilog = "\n".join([f"{title}:", *entries])
    parser.formatter_class = RawDescriptionHelpFormatter


def build_parser() -> ArgumentParser:
    """The parser of all commands. A command is named and described by its function."""
    parser = ArgumentParser(
        prog="cellmeter", description="Usage metering for mobile networks."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *argument_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    reading = (_store_arguments, _source_arguments)
    stream = add(_stream, _topic_arguments, _store_arguments, _run_arguments)
    stream.add_argument("--job", choices=STREAM_JOBS, default="metering", metavar="JOB")
    stream.add_argument(
        "--starting",
        choices=STARTING_POSITIONS,
        default=LATEST,
        help=_STARTING_POSITION_HELP,
    )
    stream.add_argument(
        "--skip-width-check",
        action="store_true",
        help="do not test the backlog against --database",
    )
    _add_choices_epilog(stream, "jobs (default: metering)", STREAM_JOBS)
    add(_stream_daily, _store_arguments, _run_arguments).add_argument("metrics_store")
    add(_seed_totals, *reading)

    add(_daily, *reading).add_argument("day", type=_day, help="YYYY-MM-DD")
    add(_nightly, *reading)
    backfill = add(_backfill, *reading)
    backfill.add_argument("first", type=_day, help="YYYY-MM-DD")
    backfill.add_argument("last", type=_day, help="YYYY-MM-DD")
    add(_refresh, *reading).add_argument(
        "--since", type=_instant, help="an ISO-8601 time"
    )
    add(_repair, *reading)

    add(_rebuild, *reading, _days_arguments)
    add(_compact, _store_arguments, _days_arguments)
    add(_coarsen, _store_arguments).add_argument("cutoff", type=_day, help="YYYY-MM-DD")
    repack = add(_repack, _days_arguments)
    repack.add_argument("table", choices=REPACKABLE_TABLES)
    repack.add_argument("--store", metavar="FOLDER", required=True)
    add(_tidy, _store_arguments).add_argument("table", choices=VERSIONED_TABLES)
    add(_replay_anomalies, _store_arguments, _days_arguments)

    add(_validate, *reading)
    add(_dedupe, *reading)
    add(_merge, _store_arguments, _topic_arguments)
    add(_correct_metrics, _store_arguments, _topic_arguments)
    add(_fill_regions, _store_arguments)
    add(_sketch, *reading, _days_arguments)
    add(_publish, _data_arguments, _topic_arguments)
    add(_load, _data_arguments, _store_arguments).add_argument(
        "table", choices=IMPORTABLE_TABLES
    )

    add(_show, _store_arguments, _result_arguments).add_argument(
        "report", choices=REPORT_QUERIES
    )
    query = add(_query, _data_arguments, _result_arguments)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "parameters",
        type=_setting,
        nargs="*",
        metavar="NAME=VALUE",
        help="such as day=2025-11-08",
    )
    _add_choices_epilog(query, "queries", QUERIES)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure ends the process with a non-zero status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command is _backfill:
            daily_jobs.days_between(args.first, args.last)
        elif args.command is _query:
            args.parameters = _parse_query_parameters(
                QUERIES[args.name], args.parameters
            )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cellmeter").setLevel(logging.INFO)
    try:
        args.command(build_session("cellmeter"), args)
    except StoreError as error:
        raise SystemExit(str(error)) from error
