"""The command line. Every command can be run again after a failure, and tells a scheduler how it went by exit code."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from volute.models import clusters, forecast, supervised
from volute.operators import csv_lines
from volute.operators.readings import mark_distinct
from volute.plans import marts
from volute.plans.audited_load import AuditedLoad
from volute.plans.corrections import CleanedTable, DailyStatsTable
from volute.plans.daily_batch import publish_exports, run_daily_batch
from volute.plans.end_to_end import run_end_to_end
from volute.plans.report import write_report
from volute.queries import all_queries
from volute.session import build_session
from volute.sinks.folders import replace_folder
from volute.sinks.warehouse import Warehouse
from volute.sources.copies import is_compact, skip_copies, write_compact
from volute.sources.exports import read_exports, stream_exports
from volute.sources.topic import open_topic
from volute.streaming.alerts import (
    BaselineAlerts,
    BreakdownAlerts,
    DeduplicatedAlerts,
    RiskScores,
)
from volute.streaming.incidents import DowntimeIncidents, RecoveryMatches, SilenceAlerts
from volute.streaming.ingest import LandInLake, PublishReadings, ValidateMessages
from volute.streaming.job import StreamJob
from volute.streaming.live_tables import DailySummary, MachineStates, SensorWindows
from volute.streaming.status_changes import StatusChanges

logger = logging.getLogger("volute")

STREAMS = {
    job.name: job
    for job in (
        LandInLake,
        ValidateMessages,
        DeduplicatedAlerts,
        DailySummary,
        MachineStates,
        SensorWindows,
        StatusChanges,
        DowntimeIncidents,
        SilenceAlerts,
        RecoveryMatches,
    )
}
WARNING_STREAMS = {job.name: job for job in (BaselineAlerts, RiskScores)}
MODELS = {
    "breakdown_risk": supervised.predict_breakdowns,
    "remaining_life": supervised.predict_remaining_life,
    "missing_status": supervised.predict_missing_status,
    "operating_modes": clusters.operating_modes,
    "sensor_forecast": forecast.forecast_hours,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; return 0 if it succeeded and 1 if it failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(f"volute {args.command}"), args)
    except Exception:
        logger.exception("%s failed.", args.command)
        return 1
    logger.info("%s succeeded.", args.command)
    return 0


def daily_batch(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV exports, compute the daily statistics and reload the warehouse table."""
    run_daily_batch(
        read_exports(spark, args.exports),
        args.out,
        _open_warehouse(spark, args),
        args.strict,
    )


def audited_load(spark: SparkSession, args: Namespace) -> None:
    """Add the deliveries of CSV exports that pass an audit to the stored readings, and show the others."""
    ledger = AuditedLoad(spark, args.out).load(read_exports(spark, args.exports))
    ledger.filter("outcome != 'loaded'").orderBy("upload_date", ascending=False).show()


def views(spark: SparkSession, args: Namespace) -> None:
    """Publish the staging and summary views over the warehouse table, and check that the three agree."""
    warehouse = _open_warehouse(spark, args)
    warehouse.declare_table(marts.STATS_TABLE)
    marts.publish_views(warehouse)
    marts.reconcile_layers(warehouse).show()
    warehouse.read(marts.SUMMARY_VIEW).show(10)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send CSV exports of any layout to the topic, once."""
    publish_exports(
        read_exports(spark, args.exports),
        open_topic(spark, args.topic),
        f"{args.out}/quarantine",
    )


def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Take newly landed CSV exports through topic, alerts, lake, daily batch and views."""
    lines = stream_exports(spark, args.exports)
    run_end_to_end(lines, args.out, _open_warehouse(spark, args)).orderBy("date").show(
        10
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the exploration report."""
    write_report(_readings(spark, args), args.out).show(vertical=True)


def corrections(spark: SparkSession, args: Namespace) -> None:
    """Apply late readings to the cleaned table and the daily statistics."""
    readings = _readings(spark, args)
    deliveries = spark.read.parquet(args.deliveries)
    cleaned = CleanedTable(spark, f"{args.out}/cleaned")
    stats = DailyStatsTable(spark, f"{args.out}/daily_stats")
    if args.load:
        cleaned.load(_load_reading_history(spark, args))
        stats.load(readings)
    cleaned.apply(deliveries)
    stats.refresh(readings, deliveries, args.after_delivery)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Store the readings without copies and in key order, for statistics and models to read as they are."""
    write_compact(_load_reading_history(spark, args), args.out)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model, and save it with its predictions."""
    MODELS[args.name](_load_reading_history(spark, args), args.out)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables, and show or store its result."""
    result = all_queries()[args.name](spark, args.tables)
    if args.out:
        replace_folder(result, args.out)
    else:
        result.show()


def publish_stream(spark: SparkSession, args: Namespace) -> None:
    """Send CSV exports of the standard layout to the topic as they land."""
    job = PublishReadings(spark, args.out, open_topic(spark, args.topic))
    job.start(
        stream_exports(spark, args.exports, **dict(args.option)), args.every
    ).awaitTermination()


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for every BROKEN message."""
    _run_streaming_job(BreakdownAlerts(spark, args.out, args.strict, args.echo), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the lake, a live table or a list of events current from the topic."""
    _run_streaming_job(STREAMS[args.name](spark, args.out), args)


def warn(spark: SparkSession, args: Namespace) -> None:
    """Learn from past readings at the first start, then assess the messages of machines that still run."""
    job = WARNING_STREAMS[args.name](spark, args.out)
    job.learn(_load_reading_history(spark, args))
    _run_streaming_job(job, args)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.start(
        open_topic(job.spark, args.topic).stream(**dict(args.option)), args.every
    ).awaitTermination()


def _readings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        lines = csv_lines.validate_as_readings(read_exports(spark, args.readings))
        return csv_lines.parse_readings(lines).drop("file_id")
    return spark.read.parquet(args.readings)


def _load_reading_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """The readings for a job that counts each once."""
    readings = _readings(spark, args)
    if args.csv:
        return readings
    return (
        mark_distinct(readings)
        if is_compact(readings, args.readings)
        else skip_copies(readings)
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)


_OPTIONS = {
    "--exports": {"required": True, "help": "a CSV export, or a folder of them"},
    "--readings": {"required": True, "help": "Parquet readings"},
    "--csv": {
        "action": "store_true",
        "help": "take the readings from CSV exports instead",
    },
    "--deliveries": {
        "required": True,
        "help": "Parquet of all late readings since the load",
    },
    "--tables": {
        "required": True,
        "help": "the folder that holds readings.parquet and the other tables",
    },
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder that stands in for a topic",
    },
    "--out": {"required": True, "help": "the folder for the job's outputs"},
    "--warehouse": {"required": True, "help": "the folder of the warehouse's tables"},
    "--database": {
        "default": "telemetry",
        "help": "the warehouse's name in the catalog (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "--echo": {"action": "store_true", "help": "also print each alert"},
    "--load": {
        "action": "store_true",
        "help": "first rebuild both tables from the readings",
    },
    "--after-delivery": {
        "type": int,
        "help": "the last delivery that the statistics already include",
    },
    "--every": {
        "help": "keep running with a batch at this interval, as '10 seconds'; else stop when caught up"
    },
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "an option of the stream's source, as maxBytesPerTrigger",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="volute",
        description="Batch and streaming jobs for the telemetry of a pump fleet.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    history = ("--readings", "--csv")
    warehouse = ("--warehouse", "--database")
    streaming = ("--topic", "--out", "--every", "--option")
    add(daily_batch, "--exports", "--out", *warehouse, "--strict")
    add(audited_load, "--exports", "--out")
    add(views, *warehouse)
    add(publish, "--exports", "--topic", "--out")
    add(end_to_end, "--exports", "--out", *warehouse)
    add(report, *history, "--out")
    add(corrections, *history, "--deliveries", "--out", "--load", "--after-delivery")
    add(compact, *history, "--out")
    add(train, *history, "--out").add_argument("name", choices=MODELS)
    add(publish_stream, "--exports", *streaming)
    add(alerts, *streaming, "--strict", "--echo")
    add(stream, *streaming).add_argument("name", choices=STREAMS)
    add(warn, *history, *streaming).add_argument("name", choices=WARNING_STREAMS)
    named_query = add(query, "--tables")
    named_query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    named_query.add_argument(
        "--out", help="a Parquet folder to replace with the result"
    )
    return parser
