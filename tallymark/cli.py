"""Count, resume, export and publish message logs, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymark.functions.topics import topic_names
from tallymark.operators.outgoing import by_key, in_turn
from tallymark.operators.positions import RESUME_MODES
from tallymark.plans.catalog import discover_jobs
from tallymark.schemas import MESSAGE_SCHEMA, START_SCHEMA
from tallymark.session import build_session
from tallymark.sources.count_tables import TrackedCounts
from tallymark.sources.kafka import KafkaLog
from tallymark.sources.ledger import JdbcLedger, Ledger, ParquetLedger
from tallymark.sources.log import OFFSET_RESETS, Log, Start
from tallymark.sources.log_table import LogTable
from tallymark.storage import Folder, resolve_output_folder
from tallymark.streaming.counting import (
    DEFAULT_BATCH_SECONDS,
    PLAIN_BATCH_SECONDS,
    PlainCounter,
)
from tallymark.streaming.exports import Archive, LineExport
from tallymark.streaming.ingest import TypedIngest
from tallymark.streaming.matching import RetryDeduplicator
from tallymark.streaming.publishing import Publisher, publish_while_counting
from tallymark.streaming.runner import Echo, run_until_stopped
from tallymark.streaming.summaries import MONITORS, SummaryJob
from tallymark.streaming.tracked import TrackedCounter

KAFKA_PREFIX = "kafka://"
EXPORT_TRIGGER_SECONDS = 1
PUBLISH_TRIGGER_SECONDS = 1

Arguments = argparse.Namespace


def _open_log_source(spark: SparkSession, args: Arguments, **table_settings) -> Log:
    if args.log.startswith(KAFKA_PREFIX):
        brokers = args.log.removeprefix(KAFKA_PREFIX)
        group_id = getattr(args, "group", None)
        return KafkaLog(spark, brokers, dict(args.kafka_option), group_id)
    return LogTable(Folder(spark, args.log), args.files_per_delivery, **table_settings)


def _open_offset_store(spark: SparkSession, args: Arguments) -> Ledger:
    if args.ledger.startswith("jdbc:"):
        settings = args.ledger_table, dict(args.jdbc_option), args.connections
        return JdbcLedger(spark, args.ledger, *settings).create()
    return ParquetLedger.create(Folder(spark, args.ledger))


def _get_trigger_seconds(args: Arguments, seconds: int) -> int | None:
    return None if args.once else seconds


def _show(rows: DataFrame) -> None:
    rows.show(truncate=60)


def _echo(args: Arguments) -> Echo | None:
    return None if args.quiet else print


def _get_start_offsets(args: Arguments) -> list[tuple[str, int, int]]:
    return [(*partition, offset) for partition, offset in dict(args.offsets).items()]


def _build_counter(spark: SparkSession, args: Arguments) -> TrackedCounter:
    return TrackedCounter(
        _open_offset_store(spark, args),
        TrackedCounts(Folder(spark, args.output)),
        args.group,
        args.topics,
        args.batch_seconds,
        args.resume,
        args.start,
        echo=_echo(args),
    )


def _build_publisher(spark: SparkSession, args: Arguments) -> Publisher:
    log = _open_log_source(
        spark, args, placement=(by_key if args.keyed else in_turn)(args.partitions)
    )
    if isinstance(log, LogTable):
        log.folder.make()
    return Publisher(log, Folder(spark, args.output), args.keyed)


def count(spark: SparkSession, args: Arguments) -> None:
    """Count the values of each batch and print them, keeping no position."""
    log = _open_log_source(spark, args)
    topics = args.topics
    records = log.stream(log.tail(topics) if args.start == "latest" else Start(topics))
    output = resolve_output_folder(spark, args.output)
    counter = PlainCounter(records, output, args.batch_seconds, _echo(args))
    run_until_stopped(counter.start(_get_trigger_seconds(args, args.batch_seconds)))


def track(spark: SparkSession, args: Arguments) -> None:
    """Resume a group from its ledger, count each batch and record its offset ranges."""
    trigger = _get_trigger_seconds(args, args.batch_seconds)
    run_until_stopped(
        _build_counter(spark, args).start(_open_log_source(spark, args), trigger)
    )


def recount(spark: SparkSession, args: Arguments) -> None:
    """Count chosen partitions of a group again from the offsets given, replacing stored counts."""
    log = _open_log_source(spark, args)
    starts = spark.createDataFrame(_get_start_offsets(args), START_SCHEMA)
    run_until_stopped(_build_counter(spark, args).open_run_at(log, starts).start(log))


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a topic's JSON messages into a typed table, and quarantine those that do not fit."""
    ledger = _open_offset_store(spark, args)
    members = StructType.fromDDL(args.members)
    job = TypedIngest(
        ledger, Folder(spark, args.output), args.group, args.topic, members
    )
    run_until_stopped(
        job.start(_open_log_source(spark, args), _get_trigger_seconds(args, args.every))
    )


def _run_export(job: LineExport, log: Log, start: Start, args: Arguments) -> None:
    run_until_stopped(
        job.start(log.stream(start), _get_trigger_seconds(args, EXPORT_TRIGGER_SECONDS))
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Write each record's offset, key and value, going on where the group last stopped."""
    log = _open_log_source(spark, args)
    topics = args.topics
    job = LineExport(
        Folder(spark, args.output), args.group, print if args.print else None
    )
    offsets = job.first_offsets(lambda: log.reset_offsets(topics, args.start))
    _run_export(job, log, Start(topics, offsets), args)


def assign(spark: SparkSession, args: Arguments) -> None:
    """Export chosen partitions from the offsets given."""
    job = LineExport(
        Folder(spark, args.output), args.group, print if args.print else None
    )
    starts = _get_start_offsets(args)
    offsets = job.first_offsets(lambda: spark.createDataFrame(starts, START_SCHEMA))
    if sorted(map(tuple, offsets.rows.take(len(starts) + 1))) != sorted(starts):
        raise SystemExit(
            f"group {args.group} began at other offsets; choose a new --group"
        )
    _run_export(job, _open_log_source(spark, args), Start.assign(offsets), args)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a Parquet table of messages, each once, and follow it as it grows."""
    messages = Folder(spark, args.messages).stream(MESSAGE_SCHEMA)
    trigger = _get_trigger_seconds(args, PUBLISH_TRIGGER_SECONDS)
    run_until_stopped(_build_publisher(spark, args).start(messages, trigger))


def publish_and_count(spark: SparkSession, args: Arguments) -> None:
    """Run publish and track side by side on the same log."""
    messages = Folder(spark, args.messages).stream(MESSAGE_SCHEMA)
    publisher = _build_publisher(spark, args)
    counter = _build_counter(spark, args)
    if args.topics and isinstance(publisher.log, LogTable):
        publisher.log.create_topics(
            spark.createDataFrame(zip(args.topics), "topic string")
        )
    if args.once:
        publish_while_counting(messages, publisher, counter)
        return
    counting = counter.start(publisher.log, args.batch_seconds)
    run_until_stopped(publisher.start(messages, PUBLISH_TRIGGER_SECONDS), counting)


def parse_job_settings(job: Callable, given: dict[str, str]) -> dict[str, object]:
    """Convert settings typed as text to the types of a job's defaults; lists take commas."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
    }
    if unknown := sorted(set(given) - set(defaults)):
        raise SystemExit(
            f"{job.__name__} has no setting {unknown[0]}; it has {list(defaults)}"
        )

    def convert(text: str, default: object) -> object:
        if isinstance(default, tuple):
            return tuple(convert(part, default[0]) for part in text.split(","))
        return text if default is None else type(default)(text)

    try:
        return {name: convert(text, defaults[name]) for name, text in given.items()}
    except ValueError as error:
        raise SystemExit(f"{job.__name__}: {error}") from None


def _read_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return _open_log_source(spark, args).stream(Start(args.topics))


def watch(spark: SparkSession, args: Arguments) -> None:
    """Keep totals, windows, sessions or alerts up to date; store and preview what changes."""
    monitor = MONITORS[args.monitor]
    summary = monitor(**parse_job_settings(monitor, dict(args.set)))
    job = SummaryJob(
        _read_stream(spark, args), summary, Folder(spark, args.output), _show
    )
    run_until_stopped(job.start(_get_trigger_seconds(args, args.every)))


def archive(spark: SparkSession, args: Arguments) -> None:
    """Copy every record once into folders by topic, date and hour."""
    job = Archive(Folder(spark, args.output))
    run_until_stopped(
        job.start(_read_stream(spark, args), _get_trigger_seconds(args, args.every))
    )


def drop_retries(spark: SparkSession, args: Arguments) -> None:
    """Copy the log without the records that a producer sent twice."""
    job = RetryDeduplicator(Folder(spark, args.output), args.within)
    run_until_stopped(
        job.start(_read_stream(spark, args), _get_trigger_seconds(args, args.every))
    )


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job on a folder of tables, and store or show its result."""
    job = discover_jobs()[args.job]
    settings = parse_job_settings(job, dict(args.set))
    if args.output and "output" in inspect.signature(job).parameters:
        settings["output"] = args.output
    result = job(spark, args.data, **settings)
    if args.output:
        result = (
            (Folder(spark, args.output) / "result").next_numbered("run_no").save(result)
        )
    _show(result)


def list_jobs() -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:<29}{inspect.getdoc(job).splitlines()[0]}")


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def partition_offset(text: str) -> tuple[tuple[str, int], int]:
    topic, partition, offset = text.rsplit(":", 2)
    return (topic, int(partition)), int(offset)


def positive_number(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def _add_key_value_option(
    command: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    command.add_argument(
        flag,
        type=name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _add_log_options(
    command: argparse.ArgumentParser, needs_output: bool = True
) -> None:
    add = command.add_argument
    add(
        "--log",
        required=True,
        help=f"Parquet file or folder, or {KAFKA_PREFIX}HOST:PORT,...",
    )
    add(
        "--output",
        required=needs_output,
        help="folder for this job's results and progress",
    )
    add("--once", action="store_true", help="handle what is waiting, then stop")
    add(
        "--files-per-delivery", type=positive_number, help="read a Parquet log in steps"
    )
    _add_key_value_option(
        command, "--kafka-option", "option for Spark's Kafka connector"
    )


def _add_subscription_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("--topics", type=topic_names, help="comma list; all topics if left out")
    add(
        "--start",
        choices=OFFSET_RESETS,
        default="latest",
        help="start without a stored position",
    )


def _add_following_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("--topics", type=topic_names, help="comma list; all topics if left out")
    add(
        "--every",
        type=positive_number,
        default=60,
        metavar="SECONDS",
        help="trigger interval",
    )


def _add_ledger_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("--group", required=True, help="consumer group")
    add("--ledger", required=True, help="Parquet folder or JDBC URL")
    add(
        "--ledger-table", default=JdbcLedger.table, help="table name in a JDBC database"
    )
    add(
        "--connections",
        type=positive_number,
        default=1,
        help="parallel JDBC connections",
    )
    _add_key_value_option(command, "--jdbc-option", "connection property, such as user")


def _add_tracking_options(command: argparse.ArgumentParser) -> None:
    _add_subscription_options(command)
    _add_ledger_options(command)
    add = command.add_argument
    add("--batch-seconds", type=positive_number, default=DEFAULT_BATCH_SECONDS)
    add(
        "--resume",
        choices=RESUME_MODES,
        default="replay",
        help="reread the last batch, or not",
    )
    add("--quiet", action="store_true", help="print nothing")


def _add_ingest_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("--topic", required=True)
    add(
        "--members",
        required=True,
        help="names and types, as in 'mode string, charge bigint'",
    )
    add(
        "--every",
        type=positive_number,
        default=60,
        metavar="SECONDS",
        help="trigger interval",
    )


def _add_offset_list(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "offsets", type=partition_offset, nargs="+", metavar="TOPIC:PARTITION:OFFSET"
    )


def _add_export_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--group", default="export", help="name under which progress is saved"
    )
    command.add_argument("--print", action="store_true", help="also print the lines")


def _add_publishing_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("--messages", required=True, help="Parquet file or folder of messages")
    add("--keyed", action="store_true", help="send keys, and place messages by them")
    add(
        "--partitions",
        type=positive_number,
        default=2,
        help="of a new or keyed Parquet topic",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallymark", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(action, *option_sets) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for add_options in option_sets:
            add_options(added)
        return added

    counting = command(count, _add_subscription_options)
    _add_log_options(counting, needs_output=False)
    counting.add_argument(
        "--batch-seconds", type=positive_number, default=PLAIN_BATCH_SECONDS
    )
    counting.add_argument("--group", help="consumer group to present to Kafka")
    counting.add_argument("--quiet", action="store_true", help="print nothing")
    command(track, _add_log_options, _add_tracking_options)
    command(recount, _add_log_options, _add_tracking_options, _add_offset_list)
    command(ingest, _add_log_options, _add_ledger_options, _add_ingest_options)
    command(export, _add_log_options, _add_subscription_options, _add_export_options)
    command(assign, _add_log_options, _add_export_options, _add_offset_list)
    command(publish, _add_log_options, _add_publishing_options)
    command(
        publish_and_count,
        _add_log_options,
        _add_publishing_options,
        _add_tracking_options,
    )

    watching = command(watch, _add_log_options, _add_following_options)
    watching.add_argument("monitor", choices=MONITORS)
    _add_key_value_option(watching, "--set", "setting of the monitor")
    command(archive, _add_log_options, _add_following_options)
    command(drop_retries, _add_log_options, _add_following_options).add_argument(
        "--within",
        type=positive_number,
        default=600,
        metavar="SECONDS",
        help="longest retry delay",
    )

    running = command(run)
    running.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="see the command jobs"
    )
    running.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    running.add_argument(
        "--output", help="folder for the result and all that the job writes"
    )
    _add_key_value_option(running, "--set", "setting of the job")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        list_jobs()
    else:
        args.action(build_session(args.master), args)
