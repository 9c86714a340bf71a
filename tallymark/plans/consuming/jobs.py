"""Streaming jobs that consume and count log records by subscription or partition assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tallymark.operators.joins import join_side_table
from tallymark.operators.positions import explode_subscriptions
from tallymark.operators.records import decode
from tallymark.operators.seeks import get_latest_start_offsets
from tallymark.schemas import PARTITION
from tallymark.sources.count_tables import TrackedCounts
from tallymark.sources.dataset import Dataset
from tallymark.sources.ledger import ParquetLedger
from tallymark.sources.log import Start
from tallymark.storage import resolve_output_folder, materialize
from tallymark.streaming.counting import (
    PlainCounter,
    validate_job_settings,
    group_value_counts,
)
from tallymark.streaming.drills import RestartSplit, compute_arrival_midpoint
from tallymark.streaming.exports import drain_stream
from tallymark.streaming.ingest import TypedIngest
from tallymark.streaming.runner import to_standard_error
from tallymark.streaming.summaries import SummaryJob, partition_totals
from tallymark.streaming.tracked import TrackedCounter


def topic_subscribe(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = "signals",
) -> DataFrame:
    """Stream all partitions of one topic into a table of decoded records."""
    records = Dataset(spark, data_dir).log.stream(Start((topic,)))
    return drain_stream(
        decode(records).drop("repaired"), resolve_output_folder(spark, output)
    )


def topic_subscribe_multi(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count partitions and records for each job's comma-separated topics in one shared log read."""
    dataset = Dataset(spark, data_dir)
    subscriptions = materialize(
        explode_subscriptions(dataset.job_settings).select("group_id", "topic")
    )
    stream = dataset.log.stream()
    records = join_side_table(
        stream,
        subscriptions,
        ["topic"],
        "left_semi",
        "record_offset",
        like=dataset.records,
    )
    partition_counts = SummaryJob(
        records, partition_totals(), resolve_output_folder(spark, output)
    ).run()
    topic_counts = partition_counts.groupBy("topic").agg(
        count("*").alias("n_partitions"), F.sum("n_records").alias("n_records")
    )
    return (
        subscriptions.rows.join(topic_counts, "topic", "left")
        .select("group_id", "topic", "n_partitions", "n_records")
        .fillna(0)
    )


def assign_from_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream only the requested partitions, each from the offset in its latest seek request."""
    dataset = Dataset(spark, data_dir)
    records = dataset.log.stream(
        Start.assign(materialize(get_latest_start_offsets(dataset.seek_requests)))
    )
    return drain_stream(
        decode(records).drop("repaired"), resolve_output_folder(spark, output)
    )


def stream_value_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = "signals",
    batch_seconds: int = 15,
) -> DataFrame:
    """Count a topic's values per batch from the earliest offset, printing each batch to stderr."""
    records = Dataset(spark, data_dir).log.stream(Start((topic,)))
    counter = PlainCounter(
        records, resolve_output_folder(spark, output), batch_seconds, to_standard_error
    )
    counter.start().awaitTermination()
    return counter.counts()


def stream_tracked_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group_id: str = "counter-main",
    topics: str | None = None,
    batch_seconds: int = 5,
) -> DataFrame:
    """Resume a group from a copy of the ledger, count values per batch and record offset ranges."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    ledger = ParquetLedger.written(output_dir / "ledger", dataset.ledger_rows)
    job = TrackedCounter(
        ledger, TrackedCounts(output_dir), group_id, topics, batch_seconds
    )
    job.start(dataset.log).awaitTermination()
    return job.results.value_counts()


def batch_fanout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: str | None = None,
    batch_seconds: int = 5,
) -> DataFrame:
    """Write each batch to both the counts table and the ledger, then join their per-batch totals."""
    output_dir = resolve_output_folder(spark, output)
    job = TrackedCounter.in_folder(
        output_dir,
        "fanout",
        topics=topics,
        batch_seconds=batch_seconds,
        offset_reset="earliest",
    )
    job.start(Dataset(spark, data_dir).log).awaitTermination()
    # Ledger rows have no batch ID, so semi-join each batch's offset ranges against the ledger.
    range_keys = [*PARTITION, "from_offset", "end_offset"]
    range_totals = (
        job.results.progress()
        .join(job.ledger.read().select(range_keys).distinct(), range_keys, "left_semi")
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_ranges"),
            F.sum(col("end_offset") - col("from_offset")).alias("n_offsets"),
        )
    )
    value_totals = (
        job.results.value_counts()
        .groupBy("batch_id")
        .agg(count("*").alias("n_values"), F.sum("n").alias("n_counted"))
    )
    return range_totals.join(value_totals, "batch_id", "full").fillna(0)


def configured_stream_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count values for each configured job's topics and interval, and summarize each batch."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    jobs = validate_job_settings(dataset.job_settings)
    is_valid = col("rejection").isNull()
    (output_dir / "rejected_jobs").next_numbered("run_no").write(jobs.where(~is_valid))
    counts = SummaryJob(
        dataset.log.stream(), group_value_counts(jobs.where(is_valid)), output_dir
    ).run()
    return counts.groupBy("group_id", "batch_id").agg(
        F.sum("n").alias("n_records"),
        count("*").alias("n_values"),
        F.max("n").alias("top_count"),
    )


def stream_typed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = "device_state",
    group_id: str = "typed-ingest",
    members: str = "mode string, charge bigint, build bigint",
) -> DataFrame:
    """Ingest a topic's JSON into a typed table, restarting once and quarantining invalid records."""
    log = Dataset(spark, data_dir).log
    output_dir = resolve_output_folder(spark, output)
    ledger = ParquetLedger.create(output_dir / "ledger")
    job = TypedIngest(ledger, output_dir, group_id, topic, StructType.fromDDL(members))
    records = log.read((topic,))
    for source in (
        log.only(
            RestartSplit.in_offset_order(
                records, compute_arrival_midpoint(records)
            ).early
        ),
        log,
    ):
        job.start(source).awaitTermination()
    quarantined = job.quarantine().drop("record_key", "record_value")
    return job.table().unionByName(quarantined, allowMissingColumns=True)
