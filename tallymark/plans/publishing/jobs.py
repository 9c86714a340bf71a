"""Jobs that publish queued messages to a log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tallymark.functions.text import key_text, value_text
from tallymark.functions.topics import is_valid_topic
from tallymark.operators.joins import join_side_table
from tallymark.operators.outgoing import by_key, encode, in_turn, is_accepted
from tallymark.schemas import PARTITION, RECORD_ID_COLUMNS, RECORD_SCHEMA
from tallymark.sources.count_tables import TrackedCounts
from tallymark.sources.dataset import Dataset
from tallymark.sources.kafka import KafkaLog
from tallymark.sources.ledger import ParquetLedger
from tallymark.sources.log_table import PUBLISHED_SCHEMA, LogTable
from tallymark.storage import resolve_output_folder, materialize
from tallymark.streaming import drills
from tallymark.streaming.publishing import Publisher, publish_while_counting
from tallymark.streaming.runner import to_standard_error
from tallymark.streaming.tracked import TrackedCounter

BOOTSTRAP_SERVERS_CONFIG_KEY = "spark.tallymark.bootstrapServers"


def encode_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode queued messages as records, and quarantine those with an invalid topic or size."""
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    encoded_df = materialize(
        encode(dataset.messages, limits=dataset.topic_settings)
    ).rows
    accepted_df = encoded_df.where(is_accepted()).select(
        "topic", col("record_key").alias("key"), col("record_value").alias("value")
    )
    (output_folder / "records").write(accepted_df)
    (output_folder / "quarantine").write(encoded_df.where(~is_accepted()))
    return encoded_df.select(
        "message_id",
        "topic",
        F.hex("record_key").alias("key_hex"),
        F.hex("record_value").alias("value_hex"),
        "n_bytes",
        "status",
    )


def topic_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish queued messages without keys to a copy of the log, partitioned round-robin."""
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    log = LogTable.create(output_folder / "log")
    if not log.segment("copy").exists():
        log.append(dataset.records, "copy")
    segment_name = Publisher(log, output_folder).publish(dataset.messages)
    return (
        log.segment(segment_name)
        .read(RECORD_SCHEMA)
        .select(*RECORD_ID_COLUMNS, value_text())
    )


def stream_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_partitions: int = 16,
) -> DataFrame:
    """Stream queued messages to a new key-partitioned log across one restart, and read it back."""
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    log = LogTable.create(output_folder / "log", placement=by_key(n_partitions))
    message_id = col("message_id")
    split = drills.RestartSplit.where(
        message_id < drills.compute_midpoint(dataset.messages, message_id)
    )
    for messages in split.stages(dataset.message_stream):
        Publisher(log, output_folder, keyed=True).start(messages).awaitTermination()
    return log.folder.read(PUBLISHED_SCHEMA).select(
        "message_id", "topic", key_text(), value_text(), "partition_id", "record_offset"
    )


def publish_and_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = "signals",
) -> DataFrame:
    """Publish a topic's messages, backdated to enqueue time, as the resumable job counts them."""
    output_folder = resolve_output_folder(spark, output)
    messages = Dataset(spark, data_dir).messages.where(col("topic") == topic)
    publisher = Publisher(
        LogTable.create(output_folder / "log"), output_folder, backdated=True
    )
    counter = TrackedCounter.in_folder(
        output_folder, "counter", topics=[topic], offset_reset="earliest"
    )
    publish_while_counting(messages, publisher, counter)
    return counter.results.value_counts()


def track_empty_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_partitions: int = 16,
) -> DataFrame:
    """Publish and count across a restart, tracking partitions that were still empty at shutdown.

    The first run sends one message to each newly created topic, and the second run sends the rest.
    """
    messages = Dataset(spark, data_dir).messages
    output_folder = resolve_output_folder(spark, output)
    valid_messages = messages.where(is_valid_topic())
    first_message_ids = materialize(
        valid_messages.groupBy("topic").agg(F.min("message_id").alias("message_id"))
    )
    log = LogTable.create(output_folder / "log", placement=in_turn(n_partitions))
    log.create_topics(first_message_ids.rows)
    job = TrackedCounter.in_folder(output_folder, "counter", echo=to_standard_error)

    def run_stage(
        counter: TrackedCounter, join_type: str, offset_col: str
    ) -> DataFrame:
        current_run = counter.open_run(log)
        Publisher(log, output_folder).publish(
            join_side_table(messages, first_message_ids, ["message_id"], join_type)
        )
        current_run.start(log).awaitTermination()
        return materialize(
            job.ledger.read()
            .groupBy(PARTITION)
            .agg(F.max("end_offset").alias(offset_col))
        ).rows

    stop_offsets = run_stage(job, "left_semi", "stop_offset")
    end_offsets = run_stage(job.restarted(), "left_anti", "end_offset")
    partition_counts = (
        job.results.in_force()
        .groupBy(PARTITION)
        .agg(
            F.sum("n_records").alias("n_records"),
            count_distinct(struct("value_text")).alias("n_values"),
        )
    )
    return (
        stop_offsets.join(end_offsets, PARTITION)
        .join(partition_counts, PARTITION, "left")
        .fillna(0)
    )


def live_broker_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "signals",
    group_id: str = "live-counter",
    batch_seconds: int = 5,
) -> DataFrame:
    """Publish and count concurrently in processing-time batches, and return totals per value.

    Uses the Kafka brokers in ``bootstrap_servers`` or ``spark.tallymark.bootstrapServers``.
    If neither is set, falls back to a new log table in the output folder.
    """
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    brokers = bootstrap_servers or spark.conf.get(BOOTSTRAP_SERVERS_CONFIG_KEY, None)
    log = (
        KafkaLog(spark, brokers) if brokers else LogTable.create(output_folder / "log")
    )
    ledger = ParquetLedger.written(output_folder / "ledger", dataset.ledger_rows)
    counter = TrackedCounter(
        ledger, TrackedCounts(output_folder), group_id, [topic], batch_seconds
    )
    messages = dataset.message_stream().where(col("topic") == topic)
    publish_while_counting(
        messages, Publisher(log, output_folder), counter, batch_seconds
    )
    return (
        counter.results.value_counts()
        .groupBy("value_text")
        .agg(F.sum("n").alias("n"), count("*").alias("n_batches"))
    )
