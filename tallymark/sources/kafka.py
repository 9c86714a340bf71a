"""Kafka-backed message log, accessed through Spark's ``spark-sql-kafka-0-10`` connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    from_json,
    lit,
    struct,
    when,
)

from tallymark.operators.positions import build_reader_options
from tallymark.schemas import NO_TIMESTAMP_TYPE, START_SCHEMA
from tallymark.sources.log import Log, Sender, Start, Topics
from tallymark.storage import create_empty_df, create_scratch_folder

CONNECTOR = "kafka"
MAX_OFFSETS_OPTION = "maxOffsetsPerTrigger"
# Sentinel for a partition's earliest offset in the connector's offsets JSON.
EARLIEST_OFFSET = -2


def _build_subscribe_options(topics: Topics) -> dict[str, str]:
    return (
        {"subscribePattern": ".*"}
        if topics is None
        else {"subscribe": ",".join(topics)}
    )


def _offsets_to_json(offsets_df: DataFrame) -> Row:
    """Serialize start offsets to the connector's JSON format.

    Negative offsets are mapped to earliest, because the connector would treat -1 as latest.
    """
    start = col("start_offset")
    normalized_start = when(start < 0, EARLIEST_OFFSET).otherwise(start)
    return build_reader_options(
        offsets_df.withColumn("start_offset", normalized_start)
    ).first()


def build_start_options(start: Start) -> dict[str, str]:
    """Build the source options that select the partitions to read and their starting offsets."""
    serialized = _offsets_to_json(start.offsets.rows) if start.offsets else None
    if not (serialized and serialized.n_partitions):
        if start.assigned:
            raise ValueError("there is no partition to assign")
        return {**_build_subscribe_options(start.topics), "startingOffsets": "earliest"}
    partition_options = (
        {"assign": serialized.assign_json}
        if start.assigned
        else _build_subscribe_options(start.topics)
    )
    return {**partition_options, "startingOffsets": serialized.offsets_json}


def _to_records(kafka_df: DataFrame, arrived_at: Column) -> DataFrame:
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        when(col("timestampType") != NO_TIMESTAMP_TYPE, col("timestamp")).alias(
            "record_ts"
        ),
        col("timestampType").alias("ts_type"),
        arrived_at.alias("arrived_at"),
    )


@dataclass(frozen=True)
class KafkaLog(Log):
    """A log backed by the topics of one Kafka cluster.

    ``options``, such as ``maxOffsetsPerTrigger``, are passed through to the connector. If
    ``group_id`` is set, readers use it as their consumer group ID.

    Kafka does not store arrival times. Streaming reads use the trigger time, so batches follow
    the wall clock; batch reads fall back to the record timestamp.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    group_id: str | None = None

    @property
    def delivers_in_steps(self) -> bool:
        return any(name.lower() == MAX_OFFSETS_OPTION.lower() for name in self.options)

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _reader_options(self, **overrides: str) -> dict[str, str]:
        group_options = {"kafka.group.id": self.group_id} if self.group_id else {}
        return group_options | self._options() | overrides

    def _source(self, **options: str) -> DataFrame:
        return self.spark.readStream.load(
            format=CONNECTOR, **self._reader_options(**options)
        )

    def read(self, topics: Topics = None) -> DataFrame:
        options = self._reader_options(**_build_subscribe_options(topics))
        return _to_records(
            self.spark.read.load(format=CONNECTOR, **options), col("timestamp")
        )

    def reset_offsets(self, topics: Topics, offset_reset: str) -> DataFrame:
        """Resolve offsets by running one trigger limited to zero records and reading its progress."""
        options = {
            **_build_subscribe_options(topics),
            "startingOffsets": offset_reset,
            MAX_OFFSETS_OPTION: "0",
        }
        query = (
            self._source(**options)
            .writeStream.format("noop")
            .trigger(availableNow=True)
            .start(checkpointLocation=create_scratch_folder(self.spark).path)
        )
        query.awaitTermination()
        if any(progress.numInputRows for progress in query.recentProgress):
            raise RuntimeError(f"the connector went past the {offset_reset} offsets")
        offsets = from_json(
            lit(query.lastProgress.sources[0].endOffset),
            "map<string, map<string, bigint>>",
        )
        return (
            self.spark.tvf.explode(offsets)
            .toDF("topic", "partitions")
            .select(
                "topic", explode("partitions").alias("partition_id", "start_offset")
            )
            .withColumn("partition_id", col("partition_id").cast("bigint"))
        )

    def created_partitions(self, topics: Topics) -> DataFrame:
        return create_empty_df(self.spark, START_SCHEMA)

    def stream(self, start: Start = Start()) -> DataFrame:
        return _to_records(
            self._source(**build_start_options(start)), current_timestamp()
        )

    def sender(self) -> Sender:
        def send(outgoing_df: DataFrame, idempotency_key: str) -> None:
            """Publish at least once; consumers can deduplicate on the ``message_id`` header."""
            message_id = col("message_id").cast("string").cast("binary")
            header = struct(lit("message_id").alias("key"), message_id.alias("value"))
            outgoing_df.select(
                "topic",
                col("record_key").alias("key"),
                col("record_value").alias("value"),
                array(header).alias("headers"),
            ).write.save(format=CONNECTOR, mode="append", **self._options())

        return send
