"""Convert queued messages to records: validation, encoding, and partition and offset assignment."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullifzero,
    pmod,
    raise_error,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.functions.clock import floor_div
from tallymark.functions.text import encode_text, payload_bytes
from tallymark.functions.topics import is_valid_topic
from tallymark.operators.joins import join_side_table
from tallymark.operators.scans import add_row_numbers, offset_order
from tallymark.schemas import PARTITION
from tallymark.storage import MaterializedTable


@dataclass(frozen=True)
class PartitionAssigner:
    """Strategy for assigning a ``partition_id`` and a ``record_offset`` to outgoing messages.

    ``place`` receives each partition's ``log_end`` at the start of publishing (null for partitions
    created later) and ``n_sent``, the number of messages sent to it since then.
    """

    place: Callable[[DataFrame, MaterializedTable], DataFrame]
    new_topic_partitions: int


def encode(
    messages: DataFrame, keyed: bool = True, limits: MaterializedTable | None = None
) -> DataFrame:
    """Encode one record per message, with its size and a ``status`` of ``ok`` or a rejection reason.

    ``limits`` holds the topic settings; a topic without ``max_message_bytes`` has no size limit.
    """
    key = encode_text("message_key") if keyed else lit(None).cast("binary")
    message_id = coalesce("message_id", raise_error("every message needs a message_id"))
    outgoing = messages.select(
        message_id.alias("message_id"),
        "topic",
        key.alias("record_key"),
        encode_text("message_value").alias("record_value"),
        col("created_at").alias("record_ts"),
    ).dropDuplicates(["message_id"])
    columns = [*outgoing.columns, payload_bytes().alias("n_bytes")]

    status = when(~is_valid_topic(), "bad_topic")
    if limits is not None:
        outgoing = join_side_table(
            outgoing, limits, ["topic"], "left", spread_by="message_id"
        )
        status = status.when(payload_bytes() > col("max_message_bytes"), "too_large")
    return outgoing.select(*columns, status.otherwise("ok").alias("status"))


def is_accepted() -> Column:
    return col("status") == "ok"


def hashed_partition(n_partitions: int, *fallback_cols: str) -> Column:
    """Choose a partition by hashing the record key, or ``fallback_cols`` if the key is null."""
    has_key = col("record_key").isNotNull()
    hash_value = when(has_key, xxhash64("record_key")).otherwise(
        xxhash64(*fallback_cols)
    )
    return pmod(hash_value, lit(n_partitions))


def in_turn(new_topic_partitions: int = 2) -> PartitionAssigner:
    """Return an assigner that round-robins messages over a topic's partitions by ``message_id``.

    The rotation continues across deliveries, so small batches are also distributed evenly.
    """

    def assign_partitions(
        outgoing: DataFrame, end_offsets: MaterializedTable
    ) -> DataFrame:
        partition_index = (
            row_number().over(Window.partitionBy("topic").orderBy("partition_id")) - 1
        )
        partitions = end_offsets.derived(
            end_offsets.rows.dropna().select(
                *PARTITION, "log_end", partition_index.alias("seat")
            )
        )
        topic_stats = end_offsets.derived(
            end_offsets.rows.groupBy("topic").agg(
                nullifzero(count("log_end")).alias("n_seats"),
                F.sum("n_sent").alias("n_sent"),
            )
        )
        numbered = add_row_numbers(
            outgoing, ["topic"], offset_order("message_id"), "turn"
        )
        assigned = (
            join_side_table(
                numbered, topic_stats, ["topic"], "left", spread_by="message_id"
            )
            .fillna({"n_seats": new_topic_partitions, "n_sent": 0})
            .withColumn("turn", col("n_sent") + col("turn"))
            .withColumn("seat", col("turn") % col("n_seats"))
        )
        offset = zeroifnull("log_end") + floor_div(col("turn"), col("n_seats"))
        return join_side_table(
            assigned, partitions, ["topic", "seat"], "left", spread_by="message_id"
        ).select(
            *outgoing.columns,
            coalesce("partition_id", "seat").alias("partition_id"),
            offset.alias("record_offset"),
        )

    return PartitionAssigner(assign_partitions, new_topic_partitions)


def by_key(n_partitions: int) -> PartitionAssigner:
    """Return an assigner that hashes messages over ``n_partitions``, preserving per-key order."""

    def assign_partitions(
        outgoing: DataFrame, end_offsets: MaterializedTable
    ) -> DataFrame:
        assigned = outgoing.withColumn(
            "partition_id", hashed_partition(n_partitions, "message_id")
        )
        numbered = add_row_numbers(
            assigned, PARTITION, offset_order("message_id"), "turn"
        )
        offset = zeroifnull("log_end") + zeroifnull("n_sent") + col("turn")
        return join_side_table(
            numbered, end_offsets, PARTITION, "left", spread_by="message_id"
        ).select(*assigned.columns, offset.alias("record_offset"))

    return PartitionAssigner(assign_partitions, n_partitions)
