"""Exact profiles of a stored log: offset gaps, skew, payloads, lateness and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    lag,
    lit,
    min_by,
    octet_length,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tallymark.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    millis_between,
    minute_start,
)
from tallymark.functions.text import byte_length, is_malformed, key_text, payload_bytes
from tallymark.operators.folds import value_at_max, max_of
from tallymark.operators.joins import join_side_table
from tallymark.operators.scans import offset_order, add_running_aggregates, time_order
from tallymark.schemas import PARTITION, RECORD_ID_COLUMNS
from tallymark.storage import materialize


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find the offset gaps in each partition and the arrival time of the record after each gap.

    Gaps between offset blocks are derived from the block bounds. A block's row count shows whether
    it has internal gaps, and only those blocks are compared row by row.
    """
    order = offset_order()
    block_keys = [order.block, *PARTITION]
    offset = col("record_offset")
    gap_from = col("gap_from")
    record_offsets = order.with_block(records.select(*RECORD_ID_COLUMNS, "arrived_at"))
    block_stats = materialize(
        record_offsets.groupBy(block_keys).agg(
            F.min(offset).alias("record_offset"),
            min_by("arrived_at", offset).alias("arrived_at"),
            (F.max(offset) + 1).alias("end"),
            count("*").alias("n"),
        )
    )
    between_blocks = add_running_aggregates(
        block_stats, PARTITION, order.of_blocks(), before={"gap_from": max_of("end")}
    )

    blocks_with_gaps = materialize(
        block_stats.rows.where(col("n") < col("end") - offset).select(block_keys)
    )
    prev_offset = lag(offset).over(Window.partitionBy(block_keys).orderBy(offset))
    within_blocks = join_side_table(
        record_offsets, blocks_with_gaps, block_keys, "left_semi"
    ).withColumn("gap_from", prev_offset + 1)
    return (
        between_blocks.unionByName(within_blocks, allowMissingColumns=True)
        .where(gap_from < offset)
        .select(
            *PARTITION,
            gap_from,
            offset.alias("gap_end"),
            (offset - gap_from).alias("n_missing"),
            col("arrived_at").alias("resumed_at"),
        )
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute each partition's load relative to its topic's mean, and its most frequent key."""
    key_stats = records.groupBy(*PARTITION, key_text()).agg(
        count("*").alias("n"), F.sum(payload_bytes()).alias("n_bytes")
    )
    sort_key = struct((-col("n")).alias("minus_n"), "key_text")
    partition_stats = key_stats.groupBy(PARTITION).agg(
        F.sum("n").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min(when(col("key_text").isNotNull(), sort_key)).alias("top"),
    )
    topic_mean = avg("n_records").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *PARTITION,
        "n_records",
        "n_bytes",
        (col("n_records") / topic_mean).alias("load_ratio"),
        col("top.key_text").alias("top_key"),
        zeroifnull(-col("top.minus_n")).alias("top_key_records"),
    )


def find_split_keys(records: DataFrame) -> DataFrame:
    """Find keys that span partitions of a topic and count partition switches in arrival order."""
    key_cols = ["topic", "key_text"]
    keyed_records = records.dropna(subset="record_key").select(
        *PARTITION, key_text(), unix_micros("arrived_at").alias("time")
    )
    split_keys = materialize(
        keyed_records.groupBy(key_cols)
        .agg(
            count_distinct("partition_id").alias("n_partitions"),
            count("*").alias("n_records"),
        )
        .where(col("n_partitions") > 1)
    )
    # Timestamp ties are ordered by partition, so the min, max and distinct count are sufficient.
    timestamp_stats = materialize(
        join_side_table(
            keyed_records, split_keys, key_cols, "left_semi", spread_by="time"
        )
        .groupBy(*key_cols, "time")
        .agg(
            F.min("partition_id").alias("first"),
            F.max("partition_id").alias("last"),
            (count_distinct("partition_id") - 1).alias("n_within"),
        )
    )
    lag_aggs = {
        "previous_time": max_of("time"),
        "previous": value_at_max("last", "previous_time"),
    }
    n_switches_between = count_if(col("first") != col("previous"))
    switch_counts = (
        add_running_aggregates(
            timestamp_stats, key_cols, time_order("time"), before=lag_aggs
        )
        .groupBy(key_cols)
        .agg((F.sum("n_within") + n_switches_between).alias("n_switches"))
    )
    return split_keys.rows.join(switch_counts, key_cols)


def profile_payloads(records: DataFrame) -> DataFrame:
    """Count null, empty and malformed payloads per topic, with value cardinality and sizes."""
    value_counts = records.groupBy("topic", "record_value").agg(
        count("*").alias("n"), count_if(col("record_key").isNull()).alias("n_null_keys")
    )
    n = col("n")
    value_size = byte_length("record_value")
    conditions = {
        "n_null_values": col("record_value").isNull(),
        "n_empty_values": octet_length("record_value") == 0,
        "n_malformed_values": is_malformed("record_value"),
    }
    return value_counts.groupBy("topic").agg(
        F.sum(n).alias("n_records"),
        F.sum("n_null_keys").alias("n_null_keys"),
        *(
            F.sum(when(condition, n).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        count("record_value").alias("n_distinct_values"),
        F.sum(n * value_size).alias("value_bytes"),
        F.max(value_size).alias("max_value_bytes"),
    )


def lateness_profile(records: DataFrame, late_seconds: int) -> DataFrame:
    """Count late, early and out-of-order records per partition to help size a watermark delay."""
    timestamps = records.select(*RECORD_ID_COLUMNS, "record_ts", "arrived_at")
    delay_micros = micros_between("record_ts", "arrived_at")
    out_of_order_ms = millis_between("record_ts", "newest_before")
    return (
        add_running_aggregates(
            timestamps,
            PARTITION,
            offset_order(),
            before={"newest_before": max_of("record_ts")},
        )
        .groupBy(PARTITION)
        .agg(
            count("*").alias("n_records"),
            count_if(col("record_ts").isNull()).alias("n_untimed"),
            count_if(delay_micros > late_seconds * MICROS_PER_SECOND).alias("n_late"),
            count_if(delay_micros < 0).alias("n_ahead"),
            count_if(col("record_ts") < col("newest_before")).alias("n_out_of_order"),
            greatest(F.max(out_of_order_ms), lit(0)).alias("max_disorder_ms"),
        )
    )


def roll_up_throughput(records: DataFrame) -> DataFrame:
    """Count records, bytes and exact distinct keys per topic and minute, with all subtotals."""
    key_stats = records.groupBy("topic", minute_start(), "record_key").agg(
        count("*").alias("n_records"), F.sum(payload_bytes()).alias("n_bytes")
    )
    grains = lit(["topic_minute", "topic", "minute", "total"])
    return (
        key_stats.cube("topic", "minute_start")
        .agg(
            grains[grouping_id()].alias("grain"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            count_distinct("record_key").alias("n_keys"),
        )
        .select("grain", "topic", "minute_start", "n_records", "n_bytes", "n_keys")
    )
