"""Validate seek requests against the log and resolve them to offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    unix_micros,
    when,
    zeroifnull,
)

from tallymark.functions.text import byte_length
from tallymark.operators.folds import value_at_min, max_of, lowest, row_count, total
from tallymark.operators.records import total_between_bounds
from tallymark.operators.scans import offset_order, aggregate_as_of, time_order
from tallymark.schemas import PARTITION

VALID_STATUSES = ("ok", "by_time")
UNBOUNDED_END_OFFSET = 2**63 - 1


def get_latest_start_offsets(requests: DataFrame) -> DataFrame:
    """Return each partition's ``start_offset`` from the latest request that specifies one."""
    return (
        requests.dropna(subset=[*PARTITION, "start_offset"])
        .groupBy(PARTITION)
        .agg(max_by("start_offset", "request_id").alias("start_offset"))
    )


def get_offsets_at_arrival(
    records: DataFrame, timestamp: Column, output_col: str
) -> DataFrame:
    """Return each partition's first offset to arrive at or after ``timestamp``, or its end offset."""
    offset = col("record_offset")
    first_offset = F.min(when(col("arrived_at") >= timestamp, offset))
    return records.groupBy(PARTITION).agg(
        coalesce(first_offset, F.max(offset) + 1).alias(output_col)
    )


def validate_seek_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Add each request's ``status`` and ``next_offset``, the first offset it would read."""
    start = col("start_offset")
    # The adjacent offsets show whether the partition exists and whether the start is in range.
    with_neighbors = aggregate_as_of(
        requests,
        {"near": zeroifnull(start)},
        records,
        PARTITION,
        offset_order(),
        below={"previous": max_of("record_offset")},
        onward={"next": lowest("record_offset")},
    )
    previous = col("near.previous")
    following = col("near.next")
    missing_partition = col("topic").isNull() | col("partition_id").isNull()
    status = (
        when(
            missing_partition | (start.isNull() & col("start_time").isNull()),
            "incomplete",
        )
        .when(previous.isNull() & following.isNull(), "unknown_partition")
        .when(start.isNull(), "by_time")
        .when(col("until_offset") <= start, "empty_range")
        .when(previous.isNull() & (following > start), "too_old")
        .when(following.isNull() & (start > previous + 1), "too_new")
        .otherwise("ok")
    )
    next_offset = when(start.isNotNull(), following).alias("next_offset")
    return with_neighbors.select(*requests.columns, status.alias("status"), next_offset)


def get_offsets_for_times(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the lowest offset whose event time is at or after each request's ``start_time``."""
    timestamped = records.dropna(subset="record_ts").withColumn(
        "time", unix_micros("record_ts")
    )
    return aggregate_as_of(
        requests.dropna(subset="start_time").select(
            "request_id", *PARTITION, "start_time"
        ),
        {"found": unix_micros("start_time")},
        timestamped,
        PARTITION,
        time_order("time"),
        onward={
            "found_offset": lowest("record_offset"),
            "found_ts": value_at_min("record_ts", "found_offset"),
        },
    ).select("request_id", "found.*")


def compute_replay_sizes(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records and bytes each request would read. Cost is independent of range size."""
    with_bounds = aggregate_as_of(
        requests.dropna(subset="start_offset").drop("start_time"),
        {
            "low": col("start_offset"),
            "high": coalesce("until_offset", lit(UNBOUNDED_END_OFFSET)),
        },
        records,
        PARTITION,
        offset_order(),
        below={
            "n": row_count(),
            "bytes": total(byte_length("record_value")),
            "previous": max_of("record_offset"),
        },
        onward={"next": lowest("record_offset")},
    )
    has_records = total_between_bounds("n") > 0
    return with_bounds.select(
        "request_id",
        total_between_bounds("n").alias("n_records"),
        total_between_bounds("bytes").alias("value_bytes"),
        when(has_records, col("low.next")).alias("first_offset"),
        when(has_records, col("high.previous")).alias("last_offset"),
    )
