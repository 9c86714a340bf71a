"""Match records by key and arrival time without a per-key cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    min_by,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from tallymark.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    interval_index,
    micros_between,
)
from tallymark.functions.text import decode_text, key_text, value_text
from tallymark.operators.batches import explode_range
from tallymark.operators.folds import max_of, lowest, row_count
from tallymark.operators.joins import join_side_table
from tallymark.operators.records import total_between_bounds
from tallymark.operators.scans import aggregate_as_of, time_order
from tallymark.schemas import PARTITION, CREATE_TIME_TYPE, RECORD_ID_COLUMNS
from tallymark.storage import materialize

# Field order matters: states are compared as structs to determine which is newer.
STATE_SCHEMA = (
    "record_key binary, state struct<arrived_at: timestamp, partition_id: bigint, "
    "record_offset: bigint, record_value: binary>"
)

# Hot-key detection counts fingerprints in chunks of this size; less than one chunk is never hot.
STATE_CHUNK_SIZE = 1_024


def _record_fingerprint() -> Column:
    """Return a SHA-256 of the fields a retry repeats.

    Length prefixes preserve field boundaries and distinguish null from empty values.
    """
    field_names = ["topic", "record_key", "record_value"]
    lengths = [coalesce(octet_length(name), lit(-1)) for name in field_names]
    header = concat_ws(",", "partition_id", unix_micros("record_ts"), *lengths, lit(""))
    content = [coalesce(col(name).cast("binary"), lit(b"")) for name in field_names]
    return unhex(sha2(concat(header.cast("binary"), *content), 256))


def fingerprint_records(records: DataFrame) -> DataFrame:
    """Return the ID, arrival time and fingerprint of each record for retry detection.

    Only producer timestamps can identify a retry, so records without one are excluded.
    """
    timestamped = records.where(col("ts_type") == CREATE_TIME_TYPE).dropna(
        subset="record_ts"
    )
    return timestamped.select(
        *RECORD_ID_COLUMNS, "arrived_at", _record_fingerprint().alias("fingerprint")
    )


def find_retry_duplicates(fingerprints: DataFrame, within_seconds: int) -> DataFrame:
    """Find records that duplicate a lower-offset record arriving within ``within_seconds``.

    Arrival times are bucketed into intervals of that length. Only a fingerprint's lowest offset in
    each interval can be retained, so each record is compared with at most three such records,
    regardless of how many duplicates it has.
    """
    fingerprints = fingerprints.withColumns(
        {"short": xxhash64("fingerprint"), "interval": interval_index(within_seconds)}
    )
    counts = materialize(fingerprints.groupBy("short").count().where(col("count") > 1))
    duplicate_hashes = counts.derived(counts.rows.select("short"))
    # One row per chunk preserves the hot keys, which avoids another scan of the fingerprints.
    chunks = explode_range(
        counts.rows, "lot", lit(1), floor_div(col("count"), STATE_CHUNK_SIZE)
    )
    candidates = materialize(
        join_side_table(
            fingerprints,
            duplicate_hashes,
            ["short"],
            "left_semi",
            "record_offset",
            chunks,
        )
    ).rows

    join_keys = ["fingerprint", "interval"]
    interval = col("interval")
    nearby_min_offsets = materialize(
        candidates.groupBy(join_keys)
        .agg(
            F.min("record_offset").alias("twin_offset"),
            min_by("arrived_at", "record_offset").alias("twin_arrival"),
        )
        .withColumn("interval", explode(sequence(interval - 1, interval + 1)))
    )
    arrival_gap_micros = F.abs(micros_between("arrived_at", "twin_arrival"))
    return (
        join_side_table(
            candidates, nearby_min_offsets, join_keys, spread_by="record_offset"
        )
        .where(col("record_offset") != col("twin_offset"))
        .where(arrival_gap_micros <= within_seconds * MICROS_PER_SECOND)
        .select(
            *PARTITION, greatest("record_offset", "twin_offset").alias("record_offset")
        )
        .distinct()
    )


def match_replies(
    requests: DataFrame, replies: DataFrame, early_seconds: int, late_seconds: int
) -> DataFrame:
    """Count same-key replies in each request's time window and compute the first reply's latency."""
    arrival_micros = unix_micros("arrived_at").alias("time")
    bounds = {
        "low": col("time") - early_seconds * MICROS_PER_SECOND,
        "high": col("time") + late_seconds * MICROS_PER_SECOND + 1,
    }
    aggregated = aggregate_as_of(
        requests.select("partition_id", "record_offset", "record_key", arrival_micros),
        bounds,
        replies.select("record_key", arrival_micros).dropna(),
        ["record_key"],
        time_order("time"),
        below={"n": row_count()},
        onward={"earliest": lowest("time")},
    )
    n_replies = total_between_bounds("n")
    latency_ms = floor_div(col("low.earliest") - col("time"), 1_000)
    return aggregated.select(
        "partition_id",
        "record_offset",
        n_replies.alias("n_replies"),
        when(n_replies > 0, latency_ms).alias("reply_ms"),
    )


def to_state_updates(records: DataFrame) -> DataFrame:
    """Convert each record with a non-null key to a ``state`` update for that key."""
    state = struct("arrived_at", "partition_id", "record_offset", "record_value")
    return records.dropna(subset="record_key").select(
        "record_key", state.alias("state")
    )


def join_state_as_of_arrival(records: DataFrame, states: DataFrame) -> DataFrame:
    """Decode each record and join its key's latest state at or before its arrival time.

    ``status`` is ``unknown`` without a state, ``deleted`` if its value is null, else ``matched``.
    """
    joined = aggregate_as_of(
        records,
        {"seen": unix_micros("arrived_at") + 1},
        states.withColumn("time", unix_micros("state.arrived_at")),
        ["record_key"],
        time_order("time"),
        below={"state": max_of("state")},
    )
    state = col("seen.state")
    status = when(state.isNull(), "unknown").when(
        state["record_value"].isNull(), "deleted"
    )
    return joined.select(
        "partition_id",
        "record_offset",
        key_text(),
        value_text(),
        status.otherwise("matched").alias("status"),
        decode_text("seen.state.record_value").alias("state_text"),
        state["arrived_at"].alias("state_at"),
    )
