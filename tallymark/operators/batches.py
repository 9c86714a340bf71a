"""Per-batch counts and offset ranges.

A batch is an epoch-aligned interval of arrival time, so a streaming job and a backfill of the
stored log produce the same batch boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from tallymark.functions.clock import batch_id, interval_index
from tallymark.functions.text import value_text
from tallymark.schemas import PARTITION
from tallymark.storage import materialize

# Long sequences are generated in chunks of this length so that no row holds a huge array.
CHUNK_LENGTH = 4_096
# A streaming job processes at most this many batches at once.
SHORT_RANGE_LENGTH = 64
# Maximum number of per-batch counters aggregated in a single row.
MAX_COUNTERS = 16

_BLOCK_BITS = 6
_BLOCK_MASK = 2**_BLOCK_BITS - 1


def get_column_range(df: DataFrame, column: str = "batch_id") -> range:
    """Return the range from a column's minimum through its maximum; empty if there are no rows."""
    first, last = df.agg(F.min(column), F.max(column)).first()
    return range(0) if first is None else range(first, last + 1)


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Repeat each row for every integer from ``first`` through ``last``, as the column ``name``."""
    return _explode_chunks(_split_range_into_chunks(df, first, last), name, last)


def _split_range_into_chunks(df: DataFrame, first: Column, last: Column) -> DataFrame:
    chunk_starts = sequence(
        first.cast("bigint"), last.cast("bigint"), lit(CHUNK_LENGTH)
    )
    return df.withColumn("_piece", explode(when(first <= last, chunk_starts)))


def _explode_chunks(chunks: DataFrame, name: str, last: Column) -> DataFrame:
    chunk_start = col("_piece")
    numbers = sequence(
        chunk_start, least(chunk_start + CHUNK_LENGTH - 1, last.cast("bigint"))
    )
    return chunks.withColumn(name, explode(numbers)).drop("_piece")


def weighted_values(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``extra_columns``, each record's full value, and a weight ``n`` of 1 for summing."""
    return records.select(
        *extra_columns, value_text(), lit(1).cast("bigint").alias("n")
    )


def value_counts(records: DataFrame, batch_seconds: int) -> DataFrame:
    """Count each value per batch. Values are not tokenized or trimmed, and nulls are counted."""
    weighted = weighted_values(records, batch_id(batch_seconds))
    return weighted.groupBy("batch_id", "value_text").agg(F.sum("n").alias("n"))


def value_counts_by_interval(records: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Count values per batch for several batch intervals.

    Batch boundaries align once per cycle, the least common multiple of the intervals. If a cycle
    has at most ``MAX_COUNTERS`` batches, each gets a counter in one row per cycle and value, so one
    scan and one shuffle serve all intervals. Otherwise each interval is counted separately.
    """
    intervals, cycle = sorted(set(intervals)), math.lcm(*intervals)
    if intervals[0] < 1:
        raise ValueError(f"a batch must last at least one second, not {intervals[0]}")
    if sum(cycle // seconds for seconds in intervals) > MAX_COUNTERS:
        per_interval = (
            value_counts_by_interval(records, [seconds]) for seconds in intervals
        )
        return reduce(DataFrame.unionByName, per_interval)

    counters = [
        struct(
            lit(seconds).alias("batch_seconds"),
            (col("cycle") * (cycle // seconds) + start // seconds).alias("batch_id"),
            count_if(col("second").between(start, start + seconds - 1)).alias("n"),
        )
        for seconds in intervals
        for start in range(0, cycle, seconds)
    ]
    return (
        records.withColumn("second", pmod(unix_seconds("arrived_at"), lit(cycle)))
        .groupBy(interval_index(cycle).alias("cycle"), value_text())
        .agg(array(*counters).alias("counters"))
        .select("value_text", inline("counters"))
        .where(col("n") > 0)
        .select("batch_seconds", "batch_id", "value_text", "n")
    )


def fill_missing_batches(
    per_batch: DataFrame, batch_range: range | None = None
) -> DataFrame:
    """Add a row of nulls for each missing batch in ``batch_range`` (default: first to last)."""
    if batch_range is None:
        per_batch = materialize(per_batch).rows
        batch_range = get_column_range(per_batch)
    all_batches = per_batch.sparkSession.range(
        batch_range.start, batch_range.stop
    ).toDF("batch_id")
    return all_batches.join(per_batch, "batch_id", "left")


def count_records_per_batch(records: DataFrame, batch_seconds: int) -> DataFrame:
    """Count the records in every batch, with 0 for empty batches."""
    counts = records.groupBy(batch_id(batch_seconds)).agg(count("*").alias("n_records"))
    return fill_missing_batches(counts).fillna(0)


def _offset_aggregates() -> list[Column]:
    return [
        count("*").alias("n_records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    ]


def partition_activity(records: DataFrame, batch_seconds: int) -> DataFrame:
    """Return the record count and the first and last offset per batch and partition."""
    return records.groupBy(batch_id(batch_seconds), *PARTITION).agg(
        *_offset_aggregates()
    )


def counts_with_offset_bitmaps(records: DataFrame, batch_seconds: int) -> DataFrame:
    """Return partition activity per value and 64-offset block, with a bitmap of counted offsets.

    :func:`exclude_offset_ranges` uses the ``offset_bits`` bitmap to subtract any offset range
    from a count.
    """
    offset = col("record_offset")
    block = shiftright(offset, _BLOCK_BITS).alias("block")
    bitmap = bit_or(_shift_left(1, offset.bitwiseAND(_BLOCK_MASK))).alias("offset_bits")
    grouped = records.groupBy(batch_id(batch_seconds), *PARTITION, value_text(), block)
    return grouped.agg(*_offset_aggregates(), bitmap).drop("block")


def exclude_offset_ranges(counts: DataFrame, offset_ranges: Column) -> DataFrame:
    """Subtract the records in ``offset_ranges`` from counts that have offset bitmaps.

    ``offset_ranges`` is an array of structs with inclusive ``low`` and ``high`` bounds.
    """
    block_end = col("first_offset").bitwiseOR(_BLOCK_MASK)
    block_start = block_end - _BLOCK_MASK

    def clear_range(bitmap: Column, bounds: Column) -> Column:
        low = greatest(bounds["low"], block_start)
        high = least(bounds["high"], block_end)
        mask = _shift_left(-1, low - block_start).bitwiseXOR(
            _shift_left(-2, high - block_start)
        )
        return when(low <= high, bitmap.bitwiseAND(bitwise_not(mask))).otherwise(bitmap)

    n_remaining = bit_count(aggregate(offset_ranges, col("offset_bits"), clear_range))
    adjusted = counts.withColumn("n_records", coalesce(n_remaining, "n_records"))
    return adjusted.where(col("n_records") > 0)


def _shift_left(value: int, n_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("bigint"), n_bits.cast("int"))


def merge_activity(activity: DataFrame) -> DataFrame:
    """Roll up finer-grained activity to one row per batch and partition."""
    return activity.groupBy("batch_id", *PARTITION).agg(
        F.sum("n_records").alias("n_records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def sum_across_partitions(activity: DataFrame) -> DataFrame:
    """Roll up per-value activity to counts per batch and value."""
    return activity.groupBy("batch_id", "value_text").agg(F.sum("n_records").alias("n"))


def compute_offset_ranges(
    activity: DataFrame, batch_range: range, start_offsets: DataFrame | None = None
) -> DataFrame:
    """Compute ``[from_offset, end_offset)`` for every partition and batch in ``batch_range``.

    A partition's ranges are contiguous, and empty for batches in which it was idle. They begin at
    its ``start_offset`` in ``start_offsets``, or else at its lowest offset. The window holds one
    row per non-empty batch, so its size scales with the time span rather than the record count.
    """
    if start_offsets is not None:
        start = col("start_offset")
        seed_rows = start_offsets.select(
            lit(batch_range.start - 1).cast("bigint").alias("batch_id"),
            *PARTITION,
            lit(0).alias("n_records"),
            start.alias("first_offset"),
            (start - 1).alias("last_offset"),
        )
        activity = activity.unionByName(seed_rows)
    n_tasks = activity.sparkSession.sparkContext.defaultParallelism
    if len(batch_range) > SHORT_RANGE_LENGTH:
        # A few rows can explode into many idle batches, which AQE coalescing cannot anticipate.
        activity = activity.repartition(n_tasks, *PARTITION)

    window = Window.partitionBy(PARTITION).orderBy("batch_id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_end = (
        F.max("last_offset").over(window.rowsBetween(Window.unboundedPreceding, -1)) + 1
    )
    active_batches = activity.select(
        *PARTITION,
        "n_records",
        col("batch_id").alias("busy_batch"),
        when(previous_end.isNull(), batch_range.start)
        .otherwise(col("batch_id"))
        .alias("first_batch"),
        (lead("batch_id", default=batch_range.stop).over(window) - 1).alias(
            "last_batch"
        ),
        coalesce(previous_end, F.min("first_offset").over(full_window)).alias(
            "opening"
        ),
        greatest(previous_end, col("last_offset") + 1).alias("closing"),
    )

    chunks = _split_range_into_chunks(
        active_batches, col("first_batch"), col("last_batch")
    )
    if len(batch_range) > CHUNK_LENGTH:
        # Avoid skew: one outlier arrival time can give a single partition millions of idle batches.
        chunks = chunks.repartition(n_tasks, *PARTITION, "_piece")

    batch = col("batch_id")
    active_batch = col("busy_batch")
    range_start = col("opening")
    range_end = col("closing")
    return _explode_chunks(chunks, "batch_id", col("last_batch")).select(
        "batch_id",
        *PARTITION,
        when(batch <= active_batch, range_start)
        .otherwise(range_end)
        .alias("from_offset"),
        when(batch < active_batch, range_start)
        .otherwise(range_end)
        .alias("end_offset"),
        when(batch == active_batch, col("n_records")).otherwise(0).alias("n_records"),
    )
