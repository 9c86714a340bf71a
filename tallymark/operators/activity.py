"""Sliding windows, sessions, idle periods and trends, computed from per-interval aggregates.

Each aggregate has at most one row per key and time interval, so the window partitions below grow
with the time span of the log rather than with the traffic of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from tallymark.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    interval_index,
    micros_between,
)
from tallymark.schemas import PARTITION

SLIDES_PER_BLOCK = 4096


def timeliness(tolerance_seconds: int) -> Column:
    """Classify a record as ``timely``, ``untimed``, ``late`` or ``ahead``.

    The result depends only on the record's own event time and arrival time.
    """
    delay = micros_between("record_ts", "arrived_at")
    tolerance = tolerance_seconds * MICROS_PER_SECOND
    return (
        when(col("record_ts").isNull(), "untimed")
        .when(delay > tolerance, "late")
        .when(delay < -tolerance, "ahead")
        .otherwise("timely")
    )


def sliding_window_counts(
    panes: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Aggregate counts per ``pane_start`` into sliding windows.

    A pane's count is added to its value's running total at its first window and subtracted after
    its last. Tasks sort these deltas and stream out the windows, so memory use is independent of
    the overlap. Totals reset in each time block, which spreads a long-lived value across tasks.
    """
    first_slide = (
        floor_div(unix_seconds("pane_start") - window_seconds, slide_seconds) + 1
    )
    last_slide = interval_index(slide_seconds, "pane_start")
    blocks = sequence(
        floor_div(first_slide, SLIDES_PER_BLOCK),
        floor_div(last_slide, SLIDES_PER_BLOCK),
    )
    block_start = col("block") * SLIDES_PER_BLOCK
    n = col("n")
    start_slide = greatest(first_slide, block_start)
    end_slide = least(last_slide + 1, block_start + SLIDES_PER_BLOCK)
    key_cols = ["value_text", "block"]
    deltas = (
        panes.where(first_slide <= last_slide)
        .withColumn("block", explode(blocks))
        .repartition(*key_cols)
        .select(
            *key_cols,
            stack(lit(2), start_slide, n, end_slide, -n).alias("slide", "change"),
        )
    )
    window_spec = Window.partitionBy(key_cols).orderBy("slide")
    running_totals = deltas.withColumns(
        {
            "n": F.sum("change").over(window_spec),
            "until": lead("slide").over(window_spec),
        }
    )
    window_start = timestamp_seconds(col("slide") * slide_seconds)
    return (
        running_totals.where("n > 0 AND slide < until")
        .withColumn("slide", explode(sequence("slide", col("until") - 1)))
        .select(window_start.alias("window_start"), "value_text", "n")
    )


def sessionize(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each key's bursts into sessions when they are at most ``gap_seconds`` apart.

    A burst aggregates a key's records over one ``gap_seconds`` interval, so it cannot contain a
    session boundary.
    """
    key_cols = ["topic", "key_text"]
    window_spec = Window.partitionBy(key_cols).orderBy("first_arrival")
    gap_micros = micros_between(lag("last_arrival").over(window_spec), "first_arrival")
    return (
        bursts.withColumn("breaks", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session_no", count_if("breaks").over(window_spec))
        .groupBy(*key_cols, "session_no")
        .agg(
            F.min("first_arrival").alias("session_start"),
            F.max("last_arrival").alias("session_end"),
            F.sum("n_records").alias("n_records"),
        )
        .drop("session_no")
    )


def find_idle_periods(bursts: DataFrame, min_seconds: int) -> DataFrame:
    """Find the periods of at least ``min_seconds`` in which a partition received no records.

    An ongoing period ends at the latest arrival across all partitions. A burst aggregates a
    partition's records over one ``min_seconds`` interval, so it cannot contain an idle period.
    """
    window_spec = Window.partitionBy(PARTITION).orderBy("first_arrival")
    next_arrival = lead("first_arrival").over(window_spec)
    stream_end = bursts.agg(F.max("last_arrival")).scalar()
    return bursts.select(
        *PARTITION,
        col("last_arrival").alias("silent_from"),
        coalesce(next_arrival, stream_end).alias("silent_until"),
        F.max("last_offset").over(window_spec).alias("last_offset"),
        next_arrival.isNull().alias("ongoing"),
    ).where(
        micros_between("silent_from", "silent_until") >= min_seconds * MICROS_PER_SECOND
    )


def find_trending_values(
    minute_counts: DataFrame, history_minutes: int, min_count: int, factor: int
) -> DataFrame:
    """Find values whose per-minute count is at least ``factor`` times their trailing average.

    The first ``history_minutes`` of the log are skipped because they lack a full lookback window.
    """
    minute = interval_index(MINUTE, "minute_start")
    n = col("n")
    window_spec = Window.partitionBy("topic", "value_text").orderBy(minute)
    n_before = zeroifnull(F.sum(n).over(window_spec.rangeBetween(-history_minutes, -1)))
    first_eligible_minute = minute_counts.agg(F.min(minute) + history_minutes).scalar()
    return (
        minute_counts.select(
            "topic", "minute_start", "value_text", n, n_before.alias("n_before")
        )
        .where((n >= min_count) & (n * history_minutes >= col("n_before") * factor))
        .where(minute >= first_eligible_minute)
    )
