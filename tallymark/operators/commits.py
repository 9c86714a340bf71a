"""Health metrics for auto-committing consumers, derived from their offset commits.

A consumer here is one consumer group on one topic partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    unix_micros,
    var_pop,
    when,
    zeroifnull,
)

from tallymark.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    interval_index,
    millis_between,
)
from tallymark.operators.batches import explode_range, get_column_range
from tallymark.operators.folds import value_at_max, max_of, lowest, total
from tallymark.operators.joins import join_ranges
from tallymark.operators.scans import (
    offset_order,
    aggregate_as_of,
    add_running_aggregates,
    time_order,
)
from tallymark.schemas import PARTITION, GROUP_PARTITION_COLUMNS, RECORD_ID_COLUMNS
from tallymark.storage import materialize

UNBOUNDED_START = -(2**63)
GROUP_TOPIC_KEYS = ["group_id", "topic"]


def _latest_offset() -> Column:
    return F.max(struct("committed_at", "committed_offset"))["committed_offset"]


def get_committed_start_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer's latest commit as ``start_offset``; ties go to the higher offset."""
    return commits.groupBy(GROUP_PARTITION_COLUMNS).agg(
        _latest_offset().alias("start_offset")
    )


def _aggregate_by_commit_time(commits: DataFrame) -> DataFrame:
    """Return the maximum and minimum committed offset per consumer and commit ``time``."""
    return commits.groupBy(
        *GROUP_PARTITION_COLUMNS, unix_micros("committed_at").alias("time")
    ).agg(
        F.max("committed_offset").alias("committed_offset"),
        F.min("committed_offset").alias("least_offset"),
    )


def _with_previous_commit(commits_by_time: DataFrame) -> DataFrame:
    aggregators = {
        "previous_time": max_of("time"),
        "previous_offset": value_at_max("committed_offset", "previous_time"),
    }
    return add_running_aggregates(
        materialize(commits_by_time),
        GROUP_PARTITION_COLUMNS,
        time_order("time"),
        before=aggregators,
    )


def _with_log_end(df: DataFrame, time_column: str, records: DataFrame) -> DataFrame:
    """Add ``log_end`` as of ``time_column`` (epoch microseconds); null before the first arrival."""
    return aggregate_as_of(
        df,
        {"then": col(time_column) + 1},
        records.withColumn("arrival", unix_micros("arrived_at")),
        PARTITION,
        time_order("arrival"),
        below={"log_end": max_of(col("record_offset") + 1)},
    ).select(*df.columns, "then.log_end")


def _lag(offset_column: str) -> Column:
    return greatest(col("log_end") - col(offset_column), lit(0))


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits whose offset is lower than that of the consumer's previous commit."""
    return (
        _with_previous_commit(_aggregate_by_commit_time(commits))
        .where(col("least_offset") < col("previous_offset"))
        .select(
            *GROUP_PARTITION_COLUMNS,
            timestamp_micros("time").alias("committed_at"),
            "previous_offset",
            col("least_offset").alias("committed_offset"),
        )
    )


def find_consumer_stalls(
    commits: DataFrame, records: DataFrame, min_seconds: int
) -> DataFrame:
    """Find periods in which an already lagging consumer keeps committing the same offset.

    Only periods of at least ``min_seconds`` are returned.
    """
    offset_changed = ~col("committed_offset").eqNullSafe(col("previous_offset"))
    flagged = materialize(
        _with_previous_commit(_aggregate_by_commit_time(commits)).select(
            *GROUP_PARTITION_COLUMNS,
            "time",
            "committed_offset",
            offset_changed.cast("bigint").alias("moved"),
        )
    )
    # Gaps and islands: commits in the same run have the same number of later offset changes.
    runs = (
        add_running_aggregates(
            flagged,
            GROUP_PARTITION_COLUMNS,
            time_order("time"),
            after={"moves_ahead": total("moved")},
        )
        .groupBy(
            *GROUP_PARTITION_COLUMNS,
            "committed_offset",
            zeroifnull("moves_ahead").alias("moves_ahead"),
        )
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            count("*").alias("n_commits"),
        )
        .where(col("last") - col("first") >= min_seconds * MICROS_PER_SECOND)
    )
    return (
        _with_log_end(runs, "first", records)
        .where(_lag("committed_offset") > 0)
        .select(
            *GROUP_PARTITION_COLUMNS,
            timestamp_micros("first").alias("stalled_from"),
            timestamp_micros("last").alias("stalled_until"),
            "committed_offset",
            "n_commits",
            (col("moves_ahead") == 0).alias("ongoing"),
        )
    )


def _forward_fill(df: DataFrame, keys: Sequence[str], minutes: range) -> DataFrame:
    """Forward-fill each row by minute (``mark``) until the key's next row or the last minute."""
    next_minute = lead("mark", default=minutes.stop).over(
        Window.partitionBy(*keys).orderBy("mark")
    )
    intervals = df.withColumn("last_mark", next_minute - 1).withColumnRenamed(
        "mark", "first_mark"
    )
    filled = explode_range(intervals, "mark", col("first_mark"), col("last_mark"))
    return filled.drop("first_mark", "last_mark")


def lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each group's lag per topic at every minute boundary of the log.

    Both inputs are pre-aggregated to one row per partition and minute to bound the window sizes.
    """
    arrivals = materialize(
        records.groupBy(*PARTITION, (interval_index(MINUTE) + 1).alias("mark")).agg(
            (F.max("record_offset") + 1).alias("log_end")
        )
    ).rows
    minutes = get_column_range(arrivals, "mark")
    running_window = Window.partitionBy(PARTITION).orderBy("mark")
    log_ends = arrivals.withColumn("log_end", F.max("log_end").over(running_window))

    effective_minute = greatest(
        interval_index(MINUTE, "committed_at") + 1, lit(minutes.start)
    )
    positions = (
        commits.withColumn("mark", effective_minute)
        .where(col("mark") < minutes.stop)
        .groupBy(*GROUP_PARTITION_COLUMNS, "mark")
        .agg(_latest_offset().alias("position"))
    )
    return (
        _forward_fill(positions, GROUP_PARTITION_COLUMNS, minutes)
        .join(
            _forward_fill(log_ends, PARTITION, minutes).hint("merge"),
            [*PARTITION, "mark"],
            "left",
        )
        .groupBy(
            *GROUP_TOPIC_KEYS, timestamp_seconds(col("mark") * MINUTE).alias("mark_at")
        )
        .agg(
            count("*").alias("n_partitions"),
            F.sum(_lag("position")).alias("total_lag"),
            F.max(_lag("position")).alias("max_lag"),
        )
    )


def _get_committed_ranges(commits: DataFrame) -> DataFrame:
    """Return disjoint offset ranges, each with the time ``done_at`` a commit first covered it."""
    first_commits = commits.groupBy(
        *GROUP_PARTITION_COLUMNS, col("committed_offset").alias("end_offset")
    ).agg(F.min("committed_at").alias("committed_at"))
    return add_running_aggregates(
        materialize(first_commits),
        GROUP_PARTITION_COLUMNS,
        offset_order("end_offset"),
        before={"from_offset": max_of("end_offset")},
        after={"passed_at": lowest("committed_at")},
    ).select(
        *GROUP_PARTITION_COLUMNS,
        coalesce("from_offset", lit(UNBOUNDED_START)).alias("from_offset"),
        "end_offset",
        least("committed_at", "passed_at").alias("done_at"),
    )


def compute_commit_delays(
    commits: DataFrame, records: DataFrame, percents: Sequence[int] = (50, 99)
) -> DataFrame:
    """Compute exact percentiles of the delay from a record's arrival to the commit that covers it.

    Percentiles are computed from a histogram, so no task has to hold all of a topic's delays.
    """
    histogram = materialize(
        join_ranges(
            records.select(*RECORD_ID_COLUMNS, "arrived_at"),
            _get_committed_ranges(commits),
        )
        .groupBy(
            *GROUP_TOPIC_KEYS, millis_between("arrived_at", "done_at").alias("delay")
        )
        .agg(count("*").alias("n"))
    )
    cumulative = add_running_aggregates(
        histogram,
        GROUP_TOPIC_KEYS,
        offset_order("delay"),
        before={"n_shorter": total("n")},
        after={"n_longer": total("n")},
    )
    n_cumulative = zeroifnull("n_shorter") + col("n")
    n_total = n_cumulative + zeroifnull("n_longer")
    percentiles = {
        f"p{percent}_ms": F.min(
            when(n_cumulative * 100 >= n_total * percent, col("delay"))
        )
        for percent in percents
    } | {"max_ms": F.max("delay")}
    delay_stats = cumulative.groupBy(GROUP_TOPIC_KEYS).agg(
        F.sum("n").alias("n_done"),
        *(delay.alias(name) for name, delay in percentiles.items()),
    )
    record_counts = (
        commits.select(GROUP_PARTITION_COLUMNS)
        .distinct()
        .join(records.groupBy(PARTITION).count(), PARTITION, "left")
        .groupBy(GROUP_TOPIC_KEYS)
        .agg(F.sum("count").alias("n_due"))
    )
    n_pending = (col("n_due") - col("n_done")).alias("n_pending")
    return (
        record_counts.join(delay_stats, GROUP_TOPIC_KEYS, "left")
        .fillna(0, ["n_due", "n_done"])
        .select(*GROUP_TOPIC_KEYS, "n_done", n_pending, *percentiles)
    )


def _lag_slope() -> Column:
    """Return the least-squares slope of ``lag`` on ``time``.

    The sign determines whether a consumer ever catches up, so the covariance uses exact integer
    sums, which give exactly 0 for a flat trend. It falls back to floating point on overflow.
    """
    time, lag = (col(name).cast("decimal(19,0)") for name in ("time", "lag"))
    n = count("*")
    scaled_covariance = try_subtract(
        try_multiply(n, try_sum(try_multiply(time, lag))),
        try_multiply(try_sum(time), try_sum(lag)),
    )
    covariance = coalesce(
        scaled_covariance.cast("double") / n / n, covar_pop("time", "lag")
    )
    slope = try_divide(covariance, var_pop("time")) * MICROS_PER_SECOND
    return when(F.min("lag") == F.max("lag"), 0.0).otherwise(slope)


def fit_lag_trends(
    commits: DataFrame, records: DataFrame, min_commits: int = 3
) -> DataFrame:
    """Fit a linear trend to each consumer's lag and estimate the seconds until it reaches zero."""
    commits_by_time = _aggregate_by_commit_time(commits).drop("least_offset")
    last_lag = col("last_lag")
    slope = col("slope")
    return (
        _with_log_end(commits_by_time, "time", records)
        .withColumn("lag", _lag("committed_offset"))
        .groupBy(GROUP_PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_commits"),
            max_by("lag", "time").alias("last_lag"),
            _lag_slope().alias("slope"),
        )
        .where(col("n_commits") >= min_commits)
        .withColumn(
            "catchup_seconds",
            when(last_lag == 0, 0.0).when(slope < 0, last_lag / -slope),
        )
    )
