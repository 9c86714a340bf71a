"""Derive consumer group positions and start offsets from the offset ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    map_keys,
    size,
    struct,
    to_json,
    when,
)

from tallymark.functions.topics import parse_topic_list
from tallymark.operators.joins import join_side_table
from tallymark.operators.records import get_partition_bounds
from tallymark.operators.reports import listed_positions
from tallymark.schemas import LEDGER_COLUMNS, PARTITION, GROUP_PARTITION_COLUMNS
from tallymark.storage import MaterializedTable, materialize

RESUME_MODES = ("replay", "next")


def filter_rows_with_group(ledger: DataFrame) -> DataFrame:
    """Drop ledger rows with a null ``group_id``, which belong to no consumer."""
    return ledger.where(col("group_id").isNotNull())


def get_resume_offsets(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return both resume offsets for each group and partition, plus any extra aggregates.

    ``replay_offset`` rereads the last recorded batch; ``next_offset`` starts just after it.
    Both are per-group maxima, so duplicates, row order and other groups do not affect them.
    """
    return (
        filter_rows_with_group(ledger)
        .groupBy(GROUP_PARTITION_COLUMNS)
        .agg(
            F.max("from_offset").alias("replay_offset"),
            F.max("end_offset").alias("next_offset"),
            *extra_aggs,
        )
    )


def get_start_offsets(ledger: DataFrame, resume: str = "replay") -> DataFrame:
    """Return each group's ``start_offset`` per partition.

    ``next`` mode falls back to ``replay`` when no end offset was recorded.
    """
    if resume not in RESUME_MODES:
        raise ValueError(f"resume must be one of {RESUME_MODES}, not {resume!r}")
    start_offset = coalesce(f"{resume}_offset", "replay_offset")
    return get_resume_offsets(ledger).select(
        *GROUP_PARTITION_COLUMNS, start_offset.alias("start_offset")
    )


def build_idle_ledger_rows(positions: DataFrame, offset_col: str) -> DataFrame:
    """Build empty-range ledger rows that set a consumer's position without recording a read."""
    offset = col(offset_col)
    return positions.select(
        *GROUP_PARTITION_COLUMNS,
        offset.alias("from_offset"),
        offset.alias("end_offset"),
    )


def build_reader_options(start_offsets: DataFrame, *keys: str) -> DataFrame:
    """Format start offsets as the ``startingOffsets`` and ``assign`` JSON of Spark's Kafka source."""

    def collect_sorted_map(key: str, value: Column | str) -> Column:
        entries = collect_list(struct(col(key).alias("key"), value))
        sorted_entries = array_sort(
            entries, lambda a, b: when(a["key"] < b["key"], -1).otherwise(1)
        )
        return map_from_entries(sorted_entries)

    topic_offsets = start_offsets.groupBy(*keys, "topic").agg(
        collect_sorted_map("partition_id", "start_offset").alias("offsets")
    )
    return topic_offsets.groupBy(*keys).agg(
        to_json(collect_sorted_map("topic", "offsets")).alias("offsets_json"),
        to_json(collect_sorted_map("topic", map_keys("offsets"))).alias("assign_json"),
        F.sum(size("offsets")).alias("n_partitions"),
    )


def explode_subscriptions(jobs: DataFrame) -> DataFrame:
    """Explode each job's comma-separated ``topic_list`` into one row per topic."""
    return jobs.withColumn("topic", explode(parse_topic_list("topic_list"))).drop(
        "topic_list"
    )


def _filter_ledger_tracked_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.where(~col("auto_commit").eqNullSafe(True))


def summarize_job_starts(jobs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each ledger-tracked job's ``start_mode``, partition count and list of positions."""
    jobs = _filter_ledger_tracked_jobs(jobs)
    start_offsets = get_start_offsets(ledger).join(jobs, "group_id", "left_semi")
    group_positions = start_offsets.groupBy("group_id").agg(
        count("*").alias("n_partitions"), listed_positions()
    )
    reset_policy = when(col("offset_reset") == "earliest", "earliest").otherwise(
        "latest"
    )
    start_mode = when(col("n_partitions") > 0, "assign").otherwise(reset_policy)
    return (
        jobs.join(group_positions, "group_id", "left")
        .select("group_id", start_mode.alias("start_mode"), "n_partitions", "positions")
        .fillna({"n_partitions": 0, "positions": ""})
    )


def build_start_plan(
    jobs: DataFrame, ledger: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the start mode and offset of each ledger-tracked job per partition.

    Jobs with recorded positions resume from them; the rest subscribe using ``offset_reset``.
    """
    jobs = _filter_ledger_tracked_jobs(jobs)
    start_offsets = materialize(get_start_offsets(ledger)).rows
    assigned = start_offsets.join(jobs, "group_id", "left_semi").select(
        *GROUP_PARTITION_COLUMNS, lit("assign").alias("start_mode"), "start_offset"
    )
    is_earliest = col("offset_reset") == "earliest"
    subscribed = (
        explode_subscriptions(
            jobs.join(
                start_offsets.select("group_id").distinct(), "group_id", "left_anti"
            )
        )
        .join(get_partition_bounds(records), "topic")
        .select(
            *GROUP_PARTITION_COLUMNS,
            when(is_earliest, "earliest").otherwise("latest").alias("start_mode"),
            when(is_earliest, col("log_start"))
            .otherwise(col("log_end"))
            .alias("start_offset"),
        )
    )
    return assigned.unionByName(subscribed)


def find_unassigned_partitions(
    jobs: DataFrame, ledger: DataFrame, records: DataFrame
) -> DataFrame:
    """Find partitions of a job's topics that are missing from its ledger and would never be read."""
    tracked_partitions = materialize(
        filter_rows_with_group(ledger).select(GROUP_PARTITION_COLUMNS).distinct()
    ).rows
    tracked_topics = tracked_partitions.select(
        "group_id", "topic", lit(False).alias("whole_topic")
    ).distinct()
    partition_stats = records.groupBy(PARTITION).agg(
        count("*").alias("n_records"), F.min("arrived_at").alias("first_arrival")
    )
    return (
        explode_subscriptions(jobs.join(tracked_topics, "group_id", "left_semi"))
        .join(partition_stats, "topic")
        .join(tracked_partitions, GROUP_PARTITION_COLUMNS, "left_anti")
        .join(tracked_topics, ["group_id", "topic"], "left")
        .select(*GROUP_PARTITION_COLUMNS, "n_records", "first_arrival", "whole_topic")
        .fillna({"whole_topic": True})
    )


def get_partition_max_offsets(ledger: DataFrame) -> DataFrame:
    """Return each partition's maximum ``from_offset`` across all ledger rows."""
    return ledger.groupBy(PARTITION).agg(F.max("from_offset").alias("max_from_offset"))


def _materialize_max_offsets(ledger: DataFrame) -> MaterializedTable:
    max_offset = col("max_from_offset")
    return materialize(
        get_partition_max_offsets(ledger)
        .select(max_offset.alias("from_offset"), max_offset)
        .distinct()
    )


def find_rows_at_any_max_offset(ledger: DataFrame) -> DataFrame:
    """Return the rows matching ``from_offset IN (every partition's highest from_offset)``.

    Legacy consumers restart from this lookup. It ignores which group and partition each maximum
    belongs to, so this library's jobs never restart from it. :func:`audit_shared_lookup` reports
    where it gives incorrect results.
    """
    max_offsets = _materialize_max_offsets(ledger)
    matched = join_side_table(
        filter_rows_with_group(ledger), max_offsets, ["from_offset"], "left_semi"
    )
    return matched.select(LEDGER_COLUMNS)


def audit_shared_lookup(ledger: DataFrame) -> DataFrame:
    """Classify a restart from :func:`find_rows_at_any_max_offset` for each group and partition."""
    matched = join_side_table(
        filter_rows_with_group(ledger),
        _materialize_max_offsets(ledger),
        ["from_offset"],
        "left",
    )
    candidate_stats = matched.groupBy(GROUP_PARTITION_COLUMNS).agg(
        F.max("from_offset").alias("correct_offset"),
        count_distinct("max_from_offset").alias("n_candidates"),
        F.max("max_from_offset").alias("best_candidate"),
    )
    n_candidates = col("n_candidates")
    verdict = (
        when(
            F.max(n_candidates).over(Window.partitionBy("group_id")) == 0,
            "group_hidden",
        )
        .when(n_candidates == 0, "partition_lost")
        .when(col("best_candidate") != col("correct_offset"), "stale")
        .when(n_candidates > 1, "ambiguous")
        .otherwise("right")
    )
    return candidate_stats.select(
        *GROUP_PARTITION_COLUMNS,
        "correct_offset",
        "n_candidates",
        verdict.alias("verdict"),
    )
