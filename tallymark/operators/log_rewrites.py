"""Compaction, retention, repartitioning and mirroring of a stored log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_multiply,
    when,
)

from tallymark.functions.clock import micros_between
from tallymark.operators.backlog import locate_start_offsets
from tallymark.operators.joins import join_on_partition, join_side_table
from tallymark.operators.outgoing import hashed_partition
from tallymark.operators.scans import ScanOrder, add_row_numbers, offset_order
from tallymark.schemas import PARTITION, GROUP_PARTITION_COLUMNS, RECORD_COLUMNS
from tallymark.storage import MaterializedTable

# Use wider blocks because each source block is split across all target partitions.
SOURCE_ORDER = ScanOrder("record_offset", block_bits=16, leading=("partition_id",))


def _with_topic_settings(
    records: DataFrame, topic_settings: MaterializedTable
) -> DataFrame:
    return join_side_table(
        records, topic_settings, ["topic"], "left", spread_by="record_offset"
    )


def _filter_by_cleanup_policy(
    records: DataFrame, topic_settings: MaterializedTable, compacted: bool
) -> DataFrame:
    """Return the records of compacted topics, or of all other topics if ``compacted`` is false.

    If the settings table is small, topic names are pushed down as a filter to enable file skipping.
    """
    topics = topic_settings.rows.where(col("cleanup_policy") == "compact").select(
        "topic"
    )
    if topic_settings.fits_broadcast:
        is_compacted = col("topic").isin(topics.agg(collect_set("topic")).first()[0])
        return records.where(is_compacted if compacted else ~is_compacted)
    how = "left_semi" if compacted else "left_anti"
    return join_side_table(
        records, topic_settings.derived(topics), ["topic"], how, "record_offset"
    )


def get_latest_records_by_key(
    records: DataFrame, topic_settings: MaterializedTable
) -> DataFrame:
    """Return the latest record per key in compacted topics, unless it is a tombstone (null value).

    Uses an aggregate instead of a window so partial aggregation reduces a hot key to one row per task.
    """
    key_cols = [*PARTITION, "record_key"]
    non_key_fields = struct(*(name for name in RECORD_COLUMNS if name not in key_cols))
    return (
        _filter_by_cleanup_policy(
            records.dropna(subset="record_key"), topic_settings, compacted=True
        )
        .groupBy(key_cols)
        .agg(
            max_by(non_key_fields, "record_offset").alias("last"),
            (count("*") - 1).alias("n_replaced"),
        )
        .select(*key_cols, "last.*", "n_replaced")
        .dropna(subset="record_value")
    )


def compact_log(
    records: DataFrame, topic_settings: MaterializedTable, latest_records: DataFrame
) -> DataFrame:
    """Union the records retained by compaction with all records of non-compacted topics."""
    non_compacted = _filter_by_cleanup_policy(records, topic_settings, compacted=False)
    return non_compacted.select(RECORD_COLUMNS).unionByName(
        latest_records.select(RECORD_COLUMNS)
    )


def compute_retention_cutoffs(
    records: DataFrame, topic_settings: MaterializedTable, now: Column
) -> DataFrame:
    """Compute ``new_first_offset`` per partition: the lowest unexpired offset, or else the log end."""
    retention_ms = col("retention_ms")
    offset = col("record_offset")
    is_expired = (
        (col("cleanup_policy") == "delete")
        & (retention_ms >= 0)
        & (micros_between("arrived_at", now) > try_multiply(retention_ms, lit(1_000)))
    )
    first_unexpired = F.min(when(~is_expired.eqNullSafe(True), offset))
    return (
        _with_topic_settings(records, topic_settings)
        .groupBy(PARTITION)
        .agg(coalesce(first_unexpired, F.max(offset) + 1).alias("new_first_offset"))
    )


def _is_below_cutoff() -> Column:
    return col("record_offset") < col("new_first_offset")


def apply_retention(records: DataFrame, cutoffs: MaterializedTable) -> DataFrame:
    """Drop the records below each partition's retention cutoff."""
    return (
        join_on_partition(records, cutoffs)
        .where(~_is_below_cutoff())
        .select(RECORD_COLUMNS)
    )


def build_retention_report(
    records: DataFrame, cutoffs: MaterializedTable, start_offsets: DataFrame
) -> DataFrame:
    """Count deleted and kept records per partition, and the groups that still need a deleted one."""
    partition_stats = (
        join_on_partition(records, cutoffs)
        .groupBy(*PARTITION, "new_first_offset")
        .agg(
            count_if(_is_below_cutoff()).alias("n_deleted"),
            count_if(~_is_below_cutoff()).alias("n_kept"),
            F.max(when(_is_below_cutoff(), col("record_offset"))).alias("last_deleted"),
        )
    )
    return (
        partition_stats.join(start_offsets, PARTITION, "left")
        .groupBy(*PARTITION, "new_first_offset", "n_deleted", "n_kept")
        .agg(count_if(col("start_offset") <= col("last_deleted")).alias("n_groups_hit"))
    )


def repartition_by_key(records: DataFrame, n_partitions: int) -> DataFrame:
    """Redistribute the log over ``n_partitions`` partitions, assigning new offsets from 0.

    Records with the same key go to the same partition. Each new partition is ordered by source
    partition, then offset, and every record carries its ``source_partition`` and ``source_offset``.
    """
    target_partition = hashed_partition(n_partitions, "partition_id", "record_offset")
    assigned = records.withColumn("new_partition", target_partition)
    return add_row_numbers(
        assigned, ["topic", "new_partition"], SOURCE_ORDER, "new_offset"
    ).select(
        "topic",
        col("new_partition").alias("partition_id"),
        col("new_offset").alias("record_offset"),
        *RECORD_COLUMNS[3:],
        col("partition_id").alias("source_partition"),
        col("record_offset").alias("source_offset"),
    )


def renumber_offsets(records: DataFrame) -> DataFrame:
    """Renumber each partition's offsets from 0 without gaps."""
    numbered = add_row_numbers(records, PARTITION, offset_order(), "mirror_offset")
    return numbered.withColumn("record_offset", col("mirror_offset")).select(
        RECORD_COLUMNS
    )


def translate_offsets_to_mirror(
    start_offsets: DataFrame, records: DataFrame
) -> DataFrame:
    """Translate start offsets to the mirror, where an offset is the number of preceding records."""
    return locate_start_offsets(start_offsets, records).select(
        *GROUP_PARTITION_COLUMNS,
        col("start_offset").alias("source_offset"),
        when(col("log_end").isNotNull(), col("n_read")).alias("mirror_offset"),
    )
