"""Consumer lag and catch-up planning for consumers that track their offsets in a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from tallymark.functions.clock import floor_div
from tallymark.operators.folds import max_of, lowest, row_count
from tallymark.operators.joins import join_on_partition, join_side_table
from tallymark.operators.positions import get_start_offsets
from tallymark.operators.scans import add_row_numbers, offset_order, aggregate_as_of
from tallymark.schemas import PARTITION, GROUP_PARTITION_COLUMNS, RECORD_ID_COLUMNS
from tallymark.storage import MaterializedTable, materialize


def locate_start_offsets(start_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Locate each ``start_offset`` in the log.

    Adds ``n_read`` (records before the offset), ``n_unread`` (records at or after it),
    ``oldest_unread`` (earliest unread arrival time) and ``log_end`` (null if the partition is not
    in the log).
    """
    offset_stats = aggregate_as_of(
        start_offsets,
        {"at": col("start_offset")},
        records,
        PARTITION,
        offset_order(),
        below={"n_read": row_count(), "last_read": max_of("record_offset")},
        onward={
            "n_unread": row_count(),
            "last_unread": max_of("record_offset"),
            "oldest_unread": lowest("arrived_at"),
        },
    )
    return offset_stats.select(
        *start_offsets.columns,
        zeroifnull("at.n_read").alias("n_read"),
        zeroifnull("at.n_unread").alias("n_unread"),
        "at.oldest_unread",
        (coalesce("at.last_unread", "at.last_read") + 1).alias("log_end"),
    )


def consumer_lag(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer's lag in offsets, records and time."""
    return locate_start_offsets(get_start_offsets(ledger, "next"), records).select(
        *GROUP_PARTITION_COLUMNS,
        col("start_offset").alias("position_offset"),
        "log_end",
        (col("log_end") - col("start_offset")).alias("offset_lag"),
        "n_unread",
        "oldest_unread",
    )


def _number_unread_records(
    records: DataFrame, backlogs: MaterializedTable
) -> DataFrame:
    """Assign a per-partition ``record_no`` to each record that some consumer has yet to read."""
    min_offsets = backlogs.rows.groupBy(PARTITION).agg(
        F.min("start_offset").alias("start_offset"), F.min("n_read").alias("n_read")
    )
    unread = join_on_partition(
        records.select(RECORD_ID_COLUMNS), backlogs.derived(min_offsets)
    ).where(col("record_offset") >= col("start_offset"))
    numbered = add_row_numbers(unread, PARTITION, offset_order(), "place")
    return numbered.select(
        *RECORD_ID_COLUMNS, (col("n_read") + col("place")).alias("record_no")
    )


def plan_catch_up_batches(
    start_offsets: DataFrame, records: DataFrame, batch_size: int
) -> DataFrame:
    """Split each consumer's backlog into offset ranges of ``batch_size`` records, allowing for gaps.

    Records are numbered once for all consumers. Batch boundaries are matched on the record number
    modulo the batch size, so the join yields one row per batch rather than per consumer and record.
    """
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one record, not {batch_size}")
    size = lit(batch_size)
    backlogs = materialize(
        locate_start_offsets(start_offsets, records)
        .where(col("n_unread") > 0)
        .select(
            *GROUP_PARTITION_COLUMNS, "start_offset", "n_read", "n_unread", "log_end"
        )
        .withColumn("phase", pmod("n_read", size))
    )
    numbered = _number_unread_records(records, backlogs)
    with_phase = numbered.withColumn("phase", pmod(col("record_no") + 1, size))

    n_taken = col("record_no") + 1 - col("n_read")
    n_unread = col("n_unread")
    inner_boundaries = (
        join_side_table(
            with_phase, backlogs, [*PARTITION, "phase"], spread_by="record_offset"
        )
        .where((n_taken > 0) & (n_taken < n_unread))
        .select(
            *GROUP_PARTITION_COLUMNS,
            n_taken.alias("n_taken"),
            (col("record_offset") + 1).alias("cut"),
        )
    )
    outer_boundaries = array(
        struct(lit(0).alias("n_taken"), col("start_offset").alias("cut")),
        struct(n_unread.alias("n_taken"), col("log_end").alias("cut")),
    )
    boundaries = inner_boundaries.unionByName(
        backlogs.rows.select(*GROUP_PARTITION_COLUMNS, inline(outer_boundaries))
    )

    # Each boundary ends one batch and starts the next.
    next_batch_no = floor_div(col("n_taken") + size - 1, size)
    return (
        boundaries.withColumn(
            "batch_no", explode(array(next_batch_no - 1, next_batch_no))
        )
        .groupBy(*GROUP_PARTITION_COLUMNS, "batch_no")
        .agg(
            F.min("cut").alias("from_offset"),
            F.max("cut").alias("end_offset"),
            (F.max("n_taken") - F.min("n_taken")).alias("n_records"),
        )
        .where(col("n_records") > 0)
    )
