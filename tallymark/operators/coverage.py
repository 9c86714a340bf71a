"""Offset coverage of a consumer group's ledger: gaps, overlaps and the records they affect.

A sweep line avoids comparing ranges pairwise. Each range contributes +1 at its start and -1 at its
end. These deltas cancel where ranges are adjacent, and a running sum of the rest gives the depth,
the number of ranges covering an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallymark.functions.text import byte_length, value_text
from tallymark.operators.folds import max_of, row_count, total
from tallymark.operators.joins import join_ranges
from tallymark.operators.positions import filter_rows_with_group
from tallymark.operators.records import total_between_bounds
from tallymark.operators.scans import (
    offset_order,
    aggregate_as_of,
    add_running_aggregates,
)
from tallymark.schemas import (
    LEDGER_COLUMNS,
    PARTITION,
    GROUP_PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
)
from tallymark.storage import materialize


def filter_non_empty_ranges(ledger: DataFrame) -> DataFrame:
    """Keep the rows that have a group and cover at least one offset. Does not deduplicate."""
    return filter_rows_with_group(ledger).where(col("from_offset") < col("end_offset"))


def compute_coverage_segments(ranges: DataFrame) -> DataFrame:
    """Return maximal segments of constant ``depth`` per group and partition; gaps have depth 0."""
    endpoints = array(
        struct(col("from_offset").alias("end_offset"), lit(1).alias("step")),
        struct("end_offset", lit(-1).alias("step")),
    )
    deltas = (
        ranges.select(*GROUP_PARTITION_COLUMNS, inline(endpoints))
        .groupBy(*GROUP_PARTITION_COLUMNS, "end_offset")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )
    aggregators = {"from_offset": max_of("end_offset"), "depth": total("step")}
    segments = add_running_aggregates(
        materialize(deltas),
        GROUP_PARTITION_COLUMNS,
        offset_order("end_offset"),
        before=aggregators,
    )
    return segments.where(col("from_offset").isNotNull()).select(
        *LEDGER_COLUMNS, "depth"
    )


def find_covered_ranges(ranges: DataFrame, min_depth: int) -> DataFrame:
    """Find maximal intervals covered by at least ``min_depth`` ranges, with their ``max_depth``."""
    segments = materialize(compute_coverage_segments(ranges))
    below_min_depth = col("depth") < min_depth
    aggregators = {"stretch_no": total(below_min_depth.cast("bigint"))}
    return (
        add_running_aggregates(
            segments,
            GROUP_PARTITION_COLUMNS,
            offset_order("from_offset"),
            before=aggregators,
        )
        .where(~below_min_depth)
        .groupBy(*GROUP_PARTITION_COLUMNS, zeroifnull("stretch_no"))
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("end_offset").alias("end_offset"),
            F.max("depth").alias("max_depth"),
        )
        .select(*LEDGER_COLUMNS, "max_depth")
    )


def find_gaps(ledger: DataFrame) -> DataFrame:
    """Return the gaps between covered ranges per group and partition, in the ledger schema."""
    return (
        compute_coverage_segments(filter_non_empty_ranges(ledger))
        .where(col("depth") == 0)
        .select(LEDGER_COLUMNS)
    )


def find_overlaps(ledger: DataFrame) -> DataFrame:
    """Find offset ranges that a group processed more than once. Duplicate rows count once."""
    return find_covered_ranges(filter_non_empty_ranges(ledger).distinct(), min_depth=2)


def _range_bounds() -> dict[str, Column]:
    return {"low": col("from_offset"), "high": col("end_offset")}


def summarize_ranges(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Count the log's records, value bytes and missing offsets in each distinct ledger range."""
    ranges = (
        filter_rows_with_group(ledger)
        .where(col("from_offset") <= col("end_offset"))
        .distinct()
    )
    aggregators = {"n": row_count(), "bytes": total(byte_length("record_value"))}
    return aggregate_as_of(
        ranges, _range_bounds(), records, PARTITION, offset_order(), below=aggregators
    ).select(
        *LEDGER_COLUMNS,
        total_between_bounds("n").alias("n_records"),
        total_between_bounds("bytes").alias("value_bytes"),
        (col("end_offset") - col("from_offset") - total_between_bounds("n")).alias(
            "n_absent"
        ),
    )


def delivery_audit(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Count each partition's records by how many times a group's ranges cover them."""
    segments = aggregate_as_of(
        compute_coverage_segments(filter_non_empty_ranges(ledger).distinct()),
        _range_bounds(),
        records,
        PARTITION,
        offset_order(),
        below={"n": row_count()},
        onward={"n_onward": row_count()},
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, total_between_bounds("n")).otherwise(0))

    return segments.groupBy(GROUP_PARTITION_COLUMNS).agg(
        F.min(zeroifnull("low.n")).alias("n_before"),
        count_records_where(col("depth") == 0).alias("n_skipped"),
        count_records_where(col("depth") == 1).alias("n_once"),
        count_records_where(col("depth") > 1).alias("n_repeated"),
        F.min(zeroifnull("high.n_onward")).alias("n_pending"),
    )


def find_overcounted_values(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Find values that a group overcounted because it replayed batches."""
    covered = compute_coverage_segments(
        filter_non_empty_ranges(ledger).distinct()
    ).where(col("depth") > 0)
    return (
        join_ranges(records.select(*RECORD_ID_COLUMNS, "record_value"), covered)
        .groupBy("group_id", value_text())
        .agg(count("*").alias("n_records"), F.sum("depth").alias("n_counted"))
        .where(col("n_counted") > col("n_records"))
    )


def count_values_in_ranges(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Count, per group and topic, the values of the records inside the group's ranges."""
    return (
        join_ranges(records.select(*RECORD_ID_COLUMNS, "record_value"), ranges)
        .groupBy("group_id", "topic", value_text())
        .agg(count("*").alias("n"))
    )
