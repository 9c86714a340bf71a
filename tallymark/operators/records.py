"""Basic operations on a stored log: decoding, partition bounds and offset range counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from tallymark.functions.text import is_malformed, key_text, value_text
from tallymark.operators.folds import row_count
from tallymark.operators.scans import offset_order, aggregate_as_of
from tallymark.schemas import PARTITION, RECORD_ID_COLUMNS


def decode(records: DataFrame) -> DataFrame:
    """Decode keys and values as text, setting ``repaired`` where malformed bytes were replaced."""
    has_malformed_bytes = is_malformed("record_key") | is_malformed("record_value")
    return records.select(
        *RECORD_ID_COLUMNS,
        key_text(),
        value_text(),
        has_malformed_bytes.alias("repaired"),
    )


def get_partition_bounds(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each partition's ``log_start`` and exclusive ``log_end``, plus any extra aggregates."""
    return records.groupBy(PARTITION).agg(
        F.min("record_offset").alias("log_start"),
        (F.max("record_offset") + 1).alias("log_end"),
        *extra_aggs,
    )


def total_between_bounds(total_field: str) -> Column:
    """Return the increase in a running total from the ``low`` bound to ``high``, floored at zero."""
    return greatest(
        zeroifnull(f"high.{total_field}") - zeroifnull(f"low.{total_field}"), lit(0)
    )


def count_records_in_ranges(
    ranges: DataFrame,
    records: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str = "n_records",
) -> DataFrame:
    """Add a column counting the partition's records with offsets in ``[start_col, end_col)``."""
    bounds = {"low": col(start_col), "high": col(end_col)}
    aggregated = aggregate_as_of(
        ranges, bounds, records, PARTITION, offset_order(), below={"n": row_count()}
    )
    return aggregated.select(
        *ranges.columns, total_between_bounds("n").alias(output_col)
    )
