"""Joins and prefix sums that keep tasks balanced under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, shiftright, struct

from tallymark.llm.expressions import column_named

HOT_KEYS = 1024
MIN_HOT_KEY_ROWS = 64
BUCKET_BITS = 10


def skew_aware_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner-join ``df`` to a narrow lookup table with one row per key.

    ``count_col`` is the lookup column holding each key's row count in ``df``; it is not returned.
    The ``HOT_KEYS`` most frequent keys are broadcast, so their rows are never shuffled. Every other
    key accounts for at most 1 / ``HOT_KEYS`` of the rows and always uses a sort-merge join, because
    the lookup table grows with the corpus and Spark would estimate its size from compressed bytes.
    """
    keys = list(keys)
    top_keys = (
        lookup.where(col(count_col) >= MIN_HOT_KEY_ROWS)
        .orderBy(desc(count_col), *keys)
        .limit(HOT_KEYS)
    )
    hot_lookup = broadcast(top_keys.drop(count_col))
    cold_joined = df.join(hot_lookup, keys, "left_anti").join(
        lookup.drop(count_col).hint("merge"), keys
    )
    return df.join(hot_lookup, keys).unionByName(cold_joined)


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group: Column,
    order: Column,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each ``group``.

    ``order`` must be uniformly distributed over the 64-bit integers, like a hash. Its leading bits
    split each group into buckets, so no window spans more than one bucket's rows or one group's
    bucket totals. Null is treated as a regular group. The input is scanned twice.
    """
    bucketed = df.select(
        struct(*map(column_named, df.columns)).alias("row"),
        struct(group.alias("value")).alias("group"),
        shiftright(order, 64 - BUCKET_BITS).alias("bucket"),
        struct(order, *ties).alias("rank"),
        amount.cast("long").alias("amount"),
    )

    def exclusive_sum(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("amount").over(running_window) - col("amount")

    bucket_totals = bucketed.groupBy("group", "bucket").agg(
        F.sum("amount").alias("amount")
    )
    bucket_offsets = bucket_totals.select(
        "group",
        "bucket",
        exclusive_sum(Window.partitionBy("group").orderBy("bucket")).alias("seed"),
    )
    sum_in_bucket = exclusive_sum(Window.partitionBy("group", "bucket").orderBy("rank"))
    passthrough_cols = [
        col("row")[c].alias(c) for c in df.columns if c.lower() != output_col.lower()
    ]
    joined = bucketed.join(bucket_offsets, ["group", "bucket"])
    return joined.select(
        *passthrough_cols, (col("seed") + sum_in_bucket).alias(output_col)
    )
