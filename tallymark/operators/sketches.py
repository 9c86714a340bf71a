"""Bounded-size sketches for distinct counts, frequent values, quantiles and sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    floor,
    grouping,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    lit,
    log1p,
    percentile_approx,
    pmod,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.functions.clock import HOUR, interval_start, millis_between, minute_start
from tallymark.functions.text import value_text
from tallymark.operators.joins import join_side_table
from tallymark.schemas import CREATE_TIME_TYPE, RECORD_ID_COLUMNS
from tallymark.storage import materialize

# 2**14 HyperLogLog registers: at most 16 KB, and a standard error of 0.8 percent.
SKETCH_BITS = 14
TOPIC_MINUTE_COLUMNS = ["topic", "minute_start"]

# A frequent-value summary undercounts by less than this fraction of the `share` threshold.
UNDERCOUNT_TOLERANCE = 0.25
TRIM_BUCKETS = 256


def hash_items(records: DataFrame, item: Column) -> DataFrame:
    """Project each record to its topic, its minute and a hash of the item to count.

    Hashing is required because the sketch would otherwise skip empty items, which must be counted.
    """
    item_hash = when(item.isNotNull(), xxhash64(item))
    return records.select("topic", minute_start(), item_hash.alias("item"))


def minute_sketches(items: DataFrame) -> DataFrame:
    """Compute the record count, non-null item count and HLL sketch per topic and minute."""
    return items.groupBy(TOPIC_MINUTE_COLUMNS).agg(
        count("*").alias("n_records"),
        count("item").alias("n_items"),
        hll_sketch_agg("item", SKETCH_BITS).alias("sketch"),
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("n_records").alias("n_records"),
        F.sum("n_items").alias("n_items"),
        hll_union_agg("sketch").alias("sketch"),
    ]


def merge_minute_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial sketches for the same topic and minute."""
    return sketches.groupBy(TOPIC_MINUTE_COLUMNS).agg(*_sketch_merge_aggregates())


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up minute sketches by topic and hour, by topic, and to a grand total."""
    hourly = sketches.withColumn("hour_start", interval_start(HOUR, "minute_start"))
    grain = (
        when(grouping("topic") == 1, "total")
        .when(grouping("hour_start") == 1, "topic")
        .otherwise("topic_hour")
    )
    return hourly.rollup("topic", "hour_start").agg(
        grain.alias("grain"), *_sketch_merge_aggregates()
    )


def _get_top_counters(counts: DataFrame, n: int, *partition_cols: Column) -> DataFrame:
    window = Window.partitionBy("topic", "is_total", *partition_cols).orderBy(
        desc("counter")
    )
    return counts.withColumn("place", row_number().over(window)).where(
        col("place") <= n
    )


def _trim_counters(counts: DataFrame, share: float) -> DataFrame:
    """Keep each topic's top counters and decrement them by the largest evicted counter.

    Values are trimmed per hash bucket first, so no single task sorts all values of a topic.
    """
    n_counters = math.ceil(1 / (share * UNDERCOUNT_TOLERANCE))
    bucket = pmod(F.hash("value_text"), lit(TRIM_BUCKETS))
    top_counters = _get_top_counters(
        _get_top_counters(counts, n_counters + 1, bucket), n_counters + 1
    )
    max_evicted = F.max(when(col("place") > n_counters, col("counter")))
    topic_window = Window.partitionBy("topic", "is_total")
    decremented = col("counter") - zeroifnull(max_evicted.over(topic_window))
    return (
        top_counters.withColumn("counter", decremented)
        .where(col("counter") > 0)
        .drop("place")
    )


def frequent_value_summary(values: DataFrame, share: float) -> DataFrame:
    """Build a Misra-Gries summary per topic, plus an ``is_total`` row with its exact record count.

    Merging these summaries preserves their error bound (Agarwal et al., "Mergeable Summaries",
    2012). ``seen`` counts a value's occurrences since it last entered the summary, and is a better
    estimate than ``counter``.
    """
    counts = values.groupingSets(
        [["topic", "value_text"], ["topic"]], "topic", "value_text"
    ).agg(
        (grouping("value_text") == 1).alias("is_total"),
        count("*").alias("counter"),
        count("*").alias("seen"),
    )
    return _trim_counters(counts, share)


def merge_frequent_values(summaries: DataFrame, share: float) -> DataFrame:
    """Merge frequent-value summaries into one with the same size bound."""
    counts = summaries.groupBy("topic", "value_text", "is_total").agg(
        F.sum("counter").alias("counter"), F.sum("seen").alias("seen")
    )
    return _trim_counters(counts, share)


def frequent_values(summary: DataFrame, share: float) -> DataFrame:
    """Return all values with at least ``share`` of their topic, and none below 75% of ``share``."""
    topic_total = F.max(when(col("is_total"), col("seen"))).over(
        Window.partitionBy("topic")
    )
    return (
        summary.withColumn("topic_total", topic_total)
        .where(~col("is_total"))
        .where(col("seen") >= col("topic_total") * share * (1 - UNDERCOUNT_TOLERANCE))
        .select("topic", "value_text", "topic_total", col("seen").alias("n_estimate"))
    )


def estimate_delay_quantiles(
    records: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of producer-to-arrival delay, with rank error at most 0.01 percent."""
    create_time_records = records.where(col("ts_type") == CREATE_TIME_TYPE).dropna(
        subset="record_ts"
    )
    delay_quantiles = percentile_approx(
        millis_between("record_ts", "arrived_at"),
        [pct / 100 for pct in percentiles],
        10_000,
    )
    return (
        create_time_records.groupBy("topic")
        .agg(count("*").alias("n_records"), delay_quantiles.alias("delay_ms"))
        .withColumn("pct", lit(list(percentiles)))
        .select("topic", "n_records", inline(arrays_zip("pct", "delay_ms")))
        .select("topic", "pct", "n_records", "delay_ms")
    )


def sample_topics(records: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Draw a uniform, deterministic sample per topic: the records with the lowest ID hashes.

    A log-scale histogram of the hashes is computed first. It gives a cutoff above which no record
    can be selected, so only about twice the sample size has to be sorted.
    """
    id_hash = shiftrightunsigned(xxhash64(lit(seed), *RECORD_ID_COLUMNS), 1)
    records = records.withColumns({"lot": id_hash, "magnitude": floor(log1p(id_hash))})
    topic_window = Window.partitionBy("topic")
    n_lower = F.sum("count").over(topic_window.orderBy("magnitude")) - col("count")
    cutoffs = materialize(
        records.groupBy("topic", "magnitude")
        .count()
        .withColumn("needed", when(n_lower < size, col("magnitude")))
        .groupBy("topic")
        .agg(F.max("needed").alias("needed"), F.sum("count").alias("topic_total"))
    )
    sample_no = (
        row_number().over(topic_window.orderBy(RECORD_ID_COLUMNS)).alias("sample_no")
    )
    return (
        join_side_table(records, cutoffs, ["topic"], spread_by="record_offset")
        .where(col("magnitude") <= col("needed"))
        .withColumn(
            "place", row_number().over(topic_window.orderBy("lot", *RECORD_ID_COLUMNS))
        )
        .where(col("place") <= size)
        .select(
            "topic",
            sample_no,
            "topic_total",
            "partition_id",
            "record_offset",
            value_text(),
        )
    )
