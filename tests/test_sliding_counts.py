"""Tests that sliding window counts are exact and task memory does not grow with window overlap."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallymark.operators import activity
from tests.tables import make_df, collect_rows

PANE_SCHEMA = "pane_start timestamp, value_text string, n bigint"


def to_utc_datetime(epoch_seconds: int) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def measure_last_stage_memory(df) -> int:
    """Run a query and sum the peak memory, in bytes, of the operators after its last shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan().executedPlan().plan()]
    total_bytes = 0
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.metrics().contains("peakMemory"):
            total_bytes += node.metrics().apply("peakMemory").value()
    return total_bytes


def test_memory_does_not_grow_with_window_overlap(spark):
    panes_df = spark.range(2000).select(
        timestamp_seconds("id").alias("pane_start"),
        col("id").cast("string").alias("value_text"),
        lit(1).cast("bigint").alias("n"),
    )
    narrow_bytes, wide_bytes = (
        measure_last_stage_memory(activity.sliding_window_counts(panes_df, w, 1))
        for w in (4, 400)
    )
    assert 0 < wide_bytes <= 1.5 * narrow_bytes


@pytest.mark.parametrize("block", [1, 3, 4096])
@pytest.mark.parametrize(("window", "slide"), [(60, 15), (25, 10), (10, 10), (4, 10)])
def test_window_counts_are_exact_across_blocks_and_gaps(
    spark, monkeypatch, window, slide, block
):
    monkeypatch.setattr(activity, "SLIDES_PER_BLOCK", block)
    rng = random.Random(1)
    panes = [
        (second, value, rng.choice([1, 2, 2**40]))
        for value in (None, "", "a", "A")
        for second in rng.sample(range(-400, 400), 25)
    ]
    expected = Counter()
    for second, value, n in panes:
        for start in range(second - window + 1, second + 1):
            if start % slide == 0:
                expected[to_utc_datetime(start), value] += n
    panes_df = make_df(
        spark,
        PANE_SCHEMA,
        [(to_utc_datetime(second), *rest) for second, *rest in panes],
    )
    actual = collect_rows(activity.sliding_window_counts(panes_df, window, slide))
    assert actual == Counter((*key, n) for key, n in expected.items())
