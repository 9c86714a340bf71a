"""Tests for counts, chains, components, balancing, clustering and forecasts on adversarial inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.functions.clock import timestamp_literal
from tallymark.operators import (
    balancing,
    batches,
    chains,
    clustering,
    commits,
    sketches,
    traffic,
)
from tallymark.operators.chains import find_longest_chains
from tallymark.operators.migration import assign_migration_units
from tallymark.schemas import COMMIT_SCHEMA, RECORD_SCHEMA
from tests.tables import at, multiset, make_df, record, collect_rows

RANGE_SCHEMA = "group_id string, topic string, partition_id bigint, from_offset bigint, end_offset bigint"


@pytest.mark.parametrize("intervals", [(2, 3, 3), (7, 3600)])
def test_value_counts_support_mixed_batch_intervals(spark, intervals):
    seconds = [-2e9, -0.5, 0, 1.999, 2, 3, 3, 3599, 3600]
    records = make_df(
        spark, RECORD_SCHEMA, [record(0, None, second) for second in seconds]
    )
    expected = Counter(
        (n, at(s).timestamp() // n, None) for n in set(intervals) for s in seconds
    )
    counts = batches.value_counts_by_interval(records, intervals)
    assert collect_rows(counts) == multiset(*((*key, n) for key, n in expected.items()))


def reference_chain_walk(ranges):
    start = min(ranges)[0]
    min_hops = {start: 0}
    for low, high in sorted(ranges):
        if low in min_hops:
            min_hops[high] = min(min_hops.get(high, len(ranges)), min_hops[low] + 1)
    max_reachable = max(min_hops)
    return (
        start,
        max_reachable,
        min_hops[max_reachable],
        max_reachable == max(high for _, high in ranges),
    )


def test_longest_chains_handle_overlaps_dead_ends_and_many_blocks(spark, either_size):
    rng = random.Random(1)
    readers = [[(n * 50, n * 50 + 50) for n in range(-500, 20_000)]]
    for stride in [1, 3_000, 2**16, 2**25, 2**38] * 8:
        starts = [rng.randrange(-20, 100) for _ in range(rng.choice([1, 150, 500]))]
        readers.append(
            [(s * stride, (s + rng.choice([1, 1, 2, 3, 40])) * stride) for s in starts]
        )
    rows = [
        ("g", "t", partition, *bounds)
        for partition, ranges in enumerate(readers)
        for bounds in ranges
    ]
    assert collect_rows(
        find_longest_chains(make_df(spark, RANGE_SCHEMA, rows))
    ) == multiset(
        *(
            ("g", "t", partition, *reference_chain_walk(ranges))
            for partition, ranges in enumerate(readers)
        )
    )


def test_udf_group_size_is_bounded_for_oversized_readers(
    spark, as_if_large, monkeypatch
):
    def shorten_with_size_check(block):
        assert len(block["end_offset"].drop_null()) <= 30
        return original_shorten(block)

    original_shorten = chains._shorten_block
    monkeypatch.setattr(chains, "_shorten_block", shorten_with_size_check)
    monkeypatch.setattr(chains, "MAX_GROUP_LINKS", 30)
    monkeypatch.setattr(chains, "BLOCK_BITS", (16, 56))
    fan_out = [(0, end) for end in range(1, 5_000)] + [
        (7, 2**20),
        (2**20, 2**21),
        (9_000, 2**22),
    ]
    overlapping = [(a, b) for a in range(30) for b in range(a + 1, a + 12)]
    overlapping += [(12, 2**17), (2**17, 2**18)]
    readers = [fan_out, overlapping, [(0, 1), (1, 2)]]
    rows = [
        ("g", "t", partition, *bounds)
        for partition, ranges in enumerate(readers)
        for bounds in ranges
    ]
    assert collect_rows(
        find_longest_chains(make_df(spark, RANGE_SCHEMA, rows))
    ) == multiset(
        *(
            ("g", "t", partition, *reference_chain_walk(ranges))
            for partition, ranges in enumerate(readers)
        )
    )


def test_k_means_raises_when_centroids_oscillate(spark, monkeypatch):
    centroids = itertools.cycle([[[1.0]], [[2.0]]])
    monkeypatch.setattr(
        clustering, "_next_centres", lambda clusters, k: next(centroids)
    )
    with pytest.raises(ArithmeticError, match="circle"):
        clustering.k_means(spark.range(5), ["id"], 1)


def test_long_subscription_chain_forms_one_migration_unit(spark):
    ordered = [f"a{i:03}" for i in range(100)]
    shuffled = [f"b{i:03}" for i in random.Random(2).sample(range(100), 100)]
    edges = [
        (a, t)
        for path in (ordered, shuffled)
        for a, b in zip(path, path[1:])
        for t in (a, b)
    ]
    edges += [(None, "a000"), (None, "b000")]
    subscriptions = make_df(spark, "group_id string, topic string", edges)
    units = collect_rows(
        assign_migration_units(subscriptions), "unit_topic", "n_topics", "n_groups"
    )
    assert units == Counter({("a000", 100, 99): 199, ("b000", 100, 99): 199})


@settings(database=None, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 500), st.integers(1, 10**6) | st.integers(1, 9), max_size=12
    )
)
def test_reader_load_imbalance_is_bounded_by_its_smallest_partition(counts_by_size):
    loads, min_sizes = [0] * 8, [0] * 8
    for size, count in sorted(counts_by_size.items(), reverse=True):
        allocations = balancing.allocate_partitions(loads, size, count)
        assert sum(allocations) == count
        loads = [load + allocated * size for load, allocated in zip(loads, allocations)]
        min_sizes = [
            size if allocated else previous
            for previous, allocated in zip(min_sizes, allocations)
        ]
    assert all(load - min(loads) <= size for load, size in zip(loads, min_sizes))


@pytest.mark.parametrize(
    "compute",
    [
        lambda records: balancing.assign_readers(records, 8),
        lambda records: sketches.sample_topics(records, 20),
        lambda records: clustering.k_means(
            clustering.compute_traffic_features(records), clustering.FEATURES, 4
        ),
    ],
    ids=["assignment", "sample", "clusters"],
)
def test_results_are_independent_of_row_order_and_partitioning(spark, compute):
    rng = random.Random(3)
    rows = [
        record(n, b"x" * (n % 9), n * 7, partition=rng.randrange(30))
        for n in range(400)
    ]
    shuffled = make_df(spark, RECORD_SCHEMA, rng.sample(rows, len(rows))).repartition(5)
    assert collect_rows(compute(make_df(spark, RECORD_SCHEMA, rows))) == collect_rows(
        compute(shuffled)
    )


@pytest.mark.parametrize("values", [[5.0], [1.0, 1.001], [0.0, 1.0, 1.001, 1000.0]])
def test_k_means_gives_each_of_up_to_k_distinct_points_its_own_cluster(spark, values):
    points = make_df(
        spark, "x double, constant double", [(x, 0.1) for x in values + values[:1] * 50]
    )
    clusters = clustering.k_means(points, ["x", "constant"], 4)
    assert set(collect_rows(clusters, "cluster_no", "x")) == set(enumerate(values))


def test_symmetric_lag_has_zero_slope_and_no_catchup_time(spark):
    offsets = [9, 2, 0, 2, 9]
    history = [
        ("g", "t", 0, offset, at(1.1 + 0.7 * n)) for n, offset in enumerate(offsets)
    ]
    trends = commits.fit_lag_trends(
        make_df(spark, COMMIT_SCHEMA, history),
        make_df(spark, RECORD_SCHEMA, [record(10)]),
    )
    assert collect_rows(trends, "last_lag", "slope", "catchup_seconds") == multiset(
        (2, 0.0, None)
    )


MINUTES = np.arange(120)
TRAFFIC_PATTERNS = {
    "smooth cycle": 200 + 150 * np.sin(2 * np.pi * MINUTES / 17.5),
    "regular spikes": np.where(MINUTES % 10 == 3, 900, 40),
    "gone quiet": np.where(MINUTES < 78, 300, 0),
}


@pytest.mark.parametrize("shape", TRAFFIC_PATTERNS)
def test_forecast_beats_mean_baseline_despite_outage(shape):
    counts = np.random.default_rng(4).poisson(TRAFFIC_PATTERNS[shape])
    counts[40:42] = 0, counts[40:42].sum()
    training, held_out = counts[:90], counts[90:]
    abs_error = np.abs(traffic.forecast_counts(training, 30) - held_out).sum()
    assert abs_error < 0.25 * np.abs(training.mean() - held_out).sum()


def test_forecast_does_not_leak_future_data(spark):
    past = [record(n, second=n * 13 % 5400) for n in range(900)]

    def run_forecast(rows):
        records = make_df(spark, RECORD_SCHEMA, rows)
        start = timestamp_literal("2025-03-15 00:30:00")
        return collect_rows(
            traffic.forecast_throughput(records, start, 90, 30).drop("actual")
        )

    future = [
        record(n, second=5400, topic=topic) for n in range(900, 999) for topic in "tu"
    ]
    assert run_forecast(past) == run_forecast(past + future)
