"""Tests for the query plan properties that determine how jobs scale on a large log."""

from __future__ import annotations

import re
from functools import partial

import pytest

from tallymark.operators import batches, log_rewrites, profiles, sketches
from tallymark.operators.joins import join_on_partition, join_side_table
from tallymark.operators.records import get_partition_bounds
from tallymark.schemas import START_SCHEMA
from tallymark.sources.dataset import Dataset
from tallymark.sources.log import Start
from tallymark.sources.log_table import filter_from_start
from tallymark.storage import materialize
from tests.tables import make_df


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_value_counts_prunes_columns_and_shuffles_partial_counts_once(data, plan_of):
    plan = plan_of(batches.value_counts(data.records, 5))
    assert "ReadSchema: struct<record_value:binary,arrived_at:timestamp>" in plan
    assert "partial_sum" in plan
    assert plan.count("hashpartitioning") == 1


def test_value_counts_for_two_batch_intervals_shuffles_once(data, plan_of):
    plan = plan_of(batches.value_counts_by_interval(data.records, (5, 15)))
    assert plan.count("hashpartitioning") == 1


def test_group_filter_is_pushed_down_to_ledger_scan(data, plan_of):
    assert "EqualTo(group_id,g)" in plan_of(data.ledger.read_group("g"))


def test_assigned_offsets_are_pushed_down_to_log_scan(spark, data, plan_of):
    start_offsets = materialize(
        make_df(spark, START_SCHEMA, [("t", 0, 70), ("t", 1, 90)])
    )
    plan = plan_of(filter_from_start(data.records, Start.assign(start_offsets)))
    assert "EqualTo(topic,t)" in plan and "GreaterThanOrEqual(record_offset,70)" in plan


@pytest.mark.parametrize(
    "profile",
    [profiles.offset_gaps, partial(profiles.lateness_profile, late_seconds=60)],
)
def test_record_windows_are_partitioned_by_offset_block(data, plan_of, profile):
    plan = plan_of(profile(data.records))
    partition_specs = re.findall(
        r"windowspecdefinition\(([^()]*), record_offset#\d+L ASC", plan
    )
    assert partition_specs and all(
        "_record_offset_block" in spec for spec in partition_specs
    )


def test_small_side_table_is_broadcast(data, plan_of):
    joined_df = join_on_partition(
        data.records, materialize(get_partition_bounds(data.records))
    )
    assert "BroadcastHashJoin" in plan_of(joined_df)


def test_large_side_table_uses_salted_join(data, plan_of, as_if_large):
    plan = plan_of(
        join_on_partition(data.records, materialize(get_partition_bounds(data.records)))
    )
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(topic#\d+, partition_id#\d+L, _salt", plan)


def test_highly_compressed_table_with_many_rows_is_not_broadcast(spark, plan_of):
    side_table = materialize(
        spark.range(2_000_000).selectExpr("id DIV 500000 AS block")
    )
    assert side_table.size_in_bytes < 100_000
    assert "Broadcast" not in plan_of(
        join_side_table(spark.range(9).toDF("block"), side_table, ["block"])
    )


def test_stream_salts_only_hot_partitions_of_stored_log(data, as_if_large):
    stream_df = data.log.stream(
        Start(offsets=materialize(data.log.reset_offsets(None, "earliest")))
    )
    plan = stream_df._jdf.queryExecution().analyzed().toString()
    assert re.search(r"CASE WHEN xxhash64\(.* IN ", plan)


def test_offsets_are_pushed_down_to_log_scan_with_many_topics(spark, data, plan_of):
    start_offsets = materialize(
        make_df(spark, START_SCHEMA, [(f"t{n}", 0, 100 + n) for n in range(65)])
    )
    pushed_filters = re.search(
        "PushedFilters: .*",
        plan_of(filter_from_start(data.records, Start.assign(start_offsets))),
    )
    assert (
        "In(topic, [t0," in pushed_filters[0]
        and "GreaterThanOrEqual(record_offset,100)" in pushed_filters[0]
    )


def test_compaction_pushes_down_topic_filter(data, plan_of):
    plan = plan_of(
        log_rewrites.get_latest_records_by_key(data.records, data.topic_settings)
    )
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(topic,", plan)


def test_low_threshold_heavy_hitters_are_pruned_per_bucket_then_per_topic(
    data, plan_of
):
    values_df = data.records.selectExpr("topic", "string(record_value) AS value_text")
    windows = re.findall(
        r"row_number\(\) windowspecdefinition\((.*?) DESC",
        plan_of(sketches.frequent_value_summary(values_df, 0.001)),
    )
    assert [window.count(",") for window in windows] == [3, 2]
