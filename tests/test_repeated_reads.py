"""Tests that jobs reuse intermediate results instead of rescanning large tables."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tallymark.operators.matching import (
    STATE_CHUNK_SIZE,
    find_retry_duplicates,
    fingerprint_records,
)
from tallymark.schemas import RECORD_SCHEMA, START_SCHEMA
from tallymark.sources.stream_tables import TimeBucketedTable
from tallymark.storage import Folder
from tallymark.streaming.matching import RetryDeduplicator
from tallymark.streaming.tracked import TrackedCounter
from tests.tables import (
    FIRST_BATCH_ID,
    at,
    multiset,
    make_df,
    append_to_log,
    record,
    collect_rows,
)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every table write, with untruncated scan paths."""
    plans, original_write = [], Folder.write

    def capture_plan_and_write(self, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "write", capture_plan_and_write)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_file_scans(plans, table):
    return sum(
        "FileScan" in line and table.path in line
        for line in "\n".join(plans).splitlines()
    )


def test_recount_computes_log_bounds_in_one_scan(spark, folder, written_plans):
    records = [record(offset, partition=n) for n in range(4) for offset in (10, 20, 20)]
    requested_offsets = [
        ("t", 0, -1),
        ("t", 1, 15),
        ("t", 1, 15),
        ("t", 2, 99),
        ("t", 3, None),
    ]
    unknown_partitions = [("t", 4, 0), ("t", None, 0), (None, 0, 0)]
    job = TrackedCounter.in_folder(folder, "g")
    job.open_run_at(
        append_to_log(folder, records),
        make_df(spark, START_SCHEMA, requested_offsets + unknown_partitions),
    )

    start_offsets = collect_rows(job.results.starts(), "partition_id", "start_offset")
    assert start_offsets == multiset((0, 10), (1, 15), (1, 15), (2, 21), (3, 10))
    assert "".join(written_plans).count("record_offset:bigint") == 1


def test_ranges_and_replays_are_computed_from_one_scan_of_counts(folder, written_plans):
    records = [
        record(0, None),
        record(0, None),
        record(1, b"", 10),
        record(5, partition=1),
    ]
    log = replace(append_to_log(folder, records), files_per_delivery=None)
    job = TrackedCounter.in_folder(folder, "g", offset_reset="earliest")
    for _ in range(2):
        job.start(log).awaitTermination()

    # Duplicate offsets in a replayed partition are counted once.
    assert collect_rows(job.results.value_counts()) == multiset(
        (FIRST_BATCH_ID, None, 1), (FIRST_BATCH_ID, "a", 1), (FIRST_BATCH_ID + 2, "", 1)
    )
    progress_df = job.results.progress().where("run_no = 1 AND partition_id = 0")
    assert collect_rows(
        progress_df, "from_offset", "end_offset", "n_records", "batch_total"
    ) == multiset((0, 1, 2, 3), (1, 1, 0, 0), (1, 2, 1, 1))
    assert count_file_scans(written_plans, folder / "counts") == 2


def test_counts_are_superseded_even_if_run_crashed_before_aggregation(
    folder, monkeypatch
):
    def commit_or_crash(self, df):
        if self.path.endswith("activity/run_no=1/delivery=1"):
            raise OSError("no space left")
        original_commit(self, df)

    original_commit = Folder.commit
    log = append_to_log(folder, [record(0)], [record(1, None)])
    monkeypatch.setattr(Folder, "commit", commit_or_crash)
    job = TrackedCounter.in_folder(folder, "g", offset_reset="earliest")
    with pytest.raises(StreamingQueryException, match="no space left"):
        job.start(log).awaitTermination()
    start_offsets_df = make_df(folder.spark, START_SCHEMA, [("t", 0, 1)])
    job.open_run_at(log, start_offsets_df).start(log).awaitTermination()

    assert job.results.as_counted().count() == 3
    effective_counts = collect_rows(
        job.results.in_force(), "run_no", "value_text", "n_records"
    )
    assert effective_counts == multiset((1, "a", 1), (2, None, 1))


def test_deduplication_state_is_joined_once_per_micro_batch(folder, written_plans):
    first_batch = [
        record(0, None, 599, made=0),
        record(1, None, 599),
        record(2, b"late", 5400, made=0),
    ]
    retries = [record(3, None, 1199, made=0)] * 2 + [record(4, b"late", 4800, made=0)]
    new_records = [record(5, b"", 1199, made=0)] * 2 + [
        record(6, None, 600),
        record(7, None, 3000, made=0),
    ]
    job = RetryDeduplicator(folder, 600)
    job.start(
        append_to_log(folder, first_batch, retries + new_records, []).stream()
    ).awaitTermination()

    assert collect_rows(job.kept.read()) == multiset(*first_batch, *new_records)
    assert (
        sum(
            bool(re.search(r"NOT \(delivery#\d+ = 1\)", plan)) for plan in written_plans
        )
        == 1
    )


def test_state_lookup_uses_only_time_buckets_adjacent_to_other_micro_batches(
    spark, folder
):
    def add_and_get_adjacent_rows(micro_batch_id, *seconds):
        df = make_df(
            spark, "arrived_at timestamp", [(at(second),) for second in seconds]
        )
        _, adjacent_df = TimeBucketedTable(folder, 600).add_and_recall(
            micro_batch_id, df, lambda other_df, current_df: current_df
        )
        return collect_rows(adjacent_df)

    assert add_and_get_adjacent_rows(0, 1500) == multiset()
    assert add_and_get_adjacent_rows(1, 599, 600, 1300, 2399, 2400) == multiset(
        (at(600),), (at(1300),), (at(2399),)
    )


def test_hot_fingerprint_is_salted_without_third_scan(
    spark, written_plans, as_if_large
):
    def count_read(row):
        n_read.add(1)
        return row

    n_read = spark.sparkContext.accumulator(0)
    n_identical = 2 * STATE_CHUNK_SIZE
    records = [record(n, None, made=0) for n in range(n_identical)] + [
        record(n_identical, made=0)
    ]
    fingerprints_df = fingerprint_records(
        make_df(spark, RECORD_SCHEMA, records)
    ).coalesce(1)
    duplicates_df = find_retry_duplicates(
        spark.createDataFrame(
            fingerprints_df.rdd.map(count_read), fingerprints_df.schema
        ),
        600,
    )

    assert collect_rows(duplicates_df, "record_offset") == multiset(
        *((n,) for n in range(1, n_identical))
    )
    assert re.search(r"CASE WHEN \(?xxhash64\(short.* THEN 128", "".join(written_plans))
    assert n_read.value == 2 * len(records)
