"""Tests that streaming results are unaffected by micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random

import pytest

from tallymark.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from tallymark.sources.log import Start
from tallymark.sources.log_table import LogTable
from tallymark.streaming import drills, summaries
from tallymark.streaming.counting import EventTimeCounter, PlainCounter
from tallymark.streaming.exports import Archive, LineExport
from tallymark.streaming.matching import ReplyMatcher, RetryDeduplicator
from tallymark.streaming.summaries import SummaryJob
from tests.tables import (
    FIRST_BATCH_ID,
    at,
    multiset,
    delete_last_commit,
    make_df,
    append_to_log,
    record,
    collect_rows,
)


@pytest.mark.parametrize("name", summaries.MONITORS)
def test_summary_matches_batch_result_despite_reordering_and_replay(folder, name):
    rng = random.Random(1)
    summary = summaries.MONITORS[name]()
    payloads = [None, b"", b"a", b"b"]
    seconds = [rng.choice([0, 50, 900, 900]) + rng.uniform(0, 50) for _ in range(90)]
    records = [
        record(offset, rng.choice(payloads), seconds[offset], key=rng.choice(payloads))
        for offset in rng.sample(range(90), 90)
    ]
    SummaryJob(
        append_to_log(folder, records[:30], records[30:60]).stream(), summary, folder
    ).run()
    delete_last_commit(folder / "checkpoint")
    log = append_to_log(folder, records[60:])
    actual_df = SummaryJob(log.stream(), summary, folder).run()
    expected_df = summary.report(
        summary.merge(summary.reduce(summary.project(log.read())))
    )
    assert collect_rows(actual_df) == collect_rows(expected_df) != multiset()


def test_alert_is_emitted_only_when_new_or_changed(folder):
    log = append_to_log(
        folder,
        [record(0), record(0, second=299, partition=1)],
        [record(1, second=300, partition=1)],
        [record(1, second=310)],
        [record(2, second=320)],
    )
    alerts = []

    def collect_alerts(changed_df):
        alerts.append(collect_rows(changed_df, "silent_until", "ongoing"))

    SummaryJob(log.stream(), summaries.silences(300), folder, collect_alerts).run()
    assert alerts == [
        multiset(),
        multiset((at(300), True)),
        multiset((at(310), False)),
        multiset(),
    ]


@pytest.mark.parametrize(("window", "slide"), [(25, 10), (4, 10)])
def test_supports_window_size_not_multiple_of_slide(folder, window, slide):
    seconds = [0, 3.9, 4, 9, 24.9, 25]
    log = append_to_log(
        folder, [record(n, second=second) for n, second in enumerate(seconds)]
    )
    counts_df = SummaryJob(
        log.stream(), summaries.sliding_counts(window, slide), folder
    ).run()
    expected = {
        at(s): sum(s <= t < s + window for t in seconds) for s in range(-50, 50, slide)
    }
    assert collect_rows(counts_df, "window_start", "n") == multiset(
        *(item for item in expected.items() if item[1])
    )


def test_late_record_does_not_overwrite_newer_value_or_tombstone(folder):
    log = append_to_log(
        folder,
        [
            record(0, b"new", key=b"kept", made=50),
            record(1, None, key=b"deleted", made=50),
        ],
        [
            record(2, b"old", 9, key=b"kept", made=10),
            record(3, b"old", 9, key=b"deleted", made=10),
        ],
    )
    latest_df = SummaryJob(log.stream(), summaries.latest_values(), folder).run()
    assert collect_rows(latest_df) == multiset(("t", "kept", "new", at(50)))


def test_sketches_merge_across_micro_batches(folder):
    values = [b"", *(b"%d" % i for i in range(30_000))]
    micro_batches = [values[:20_000], values[10_000:]]
    log = append_to_log(
        folder,
        *(
            [record(n, value) for n, value in enumerate(batch)]
            for batch in micro_batches
        ),
    )
    job = SummaryJob(log.stream(), summaries.distinct_values(), folder)
    assert job.run().first().n_values == pytest.approx(len(values), rel=0.03)
    assert len(job.table.read().first().sketch) < 17_000


def test_finds_frequent_values_with_bounded_state(folder):
    noise = iter(range(10**6))
    micro_batches = [
        [b"steady"] * 100
        + [b"rare"] * 60
        + burst
        + [b"%d" % next(noise) for _ in range(n_noise)]
        for burst, n_noise in [
            ([None] * 400, 440),
            ([], 840),
            ([], 840),
            ([b"late"] * 400, 440),
        ]
    ]
    log = append_to_log(
        folder, *([record(0, value) for value in values] for values in micro_batches)
    )
    job = SummaryJob(log.stream(), summaries.frequent_values(0.1), folder)
    actual = collect_rows(job.run(), "value_text", "topic_total")
    assert job.table.read().count() <= 41
    assert actual == multiset(("steady", 4000), (None, 4000), ("late", 4000))


def test_plain_counter_resets_and_prints_counts_per_batch(folder):
    distinct_records = [record(2 + n, b"%02d" % n, 15) for n in range(11)]
    log = append_to_log(
        folder, [record(0, None)], [record(1, None, 14.9), *distinct_records]
    )
    printed = []
    counter = PlainCounter(log.stream(), folder, echo=printed.append)
    counter.start().awaitTermination()

    assert collect_rows(counter.counts().where("value_text IS NULL")) == multiset(
        (FIRST_BATCH_ID // 3, None, 2)
    )
    assert printed[0].splitlines() == [
        "-" * 43,
        "Time: 1741993215000 ms",
        "-" * 43,
        "(null,2)",
    ]
    assert printed[1].splitlines()[3:] == [*(f"({n:02},1)" for n in range(10)), "..."]
    assert len(printed) == 2


def test_start_at_latest_offsets_counts_new_records_regardless_of_timestamp(folder):
    start_position = append_to_log(folder, [record(0, b"old", 60)]).tail(None)
    log = append_to_log(
        folder, [record(1, second=60), record(2, second=0), record(3, second=61)]
    )
    counter = PlainCounter(log.stream(start_position), folder, echo=None)
    counter.start().awaitTermination()
    assert collect_rows(counter.counts().groupBy("value_text").sum("n")) == multiset(
        ("a", 3)
    )


def test_reads_restored_file_with_old_modification_time(folder):
    def run_and_count_records():
        job = SummaryJob(
            append_to_log(folder).stream(),
            summaries.partition_totals(),
            folder / "totals",
        )
        return job.run().first().n_records

    append_to_log(folder, [record(0)])
    assert run_and_count_records() == 1
    append_to_log(folder, [record(1)])
    os.utime(f"{folder.path}/log/0001.parquet", (at(-8 * 86_400).timestamp(),) * 2)
    assert run_and_count_records() == 2


def test_start_at_latest_offsets_skips_existing_records(folder):
    start_position = append_to_log(folder, [record(0, b"old")]).tail(("t",))
    log = append_to_log(
        folder, [record(0, b"new", 1, partition=1), record(0, second=1, topic="other")]
    )
    counter = PlainCounter(log.stream(start_position), folder, echo=None)
    counter.start().awaitTermination()
    assert collect_rows(counter.counts(), "value_text", "n") == multiset(("new", 1))


def test_far_future_event_time_does_not_drop_other_records(folder):
    log = append_to_log(
        folder,
        [record(0, made=10**8), record(1)],
        [record(2, second=61, made=1), record(3, second=61.000001, made=1)],
    )
    counter = EventTimeCounter(log.stream(), folder, 60)
    counter.start().awaitTermination()
    assert collect_rows(counter.table.read()) == multiset((at(0), "t", "a", 1))
    rejected_df = (folder / "untimely").read("record_offset bigint, timeliness string")
    assert collect_rows(rejected_df.drop("delivery")) == multiset(
        (0, "ahead"), (1, "untimed"), (3, "late")
    )


def test_deduplicates_chained_retries_across_restarts(folder, either_size):
    duplicates = [
        record(n, second=s, made=0) for n, s in enumerate([0, 600, 1200, 1800.000001])
    ]
    distinct_records = [
        record(4, b"a", 1801, key=b"", made=0),
        record(5, b"", 1801, key=b"a", made=0),
    ]
    job = RetryDeduplicator(folder, 600)
    job.start(append_to_log(folder, duplicates[:2]).stream()).awaitTermination()
    delete_last_commit(folder / "checkpoint")
    job.start(
        append_to_log(folder, duplicates[2:] + distinct_records).stream()
    ).awaitTermination()
    assert collect_rows(job.kept.read()) == multiset(
        duplicates[0], duplicates[3], *distinct_records
    )


def test_matches_replies_across_micro_batches_and_time_buckets(folder):
    def make_event(topic, offset, second, key=b"k"):
        return record(offset, second=second, topic=topic, key=key)

    log = append_to_log(
        folder,
        [
            make_event("a", 0, 585),
            make_event("q", 0, 590),
            *(make_event(t, 1, 591, None) for t in "qa"),
        ],
        [
            make_event("a", 2, 620),
            make_event("a", 3, 620.000001),
            make_event("q", 2, 626),
        ],
        [make_event("q", 3, 1300), make_event("a", 4, 1300.0015)],
    )
    matcher = ReplyMatcher(folder, early_seconds=5, late_seconds=30)
    matcher.start(
        log.stream(Start(("q",))), log.stream(Start(("a",)))
    ).awaitTermination()
    assert collect_rows(matcher.table.read().drop("partition_id")) == multiset(
        (0, 2, -5000), (1, 0, None), (2, 0, None), (3, 1, 1)
    )


def test_archive_stores_raw_records_exactly_once_and_is_readable_as_log(folder):
    # The corrupt value is synthetic test data.
    records = [record(0, b"\xff", key=b""), record(1, None, 3600, topic="007", made=3)]
    archive = Archive(folder)
    archive.start(append_to_log(folder, records[:1]).stream()).awaitTermination()
    delete_last_commit(folder / "checkpoint")
    archive.start(append_to_log(folder, records[1:]).stream()).awaitTermination()

    assert collect_rows(archive.read(), *RECORD_COLUMNS) == multiset(*records)
    assert (
        folder / "records/topic=007/arrival_date=2025-03-15/arrival_hour=0"
    ).exists()
    assert collect_rows(LogTable(folder / "records").read(("007",))) == multiset(
        records[1]
    )


def test_log_partitioned_by_topic_supports_streaming_but_rejects_appends(spark, folder):
    records_df = make_df(spark, RECORD_SCHEMA, [record(0), record(0, topic="u")])
    (folder / "log").write(records_df, partition_by=["topic"])
    log = LogTable(folder / "log")
    totals_df = SummaryJob(
        log.stream(Start(("u",))), summaries.partition_totals(), folder
    ).run()
    assert collect_rows(totals_df, "topic", "n_records") == multiset(("u", 1))
    with pytest.raises(ValueError, match="another layout"):
        log.append(records_df)


def test_export_tracks_progress_per_consumer_group(folder):
    first_export = LineExport(folder, "a/b")
    second_export = LineExport(folder, "..")
    first_export.start(append_to_log(folder, [record(0)]).stream()).awaitTermination()
    log = append_to_log(folder, [record(1)])
    for export in (first_export, second_export):
        export.start(log.stream()).awaitTermination()
    assert collect_rows(first_export.read(), "record_offset", "run_no") == multiset(
        (0, 1), (1, 2)
    )
    assert collect_rows(second_export.read(), "record_offset", "run_no") == multiset(
        (0, 1), (1, 1)
    )


def test_simulate_growing_log_splits_input_across_two_runs(folder):
    log = append_to_log(
        folder, [record(0), record(1, second=10), record(2, second=100)]
    )
    totals = [
        SummaryJob(stream_df, summaries.partition_totals(), folder)
        .run()
        .first()
        .n_records
        for stream_df in drills.simulate_growing_log(log)
    ]
    assert totals == [2, 3]
