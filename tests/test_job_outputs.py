"""Tests for the outputs of the built-in jobs and the idempotency of the repair jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallymark.plans.catalog import discover_jobs
from tallymark.sources.ledger import ParquetLedger
from tallymark.sources.log_table import LogTable
from tests.tables import (
    FIRST_BATCH_ID,
    at,
    multiset,
    record,
    collect_rows,
    write_dataset,
)

# Offsets 10, 12 ... 20, arriving 20 minutes apart.
LOG_RECORDS = [record(10 + 2 * n, second=1200 * n) for n in range(6)]


@pytest.fixture
def run(spark, folder):
    """Return a function that runs a job on given tables and returns its rows and output folder."""

    def run_job(name, **tables):
        case_dir = folder.next_numbered("case")
        data_dir = write_dataset(Path(case_dir.path), **tables)
        out = case_dir / "out"
        return collect_rows(discover_jobs()[name](spark, data_dir, out.path)), out

    return run_job


def ledger(*ranges):
    return [("g", "t", 0, *offset_range) for offset_range in ranges]


def read_ledger_rows(out, name="ledger"):
    return collect_rows(ParquetLedger(out / name).read())


def read_log_rows(out):
    return collect_rows(LogTable(out / "log").read())


def read_text_output(folder):
    return "".join(file.read_text() for file in sorted(Path(folder.path).glob("*.txt")))


def test_record_dump_is_partitioned_by_topic(run):
    _, out = run(
        "record_dump", topic_records=[record(0), record(1, b"x\ny", topic="u")]
    )
    assert (
        read_text_output(out / "lines/topic=t") == "offset = 0, key = null, value = a\n"
    )
    assert (
        read_text_output(out / "lines/topic=u")
        == "offset = 1, key = null, value = x\ny\n"
    )


def test_progress_report_is_written_as_text(run):
    _, out = run("progress_report", topic_records=[record(0), record(5)])
    assert (
        read_text_output(out / "report") == f"batch {FIRST_BATCH_ID} count 2: t 0 0 6\n"
    )


def test_validation_deduplicates_valid_rows_and_quarantines_invalid_rows(run):
    rows = ledger((10, 12), (10, 12), (12, 99), (12, 99))
    _, out = run("ledger_validation", topic_records=LOG_RECORDS, offset_ledger=rows)
    assert read_ledger_rows(out) == multiset(rows[0])
    assert collect_rows((out / "quarantine").read("status string")) == multiset(
        *[("beyond_log",)] * 2
    )


def test_ledger_compaction_is_idempotent(run):
    rows = ledger((0, 4), (4, 4), (2, 6), (6, 7), (9, 11), (11, 12), (11, 15), (5, 1))
    _, out = run("ledger_compaction", offset_ledger=rows)
    compacted = ledger((0, 7), (9, 12), (11, 15))
    assert read_ledger_rows(out) == multiset(*compacted)
    assert read_ledger_rows(out, "unsound") == multiset(*ledger((5, 1)))
    assert read_ledger_rows(
        run("ledger_compaction", offset_ledger=compacted)[1]
    ) == multiset(*compacted)


def test_backfill_fills_all_ledger_gaps(run):
    rows = ledger((10, 11), (15, 19))
    counts, out = run(
        "backfill_ledger_gaps", topic_records=LOG_RECORDS, offset_ledger=rows
    )
    assert counts == multiset(("g", "t", "a", 2))
    assert read_ledger_rows(out) == multiset(*rows, *ledger((11, 15)))
    assert not run(
        "backfill_ledger_gaps",
        topic_records=LOG_RECORDS,
        offset_ledger=read_ledger_rows(out),
    )[0]


def test_ledger_rewind_is_idempotent(run):
    _, out = run(
        "rewind_ledger",
        topic_records=LOG_RECORDS,
        offset_ledger=ledger((10, 17), (17, 21)),
    )
    assert read_ledger_rows(out) == multiset(*ledger((10, 17), (16, 16)))
    rerun_rows, rerun_out = run(
        "rewind_ledger", topic_records=LOG_RECORDS, offset_ledger=read_ledger_rows(out)
    )
    assert rerun_rows == multiset(("g", "t", 0, 16, 16, 0))
    assert read_ledger_rows(rerun_out) == read_ledger_rows(out)


def test_merged_commits_become_empty_ledger_ranges(run):
    commits = [("g", "t", 0, 8, at(0)), ("h", "t", 0, 1, at(0))]
    _, out = run(
        "merge_commit_positions", offset_ledger=ledger((3, 5)), group_commits=commits
    )
    assert read_ledger_rows(out) == multiset(
        *ledger((3, 5), (8, 8)), ("h", "t", 0, 1, 1)
    )


def test_tracked_counts_job_appends_to_ledger_copy(run):
    existing_rows = [("counter-main", "t", 0, 20, 20), ("other", "t", 0, 0, 1)]
    _, out = run(
        "stream_tracked_counts", topic_records=LOG_RECORDS, offset_ledger=existing_rows
    )
    assert read_ledger_rows(out) == multiset(
        *existing_rows, ("counter-main", "t", 0, 20, 21)
    )


def test_recovery_job_injects_failure_and_completes_ledger(run):
    records = [record(0, second=3599), record(1, second=3600)]
    _, out = run("recover_failed_batch", topic_records=records)
    assert (out / "counts").numbers("run_no") == [1, 2, 3]
    assert sorted(row[3:] for row in read_ledger_rows(out).elements()) == [
        (0, 0),
        (0, 1),
        (1, 2),
    ]


def test_compaction_leaves_other_topics_unchanged(run):
    other_topic_records = [record(0, None, topic="u"), record(1, topic="u")]
    keyed_records = [
        record(0, key=b"k"),
        record(1, b"b", key=b"k"),
        record(2, None, key=b"x"),
        record(3),
    ]
    settings = [("t", "compact", None, None)]
    _, out = run(
        "topic_compaction",
        topic_records=keyed_records + other_topic_records,
        topic_settings=settings,
    )
    assert read_log_rows(out) == multiset(keyed_records[1], *other_topic_records)


def test_retention_sweep_preserves_offsets_of_retained_records(run):
    settings = [("t", "delete", 3_600_000, None)]
    _, out = run("retention_sweep", topic_records=LOG_RECORDS, topic_settings=settings)
    assert read_log_rows(out) == multiset(*LOG_RECORDS[3:])


def test_mirror_offset_translation_resumes_at_same_record(run):
    _, out = run(
        "mirror_offset_translation",
        topic_records=LOG_RECORDS,
        offset_ledger=ledger((13, 15)),
    )
    assert read_log_rows(out) == multiset(
        *(record(n, second=1200 * n) for n in range(6))
    )
    assert read_ledger_rows(out) == multiset(*ledger((2, 2)))


def test_repartitioning_changes_only_partitions_and_offsets(run):
    records = [record(0, None, 1, key=b"k", made=0), record(1, b"", 2)]
    _, out = run("keyed_repartition", topic_records=records)
    assert multiset(*(row[3:] for row in read_log_rows(out).elements())) == multiset(
        *(row[3:] for row in records)
    )


def test_encoding_writes_records_and_quarantines_invalid_messages(run):
    messages = [(1, "t", "", "é", None), (2, None, "", "", None)]
    _, out = run("encode_records", outbox_messages=messages)
    records_df = (out / "records").read("topic string, key binary, value binary")
    assert collect_rows(records_df) == multiset(("t", b"", "é".encode()))
    assert collect_rows((out / "quarantine").read("status string")) == multiset(
        ("bad_topic",)
    )


def test_invalid_seek_requests_are_quarantined(run):
    requests = [(1, "t", 0, 21), (2, "t", 0, 22), (3, "t", 0, None, 1, at(0))]
    _, out = run("seek_validation", topic_records=LOG_RECORDS, seek_requests=requests)
    quarantine_df = (out / "quarantine").read("request_id bigint, status string")
    assert collect_rows(quarantine_df) == multiset((2, "too_new"))


def test_configured_jobs_are_partitioned_by_group_and_invalid_jobs_rejected(run):
    jobs = [("a", "t", None), ("b", "t", 60), ("c", "t", 0), ("d", " ,", 5)]
    _, out = run(
        "configured_stream_counts", topic_records=LOG_RECORDS, job_settings=jobs
    )
    assert (out / "table/deliveries=0-0").names("group_id=*") == [
        "group_id=a",
        "group_id=b",
    ]
    rejected_df = (out / "rejected_jobs/run_no=1").read(
        "group_id string, rejection string"
    )
    assert collect_rows(rejected_df) == multiset(
        ("c", "bad_interval"), ("d", "no_topic")
    )
