"""Tests for the resumable TrackedCounter job across micro-batches, restarts and failures."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tallymark.schemas import START_SCHEMA
from tallymark.sources.ledger import (
    JdbcLedger,
    ParquetLedger,
    get_embedded_database_url,
)
from tallymark.streaming.drills import simulate_ledger_outage
from tallymark.streaming.tracked import TrackedCounter
from tests.tables import (
    FIRST_BATCH_ID,
    multiset,
    make_df,
    append_to_log,
    record,
    collect_rows,
)


def counter(folder, **options):
    return TrackedCounter.in_folder(
        folder, "g", **{"offset_reset": "earliest", **options}
    )


def read_ledger_ranges(job):
    return collect_rows(job.ledger.read(), "partition_id", "from_offset", "end_offset")


def counts(job):
    return {
        (batch_id - FIRST_BATCH_ID, value): n
        for batch_id, value, n in job.results.value_counts().collect()
    }


def read_run_counts(job, run_no):
    return collect_rows(
        job.results.as_counted().where(f"run_no = {run_no}"), "value_text", "n_records"
    )


def test_offset_ranges_are_contiguous_across_micro_batches_idle_batches_and_gaps(
    folder,
):
    log = append_to_log(
        folder,
        [record(0), record(1, second=1), record(7, b"b", second=2, partition=1)],
        [record(5, second=4)],
        [record(6, second=11)],
    )
    printed = []
    job = counter(folder, echo=printed.append)
    job.start(log).awaitTermination()

    assert counts(job) == {(0, "a"): 3, (0, "b"): 1, (2, "a"): 1}
    assert read_ledger_ranges(job) == multiset(
        *[(0, 0, 0), (0, 0, 6), (0, 6, 6), (0, 6, 7)],
        *[(1, 7, 7), (1, 7, 8), (1, 8, 8), (1, 8, 8)],
    )
    assert printed[0] == "group g subscribes at the earliest offsets: (t,0,0), (t,1,7)"
    assert printed[1:3] == [
        f"batch {FIRST_BATCH_ID} count 4: t {line}" for line in ("0 0 6", "1 7 8")
    ]
    assert printed[3].splitlines()[3:] == ["(a,3)", "(b,1)"]

    single_pass_printed = []
    single_pass_job = counter(folder / "at once", echo=single_pass_printed.append)
    single_pass_job.start(replace(log, files_per_delivery=None)).awaitTermination()
    assert (read_ledger_ranges(single_pass_job), single_pass_printed) == (
        read_ledger_ranges(job),
        printed,
    )


def test_prints_resume_offsets_then_every_pending_batch(folder):
    log = append_to_log(folder, [record(n, second=5 * n) for n in range(30)])
    printed = []
    counter(folder).open_run(log)
    counter(folder, echo=printed.append).start(log).awaitTermination()
    assert printed[0] == "group g resumes at assigned offsets: (t,0,0)"
    assert sum("Time: " in text for text in printed) == 30


def test_progress_lines_are_sorted_numerically_by_partition(folder):
    partitions = [2, 10, 1023, 1024, 10_000]
    printed = []
    log = append_to_log(
        folder,
        [record(0, partition=partition_id) for partition_id in reversed(partitions)],
    )
    counter(folder, echo=printed.append).start(log).awaitTermination()
    assert printed[1:-1] == [
        f"batch {FIRST_BATCH_ID} count 5: t {n} 0 1" for n in partitions
    ]
    assert printed[-1].splitlines()[3:] == ["(a,5)"]


def test_stopping_query_writes_open_batch_to_ledger(folder):
    job = counter(folder)
    query = job.start(append_to_log(folder, [record(0)]), trigger_seconds=0)
    query.processAllAvailable()
    assert (counts(job), read_ledger_ranges(job)) == (
        {(0, "a"): 1},
        multiset((0, 0, 0)),
    )
    query.stop()
    assert read_ledger_ranges(job) == multiset((0, 0, 0), (0, 0, 1))


def test_recount_replaces_only_reprocessed_offsets(spark, folder):
    def open_recount_run(offset):
        return job.open_run_at(
            log, make_df(spark, START_SCHEMA, [("t", 0, offset), ("t", 9, 0)])
        )

    def count_records_by_run():
        return dict(job.results.in_force().groupBy("run_no").sum("n_records").collect())

    job = counter(folder)
    log = append_to_log(folder, [record(n) for n in range(200)])
    job.start(log).awaitTermination()
    open_recount_run(5)
    assert count_records_by_run() == {1: 200}
    open_recount_run(5).start(
        log.only(lambda df: df.where("record_offset < 128"))
    ).awaitTermination()
    assert count_records_by_run() == {1: 77, 3: 123}
    open_recount_run(63).start(
        log.only(lambda df: df.where("record_offset < 150"))
    ).awaitTermination()
    assert count_records_by_run() == {1: 55, 3: 58, 4: 87}
    assert counts(job) == {(0, "a"): 200}
    assert {partition for partition, _, _ in read_ledger_ranges(job)} == {0}


@pytest.mark.parametrize(
    ("resume", "second_run"),
    [("replay", [("b", 2), ("c", 1)]), ("next", [("b", 1), ("c", 1)])],
)
def test_mid_batch_restart_does_not_double_count(folder, resume, second_run):
    job = counter(folder, resume=resume)
    job.start(append_to_log(folder, [record(0), record(1, b"b", 5)])).awaitTermination()
    job.start(
        append_to_log(folder, [record(2, b"b", 6), record(3, b"c", 10)])
    ).awaitTermination()

    second_run_df = (
        job.results.as_counted()
        .where("run_no = 2")
        .groupBy("value_text")
        .sum("n_records")
    )
    assert collect_rows(second_run_df) == multiset(*second_run)
    assert read_run_counts(job, 1) == multiset(("a", 1), ("b", 1))
    assert counts(job) == {(0, "a"): 1, (1, "b"): 2, (2, "c"): 1}


def test_restart_resumes_idle_partition_and_skips_new_partition(spark, folder, caplog):
    ledger = JdbcLedger(spark, get_embedded_database_url(folder / "database")).create()
    job = replace(
        counter(folder, offset_reset="latest", topics="t, other"), ledger=ledger
    )
    job.start(append_to_log(folder, [record(3, b"old")])).awaitTermination()
    assert read_ledger_ranges(job) == multiset((0, 4, 4))

    log = append_to_log(
        folder, [record(4, b"new", 5), record(0, b"unlisted", 5, partition=1)]
    )
    job.start(log).awaitTermination()
    assert counts(job) == {(1, "new"): 1}
    assert "no position in ['other']" in caplog.text
    assert "no position in 1 of the log's partitions, such as t 1" in caplog.text


def test_group_started_on_empty_log_reads_records_appended_while_stopped(folder):
    job = counter(folder, offset_reset="latest")
    job.start(append_to_log(folder)).awaitTermination()
    job.start(append_to_log(folder, [record(0)])).awaitTermination()
    assert counts(job) == {(0, "a"): 1}


@pytest.mark.parametrize(
    ("second", "error"), [(5, StreamingQueryException), (0, OSError)]
)
def test_ledger_write_error_fails_run(folder, monkeypatch, second, error):
    log = append_to_log(folder, [record(0), record(1, second=second)])
    run = counter(folder).open_run(log)

    def fail_append(self, rows):
        raise OSError("no space left")

    monkeypatch.setattr(ParquetLedger, "append", fail_append)
    with pytest.raises(error, match="no space left"):
        run.start(log).awaitTermination()


def test_rerun_replaces_pre_crash_counts_regardless_of_micro_batch_boundaries(
    folder, either_size
):
    job = counter(folder, resume="next")
    job.start(append_to_log(folder, [record(0)])).awaitTermination()
    committed_ranges = read_ledger_ranges(job)

    log = append_to_log(
        folder, [record(1, b"b", 5), record(2, b"c", 10)], [record(3, b"c", 11)]
    )
    simulate_ledger_outage(job, log)
    assert read_run_counts(job, 2) == multiset(("b", 1), ("c", 1))
    assert read_ledger_ranges(job) == committed_ranges

    job.start(replace(log, files_per_delivery=None)).awaitTermination()
    assert counts(job) == {(0, "a"): 1, (1, "b"): 1, (2, "c"): 2}
    assert read_ledger_ranges(job) == committed_ranges + multiset((0, 1, 2), (0, 2, 4))


@pytest.mark.parametrize("setting", [{"resume": "skip"}, {"offset_reset": "middle"}])
def test_rejects_unknown_modes(folder, setting):
    with pytest.raises(ValueError, match="must be one of"):
        counter(folder, **setting)
