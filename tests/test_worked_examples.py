"""Tests for consumer and ledger reports against hand-computed results on a small dataset."""

from __future__ import annotations

import pytest

from tallymark.plans.catalog import discover_jobs
from tallymark.sources.ledger import ParquetLedger
from tests.tables import (
    FIRST_BATCH_ID,
    at,
    multiset,
    record,
    collect_rows,
    write_dataset,
)

# Partition 0 has a gap at offsets 13 and 14. Partition 1 has 250 records at even offsets.
RECORDS = [
    *(
        record(offset, second=s)
        for offset, s in [(10, 0), (11, 10), (12, 20), (15, 70), (16, 80)]
    ),
    *(record(2 * n, second=90, partition=1) for n in range(250)),
]
LEDGER = [("g", "t", 0, 11, 13), *[("g", "t", 0, 12, 13)] * 2, ("g", "t", 1, 39, 39)]
COMMITS = [
    ("c", "t", 0, offset, at(s))
    for offset, s in [(12, 30), (16, 75), (11, 100), (11, 700)]
]
JOBS = [
    ("g", "x", 5, "latest", None),
    ("new", " t,t ", 5, None, False),
    ("c", "t", 5, None, True),
]

EXPECTED = {
    "resume_or_subscribe": [
        ("g", "t", 0, "assign", 12),
        ("g", "t", 1, "assign", 39),
        ("new", "t", 0, "latest", 17),
        ("new", "t", 1, "latest", 499),
    ],
    "consumer_lag": [
        ("g", "t", 0, 13, 17, 4, 2, at(70)),
        ("g", "t", 1, 39, 499, 460, 230, at(90)),
    ],
    "delivery_audit": [("g", "t", 0, 1, 0, 1, 1, 2)],
    "rate_limited_catchup": [
        ("g", "t", 0, 0, 12, 17, 3),
        ("g", "t", 1, 0, 39, 239, 100),
        ("g", "t", 1, 1, 239, 439, 100),
        ("g", "t", 1, 2, 439, 499, 30),
    ],
    "lag_history": [("c", "t", at(60), 1, 1, 1), ("c", "t", at(120), 1, 6, 6)],
    # The commit delays for offsets 10, 11, 12 and 15 are 30, 20, 55 and 5 seconds.
    "commit_delay": [("c", "t", 4, 1, 20_000, 55_000, 55_000)],
    "commit_rewinds": [("c", "t", 0, at(100), 16, 11, 3)],
    "stalled_readers": [("c", "t", 0, at(100), at(700), 11, 2, True)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {"offset_ledger": LEDGER, "group_commits": COMMITS, "job_settings": JOBS}
    return write_dataset(
        tmp_path_factory.mktemp("worked"), topic_records=RECORDS, **tables
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert collect_rows(discover_jobs()[name](spark, data_dir)) == multiset(
        *EXPECTED[name]
    )


def test_volume_anomalies_use_pre_midnight_median_and_mad_as_baseline(spark, tmp_path):
    # The batches before midnight have 2, 0, 6 and 10 records, so the median is 4
    # and the median absolute deviation (MAD) is 3.
    volumes = {-4: 2, -2: 6, -1: 10, 0: 16, 2: 19}
    seconds = [3600 + 15 * batch for batch, n in volumes.items() for _ in range(n)]
    records = [record(offset, second=second) for offset, second in enumerate(seconds)]
    scores_df = discover_jobs()["volume_anomalies"](
        spark, write_dataset(tmp_path, topic_records=records)
    )
    midnight_batch_id = FIRST_BATCH_ID // 3 + 240
    assert collect_rows(scores_df) == multiset(
        ("t", midnight_batch_id, 16, 4.0, 3.0, 4.0, False),
        ("t", midnight_batch_id + 1, 0, 4.0, 3.0, -4 / 3, False),
        ("t", midnight_batch_id + 2, 19, 4.0, 3.0, 5.0, True),
    )


def test_batch_fanout_reports_only_ranges_written_to_ledger(
    spark, tmp_path, monkeypatch
):
    data_dir = write_dataset(tmp_path, topic_records=RECORDS[:1])
    assert collect_rows(discover_jobs()["batch_fanout"](spark, data_dir)) == multiset(
        (FIRST_BATCH_ID, 1, 1, 1, 1)
    )
    monkeypatch.setattr(ParquetLedger, "append", lambda self, rows: None)
    assert collect_rows(discover_jobs()["batch_fanout"](spark, data_dir)) == multiset(
        (FIRST_BATCH_ID, 0, 0, 1, 1)
    )
