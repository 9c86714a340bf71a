"""Tests for failure recovery in typed ingestion."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tallymark.sources.ledger import ParquetLedger
from tallymark.streaming.ingest import TypedIngest
from tests.tables import multiset, append_to_log, record, collect_rows


def test_ingest_is_exactly_once_after_crash_before_ledger_write(folder, monkeypatch):
    def failing_append(self, df):
        raise OSError("no space left")

    ledger = ParquetLedger.create(folder / "ledger")
    job = TypedIngest(ledger, folder, "g", "t", StructType.fromDDL("n bigint"))
    # The second payload is deliberately corrupted for the test.
    log = append_to_log(
        folder, [record(3, b'{"n": 1}'), record(4, b'{"n": \xff', key=b"k")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no space"
    ):
        patch.setattr(ParquetLedger, "append", failing_append)
        job.start(log).awaitTermination()
    job.start(append_to_log(folder, [record(5, None)])).awaitTermination()

    ingested_rows = collect_rows(job.table(), "record_offset", "status", "n")
    assert ingested_rows == multiset((3, "ok", 1), (5, "deleted", None))
    assert collect_rows(job.quarantine()) == multiset(
        (0, 4, "k", "malformed", b"k", b'{"n": \xff')
    )
    assert collect_rows(ledger.read(), "from_offset", "end_offset") == multiset(
        (3, 5), (5, 6)
    )
