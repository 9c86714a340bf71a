"""Tests for ledger read cost on restart and atomic writes of the initial offsets."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallymark.operators.positions import get_resume_offsets
from tallymark.sources.ledger import (
    STORED_SCHEMA,
    JdbcLedger,
    ParquetLedger,
    get_embedded_database_url,
)
from tallymark.storage import Folder
from tests.tables import add_file, multiset, make_df, collect_rows


def test_restart_reads_only_latest_files_of_each_run(spark, folder):
    ledger = ParquetLedger.create(folder / "ledger")
    add_file(
        ledger.folder, STORED_SCHEMA, [("g", "t", 1, 7, 8), ("other", "t", 0, 99, 99)]
    )
    run_ledger = ledger.for_run()
    for n in range(12):
        run_ledger.append(make_df(spark, STORED_SCHEMA, [("g", "t", 0, n, n + 1)]))

    for file in Path(ledger.folder.path).glob("run-*-[0-9]-part*"):
        # Deliberately corrupted, so that opening a superseded file would fail the test.
        file.write_bytes(b"not Parquet")
    assert collect_rows(get_resume_offsets(ledger.leading_rows("g"))) == multiset(
        ("g", "t", 0, 11, 12), ("g", "t", 1, 7, 8)
    )


def test_jdbc_ledger_returns_one_row_per_exact_group_topic_partition(spark, folder):
    ledger = JdbcLedger(spark, get_embedded_database_url(folder / "database")).create()
    rows = [("g", "t", 0, n, n + 1) for n in range(5)]
    rows += [("g ", "t", 0, 50, 51), ("G", "t", 0, 60, 61), ("g", "t ", 0, 70, None)]
    ledger.append(make_df(spark, STORED_SCHEMA, rows))
    assert collect_rows(ledger.leading_rows("g")) == multiset(
        ("g", "t", 0, 4, 5), ("g", "t ", 0, 70, None)
    )


def test_start_offsets_are_written_atomically(spark, folder, monkeypatch):
    def crash_after_moving(self, target):
        original_move(self, target)
        raise OSError("crashed")

    original_move = Folder.move_to
    ledger = ParquetLedger.create(folder / "ledger")
    monkeypatch.setattr(Folder, "move_to", crash_after_moving)
    start_offsets_df = make_df(
        spark, STORED_SCHEMA, [("g", "t", n, 0, 0) for n in range(16)]
    ).repartition(4)
    with pytest.raises(OSError, match="crashed"):
        ledger.append_at_once(start_offsets_df)
    assert ledger.read().count() == 16
