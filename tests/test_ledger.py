"""Tests for the offset ledger backends and resume offset lookups."""

from __future__ import annotations

import pytest

from tallymark.operators import positions
from tallymark.sources.ledger import (
    STORED_SCHEMA,
    JdbcLedger,
    ParquetLedger,
    get_embedded_database_url,
)
from tallymark.storage import Folder
from tests.tables import add_file, multiset, make_df, collect_rows

EDGE_CASE_ROWS = [
    ("g", "t", 0, 0, 4),
    ("g", "t", 0, 0, 4),
    ("G", "t", 1, 2**62, 2**62 + 1),
    ("g ", "t", 1, -7, None),
    (None, "é", 2, 3, 1),
    ("", "t", 2, None, None),
]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return get_embedded_database_url(
        Folder(spark, str(tmp_path_factory.mktemp("derby") / "database"))
    )


@pytest.fixture(params=["parquet", "one connection", "three connections"])
def ledger(request, spark, folder, database):
    if request.param == "parquet":
        return ParquetLedger.create(folder)
    table = f"ledger_{abs(hash(request.node.name))}"
    connections = 1 if request.param == "one connection" else 3
    return JdbcLedger(spark, database, table, connections=connections).create()


def test_appended_rows_round_trip_and_group_filter_matches_exactly(spark, ledger):
    assert ledger.read().isEmpty()
    for rows in (EDGE_CASE_ROWS[:1], EDGE_CASE_ROWS[1:]):
        ledger.append(make_df(spark, STORED_SCHEMA, rows))
    assert collect_rows(ledger.read()) == multiset(*EDGE_CASE_ROWS)
    assert collect_rows(ledger.read_group("g")) == multiset(*EDGE_CASE_ROWS[:2])
    # A synthetic SQL injection attempt must not match any rows.
    assert ledger.read_group("g' OR 'a' = 'a").isEmpty()


def test_jdbc_ledger_reuses_existing_table(spark, database):
    legacy_schema = (
        "GROUP_ID string, TOPIC string, PARTITION int, FROM_OFFSET int, END_OFFSET int"
    )
    make_df(spark, legacy_schema, [("g", "t", 3, 1, 2)]).write.option(
        "createTableColumnTypes", "GROUP_ID VARCHAR(9), TOPIC VARCHAR(9)"
    ).jdbc(database, "legacy")
    ledger = JdbcLedger(spark, database, "legacy", connections=2).create()
    ledger.append(make_df(spark, STORED_SCHEMA, [("g", "t", 3, 2, 5)]))
    assert collect_rows(ledger.read()) == multiset(
        ("g", "t", 3, 1, 2), ("g", "t", 3, 2, 5)
    )
    with pytest.raises(Exception, match="already exists"):
        ledger.create(exist_ok=False)


def test_parquet_ledger_accepts_partition_column_aliases(folder):
    for partition_id, column in enumerate(
        ["prtition bigint", "partition int", "partition_id bigint"]
    ):
        schema = STORED_SCHEMA.replace("prtition bigint", column)
        add_file(folder, schema, [("g", "t", partition_id, 0, 1)])
    assert collect_rows(ParquetLedger(folder).read(), "partition_id") == multiset(
        (0,), (1,), (2,)
    )


# Each case has input rows (group, partition, from offset, end offset) and the expected results for
# group g: shared lookup matches, audit verdicts, and replay and next offsets of partitions 0 and 1.
LOOKUP_CASES = {
    "ordinary": (
        [("g", 0, 0, 4), ("g", 0, 4, 9), ("g", 1, 0, 3), ("g", 1, 3, 7)],
        ([(0, 4), (1, 3)], ["right", "right"], [4, 3], [9, 7]),
    ),
    "an old row equals another partition's maximum": (
        [
            ("g", 0, 0, 5),
            ("g", 0, 5, 8),
            ("g", 0, 8, 12),
            ("g", 1, 0, 5),
            ("g", 1, 5, 6),
        ],
        ([(0, 5), (0, 8), (1, 5)], ["ambiguous", "right"], [8, 5], [12, 6]),
    ),
    "another group is ahead everywhere": (
        [("g", 0, 4, 9), ("g", 1, 3, 7), ("h", 0, 20, 25), ("h", 1, 21, 26)],
        ([], ["group_hidden", "group_hidden"], [4, 3], [9, 7]),
    ),
    "another group is ahead in one partition": (
        [("g", 0, 4, 9), ("g", 1, 3, None), ("h", 0, 20, 25)],
        ([(1, 3)], ["partition_lost", "right"], [4, 3], [9, 3]),
    ),
    "only an old row is found": (
        [
            ("g", 0, 3, 4),
            ("g", 0, 4, 4),
            ("g", 1, 3, 3),
            ("g", 1, 3, 3),
            (None, 0, 20, 25),
        ],
        ([(0, 3), (1, 3), (1, 3)], ["stale", "right"], [4, 3], [4, 3]),
    ),
}


@pytest.mark.parametrize("case", LOOKUP_CASES)
def test_group_resumes_from_its_own_offsets(spark, case):
    rows, (matches, verdicts, replay_offsets, next_offsets) = LOOKUP_CASES[case]
    schema = STORED_SCHEMA.replace("prtition", "partition_id")
    ledger_df = make_df(spark, schema, [(group, "t", *rest) for group, *rest in rows])

    def collect_group(df, column):
        return collect_rows(df.where("group_id = 'g'"), "partition_id", column)

    assert collect_group(
        positions.find_rows_at_any_max_offset(ledger_df), "from_offset"
    ) == multiset(*matches)
    assert collect_group(
        positions.audit_shared_lookup(ledger_df), "verdict"
    ) == multiset(*enumerate(verdicts))
    for resume_mode, offsets in {
        "replay": replay_offsets,
        "next": next_offsets,
    }.items():
        start_offsets_df = positions.get_start_offsets(ledger_df, resume_mode)
        assert collect_group(start_offsets_df, "start_offset") == multiset(
            *enumerate(offsets)
        )
