from __future__ import annotations

import pytest

from tallymark import cli
from tallymark.plans.catalog import discover_jobs
from tallymark.schemas import MESSAGE_SCHEMA
from tallymark.sources.count_tables import TrackedCounts
from tallymark.sources.log_table import LogTable
from tallymark.streaming.exports import Archive
from tests.tables import (
    add_file,
    multiset,
    append_to_log,
    record,
    collect_rows,
    write_dataset,
)


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and returns the stdout lines."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run(command_line):
        cli.main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out.splitlines()

    return run


def test_count_starts_at_latest_offset_by_default(command, folder):
    append_to_log(folder, [record(0), record(1), record(0, topic="u")])
    assert command("count --log ~/log --topics t --once") == []
    assert command("count --log ~/log --topics t --once --start earliest")[3:] == [
        "(a,2)"
    ]


def test_export_prints_only_new_records(command, folder):
    command_line = "export --log ~/log --output ~/out --once --print"
    append_to_log(folder, [record(0)])
    assert command(command_line) == []
    append_to_log(folder, [record(1, key=b"k")])
    assert command(command_line) == ["offset = 1, key = k, value = a"]


def test_assign_reads_given_partitions_and_rejects_changed_offsets(command, folder):
    append_to_log(folder, [record(0), record(1), record(5, partition=1)])
    command_line = "assign --log ~/log --output ~/out --once --print"
    assert command(f"{command_line} t:0:1") == ["offset = 1, key = null, value = a"]
    with pytest.raises(SystemExit, match="other offsets"):
        command(f"{command_line} t:0:0")


def test_publish_then_track(command, folder):
    add_file(
        folder / "queue", MESSAGE_SCHEMA, [(n, "t", None, "a", None) for n in range(3)]
    )
    command(
        "publish --messages ~/queue --log ~/log --output ~/sent --once --partitions 1"
    )
    path_args = "--log ~/log --ledger ~/ledger --output ~/out"
    output = command(f"track {path_args} --group g --once --start earliest")
    assert output[1].endswith("count 3: t 0 0 3") and output[-1] == "(a,3)"


def test_publish_and_count(command, folder):
    add_file(folder / "queue", MESSAGE_SCHEMA, [(1, "t", None, "a", None)])
    path_args = "--messages ~/queue --log ~/log --ledger ~/ledger --output ~/out"
    assert command(f"publish-and-count {path_args} --group g --once")[-1] == "(a,1)"


def messages(message_ids):
    return [(n, "t", f"key {n}", "a", None) for n in message_ids]


def test_restart_counts_previously_empty_partitions(command, folder):
    path_args = "--messages ~/queue --log ~/log --ledger ~/ledger --output ~/out"
    for message_ids in (range(2), range(2, 202)):
        add_file(folder / "queue", MESSAGE_SCHEMA, messages(message_ids))
        options = "--group g --keyed --partitions 16 --once --quiet"
        assert command(f"publish-and-count {path_args} {options}") == []
    assert (
        TrackedCounts(folder / "out").value_counts().groupBy().sum("n").first()[0]
        == 202
    )


def test_new_topic_keeps_partition_count_after_small_first_publish(command, folder):
    for message_ids in (range(1), range(1, 201)):
        add_file(folder / "queue", MESSAGE_SCHEMA, messages(message_ids))
        command(
            "publish --messages ~/queue --log ~/log --output ~/sent --once --partitions 16"
        )
    records_df = LogTable(folder / "log").read()
    assert records_df.select("partition_id", "record_offset").distinct().count() == 201
    assert records_df.select("partition_id").distinct().count() == 16


def test_recount_replaces_counts_from_mid_batch_offset(command, folder):
    append_to_log(folder, [record(n) for n in range(10)])
    common_args = "--log ~/log --ledger ~/ledger --output ~/out --group g"
    command(f"track {common_args} --once --start earliest --quiet")
    assert command(f"recount {common_args} t:0:5")[-1] == "(a,5)"
    assert collect_rows(TrackedCounts(folder / "out").value_counts(), "n") == multiset(
        (10,)
    )


def test_ingest_accepts_payload_schema(command, folder):
    append_to_log(folder, [record(0, b'{"on": true, "level": 2}')])
    path_args = "--log ~/log --ledger ~/ledger --output ~/out"
    command(
        f"ingest {path_args} --group g --topic t --members struct<on:boolean,level:double> --once"
    )
    output_df = (folder / "out/records").read(
        "members struct<on: boolean, level: double>"
    )
    assert collect_rows(output_df.select("members.*")) == multiset((True, 2.0))


def test_watch_writes_all_changes_when_console_output_is_truncated(command, folder):
    append_to_log(
        folder, [*(record(0, partition=n) for n in range(50)), record(1, second=900)]
    )
    command("watch silences --log ~/log --output ~/out --once")
    assert (folder / "out/changes").read("partition_id bigint").count() == 50


def test_watch_prints_changed_rows(command, folder):
    append_to_log(folder, [record(0, key=b"k"), record(1, second=9, key=b"k")])
    output = command(
        "watch sessions --log ~/log --output ~/out --once --set gap_seconds=5"
    )
    assert sum(line.endswith(" 1|") for line in output) == 2


def test_drop_retries_then_archive(command, folder):
    append_to_log(folder, [record(0, made=0), record(1, made=0)])
    command("drop-retries --log ~/log --output ~/clean --once")
    command("archive --log ~/clean/kept --output ~/archive --once")
    assert collect_rows(
        Archive(folder / "archive").read(), "record_offset"
    ) == multiset((0,))


def test_run_passes_typed_settings_and_writes_result(command, folder, tmp_path):
    write_dataset(tmp_path / "data", topic_records=[record(0)])
    command("run batch_value_counts --data ~/data --output ~/out --set intervals=2,3")
    result_df = (folder / "out/result").read("batch_seconds int, n bigint")
    assert collect_rows(result_df.drop("run_no")) == multiset((2, 1), (3, 1))


@pytest.mark.parametrize("setting", ["colour=red", "batch_seconds=soon"])
def test_run_rejects_invalid_settings(command, setting):
    with pytest.raises(SystemExit, match="micro_batch"):
        command(f"run micro_batch --data ~ --set {setting}")


def test_jobs_command_lists_all_jobs(command):
    assert [line.split()[0] for line in command("jobs")] == sorted(discover_jobs())
