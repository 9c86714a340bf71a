"""Tests for KafkaLog using a fake connector; no broker is required."""

from __future__ import annotations

import json

import pytest

from tallymark.schemas import MESSAGE_SCHEMA, START_SCHEMA
from tallymark.sources.kafka import KafkaLog, build_start_options
from tallymark.sources.log import Start
from tallymark.storage import materialize
from tallymark.streaming.publishing import Publisher
from tallymark.streaming.tracked import TrackedCounter
from tests.kafka_double import KafkaDouble
from tests.tables import multiset, make_df, collect_rows


@pytest.fixture(scope="module")
def connector(spark):
    spark.dataSource.register(KafkaDouble)


@pytest.fixture
def cluster_with(spark, tmp_path, connector, monkeypatch):
    monkeypatch.setattr("tallymark.sources.kafka.CONNECTOR", KafkaDouble.name())

    def make_kafka_log(**topics):
        (tmp_path / "topics.json").write_text(json.dumps(topics))
        return KafkaLog(spark, str(tmp_path))

    return make_kafka_log


def test_build_start_options(spark):
    offsets = materialize(
        make_df(spark, START_SCHEMA, [("t", 10, 3), ("t", 2, 2**40), ("s", 0, -1)])
    )
    assert build_start_options(Start.assign(offsets)) == {
        "assign": '{"s":[0],"t":[2,10]}',
        "startingOffsets": '{"s":{"0":-2},"t":{"2":1099511627776,"10":3}}',
    }
    assert build_start_options(Start(("s", "t"), offsets))["subscribe"] == "s,t"
    assert build_start_options(Start()) == {
        "subscribePattern": ".*",
        "startingOffsets": "earliest",
    }


def test_group_id_is_set_only_in_reader_options(spark):
    log = KafkaLog(spark, "broker:9092", group_id="g")
    assert log._reader_options()["kafka.group.id"] == "g"
    assert "kafka.group.id" not in log._options()


def test_earliest_offsets_are_fetched_without_reading_records(
    cluster_with, monkeypatch
):
    monkeypatch.setattr(KafkaLog, "read", None)
    log = cluster_with(t={"0": ["a", "b"], "1": []})
    assert collect_rows(log.reset_offsets(("t",), "earliest")) == multiset(
        ("t", 0, 0), ("t", 1, 0)
    )


def test_partition_bounds_are_fetched_without_reading_records(
    cluster_with, monkeypatch
):
    monkeypatch.setattr(KafkaLog, "read", None)
    bounds_df = cluster_with(t={"0": ["a", "b"], "1": []}).bounds(("t",))
    assert collect_rows(bounds_df, "partition_id", "log_start", "log_end") == multiset(
        (0, 0, 2), (1, 0, 0)
    )


def test_group_subscribes_at_latest_offset_then_resumes_by_assignment(
    folder, cluster_with
):
    job = TrackedCounter.in_folder(folder, "g", topics="t")
    job.start(cluster_with(t={"0": ["old"], "1": []})).awaitTermination()
    job.start(
        cluster_with(t={"0": ["old", "a"], "1": ["a", "b"], "2": ["x"]})
    ).awaitTermination()

    assert collect_rows(job.results.value_counts(), "value_text", "n") == multiset(
        ("a", 2), ("b", 1)
    )
    ledger_rows = collect_rows(
        job.ledger.read(), "partition_id", "from_offset", "end_offset"
    )
    assert ledger_rows == multiset((0, 1, 1), (1, 0, 0), (0, 1, 2), (1, 0, 2))


def test_publish_sends_topic_key_value_and_message_id_header(
    spark, folder, tmp_path, cluster_with
):
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [(7, "t", "k", "é", None), (8, "", "k", "v", None)]
    )
    Publisher(cluster_with(), folder, keyed=True).publish(messages_df)
    sent = [
        row for file in tmp_path.glob("sent-*") for row in json.loads(file.read_text())
    ]
    header = {"key": "message_id", "value": "7"}
    assert sent == [{"topic": "t", "key": "k", "value": "é", "headers": [header]}]
