from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tallymark.operators.outgoing import by_key
from tallymark.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, TOPIC_SETTINGS_SCHEMA
from tallymark.sources.log_table import PUBLISHED_SCHEMA, LogTable
from tallymark.sources.stream_tables import MergedTable
from tallymark.storage import materialize
from tallymark.streaming.publishing import Publisher, publish_while_counting
from tallymark.streaming.tracked import TrackedCounter
from tests.tables import (
    add_file,
    at,
    multiset,
    delete_last_commit,
    make_df,
    record,
    collect_rows,
)


def make_message(message_id, value="a", topic="t", key=None, created=at(0)):
    return message_id, topic, key, value, created


def places(log):
    published_df = log.folder.read(PUBLISHED_SCHEMA).dropna(subset="message_id")
    return collect_rows(published_df, "message_id", "partition_id", "record_offset")


def rejected(folder):
    rejected_df = (folder / "rejected").read("message_id bigint, status string")
    return collect_rows(rejected_df, "message_id", "status")


def test_publish_continues_from_existing_offsets(spark, folder, either_size):
    existing = [record(9, partition=3), record(0, partition=8)]
    log = LogTable.written(folder / "log", make_df(spark, RECORD_SCHEMA, existing))
    for message_ids in ([5, 1, 1, 2**40], [7]):
        messages_df = make_df(
            spark, MESSAGE_SCHEMA, [make_message(n, key="dropped") for n in message_ids]
        )
        Publisher(log, folder).publish(messages_df)
    assert places(log) == multiset((1, 3, 10), (5, 8, 1), (2**40, 3, 11), (7, 3, 12))
    assert collect_rows(log.read()) >= multiset(*existing)
    assert log.read().dropna(subset="record_key").isEmpty()


def test_round_robin_partitioning_continues_across_micro_batches(folder):
    log = LogTable.create(folder / "log")
    queue = folder / "queue"
    for message_id in range(3):
        add_file(queue, MESSAGE_SCHEMA, [make_message(message_id)])
    messages_df = queue.stream(MESSAGE_SCHEMA, maxFilesPerTrigger=1)
    Publisher(log, folder).start(messages_df).awaitTermination()
    assert places(log) == multiset((0, 0, 0), (1, 1, 0), (2, 0, 1))


def test_invalid_messages_are_rejected_with_reason(spark, folder):
    limits = materialize(
        make_df(spark, TOPIC_SETTINGS_SCHEMA, [("t", "delete", None, 2)])
    )
    messages = [
        make_message(1, "é"),
        make_message(2, "éa"),
        make_message(3, topic=" "),
        make_message(4, created=None),
    ]
    log = LogTable.create(folder / "log")
    publisher = Publisher(log, folder, limits=limits, backdated=True)
    publisher.publish(make_df(spark, MESSAGE_SCHEMA, messages))
    assert collect_rows(log.read()) == multiset(record(0, "é".encode(), made=0))
    assert rejected(folder) == multiset(
        (2, "too_large"), (3, "bad_topic"), (4, "no_time")
    )


def test_stream_publishes_exactly_once_despite_duplicates_and_crash(folder):
    log = LogTable.create(folder / "log", placement=by_key(1))
    queue = folder / "queue"

    def publish_batches(*batches):
        for message_ids in batches:
            add_file(
                queue,
                MESSAGE_SCHEMA,
                [make_message(n, topic="t" if n else "") for n in message_ids],
            )
        messages_df = queue.stream(MESSAGE_SCHEMA, maxFilesPerTrigger=1)
        Publisher(log, folder, keyed=True).start(messages_df).awaitTermination()

    publish_batches([2, 0, 4], [4, 3])
    delete_last_commit(folder / "checkpoint")
    publish_batches([2, 0, 1])
    assert places(log) == multiset((2, 0, 0), (4, 0, 1), (3, 0, 2), (1, 0, 3))
    assert rejected(folder) == multiset((0, "bad_topic"))


def test_crash_between_send_and_state_upsert_creates_no_duplicates(folder, monkeypatch):
    log = LogTable.create(folder / "log")
    queue = folder / "queue"
    add_file(queue, MESSAGE_SCHEMA, [make_message(1)])

    def failing_upsert(self, micro_batch_id, changes_df):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(MergedTable, "upsert", failing_upsert)
        Publisher(log, folder).start(queue.stream(MESSAGE_SCHEMA)).awaitTermination()
    assert places(log) == multiset((1, 0, 0))
    Publisher(log, folder).start(queue.stream(MESSAGE_SCHEMA)).awaitTermination()
    assert places(log) == multiset((1, 0, 0))


def test_micro_batch_from_another_publisher_is_not_treated_as_replay(folder):
    log = LogTable.create(folder / "log")
    for n in (1, 2):
        publisher_dir = folder / f"publisher-{n}"
        add_file(publisher_dir / "queue", MESSAGE_SCHEMA, [make_message(n)])
        Publisher(log, publisher_dir).start(
            (publisher_dir / "queue").stream(MESSAGE_SCHEMA)
        ).awaitTermination()
    assert places(log) == multiset((1, 0, 0), (2, 0, 1))


def test_publish_fails_on_null_message_id(spark, folder):
    publisher = Publisher(LogTable.create(folder / "log"), folder)
    with pytest.raises(Exception, match="needs a message_id"):
        publisher.publish(make_df(spark, MESSAGE_SCHEMA, [make_message(None)]))


def test_publish_while_counting_advances_ledger_to_end_offsets(spark, folder):
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [make_message(message_id) for message_id in range(5)]
    )
    counter = TrackedCounter.in_folder(folder, "g", topics="t")
    publish_while_counting(
        messages_df, Publisher(LogTable.create(folder / "log"), folder), counter
    )
    end_offsets_df = counter.ledger.read().groupBy("partition_id").max("end_offset")
    assert collect_rows(end_offsets_df) == multiset((0, 3), (1, 2))
    assert not spark.streams.active
