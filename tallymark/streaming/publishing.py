"""Publish a table of messages to a log, in batch or streaming mode."""

from __future__ import annotations

import uuid
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallymark.operators.outgoing import encode, is_accepted
from tallymark.sources.log import Log, Sender
from tallymark.sources.stream_tables import MergedTable
from tallymark.storage import Folder, MaterializedTable, materialize
from tallymark.streaming.runner import start_foreach_batch
from tallymark.streaming.tracked import TrackedCounter


def _exclude_processed(processed_ids: MergedTable, messages: DataFrame) -> DataFrame:
    """Return unprocessed messages. IDs mostly increase, so the range filter skips most files."""
    if processed_ids.is_new():
        return messages
    min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
    ids_in_range = processed_ids.read().where(col("message_id").between(min_id, max_id))
    return messages.join(ids_in_range, "message_id", "left_anti")


@dataclass(frozen=True)
class Publisher:
    """Sends each ``message_id`` once and writes invalid messages to ``rejected``.

    ``limits`` holds topic settings with size limits. A ``backdated`` publisher backfills a log
    table: it uses each message's creation time as its arrival time, and rejects those without one.
    """

    log: Log
    output: Folder
    keyed: bool = False
    limits: MaterializedTable | None = None
    backdated: bool = False

    def _screen(self, messages: DataFrame) -> DataFrame:
        outgoing = encode(messages, self.keyed, self.limits)
        if not self.backdated:
            return outgoing
        record_ts = col("record_ts")
        status = when(is_accepted() & record_ts.isNull(), "no_time").otherwise(
            col("status")
        )
        return outgoing.withColumns({"status": status, "arrived_at": record_ts})

    def publish(self, messages: DataFrame) -> str:
        """Publish a table and return the generated segment name."""
        segment_name = uuid.uuid4().hex
        self._send(messages, self.log.sender(), segment_name)
        return segment_name

    def _send(self, messages: DataFrame, send: Sender, segment_name: str) -> DataFrame:
        outgoing = materialize(self._screen(messages)).rows
        rejected = outgoing.where(~is_accepted())
        rejected_dir = self.output / f"rejected/segment={segment_name}"
        if not (rejected_dir.exists() or rejected.isEmpty()):
            rejected_dir.commit(rejected)
        send(outgoing.where(is_accepted()), segment_name)
        return outgoing

    def start(
        self, messages: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Publish a stream, resuming from this output's checkpoint.

        Message IDs are recorded after sending, so a crash in between resends the messages under the
        same segment name. The retry is idempotent for a log table, but Kafka receives duplicates.
        """
        send = self.log.sender()
        id_schema = messages.select("message_id").schema
        processed_ids = MergedTable(
            self.output / "done", id_schema, lambda df: df.distinct()
        )
        # The query ID is stable across restarts, but is only available once the query has started.
        query_id: Future[str] = Future()

        def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
            outgoing = self._send(
                _exclude_processed(processed_ids, df),
                send,
                f"{query_id.result()}-{micro_batch_id}",
            )
            processed_ids.upsert(micro_batch_id, outgoing.select("message_id"))

        query = start_foreach_batch(
            messages, process_micro_batch, self.output / "checkpoint", trigger_seconds
        )
        query_id.set_result(query.id)
        return query


def publish_while_counting(
    messages: DataFrame,
    publisher: Publisher,
    counter: TrackedCounter,
    trigger_seconds: int = 0,
) -> None:
    """Start the counter, publish all available messages, and wait for the counter to catch up."""
    counter_query = counter.start(publisher.log, trigger_seconds)
    try:
        if messages.isStreaming:
            publisher.start(messages).awaitTermination()
        else:
            publisher.publish(messages)
        if counter_query.status["isTriggerActive"]:
            # This call may return after a poll of the log that began before the last append.
            counter_query.processAllAvailable()
        counter_query.processAllAvailable()
    finally:
        counter_query.stop()
