"""Enrich one topic's records with per-key state from another topic, using an as-of join."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymark.operators.folds import max_of, merge_by
from tallymark.operators.matching import (
    STATE_SCHEMA,
    to_state_updates,
    join_state_as_of_arrival,
)
from tallymark.sources.stream_tables import (
    MergedTable,
    append_micro_batch,
    read_micro_batches,
)
from tallymark.storage import Folder
from tallymark.streaming.runner import start_foreach_batch

_ENRICHED_SCHEMA = (
    "partition_id bigint, record_offset bigint, key_text string, value_text string, "
    "status string, state_text string, state_at timestamp"
)


class StateEnricher:
    """Writes each record of ``topic`` once, enriched with its key's state from ``state_topic``.

    Assumes micro-batches are ordered by arrival time, as they are for a live log. Only the latest
    state per key is therefore retained between micro-batches, and it never expires.
    """

    def __init__(self, output: Folder, topic: str, state_topic: str) -> None:
        self._output = output
        self._topic = topic
        self._state_topic = state_topic
        merge_latest = partial(
            merge_by, keys=["record_key"], folds={"state": max_of("state")}
        )
        self.states = MergedTable(
            output / "states", StructType.fromDDL(STATE_SCHEMA), merge_latest
        )

    def _enrich(self, records: DataFrame, micro_batch_id: int) -> None:
        state_updates = to_state_updates(
            records.where(col("topic") == self._state_topic)
        )
        states = self.states.read(before=micro_batch_id).unionByName(state_updates)
        enriched = join_state_as_of_arrival(
            records.where(col("topic") == self._topic), states
        )
        append_micro_batch(self._output / "enriched", micro_batch_id, enriched)
        self.states.upsert(micro_batch_id, state_updates)

    def start(
        self, records: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Consume a stream containing both topics, resuming from this output's checkpoint."""
        filtered = records.where(col("topic").isin(self._topic, self._state_topic))
        projected = filtered.drop("record_ts", "ts_type")
        return start_foreach_batch(
            projected, self._enrich, self._output / "checkpoint", trigger_seconds
        )

    def read(self) -> DataFrame:
        return read_micro_batches(self._output / "enriched", _ENRICHED_SCHEMA)
