"""Streaming jobs that match records within a time window, across micro-batches and runs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymark.operators.folds import max_of, lowest, merge_by
from tallymark.operators.joins import join_side_table
from tallymark.operators.matching import (
    match_replies,
    find_retry_duplicates,
    fingerprint_records,
)
from tallymark.schemas import RECORD_ID_COLUMNS
from tallymark.sources.log_table import LogTable
from tallymark.sources.stream_tables import MergedTable, TimeBucketedTable
from tallymark.storage import Folder, materialize
from tallymark.streaming.runner import start_foreach_batch

# Shorter buckets would only produce more small files.
MIN_BUCKET_SECONDS = 600

_MATCH_SCHEMA = (
    "partition_id bigint, record_offset bigint, n_replies bigint, reply_ms bigint"
)


def _memory(output: Folder, window_seconds: int) -> TimeBucketedTable:
    return TimeBucketedTable(output / "seen", max(window_seconds, MIN_BUCKET_SECONDS))


def _store_and_load_candidates(
    history: TimeBucketedTable, micro_batch_id: int, df: DataFrame, join_key: str
) -> DataFrame:
    """Store a micro-batch and return it with earlier rows that are close in time and share a key."""

    def filter_by_key(previous_df: DataFrame, boundary_df: DataFrame) -> DataFrame:
        """Semi-join on the key, materializing the result because matching reads it repeatedly."""
        keys = materialize(boundary_df.select(join_key).distinct())
        return materialize(
            join_side_table(previous_df, keys, [join_key], "left_semi", "record_offset")
        ).rows

    current_df, related_df = history.add_and_recall(micro_batch_id, df, filter_by_key)
    return current_df if micro_batch_id == 0 else current_df.unionByName(related_df)


@dataclass(frozen=True)
class RetryDeduplicator:
    """Copies a stream to the ``kept`` log, dropping duplicates caused by producer retries.

    Spark's ``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate, and its state retention
    depends on micro-batch boundaries. This keeps the lowest offset and applies the time window
    exactly, provided that each partition is read in offset order, as it is from a log.
    """

    output: Folder
    within_seconds: int

    @property
    def kept(self) -> LogTable:
        return LogTable.create(self.output / "kept")

    def _filter(self, records: DataFrame, micro_batch_id: int) -> None:
        if self.kept.segment(str(micro_batch_id)).exists():
            return
        history = _memory(self.output, self.within_seconds)
        candidates = _store_and_load_candidates(
            history, micro_batch_id, fingerprint_records(records), "fingerprint"
        )
        duplicates = materialize(find_retry_duplicates(candidates, self.within_seconds))
        self.kept.append(
            join_side_table(records, duplicates, RECORD_ID_COLUMNS, "left_anti"),
            str(micro_batch_id),
        )

    def start(
        self, records: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            records, self._filter, self.output / "checkpoint", trigger_seconds
        )


class ReplyMatcher:
    """Maintains a table of requests with their reply count and first-reply latency.

    A stream-stream join would emit every pair for a hot key and delay unanswered requests.
    Instead, each micro-batch rematches the requests that are close in time and share its keys.
    More replies can only raise the count and lower the latency, so the upsert keeps the maximum
    count and the minimum latency.
    """

    def __init__(self, output: Folder, early_seconds: int, late_seconds: int) -> None:
        self._match = partial(
            match_replies, early_seconds=early_seconds, late_seconds=late_seconds
        )
        self._memory = _memory(output, early_seconds + late_seconds)
        self._checkpoint = output / "checkpoint"
        aggregators = {"n_replies": max_of("n_replies"), "reply_ms": lowest("reply_ms")}
        merge = partial(
            merge_by, keys=["partition_id", "record_offset"], folds=aggregators
        )
        self.table = MergedTable(
            output / "table", StructType.fromDDL(_MATCH_SCHEMA), merge
        )

    def _update(self, events: DataFrame, micro_batch_id: int) -> None:
        candidates = _store_and_load_candidates(
            self._memory, micro_batch_id, events, "record_key"
        )
        is_request = col("is_request")
        self.table.upsert(
            micro_batch_id,
            self._match(candidates.where(is_request), candidates.where(~is_request)),
        )

    def start(
        self,
        requests: DataFrame,
        replies: DataFrame,
        trigger_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start matching the streams of one request topic and one reply topic."""
        events = (
            requests.withColumn("is_request", lit(True))
            .unionByName(replies.withColumn("is_request", lit(False)))
            .select(
                "is_request",
                "partition_id",
                "record_offset",
                "record_key",
                "arrived_at",
            )
        )
        return start_foreach_batch(
            events, self._update, self._checkpoint, trigger_seconds
        )
