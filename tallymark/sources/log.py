"""Common interface for message logs backed by a Kafka cluster or a Parquet table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tallymark.schemas import PARTITION
from tallymark.storage import MaterializedTable, materialize

OFFSET_RESETS = ("latest", "earliest")

# Topic names as normalized by topic_names; None means all topics.
Topics = tuple[str, ...] | None

# Publishes outgoing records. The string is an idempotency key that lets a log skip a retried send.
Sender = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Start:
    """The starting offsets of a stream, resolved before it starts.

    A subscription reads all partitions of its ``topics``: those listed in ``offsets`` from their
    ``start_offset`` and the rest from their earliest offset. An ``assigned`` stream reads only the
    listed partitions.
    """

    topics: Topics = None
    offsets: MaterializedTable | None = None
    assigned: bool = False

    @classmethod
    def assign(cls, offsets: MaterializedTable) -> Start:
        return cls(offsets=offsets, assigned=True)


class Log(Protocol):
    """A partitioned log whose records follow the library's record schema."""

    @property
    def delivers_in_steps(self) -> bool:
        """Whether a backlog of records may be split across several micro-batches."""

    def read(self, topics: Topics = None) -> DataFrame:
        """Return the records currently in the log."""

    def reset_offsets(self, topics: Topics, offset_reset: str) -> DataFrame:
        """Return each existing partition's ``latest`` or ``earliest`` offset as ``start_offset``."""

    def bounds(self, topics: Topics = None) -> DataFrame:
        """Return each partition's earliest (``log_start``) and latest (``log_end``) offsets."""
        earliest_df, latest_df = (
            self.reset_offsets(topics, offset_reset).withColumnRenamed(
                "start_offset", col_name
            )
            for offset_reset, col_name in (
                ("earliest", "log_start"),
                ("latest", "log_end"),
            )
        )
        return earliest_df.join(latest_df, PARTITION)

    def created_partitions(self, topics: Topics) -> DataFrame:
        """Return the partitions known without reading records, with their initial ``start_offset``."""

    def tail(self, topics: Topics) -> Start:
        """Return a start position just past the current last offset of each partition."""
        return Start(topics, materialize(self.reset_offsets(topics, "latest")))

    def stream(self, start: Start = Start()) -> DataFrame:
        """Stream records from the given start position."""

    def sender(self) -> Sender:
        """Return a callable that publishes records to the log."""
