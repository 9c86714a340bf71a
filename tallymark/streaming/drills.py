"""Simulate restarts and outages on stored data to test a job before running it on live data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tallymark.operators import Transform
from tallymark.operators.joins import join_on_partition
from tallymark.operators.seeks import get_offsets_at_arrival
from tallymark.sources.ledger import Ledger
from tallymark.sources.log import Log
from tallymark.sources.log_table import LogTable
from tallymark.storage import materialize
from tallymark.streaming.tracked import TrackedCounter

# Matches no data files, since Spark ignores file names that start with an underscore.
_NO_FILES_GLOB = "_none"


@dataclass(frozen=True)
class RestartSplit:
    """Splits a table into the rows that a job reads before and after a restart."""

    early: Transform
    late: Transform

    @classmethod
    def where(cls, is_early: Column) -> RestartSplit:
        """Split on a predicate, which must never be null."""
        return cls(lambda df: df.where(is_early), lambda df: df.where(~is_early))

    @classmethod
    def in_offset_order(cls, records: DataFrame, split_time: Column) -> RestartSplit:
        """Split each partition at the first offset that arrived at or after ``split_time``.

        This preserves offset order between the two parts even if arrival times are out of order.
        """
        split_offsets = materialize(get_offsets_at_arrival(records, split_time, "cut"))

        def make_filter(predicate: Column) -> Transform:
            def filter_rows(df: DataFrame) -> DataFrame:
                return (
                    join_on_partition(df, split_offsets, like=records)
                    .where(predicate)
                    .select(df.columns)
                )

            return filter_rows

        is_early = col("record_offset") < col("cut")
        return cls(make_filter(is_early), make_filter(~is_early))

    def stages(self, open_stream: Callable[..., DataFrame]) -> list[DataFrame]:
        """Return the streams for before and after the restart, for runs that share a checkpoint.

        No data is copied. Each part has its own file source, and the late source matches no files
        in the first stage. On restart, only the checkpoint prevents rereading the early part.
        """
        early_stream = self.early(open_stream())
        late_streams = (
            self.late(open_stream(pathGlobFilter=glob))
            for glob in (_NO_FILES_GLOB, "*")
        )
        return [early_stream.unionByName(late_stream) for late_stream in late_streams]


def compute_midpoint(df: DataFrame, column: Column) -> Column:
    """Return the midpoint of an integer column's minimum and maximum as a literal."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return lit(0 if min_value is None else (min_value + max_value + 1) // 2)


def compute_arrival_midpoint(records: DataFrame) -> Column:
    """Return the timestamp halfway between a log's first and last arrival."""
    return timestamp_micros(compute_midpoint(records, unix_micros("arrived_at")))


def simulate_growing_log(log: LogTable) -> list[DataFrame]:
    """Return two streams: the log up to its arrival-time midpoint, then the full log."""
    return RestartSplit.where(
        col("arrived_at") < compute_arrival_midpoint(log.read())
    ).stages(log.stream)


class _WriteFailingLedger(Ledger):
    """A ledger wrapper that allows reads but fails every write."""

    def __init__(self, ledger: Ledger) -> None:
        self._ledger = ledger
        self.was_hit = False

    def read(self) -> DataFrame:
        return self._ledger.read()

    def append(self, rows: DataFrame) -> None:
        self.was_hit = True
        raise ConnectionError("the ledger is down for a drill")


def simulate_ledger_outage(job: TrackedCounter, log: Log) -> None:
    """Resume a job and fail it between writing its first counts and committing their offsets."""
    failing_ledger = _WriteFailingLedger(job.ledger)
    try:
        replace(job, ledger=failing_ledger).start(log).awaitTermination()
    except (StreamingQueryException, ConnectionError):
        if not failing_ledger.was_hit:
            raise
