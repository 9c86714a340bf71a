"""Run streaming queries. Without ``trigger_seconds``, they process available data and stop."""

from __future__ import annotations

import signal
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymark.storage import Folder, scratch_scope

# Maximum time to wait for the current micro-batch to finish during a graceful shutdown.
STOP_TIMEOUT_SECONDS = 30

# Callback for human-readable output, such as print.
Echo = Callable[[str], None]


def _build_stream_writer(
    stream: DataFrame, checkpoint: Folder, trigger_seconds: int | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint.path)
    if trigger_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. If it raises, the query fails.

    Column pruning does not cross ``foreachBatch``, so select the required columns on the stream.
    """

    def handle_with_cleanup(df: DataFrame, micro_batch_id: int) -> None:
        with scratch_scope():
            handler(df, micro_batch_id)

    return (
        _build_stream_writer(stream, checkpoint, trigger_seconds)
        .foreachBatch(handle_with_cleanup)
        .start()
    )


class FinalizingQuery:
    """Wraps a streaming query to run a finalizer once successful termination is observed."""

    def __init__(self, query: StreamingQuery, finalizer: Callable[[], None]) -> None:
        self._query, self._steps_left = query, [finalizer]

    def __getattr__(self, name: str):
        return getattr(self._query, name)

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        terminated = self._query.awaitTermination(timeout)
        if timeout is None or terminated:
            self._finish()
        return terminated

    def stop(self) -> None:
        self._query.stop()
        if self._query.exception() is None:
            self._finish()

    def _finish(self) -> None:
        while self._steps_left:
            with scratch_scope():
                self._steps_left.pop()()


Query = StreamingQuery | FinalizingQuery


def start_file_sink(
    stream: DataFrame,
    output_dir: Folder,
    checkpoint: Folder,
    trigger_seconds: int | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to Parquet using Spark's file sink, with exactly-once semantics."""
    writer = _build_stream_writer(stream, checkpoint, trigger_seconds).format("parquet")
    return writer.partitionBy(*partition_by).start(output_dir.path)


def _stop_between_micro_batches(query: Query) -> None:
    deadline = time.monotonic() + STOP_TIMEOUT_SECONDS
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    query.stop()


def run_until_stopped(*queries: Query) -> None:
    """Block until a query ends or fails, or SIGINT or SIGTERM arrives, then stop all in order."""
    received_signals = []
    previous_handlers = {
        signum: signal.signal(
            signum, lambda signum, frame: received_signals.append(signum)
        )
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not received_signals and not any(
            query.awaitTermination(0.2) for query in queries
        ):
            pass
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
        for query in queries:
            _stop_between_micro_batches(query)


def to_standard_error(text: str) -> None:
    print(text, file=sys.stderr)


def echo_rows(df: DataFrame, echo: Echo) -> None:
    """Echo a single string or string array column in order, holding at most two partitions."""
    for (value,) in df.toLocalIterator(prefetchPartitions=True):
        for text in value if isinstance(value, list) else [value]:
            echo(text)
