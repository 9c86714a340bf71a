"""Streaming count jobs that do not track offsets in a ledger."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when
from pyspark.sql.streaming import StreamingQuery

from tallymark.functions.clock import MINUTE, batch_id, interval_start
from tallymark.functions.text import value_text
from tallymark.functions.topics import parse_topic_list
from tallymark.operators.activity import timeliness
from tallymark.operators.batches import get_column_range, value_counts
from tallymark.operators.folds import row_count
from tallymark.operators.joins import join_side_table
from tallymark.operators.positions import explode_subscriptions
from tallymark.operators.reports import console_reports
from tallymark.sources.stream_tables import (
    MergedTable,
    append_micro_batch,
    read_micro_batches,
)
from tallymark.storage import Folder, create_scratch_folder, materialize
from tallymark.streaming.runner import (
    Echo,
    FinalizingQuery,
    start_foreach_batch,
    echo_rows,
)
from tallymark.streaming.summaries import Summary, folded

PLAIN_BATCH_SECONDS = 15
DEFAULT_BATCH_SECONDS = 5


class CompleteBatchBuffer:
    """Emits each batch once it is complete, regardless of micro-batch boundaries.

    The latest batch may still grow, so it is buffered until a later batch begins or the run ends.
    ``on_complete`` receives each table's rows for a range of batch IDs, followed by the range,
    which includes empty batches. A batch can only reappear if the log is out of arrival order.
    """

    def __init__(self, on_complete: Callable[..., None]) -> None:
        self._close = on_complete
        self._held: list[Sequence[DataFrame]] = []
        self._open: list[int] = []
        # Stopping a query does not wait for the micro-batch that Python is still processing.
        self._lock = Lock()

    def add(self, *tables: DataFrame, is_last: bool = False) -> None:
        """Add a micro-batch's materialized tables, flushing the buffer if ``is_last`` is set.

        All tables must have the same batch IDs. The first is scanned for them, so it should be the
        smallest.
        """
        with self._lock:
            batch_range = get_column_range(tables[0])
            if not batch_range:
                return
            bounds = [batch_range[0], batch_range[-1], *self._open]
            latest_id = max(bounds)
            self._pass([*self._held, tables], range(min(bounds), latest_id + is_last))
            retained = self._held if self._open == [latest_id] else []
            is_latest = col("batch_id") == latest_id
            incoming = (
                [[df.where(is_latest) for df in tables]]
                if latest_id in batch_range
                else []
            )
            self._held, self._open = (
                ([], []) if is_last else (retained + incoming, [latest_id])
            )

    def finish(self) -> None:
        """Flush the latest batch, even if it is incomplete."""
        with self._lock:
            for latest_id in self._open:
                self._pass(self._held, range(latest_id, latest_id + 1))
            self._held, self._open = [], []

    def _pass(
        self, micro_batches: list[Sequence[DataFrame]], batch_range: range
    ) -> None:
        if batch_range:
            tables = (reduce(DataFrame.union, dfs) for dfs in zip(*micro_batches))
            self._close(
                *(df.where(col("batch_id") < batch_range.stop) for df in tables),
                batch_range,
            )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("batch_id", "value_text").agg(F.sum("n").alias("n"))


class PlainCounter:
    """A single run of the job that counts values per batch. No state is shared between runs.

    Counts are written immediately. A batch's top ten values are printed once it is complete.
    """

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        batch_seconds: int = PLAIN_BATCH_SECONDS,
        echo: Echo | None = print,
    ) -> None:
        self._records = records.select("record_value", "arrived_at")
        self._counts = (output / "counts").next_numbered("run_no")
        self._counts.make()
        self._batch_seconds = batch_seconds
        self._echo = echo
        self._gate = CompleteBatchBuffer(self._show)

    def _count(self, records: DataFrame, micro_batch_id: int) -> None:
        counts = append_micro_batch(
            self._counts, micro_batch_id, value_counts(records, self._batch_seconds)
        )
        if self._echo:
            self._gate.add(counts)

    def _show(self, counts: DataFrame, batch_range: range) -> None:
        reports = console_reports(
            _sum_counts(counts), self._batch_seconds, span=batch_range
        )
        echo_rows(reports.orderBy("batch_id").select("report"), self._echo)

    def start(self, trigger_seconds: int | None = None) -> FinalizingQuery:
        checkpoint = create_scratch_folder(self._counts.spark)
        query = start_foreach_batch(
            self._records, self._count, checkpoint, trigger_seconds
        )
        return FinalizingQuery(query, self._gate.finish)

    def counts(self) -> DataFrame:
        """Return the run's counts so far, summing batches that span several micro-batches."""
        counts = read_micro_batches(
            self._counts, "batch_id bigint, value_text string, n bigint"
        )
        return _sum_counts(counts) if self._counts.count_entries() > 1 else counts


class EventTimeCounter:
    """Counts values per event-time minute and writes out-of-tolerance records separately."""

    def __init__(
        self, records: DataFrame, output: Folder, tolerance_seconds: int
    ) -> None:
        self._records = records.withColumn("timeliness", timeliness(tolerance_seconds))
        self._output = output
        window_start = interval_start(MINUTE, "record_ts").alias("window_start")
        self._summary = folded(
            [window_start, "topic", value_text()], {"n": row_count()}
        )
        schema = self._summary.project(records).schema
        self.table = MergedTable(output / "table", schema, self._summary.merge)

    def _count(self, records: DataFrame, micro_batch_id: int) -> None:
        is_timely = col("timeliness") == "timely"
        append_micro_batch(
            self._output / "untimely", micro_batch_id, records.where(~is_timely)
        )
        self.table.upsert(
            micro_batch_id, self._summary.project(records.where(is_timely))
        )

    def start(self, trigger_seconds: int | None = None) -> StreamingQuery:
        checkpoint = self._output / "checkpoint"
        return start_foreach_batch(
            self._records, self._count, checkpoint, trigger_seconds
        )


def validate_job_settings(job_settings: DataFrame) -> DataFrame:
    """Fill in the default batch interval and add a ``rejection`` column, null for valid jobs."""
    rejection = when(size(parse_topic_list("topic_list")) == 0, "no_topic").when(
        col("batch_seconds") < 1, "bad_interval"
    )
    with_defaults = job_settings.fillna(DEFAULT_BATCH_SECONDS, ["batch_seconds"])
    return with_defaults.withColumn("rejection", rejection)


def group_value_counts(jobs: DataFrame) -> Summary:
    """Count values for each job's topics and interval in one read, partitioned by ``group_id``."""
    subscriptions = materialize(
        explode_subscriptions(jobs).select("group_id", "topic", "batch_seconds")
    )
    counts_spec = folded(
        [batch_id(col("batch_seconds")), value_text(), "group_id"],
        {"n": row_count()},
        lambda records: join_side_table(
            records, subscriptions, ["topic"], spread_by="record_offset"
        ),
    )
    partitioned_spec = replace(counts_spec, partition_by=["group_id"])
    # Spark reads an empty partition value back as null.
    return partitioned_spec.reporting(lambda table: table.fillna({"group_id": ""}))
