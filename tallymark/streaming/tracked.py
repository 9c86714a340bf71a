"""The resumable counting job, which restarts from the offsets in its ledger."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, least, lit, struct

from tallymark.functions.topics import topic_names
from tallymark.operators import batches, reports
from tallymark.operators.positions import (
    RESUME_MODES,
    build_idle_ledger_rows,
    get_start_offsets,
)
from tallymark.schemas import PARTITION, RECORD_ID_COLUMNS
from tallymark.sources.count_tables import TrackedCounts
from tallymark.sources.ledger import Ledger, ParquetLedger
from tallymark.sources.log import OFFSET_RESETS, Log, Start, Topics
from tallymark.sources.stream_tables import append_micro_batch
from tallymark.storage import Folder, MaterializedTable, create_scratch_folder
from tallymark.streaming.counting import DEFAULT_BATCH_SECONDS, CompleteBatchBuffer
from tallymark.streaming.runner import (
    Echo,
    FinalizingQuery,
    start_foreach_batch,
    echo_rows,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrackedCounter:
    """Counts values per batch for one consumer group, and records every batch's offset ranges.

    A group with ledger rows reads exactly the partitions listed there: with ``resume="replay"``
    from the start of their last range, with ``"next"`` from its end. A new group subscribes to
    ``topics`` (None for all) at the ``offset_reset`` end of the log; with None, it reads nothing.

    Counts are written before their offset ranges, so the ledger never records unfinished work, and
    :class:`TrackedCounts` deduplicates anything reprocessed after a restart. A run records and
    reports each batch once, when a later batch has begun or the run ends.
    """

    ledger: Ledger
    results: TrackedCounts
    group_id: str
    topics: str | Iterable[str] | None = None
    batch_seconds: int = DEFAULT_BATCH_SECONDS
    resume: str = "replay"
    offset_reset: str | None = "latest"
    echo: Echo | None = None

    def __post_init__(self) -> None:
        if self.resume not in RESUME_MODES:
            raise ValueError(f"resume must be one of {RESUME_MODES}")
        if self.offset_reset not in (*OFFSET_RESETS, None):
            raise ValueError(f"offset_reset must be one of {OFFSET_RESETS}")

    @classmethod
    def in_folder(cls, folder: Folder, group_id: str, **settings) -> TrackedCounter:
        """Create a job that stores both its results and a Parquet ledger in one folder."""
        ledger = ParquetLedger.create(folder / "ledger")
        return cls(ledger, TrackedCounts(folder), group_id, **settings)

    def restarted(self) -> TrackedCounter:
        """Return a copy that reads only the partitions in its ledger, even if there are none."""
        return replace(self, offset_reset=None)

    def open_run(self, log: Log) -> TrackedRun:
        """Open a run with fixed start offsets, unaffected by later ledger or log changes."""
        topics = topic_names(self.topics)
        history = self.ledger.leading_rows(self.group_id)
        if self.offset_reset and history.isEmpty():
            return self._subscribe(log, topics)
        run_no, start_offsets = self.results.open_run(
            get_start_offsets(history, self.resume)
        )
        if self.offset_reset:
            self._warn_of_unread(log, topics, start_offsets.rows)
        self._announce("assign", start_offsets)
        return TrackedRun(self, run_no, Start.assign(start_offsets))

    def open_run_at(self, log: Log, offsets: DataFrame) -> TrackedRun:
        """Open a run that reprocesses only the given partitions, from their ``start_offset``.

        Out-of-range offsets are clamped to the log's bounds, and unknown partitions are ignored,
        so that the ledger never records a position that does not exist.
        """
        clamped_offset = least(greatest("start_offset", "log_start"), "log_end")
        with_bounds = offsets.join(log.bounds(), PARTITION)
        run_no, start_offsets = self.results.open_run(
            with_bounds.withColumn("start_offset", clamped_offset)
        )
        self._announce("assign", start_offsets)
        return TrackedRun(self, run_no, Start.assign(start_offsets))

    def start(self, log: Log, trigger_seconds: int | None = None) -> FinalizingQuery:
        return self.open_run(log).start(log, trigger_seconds)

    def _subscribe(self, log: Log, topics: Topics) -> TrackedRun:
        # A run on an empty log leaves no ledger row to resume from, but every record that has
        # arrived since must still be processed.
        offset_reset = (
            "earliest" if self.results.began_on_empty_log() else self.offset_reset
        )
        run_no, start_offsets = self.results.open_run(
            log.reset_offsets(topics, offset_reset)
        )
        self.record_starts(start_offsets.rows)
        self._announce(offset_reset, start_offsets)
        return TrackedRun(self, run_no, Start(topics, start_offsets))

    def record_starts(self, start_offsets: DataFrame) -> None:
        """Atomically write start offsets to the ledger, so restarts include idle partitions."""
        group_offsets = start_offsets.withColumn("group_id", lit(self.group_id))
        self.ledger.append_at_once(
            build_idle_ledger_rows(group_offsets, "start_offset")
        )

    def _announce(self, mode: str, start_offsets: MaterializedTable) -> None:
        if self.echo:
            line = reports.start_line(
                lit(self.group_id), lit(mode), reports.listed_positions()
            )
            echo_rows(start_offsets.rows.agg(line), self.echo)

    def _warn_of_unread(
        self, log: Log, topics: Topics, start_offsets: DataFrame
    ) -> None:
        if topics:
            assigned_topics = start_offsets.where(col("topic").isin(*topics)).agg(
                collect_set("topic")
            )
            if ignored_topics := sorted(
                set(topics).difference(assigned_topics.first()[0])
            ):
                logger.warning(
                    "%s has no position in %s; not reading",
                    self.group_id,
                    ignored_topics,
                )
        unassigned = log.reset_offsets(topics, "latest").join(
            start_offsets, PARTITION, "left_anti"
        )
        n_unassigned, example = unassigned.agg(
            count("*"), F.min(struct(*PARTITION))
        ).first()
        if n_unassigned:
            message = "%s has no position in %d of the log's partitions, such as %s %d; not reading"
            logger.warning(message, self.group_id, n_unassigned, *example)


class TrackedRun:
    """One run of a :class:`TrackedCounter`.

    Each run uses a fresh checkpoint, so the ledger is the source of truth for offsets.
    """

    def __init__(self, job: TrackedCounter, run_no: int, start: Start) -> None:
        self.run_no = run_no
        self._job, self._start = job, start
        self._ledger = job.ledger.for_run()
        self._positions = start.offsets.rows
        self._steps = itertools.count()

    def start(self, log: Log, trigger_seconds: int | None = None) -> FinalizingQuery:
        is_single_micro_batch = trigger_seconds is None and not log.delivers_in_steps

        def finalize_batches(
            activity: DataFrame, counts: DataFrame, batch_ids: range
        ) -> None:
            """Record complete batches, merging activity that may be split across micro-batches."""
            merged = (
                activity if is_single_micro_batch else batches.merge_activity(activity)
            )
            self._record(merged, counts, batch_ids)

        batch_buffer = CompleteBatchBuffer(finalize_batches)

        def process_micro_batch(records: DataFrame, micro_batch_id: int) -> None:
            """Scan the records and their counts once each; offsets derive from the activity."""
            aggregated = batches.counts_with_offset_bitmaps(
                records, self._job.batch_seconds
            )
            counts = self._store("counts", micro_batch_id, aggregated)
            activity = self._store(
                "activity", micro_batch_id, batches.merge_activity(counts)
            )
            if not self._start.assigned:
                self._adopt_new_partitions(log, activity, micro_batch_id)
            batch_buffer.add(activity, counts, is_last=is_single_micro_batch)

        records = log.stream(self._start).select(
            *RECORD_ID_COLUMNS, "record_value", "arrived_at"
        )
        checkpoint = create_scratch_folder(records.sparkSession)
        query = start_foreach_batch(
            records, process_micro_batch, checkpoint, trigger_seconds
        )
        return FinalizingQuery(query, batch_buffer.finish)

    def _store(self, table: str, write_id: int, df: DataFrame) -> DataFrame:
        return append_micro_batch(
            self._job.results.of_run(table, self.run_no), write_id, df
        )

    def _adopt_new_partitions(
        self, log: Log, activity: DataFrame, micro_batch_id: int
    ) -> None:
        """Record a start offset for each newly discovered partition, including empty ones."""
        active = activity.select(*PARTITION, col("first_offset").alias("start_offset"))
        discovered = active.unionByName(log.created_partitions(self._start.topics))
        known = self._positions.withColumn("known", lit(True))
        new_partitions = (
            discovered.unionByName(known, allowMissingColumns=True)
            .groupBy(PARTITION)
            .agg(
                F.min("start_offset").alias("start_offset"),
                count("known").alias("known"),
            )
            .where(col("known") == 0)
            .drop("known")
        )
        if not new_partitions.isEmpty():
            new_partitions = self._store("adopted", micro_batch_id, new_partitions)
            self._job.record_starts(new_partitions)
            self._positions = self._positions.unionByName(new_partitions)

    def _record(self, activity: DataFrame, counts: DataFrame, batch_ids: range) -> None:
        """Store the offset ranges of complete batches, append them to the ledger and report."""
        job = self._job
        offset_ranges = batches.compute_offset_ranges(
            activity, batch_ids, self._positions
        )
        with_totals = reports.with_batch_totals(offset_ranges, activity, batch_ids)
        progress = self._store("progress", next(self._steps), with_totals)
        self._ledger.append(progress.withColumn("group_id", lit(job.group_id)))

        latest_batch = progress.where(col("batch_id") == batch_ids[-1])
        self._positions = latest_batch.select(
            *PARTITION, col("end_offset").alias("start_offset")
        )
        if job.echo:
            value_counts = batches.sum_across_partitions(counts)
            echo_rows(
                reports.batch_reports(
                    progress, value_counts, job.batch_seconds, batch_ids
                ),
                job.echo,
            )
