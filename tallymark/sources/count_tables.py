"""Value count tables in which reprocessed results supersede earlier ones.

Writes are append-only and superseded rows are resolved at read time (merge-on-read), so a run
that fails partway cannot corrupt existing data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tallymark.operators.batches import sum_across_partitions, exclude_offset_ranges
from tallymark.operators.joins import join_side_table
from tallymark.schemas import PARTITION, START_SCHEMA
from tallymark.sources.stream_tables import read_micro_batches
from tallymark.storage import Folder, MaterializedTable, materialize

_RUN_COUNT_SCHEMA = (
    "batch_id bigint, topic string, partition_id bigint, value_text string, n_records bigint, "
    "first_offset bigint, last_offset bigint, offset_bits bigint, run_no int"
)
_OFFSET_RANGE_SCHEMA = "topic string, partition_id bigint, first_offset bigint, last_offset bigint, run_no int"
_PROGRESS_SCHEMA = (
    "batch_id bigint, topic string, partition_id bigint, from_offset bigint, end_offset bigint, "
    "n_records bigint, batch_total bigint, run_no int"
)
_BACKFILL_SCHEMA = (
    "batch_seconds int, batch_id bigint, value_text string, n bigint, run_no int"
)


@dataclass(frozen=True)
class TrackedCounts:
    """Start offsets, counts and progress stored by all runs of one group's resumable job.

    Each micro-batch also writes ``activity``, its counts aggregated per batch and partition.
    """

    folder: Folder

    def open_run(self, start_offsets: DataFrame) -> tuple[int, MaterializedTable]:
        """Allocate the next run number and persist the run's start offsets."""
        run_folder = (self.folder / "starts").next_numbered("run_no")
        run_folder.commit(start_offsets.select(*PARTITION, "start_offset"))
        return run_folder.number, run_folder.measured(START_SCHEMA)

    def of_run(self, table: str, run_no: int) -> Folder:
        return self.folder / table / f"run_no={run_no}"

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_micro_batches(self.folder / table, schema)

    def starts(self) -> DataFrame:
        """Return the start offset for each run and partition."""
        return self._read("starts", f"{START_SCHEMA}, run_no int")

    def began_on_empty_log(self) -> bool:
        """Return whether at least one run exists and no run found any partitions at startup."""
        return (self.folder / "starts").count_entries() > 0 and self.starts().isEmpty()

    def progress(self) -> DataFrame:
        """Return the offset range, record count and batch total per run, batch and partition."""
        return self._read("progress", _PROGRESS_SCHEMA)

    def as_counted(self) -> DataFrame:
        """Return raw counts per run, batch, partition, value and offset block, including replays."""
        return self._read("counts", _RUN_COUNT_SCHEMA)

    def _extents(self) -> DataFrame:
        """Return the offset ranges of all stored counts, preferring the smaller activity table.

        Falls back to the counts table for runs that failed between writing counts and activity.
        """

        def count_micro_batches(table: str, run_no: int) -> int:
            return self.of_run(table, run_no).count_entries()

        run_numbers = (self.folder / "counts").numbers("run_no")
        incomplete_runs = [
            n
            for n in run_numbers
            if count_micro_batches("activity", n) < count_micro_batches("counts", n)
        ]
        activity_df = self._read("activity", _OFFSET_RANGE_SCHEMA)
        fallback_df = self.as_counted().where(col("run_no").isin(incomplete_runs))
        return activity_df.unionByName(fallback_df.select(activity_df.columns))

    def _recounted_spans(self) -> DataFrame:
        """Return the overlapping offset ranges stored by later runs, per run and partition."""
        run_ranges = materialize(
            self._extents()
            .groupBy(*PARTITION, "run_no")
            .agg(F.min("first_offset").alias("low"), F.max("last_offset").alias("high"))
        ).rows
        later_ranges = run_ranges.select(
            *PARTITION, struct("run_no", "low", "high").alias("later")
        )
        return (
            run_ranges.join(later_ranges.hint("merge"), PARTITION)
            .where("later.run_no > run_no AND later.low <= high AND later.high >= low")
            .groupBy(*PARTITION, "run_no")
            .agg(collect_list("later").alias("recounted"))
        )

    def in_force(self) -> DataFrame:
        """Return deduplicated counts, attributing each record to the latest run that stored it.

        A run supersedes only the offsets it actually stored, regardless of where it started or
        stopped.
        """
        counts = self.as_counted()
        if len((self.folder / "counts").numbers("run_no")) > 1:
            recounted_ranges = materialize(self._recounted_spans())
            counts = join_side_table(
                counts, recounted_ranges, [*PARTITION, "run_no"], "left", "first_offset"
            )
            counts = exclude_offset_ranges(counts, col("recounted"))
        return counts.select(
            "run_no", "batch_id", *PARTITION, "value_text", "n_records"
        )

    def value_counts(self) -> DataFrame:
        """Return counts per batch and value, counting replayed records only once."""
        return sum_across_partitions(self.in_force())


@dataclass(frozen=True)
class BackfilledCounts:
    """Counts per batch interval, batch and value. A backfill supersedes the batches it covers."""

    folder: Folder

    def replace(self, counts: DataFrame) -> None:
        self.folder.next_numbered("run_no").commit(counts)

    def read(self) -> DataFrame:
        counts = self.folder.read(_BACKFILL_SCHEMA)
        if len(self.folder.numbers("run_no")) > 1:
            batch_keys = ["batch_seconds", "batch_id"]
            latest_runs = materialize(
                counts.groupBy(batch_keys).agg(F.max("run_no").alias("run_no"))
            )
            counts = join_side_table(
                counts, latest_runs, [*batch_keys, "run_no"], "left_semi", "value_text"
            )
        return counts.drop("run_no")
