"""Parquet tables that a stream writes to, one micro-batch at a time.

After a failure, Spark replays the last micro-batch with the same ID. Each table uses that ID,
stored as ``delivery`` or ``deliveries`` in folder names, to make its writes idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymark.functions.clock import interval_index
from tallymark.operators import Transform
from tallymark.storage import Folder, FolderTracker, create_empty_df

# Tables and table parts up to this size are rewritten on every micro-batch.
FULL_REWRITE_THRESHOLD_BYTES = 128 * 2**20


def append_micro_batch(table: Folder, micro_batch_id: int, df: DataFrame) -> DataFrame:
    """Idempotently append a micro-batch to an append-only table and return its stored rows."""
    folder = table / f"delivery={micro_batch_id}"
    if not folder.exists():
        folder.commit(df)
    return folder.read(df.schema)


def read_micro_batches(table: Folder, schema: str) -> DataFrame:
    """Read an append-only table, returning an empty DataFrame if it does not exist yet."""
    if not table.exists():
        return create_empty_df(table.spark, schema)
    return table.read(schema).drop("delivery")


@dataclass
class MergedTable:
    """A table with one row per key, into which each micro-batch is upserted using ``merge``.

    ``merge`` must reduce any mix of table rows and changes to table rows, regardless of order.
    Small tables are rewritten in full. Large tables consist of ``deliveries=FIRST-LAST`` parts,
    each compacted only once the newer parts together reach its size. The number of parts and the
    number of rewrites per row therefore grow logarithmically with table size.
    """

    folder: Folder
    schema: StructType
    merge: Transform
    partition_by: Sequence[str] = ()
    always_rewrite_bytes: int = FULL_REWRITE_THRESHOLD_BYTES
    _own: FolderTracker = field(default_factory=FolderTracker, init=False)

    def _part(self, first_id: int, last_id: int) -> Folder:
        return self.folder / f"deliveries={first_id}-{last_id}"

    def _spans(self, before: float = math.inf) -> list[tuple[int, int]]:
        """Return the micro-batch ID range of each part not superseded by compaction, oldest first."""
        id_ranges = (
            name.partition("=")[2].split("-")
            for name in self.folder.names("deliveries=*")
        )
        spans: list[tuple[int, int]] = []
        for last_id, first_id in sorted(
            (int(last), int(first)) for first, last in id_ranges
        ):
            if last_id < before:
                spans = [
                    *(span for span in spans if span[1] < first_id),
                    (first_id, last_id),
                ]
        return spans

    def _union(self, parts: Iterable[Folder], *extra_dfs: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [*(part.read(self.schema) for part in parts), *extra_dfs],
        )

    def _n_left_alone(self, parts: Sequence[Folder]) -> int:
        sizes = [part.size_in_bytes() for part in parts]
        for i, size in enumerate(sizes):
            if size <= max(self.always_rewrite_bytes, sum(sizes[i + 1 :])):
                return i
        return len(parts)

    def upsert(self, micro_batch_id: int, changes_df: DataFrame) -> None:
        """Atomically insert the micro-batch's new keys and update the existing ones."""
        spans = self._spans()
        latest_id = spans[-1][1] if spans else -1
        if micro_batch_id == latest_id:
            return
        if micro_batch_id < latest_id:
            raise ValueError(
                f"{self.folder.path} is ahead of its stream; was the checkpoint lost?"
            )
        parts = [self._part(*span) for span in spans]
        n_unchanged = self._n_left_alone(parts)
        target = self._part(
            spans[n_unchanged][0] if spans[n_unchanged:] else micro_batch_id,
            micro_batch_id,
        )
        merged_df = self.merge(self._union(parts[n_unchanged:], changes_df))
        self._own.commit(target, merged_df, self.partition_by)
        # Retain the previous version for concurrent readers.
        self._own.retire_all_but([*parts, target])

    def is_new(self) -> bool:
        return not self._spans()

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state prior to the micro-batch ID ``before``.

        Older versions are not retained, so ``before`` must be the latest ID or the next one.
        """
        parts = [self._part(*span) for span in self._spans(before)]
        if not parts:
            return create_empty_df(self.folder.spark, self.schema)
        df = self._union(parts)
        return (self.merge(df) if len(parts) > 1 else df).select(self.schema.names)


def _with_adjacent_buckets(bucket_ids: Iterable[int]) -> list[int]:
    return sorted(
        {bucket_id + delta for bucket_id in bucket_ids for delta in (-1, 0, 1)}
    )


@dataclass(frozen=True)
class TimeBucketedTable:
    """A table partitioned by arrival-time bucket, so a micro-batch reads only nearby buckets."""

    folder: Folder
    slot_seconds: int

    def add_and_recall(
        self,
        micro_batch_id: int,
        df: DataFrame,
        prune_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Write a micro-batch and return its stored rows and nearby rows from other micro-batches.

        The nearby rows include at least all those within ``slot_seconds`` of the micro-batch. If
        there are any, ``prune_fn`` filters them. It receives those rows and the micro-batch's rows
        in the same or adjacent buckets, which are a small subset after a long downtime.
        """
        with self.folder.staging() as staging:
            bucketed_df = df.withColumn("slot", interval_index(self.slot_seconds))
            staging.write(bucketed_df, partition_by=["slot"])
            written_ids = staging.numbers("slot")
            for bucket_id in written_ids:
                target = self.folder / f"slot={bucket_id}/delivery={micro_batch_id}"
                if not target.exists():
                    (staging / f"slot={bucket_id}").move_to(target)
        buckets = {
            bucket_id: self.folder / f"slot={bucket_id}"
            for bucket_id in _with_adjacent_buckets(written_ids)
        }
        if not buckets:
            return (create_empty_df(self.folder.spark, df.schema),) * 2
        reader = self.folder.spark.read.schema(df.schema).option(
            "basePath", self.folder.path
        )
        stored_df = reader.parquet(
            *(bucket.path for bucket in buckets.values() if bucket.exists())
        )
        is_current = stored_df["delivery"] == micro_batch_id
        current_df, nearby_df = (
            stored_df.where(cond).select(df.columns)
            for cond in (is_current, ~is_current)
        )
        nearby_ids = [
            n
            for n, bucket in buckets.items()
            if bucket.count_entries() > int(n in written_ids)
        ]
        if prune_fn and nearby_ids:
            boundary_df = stored_df.where(
                is_current & stored_df["slot"].isin(_with_adjacent_buckets(nearby_ids))
            )
            nearby_df = prune_fn(nearby_df, boundary_df.select(df.columns))
        return current_df, nearby_df
