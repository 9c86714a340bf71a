"""Message log stored as Parquet files and read with Spark's built-in file source."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from tallymark.operators import Transform
from tallymark.operators.joins import join_on_partition
from tallymark.operators.outgoing import PartitionAssigner, in_turn
from tallymark.operators.records import get_partition_bounds
from tallymark.schemas import (
    NO_TIMESTAMP_TYPE,
    PARTITION,
    CREATE_TIME_TYPE,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from tallymark.sources.log import Log, Sender, Start, Topics
from tallymark.storage import (
    Folder,
    FolderTracker,
    MaterializedTable,
    create_empty_df,
    create_scratch_folder,
)

# Records published by this library also include a message ID.
PUBLISHED_SCHEMA = f"{RECORD_SCHEMA}, message_id bigint"

_PARTITION_SCHEMA = "topic string, partition_id bigint"

# Limit on clauses in the start-offset pushdown filter, applied separately to topics and partitions.
MAX_FILTER_CLAUSES = 16


def _filter_topics(df: DataFrame, topics: Topics) -> DataFrame:
    return df if topics is None else df.where(col("topic").isin(*topics))


def _build_pushdown_filter(offsets_df: DataFrame) -> Column:
    """Build a literal predicate that keeps every assigned record and enables Parquet data skipping.

    Topics with similar minimum start offsets share a clause. One lagging partition keeps its
    topic's lower bound low, so the partitions with the highest offsets also get their own bounds.
    """
    topic = col("topic")
    offset = col("record_offset")
    min_offsets_df = offsets_df.groupBy("topic").agg(
        F.min("start_offset").alias("floor")
    )
    lower_bounds = sorted(min_offsets_df.collect(), key=lambda row: row.floor)
    predicate = lit(False)
    chunk_size = max(math.ceil(len(lower_bounds) / MAX_FILTER_CLAUSES), 1)
    for i in range(0, len(lower_bounds), chunk_size):
        chunk_topics, start_offsets = zip(*lower_bounds[i : i + chunk_size])
        predicate |= topic.isin(*chunk_topics) & (offset >= start_offsets[0])
    for row in offsets_df.orderBy(desc("start_offset"), *PARTITION).take(
        MAX_FILTER_CLAUSES
    ):
        is_other_partition = (topic != row.topic) | (
            col("partition_id") != row.partition_id
        )
        predicate &= is_other_partition | (offset >= row.start_offset)
    return predicate


def filter_from_start(
    records_df: DataFrame, start: Start, stored_df: DataFrame | None = None
) -> DataFrame:
    """Filter a log's records to the topics, partitions and offsets selected by ``start``.

    If ``records_df`` is a stream, ``stored_df`` is used to detect hot partitions.
    """
    records_df = _filter_topics(records_df, start.topics)
    if start.offsets is None:
        return records_df
    if start.assigned:
        records_df = records_df.where(_build_pushdown_filter(start.offsets.rows))
    start_offset = col("start_offset")
    return (
        join_on_partition(
            records_df, start.offsets, "inner" if start.assigned else "left", stored_df
        )
        .where(start_offset.isNull() | (col("record_offset") >= start_offset))
        .select(RECORD_COLUMNS)
    )


@dataclass(frozen=True)
class LogTable(Log):
    """A log stored in a Parquet file or folder, optionally partitioned into ``topic=...`` folders.

    Streams read files in write order, either all available files or ``files_per_delivery`` per
    micro-batch. Logs written by this library consist of atomically committed ``segment=...``
    subfolders, so readers never see a partial append. The hidden ``_partitions`` folder lists the
    partitions of the topics the library created, including empty ones.
    """

    folder: Folder
    files_per_delivery: int | None = None
    placement: PartitionAssigner = in_turn()
    filters: tuple[Transform, ...] = ()

    @classmethod
    def create(cls, folder: Folder, **kwargs) -> LogTable:
        """Open a log for writing, creating its folder if needed."""
        folder.make()
        return cls(folder, **kwargs)

    @classmethod
    def written(cls, folder: Folder, records_df: DataFrame) -> LogTable:
        """Write records as the first segment of a new log."""
        log = cls.create(folder)
        log.append(records_df, "first")
        return log

    def only(self, filter_fn: Transform) -> LogTable:
        """Return a view of the log filtered by ``filter_fn``."""
        return replace(self, filters=(*self.filters, filter_fn))

    def as_of(self, timestamp: Column) -> LogTable:
        """Return a view of the records that arrived before ``timestamp``."""
        return self.only(lambda df: df.where(col("arrived_at") < timestamp))

    def since(self, timestamp: Column) -> LogTable:
        """Return a view of the records that arrived at or after ``timestamp``."""
        return self.only(lambda df: df.where(col("arrived_at") >= timestamp))

    @property
    def delivers_in_steps(self) -> bool:
        return bool(self.files_per_delivery)

    def _visible(self, records_df: DataFrame) -> DataFrame:
        for filter_fn in self.filters:
            records_df = filter_fn(records_df)
        return records_df.select(RECORD_COLUMNS)

    def read(self, topics: Topics = None) -> DataFrame:
        return _filter_topics(self._visible(self.folder.read(RECORD_SCHEMA)), topics)

    def create_topics(
        self, requested_df: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        """Create empty partitions for each new ``topic`` in ``requested_df``.

        The partition count comes from ``placement``. Pass the existing partitions as
        ``existing_df`` to avoid scanning the log.
        """
        existing_df = self.bounds() if existing_df is None else existing_df
        new_topics_df = (
            requested_df.select("topic")
            .distinct()
            .exceptAll(existing_df.select("topic"))
        )
        if not new_topics_df.isEmpty():
            max_partition_id = lit(self.placement.new_topic_partitions - 1).cast(
                "bigint"
            )
            partition_ids = explode(sequence(lit(0), max_partition_id)).alias(
                "partition_id"
            )
            partitions_df = new_topics_df.repartition(1).select("topic", partition_ids)
            (self.folder / "_partitions/created").add_files(partitions_df)

    def created_partitions(self, topics: Topics) -> DataFrame:
        metadata_folder = self.folder / "_partitions/created"
        if not self.folder.is_file() and metadata_folder.exists():
            partitions_df = metadata_folder.read(_PARTITION_SCHEMA)
        else:
            partitions_df = create_empty_df(self.folder.spark, _PARTITION_SCHEMA)
        return _filter_topics(partitions_df, topics).withColumn(
            "start_offset", lit(0).cast("bigint")
        )

    def bounds(self, topics: Topics = None) -> DataFrame:
        """Return each partition's ``log_start`` and ``log_end``; both are 0 if it is empty."""
        bounds_df = get_partition_bounds(self.read(topics))
        created_df = self.created_partitions(topics).select(PARTITION)
        return bounds_df.join(created_df, PARTITION, "full").fillna(0)

    def reset_offsets(self, topics: Topics, offset_reset: str) -> DataFrame:
        bound_col = {"earliest": "log_start", "latest": "log_end"}[offset_reset]
        return self.bounds(topics).select(
            *PARTITION, col(bound_col).alias("start_offset")
        )

    def stream(self, start: Start = Start(), **options) -> DataFrame:
        """Stream records from ``start``. Options are passed to Spark's file source."""
        if self.files_per_delivery:
            options["maxFilesPerTrigger"] = self.files_per_delivery
        records_df = self._visible(self.folder.stream(RECORD_SCHEMA, **options))
        return filter_from_start(
            records_df, start, start.offsets and self.read(start.topics)
        )

    def segment(self, name: str) -> Folder:
        return self.folder / f"segment={name}"

    def append(self, records_df: DataFrame, segment_name: str | None = None) -> None:
        """Append records as one segment. Partitions and offsets must already be assigned."""
        if not self.folder.is_segmented():
            raise ValueError(
                f"{self.folder.path} has another layout; append it to a new log first"
            )
        self.segment(segment_name or uuid.uuid4().hex).commit(records_df)

    def sender(self) -> Sender:
        return _TableSender(self)


class _TableSender:
    """Appends outgoing records to a log table. It must be the table's only writer while in use.

    The log is scanned once for its end offsets, which are then updated after each segment.
    """

    def __init__(self, log: LogTable) -> None:
        self._log = log
        self._notes = create_scratch_folder(log.folder.spark)
        self._own = FolderTracker()
        self._ends = log.bounds().withColumn("n_sent", lit(0))

    def _current_ends(self) -> MaterializedTable:
        end_offsets_df = self._ends.groupBy(PARTITION).agg(
            F.max("log_end").alias("log_end"), F.sum("n_sent").alias("n_sent")
        )
        folder = self._notes / uuid.uuid4().hex
        self._own.commit(folder, end_offsets_df)
        self._own.retire_all_but([folder])
        snapshot = folder.measured(end_offsets_df.schema)
        self._ends = snapshot.rows
        return snapshot

    def __call__(self, outgoing_df: DataFrame, segment_name: str) -> None:
        segment = self._log.segment(segment_name)
        if segment.exists():
            return
        if "arrived_at" not in outgoing_df.columns:
            outgoing_df = outgoing_df.withColumn("arrived_at", current_timestamp())
        ts_type = when(col("record_ts").isNull(), NO_TIMESTAMP_TYPE).otherwise(
            CREATE_TIME_TYPE
        )
        end_offsets = self._current_ends()
        self._log.create_topics(outgoing_df, end_offsets.rows)
        assigned_df = self._log.placement.place(outgoing_df, end_offsets).withColumn(
            "ts_type", ts_type
        )
        self._log.append(
            assigned_df.select(*RECORD_COLUMNS, "message_id"), segment_name
        )
        sent_df = segment.read(RECORD_SCHEMA).select(*PARTITION, lit(1).alias("n_sent"))
        self._ends = self._ends.unionByName(sent_df, allowMissingColumns=True)
