"""Load-balanced assignment of partitions to the readers (instances) of a job."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, zeroifnull

from tallymark.operators.folds import row_count
from tallymark.operators.joins import join_side_table
from tallymark.operators.scans import (
    OFFSET_BLOCK_BITS,
    ScanOrder,
    add_running_aggregates,
)
from tallymark.schemas import PARTITION
from tallymark.storage import materialize


def allocate_partitions(loads: list[int], size: int, count: int) -> list[int]:
    """Allocate ``count`` equal-sized partitions, each to the currently least-loaded reader.

    Returns the number of partitions allocated to each reader.
    """
    allocations = [0] * len(loads)
    while count:
        current_loads = [
            load + n_allocated * size for load, n_allocated in zip(loads, allocations)
        ]
        by_load = sorted(range(len(current_loads)), key=current_loads.__getitem__)
        min_load = current_loads[by_load[0]]
        # Allocate round-robin among these readers until they catch up with the next-higher load.
        candidates = [
            reader for reader in by_load if current_loads[reader] < min_load + size
        ]
        headroom = [
            (current_loads[reader] - min_load) // size
            for reader in by_load[len(candidates) :]
        ]
        candidates = candidates[:count]
        n_rounds = min([count // len(candidates), *headroom])
        for reader in candidates:
            allocations[reader] += n_rounds
        count -= n_rounds * len(candidates)
    return allocations


def _cumulative_allocations(
    n_readers: int, sizes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cumulative allocation across readers for each partition size, largest first."""
    loads = [0] * n_readers
    for batch in sizes:
        rank_limits = []
        for size, count in zip(
            batch["n_records"].to_pylist(), batch["count"].to_pylist()
        ):
            allocations = allocate_partitions(loads, size, count)
            loads = [
                load + n_allocated * size
                for load, n_allocated in zip(loads, allocations)
            ]
            rank_limits.append(list(accumulate(allocations)))
        yield pa.record_batch(
            {"n_records": batch["n_records"], "seat_limits": rank_limits}
        )


def assign_readers(records: DataFrame, n_readers: int) -> DataFrame:
    """Greedily assign partitions, largest first, to the least-loaded reader.

    No reader's load exceeds the minimum by more than its own smallest partition. The algorithm is
    sequential, so a single task streams through just the distinct partition sizes (fewer than
    sqrt(2N) for N records) and keeps only the reader loads in memory. Partitions are ranked and
    assigned in parallel.
    """
    partitions = materialize(
        records.groupBy(PARTITION).agg(F.count("*").alias("n_records"))
    )
    sizes = partitions.rows.groupBy("n_records").count().repartition(1)
    rank_limits = sizes.sortWithinPartitions(desc("n_records")).mapInArrow(
        partial(_cumulative_allocations, n_readers),
        "n_records bigint, seat_limits array<bigint>",
    )
    order = ScanOrder("partition_id", OFFSET_BLOCK_BITS, leading=("topic",))
    ranked = add_running_aggregates(
        partitions, ["n_records"], order, before={"seat": row_count()}
    )
    reader_no = F.size(
        F.filter("seat_limits", lambda limit: limit <= zeroifnull("seat"))
    )
    assigned = join_side_table(
        ranked, materialize(rank_limits), ["n_records"], spread_by="seat"
    )
    assigned = materialize(assigned.withColumn("reader_no", reader_no)).rows
    # One row per reader, so this is small enough to broadcast.
    loads = assigned.groupBy("reader_no").agg(F.sum("n_records").alias("reader_load"))
    with_loads = assigned.join(broadcast(loads), "reader_no")
    return with_loads.select(*PARTITION, "n_records", "reader_no", "reader_load")


# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
