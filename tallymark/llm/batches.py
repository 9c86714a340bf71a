"""Helpers for running Python code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallymark.llm.expressions import null_to_empty

Worker = Callable[[pa.Array], pa.Array]

SLICE_SIZE = 1 << 20

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_in_batches(
    column: Column,
    worker_factory: Callable[[], Worker],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply a worker, created once per task, to a string, binary or array column.

    Each call receives whole rows totalling about ``slice_size`` bytes or array elements, so the
    worker's memory use depends on the largest row rather than the partition size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = None
        for batch in batches:
            worker = worker or worker_factory()
            yield from map(worker, slices(batch, slice_size))

    return arrow_udf(process_batches, return_type)(column)


def slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Split an array into contiguous slices of about ``slice_size`` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    row_sizes = length_fn(values).fill_null(0).to_numpy()
    starts = np.unique(np.cumsum(row_sizes) // slice_size, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values.slice(start, end - start)


def sanitize_utf8(text: Column) -> Column:
    """Make text decodable in Python by replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))
