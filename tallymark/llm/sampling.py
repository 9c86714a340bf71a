"""Bounded samples for fitting models and profiling rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

OVERSAMPLING_FACTOR = 1.5
_UNIFORM_BITS = 53


def uniform_hash(*columns: str) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows from the whole table, regardless of partitioning."""
    row_hash = uniform_hash(*df.columns)
    fraction = OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1)
    return df.where(row_hash < fraction).distinct().orderBy(row_hash).limit(max_rows)
