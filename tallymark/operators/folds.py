"""Mergeable aggregates, whose partial results combine with the same expression that produced them.

This lets one definition serve for per-block aggregation of a skewed partition, running totals
across blocks, and incremental table updates from a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by


@dataclass(frozen=True)
class Aggregator:
    """A per-row input expression and the aggregate function that merges inputs or partials."""

    value: Column
    merge: Callable[[str], Column]


Aggregators = Mapping[str, Aggregator]


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def row_count() -> Aggregator:
    return Aggregator(lit(1).cast("bigint"), F.sum)


def total(value: Column | str) -> Aggregator:
    return Aggregator(_column(value), F.sum)


def lowest(value: Column | str) -> Aggregator:
    return Aggregator(_column(value), F.min)


def max_of(value: Column | str) -> Aggregator:
    return Aggregator(_column(value), F.max)


def value_at_min(value: Column | str, order_by: str) -> Aggregator:
    """Take ``value`` from the row selected by the :func:`lowest` aggregator named ``order_by``."""
    return Aggregator(_column(value), lambda name: min_by(name, order_by))


def value_at_max(value: Column | str, order_by: str) -> Aggregator:
    """Take ``value`` from the row selected by the :func:`max_of` aggregator named ``order_by``."""
    return Aggregator(_column(value), lambda name: max_by(name, order_by))


def aggregator_inputs(folds: Aggregators) -> list[Column]:
    """Return each aggregator's per-row input column, aliased to the aggregator's name."""
    return [aggregator.value.alias(name) for name, aggregator in folds.items()]


def merge_by(partials: DataFrame, keys: Sequence[str], folds: Aggregators) -> DataFrame:
    """Merge per-row inputs or partial aggregates into one row per key."""
    return partials.groupBy(*keys).agg(
        *(aggregator.merge(name).alias(name) for name, aggregator in folds.items())
    )
