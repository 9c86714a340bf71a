"""Topic name validation and parsing of comma-separated topic lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
    trim,
)

# Topic names accepted by a Kafka broker.
VALID_TOPIC_PATTERN = r"\A[A-Za-z0-9._-]{1,249}\z"


def is_valid_topic(column: str = "topic") -> Column:
    """Return true for a valid topic name, and false for an invalid or null one."""
    return coalesce(col(column).rlike(VALID_TOPIC_PATTERN), lit(False))


def parse_topic_list(column: str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty names. Null yields ``[]``."""
    names = transform(split(coalesce(column, lit("")), ","), lambda name: trim(name))
    return array_remove(array_distinct(names), "")


def topic_names(topics: str | Iterable[str] | None) -> tuple[str, ...] | None:
    """Normalise a job's topic argument like :func:`parse_topic_list`. None means all topics."""
    if topics is None:
        return None
    raw_names = topics.split(",") if isinstance(topics, str) else topics
    names = tuple(sorted({name.strip(" ") for name in raw_names} - {""}))
    if not names:
        raise ValueError(f"{topics!r} names no topic")
    return names
