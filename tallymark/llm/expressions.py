"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    An expression named inside an array lambda is otherwise evaluated again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    # Splitting at one plain character takes the JVM's fast path, which a character class does not.
    spaced = regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " ")
    return array_remove(split(spaced, " "), "")


def positions(count: Column) -> Column:
    """The integers from 0 up to but not including ``count``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingle_hashes(tokens: Column, length: int) -> Column:
    """A 64-bit hash of every run of ``length`` tokens, in order and with repeats.

    Fewer tokens than that make one shingle together, and no tokens make none.
    """
    if length < 1:
        raise ValueError("a shingle needs at least one word")

    def hashes(bound: Column) -> Column:
        count = greatest(size(bound) - length + 1, least(size(bound), lit(1)))
        shingles = arrays_zip(
            *(F.slice(bound, lag + 1, count) for lag in range(length))
        )
        return transform(shingles, lambda shingle: xxhash64(shingle))

    return let(tokens, hashes)


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    The struct is evaluated once per row, whatever filters and projections follow.
    """
    names = rows.select(record.alias("record")).schema["record"].dataType.names
    replaced = {name.lower() for name in names}
    kept = [column_named(name) for name in rows.columns if name.lower() not in replaced]
    return rows.select(*kept, inline(array(record)))


def column_named(name: str) -> Column:
    """The top-level column with exactly this name, dots and backticks included."""
    return col("`" + name.replace("`", "``") + "`")
