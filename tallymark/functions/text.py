"""Column expressions for encoding, decoding and measuring record payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
)


def decode_text(column: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def encode_text(column: str) -> Column:
    """Encode a column's string value as UTF-8 bytes, preserving nulls."""
    return col(column).cast("string").cast("binary")


def is_malformed(column: str) -> Column:
    """Return true if the bytes are not valid UTF-8, and false if they are valid or null."""
    return coalesce(~is_valid_utf8(col(column).cast("string")), lit(False))


def key_text() -> Column:
    """Return the decoded record key, aliased as ``key_text``."""
    return decode_text("record_key").alias("key_text")


def value_text() -> Column:
    """Return the decoded record value, aliased as ``value_text``."""
    return decode_text("record_value").alias("value_text")


def byte_length(column: str) -> Column:
    """Return the length in bytes, or 0 for null."""
    return coalesce(octet_length(column), lit(0)).cast("bigint")


def payload_bytes() -> Column:
    """Return the combined size of a record's key and value in bytes."""
    return byte_length("record_key") + byte_length("record_value")


def format_record() -> Column:
    """Format a record as ``offset = N, key = K, value = V``, without quoting or escaping."""
    return concat(
        lit("offset = "),
        col("record_offset").cast("string"),
        lit(", key = "),
        coalesce(decode_text("record_key"), lit("null")),
        lit(", value = "),
        coalesce(decode_text("record_value"), lit("null")),
    ).alias("line")
