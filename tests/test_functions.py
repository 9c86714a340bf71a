from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallymark.functions import clock, text, topics
from tallymark.schemas import RECORD_SCHEMA
from tests.tables import FIRST_BATCH_ID, at, make_df, record

# Boundary values of the UTF-8 byte ranges, used to generate synthetic malformed payloads.
UTF8_BOUNDARY_BYTES = bytes.fromhex(
    "00 61 80 8f 90 9f a0 bf c0 c2 df e0 e6 ed ef f0 f1 f4 f5 ff"
)


def evaluate_column(spark, column, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(column).toArrow().column(0).to_pylist()


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=6).map(bytes),
        min_size=50,
    )
)
def test_decode_text_matches_python_utf8_replacement(spark, payloads):
    expected = [payload.decode("utf-8", "replace") for payload in payloads]
    assert evaluate_column(spark, text.decode_text("x"), "binary", payloads) == expected


def test_only_invalid_bytes_are_malformed(spark):
    # The last payload is deliberately invalid UTF-8.
    payloads = [None, b"", "\ufffd".encode(), b"\xff"]
    assert evaluate_column(spark, text.is_malformed("x"), "binary", payloads) == [
        False
    ] * 3 + [True]


def test_format_record_renders_null_and_does_not_escape(spark):
    records_df = make_df(
        spark, RECORD_SCHEMA, [record(0), record(2**40, b"a\n%s", key=b"")]
    )
    assert [row.line for row in records_df.select(text.format_record()).collect()] == [
        "offset = 0, key = null, value = a",
        "offset = 1099511627776, key = , value = a\n%s",
    ]


def test_floor_division_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-6, -5, -1, 0, 4, 2**62 + 1]
    quotients = evaluate_column(spark, clock.floor_div(col("x"), 5), "bigint", numbers)
    assert quotients == [number // 5 for number in numbers]


def test_interval_start_is_inclusive(spark):
    timestamps = [at(second) for second in (0, 4.999999, 5, -1e-6)]
    indices = evaluate_column(
        spark, clock.interval_index(5, "x") - FIRST_BATCH_ID, "timestamp", timestamps
    )
    assert indices == [0, 0, 1, -1]


@pytest.mark.parametrize("typed", ["2025-03-14 23:00:00", "2025-03-15T01:00:00+02:00"])
def test_timestamp_literal_defaults_to_utc(spark, typed):
    assert evaluate_column(spark, clock.timestamp_literal(typed), "int", [0]) == [at(0)]


def test_batch_interval_must_be_at_least_one_second(spark):
    with pytest.raises(ValueError, match="at least one second"):
        clock.batch_id(0)


def test_topic_name_validation(spark):
    valid = ["a.B_9-", "x" * 249]
    invalid = [None, "", " a", "a\n", "a,b", "ï", "x" * 250]
    results = evaluate_column(
        spark, topics.is_valid_topic("x"), "string", valid + invalid
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_topic_list_parsing_is_consistent_for_columns_and_arguments(spark):
    raw_topics = "web, mobile,,web ,Web"
    names, null_result = evaluate_column(
        spark, topics.parse_topic_list("x"), "string", [raw_topics, None]
    )
    assert (
        tuple(sorted(names))
        == topics.topic_names(raw_topics)
        == ("Web", "mobile", "web")
    )
    assert null_result == []
    with pytest.raises(ValueError, match="names no topic"):
        topics.topic_names(" , ")
