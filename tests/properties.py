"""Invariants for jobs with no single expected result, checked by brute force against their input."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymark.schemas import RECORD_ID_COLUMNS
from tests.tables import at

MILLISECOND = timedelta(milliseconds=1)

Rows = list[SimpleNamespace]


def to_rows(table: pa.Table) -> Rows:
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def _decode_payload(payload: bytes | None) -> str | None:
    return None if payload is None else payload.decode("utf-8", "replace")


def _records(data_dir: str) -> Rows:
    records = to_rows(pq.read_table(f"{data_dir}/topic_records.parquet"))
    for row in records:
        row.value_text = _decode_payload(row.record_value)
        row.minute_start = row.arrived_at.replace(second=0, microsecond=0)
        row.hour_start = row.minute_start.replace(minute=0)
    return records


def _read_unique_messages(data_dir: str) -> Rows:
    rows = to_rows(pq.read_table(f"{data_dir}/outbox_messages.parquet"))
    return list({row.message_id: row for row in rows}.values())


def _group_by(rows: Iterable, *key_cols: str) -> dict[tuple, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, name) for name in key_cols)].append(row)
    return groups


def _pair_with_inputs(
    result: Rows, inputs: Rows, *key_cols: str
) -> list[tuple[SimpleNamespace, Rows]]:
    """Pair each result row with the input rows for its key, asserting one result row per key."""
    input_groups = _group_by(inputs, *key_cols)
    result_groups = _group_by(result, *key_cols)
    assert result_groups.keys() == input_groups.keys() and len(result) == len(
        input_groups
    )
    return [(result_groups[key][0], input_groups[key]) for key in input_groups]


def _assert_estimate_close(estimate: int, items: Iterable) -> None:
    exact_count = len(set(items) - {None})
    assert abs(estimate - exact_count) <= (
        max(2, exact_count * 0.05) if exact_count else 0
    )


def _assert_valid_partitioning(
    assignments: list[tuple], n_partitions: int, max_share: float
) -> None:
    """Check one topic's ``(key, partition, offset)`` tuples for offset gaps, split keys and skew."""
    sizes = Counter(partition for _, partition, _ in assignments)
    assert set(sizes) <= set(range(n_partitions))
    assert {assignment[1:] for assignment in assignments} == {
        (p, i) for p in sizes for i in range(sizes[p])
    }
    key_partitions = {
        (key, partition) for key, partition, _ in assignments if key is not None
    }
    assert len(key_partitions) == len(dict(key_partitions))
    for partitions in (
        list(dict(key_partitions).values()),
        [p for key, p, _ in assignments if key is None],
    ):
        assert (
            len(partitions) < 400
            or max(Counter(partitions).values()) <= len(partitions) * max_share
        )


def approx_distinct_values(result: Rows, data_dir: str) -> None:
    for row, records in _pair_with_inputs(
        result, _records(data_dir), "topic", "minute_start"
    ):
        assert row.n_records == len(records)
        _assert_estimate_close(row.n_values, (r.value_text for r in records))


def approx_distinct_keys_rollup(result: Rows, data_dir: str) -> None:
    grains = {"topic_hour": ("topic", "hour_start"), "topic": ("topic",), "total": ()}
    all_records = _records(data_dir)
    for grain, key_cols in grains.items():
        for row, records in _pair_with_inputs(
            _group_by(result, "grain")[grain,], all_records, *key_cols
        ):
            assert row.n_keyed == sum(r.record_key is not None for r in records)
            _assert_estimate_close(row.n_keys, (r.record_key for r in records))


def heavy_hitter_values(result: Rows, data_dir: str) -> None:
    for topic, records in _group_by(_records(data_dir), "topic").items():
        counts, total = Counter(r.value_text for r in records), len(records)
        reported = _group_by(result, "topic")[topic]
        frequent = {value for value, n in counts.items() if n * 100 >= total}
        assert frequent <= {row.value_text for row in reported}
        for row in reported:
            assert row.topic_total == total <= counts[row.value_text] * 200
            assert abs(row.n_estimate - counts[row.value_text]) * 200 <= total


def approx_delay_quantiles(result: Rows, data_dir: str) -> None:
    timestamped = [r for r in _records(data_dir) if r.ts_type == 0 and r.record_ts]
    for percentile in (50, 90, 99):
        for row, records in _pair_with_inputs(
            _group_by(result, "pct")[percentile,], timestamped, "topic"
        ):
            delays = np.array(
                [(r.arrived_at - r.record_ts) // MILLISECOND for r in records]
            )
            assert row.n_records == len(delays) and row.delay_ms in delays
            assert (delays < row.delay_ms).mean() * 100 <= percentile + 0.5
            assert (delays <= row.delay_ms).mean() * 100 >= percentile - 0.5


def record_sample(result: Rows, data_dir: str) -> None:
    for topic, records in _group_by(_records(data_dir), "topic").items():
        records.sort(key=lambda r: (r.arrived_at, r.partition_id, r.record_offset))
        ranks = {
            (r.partition_id, r.record_offset, r.value_text): i
            for i, r in enumerate(records)
        }
        rows = sorted(
            _group_by(result, "topic")[topic],
            key=lambda r: (r.partition_id, r.record_offset),
        )
        sampled_ranks = {
            ranks[r.partition_id, r.record_offset, r.value_text] for r in rows
        }
        assert [row.sample_no for row in rows] == list(range(1, len(sampled_ranks) + 1))
        assert len(sampled_ranks) == min(100, len(records))
        assert {row.topic_total for row in rows} == {len(records)}
        assert (
            len(records) < 1000
            or 25 <= sum(rank < len(records) / 2 for rank in sampled_ranks) <= 75
        )


def balanced_reader_assignment(result: Rows, data_dir: str) -> None:
    loads = [
        sum(r.n_records for r in result if r.reader_no == reader) for reader in range(8)
    ]
    for row, records in _pair_with_inputs(
        result, _records(data_dir), "topic", "partition_id"
    ):
        assert row.n_records == len(records)
        assert row.reader_load == loads[row.reader_no] <= min(loads) + row.n_records


def partition_clusters(result: Rows, data_dir: str) -> None:
    all_records = _records(data_dir)
    n_minutes = len(_group_by(all_records, "minute_start"))
    for row, records in _pair_with_inputs(result, all_records, "topic", "partition_id"):
        mean_size = np.mean([len(r.record_value or b"") for r in records])
        assert row.log_records == pytest.approx(math.log(len(records)))
        assert row.log_bytes == pytest.approx(math.log(1 + mean_size))
        assert row.busy_share == pytest.approx(
            len(_group_by(records, "minute_start")) / n_minutes
        )
    if not result:
        return
    points = np.array([[r.log_records, r.log_bytes, r.busy_share] for r in result])
    points /= points.std(axis=0)
    labels = np.array([row.cluster_no for row in result])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def throughput_forecast(result: Rows, data_dir: str) -> None:
    all_records = _records(data_dir)
    training = _group_by(
        (r for r in all_records if at(0) <= r.arrived_at < at(5400)), "topic"
    )
    records_by_minute = _group_by(all_records, "topic", "minute_start")
    expected_keys = [
        (*topic, at(5400 + 60 * minute)) for topic in training for minute in range(30)
    ]
    assert sorted((row.topic, row.minute_start) for row in result) == sorted(
        expected_keys
    )
    for row in result:
        assert row.actual == len(records_by_minute[row.topic, row.minute_start])
        assert row.baseline == pytest.approx(len(training[row.topic,]) / 90)
        assert 0 <= row.predicted < math.inf
    if sum(map(len, training.values())) >= 20_000:
        abs_error = sum(abs(row.predicted - row.actual) for row in result)
        assert abs_error <= 0.5 * sum(abs(row.baseline - row.actual) for row in result)


def keyed_repartition(result: Rows, data_dir: str) -> None:
    for row, (source,) in _pair_with_inputs(
        result, _records(data_dir), *RECORD_ID_COLUMNS
    ):
        row.key = source.record_key
    for rows in _group_by(result, "topic").values():
        _assert_valid_partitioning(
            [(r.key, r.new_partition, r.new_offset) for r in rows], 64, 1 / 8
        )
    for rows in _group_by(result, "topic", "partition_id", "new_partition").values():
        new_offsets = [
            r.new_offset for r in sorted(rows, key=lambda r: r.record_offset)
        ]
        assert new_offsets == sorted(new_offsets)


def stream_publish(result: Rows, data_dir: str) -> None:
    valid = [
        m
        for m in _read_unique_messages(data_dir)
        if re.fullmatch(r"[\w.-]{1,249}", m.topic or "", re.A)
    ]
    for row, (message,) in _pair_with_inputs(result, valid, "message_id", "topic"):
        assert (row.key_text, row.value_text) == (
            message.message_key,
            message.message_value,
        )
    for rows in _group_by(result, "topic").values():
        assignments = [(r.key_text, r.partition_id, r.record_offset) for r in rows]
        _assert_valid_partitioning(assignments, 16, 1 / 4)


def live_broker_counts(result: Rows, data_dir: str) -> None:
    sent = Counter(
        m.message_value for m in _read_unique_messages(data_dir) if m.topic == "signals"
    )
    assert {row.value_text: row.n for row in result} == sent


def stream_typed_ingest(result: Rows, data_dir: str) -> None:
    def parse_payload(payload: bytes | None) -> tuple:
        null_fields = (None,) * 3
        if payload is None:
            return "deleted", *null_fields
        try:
            mode, *numbers = map(
                json.loads(payload.decode()).get, ("mode", "charge", "build")
            )
        except (ValueError, AttributeError):
            return "malformed", *null_fields
        if b":NaN" in payload:
            return "malformed", *null_fields
        fits_bigint = [
            n is None or type(n) is int and -(2**63) <= n < 2**63 for n in numbers
        ]
        is_valid = all(fits_bigint) and isinstance(mode, str | None)
        return ("ok", mode, *numbers) if is_valid else ("wrong_type", *null_fields)

    assert Counter(tuple(vars(row).values()) for row in result) == Counter(
        (
            row.partition_id,
            row.record_offset,
            _decode_payload(row.record_key),
            *parse_payload(row.record_value),
        )
        for row in _records(data_dir)
        if row.topic == "device_state"
    )


PROPERTY_CHECKS: dict[str, Callable[[Rows, str], None]] = {
    check.__name__: check
    for check in (
        approx_distinct_values,
        approx_distinct_keys_rollup,
        heavy_hitter_values,
        approx_delay_quantiles,
        record_sample,
        balanced_reader_assignment,
        partition_clusters,
        throughput_forecast,
        keyed_repartition,
        stream_publish,
        live_broker_counts,
        stream_typed_ingest,
    )
}
